"""Data-quality reports on the raw zone and the fact table.

Each report is one aggregation over the tables it reads: per day, per poll
or per raw file. None collects rows to the driver; a raw file's rows are
grouped by the file name, so a file never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.stamps import (
    date_key_to_long,
    format_stamp,
    parse_started_at,
    snapshot_date_of,
    stamp_day_prefix,
    stamp_to_instant,
    stamp_to_wallclock,
)
from snapmart.operators.checks import file_date_validation, snapshot_dates_summary
from snapmart.sources.raw import read_named

# Scheduled polls per day (one every four hours).
SLOTS_PER_DAY = 6
SLOT_HOURS = 24 // SLOTS_PER_DAY
# A day's scheduled transform runs at 00:00 UTC this many days after it.
RUN_LAG_DAYS = 2
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _tagged(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "*")


def snapshot_dates_per_table(raw_streams: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Per raw table and day: distinct polls and rows (repeats included)."""
    return _tagged(snapshot_dates_summary(raw_streams), "raw_streams").unionByName(
        _tagged(snapshot_dates_summary(raw_games), "raw_games")
    )


def file_date_report(raw_streams: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Per raw table and file day: rows, misdated rows and whether the day is ok."""
    cols = ["table_name", "file_date", "row_count", "bad_rows", "ok"]
    return (
        _tagged(file_date_validation(raw_streams), "raw_streams")
        .unionByName(_tagged(file_date_validation(raw_games), "raw_games"))
        .select(*cols)
    )


def duplicate_profile(raw_streams: DataFrame) -> DataFrame:
    """Per day: rows, distinct (id, stamp) pairs, repeats and pairs disagreeing on viewers.

    Two levels of aggregation, both hash aggregates: per pair, then per day.
    A pair conflicts when its rows hold more than one distinct viewer count,
    null counted as a value of its own.
    """
    v = F.col("viewer_count")
    per_pair = (
        raw_streams.select(snapshot_date_of("snapshot_datetime").alias("snapshot_date"), "id", "snapshot_datetime", v)
        .groupBy("snapshot_date", "id", "snapshot_datetime")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(v).alias("n_values"),
            F.min(v).alias("lo"),
            F.max(v).alias("hi"),
        )
    )
    conflicting = (F.col("lo") < F.col("hi")) | ((F.col("n_values") > 0) & (F.col("n_values") < F.col("n")))
    return (
        per_pair.groupBy("snapshot_date")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("pairs"),
            F.count(F.when(conflicting, F.lit(1))).alias("conflicting_pairs"),
        )
        .select(
            "snapshot_date",
            "row_count",
            "pairs",
            (F.col("row_count") - F.col("pairs")).alias("repeated_rows"),
            "conflicting_pairs",
        )
    )


def poll_coverage(raw_streams: DataFrame) -> DataFrame:
    """Per UTC day: polls, scheduled 4-hour slots filled and missing, extra polls."""
    polls = raw_streams.select("snapshot_datetime").where(F.col("snapshot_datetime").isNotNull()).distinct()
    wall = stamp_to_wallclock("snapshot_datetime")
    return (
        polls.select(
            stamp_day_prefix("snapshot_datetime").alias("snapshot_date"),
            "snapshot_datetime",
            F.floor(F.hour(wall) / SLOT_HOURS).alias("slot"),
        )
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("polls"), F.count_distinct("slot").alias("slots_filled"))
        .select(
            "snapshot_date",
            "polls",
            "slots_filled",
            (F.lit(SLOTS_PER_DAY) - F.col("slots_filled")).alias("slots_missing"),
            (F.col("polls") - F.col("slots_filled")).alias("extra_polls"),
        )
    )


def file_summary(df: DataFrame, table: str) -> DataFrame:
    """One row per raw file of one table: stamp, landing time, rows, distinct ids."""
    return (
        df.groupBy("source_file")
        .agg(
            F.min("snapshot_datetime").alias("snapshot_datetime"),
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .select(F.lit(table).alias("table_name"), "*")
    )


def raw_files(raw_streams: DataFrame, raw_games: DataFrame) -> DataFrame:
    """One row per landed raw file of either table."""
    return file_summary(raw_streams, "raw_streams").unionByName(file_summary(raw_games, "raw_games"))


def run_deadline_micros(stamp: str = "snapshot_datetime") -> F.Column:
    """Epoch microseconds of 00:00 UTC two days after a stamp's day."""
    day = F.to_date(stamp_day_prefix(stamp), "yyyyMMdd")
    return (F.unix_date(day) + F.lit(RUN_LAG_DAYS)).cast("bigint") * F.lit(_MICROS_PER_DAY)


def late_file_report(files: DataFrame) -> DataFrame:
    """Raw files that landed after their day's scheduled run had executed."""
    lateness = F.unix_micros("landed_at") - run_deadline_micros()
    return files.where(lateness > 0).select(
        "table_name",
        "source_file",
        stamp_day_prefix("snapshot_datetime").alias("snapshot_date"),
        "landed_at",
        F.floor(lateness / F.lit(_MICROS_PER_HOUR)).cast("bigint").alias("hours_late"),
    )


def late_share(raw_streams: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Per raw table and stamp day: rows, rows landed after the day's scheduled run, and their share."""

    def per_day(df: DataFrame, table: str) -> DataFrame:
        late = F.unix_micros("landed_at") > run_deadline_micros()
        return (
            df.select(stamp_day_prefix("snapshot_datetime").alias("snapshot_date"), late.alias("late"))
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"))
            .select(
                F.lit(table).alias("table_name"),
                "snapshot_date",
                "row_count",
                "late_rows",
                (F.col("late_rows") / F.col("row_count")).alias("late_share"),
            )
        )

    return per_day(raw_streams, "raw_streams").unionByName(per_day(raw_games, "raw_games"))


def landing_report(files: DataFrame, *keep: str) -> DataFrame:
    """Per raw file: rows, repeated rows, landing time and delay after its stamp."""
    delay = F.unix_seconds("landed_at") - F.unix_seconds(stamp_to_instant("snapshot_datetime"))
    return files.select(
        "table_name",
        "source_file",
        "row_count",
        (F.col("row_count") - F.col("distinct_ids")).alias("repeated_rows"),
        "landed_at",
        delay.cast("bigint").alias("delay_seconds"),
        *keep,
    )


def fact_repeats(fact: DataFrame) -> DataFrame:
    """Per fact day: rows, distinct rows and exact repeats."""
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("snapshot_date")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            "snapshot_date",
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        )
    )


def stamp_round_trip(raw_streams: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Every distinct stamp with its typed date key, UTC wall clock and re-formatted text."""
    stamps = (
        raw_streams.select("snapshot_datetime")
        .unionByName(raw_games.select("snapshot_datetime"))
        .where(F.col("snapshot_datetime").isNotNull())
        .distinct()
    )
    return stamps.select(
        "snapshot_datetime",
        stamp_to_wallclock("snapshot_datetime").alias("snapshot_ts"),
        date_key_to_long(stamp_day_prefix("snapshot_datetime")).alias("snapshot_date"),
    ).withColumn("formatted", format_stamp("snapshot_ts"))


def started_at_values(raw_streams: DataFrame) -> DataFrame:
    """Every distinct start text (null included) with its parsed wall clock."""
    return (
        raw_streams.select("started_at")
        .distinct()
        .select("started_at", parse_started_at("started_at").alias("started_ts"))
    )


# --- jobs over a folder of tables -----------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, tables_dir, "raw_streams"), read_named(spark, tables_dir, "raw_games")


def distinct_snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days present in each raw table, with their polls and rows."""
    return snapshot_dates_per_table(*_raw(spark, tables_dir))


def validate_snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file day: whether every row's stamp date equals the file's date."""
    return file_date_report(*_raw(spark, tables_dir))


def raw_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: raw repeats and repeats disagreeing on viewer count."""
    return duplicate_profile(read_named(spark, tables_dir, "raw_streams"))


def snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: which scheduled polls produced a snapshot, and extra polls."""
    return poll_coverage(read_named(spark, tables_dir, "raw_streams"))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that landed after their day's scheduled run."""
    return late_file_report(raw_files(*_raw(spark, tables_dir)))


def fact_duplicate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact day: rows loaded more than once."""
    return fact_repeats(read_named(spark, tables_dir, "streams_fct"))


def parse_snapshot_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stamp as date key and UTC wall clock, and back."""
    return stamp_round_trip(*_raw(spark, tables_dir))


def parse_started_at_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broadcast start text as the stored wall clock."""
    return started_at_values(read_named(spark, tables_dir, "raw_streams"))


def late_rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and day, how much of the day its scheduled run could not see."""
    return late_share(*_raw(spark, tables_dir))
