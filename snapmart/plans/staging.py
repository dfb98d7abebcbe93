"""Staging: from raw snapshots to one deduplicated file set per day and table.

Three staged tables come out of the raw zone, each partitioned by the day
text ``snapshot_date``:

* games: per day and category, the whole row of the latest poll (greatest
  stamp, ties to the earliest arrival);
* streams_fct: one row per broadcast per poll, the first-arrived copy of
  repeated observations;
* streamers: per day and streamer, the whole identity row of the latest
  remaining observation.

All requested days are scanned as one plan. Every day is checked for
presence and correct dating before anything is written, and a rerun of a day
replaces only that day's partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.stamps import snapshot_date_of
from snapmart.operators.checks import validate_tables, validation_rows
from snapmart.operators.dedup import keep_first, latest_per_key
from snapmart.session import run_together
from snapmart.schemas import (
    RAW_GAMES,
    RAW_STREAMS,
    STAGED_GAMES,
    STAGED_STREAMERS,
    STAGED_STREAMS_FCT,
)
from snapmart.sources.raw import read_table, scan_by_date
from snapmart.sources.sinks import write_daily_partition

OBSERVATION_KEY = ("id", "snapshot_datetime")
# Rows of streams that a task sorts at once, in about 250 MB of memory.
ROWS_PER_TASK = 500_000


# --- pure transforms -------------------------------------------------------


def with_snapshot_date(df: DataFrame, stamp: str = "snapshot_datetime") -> DataFrame:
    """Add the day text of each row's stamp as ``snapshot_date``."""
    return df.withColumn("snapshot_date", snapshot_date_of(stamp))


def enough_tasks(rows: DataFrame) -> list[int]:
    """The number of tasks to deal ``rows`` to, for ``repartition``; none if the session's own number will do.

    A task then has no more rows in a large table than in a small one.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return [tasks] if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def observations(raw_streams: DataFrame, cluster_by: Sequence[str] = (), per: Sequence[str] = ()) -> DataFrame:
    """Raw streams without repeats: one row per (id, stamp), the earliest arrival.

    With ``per``, for each value of these columns by itself.

    ``cluster_by`` (a subset of the key, e.g. ``["id"]``) hash-partitions the
    rows once so that a later aggregation on those columns reuses the
    partitioning instead of shuffling again.
    """
    if cluster_by:
        raw_streams = raw_streams.repartition(*enough_tasks(raw_streams), *cluster_by)
    return keep_first(raw_streams, [*per, *OBSERVATION_KEY])


def by_day(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt to tasks by ranges of days and, within a day, of ``key``.

    One shuffle then serves both an operator on groups within a day and ``key``
    and the writing of day folders, as a task holds few days. Large days are
    split, and tasks have the same size.
    """
    rows = rows if "snapshot_date" in rows.columns else with_snapshot_date(rows)
    tasks = enough_tasks(rows)
    # Polls of one broadcast repeat its texts; side by side, they take far less room in the shuffle.
    return rows.sortWithinPartitions(key).repartitionByRange(*tasks, "snapshot_date", key)


def daily_observations(raw_streams: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """``observations`` of rows dealt by day and broadcast, ready to be written by day."""
    return keep_first(raw_streams, [*per, "snapshot_date", *OBSERVATION_KEY])


def staged_games(raw_games: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per day (and ``per`` column) and category, the latest row, projected to the staged columns."""
    rows = raw_games if "snapshot_date" in raw_games.columns else with_snapshot_date(raw_games)
    latest = latest_per_key(rows, [*per, "snapshot_date", "id"])
    return latest.select(F.col("id").alias("game_id"), "name", "box_art_url", "snapshot_date", *per)


def staged_streamers(deduped_streams: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Per day (and ``per`` column) and streamer, the latest identity row among deduplicated observations."""
    rows = deduped_streams if "snapshot_date" in deduped_streams.columns else with_snapshot_date(deduped_streams)
    latest = latest_per_key(rows, [*per, "snapshot_date", "user_id"])
    return latest.select("user_id", "user_login", "user_name", "snapshot_date", *per)


def staged_streams_fct(deduped_streams: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicated observations projected to the staged fact columns (and ``per``)."""
    rows = deduped_streams if "snapshot_date" in deduped_streams.columns else with_snapshot_date(deduped_streams)
    return rows.select(
        F.col("id").alias("stream_id"),
        "user_id",
        "game_id",
        "snapshot_date",
        "snapshot_datetime",
        "viewer_count",
        "title",
        "started_at",
        "language",
        "tags",
        "is_mature",
        *per,
    )


def staged_observations(staged_fct: DataFrame) -> DataFrame:
    """Staged fact rows as observations (one per broadcast and poll) for the reports."""
    return staged_fct.withColumnRenamed("stream_id", "id")


# --- staged zone -----------------------------------------------------------

# What the staged streamers and facts, and the order of arrival, need of a raw row.
STREAM_COLUMNS = (
    "id", "user_id", "user_login", "user_name", "game_id", "snapshot_date", "snapshot_datetime", "viewer_count",
    "title", "started_at", "language", "tags", "is_mature", "_seq",
)

STAGED_TABLES = {
    "games": STAGED_GAMES,
    "streamers": STAGED_STREAMERS,
    "streams_fct": STAGED_STREAMS_FCT,
}


@dataclass(frozen=True)
class Zones:
    """Where a transform reads raw data and keeps its staged tables.

    ``raw_streams`` and ``raw_games`` are raw tables or raw zone folders;
    ``day_partitioned`` tells that they are laid out in ``snapshot_date=``
    folders. ``staged`` is the root of the staged zone. ``file_prefixes``
    gives, per raw table, the text its ``source_file`` names start with
    before the stamp, which lets the dating guard prune a flat raw table.
    """

    raw_streams: str
    raw_games: str
    staged: str
    day_partitioned: bool = False
    file_prefixes: tuple[tuple[str, str], ...] = ()

    def file_prefix(self, table: str) -> str | None:
        return dict(self.file_prefixes).get(table)

    def staged_path(self, table: str) -> str:
        return f"{self.staged.rstrip('/')}/{table}"


def read_staged(spark: SparkSession, zones: Zones, table: str, days: Sequence[str] | None = None) -> DataFrame:
    """A staged table, optionally pruned to some days (partition pruning)."""
    df = read_table(spark, zones.staged_path(table), STAGED_TABLES[table])
    if days is not None:
        df = df.where(F.col("snapshot_date").isin(sorted(set(days))))
    return df


def scan_raw(spark: SparkSession, zones: Zones, table: str, days: Sequence[str]) -> DataFrame:
    """The raw rows of some days of ``raw_streams`` or ``raw_games``."""
    path, schema = (zones.raw_streams, RAW_STREAMS) if table == "raw_streams" else (zones.raw_games, RAW_GAMES)
    return scan_by_date(spark, path, days, schema, day_partitioned=zones.day_partitioned, require=False)


def validation_scan(spark: SparkSession, zones: Zones, table: str, days: Sequence[str]) -> DataFrame:
    """The stamp and file columns of every raw row stamped on, or landed in a file of, ``days``."""
    path, schema = (zones.raw_streams, RAW_STREAMS) if table == "raw_streams" else (zones.raw_games, RAW_GAMES)
    if zones.day_partitioned:
        schema = T.StructType(schema.fields + [T.StructField("snapshot_date", T.StringType(), True)])
    return validation_rows(read_table(spark, path, schema), days, file_prefix=zones.file_prefix(table))


def stage_days(
    spark: SparkSession,
    zones: Zones,
    days: Sequence[str],
    tables: Sequence[str] = ("games", "streamers", "streams_fct"),
    *,
    raw_streams: DataFrame | None = None,
    raw_games: DataFrame | None = None,
    validated: bool = False,
) -> None:
    """Stage ``days`` into the staged zone, validating every day first.

    ``raw_streams`` / ``raw_games`` may be given to stage from a chosen subset
    of the landed rows (for instance only the files visible at some time);
    otherwise the raw zone is scanned for the days. ``validated`` tells that
    the caller has already checked the given rows for presence and dating.
    """
    days = sorted(set(days))
    want_games = "games" in tables
    want_streams = any(t in tables for t in ("streamers", "streams_fct"))
    games = streams = None
    checks = {}
    if want_games:
        games = raw_games if raw_games is not None else scan_raw(spark, zones, "raw_games", days)
        checks["raw_games"] = games if raw_games is not None else validation_scan(spark, zones, "raw_games", days)
    if want_streams:
        streams = raw_streams if raw_streams is not None else scan_raw(spark, zones, "raw_streams", days)
        checks["raw_streams"] = streams if raw_streams is not None else validation_scan(spark, zones, "raw_streams", days)
    if checks and not validated:
        validate_tables(checks, days)

    several = len(days) > 1

    def write_games() -> None:
        write_daily_partition(staged_games(games), zones.staged_path("games"), several_days=several)

    def write_streams() -> None:
        deduped = daily_observations(by_day(streams.select(*(c for c in STREAM_COLUMNS if c in streams.columns)), "id"))
        both = "streamers" in tables and "streams_fct" in tables
        if both:
            # One deduplicated input feeds two outputs; keep it for the second write.
            deduped = deduped.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if "streams_fct" in tables:
                write_daily_partition(staged_streams_fct(deduped), zones.staged_path("streams_fct"), newest_first=True, several_days=False)
            if "streamers" in tables:
                write_daily_partition(staged_streamers(deduped), zones.staged_path("streamers"), several_days=several)
        finally:
            if both:
                deduped.unpersist()

    # All days are validated above; the games and streams outputs are independent.
    run_together(*([write_games] if want_games else []), *([write_streams] if want_streams else []))


# --- jobs over a folder of tables -----------------------------------------

# Days read by the date-scan job.
SCAN_DAYS = ("20260205", "20260214", "20260227")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw streams without page-overlap repeats, every raw column kept."""
    return observations(read_table(spark, f"{tables_dir.rstrip('/')}/raw_streams.parquet", RAW_STREAMS))


def scan_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw stream rows of three chosen days; a day without rows is an error."""
    return scan_by_date(
        spark, f"{tables_dir.rstrip('/')}/raw_streams.parquet", list(SCAN_DAYS), RAW_STREAMS, label="raw_streams"
    )
