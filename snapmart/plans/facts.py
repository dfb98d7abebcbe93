"""Fact jobs: loading, backfilling, reloading and repairing ``streams_fct``,
and reading facts with their dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.dates import date_range
from snapmart.operators.dedup import distinct_rows
from snapmart.plans.dimensions import SPAN, UPSERT_DAY, span_days
from snapmart.plans.loading import REPLACE, load_fact_days, retype_fact, upsert_dimension_days
from snapmart.plans.quality import fact_repeats
from snapmart.plans.staging import read_staged, stage_days
from snapmart.plans.transform import run_transform
from snapmart.plans.workspace import Workspace, open_workspace
from snapmart.session import run_together

# Days reloaded (twice) in replace mode after a backfill.
RELOAD_RANGE = ("20260210", "20260212")


def with_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join dimension attributes onto facts by key.

    Spark broadcasts the dimension if its size in bytes allows it, and splits
    a hot key (one category holds a tenth of the facts) otherwise.
    """
    return facts.join(dim, key, "left")


def dedupe_fact_days(ws: Workspace) -> list[int]:
    """Keep one copy of exactly repeated fact rows, rewriting only affected days."""
    fact = ws.fact()
    days = [r[0] for r in fact_repeats(fact).where(F.col("repeated_rows") > 0).select("snapshot_date").collect()]
    if days:
        repaired = distinct_rows(fact.where(F.col("snapshot_date").isin(days)))
        # The rewrite reads the partitions it replaces: materialise the repaired
        # rows in the shared checkpoint folder first, so the overwrite no longer
        # depends on the files it deletes.
        ws.warehouse.replace_partitions("streams_fct", repaired.checkpoint(eager=True).hint("rebalance", "snapshot_date"))
    return days


def partition_layout(fact: DataFrame) -> DataFrame:
    """Per fact day: data files and rows, to keep the file count of each day in check."""
    return (
        fact.select("snapshot_date", F.input_file_name().alias("file"))
        .groupBy("snapshot_date")
        .agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("row_count"))
    )


# --- jobs over a folder of tables -----------------------------------------


def stage_streams_fct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the span's observations; returns the staged fact folder read back."""
    ws = open_workspace(spark, tables_dir, "stage_streams_fct", seed=())
    stage_days(spark, ws.zones, span_days(), ("streams_fct",))
    return read_staged(spark, ws.zones, "streams_fct")


def load_streams_fct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one day and append its retyped rows to the fact table."""
    ws = open_workspace(spark, tables_dir, "load_streams_fct", seed=("streams_fct",))
    stage_days(spark, ws.zones, [UPSERT_DAY], ("streams_fct",))
    load_fact_days(spark, ws.zones, ws.warehouse, [UPSERT_DAY])
    return ws.fact()


def backfill_streams_fct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the span and append it to the fact table."""
    ws = open_workspace(spark, tables_dir, "backfill_streams_fct", seed=("streams_fct",))
    stage_days(spark, ws.zones, span_days(), ("streams_fct",))
    load_fact_days(spark, ws.zones, ws.warehouse, span_days())
    return ws.fact()


def reload_days_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the span, then reload some days twice in replace mode."""
    ws = open_workspace(spark, tables_dir, "reload_days_replace", seed=("streams_fct",))
    stage_days(spark, ws.zones, span_days(), ("streams_fct",))
    load_fact_days(spark, ws.zones, ws.warehouse, span_days())
    days = date_range(*RELOAD_RANGE)
    for _ in range(2):
        stage_days(spark, ws.zones, days, ("streams_fct",))
        load_fact_days(spark, ws.zones, ws.warehouse, days, mode=REPLACE)
    return ws.fact()


def dedupe_streams_fct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a doubled load: one copy of every exactly repeated fact row."""
    ws = open_workspace(spark, tables_dir, "dedupe_streams_fct", seed=("streams_fct",))
    dedupe_fact_days(ws)
    return ws.fact()


def fact_with_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span facts with streamer and category attributes of the backfilled dimensions."""
    ws = open_workspace(spark, tables_dir, "fact_with_dims", seed=("games_dim", "streamers_dim"))
    days = span_days()
    stage_days(spark, ws.zones, days)
    run_together(
        lambda: upsert_dimension_days(spark, ws.zones, ws.warehouse, "games_dim", days),
        lambda: upsert_dimension_days(spark, ws.zones, ws.warehouse, "streamers_dim", days),
    )
    facts = retype_fact(read_staged(spark, ws.zones, "streams_fct", days))
    streamers = ws.dimension("streamers_dim").select("user_id", "user_login", "user_name")
    games = ws.dimension("games_dim").select("game_id", F.col("name").alias("game_name"))
    joined = with_dimension(with_dimension(facts, streamers, "user_id"), games, "game_id")
    return joined.select(
        "stream_id",
        "snapshot_datetime",
        "snapshot_date",
        "user_id",
        "user_login",
        "user_name",
        "game_id",
        "game_name",
        "viewer_count",
    )


def fact_dim_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a full backfill: fact keys missing from their dimension, with fact row counts."""
    ws = open_workspace(spark, tables_dir, "fact_dim_orphans")
    run_transform(spark, ws.zones, ws.warehouse, date_range(*SPAN))
    fact = ws.fact()

    def orphans(key: str, dim: DataFrame, name: str) -> DataFrame:
        used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        return used.join(dim.select(key), key, "left_anti").select(
            F.lit(name).alias("dimension"), F.col(key).alias("key"), "fact_rows"
        )

    return orphans("user_id", ws.dimension("streamers_dim"), "streamers_dim").unionByName(
        orphans("game_id", ws.dimension("games_dim"), "games_dim")
    )


def fact_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows per fact day after backfilling the span into the stored fact table."""
    ws = open_workspace(spark, tables_dir, "fact_partition_layout", seed=("streams_fct",))
    stage_days(spark, ws.zones, span_days(), ("streams_fct",))
    load_fact_days(spark, ws.zones, ws.warehouse, span_days())
    return partition_layout(ws.warehouse.read("streams_fct"))
