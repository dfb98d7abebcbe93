"""Running requested transforms and logging what each of them did.

Every requested run is resolved into its days and sees only the raw files
that had landed when it executed. A run fails, and writes nothing, if one of
its days has no file of streams or of games by then. The log has one row per
run, failed and invalid ones included.

The runs are computed together. Raw rows meet the runs that process their
day, so each run has its own staged folders (``run_id=``), although all of
them come out of one plan. Its facts are appended, also where an earlier run
loaded the same day. Upserting the runs one after the other leaves, per key
and column, the last non-null value in the order of runs and days, which one
aggregation finds. A key is new in the first run that brings it, if the
stored dimension doesn't have it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.operators.merge import fold_updates
from snapmart.plans.loading import DIMENSIONS, retype_fact
from snapmart.plans.runs import resolved_runs, run_days
from snapmart.plans.staging import (
    STAGED_TABLES,
    STREAM_COLUMNS,
    Zones,
    by_day,
    daily_observations,
    scan_raw,
    staged_games,
    staged_streamers,
    staged_streams_fct,
)
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.session import run_together, shared_root
from snapmart.sources.raw import read_table
from snapmart.sources.sinks import write_partitions
from snapmart.sources.warehouse import Warehouse

RUN_FOLDERS = ["run_id", "snapshot_date"]
# Orders staged rows as the runs that staged them would have upserted them.
RUN_ORDER = ("executed_at", "run_id", "snapshot_date")


def landed_files(spark: SparkSession, zones: Zones) -> DataFrame:
    """Each landed file: ``table_name``, ``process_date``, ``source_file`` and ``landed_at``."""
    tables = (("raw_streams", zones.raw_streams, RAW_STREAMS), ("raw_games", zones.raw_games, RAW_GAMES))
    files = [
        read_table(spark, path, schema)
        .groupBy(F.substring_index("snapshot_datetime", "_", 1).alias("process_date"), "source_file")
        .agg(F.min("landed_at").alias("landed_at"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, path, schema in tables
    ]
    return files[0].unionByName(files[1])


def run_outcomes(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Per run: ``executed_at``, ``status``, and the visible ``stream_files`` and ``game_files`` of its days."""
    days = run_days(runs).select("run_id", "executed_at", "process_date").distinct()
    seen = days.join(files, "process_date", "left").withColumn("visible", F.col("landed_at") <= F.col("executed_at"))
    count = lambda table: F.count_if(F.col("visible") & (F.col("table_name") == table))
    per_day = seen.groupBy("run_id", "process_date").agg(
        count("raw_streams").alias("stream_files"), count("raw_games").alias("game_files")
    )
    per_run = per_day.groupBy("run_id").agg(
        F.min(F.least("stream_files", "game_files")).alias("fewest"),
        F.sum("stream_files").alias("stream_files"),
        F.sum("game_files").alias("game_files"),
    )
    status = F.when(F.col("fewest").isNull(), "invalid").when(F.col("fewest") == 0, "failed").otherwise("succeeded")
    return (
        resolved_runs(runs)
        .select("run_id", "executed_at")
        .join(per_run, "run_id", "left")
        .select("run_id", "executed_at", status.alias("status"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("stream_files", "game_files")))
    )


def stage_runs(spark: SparkSession, zones: Zones, run_day_rows: DataFrame, days: list[str]) -> None:
    """Write the staged folders of every run, each from the rows that it could see."""

    def visible(rows: DataFrame) -> DataFrame:
        return rows.join(run_day_rows, "snapshot_date").where(F.col("landed_at") <= F.col("executed_at")).drop("landed_at", "executed_at")

    per = ["run_id"]
    # Rows are shuffled before they meet their runs, so once each, however many runs see them.
    rows = by_day(scan_raw(spark, zones, "raw_streams", days).select(*STREAM_COLUMNS, "landed_at"), "id")
    streams = daily_observations(visible(rows), per).persist(StorageLevel.MEMORY_AND_DISK)
    games = staged_games(visible(scan_raw(spark, zones, "raw_games", days)), per)

    def write_streams() -> None:
        write_partitions(staged_streams_fct(streams, per), zones.staged_path("streams_fct"), RUN_FOLDERS, rebalance=False)
        write_partitions(staged_streamers(streams, per), zones.staged_path("streamers"), RUN_FOLDERS)

    try:
        run_together(write_streams, lambda: write_partitions(games, zones.staged_path("games"), RUN_FOLDERS))
    finally:
        streams.unpersist()


def read_staged_runs(spark: SparkSession, zones: Zones, table: str) -> DataFrame:
    """A staged table with the ``run_id`` of each row."""
    return read_table(spark, zones.staged_path(table), T.StructType([*STAGED_TABLES[table], T.StructField("run_id", T.StringType())]))


def run_requests(spark: SparkSession, zones: Zones, warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Execute all requested runs on the landed zone and the warehouse; returns their log."""
    shared_root(spark)
    outcomes = run_outcomes(runs, landed_files(spark, zones)).checkpoint()
    succeeded = outcomes.where("status = 'succeeded'").select("run_id")
    # One row for each day of a requested run: few, however large the tables are.
    run_day_rows = (
        run_days(runs)
        .join(succeeded, "run_id", "left_semi")
        .select("run_id", "executed_at", F.col("process_date").alias("snapshot_date"))
        .distinct()
    )
    days = sorted({r["snapshot_date"] for r in run_day_rows.collect()})
    nothing = F.lit(0).cast("bigint")
    if not days:
        return outcomes.select("*", *(nothing.alias(c) for c in ("fact_rows", "new_streamers", "new_games")))
    stage_runs(spark, zones, F.broadcast(run_day_rows), days)

    facts = read_staged_runs(spark, zones, "streams_fct")
    counts = [facts.groupBy("run_id").agg(F.count("*").alias("fact_rows"))]
    updates = {}
    for name, (staged_table, key, values) in DIMENSIONS.items():
        rows = read_staged_runs(spark, zones, staged_table).join(F.broadcast(outcomes.select("run_id", "executed_at")), "run_id")
        rows = rows.withColumn("run_order", F.struct(*RUN_ORDER))
        updates[name] = fold_updates(rows, key, values, "run_order").withColumn("last_updated_date", F.col("run_order.snapshot_date"))
        known = warehouse.read(name).select(F.col(key).alias("known"))
        first = rows.groupBy(key).agg(F.min("run_order").alias("first")).join(known, F.col(key).eqNullSafe(F.col("known")), "left_anti")
        counts.append(first.groupBy("first.run_id").agg(F.count("*").alias(f"new_{staged_table}")))
    log = outcomes
    for count in counts:
        log = log.join(count, "run_id", "left")
    # Counted before the dimensions change.
    log = log.select(*outcomes.columns, *(F.coalesce(c, nothing).alias(c) for c in ("fact_rows", "new_streamers", "new_games"))).checkpoint()
    run_together(
        lambda: warehouse.append("streams_fct", retype_fact(facts)),
        *(lambda n=n, u=u: warehouse.upsert(n, u, DIMENSIONS[n][1], unique=True) for n, u in updates.items()),
    )
    return log
