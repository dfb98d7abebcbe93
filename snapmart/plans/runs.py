"""Requested transform runs: which days each processes, what they miss, and
replays of the runs as production executed them.

``resolved_runs`` applies the run-date rules to a whole table of requests
with Spark columns: execution time (a scheduled run executes a day after its
logical date), default day two days before execution, strict bounds and an
error reason for every invalid request. Expanding ranges into days is an
``explode`` of a date ``sequence`` with an explicit one-day step.

``replay_scheduled_runs`` replays the scheduled runs as one set of plans: the
raw rows are joined to the run that processes their day and kept only if
they had landed when it executed. Runs whose day had no visible raw data
fail and write nothing; the others are staged, upserted (in run order, which
is ascending day order) and appended together.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.dates import (
    bound_to_date,
    day_spine,
    default_process_day,
    execution_time,
)
from snapmart.functions.stamps import day_text, file_date_of
from snapmart.operators.checks import day_status
from snapmart.plans.loading import REPLACE, load_fact_days, refold_dimension_days, upsert_dimension_days
from snapmart.plans.quality import late_file_report, raw_files
from snapmart.plans.staging import Zones, scan_raw, stage_days
from snapmart.plans.transform import run_requested
from snapmart.plans.workspace import open_workspace
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.session import run_together
from snapmart.sources.raw import read_named, read_table
from snapmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Execution time of the parameterless daily run.
DEFAULT_RUN_AT = datetime(2026, 2, 20, tzinfo=timezone.utc)
# Bounds of the manual backfill run.
MANUAL_RANGE = ("20260211", "20260213")


def resolved_runs(runs: DataFrame) -> DataFrame:
    """Each request with its execution time, range, validity and reason."""
    executed = execution_time("run_type", "logical_date")
    has_bounds = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    lo, hi = bound_to_date("start_date"), bound_to_date("end_date")
    default_day = F.to_date(default_process_day(executed), "yyyyMMdd")
    reason = (
        F.when(~has_bounds, F.lit(None))
        .when(lo.isNull(), F.concat(F.lit("start_date is not yyyyMMdd: "), F.col("start_date")))
        .when(hi.isNull(), F.concat(F.lit("end_date is not yyyyMMdd: "), F.col("end_date")))
        .when(hi < lo, F.lit("end_date is before start_date"))
    )
    return runs.select(
        "run_id",
        "run_type",
        "logical_date",
        "start_date",
        "end_date",
        executed.alias("executed_at"),
        F.when(has_bounds, lo).otherwise(default_day).alias("first_day"),
        F.when(has_bounds, hi).otherwise(default_day).alias("last_day"),
        reason.alias("invalid_reason"),
    )


def run_days(runs: DataFrame) -> DataFrame:
    """One row per (run_id, process_date) of the valid requests."""
    valid = resolved_runs(runs).where(F.col("invalid_reason").isNull())
    return valid.select(
        "run_id",
        "run_type",
        "executed_at",
        F.explode(F.transform(day_spine(F.col("first_day"), F.col("last_day")), day_text)).alias("process_date"),
    )


def days_present(raw: DataFrame) -> DataFrame:
    """Distinct stamp days of a raw table (text before the first underscore)."""
    return raw.select(F.substring_index("snapshot_datetime", "_", 1).alias("process_date")).distinct()


def missing_run_days(requested: DataFrame, raw_streams: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Requested (run, day) pairs without rows in a raw table, per table."""
    def missing(raw: DataFrame, table: str) -> DataFrame:
        return requested.join(days_present(raw), "process_date", "left_anti").select(
            "run_id", "process_date", F.lit(table).alias("table_name")
        )

    return missing(raw_streams, "raw_streams").unionByName(missing(raw_games, "raw_games"))


@dataclass(frozen=True)
class ReplayResult:
    processed_days: list[str]
    failed_runs: list[tuple[str, str]]  # (run_id, day)


def replay_scheduled_runs(spark: SparkSession, zones: Zones, warehouse: Warehouse, runs: DataFrame) -> ReplayResult:
    """Replay scheduled runs, each seeing only raw files landed by its execution.

    Every run appends its rows, also where two runs process the same day. Runs
    are replayed together up to the first that repeats a day, so the order in
    which they reach the dimensions stays.
    """
    scheduled = (
        run_days(runs.where(F.col("run_type") == "scheduled"))
        .select("run_id", "executed_at", "process_date", F.concat_ws("@", "process_date", "run_id").alias("run_day"))
        .dropDuplicates(["run_day"])
    )
    # The run log holds one row per requested run: a small, bounded table.
    together: list[dict[str, Row]] = []
    for run in scheduled.orderBy("executed_at", "run_day").collect():
        if not together or run["process_date"] in together[-1]:
            together.append({})
        together[-1][run["process_date"]] = run
    processed, failed = set(), []
    for runs_by_day in together:
        part = scheduled.where(F.col("run_day").isin([run["run_day"] for run in runs_by_day.values()]))
        run_of_day = {day: run["run_id"] for day, run in runs_by_day.items()}
        result = _replay_together(spark, zones, warehouse, part, run_of_day)
        processed.update(result.processed_days)
        failed += result.failed_runs
    return ReplayResult(sorted(processed), failed)


def _replay_together(
    spark: SparkSession, zones: Zones, warehouse: Warehouse, scheduled: DataFrame, run_of_day: dict[str, str]
) -> ReplayResult:
    """Replay runs that each process another day, as one set of plans."""
    days = sorted(run_of_day)
    cutoff = scheduled.select(F.col("process_date").alias("snapshot_date"), "executed_at")

    def visible(table: str) -> DataFrame:
        rows = scan_raw(spark, zones, table, days)
        return rows.join(cutoff, "snapshot_date").where(F.col("landed_at") <= F.col("executed_at")).drop("executed_at")

    streams, games = visible("raw_streams"), visible("raw_games")
    # Presence and dating of each run's visible rows, for all runs in one aggregate.
    status = day_status({"raw_streams": streams, "raw_games": games})
    reasons = {}
    for day in days:
        if any(status[t].get(day) for t in status):
            reasons[day] = "rows stamped with another date"
        elif any(day not in status[t] for t in status):
            reasons[day] = "no landed raw data"
    ok = [d for d in days if d not in reasons]
    failed = [(run_of_day[day], day) for day in days if day in reasons]
    for run_id, day in failed:
        log.warning("scheduled run %s failed for day %s: %s", run_id, day, reasons[day])
    if ok:
        file_day = F.coalesce(file_date_of("source_file"), F.col("snapshot_date"))
        keep = F.col("snapshot_date").isin(ok) & file_day.isin(ok)
        stage_days(spark, zones, ok, raw_streams=streams.where(keep), raw_games=games.where(keep), validated=True)
        run_together(
            lambda: upsert_dimension_days(spark, zones, warehouse, "games_dim", ok),
            lambda: upsert_dimension_days(spark, zones, warehouse, "streamers_dim", ok),
            lambda: load_fact_days(spark, zones, warehouse, ok),
        )
    return ReplayResult(ok, failed)


def repair_late(spark: SparkSession, zones: Zones, warehouse: Warehouse) -> list[str]:
    """Reprocess every day with a late raw file from all its rows.

    The days are restaged, their fact partitions replaced, and the keys they
    hold refolded from all staged days, so a repaired old day never moves a key
    back from values a later day already set.
    """
    raw_s = read_table(spark, zones.raw_streams, RAW_STREAMS)
    raw_g = read_table(spark, zones.raw_games, RAW_GAMES)
    late = late_file_report(raw_files(raw_s, raw_g)).select("snapshot_date").distinct().collect()
    days = sorted(r[0] for r in late)
    if days:
        stage_days(spark, zones, days)
        run_together(
            lambda: refold_dimension_days(spark, zones, warehouse, "games_dim", days),
            lambda: refold_dimension_days(spark, zones, warehouse, "streamers_dim", days),
            lambda: load_fact_days(spark, zones, warehouse, days, mode=REPLACE),
        )
    return days


# --- jobs over a folder of tables -----------------------------------------


def process_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested run resolved into the days it processes."""
    return run_days(read_named(spark, tables_dir, "transform_runs")).select("run_id", "process_date")


def invalid_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested runs that would fail before reading, with the reason."""
    return (
        resolved_runs(read_named(spark, tables_dir, "transform_runs"))
        .where(F.col("invalid_reason").isNotNull())
        .select("run_id", "start_date", "end_date", F.col("invalid_reason").alias("reason"))
    )


def require_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested days of valid runs with no landed data, per raw table."""
    requested = run_days(read_named(spark, tables_dir, "transform_runs"))
    return missing_run_days(
        requested,
        read_named(spark, tables_dir, "raw_streams"),
        read_named(spark, tables_dir, "raw_games"),
    )


def default_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameterless daily run executing at 2026-02-20 00:00 UTC; returns games_dim."""
    ws = open_workspace(spark, tables_dir, "default_daily_run")
    run_requested(spark, ws.zones, ws.warehouse, as_of=DEFAULT_RUN_AT)
    return ws.dimension("games_dim")


def backfill_manual_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manual run over an explicit range; returns streamers_dim."""
    ws = open_workspace(spark, tables_dir, "backfill_manual_range")
    run_requested(spark, ws.zones, ws.warehouse, start_date=MANUAL_RANGE[0], end_date=MANUAL_RANGE[1])
    return ws.dimension("streamers_dim")


def scheduled_runs_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after replaying the scheduled runs as they executed."""
    ws = open_workspace(spark, tables_dir, "scheduled_runs_replay")
    replay_scheduled_runs(spark, ws.zones, ws.warehouse, ws.table("transform_runs"))
    return ws.fact()


def repair_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after the scheduled replay and a repair of every late day."""
    ws = open_workspace(spark, tables_dir, "repair_late_days")
    replay_scheduled_runs(spark, ws.zones, ws.warehouse, ws.table("transform_runs"))
    repair_late(spark, ws.zones, ws.warehouse)
    return ws.fact()

