"""The daily transform: stage raw days, upsert both dimensions, load the fact.

One call processes a whole list of days as one set of Spark plans (not a
loop of per-day jobs):

1. every requested day is scanned, checked for presence and dating, and
   only then staged (all days or none are written);
2. each dimension gets one net update folded over the staged days, merged
   and committed once;
3. the fact rows of the days are appended, or in replace mode overwrite
   exactly those days' partitions.

The three tables are written by concurrent Spark jobs, since none reads
another's output.

Rerunning a range in replace mode converges to the same tables as a clean
run, whatever an earlier interrupted run had written: staging overwrites the
days' partitions, the fold is idempotent, and fact days are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from snapmart.functions.dates import process_dates
from snapmart.plans.loading import APPEND, load_fact_days, upsert_dimension_days
from snapmart.plans.staging import Zones, stage_days
from snapmart.session import run_together
from snapmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TransformResult:
    days: list[str]
    fact_mode: str


def run_transform(
    spark: SparkSession,
    zones: Zones,
    warehouse: Warehouse,
    days: Sequence[str],
    *,
    fact_mode: str = APPEND,
    newer_by: str | None = None,
) -> TransformResult:
    """Stage ``days``, upsert ``games_dim`` and ``streamers_dim``, load ``streams_fct``."""
    days = sorted(set(days))
    stage_days(spark, zones, days)
    # The three tables are independent: their jobs run side by side.
    run_together(
        lambda: upsert_dimension_days(spark, zones, warehouse, "games_dim", days, newer_by=newer_by),
        lambda: upsert_dimension_days(spark, zones, warehouse, "streamers_dim", days, newer_by=newer_by),
        lambda: load_fact_days(spark, zones, warehouse, days, mode=fact_mode),
    )
    return TransformResult(days, fact_mode)


def run_requested(
    spark: SparkSession,
    zones: Zones,
    warehouse: Warehouse,
    *,
    start_date: str | int | date | None = None,
    end_date: str | int | date | None = None,
    as_of: datetime | date | None = None,
    fact_mode: str = APPEND,
) -> TransformResult:
    """The transform entry point with run parameters.

    Both bounds given: that inclusive range (reversed or unparsable bounds
    fail before anything is read). Otherwise the single day two days before
    ``as_of``, the execution time.
    """
    days = process_dates(start_date, end_date, as_of=as_of)
    return run_transform(spark, zones, warehouse, days, fact_mode=fact_mode)
