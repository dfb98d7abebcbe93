"""Loading staged days into the warehouse: dimension upserts and fact loads.

A dimension update for several days is folded into one net update (latest
non-null value per key and column) and merged with one full outer join, so a
backfill of N days rewrites each dimension once instead of N times. The fact
load retypes the staged rows and appends them, or in replace mode overwrites
the partitions of exactly the loaded days.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.stamps import date_key_to_long, parse_started_at, stamp_to_wallclock
from snapmart.operators.merge import fold_updates, require_unique_keys
from snapmart.plans.staging import Zones, read_staged
from snapmart.schemas import GAMES_DIM, STREAMERS_DIM, STREAMS_FCT, column_names
from snapmart.sources.warehouse import Warehouse

# Per dimension: staged table, key and attribute columns.
DIMENSIONS = {
    "games_dim": ("games", "game_id", ("name", "box_art_url")),
    "streamers_dim": ("streamers", "user_id", ("user_login", "user_name")),
}
DIMENSION_SCHEMAS = {"games_dim": GAMES_DIM, "streamers_dim": STREAMERS_DIM}

# Most scans that a load of many days is read in.
SCANS = 30

APPEND = "append"
REPLACE = "replace"


def retype_fact(staged: DataFrame) -> DataFrame:
    """Staged fact rows with the warehouse types.

    ``snapshot_date`` becomes the bigint of its digits, ``snapshot_datetime``
    the UTC wall clock of the stamp and ``started_at`` the wall clock as
    written (offset ignored; empty or null gives null). Bad text fails.
    """
    return staged.select(
        "stream_id",
        "user_id",
        "game_id",
        date_key_to_long("snapshot_date").alias("snapshot_date"),
        stamp_to_wallclock("snapshot_datetime").alias("snapshot_datetime"),
        "viewer_count",
        "title",
        parse_started_at("started_at").alias("started_at"),
        "language",
        "tags",
        "is_mature",
    )


def dimension_update(staged: DataFrame, dimension: str) -> DataFrame:
    """The net update of staged days for a dimension, with ``last_updated_date``."""
    _, key, values = DIMENSIONS[dimension]
    return fold_updates(staged, key, values, order_by="snapshot_date", order_alias="last_updated_date")


def upsert_dimension_days(
    spark: SparkSession,
    zones: Zones,
    warehouse: Warehouse,
    dimension: str,
    days: Sequence[str],
    *,
    newer_by: str | None = None,
) -> None:
    """Upsert staged days into a dimension; the table is replaced in one commit.

    A key that repeats within a day is rejected, whatever the number of days.
    Several days are folded into their net update.
    """
    staged_table, key, _ = DIMENSIONS[dimension]
    staged = read_staged(spark, zones, staged_table, days)
    if len(set(days)) == 1:
        warehouse.upsert(dimension, staged_update_rows(staged, dimension), key, newer_by=newer_by)
    else:
        require_unique_keys(staged.select(F.concat_ws("@", key, "snapshot_date").alias(key)), key)
        # A fold holds each key once by construction.
        warehouse.upsert(dimension, dimension_update(staged, dimension), key, newer_by=newer_by, unique=True)


def touched_history(spark: SparkSession, zones: Zones, dimension: str, days: Sequence[str]) -> DataFrame:
    """All staged rows, of any day, of the keys staged on ``days``."""
    staged_table, key, _ = DIMENSIONS[dimension]
    keys = read_staged(spark, zones, staged_table, days).select(key).distinct()
    return read_staged(spark, zones, staged_table).join(keys, key, "left_semi")


def refold_dimension_days(spark: SparkSession, zones: Zones, warehouse: Warehouse, dimension: str, days: Sequence[str]) -> None:
    """Bring a dimension in line with restaged ``days``.

    The keys of these days are folded anew from all their staged days, so a
    restaged old day gives a value exactly where no later day has one. A
    stored row that is newer than all staged days of its key stays.
    """
    update = dimension_update(touched_history(spark, zones, dimension, days), dimension)
    warehouse.upsert(dimension, update, DIMENSIONS[dimension][1], newer_by="last_updated_date", unique=True)


def staged_day_by_day(spark: SparkSession, zones: Zones, table: str, days: Sequence[str]) -> DataFrame:
    """Staged days, a few of them to a scan.

    Spark sizes the tasks of a scan by its files, so each task has a small part
    of a large day, and sorts little when it writes by day.
    """
    staged, wanted = read_staged(spark, zones, table), sorted(set(days))
    at_once = math.ceil(len(wanted) / SCANS) or 1
    parts = [staged.where(F.col("snapshot_date").isin(wanted[i : i + at_once])) for i in range(0, len(wanted), at_once)]
    return reduce(DataFrame.unionAll, parts) if parts else staged.limit(0)


def load_fact_days(
    spark: SparkSession,
    zones: Zones,
    warehouse: Warehouse,
    days: Sequence[str],
    *,
    mode: str = APPEND,
    table: str = "streams_fct",
) -> None:
    """Retype staged fact days and load them: append, or replace those days."""
    rows = retype_fact(staged_day_by_day(spark, zones, "streams_fct", days))
    if mode == APPEND:
        warehouse.append(table, rows)
    elif mode == REPLACE:
        warehouse.replace_partitions(table, rows)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def create_warehouse_tables(warehouse: Warehouse, initial: dict[str, DataFrame | None]) -> None:
    """Create the named warehouse tables that do not exist yet, from initial rows.

    A table mapped to None starts empty.
    """
    for name, rows in initial.items():
        if warehouse.exists(name):
            continue
        if name == "streams_fct":
            warehouse.create_fact(name, STREAMS_FCT, ["snapshot_date"], rows)
        else:
            warehouse.create_dimension(name, DIMENSION_SCHEMAS[name], rows)


def read_fact(warehouse: Warehouse, table: str = "streams_fct") -> DataFrame:
    """The fact table in its declared column order."""
    return warehouse.read(table).select(*column_names(STREAMS_FCT))


def read_dimension(warehouse: Warehouse, dimension: str) -> DataFrame:
    """A dimension in its declared column order."""
    return warehouse.read(dimension).select(*column_names(DIMENSION_SCHEMAS[dimension]))


def staged_update_rows(staged: DataFrame, dimension: str) -> DataFrame:
    """One staged day as an incoming dimension update (day renamed)."""
    return staged.withColumnRenamed("snapshot_date", "last_updated_date").select(
        *column_names(DIMENSION_SCHEMAS[dimension])
    )

