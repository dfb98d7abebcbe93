"""Who a streamer was on a given day.

``streamers_dim`` holds only the present names. The history table beside it
holds every version with its days, rebuilt as a whole from the dimension as
it first stood and all staged days. Facts are read with the version valid on
their day, so a rename changes no report on earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.history import versions, with_version_then
from snapmart.plans.dimensions import span_days
from snapmart.plans.loading import DIMENSIONS, load_fact_days
from snapmart.plans.staging import Zones, read_staged, stage_days
from snapmart.plans.workspace import open_workspace
from snapmart.schemas import STREAMERS_DIM_HISTORY, column_names
from snapmart.sources.warehouse import Warehouse

HISTORY = "streamers_dim_history"


def build_streamer_history(spark: SparkSession, zones: Zones, warehouse: Warehouse, stored: DataFrame, days: Sequence[str]) -> None:
    """Write the history table from the dimension before ``days`` and these staged days, replacing the previous one."""
    staged_table, key, columns = DIMENSIONS["streamers_dim"]
    staged = read_staged(spark, zones, staged_table, days)
    history = versions(stored, staged, key, columns, "last_updated_date", "snapshot_date")
    if warehouse.exists(HISTORY):
        warehouse.replace(HISTORY, history)
    else:
        warehouse.create_dimension(HISTORY, STREAMERS_DIM_HISTORY, history)


def read_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(HISTORY).select(*column_names(STREAMERS_DIM_HISTORY))


# --- jobs over a folder of tables -----------------------------------------


def streamers_dim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of every streamer after the span."""
    ws = open_workspace(spark, tables_dir, "streamer_history", seed=())
    stage_days(spark, ws.zones, span_days(), ("streamers",))
    build_streamer_history(spark, ws.zones, ws.warehouse, ws.table("streamers_dim"), span_days())
    return read_history(ws.warehouse)


def facts_with_identity_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact after a backfill of the span, with the names its streamer had on that day."""
    ws = open_workspace(spark, tables_dir, "facts_then", seed=("streams_fct",))
    stage_days(spark, ws.zones, span_days(), ("streamers", "streams_fct"))
    load_fact_days(spark, ws.zones, ws.warehouse, span_days())
    build_streamer_history(spark, ws.zones, ws.warehouse, ws.table("streamers_dim"), span_days())
    facts = ws.fact().select("stream_id", "snapshot_datetime", "snapshot_date", "user_id", "viewer_count")
    return with_version_then(facts, read_history(ws.warehouse), "user_id", "snapshot_date").select(
        "stream_id", "snapshot_datetime", "snapshot_date", "user_id", "version", "user_login", "user_name", "viewer_count"
    )
