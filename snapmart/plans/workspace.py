"""A self-contained run of the pipeline over a folder of tables.

A job over ``<name>.parquet`` tables (the raw zone as landed and the
warehouse as it stood) gets a fresh run folder under the session's shared
checkpoint folder, holding its staged zone and a warehouse whose catalog
tables start as copies of the stored dimensions and fact. Copying cuts the
lineage to the inputs, so the job's writes never touch the tables it was
given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans.loading import create_warehouse_tables, read_dimension, read_fact
from snapmart.plans.staging import Zones
from snapmart.session import new_database_name, new_run_folder
from snapmart.sources.raw import read_named, table_path
from snapmart.sources.warehouse import Warehouse

WAREHOUSE_TABLES = ("games_dim", "streamers_dim", "streams_fct")
# How raw file names start before the poll stamp, per raw table.
RAW_FILE_PREFIXES = (("raw_streams", "raw/streams/streams_"), ("raw_games", "raw/games/games_"))


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    tables_dir: str
    root: str
    zones: Zones
    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        """A given input table, typed as declared."""
        return read_named(self.spark, self.tables_dir, name)

    def fact(self) -> DataFrame:
        return read_fact(self.warehouse)

    def dimension(self, name: str) -> DataFrame:
        return read_dimension(self.warehouse, name)


def open_workspace(
    spark: SparkSession,
    tables_dir: str,
    label: str,
    *,
    seed: Sequence[str] = WAREHOUSE_TABLES,
) -> Workspace:
    """A fresh run folder and warehouse, seeded with the stored tables in ``seed``."""
    root = new_run_folder(spark, label)
    zones = Zones(
        raw_streams=table_path(tables_dir, "raw_streams"),
        raw_games=table_path(tables_dir, "raw_games"),
        staged=f"{root}/staged",
        file_prefixes=RAW_FILE_PREFIXES,
    )
    warehouse = Warehouse(spark, f"{root}/warehouse", new_database_name(label))
    initial = {name: read_named(spark, tables_dir, name) for name in seed}
    create_warehouse_tables(warehouse, initial)
    return Workspace(spark, tables_dir, root, zones, warehouse)
