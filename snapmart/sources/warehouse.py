"""The warehouse: catalog tables of the star schema, stored as Parquet.

Dimensions are unpartitioned tables replaced as a whole. An upsert reads the
current table, so it cannot overwrite the files it reads; each commit writes
the new contents to a fresh folder and then repoints the catalog table with
``ALTER TABLE ... SET LOCATION`` in one catalog operation. Readers see the
old or the new version, never a mix, and a failed write leaves the table as
it was.

The fact table is partitioned by ``snapshot_date``. Loading appends by
default; the replace mode overwrites only the partitions of the days being
loaded (dynamic partition overwrite), which makes reloading a day
idempotent.

The tables live in the session's catalog under one database. With a
persistent catalog (a Hive metastore) the same calls keep the warehouse
across sessions; no log of our own is kept.

With ``table_format`` set to a format whose catalog supports row-level
operations (``iceberg``, ``delta``; their packages must be on the session),
the warehouse uses them instead: a dimension upsert is one ``MERGE INTO``,
a replacement ``writeTo(...).overwrite``, a fact load ``writeTo(...).append``
and a day reload ``overwritePartitions``. That mode needs those packages and
is not exercised by this repository's tests.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.operators.merge import conform_to, merge_coalesce, merge_statement, require_unique_keys



def _plain_path(path: str) -> str:
    return path.rstrip("/").removeprefix("file:").lstrip("/")


def _same_path(a: str, b: str | None) -> bool:
    return b is not None and _plain_path(a) == _plain_path(b)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Catalog tables of one warehouse under a root folder and a database."""

    def __init__(self, spark: SparkSession, root: str, database: str, table_format: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.table_format = table_format
        # Version folders written by this object, per table, oldest first.
        self._written: dict[str, list[str]] = {}
        # The database folder lives under the warehouse root, not the session default.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'")

    @property
    def row_level(self) -> bool:
        """Whether tables support MERGE and partition overwrite through ``writeTo``."""
        return self.table_format != "parquet"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def tables(self) -> list[str]:
        """The names of all tables of the warehouse."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def _new_location(self, table: str) -> str:
        location = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        self._written.setdefault(table, []).append(location)
        return location

    def expire_versions(self, table: str, keep: int = 2) -> list[str]:
        """Delete superseded version folders of a table that this object wrote.

        The newest ``keep`` versions it wrote stay, so a reader that started on
        the previous version can finish. Folders written by anyone else, and
        the table's current folder, are never touched. Returns what was deleted.
        """
        written = self._written.get(table, [])
        current = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").first()
        current_location = current["data_type"].rstrip("/") if current else None
        expired = [loc for loc in written[: max(0, len(written) - keep)] if not _same_path(loc, current_location)]
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:
            # Without a JVM handle (a remote session) folders cannot be removed from here.
            return []
        conf = self.spark._jsc.hadoopConfiguration()
        for location in expired:
            path = jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(conf).delete(path, True)
            written.remove(location)
        return expired

    def create_dimension(self, table: str, schema: T.StructType, rows: DataFrame | None = None) -> None:
        """Create an unpartitioned table from its declared schema and initial rows."""
        if self.row_level:
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING {self.table_format}")
            if rows is not None:
                self.append(table, rows)
            return
        location = self._new_location(table)
        initial = rows if rows is not None else self.spark.createDataFrame([], schema)
        initial.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(location)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING parquet LOCATION '{location}'")

    def create_fact(
        self,
        table: str,
        schema: T.StructType,
        partition_by: Sequence[str],
        rows: DataFrame | None = None,
    ) -> None:
        """Create a partitioned table from its declared schema and initial rows."""
        parts = ", ".join(f"`{c}`" for c in partition_by)
        if self.row_level:
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING {self.table_format} PARTITIONED BY ({parts})")
        else:
            location = f"{self.root}/{table}"
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') PARTITIONED BY ({parts}) LOCATION '{location}'"
            )
        if rows is not None:
            # Rows of a day come together, so that each day gets few files.
            self.append(table, rows.hint("rebalance", *partition_by))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a table's contents in one commit (new folder, then repoint)."""
        cols = self.columns(table)
        if self.row_level:
            rows.select(*cols).writeTo(self.name(table)).overwrite(F.lit(True))
            return
        location = self._new_location(table)
        rows.select(*cols).write.mode("errorifexists").parquet(location)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows; existing rows are never touched."""
        if self.row_level:
            rows.select(*self.columns(table)).writeTo(self.name(table)).append()
            return
        rows.select(*self.columns(table)).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def replace_partitions(self, table: str, rows: DataFrame) -> None:
        """Overwrite exactly the partitions present in ``rows``; others stay.

        The table itself carries the dynamic overwrite mode, so reloads that run
        side by side don't depend on a setting of the session.
        """
        if self.row_level:
            rows.select(*self.columns(table)).writeTo(self.name(table)).overwritePartitions()
            return
        rows.select(*self.columns(table)).write.insertInto(self.name(table), overwrite=True)
        self.spark.catalog.refreshTable(self.name(table))

    def replace_days(self, table: str, days: Sequence[int], rows: DataFrame, by: str = "snapshot_date") -> None:
        """Make ``rows`` all that the partitioned table holds of ``days``; a day without rows ends up empty."""
        rows = rows.where(F.col(by).isin(list(days)))
        filled = {r[0] for r in rows.select(by).distinct().collect()}
        if filled:
            self.replace_partitions(table, rows.hint("rebalance", by))
        self.clear_days(table, set(days) - filled, by)

    def clear_days(self, table: str, days: Iterable[int], by: str = "snapshot_date") -> None:
        """Remove all rows of ``days`` from a partitioned table."""
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.read(table).schema if f.name != by)
        for day in sorted(days):
            if self.row_level:
                self.spark.sql(f"DELETE FROM {self.name(table)} WHERE `{by}` = {int(day)}")
            else:
                # Overwriting one named partition with no rows clears it.
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{by}` = {int(day)}) SELECT {nothing} WHERE false"
                )
        self.spark.catalog.refreshTable(self.name(table))

    def upsert(self, table: str, updates: DataFrame, key: str, *, newer_by: str | None = None, unique: bool = False) -> None:
        """Merge ``updates`` into a dimension: incoming nulls never erase stored values.

        ``unique`` tells that the update holds each key once by construction
        (a fold), which skips the repeated-key check.
        """
        current = self.read(table)
        conformed = conform_to(updates, current.columns)
        if not unique:
            require_unique_keys(conformed, key)
        if self.row_level:
            view = f"snapmart_update_{uuid.uuid4().hex}"
            conformed.createOrReplaceTempView(view)
            try:
                self.spark.sql(merge_statement(self.name(table), view, key, current.columns, newer_by=newer_by))
            finally:
                self.spark.catalog.dropTempView(view)
            return
        self.replace(table, merge_coalesce(current, conformed, key, newer_by=newer_by))
