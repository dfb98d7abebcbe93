"""Reading raw snapshots and stored tables with declared schemas.

``scan_by_date`` selects the raw rows of chosen days with a predicate Spark
can push into the Parquet scan: a half-open text range on the stamp
(``>= first day`` and ``< the day after the last``), which prunes row groups
and files by their min/max statistics, plus the exact day test evaluated
after the scan. When the raw zone is laid out by ``snapshot_date`` (as
``land_snapshot`` writes it) the same test prunes whole directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.dates import day_ranges
from snapmart.functions.stamps import snapshot_date_of
from snapmart.operators.checks import MissingDatesError, missing_days
from snapmart.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table (file or folder) with its declared schema.

    Columns missing from a file read as null; columns the schema does not
    declare are not read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def union_snapshots(frames: Sequence[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """UNION ALL of snapshot frames by column name; a missing column becomes null.

    With ``schema`` the result is cast to the declared types, so frames whose
    all-null columns were written with another type still line up.
    """
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    if schema is not None:
        out = out.select(
            *[
                (F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    return out


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of the data model, from a folder of Parquet tables."""
    return read_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name))


def select_days(raw: DataFrame, days: Sequence[str], stamp: str = "snapshot_datetime") -> DataFrame:
    """Rows whose stamp day (text before the first underscore) is one of ``days``.

    The result carries ``snapshot_date``, the day text.
    """
    wanted = sorted(set(days))
    if not wanted:
        raise ValueError("no days requested")
    day = snapshot_date_of(stamp)
    cond = day_ranges(F.col(stamp), wanted) & day.isin(wanted)
    if "snapshot_date" in raw.columns:
        # A raw zone partitioned by day: filtering the partition column prunes folders.
        cond = F.col("snapshot_date").isin(wanted) & cond
    return raw.where(cond).withColumn("snapshot_date", day)


def scan_by_date(
    spark: SparkSession,
    path: str,
    days: Sequence[str],
    schema: T.StructType,
    *,
    day_partitioned: bool = False,
    require: bool = True,
    label: str | None = None,
) -> DataFrame:
    """The raw rows of chosen days, typed as declared, with ``snapshot_date`` added.

    ``day_partitioned`` tells that the raw zone is laid out in
    ``snapshot_date=`` folders, which are then pruned. With ``require`` (the
    default), a requested day without rows is an error naming the day; the
    check is one small aggregate over the pruned scan.
    """
    if day_partitioned:
        schema = T.StructType(schema.fields + [T.StructField("snapshot_date", T.StringType(), True)])
    rows = select_days(read_table(spark, path, schema), days)
    if require:
        present = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
        absent = missing_days(days, present)
        if absent:
            raise MissingDatesError(f"{label or path}: no raw data for day(s) {', '.join(absent)}")
    return rows
