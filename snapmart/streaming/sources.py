"""Landed raw files as streams of touched days.

A file stream over a raw zone folder yields the rows of newly landed files.
The refresh jobs only need to know which days (and tables) a micro-batch
touched: the work itself is redone from all rows landed so far for those
days, which keeps every batch idempotent and the end state independent of
how files were grouped into batches.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.stamps import snapshot_date_of


@dataclass(frozen=True)
class RawSource:
    """A raw zone folder read as a stream of landed files."""

    table_name: str
    path: str
    schema: T.StructType
    day_partitioned: bool = False

    def batch_schema(self) -> T.StructType:
        """The schema for batch reads, with the day folder column when laid out by day."""
        if not self.day_partitioned:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField("snapshot_date", T.StringType(), True)])


def landed_rows(spark: SparkSession, source: RawSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of newly landed files, oldest files first."""
    reader = spark.readStream.schema(source.schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source.path)


def touched_days(
    spark: SparkSession,
    sources: Iterable[RawSource],
    max_files_per_trigger: int | None = None,
    extra: Iterable[str] = (),
) -> DataFrame:
    """One streaming row per landed row: its table and stamp day (plus ``extra`` columns)."""
    streams = []
    for source in sources:
        rows = landed_rows(spark, source, max_files_per_trigger)
        streams.append(
            rows.select(
                F.lit(source.table_name).alias("table_name"),
                snapshot_date_of("snapshot_datetime").alias("snapshot_date"),
                *extra,
            )
        )
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def days_by_table(batch: DataFrame) -> dict[str, list[str]]:
    """The distinct (table, day) pairs of a micro-batch, grouped by table.

    The result has at most one entry per table and calendar day, so it is
    small whatever the size of the batch.
    """
    pairs = batch.select("table_name", "snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct().collect()
    out: dict[str, list[str]] = {}
    for table, day in pairs:
        out.setdefault(table, []).append(day)
    return {t: sorted(d) for t, d in out.items()}
