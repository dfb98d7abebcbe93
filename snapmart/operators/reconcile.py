"""Comparing two tables row by row, repeats included, summed up per key.

Both tables are dealt by key once, each row as its key and a digest of 128
bits over all its columns, so that long texts aren't shuffled. Equal rows then
meet in one group, which counts them on each side, and the groups of a key
tell whether it is missing or changed. Nulls equal nulls, text compares
exactly and arrays by element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(rows: DataFrame) -> Column:
    """128 bits over all columns. Hashes pass over nulls, so their places are hashed too, and arrays as JSON text."""
    values = [F.to_json(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in rows.schema]
    values += [F.col(c).isNull() for c in rows.columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second half"), *values).alias("b"))


def compare_keys(stored: DataFrame, expected: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Per key: its ``day`` (text; the expected one if there is any), ``stored_rows``, ``expected_rows`` and ``differs``."""
    columns = [*keys, day, "__digest"]

    def side(rows: DataFrame, is_stored: int) -> DataFrame:
        rows = rows.select(*expected.columns)
        return rows.withColumn("__digest", row_digest(rows)).select(
            *columns, F.lit(is_stored).alias("__stored"), F.lit(1 - is_stored).alias("__expected")
        )

    sides = side(stored, 1).unionByName(side(expected, 0))
    counted = (
        sides.repartition(*keys)
        .groupBy(*columns)
        .agg(F.sum("__stored").alias("__stored"), F.sum("__expected").alias("__expected"))
    )
    expected_day = F.max(F.when(F.col("__expected") > 0, F.col(day)))
    return counted.groupBy(*keys).agg(
        F.coalesce(expected_day, F.max(day)).cast("string").alias("day"),
        F.sum("__stored").alias("stored_rows"),
        F.sum("__expected").alias("expected_rows"),
        F.max(F.col("__stored") != F.col("__expected")).alias("differs"),
    )


def difference_report(compared: DataFrame) -> DataFrame:
    """Per day with expected keys: how many there are, how many have no stored row, and how many other stored rows."""
    missing = F.col("stored_rows") == 0
    return (
        compared.where(F.col("expected_rows") > 0)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("expected_keys"),
            F.count_if(missing).alias("missing_keys"),
            F.count_if(F.col("differs") & ~missing).alias("changed_keys"),
        )
    )
