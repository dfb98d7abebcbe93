"""Change histories and versions that a type-1 dimension overwrites, and change reports.

A type-1 dimension keeps only the current value per key. The staged days
still hold every day's value, so the history of a column is recovered with a
``lag`` over each key's days: a change is a day whose value differs from the
previous non-null value. The window is partitioned by key (and column), so a
partition holds one key's days only.

``versions`` gives every state that upserting the staged days one by one would
have left in the dimension, with the day it began and the day it ended.
``with_version_then`` reads other rows with the version valid on their day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_changes(
    staged: DataFrame,
    key: str,
    columns: Sequence[str],
    day: str = "snapshot_date",
) -> DataFrame:
    """Per key, day and column: the days a non-null value differs from the previous one.

    Days where the column is null are skipped; a key's first non-null value
    is not a change. Values compare exactly.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = staged.select(key, day, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")).where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy(key, "column_name").orderBy(day)
    return (
        long.withColumn("previous_value", F.lag("value").over(w))
        .where(F.col("previous_value").isNotNull() & (F.col("previous_value") != F.col("value")))
        .select(key, day, "column_name", "previous_value", F.col("value").alias("new_value"))
    )


def change_report(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key of either side: kept, inserted or matched, and which columns an upsert changes.

    For matched keys a column changes when the upserted value (the new value
    unless null, else the old one) differs from the old value, nulls equal to
    each other.
    """
    o = old.select(key, *columns).withColumn("__old", F.lit(True)).alias("o")
    n = new.select(key, *columns).withColumn("__new", F.lit(True)).alias("n")
    j = o.join(n, F.col(f"o.{key}").eqNullSafe(F.col(f"n.{key}")), "full")
    in_old, in_new = F.col("o.__old").isNotNull(), F.col("n.__new").isNotNull()
    status = F.when(in_old & in_new, "matched").when(in_old, "kept").otherwise("inserted")
    flags = []
    for c in columns:
        upserted = F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}"))
        changed = in_old & in_new & ~upserted.eqNullSafe(F.col(f"o.{c}"))
        flags.append(changed.alias(c))
    return j.select(F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key), status.alias("status"), *flags)


def versions(stored: DataFrame, staged: DataFrame, key: str, columns: Sequence[str], stored_day: str, staged_day: str) -> DataFrame:
    """All versions of each key: ``version`` from 1, the columns, ``valid_from`` and ``valid_to``.

    The first version is the stored row, valid from its ``stored_day``, or the
    key's first staged day. A staged day starts a new version if it changes a
    column; an incoming null changes nothing, while text in place of a null
    does. The last version has no ``valid_to``. There is at most one staged
    row per key and day.
    """
    rows = stored.select(key, *columns, F.col(stored_day).alias("valid_from"), F.lit(0).alias("__staged")).unionByName(
        staged.select(key, *columns, F.col(staged_day).alias("valid_from"), F.lit(1).alias("__staged"))
    )
    by_day = Window.partitionBy(key).orderBy("__staged", "valid_from")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns))
    changes = (
        rows.select(key, "__staged", "valid_from", state.alias("__state"))
        .withColumn("__before", F.lag("__state").over(by_day))
        .where(~F.col("__before").eqNullSafe(F.col("__state")))
    )
    return changes.select(
        key,
        F.row_number().over(by_day).alias("version"),
        *(F.col(f"__state.{c}").alias(c) for c in columns),
        "valid_from",
        F.lead("valid_from").over(by_day).alias("valid_to"),
    )


def with_version_then(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """Each row with ``version`` and the columns valid on its day; nulls before a key's first version.

    It is the highest version that begins on the row's day or earlier, so a
    change within a day holds for all of that day. A key's versions, at most
    one a day, are joined as one row: no row is lost or multiplied, however
    often a key occurs.
    """
    values = [c for c in history.columns if c not in (key, "version", "valid_from", "valid_to")]
    per_key = history.groupBy(key).agg(F.collect_list(F.struct("version", "valid_from", *values)).alias("__versions"))
    begun = F.filter("__versions", lambda v: v["valid_from"] <= F.col(day).cast("string"))
    return (
        rows.join(per_key, key, "left")
        .withColumn("__then", F.array_max(begun))
        .select(*rows.columns, "__then.version", *(f"__then.{c}" for c in values))
    )
