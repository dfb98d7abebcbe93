"""Type-1 dimension maintenance: null-preserving upsert and folding of updates.

``upsert`` merges an update into a dimension on one key. New keys are
inserted, absent keys keep their row, and for matched keys each column takes
the incoming value unless it is null (an empty string is a value). No row is
ever deleted. Keys match null-safely, extra incoming columns are dropped, a
missing dimension column is an error and so is a key that repeats in the
update (it would otherwise multiply rows).

``fold_updates`` collapses several days of updates into the single update
that upserting them one by one in order would apply: per key and column, the
value from the latest day on which it is not null. Upserting the fold once
equals the day-by-day loop, with one join instead of one per day.

Both are plain aggregations and joins, planned by Catalyst: the fold is an
aggregate with map-side partial aggregation (sort-based, as its buffers hold
text), the upsert a sort-merge full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.stamps import prefer_new_value

_IN_TARGET = "__snapmart_in_target"
_IN_UPDATE = "__snapmart_in_update"


class DuplicateKeyError(ValueError):
    """An update holds a key more than once."""


class SchemaMismatchError(ValueError):
    """An update lacks a column of the table it should be merged into."""


def duplicate_keys(updates: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once in an update, with their row count.

    Null keys form one key. An empty result means the update may proceed.
    """
    return (
        updates.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def require_unique_keys(updates: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` when any key repeats in the update."""
    sample = duplicate_keys(updates, key).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r[key]!r} x{r['occurrences']}" for r in sample)
        raise DuplicateKeyError(f"update repeats {key}: {shown}")


def conform_to(updates: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Exactly the target's columns in its order; a missing one is an error."""
    missing = [c for c in target_columns if c not in updates.columns]
    if missing:
        raise SchemaMismatchError(f"update lacks columns {missing}")
    return updates.select(*target_columns)


def _incoming(c: Column, dtype: T.DataType) -> Column:
    """An incoming value, with NaN counted as null for floating columns."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def merge_coalesce(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    *,
    newer_by: str | None = None,
) -> DataFrame:
    """The merged table as a lazy plan (no guard, no write).

    With ``newer_by`` (e.g. ``last_updated_date``) an incoming row applies to
    a stored row only when the stored value of that column is null or not
    later than the incoming one, so replaying an old day cannot move a key
    backwards. Without it, the update always applies.
    """
    cols = target.columns
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    u = conform_to(updates, cols).withColumn(_IN_UPDATE, F.lit(True)).alias("u")
    joined = t.join(u, F.col(f"t.{key}").eqNullSafe(F.col(f"u.{key}")), "full")

    in_update = F.col(f"u.{_IN_UPDATE}").isNotNull()
    applies = in_update
    if newer_by is not None:
        stored = F.col(f"t.{newer_by}")
        applies = in_update & (stored.isNull() | (stored <= F.col(f"u.{newer_by}")))

    types = {f.name: f.dataType for f in target.schema.fields}
    out = []
    for c in cols:
        old, new = F.col(f"t.{c}"), _incoming(F.col(f"u.{c}"), types[c])
        if c == key:
            value = prefer_new_value(new, old)
        else:
            value = F.when(applies, prefer_new_value(new, old)).otherwise(old)
        out.append(value.alias(c))
    return joined.select(*out)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    *,
    newer_by: str | None = None,
) -> DataFrame:
    """Guarded upsert: checks columns and key uniqueness, then merges."""
    conformed = conform_to(updates, target.columns)
    require_unique_keys(conformed, key)
    return merge_coalesce(target, conformed, key, newer_by=newer_by)


def fold_updates(
    staged: DataFrame,
    key: str,
    value_columns: Sequence[str],
    order_by: str = "snapshot_date",
    order_alias: str | None = None,
) -> DataFrame:
    """The net update of many ordered updates: latest non-null value per column.

    ``order_by`` orders the updates (a yyyyMMdd day sorts as text); the
    result holds one row per key with each value column taken from the
    latest update where it is not null, and ``order_by`` (renamed to
    ``order_alias`` when given) the latest update holding the key.
    """
    order = F.col(order_by)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in value_columns]
    aggs.append(F.max(order).alias(order_alias or order_by))
    return staged.groupBy(key).agg(*aggs)


def merge_statement(target: str, source: str, key: str, columns: Sequence[str], *, newer_by: str | None = None) -> str:
    """The same null-preserving upsert as ``merge_coalesce``, as one ``MERGE INTO``.

    For tables whose catalog supports row-level operations (Iceberg, Delta):
    keys match null-safely, a matched row takes each incoming value unless it
    is null, and an unmatched incoming row is inserted as it comes. With
    ``newer_by`` a matched row is updated only when its stored value of that
    column is null or not later than the incoming one. ``source`` must hold
    exactly the target's columns.
    """
    sets = ", ".join(f"t.`{c}` = coalesce(s.`{c}`, t.`{c}`)" for c in columns if c != key)
    matched = "WHEN MATCHED"
    if newer_by is not None:
        matched += f" AND (t.`{newer_by}` IS NULL OR t.`{newer_by}` <= s.`{newer_by}`)"
    return (
        f"MERGE INTO {target} t USING {source} s ON t.`{key}` <=> s.`{key}` "
        f"{matched} THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT *"
    )
