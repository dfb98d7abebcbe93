"""Keyed deduplication with an explicit arrival order.

Spark rows have no order, so "first" and "latest" are always defined by
columns: ``_seq`` records arrival order at landing, and the fixed-width stamp
text sorts like the instant it denotes. Both operators are a ``row_number``
over a window partitioned by the full key. Catalyst plans that as a
``WindowGroupLimit`` on both sides of the shuffle, so most repeats are dropped
before any data moves, and no partition ever holds more than one key's group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__snapmart_rn"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first row under ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_first(df: DataFrame, keys: Sequence[str], arrival: str = "_seq") -> DataFrame:
    """Drop repeats of ``keys``, keeping the row that arrived first.

    With raw streams and keys ``(id, snapshot_datetime)`` this removes the
    page-overlap repeats of one poll; a later copy with another viewer count
    is dropped whatever its values.
    """
    return top_one_per_key(df, keys, [F.col(arrival).asc_nulls_last()])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: str = "snapshot_datetime",
    arrival: str = "_seq",
) -> DataFrame:
    """The whole newest row per key, ties going to the earliest arrival.

    The winning row is kept as it is: an older row's value never fills one
    of its nulls.
    """
    return top_one_per_key(
        df,
        keys,
        [F.col(newest_by).desc_nulls_last(), F.col(arrival).asc_nulls_last()],
    )


def sort_newest_first(df: DataFrame, stamp: str = "snapshot_datetime", within: Sequence[str] = ()) -> DataFrame:
    """Order rows newest stamp first (nulls last) inside each task, for writing.

    ``within`` columns (e.g. the day partition column) come first, so the
    ordering also serves a partitioned writer without another sort. A global
    ``orderBy`` is only for display; files need no total order.
    """
    return df.sortWithinPartitions(*within, F.col(stamp).desc_nulls_last())


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of every exactly repeated row (nulls equal, arrays by element)."""
    return df.dropDuplicates()
