"""Writing Parquet: whole tables, landed polls and daily partitions.

Every sink goes through Spark's file commit protocol, so a failed or retried
task never leaves partial output behind, and a rerun of the same poll or day
replaces exactly that poll's or day's folder (dynamic partition overwrite)
and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark writer option replacing only the partitions present in the written data.
DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a whole table to ``path``, replacing what is there."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_within: Sequence[Column] = (),
    *,
    rebalance: bool = True,
    compression: str | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only its partitions.

    With ``rebalance`` (a shuffle on the partition columns) adaptive execution
    sizes the write tasks: a small partition value goes to one task (one
    file), a large one is split into tasks of the advisory partition size.
    Without it, every task writes one file per partition value it holds,
    which is right when the input holds one value or is already grouped by
    it, and saves the shuffle. ``order_within`` orders the rows in each file.
    """
    rows = df.hint("rebalance", *partition_by) if rebalance else df
    if order_within:
        rows = rows.sortWithinPartitions(*partition_by, *order_within)
    options = DYNAMIC | ({"compression": compression} if compression else {})
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(path)


def write_daily_partition(
    df: DataFrame,
    path: str,
    day_col: str = "snapshot_date",
    *,
    newest_first: bool = False,
    several_days: bool = True,
) -> None:
    """Write staged rows by day; rerunning a day replaces only that day's folder.

    ``several_days`` rebalances the rows by day before writing, so a backfill
    writes files of the advisory size rather than one small file per task
    and day; a single day is written straight from its tasks. With
    ``newest_first`` the rows of each file are ordered by stamp, newest
    first, nulls last.
    """
    order = [F.col("snapshot_datetime").desc_nulls_last()] if newest_first else []
    write_partitions(df, path, [day_col], order, rebalance=several_days, compression="zstd")


def land_snapshot(df: DataFrame, path: str, *, rebalance: bool = True) -> None:
    """Land stamped poll rows under ``snapshot_date``/``snapshot_datetime`` folders.

    Each poll is addressed by its stamp; relanding a poll replaces only that
    poll's folder, so landing the same poll twice leaves one copy. Rows that
    already come poll by poll need no ``rebalance``.
    """
    write_partitions(df, path, ["snapshot_date", "snapshot_datetime"], rebalance=rebalance, compression="zstd")
