"""Ingesting polls: stamp the frames of a poll and land them in the raw zone.

A poll yields a games frame and a streams frame. Both are stamped with one
collection time, taken once, as ``yyyyMMdd_THHmmssZ`` text in UTC, get their
arrival order as ``_seq``, and are landed unchanged under
``<raw_root>/games`` and ``<raw_root>/streams``, each poll in its own
``snapshot_date=/snapshot_datetime=`` folder. Relanding a poll replaces only
that poll's folder, so landing the same poll twice leaves one copy.

Many polls (a collector's backlog) can be landed in one Spark job: the
frames then carry each row's collection instant in a column.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.stamps import instant_to_stamp, python_stamp, stamp_day_prefix
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.sources.raw import read_table
from snapmart.sources.sinks import land_snapshot


def stamp_frame(frame: DataFrame, stamp: str | Column, kind: str) -> DataFrame:
    """Add the poll stamp text, its day, the rows' arrival order, the file name of the poll and the landing time.

    A frame that carries ``source_file`` or ``landed_at`` (a poll collected
    elsewhere) keeps them.
    """
    s = F.lit(stamp) if isinstance(stamp, str) else stamp
    named = {
        "source_file": F.concat(F.lit(f"raw/{kind}/{kind}_"), s, F.lit(".parquet")),
        "landed_at": F.current_timestamp(),
    }
    return (
        # Increasing along the frame's partition and row order, as read or as
        # sorted, without a shuffle: the rows' arrival order.
        frame.withColumn("_seq", F.monotonically_increasing_id())
        .withColumn("snapshot_datetime", s)
        .withColumn("snapshot_date", stamp_day_prefix(s))
        .withColumns({name: value for name, value in named.items() if name not in frame.columns})
    )


def raw_folder(raw_root: str, kind: str) -> str:
    return f"{raw_root.rstrip('/')}/{kind}"


def ingest_snapshot(
    games: DataFrame,
    streams: DataFrame,
    raw_root: str,
    collected_at: datetime | None = None,
) -> str:
    """Stamp one poll's frames with one collection time and land both; returns the stamp."""
    stamp = python_stamp(collected_at or datetime.now(timezone.utc))
    land_snapshot(stamp_frame(streams, stamp, "streams"), raw_folder(raw_root, "streams"))
    land_snapshot(stamp_frame(games, stamp, "games"), raw_folder(raw_root, "games"))
    return stamp


def ingest_polls(games: DataFrame, streams: DataFrame, raw_root: str, collected_at: str = "collected_at") -> None:
    """Land many polls at once; each row's poll instant is in ``collected_at``.

    The rows come in the order of their arrival, so each task holds few polls
    and writes them without a shuffle.
    """
    for frame, kind in ((streams, "streams"), (games, "games")):
        stamped = stamp_frame(frame, instant_to_stamp(collected_at), kind).drop(collected_at)
        land_snapshot(stamped, raw_folder(raw_root, kind), rebalance=False)


def landed_schema(kind: str) -> T.StructType:
    """Schema of a landed raw folder, with the stamp and day from the folder names."""
    base = RAW_STREAMS if kind == "streams" else RAW_GAMES
    return T.StructType(base.fields + [T.StructField("snapshot_date", T.StringType())])


def read_landed(spark: SparkSession, raw_root: str, kind: str) -> DataFrame:
    """A landed raw folder read back with its declared schema."""
    return read_table(spark, raw_folder(raw_root, kind), landed_schema(kind))
