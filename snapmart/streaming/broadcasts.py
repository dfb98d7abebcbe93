"""Ended broadcasts, reported from the stream of landing raw files.

A broadcast is a session of polls that show it. Spark keeps the open ones in
the state of the stream and hands each over once, when no late file can still
prolong it. The output is a Parquet folder with a log of committed batches, so
a restarted stream neither loses nor repeats a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.stamps import stamp_to_instant, utc_wallclock
from snapmart.sources.raw import read_table
from snapmart.streaming.sources import RawSource, landed_rows

# A broadcast unseen for longer than this has ended; the same id then begins another.
UNSEEN = "24 hours"
# How much later than newer files a file may land and still count.
LATEST_FILES = "72 hours"

ENDED_BROADCASTS = T.StructType(
    [
        T.StructField("stream_id", T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("observations", T.LongType()),
        T.StructField("peak_viewers", T.LongType()),
        T.StructField("last_game_id", T.StringType()),
        T.StructField("last_viewers", T.LongType()),
    ]
)


def ended_broadcasts(raw_streams: DataFrame, unseen: str = UNSEEN, latest_files: str = LATEST_FILES) -> DataFrame:
    """One row per broadcast that has surely ended, from a stream (or a table) of raw rows.

    Of repeated observations the first-arrived copy counts. In a stream, a
    broadcast comes out once the newest poll is ``unseen`` and
    ``latest_files`` after its last one.
    """
    polls = (
        raw_streams.withColumn("seen", stamp_to_instant("snapshot_datetime"))
        .withWatermark("seen", latest_files)
        .groupBy("id", "seen")
        .agg(F.min_by(F.struct("viewer_count", "game_id"), "_seq").alias("first_copy"))
    )
    return (
        polls.groupBy("id", F.session_window("seen", unseen))
        .agg(
            F.min("seen").alias("first"),
            F.max("seen").alias("last"),
            F.count("*").alias("observations"),
            F.max("first_copy.viewer_count").alias("peak_viewers"),
            F.max_by("first_copy", "seen").alias("at_last"),
        )
        .select(
            F.col("id").alias("stream_id"),
            utc_wallclock("first").alias("first_seen"),
            utc_wallclock("last").alias("last_seen"),
            "observations",
            "peak_viewers",
            F.col("at_last.game_id").alias("last_game_id"),
            F.col("at_last.viewer_count").alias("last_viewers"),
        )
    )


def report_ended_broadcasts(
    spark: SparkSession, source: RawSource, output: str, checkpoint: str, *, max_files_per_trigger: int | None = None
) -> None:
    """Read what has landed since the last call and append the broadcasts that have ended to ``output``."""
    ended = ended_broadcasts(landed_rows(spark, source, max_files_per_trigger))
    query = ended.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_ended_broadcasts(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, output, ENDED_BROADCASTS)
