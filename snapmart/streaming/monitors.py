"""Continuously maintained reports over landing raw files.

Both reports are kept as Parquet tables partitioned by day. Each micro-batch
recomputes the days its files touched from all rows landed so far and
replaces exactly those day partitions, so a late file or a repeat landing
after its first copy updates rows instead of adding them, a restarted query
neither loses nor double-counts a file, and the final rows do not depend on
batch sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.stamps import stamp_day_prefix
from snapmart.plans.analytics import top_games
from snapmart.plans.quality import file_summary, landing_report
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.sources.raw import read_table, select_days
from snapmart.sources.sinks import write_partitions
from snapmart.streaming.sources import RawSource, days_by_table, touched_days

LANDING_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("repeated_rows", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("delay_seconds", T.LongType()),
        T.StructField("snapshot_date", T.StringType()),
    ]
)

LEADERBOARD = T.StructType(
    [
        T.StructField("snapshot_datetime", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("total_viewers", T.LongType()),
        T.StructField("live_streams", T.LongType()),
        T.StructField("snapshot_date", T.StringType()),
    ]
)


@dataclass
class DayReport:
    """A report recomputed per touched day and kept partitioned by day."""

    spark: SparkSession
    sources: Sequence[RawSource]
    output: str

    def landed(self, table: str, days: list[str]) -> DataFrame:
        source = next(s for s in self.sources if s.table_name == table)
        return select_days(read_table(self.spark, source.path, source.batch_schema()), days)

    def compute(self, days: dict[str, list[str]]) -> DataFrame:
        raise NotImplementedError

    def partition_columns(self) -> list[str]:
        return ["snapshot_date"]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = days_by_table(batch)
        if days:
            write_partitions(self.compute(days), self.output, self.partition_columns())

    def start(self, checkpoint: str, *, max_files_per_trigger: int | None = None) -> StreamingQuery:
        stream = touched_days(self.spark, self.sources, max_files_per_trigger)
        return (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, checkpoint: str, *, max_files_per_trigger: int | None = None) -> None:
        query = self.start(checkpoint, max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


@dataclass
class LandingMonitor(DayReport):
    """Per landed raw file: rows, repeated rows, landing time and delay."""

    def compute(self, days: dict[str, list[str]]) -> DataFrame:
        reports = [
            landing_report(
                file_summary(self.landed(table, table_days), table).withColumn(
                    "snapshot_date", stamp_day_prefix("snapshot_datetime")
                ),
                "snapshot_date",
            )
            for table, table_days in sorted(days.items())
        ]
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return out

    def partition_columns(self) -> list[str]:
        return ["table_name", "snapshot_date"]

    def read(self) -> DataFrame:
        return read_table(self.spark, self.output, LANDING_REPORT).drop("snapshot_date")


@dataclass
class Leaderboard(DayReport):
    """Per poll, the top categories by concurrent viewers."""

    top_n: int = 10

    def compute(self, days: dict[str, list[str]]) -> DataFrame:
        rows = self.landed("raw_streams", days.get("raw_streams", []))
        return top_games(rows, self.top_n).withColumn("snapshot_date", stamp_day_prefix("snapshot_datetime"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = days_by_table(batch)
        if days.get("raw_streams"):
            write_partitions(self.compute(days), self.output, self.partition_columns())

    def read(self) -> DataFrame:
        return read_table(self.spark, self.output, LEADERBOARD).drop("snapshot_date")


def landing_monitor(
    spark: SparkSession, raw_streams: str, raw_games: str, output: str, *, day_partitioned: bool = False
) -> LandingMonitor:
    """The landing monitor over two raw zone folders, kept at ``output``."""
    sources = [
        RawSource("raw_streams", raw_streams, RAW_STREAMS, day_partitioned),
        RawSource("raw_games", raw_games, RAW_GAMES, day_partitioned),
    ]
    return LandingMonitor(spark, sources, output)


def leaderboard(
    spark: SparkSession, raw_streams: str, output: str, top_n: int = 10, *, day_partitioned: bool = False
) -> Leaderboard:
    """The per-poll leaderboard over a raw streams folder, kept at ``output``."""
    return Leaderboard(spark, [RawSource("raw_streams", raw_streams, RAW_STREAMS, day_partitioned)], output, top_n)
