"""Keeping the warehouse current as raw files land (Structured Streaming).

The raw stream and game folders are read as file streams. Each micro-batch
(``foreachBatch``, progress kept in the query checkpoint) finds the days its
files touched and then, from all rows landed so far for those days:

1. restages the days (the staged partitions are replaced);
2. replaces the fact partitions of the touched stream days;
3. refolds each dimension for the keys staged on touched days, from all
   staged days of those keys onto the dimension as it stood before the
   refresh began, and commits the dimension once.

Steps 2 and 3 touch different tables and run as concurrent Spark jobs.

Every step is an overwrite of exactly what the batch touched, so a batch
that is interrupted and run again (``foreachBatch`` is at-least-once) gives
the same tables, and the end state equals a clean backfill of the same days
whatever the batch sizes or the order in which late files arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators.merge import merge_coalesce
from snapmart.plans.loading import (
    DIMENSION_SCHEMAS,
    DIMENSIONS,
    REPLACE,
    dimension_update,
    load_fact_days,
    touched_history,
)
from snapmart.plans.staging import Zones, read_staged, stage_days
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.session import run_together
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.sources import RawSource, days_by_table, touched_days

BASE_SUFFIX = "_base"


@dataclass
class WarehouseRefresh:
    """The per-batch work of the incremental refresh."""

    spark: SparkSession
    zones: Zones
    warehouse: Warehouse
    dimensions: Sequence[str] = ("games_dim", "streamers_dim")
    load_fact: bool = True

    def sources(self) -> list[RawSource]:
        layout = self.zones.day_partitioned
        out = []
        if "games_dim" in self.dimensions:
            out.append(RawSource("raw_games", self.zones.raw_games, RAW_GAMES, layout))
        if "streamers_dim" in self.dimensions or self.load_fact:
            out.append(RawSource("raw_streams", self.zones.raw_streams, RAW_STREAMS, layout))
        return out

    def prepare(self) -> None:
        """Keep the dimensions as they stand now as the base every refold starts from.

        Done once, before the first batch: a restarted refresh keeps the base
        of its first start.
        """
        for dim in self.dimensions:
            base = dim + BASE_SUFFIX
            if not self.warehouse.exists(base):
                self.warehouse.create_dimension(base, DIMENSION_SCHEMAS[dim], self.warehouse.read(dim))

    def restage(self, days: dict[str, list[str]]) -> None:
        if days.get("raw_games") and "games_dim" in self.dimensions:
            stage_days(self.spark, self.zones, days["raw_games"], ("games",))
        if days.get("raw_streams"):
            tables = ["streams_fct"] if self.load_fact else []
            if "streamers_dim" in self.dimensions:
                tables.append("streamers")
            if tables:
                stage_days(self.spark, self.zones, days["raw_streams"], tables)

    def load_steps(self, days: dict[str, list[str]]) -> list:
        """The fact load and dimension refolds of a batch, independent of each other."""
        steps = []
        if self.load_fact and days.get("raw_streams"):
            stream_days = days["raw_streams"]
            steps.append(lambda: load_fact_days(self.spark, self.zones, self.warehouse, stream_days, mode=REPLACE))
        for dim in self.dimensions:
            staged_table, key, _ = DIMENSIONS[dim]
            touched = days.get("raw_games" if dim == "games_dim" else "raw_streams")
            if touched:
                steps.append(lambda d=dim, t=staged_table, k=key, days_=touched: self.refold_dimension(d, t, k, days_))
        return steps

    def load(self, days: dict[str, list[str]]) -> None:
        """Replace the touched fact days and refold the touched dimension keys, side by side."""
        run_together(*self.load_steps(days))

    def refold_dimension(self, dim: str, staged_table: str, key: str, days: list[str]) -> None:
        """Recompute the rows of keys staged on ``days``; other rows stay as they are."""
        keys = read_staged(self.spark, self.zones, staged_table, days).select(key).distinct()
        history = touched_history(self.spark, self.zones, dim, days)
        base = self.warehouse.read(dim + BASE_SUFFIX).join(keys, key, "left_semi")
        refreshed = merge_coalesce(base, dimension_update(history, dim), key)
        untouched = self.warehouse.read(dim).join(keys, key, "left_anti")
        self.warehouse.replace(dim, untouched.unionByName(refreshed))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = days_by_table(batch)
        if not days:
            return
        self.restage(days)
        self.load(days)
        # Each batch commits new dimension versions; drop the ones it superseded.
        for dim in self.dimensions:
            self.warehouse.expire_versions(dim)


def start_refresh(
    refresh: WarehouseRefresh,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    batch_function=None,
) -> StreamingQuery:
    """Start the refresh stream; ``available_now`` processes what has landed, then stops."""
    refresh.prepare()
    stream = touched_days(refresh.spark, refresh.sources(), max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(batch_function or refresh.process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_refresh(refresh: WarehouseRefresh, checkpoint: str, *, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet processed, then return."""
    query = start_refresh(refresh, checkpoint, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
