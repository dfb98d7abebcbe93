"""Erasing people who ask for it, wherever the pipeline keeps them.

``erase_people`` removes all rows of the given streamers from the raw zone,
the staged folders and every warehouse table that names streamers, and
reports what it removed. Only polls and days that hold one of them are
rewritten, each once: Spark swaps the new folders in after all of them are
written, so they are read from the ones they replace and no further copy is
kept. All other rows stay as they were, repeats included. As the raw zone no
longer holds the people, no later backfill brings them back.

A replaced dimension leaves its previous version on storage. Those that the
given warehouse object wrote are deleted at once. Versions written by
earlier sessions must be removed by whoever keeps that storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.plans.ingest import landed_schema
from snapmart.plans.staging import STAGED_TABLES, Zones
from snapmart.session import run_together, shared_root
from snapmart.sources.raw import read_table
from snapmart.sources.sinks import write_partitions
from snapmart.sources.warehouse import Warehouse

PERSON = "user_id"
REPORTED = ("streamers_dim", "streams_fct")
# Up to so many people (about 100 MB) are known to every executor, so that no table is shuffled to find their rows.
PEOPLE_AT_HAND = 2_000_000


def removed_rows(rows: DataFrame, people: DataFrame, table: str) -> DataFrame:
    """Per person the number of rows in a table, 0 for none."""
    held = rows.groupBy(PERSON).agg(F.count("*").alias("n"))
    return people.join(held, PERSON, "left").select(F.lit(table).alias("table_name"), PERSON, F.coalesce("n", F.lit(0)).alias("removed_rows"))


def holding_folders(rows: DataFrame, folders: Sequence[str], people: DataFrame) -> tuple[list[Row], list[Row]]:
    """The partitions that hold one of the people, and those of them that hold nobody else."""
    asked = people.select(PERSON, F.lit(True).alias("asked"))
    counted = rows.select(PERSON, *folders).join(asked, PERSON, "left").groupBy(*folders)
    held = counted.agg(F.count("asked").alias("gone"), F.count("*").alias("n")).where("gone > 0").collect()
    return held, [r for r in held if r["gone"] == r["n"]]


def erase_from_folder(spark: SparkSession, path: str, schema: T.StructType, folders: Sequence[str], people: DataFrame) -> int:
    """Rewrite the partition folders of a Parquet folder that hold one of the people; returns their number.

    The last of ``folders`` names a partition: a day, or the stamp of a poll.
    """
    rows = read_table(spark, path, schema)
    holding, emptied = holding_folders(rows, folders, people)
    if not holding:
        return 0
    name = folders[-1]
    kept = rows.where(F.col(name).isin([r[name] for r in holding])).join(people, PERSON, "left_anti")
    write_partitions(kept, path, folders, rebalance=False, compression="zstd")
    nobody = spark.createDataFrame([], T.StructType([f for f in schema if f.name not in folders]))
    for left in emptied:
        # A folder in which nobody stays is overwritten with no rows.
        nobody.write.mode("overwrite").parquet("/".join([path, *(f"{f}={left[f]}" for f in folders)]))
    return len(holding)


def erase_from_warehouse(warehouse: Warehouse, table: str, people: DataFrame) -> None:
    """Remove the people from one table, day by day where it is partitioned by day."""
    rows = warehouse.read(table)
    if "snapshot_date" in rows.columns:
        holding, emptied = holding_folders(rows, ["snapshot_date"], people)
        if holding:
            days = [r["snapshot_date"] for r in holding]
            warehouse.replace_partitions(table, rows.where(F.col("snapshot_date").isin(days)).join(people, PERSON, "left_anti"))
            warehouse.clear_days(table, [r["snapshot_date"] for r in emptied])
        return
    if not rows.join(people, PERSON, "left_semi").isEmpty():
        warehouse.replace(table, rows.join(people, PERSON, "left_anti"))
    warehouse.expire_versions(table, keep=1)


def erase_people(spark: SparkSession, zones: Zones, warehouse: Warehouse, people: DataFrame) -> DataFrame:
    """Erase the streamers in ``people`` (``user_id``); returns the rows removed per person and table.

    The raw zone is the landed one, in folders by day and poll.
    """
    shared_root(spark)
    people = people.select(PERSON).where(F.col(PERSON).isNotNull()).distinct().checkpoint()
    if people.count() <= PEOPLE_AT_HAND:
        people = F.broadcast(people)
    raw = landed_schema("streams")
    report = removed_rows(read_table(spark, zones.raw_streams, raw), people, "raw_streams")
    for table in REPORTED:
        report = report.unionByName(removed_rows(warehouse.read(table), people, table))
    report = report.checkpoint()
    named = [t for t in warehouse.tables() if PERSON in warehouse.columns(t)]
    run_together(
        lambda: erase_from_folder(spark, zones.raw_streams, raw, ["snapshot_date", "snapshot_datetime"], people),
        *(
            lambda t=t: erase_from_folder(spark, zones.staged_path(t), STAGED_TABLES[t], ["snapshot_date"], people)
            for t in ("streamers", "streams_fct")
        ),
        *(lambda t=t: erase_from_warehouse(warehouse, t, people) for t in named),
    )
    return report
