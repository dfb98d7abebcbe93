"""Large tables are shuffled once on their way to a table, and not copied in between."""

import os
import re

from pyspark.sql import functions as F

from snapmart.functions.stamps import parse_started_at
from snapmart.operators.reconcile import compare_keys
from snapmart.plans.erasure import erase_from_folder
from snapmart.plans import staging
from snapmart.plans.analytics import game_viewership
from snapmart.plans.ingest import ingest_polls
from snapmart.plans.loading import staged_day_by_day
from snapmart.plans.staging import STAGED_STREAMS_FCT, Zones, by_day, daily_observations
from snapmart.schemas import RAW_STREAMS
from snapmart.session import new_database_name, new_run_folder
from snapmart.sources.sinks import write_daily_partition, write_partitions
from snapmart.sources.warehouse import Warehouse


def made_up_polls(spark, polls=4, rows=50):
    """Made-up rows: every broadcast is seen in each poll, one a day, and once more in the last."""
    one = spark.range(polls * rows + 1).select(
        F.concat(F.lit("s"), F.col("id") % rows).alias("id"),
        F.concat(F.lit("u"), F.col("id") % 7).alias("user_id"),
        F.format_string("202602%02d_T000000Z", F.least(F.col("id").cast("int") / rows, F.lit(polls - 1)).cast("int") + 1).alias("snapshot_datetime"),
        F.col("id").alias("_seq"),
    )
    known = set(one.columns)
    return one.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_STREAMS if f.name not in known))


def shuffles(df):
    return len(re.findall(r"Exchange (?:range|hash|round)", df._jdf.queryExecution().executedPlan().toString(), re.I))


def test_one_shuffle_serves_repeats_and_day_folders(spark):
    seen = daily_observations(by_day(made_up_polls(spark), "id"))
    assert shuffles(seen) == 1
    assert seen.count() == 200 and seen.agg(F.max("_seq")).first()[0] == 199


def test_polls_of_a_broadcast_are_shuffled_side_by_side(spark):
    plan = by_day(made_up_polls(spark), "id")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange rangepartitioning.*\n\W*Sort \[id#", plan)


def test_a_large_table_is_dealt_to_more_tasks(spark, monkeypatch):
    polls = made_up_polls(spark)
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 20)
    assert by_day(polls, "id").rdd.getNumPartitions() == 11
    assert staging.observations(polls, cluster_by=["id"]).rdd.getNumPartitions() == 11


def test_viewership_sends_no_row_per_broadcast_to_its_totals(spark):
    report = game_viewership(made_up_polls(spark))
    assert {(r.observations, r.streams, r.streamers) for r in report.collect()} == {(50, 50, 7)}
    expand = re.search(r"Expand \[(.*)", report._jdf.queryExecution().optimizedPlan().toString()).group(1)
    assert not re.search(r"\bid#", expand)


def test_erasing_rewrites_folders_without_a_copy(spark):
    root = new_run_folder(spark, "test_erasing")
    rows = made_up_polls(spark).select("user_id", "_seq", F.substring("snapshot_datetime", 1, 8).alias("snapshot_date"))
    write_partitions(rows, root, ["snapshot_date"])
    people = spark.createDataFrame([("u1",)], "user_id string")
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    kept_before = {d for d in os.listdir(checkpoints) if d.startswith("rdd-")}
    expected = rows.where("user_id <> 'u1'").count()
    assert erase_from_folder(spark, root, rows.schema, ["snapshot_date"], people) == 4
    assert spark.read.schema(rows.schema).parquet(root).where("user_id <> 'u1'").count() == expected
    assert spark.read.schema(rows.schema).parquet(root).where("user_id = 'u1'").isEmpty()
    assert {d for d in os.listdir(checkpoints) if d.startswith("rdd-")} == kept_before


def test_a_sorted_backlog_is_landed_as_it_comes(spark):
    root = new_run_folder(spark, "test_backlog")
    poll = spark.range(0, 100, 1, 2).select(F.col("id").cast("string"), F.timestamp_seconds(F.lit(1769904000)).alias("collected_at"))
    poll = poll.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_STREAMS if f.name in ("user_id", "title")))
    ingest_polls(poll, poll, root)
    landed = spark.read.parquet(f"{root}/streams")
    # Each of the two tasks wrote its own rows.
    assert landed.count() == 100 and len(landed.inputFiles()) == 2


def test_a_load_reads_each_day_in_tasks_of_its_own(spark):
    zones = Zones("", "", new_run_folder(spark, "test_load"))
    days = [f"202602{d:02d}" for d in range(1, 5)]
    rows = made_up_polls(spark).withColumnsRenamed({"id": "stream_id"}).withColumn("snapshot_date", F.substring("snapshot_datetime", 1, 8))
    write_partitions(rows.select(*STAGED_STREAMS_FCT.names), zones.staged_path("streams_fct"), ["snapshot_date"])
    staged = staged_day_by_day(spark, zones, "streams_fct", days[:3])
    per_task = staged.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("snapshot_date").alias("days"))
    assert staged.count() == 150 and per_task.agg(F.max("days")).first()[0] == 1


def test_staged_and_loaded_days_are_compressed_well(spark):
    root = new_run_folder(spark, "test_compressed")
    rows = spark.range(4).select("id", (F.col("id") % 2).alias("snapshot_date"))
    write_daily_partition(rows, f"{root}/staged")
    warehouse = Warehouse(spark, f"{root}/warehouse", new_database_name("test_compressed"))
    warehouse.create_fact("fact", rows.schema, ["snapshot_date"], rows)
    warehouse.replace_partitions("fact", rows.where("snapshot_date = 1"))
    files = [*spark.read.parquet(f"{root}/staged").inputFiles(), *warehouse.read("fact").inputFiles()]
    assert len(files) >= 4 and all(f.endswith(".zstd.parquet") for f in files)
    assert warehouse.read("fact").count() == 4


def test_a_start_text_is_parsed_once(spark):
    texts = spark.createDataFrame([("2026-02-01T10:20:30Z",), ("20260201T102030+0100",), ("",), (None,)], "t string")
    parsed = texts.select(parse_started_at("t").cast("string").alias("at"))
    assert [r["at"] for r in parsed.collect()] == ["2026-02-01 10:20:30"] * 2 + [None] * 2
    assert parsed._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 4


def test_compared_rows_are_shuffled_without_their_texts(spark):
    schema = "k string, day string, a string, b string, tags array<string>"
    old = [("1", "d", "x", None, ["p", None]), ("2", "d", None, "x", []), ("3", "d", "x", "y", ["p", "q"]), ("4", "d", "x", "y", None)]
    new = [("1", "d", None, "x", ["p", None]), ("2", "d", None, "x", [None]), ("3", "d", "x", "y", ["q", "p"]), ("4", "d", "x", "y", None)]
    compared = compare_keys(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], "day")
    assert {r.k: r.differs for r in compared.collect()} == {"1": True, "2": True, "3": True, "4": False}
    shuffled = compared._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression", 1)[1]
    columns = next(line for line in shuffled.splitlines() if "Project [" in line)
    assert not re.search(r"[\[ ]tags#\d+[,\]]", columns)
