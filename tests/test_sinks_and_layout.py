"""Landing, partition replacement and declared-schema reads."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from snapmart.plans.ingest import ingest_snapshot, read_landed
from snapmart.plans.loading import create_warehouse_tables, load_fact_days, read_fact
from snapmart.plans.staging import Zones, stage_days
from snapmart.schemas import RAW_STREAMS
from snapmart.session import new_run_folder
from snapmart.sources.raw import read_table, union_snapshots
from snapmart.sources.warehouse import Warehouse


def files_under(spark, path):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    it = fs.listFiles(jvm_path, True)
    out = {}
    while it.hasNext():
        status = it.next()
        name = status.getPath().toString()
        if name.endswith(".parquet"):
            out[name] = status.getModificationTime()
    return out


def test_ingest_shares_one_stamp_keeps_order_and_relands_once(spark):
    root = new_run_folder(spark, "ingest-test")
    streams = spark.createDataFrame([("s2", 5), ("s1", 7), ("s1", 8)], "id string, viewer_count bigint").coalesce(1)
    games = spark.createDataFrame([("g1", "Game")], "id string, name string")
    moment = dt.datetime(2025, 1, 2, 4, 5, 6, tzinfo=dt.timezone.utc)
    stamp = ingest_snapshot(games, streams, f"{root}/raw", collected_at=moment)
    ingest_snapshot(games, streams, f"{root}/raw", collected_at=moment)
    assert stamp == "20250102_T040506Z"
    landed = read_landed(spark, f"{root}/raw", "streams").orderBy("_seq").collect()
    assert [(r.id, r.viewer_count) for r in landed] == [("s2", 5), ("s1", 7), ("s1", 8)]
    assert {(r.snapshot_datetime, r.snapshot_date) for r in landed} == {(stamp, "20250102")}
    landed_games = read_landed(spark, f"{root}/raw", "games").collect()
    assert [(r.id, r.snapshot_datetime) for r in landed_games] == [("g1", stamp)]


def test_missing_declared_column_reads_as_null(spark):
    root = new_run_folder(spark, "schema-test")
    spark.createDataFrame([("s1", "20250101_T000000Z")], "id string, snapshot_datetime string").write.parquet(f"{root}/a")
    rows = read_table(spark, f"{root}/a", RAW_STREAMS).collect()
    assert rows[0].id == "s1" and rows[0].tags is None and rows[0].viewer_count is None
    both = union_snapshots(
        [
            spark.createDataFrame([("s1", 3)], "id string, viewer_count int"),
            spark.createDataFrame([("s2", "x")], "id string, title string"),
        ],
        RAW_STREAMS,
    )
    assert both.schema == RAW_STREAMS
    assert {(r.id, r.viewer_count, r.title) for r in both.collect()} == {("s1", 3, None), ("s2", None, "x")}


def _raw_streams(spark, rows):
    names = [f.name for f in RAW_STREAMS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_STREAMS)


def _row(i, day, started_at="2025-01-01T00:00:00Z"):
    stamp = f"{day}_T000000Z"
    return dict(id=f"s{i}", user_id=f"u{i}", viewer_count=i, started_at=started_at, snapshot_datetime=stamp,
                _seq=i, source_file=f"raw/streams/streams_{stamp}.parquet")


def test_restaging_a_day_leaves_other_days_files_untouched(spark):
    root = new_run_folder(spark, "restage-test")
    _raw_streams(spark, [_row(1, "20250101"), _row(2, "20250102")]).write.parquet(f"{root}/raw")
    zones = Zones(raw_streams=f"{root}/raw", raw_games=f"{root}/raw", staged=f"{root}/staged")
    stage_days(spark, zones, ["20250101", "20250102"], ("streams_fct",))
    before = files_under(spark, zones.staged_path("streams_fct"))
    stage_days(spark, zones, ["20250102"], ("streams_fct",))
    after = files_under(spark, zones.staged_path("streams_fct"))
    day1 = {k: v for k, v in before.items() if "snapshot_date=20250101" in k}
    assert day1 and all(after.get(k) == v for k, v in day1.items())
    assert not any(k in after for k in before if "snapshot_date=20250102" in k)
    staged = spark.read.parquet(zones.staged_path("streams_fct"))
    assert staged.groupBy("snapshot_date").count().where(F.col("count") != 1).count() == 0


def test_unparsable_start_time_fails_the_load_and_leaves_the_fact(spark):
    # A made-up malformed start time.
    root = new_run_folder(spark, "junk-test")
    _raw_streams(spark, [_row(1, "20250101"), _row(2, "20250101", started_at="junk")]).write.parquet(f"{root}/raw")
    zones = Zones(raw_streams=f"{root}/raw", raw_games=f"{root}/raw", staged=f"{root}/staged")
    warehouse = Warehouse(spark, f"{root}/warehouse", f"junk_{uuid.uuid4().hex[:8]}")
    create_warehouse_tables(warehouse, {"streams_fct": None})
    stage_days(spark, zones, ["20250101"], ("streams_fct",))
    with pytest.raises(Exception, match="started_at"):
        load_fact_days(spark, zones, warehouse, ["20250101"])
    assert read_fact(warehouse).count() == 0


def test_scheduled_replay_fails_only_the_run_with_bad_rows(spark):
    from snapmart.plans.runs import replay_scheduled_runs
    from snapmart.schemas import RAW_GAMES

    root = new_run_folder(spark, "replay-test")
    landed = dt.datetime(2025, 1, 1, 6, tzinfo=dt.timezone.utc)
    good = _row(1, "20250101") | {"landed_at": landed}
    bad = _row(2, "20250102") | {"landed_at": landed, "source_file": "raw/streams/streams_20250102_T000000Z.parquet"}
    # A made-up row stamped 20250101 inside the file of 20250102.
    misdated = _row(3, "20250101") | {"landed_at": landed, "source_file": "raw/streams/streams_20250102_T000000Z.parquet"}
    _raw_streams(spark, [good, bad, misdated]).write.parquet(f"{root}/streams")
    games = [
        (f"g{i}", "Game", None, None, f"{day}_T000000Z", i, f"raw/games/games_{day}_T000000Z.parquet", landed)
        for i, day in enumerate(["20250101", "20250102"])
    ]
    spark.createDataFrame(games, RAW_GAMES).write.parquet(f"{root}/games")
    zones = Zones(raw_streams=f"{root}/streams", raw_games=f"{root}/games", staged=f"{root}/staged")
    warehouse = Warehouse(spark, f"{root}/warehouse", f"replay_{uuid.uuid4().hex[:8]}")
    create_warehouse_tables(warehouse, {"games_dim": None, "streamers_dim": None, "streams_fct": None})
    runs = spark.createDataFrame(
        [
            ("r1", "scheduled", dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc), None, None),
            ("r2", "scheduled", dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc), None, None),
        ],
        "run_id string, run_type string, logical_date timestamp, start_date string, end_date string",
    )
    result = replay_scheduled_runs(spark, zones, warehouse, runs)
    assert result.processed_days == ["20250101"]
    assert result.failed_runs == [("r2", "20250102")]
    assert sorted(r.stream_id for r in read_fact(warehouse).collect()) == ["s1"]


def test_expiring_versions_keeps_current_and_foreign_folders(spark):
    from snapmart.schemas import GAMES_DIM

    root = new_run_folder(spark, "expire-test")
    warehouse = Warehouse(spark, f"{root}/wh", f"expire_{uuid.uuid4().hex[:8]}")
    warehouse.create_dimension("games_dim", GAMES_DIM, None)
    for i in range(4):
        rows = spark.createDataFrame([(f"g{i}", "n", None, "20250101")], GAMES_DIM)
        warehouse.replace("games_dim", rows)
    expired = warehouse.expire_versions("games_dim", keep=2)
    assert len(expired) == 3
    remaining = {k.rsplit("/", 2)[-2] for k in files_under(spark, f"{root}/wh/games_dim")}
    assert len(remaining) == 2
    assert [r.game_id for r in warehouse.read("games_dim").collect()] == ["g3"]


def test_fact_partition_layout_counts_rows_and_files(spark, sf0001):
    from snapmart.plans.facts import fact_partition_layout
    from snapmart.plans.quality import fact_duplicate_days

    layout = {r.snapshot_date: (r.files, r.row_count) for r in fact_partition_layout(spark, sf0001).collect()}
    stored = {r.snapshot_date: r.row_count for r in fact_duplicate_days(spark, sf0001).collect()}
    for day, rows in stored.items():
        assert layout[day][1] == rows
    span = [d for d in layout if 20260201 <= d <= 20260302]
    assert len(span) == 30
    assert all(files >= 1 for files, _ in layout.values())
    assert sum(rows for _, rows in layout.values()) > sum(stored.values())
