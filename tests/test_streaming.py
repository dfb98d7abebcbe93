"""The streaming jobs over made-up landing files: a refresh interrupted by late
files ends with the tables of a clean backfill, and the monitors update rows
of touched days instead of adding them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from snapmart.plans.loading import create_warehouse_tables, read_dimension, read_fact
from snapmart.plans.staging import Zones
from snapmart.plans.transform import run_transform
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.session import new_run_folder
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming import WarehouseRefresh, landing_monitor, leaderboard, run_refresh
from snapmart.streaming.broadcasts import read_ended_broadcasts, report_ended_broadcasts
from snapmart.streaming.sources import RawSource

UTC = dt.timezone.utc


def stream_row(i, stream, stamp, user, name, game, viewers, landed):
    # Made-up observations of made-up broadcasts.
    return dict(
        id=stream, user_id=user, user_login=user.lower(), user_name=name, game_id=game, viewer_count=viewers,
        started_at="2025-01-01T00:00:00Z", snapshot_datetime=stamp, _seq=i,
        source_file=f"raw/streams/streams_{stamp}.parquet", landed_at=landed,
    )


def game_row(i, stamp, game, name, landed):
    return dict(id=game, name=name, box_art_url=f"art/{game}", snapshot_datetime=stamp, _seq=i,
                source_file=f"raw/games/games_{stamp}.parquet", landed_at=landed)


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema).withColumn(
        "snapshot_date", F.substring("snapshot_datetime", 1, 8)
    )


def land(spark, df, path):
    df.write.mode("append").partitionBy("snapshot_date").parquet(path)


def test_refresh_with_late_files_equals_backfill(spark):
    root = new_run_folder(spark, "stream-test")
    t1 = dt.datetime(2025, 1, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2025, 1, 2, 1, tzinfo=UTC)
    late = dt.datetime(2025, 1, 4, 1, tzinfo=UTC)
    first_streams = [
        stream_row(1, "s1", "20250101_T000000Z", "U1", "Ann", "g1", 10, t1),
        stream_row(2, "s2", "20250101_T000000Z", "U2", "Bo", "g2", 5, t1),
        stream_row(3, "s2", "20250101_T000000Z", "U2", "Bo", "g2", 6, t1),
        stream_row(4, "s3", "20250102_T000000Z", "U1", "Ann", "g1", 7, t2),
    ]
    late_streams = [stream_row(5, "s1", "20250101_T200000Z", "U1", None, "g2", 30, late)]
    first_games = [game_row(1, "20250101_T000000Z", "g1", "One", t1), game_row(2, "20250101_T000000Z", "g2", "Two", t1)]
    late_games = [game_row(3, "20250101_T200000Z", "g2", "Two v2", late), game_row(4, "20250102_T000000Z", "g1", "One", t2)]

    zones = Zones(raw_streams=f"{root}/raw/streams", raw_games=f"{root}/raw/games", staged=f"{root}/staged",
                  day_partitioned=True)
    land(spark, frame(spark, RAW_STREAMS, first_streams), zones.raw_streams)
    land(spark, frame(spark, RAW_GAMES, first_games), zones.raw_games)
    warehouse = Warehouse(spark, f"{root}/wh", f"stream_{uuid.uuid4().hex[:8]}")
    create_warehouse_tables(warehouse, {"games_dim": None, "streamers_dim": None, "streams_fct": None})
    refresh = WarehouseRefresh(spark, zones, warehouse)
    run_refresh(refresh, f"{root}/checkpoint", max_files_per_trigger=1)
    land(spark, frame(spark, RAW_STREAMS, late_streams), zones.raw_streams)
    land(spark, frame(spark, RAW_GAMES, late_games), zones.raw_games)
    run_refresh(refresh, f"{root}/checkpoint", max_files_per_trigger=1)

    clean_zones = Zones(raw_streams=zones.raw_streams, raw_games=zones.raw_games, staged=f"{root}/clean_staged",
                        day_partitioned=True)
    clean = Warehouse(spark, f"{root}/clean", f"clean_{uuid.uuid4().hex[:8]}")
    create_warehouse_tables(clean, {"games_dim": None, "streamers_dim": None, "streams_fct": None})
    run_transform(spark, clean_zones, clean, ["20250101", "20250102"])

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(read_fact(warehouse)) == rows(read_fact(clean))
    assert len(rows(read_fact(warehouse))) == 4
    for dim in ("games_dim", "streamers_dim"):
        assert rows(read_dimension(warehouse, dim)) == rows(read_dimension(clean, dim))
    assert ("U1", "u1", "Ann", "20250102") in rows(read_dimension(warehouse, "streamers_dim"))

    monitor = landing_monitor(spark, zones.raw_streams, zones.raw_games, f"{root}/monitor", day_partitioned=True)
    monitor.run(f"{root}/monitor_checkpoint", max_files_per_trigger=1)
    report = {(r.table_name, r.source_file): r for r in monitor.read().collect()}
    assert len(report) == 6
    first = report[("raw_streams", "raw/streams/streams_20250101_T000000Z.parquet")]
    assert (first.row_count, first.repeated_rows, first.delay_seconds) == (3, 1, 3600)

    board = leaderboard(spark, zones.raw_streams, f"{root}/board", day_partitioned=True)
    board.run(f"{root}/board_checkpoint", max_files_per_trigger=1)
    top = sorted((r.snapshot_datetime, r.rank, r.game_id, r.total_viewers) for r in board.read().collect())
    assert top == [
        ("20250101_T000000Z", 1, "g1", 10),
        ("20250101_T000000Z", 2, "g2", 5),
        ("20250101_T200000Z", 1, "g2", 30),
        ("20250102_T000000Z", 1, "g1", 7),
    ]


def test_broadcasts_are_reported_once_when_surely_ended(spark):
    root = new_run_folder(spark, "ended-test")
    seen = [
        # A day between polls belongs to one broadcast, a second more begins another.
        ("a", "20250101_T000000Z", 5, 0), ("a", "20250102_T000000Z", 9, 0), ("a", "20250103_T000001Z", 2, 0),
        # A repeat that arrives later doesn't count, a late file does.
        ("b", "20250101_T000000Z", 7, 0), ("b", "20250101_T000000Z", 99, 0), ("b", "20250101_T200000Z", 1, 2),
        # Ended exactly four days before the newest poll, and a second less.
        ("c", "20250104_T000000Z", 3, 1), ("d", "20250104_T000001Z", 4, 1),
        ("e", "20250103_T190000Z", 6, 2), ("e", "20250108_T000000Z", 6, 3),
    ]
    landed = dt.datetime(2025, 1, 1, tzinfo=UTC)
    waves = [
        frame(spark, RAW_STREAMS, [stream_row(i, s, stamp, "U", "U", f"g{i}", v, landed) for i, (s, stamp, v, w) in enumerate(seen) if w == wave])
        for wave in range(4)
    ]
    day = lambda d, h=0, s=0: dt.datetime(2025, 1, d, h, 0, s)
    want = [
        ("a", day(1), day(2), 2, 9, "g1", 9),
        ("a", day(3, 0, 1), day(3, 0, 1), 1, 2, "g2", 2),
        ("b", day(1), day(1, 20), 2, 7, "g5", 1),
        ("c", day(4), day(4), 1, 3, "g6", 3),
        ("e", day(3, 19), day(3, 19), 1, 6, "g8", 6),
    ]
    for restarted in (True, False):
        source = RawSource("raw_streams", f"{root}/{restarted}/raw", RAW_STREAMS, day_partitioned=True)
        output, checkpoint = f"{root}/{restarted}/ended", f"{root}/{restarted}/checkpoint"
        for wave in waves:
            land(spark, wave, source.path)
            if restarted:
                report_ended_broadcasts(spark, source, output, checkpoint)
        report_ended_broadcasts(spark, source, output, checkpoint)
        assert sorted(map(tuple, read_ended_broadcasts(spark, output).collect())) == want
