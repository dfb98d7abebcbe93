"""Rules that must hold whatever the session's settings, zone or other jobs are."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from snapmart.functions.dates import InvalidDateRange, bound_to_date, default_process_day, execution_time, parse_bound
from snapmart.functions.stamps import parse_started_at
from snapmart.operators.merge import DuplicateKeyError
from snapmart.plans.ingest import ingest_snapshot
from snapmart.plans.loading import create_warehouse_tables, upsert_dimension_days
from snapmart.plans.staging import Zones
from snapmart.schemas import STREAMS_FCT
from snapmart.session import new_database_name, new_run_folder
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.monitors import landing_monitor


def _fact_rows(spark, day, title):
    row = {"stream_id": f"s{day}", "snapshot_date": day, "title": title, "viewer_count": 1}
    return spark.createDataFrame([tuple(row.get(f.name) for f in STREAMS_FCT.fields)], STREAMS_FCT)


def test_reloads_side_by_side_keep_other_days(spark):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    warehouse = Warehouse(spark, new_run_folder(spark, "test"), new_database_name("reloads"))
    create_warehouse_tables(warehouse, {"streams_fct": None})
    days = [20260201, 20260202, 20260203, 20260204]
    for day in days:
        warehouse.append("streams_fct", _fact_rows(spark, day, "old"))
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda day: warehouse.replace_partitions("streams_fct", _fact_rows(spark, day, "new")), days[:2]))
    spark.catalog.refreshTable(warehouse.name("streams_fct"))
    got = {r.snapshot_date: r.title for r in warehouse.read("streams_fct").collect()}
    assert got == {20260201: "new", 20260202: "new", 20260203: "old", 20260204: "old"}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


@pytest.mark.parametrize("days", [["20260201"], ["20260201", "20260202"]])
def test_a_key_repeated_within_a_day_is_rejected(spark, days):
    root = new_run_folder(spark, "test")
    warehouse = Warehouse(spark, f"{root}/warehouse", new_database_name("repeats"))
    create_warehouse_tables(warehouse, {"games_dim": None})
    staged = spark.createDataFrame([("g", "a", "u", d) for d in [*days, days[0]]], "game_id string, name string, box_art_url string, snapshot_date string")
    staged.write.partitionBy("snapshot_date").parquet(f"{root}/staged/games")
    zones = Zones(raw_streams=f"{root}/raw/streams", raw_games=f"{root}/raw/games", staged=f"{root}/staged")
    with pytest.raises(DuplicateKeyError):
        upsert_dimension_days(spark, zones, warehouse, "games_dim", days)


def test_default_day_at_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        run = spark.sql("select timestamp'2026-03-08 04:30:00Z' as at, 'scheduled' as kind")
        assert run.select(default_process_day(execution_time("kind", "at"))).first()[0] == "20260307"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_bounds_hold_nothing_else(spark):
    with pytest.raises(InvalidDateRange):
        parse_bound("20260201\n")
    bounds = spark.createDataFrame([("20260201\n",), ("20260201",)], "b string")
    assert [r[0] for r in bounds.select(bound_to_date("b")).collect()] == [None, dt.date(2026, 2, 1)]


def test_start_times_are_iso_8601(spark):
    parsed = lambda text: spark.createDataFrame([(text,)], "s string").select(parse_started_at("s")).first()[0]
    for text in ("2026-02-14T10:00Z", "20260214T100000Z", "2026-02-14T10:00:00+09:00", "20260214T1000-0500"):
        assert parsed(text) == dt.datetime(2026, 2, 14, 10), text
    for text in ("2026-2-4 1:2:3", "2026-02-14T10:00:00 UTC", "2026-02-14T10:00:00 Europe/Paris", " 2026-02-14T10:00:00Z ", "2026-02-30T10:00:00Z"):
        with pytest.raises(Exception, match="started_at"):
            parsed(text)


def test_monitor_over_ingested_polls(spark):
    # Two made-up polls.
    root = new_run_folder(spark, "test")
    games = spark.createDataFrame([("g", "Game")], "id string, name string")
    streams = spark.createDataFrame([("s", "u", "g", 5)], "id string, user_id string, game_id string, viewer_count long")
    for hour in (0, 4):
        ingest_snapshot(games, streams, f"{root}/raw", dt.datetime(2026, 2, 1, hour, tzinfo=dt.timezone.utc))
    monitor = landing_monitor(spark, f"{root}/raw/streams", f"{root}/raw/games", f"{root}/monitor", day_partitioned=True)
    monitor.run(f"{root}/checkpoint")
    files = monitor.read().select("source_file").collect()
    assert sorted(r[0] for r in files) == [f"raw/{k}/{k}_20260201_T0{h}0000Z.parquet" for k in ("games", "streams") for h in (0, 4)]
