"""Late files and repeated runs must leave the warehouse as a clean load would."""

import datetime as dt

from snapmart.plans.loading import create_warehouse_tables
from snapmart.plans.runs import repair_late, replay_scheduled_runs
from snapmart.plans.staging import Zones
from snapmart.schemas import RAW_GAMES, RAW_STREAMS
from snapmart.session import new_database_name, new_run_folder
from snapmart.sources.warehouse import Warehouse

DAYS = ("20260201", "20260202")


def _write_raw(spark, root, names):
    """Made-up polls: (day, hour, when it landed, the streamer's name)."""
    streams, games = [], []
    for seq, (day, hour, landed, name) in enumerate(names):
        common = {"_seq": seq, "landed_at": landed, "snapshot_datetime": f"{day}_T{hour:02}0000Z"}
        streams.append(common | {"id": "s", "user_id": "u", "user_name": name, "game_id": "g", "viewer_count": 1})
        games.append(common | {"id": "g", "name": "Game"})
    for kind, rows, schema in (("streams", streams, RAW_STREAMS), ("games", games, RAW_GAMES)):
        rows = [r | {"source_file": f"raw/{kind}/{kind}_{r['snapshot_datetime']}.parquet"} for r in rows]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(f"{root}/raw_{kind}")
    return Zones(raw_streams=f"{root}/raw_streams", raw_games=f"{root}/raw_games", staged=f"{root}/staged")


def _warehouse(spark, root):
    warehouse = Warehouse(spark, f"{root}/warehouse", new_database_name("repair"))
    create_warehouse_tables(warehouse, {"games_dim": None, "streamers_dim": None, "streams_fct": None})
    return warehouse


def _runs(spark, *runs):
    rows = [(f"scheduled__{i}", "scheduled", at, None, None) for i, at in enumerate(runs)]
    return spark.createDataFrame(rows, "run_id string, run_type string, logical_date timestamp, start_date string, end_date string")


def _at(day, hour=0):
    return dt.datetime(2026, 2, day, hour, tzinfo=dt.timezone.utc)


def test_late_file_sets_what_no_later_day_sets(spark):
    root = new_run_folder(spark, "test")
    zones = _write_raw(
        spark, root, [(DAYS[0], 0, _at(1, 1), "old"), (DAYS[0], 4, _at(4, 1), "new"), (DAYS[1], 0, _at(2, 1), None)]
    )
    warehouse = _warehouse(spark, root)
    done = replay_scheduled_runs(spark, zones, warehouse, _runs(spark, _at(2), _at(3)))
    assert done.processed_days == list(DAYS) and not done.failed_runs
    names = lambda: [tuple(r) for r in warehouse.read("streamers_dim").select("user_name", "last_updated_date").collect()]
    assert names() == [("old", DAYS[1])]
    assert repair_late(spark, zones, warehouse) == [DAYS[0]]
    assert names() == [("new", DAYS[1])]
    assert warehouse.read("streams_fct").count() == 3


def test_each_run_of_a_day_appends_what_it_sees(spark):
    root = new_run_folder(spark, "test")
    zones = _write_raw(spark, root, [(DAYS[0], 0, _at(1, 1), "a"), (DAYS[0], 4, _at(3, 8), "b")])
    warehouse = _warehouse(spark, root)
    done = replay_scheduled_runs(spark, zones, warehouse, _runs(spark, _at(2), _at(2, 12), _at(3)))
    assert done.processed_days == [DAYS[0]] and done.failed_runs == [("scheduled__2", DAYS[1])]
    # The first run sees one poll, the second one both.
    assert warehouse.read("streams_fct").count() == 3
