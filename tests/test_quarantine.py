"""Rows that a strict load would fail on are set aside, and the others are loaded."""

import pytest

from snapmart.plans.quarantine import judged_rows, load_with_quarantine
from snapmart.plans.workspace import open_workspace
from snapmart.schemas import RAW_STREAMS

GOOD = "20260203_T040000Z"
START = "2026-02-03T01:00:00Z"


@pytest.fixture()
def raw(spark):
    # Made-up broadcasts of two polls; most rows are broken on purpose.
    rows = [
        ("a", GOOD, "unknown"), ("a", GOOD, START), ("a", GOOD, START), ("b", GOOD, None), ("c", GOOD, ""),
        ("d", None, START), ("e", "20260204_T040000Z", "unknown"), ("f", "20260203_T250000Z", START),
        ("g", "20260203", START), ("h", f"{GOOD}\n", START), ("i", GOOD, "2026-02-30T01:00:00Z"),
    ]
    file = lambda day: f"raw/streams/streams_{day}_T040000Z.parquet"
    values = [
        {"id": i, "user_id": "u", "game_id": "g", "snapshot_datetime": stamp, "started_at": start, "viewer_count": 10 + n, "_seq": n, "source_file": file("20260203")}
        for n, (i, stamp, start) in enumerate(rows)
    ]
    values.append({**values[0], "_seq": 99, "source_file": file("20260205")})
    return spark.createDataFrame([tuple(v.get(f.name) for f in RAW_STREAMS) for v in values], RAW_STREAMS)


def test_reasons(raw):
    reasons = {r._seq: r.reason for r in judged_rows(raw).collect()}
    assert reasons == {
        0: "unreadable", 1: None, 2: None, 3: None, 4: None, 5: "misdated", 6: "misdated",
        7: "unreadable", 8: "unreadable", 9: "unreadable", 10: "unreadable", 99: "misdated",
    }


def test_a_good_copy_replaces_a_broken_first_one(spark, sf0001, raw):
    ws = open_workspace(spark, sf0001, "test_quarantine", seed=("streams_fct",))
    stored = ws.fact().count()
    for mode in ("append", "replace"):
        account = load_with_quarantine(spark, ws.zones, ws.warehouse, raw, f"{ws.root}/bad", mode=mode)
        assert sorted(map(tuple, account.collect())) == [("20260203", 11, 2, 5, 1, 3), ("20260205", 1, 1, 0, 0, 0)]
        new = ws.fact().where("snapshot_date = 20260203 and user_id = 'u'").collect()
        assert sorted((r.stream_id, r.viewer_count) for r in new) == [("a", 11), ("b", 13), ("c", 14)]
        assert ws.fact().count() == stored + 3
        assert spark.read.parquet(f"{ws.root}/bad").count() == 8


def test_nothing_to_load(spark, sf0001, raw):
    ws = open_workspace(spark, sf0001, "test_quarantine", seed=("streams_fct",))
    stored = ws.fact().count()
    assert load_with_quarantine(spark, ws.zones, ws.warehouse, raw.limit(0), f"{ws.root}/bad").count() == 0
    assert ws.fact().count() == stored
