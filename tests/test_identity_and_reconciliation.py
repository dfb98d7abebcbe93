"""Versions of dimension rows, facts read with them, and repairs of a warehouse."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from snapmart.operators.history import versions, with_version_then
from snapmart.plans import identity, reconciliation
from snapmart.plans.dimensions import backfill_games_dim, backfill_streamers_dim
from snapmart.plans.facts import backfill_streams_fct
from snapmart.plans.loading import create_warehouse_tables, read_fact
from snapmart.plans.runs import replay_scheduled_runs
from snapmart.plans.workspace import open_workspace
from snapmart.schemas import GAMES_DIM, STREAMERS_DIM, STREAMS_FCT
from snapmart.session import new_database_name, new_run_folder
from snapmart.sources.warehouse import Warehouse

NAMES = ("user_login", "user_name")


def test_versions_by_hand(spark):
    stored = spark.createDataFrame([("a", "la", None, "20260110"), ("kept", "lk", "K", "20260111")], STREAMERS_DIM)
    staged = spark.createDataFrame(
        [
            ("a", "la", None, "20260201"),
            ("a", "la", "Anna", "20260202"),
            ("a", None, "anna", "20260203"),
            ("a", "la", None, "20260204"),
            ("a", "la", "Anna", "20260205"),
            ("a", "la", "Anna", "20260206"),
            ("new", None, None, "20260203"),
            ("new", None, "", "20260204"),
        ],
        "user_id string, user_login string, user_name string, snapshot_date string",
    )
    history = versions(stored, staged, "user_id", NAMES, "last_updated_date", "snapshot_date")
    assert sorted(map(tuple, history.collect()), key=str) == sorted(
        [
            ("a", 1, "la", None, "20260110", "20260202"),
            ("a", 2, "la", "Anna", "20260202", "20260203"),
            ("a", 3, "la", "anna", "20260203", "20260205"),
            ("a", 4, "la", "Anna", "20260205", None),
            ("kept", 1, "lk", "K", "20260111", None),
            ("new", 1, None, None, "20260203", "20260204"),
            ("new", 2, None, "", "20260204", None),
        ],
        key=str,
    )
    rows = [("a", 20260109), ("a", 20260110), ("a", 20260203), ("a", 20260203), ("a", 20260301), ("nobody", 20260301), (None, 20260301)]
    facts = spark.createDataFrame(rows, "user_id string, snapshot_date bigint")
    then = with_version_then(facts, history, "user_id", "snapshot_date").select("user_id", "snapshot_date", "version").collect()
    found = Counter(map(tuple, then))
    assert found == Counter([(*r, v) for r, v in zip(rows, [None, 1, 3, 3, 4, None, None])])


def test_last_versions_are_the_current_dimension(spark, sf0001):
    current = backfill_streamers_dim(spark, sf0001).select("user_id", *NAMES)
    last = identity.streamers_dim_history(spark, sf0001).where("valid_to IS NULL").select("user_id", *NAMES)
    assert last.exceptAll(current).isEmpty() and current.exceptAll(last).isEmpty()


def by_key(df, keys):
    out = defaultdict(Counter)
    for r in df.collect():
        values = tuple(tuple(v) if isinstance(v, list) else v for v in r)
        out[tuple(r[k] for k in keys)][values] += 1
    return out


def test_reconciliation_equals_comparing_collected_rows(spark, sf0001):
    ws = open_workspace(spark, sf0001, "test_reconcile")
    replay_scheduled_runs(spark, ws.zones, ws.warehouse, ws.table("transform_runs"))
    pairs = {
        "streams_fct": (ws.fact(), backfill_streams_fct(spark, sf0001), ("stream_id", "snapshot_datetime"), "snapshot_date"),
        "streamers_dim": (ws.dimension("streamers_dim"), backfill_streamers_dim(spark, sf0001), ("user_id",), "last_updated_date"),
        "games_dim": (ws.dimension("games_dim"), backfill_games_dim(spark, sf0001), ("game_id",), "last_updated_date"),
    }
    want = defaultdict(lambda: [0, 0, 0])
    for name, (stored, expected, keys, day) in pairs.items():
        have = by_key(stored, keys)
        for key, rows in by_key(expected, keys).items():
            counts = want[name, str(next(iter(rows))[expected.columns.index(day)])]
            counts[0] += 1
            counts[1] += key not in have
            counts[2] += key in have and have[key] != rows
    found = reconciliation.reconcile_warehouse(spark, sf0001).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in found} == want and len(found) == len(want)
    assert sum(r.missing_keys for r in found) > 0


def test_repair_touches_what_differs(spark):
    """Made-up facts: a doubled day, a day that should not be there, a changed order of tags."""
    columns = [f.name for f in STREAMS_FCT.fields]

    def fact(*rows):
        values = [{"stream_id": i, "user_id": "u", "game_id": "g", "snapshot_date": d, "tags": t} for i, d, t in rows]
        return spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], STREAMS_FCT)

    def warehouse(rows, names):
        made = Warehouse(spark, new_run_folder(spark, "test"), new_database_name("test"))
        dim = spark.createDataFrame([(k, "l", n, "20260201") for k, n in names], STREAMERS_DIM)
        create_warehouse_tables(made, {"streams_fct": fact(*rows), "streamers_dim": dim, "games_dim": spark.createDataFrame([], GAMES_DIM)})
        return made

    right = [("a", 1, ["x", "y"]), ("b", 2, None), ("c", 3, []), ("c", 3, [])]
    stored = warehouse([("a", 1, ["y", "x"]), ("b", 2, None), ("b", 2, None), ("c", 3, []), ("c", 3, []), ("d", 4, None)], [("u", "U"), (None, "N")])
    expected = warehouse(right, [("u", "V"), (None, "N"), ("w", None)])
    report = {tuple(r) for r in reconciliation.reconcile(stored, expected).collect()}
    assert report == {
        ("streams_fct", "1", 1, 0, 1),
        ("streams_fct", "2", 1, 0, 1),
        ("streams_fct", "3", 1, 0, 0),
        ("streamers_dim", "20260201", 3, 1, 1),
    }
    assert read_fact(stored).exceptAll(fact(*right)).isEmpty() and read_fact(stored).count() == 4
    again = reconciliation.reconcile(stored, expected)
    assert again.where((F.col("missing_keys") > 0) | (F.col("changed_keys") > 0)).isEmpty()
