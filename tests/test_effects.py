"""Effects of groups apart from their units, against solving all equations at once."""

import math
from collections import defaultdict

import numpy as np
import pytest

from snapmart.operators.effects import group_effects
from snapmart.plans.audience import audience_lift
from snapmart.sources.raw import read_named


def solved_at_once(rows):
    """Effects and comparable groups of (unit, group, value) rows by one dense least-squares solution."""
    units, groups = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    matrix = np.zeros((len(rows), len(units) + len(groups)))
    label = {g: g for g in groups}
    members = defaultdict(set)
    for i, (u, g, _) in enumerate(rows):
        matrix[i, units.index(u)] = matrix[i, len(units) + groups.index(g)] = 1
        members[u].add(g)
    for _ in groups:
        for linked in members.values():
            smallest = min(label[g] for g in linked)
            label.update((g, smallest) for g in linked)
    effects = np.linalg.lstsq(matrix, np.array([r[2] for r in rows]), rcond=None)[0][len(units) :]
    of_rows = defaultdict(list)
    for _, g, _ in rows:
        of_rows[label[g]].append(effects[groups.index(g)])
    return {g: (label[g], e - np.mean(of_rows[label[g]])) for g, e in zip(groups, effects)}


def assert_effects(found, rows):
    want = solved_at_once(rows)
    assert {r.g for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert r.comparable_group == want[r.g][0]
        assert abs(r.effect - want[r.g][1]) < 1e-7
        assert r.observations == sum(g == r.g for _, g, _ in rows)
        assert r.units == len({u for u, g, _ in rows if g == r.g})


def test_effects_of_separate_and_chained_groups(spark):
    rng = np.random.default_rng(5)
    busy = [("busy", f"g{i:02}", float(i % 7)) for i in range(14) for _ in range(3)]
    mixed = [(f"u{rng.integers(40)}", f"g{rng.integers(14):02}", float(rng.normal())) for _ in range(200)]
    # Each streamer of the chain links two neighbours only.
    chain = [(f"c{i}", f"h{i + j:02}", float(rng.normal())) for i in range(7) for j in (0, 1)]
    alone = [("one", "z", 3.0), ("two", "z", 5.0), ("two", "z", 1.0)]
    rows = [*busy, *mixed, *chain, *alone]
    values = spark.createDataFrame([*rows, (None, "g01", 9.0), ("u1", None, 9.0), ("u1", "g01", None)], "u string, g string, v double")
    found = group_effects(values, "u", "g", "v").collect()
    assert_effects(found, rows)
    assert next(r.effect for r in found if r.g == "z") == 0


def test_no_rows_and_no_links(spark):
    schema = "u string, g string, v double"
    assert group_effects(spark.createDataFrame([], schema), "u", "g", "v").count() == 0
    found = group_effects(spark.createDataFrame([("a", "x", 1.0), ("b", "y", 2.0)], schema), "u", "g", "v").collect()
    assert sorted((r.g, r.comparable_group, r.effect) for r in found) == [("x", "x", 0.0), ("y", "y", 0.0)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_lift_of_categories(spark, request, tables):
    streams = read_named(spark, request.getfixturevalue(tables), "raw_streams")
    first = {}
    for r in streams.select("id", "snapshot_datetime", "_seq", "user_id", "game_id", "viewer_count").orderBy("_seq").collect():
        first.setdefault((r.id, r.snapshot_datetime), (r.user_id, r.game_id, math.log1p(max(0, r.viewer_count))))
    rows = list(first.values())
    lifts = {r.game_id: r for r in audience_lift(streams).collect()}
    units = defaultdict(list)
    for u, g, y in rows:
        units[u].append(y - math.log(lifts[g].lift))
    # What a streamer's level and the lift leave unexplained adds up to nothing in every category.
    left = defaultdict(float)
    for u, g, y in rows:
        left[g] += y - math.log(lifts[g].lift) - sum(units[u]) / len(units[u])
    assert set(left) == set(lifts) and max(map(abs, left.values())) < 1e-6
