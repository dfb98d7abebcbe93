"""Set overlaps and inequality against comparing all pairs."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from snapmart.operators.measures import by_fraction, concentration, set_overlaps


def test_overlaps_with_a_member_of_every_set(spark):
    rng = np.random.default_rng(2)
    rows = {(f"s{i}", "busy") for i in range(300)} | {(f"s{rng.integers(300)}", f"m{rng.integers(80)}") for _ in range(900)}
    sets = defaultdict(set)
    for s, m in rows:
        sets[s].add(m)
    want = {(a, b, len(x & y), len(x | y)) for a, x in sets.items() for b, y in sets.items() if a != b and x & y}
    found = set_overlaps(spark.createDataFrame(sorted(rows), "s string, m string"), "s", "m").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_fractions_order_exactly(spark):
    pairs = [(1, 3), (2, 6), (333_333_333, 999_999_999), (333_333_333, 1_000_000_000), (333_333_334, 999_999_999), (1, 1), (5, 7)]
    rows = spark.createDataFrame(pairs, "p bigint, q bigint").coalesce(1).orderBy(*by_fraction("p", "q"), F.desc("q")).collect()
    assert [tuple(r) for r in rows] == sorted(pairs, key=lambda f: (-Fraction(*f), -f[1]))


def test_concentration_over_ranges(spark):
    rng = np.random.default_rng(4)
    groups = {"wide": (10 ** rng.uniform(0, 12, 400)).astype(int).tolist(), "equal": [7] * 50, "none": [0, 0], "one": [5], "low": [-3, 0, 1, 1, 9]}
    rows = [(g, x) for g, values in groups.items() for x in values]
    found = {r.g: r for r in concentration(spark.createDataFrame(rows, "g string, x bigint"), "g", "x").collect()}
    for g, values in groups.items():
        total, n = sum(values), len(values)
        assert (found[g].members, found[g].total) == (n, total)
        if total:
            gini = Fraction(sum(abs(a - b) for a in values for b in values), 2 * n * total)
            assert abs(found[g].gini - gini) < 1e-12 and abs(found[g].top_share - max(values) / total) < 1e-12
        else:
            assert found[g].gini is None and found[g].top_share is None
