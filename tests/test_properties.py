"""Properties: folding equals the day-by-day upsert loop, upserts and dedup are
idempotent and independent of partitioning, and the approximate reports stay
within their stated error of the exact answers."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapmart.operators.merge import fold_updates, merge_coalesce
from snapmart.plans import analytics
from snapmart.plans.staging import observations
from snapmart.sources.raw import read_named

DAYS = ["20250101", "20250102", "20250103", "20250104"]
KEYS = ["k1", "k2", "k3", ""]
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "", " a", "A", "ä"]))

updates = st.lists(
    st.tuples(st.sampled_from(KEYS), st.sampled_from(DAYS), VALUES, VALUES),
    max_size=12,
    unique_by=lambda t: (t[0], t[1]),
)
stored = st.lists(st.tuples(st.sampled_from(KEYS), VALUES, VALUES, st.sampled_from(["20241231", "20250102"])), max_size=4, unique_by=lambda t: t[0])

SCHEMA = "k string, a string, b string, d string"


def python_loop(stored_rows, update_rows):
    """The day-by-day upsert loop, in plain Python."""
    table = {k: [a, b, d] for k, a, b, d in stored_rows}
    for day in sorted({u[1] for u in update_rows}):
        for k, d, a, b in (u for u in update_rows if u[1] == day):
            row = table.get(k, [None, None, None])
            table[k] = [a if a is not None else row[0], b if b is not None else row[1], d]
    return {(k, *v) for k, v in table.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_rows=stored, update_rows=updates)
def test_fold_then_merge_equals_day_by_day_loop(spark, stored_rows, update_rows):
    target = spark.createDataFrame(stored_rows, SCHEMA)
    staged = spark.createDataFrame([(k, a, b, d) for k, d, a, b in update_rows], "k string, a string, b string, snapshot_date string")
    folded = fold_updates(staged, "k", ["a", "b"], order_alias="d")
    merged = merge_coalesce(target, folded, "k")
    assert {tuple(r) for r in merged.collect()} == python_loop(stored_rows, update_rows)
    # Upserting the same update again changes nothing.
    again = merge_coalesce(merged, folded, "k")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in merged.collect()}


def test_dedup_does_not_depend_on_layout(spark, sf0001):
    raw = read_named(spark, sf0001, "raw_streams")
    a = observations(raw).select("_seq")
    b = observations(raw.repartition(7, "viewer_count").sortWithinPartitions(F.rand(3))).select("_seq")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_streamers_within_five_percent(spark, sf001):
    raw = read_named(spark, sf001, "raw_streams")
    exact = dict(
        raw.groupBy(F.substring("snapshot_datetime", 1, 8)).agg(F.count_distinct("user_id")).collect()
    )
    got = dict((r.snapshot_date, r.streamers_estimate) for r in analytics.approx_distinct_streamers_per_day(spark, sf001).collect())
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] >= 0 and abs(got[day] - n) <= 0.05 * n


def test_approx_median_within_rank_band(spark, sf001):
    raw = read_named(spark, sf001, "raw_streams")
    obs = observations(raw).withColumn("snapshot_date", F.substring("snapshot_datetime", 1, 8))
    values = {}
    for r in obs.groupBy("snapshot_date", "game_id").agg(F.sort_array(F.collect_list("viewer_count")).alias("v")).collect():
        values[(r.snapshot_date, r.game_id)] = r.v
    got = analytics.approx_viewer_median_per_game_day(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        v = values[(r.snapshot_date, r.game_id)]
        n = len(v)
        assert r.observations == n
        target = math.ceil(n / 2)
        band = max(1, 0.01 * n)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_viewers]
        assert ranks and min(abs(rank - target) for rank in ranks) <= band


def test_reports_over_the_staged_fact_equal_reports_over_raw(spark, sf001):
    from snapmart.plans.facts import stage_streams_fct_job
    from snapmart.plans.staging import staged_observations

    raw = read_named(spark, sf001, "raw_streams")
    staged = staged_observations(stage_streams_fct_job(spark, sf001)).cache()
    reports = [
        analytics.concurrent_viewers,
        analytics.game_viewership,
        analytics.top_games,
        analytics.streamer_activity,
        analytics.broadcast_sessions,
        analytics.language_share,
        analytics.approx_viewer_median,
        analytics.tag_usage,
        analytics.category_changes,
        analytics.broadcast_segments,
        analytics.viewer_hours,
    ]
    for report in reports:
        a = report(raw)
        b = report(staged, deduplicated=True)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__
    staged.unpersist()
