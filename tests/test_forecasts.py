"""Forecasts beat the obvious guess and use nothing that came later."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapmart.plans.forecasts import FEBRUARY, NO_CHANGE_ROWS, fit_next_poll, forecast_next_poll, forecast_returns, polls_with_past
from snapmart.sources.raw import read_named


@pytest.fixture(scope="module")
def streams(spark, sf001):
    return read_named(spark, sf001, "raw_streams")


def test_next_poll_is_better_than_no_change(streams):
    rows = forecast_next_poll(streams, FEBRUARY).collect()
    assert len(rows) == len({(r.stream_id, r.snapshot_datetime) for r in rows}) > 1000
    assert all(np.isfinite(r.predicted_viewers) and r.predicted_viewers >= 0 for r in rows)
    error = sum(abs(r.predicted_viewers - r.actual_viewers) for r in rows)
    assert error < 0.9 * sum(abs(r.previous_viewers - r.actual_viewers) for r in rows)


def test_next_poll_ignores_what_it_forecasts(streams):
    last = streams.where(FEBRUARY.forecast()).agg(F.max("snapshot_datetime")).first()[0]
    changed = streams.withColumn("viewer_count", F.when(F.col("snapshot_datetime") == last, 10**9).otherwise(F.col("viewer_count")))
    forecast = lambda rows: {(r[0], r[1]): r[4] for r in forecast_next_poll(rows, FEBRUARY).collect()}
    before = forecast(streams)
    assert before == forecast(changed) and any(stamp == last for _, stamp in before)


def test_next_poll_fit_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    rows = [(f"s{i}", f"2026020{p + 1}_T000000Z", 1, int(v)) for i in range(3000) for p, v in enumerate(rng.lognormal(3, 1) * rng.lognormal(0, 0.3, 3))]
    raw = spark.createDataFrame(rows, "id string, snapshot_datetime string, _seq bigint, viewer_count bigint")
    found = fit_next_poll(polls_with_past(raw))
    levels = np.log1p(np.array([r[3] for r in rows]).reshape(-1, 3))
    terms = np.column_stack([np.ones(3000), levels[:, 1], levels[:, :2].mean(axis=1)])
    # Rows that expect no change join those of the table.
    expected = np.sqrt(NO_CHANGE_ROWS) * np.eye(3)
    best = np.linalg.lstsq(np.vstack([terms, expected]), np.concatenate([levels[:, 2], expected[1]]), rcond=None)[0]
    assert np.allclose(found[1], best, atol=1e-6)
    # Nothing was seen of longer broadcasts.
    assert np.allclose(found[5], [0, 1, 0])


def test_next_poll_with_unknown_viewers(spark):
    rows = [("a", "20260223_T200000Z", 1, None), ("a", "20260224_T000000Z", 2, 5), ("a", "20260224_T040000Z", 3, None), ("b", "20260224_T000000Z", 4, 9)]
    raw = spark.createDataFrame(rows, "id string, snapshot_datetime string, _seq bigint, viewer_count bigint")
    found = sorted((r[1], r[2], r[3], round(r[4], 6)) for r in forecast_next_poll(raw, FEBRUARY).collect())
    assert found == [("20260224_T000000Z", None, 5, 0.0), ("20260224_T040000Z", 5, None, 5.0)]


def test_returns_are_better_than_the_overall_share(streams):
    rows = forecast_returns(streams, FEBRUARY).collect()
    truth = {r[0] for r in streams.where(FEBRUARY.forecast()).select("user_id").distinct().collect()}
    assert {r.user_id for r in rows} == {r[0] for r in streams.where(FEBRUARY.learned()).select("user_id").distinct().collect()}
    assert len(rows) > 1000 and all(r.returned == (r.user_id in truth) and 0 <= r.return_probability <= 1 for r in rows)
    share = np.mean([r.returned for r in rows])
    assert np.mean([(r.return_probability - r.returned) ** 2 for r in rows]) < 0.95 * share * (1 - share)


def test_returns_ignore_later_rows_and_repeats(streams):
    chances = lambda rows: {r[0]: r[1] for r in forecast_returns(rows, FEBRUARY).collect()}
    assert chances(streams) == chances(streams.where(FEBRUARY.learned()).unionAll(streams.limit(100)))
