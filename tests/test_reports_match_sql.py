"""Every report with a stored reference SQL returns exactly the SQL's rows."""

import pytest

from snapmart.plans import analytics, audience, quality, reference_sql
from tests.compare import assert_same_rows

REPORTS = {
    "concurrent_viewers_per_snapshot": analytics.concurrent_viewers_per_snapshot,
    "game_daily_viewership": analytics.game_daily_viewership,
    "top_games_per_snapshot": analytics.top_games_per_snapshot,
    "streamer_daily_activity": analytics.streamer_daily_activity,
    "stream_sessions": analytics.stream_sessions,
    "language_viewer_share_per_day": analytics.language_viewer_share_per_day,
    "tag_usage_per_day": analytics.tag_usage_per_day,
    "distinct_snapshot_dates": quality.distinct_snapshot_dates,
    "validate_snapshot_dates": quality.validate_snapshot_dates,
    "raw_duplicate_profile": quality.raw_duplicate_profile,
    "snapshot_coverage": quality.snapshot_coverage,
    "late_files": quality.late_files,
    "fact_duplicate_days": quality.fact_duplicate_days,
    "parse_snapshot_stamps": quality.parse_snapshot_stamps,
    "parse_started_at": quality.parse_started_at_values,
    "category_switches": analytics.category_switches,
    "late_rows_per_day": quality.late_rows_per_day,
    "streamer_cohort_retention": analytics.streamer_cohort_retention,
    "broadcast_segments_by_gap": analytics.broadcast_segments_by_gap,
    "related_categories": audience.related_categories,
    "category_audience_concentration": audience.category_audience_concentration,
    "viewer_hours_per_game_day": analytics.viewer_hours_per_game_day,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, sf001, name):
    sql = reference_sql(name)
    assert sql is not None
    assert assert_same_rows(REPORTS[name](spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(REPORTS[name](spark, odd), odd, reference_sql(name))
