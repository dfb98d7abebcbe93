"""Audience analytics over the raw stream observations.

Every report starts from the observations: raw streams with page-overlap
repeats removed (one row per broadcast and poll, the first-arrived copy), so
a later repeat with another viewer count never inflates a total. A report
given ``deduplicated=True`` takes its input as observations already (the
staged fact, read with ``staged_observations``) and skips that shuffle. All reports
are grouped aggregations with map-side partial aggregation; the one hot
category (about a tenth of all rows) is therefore combined inside each task
before any shuffle, and distinct counts are expanded by Spark onto
(group, value) keys that spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.stamps import stamp_day_prefix, stamp_to_instant, stamp_to_wallclock
from snapmart.plans.staging import observations
from snapmart.sources.raw import read_named

# Relative standard deviation of the distinct-streamer sketch (HyperLogLog++);
# a 5% error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the median sketch: rank error at most n / accuracy (0.01 % of n).
MEDIAN_ACCURACY = 10_000
# Leaderboard length per poll.
TOP_N = 10
# Largest gap between consecutive polls of one broadcast segment: one
# scheduled 4-hour slot plus an hour of allowance for late polls.
SEGMENT_GAP_SECONDS = 5 * 3600
# Longest time one poll stands for: one scheduled 4-hour slot.
SLOT_SECONDS = 4 * 3600


def _obs(rows: DataFrame, deduplicated: bool, cluster_by: list[str] | None = None) -> DataFrame:
    """Observations of ``rows``: deduplicated here, or as given when already one per (id, stamp).

    Already deduplicated rows (the staged fact, see ``staged_observations``)
    skip the deduplication shuffle.
    """
    if deduplicated:
        return rows.repartition(*cluster_by) if cluster_by else rows
    return observations(rows, cluster_by=cluster_by or ())


def _daily(obs: DataFrame) -> DataFrame:
    return obs.withColumn("snapshot_date", stamp_day_prefix("snapshot_datetime"))


def concurrent_viewers(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per poll: live broadcasts, live streamers and total viewers."""
    return (
        _obs(raw_streams, deduplicated)
        .groupBy("snapshot_datetime")
        .agg(
            F.count("id").alias("live_streams"),
            F.count_distinct("user_id").alias("live_streamers"),
            F.sum("viewer_count").alias("total_viewers"),
        )
        .select(
            stamp_to_wallclock("snapshot_datetime").alias("snapshot_ts"),
            "live_streams",
            "live_streamers",
            "total_viewers",
        )
    )


def game_viewership(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per day and category: observations, broadcasts, streamers, total, peak and average viewers.

    Peak is the largest per-poll total of the category that day; average is
    the total divided by all polls of the day, including polls where the
    category was not live.

    Rows are clustered by broadcast once, for the deduplication and to mark
    each broadcast's first row in a day and category. One ``GROUPING SETS``
    aggregation then works per poll (for totals, the peak and the broadcasts)
    and per streamer (for the distinct count) within each day and category.
    Both levels are partial aggregations, so the hot category is spread over
    polls and streamers before any shuffle.
    """
    keys = ["snapshot_date", "game_id"]
    per_poll, per_user = 1, 2  # grouping_id of each set over (day, game, stamp, user)
    in_order = Window.partitionBy("id", *keys).orderBy("snapshot_datetime")
    sets = (
        _daily(_obs(raw_streams, deduplicated, ["id"]))
        .withColumn("first_row", (F.row_number().over(in_order) == 1) & F.col("id").isNotNull())
        .groupingSets(
            [keys + ["snapshot_datetime"], keys + ["user_id"]],
            *keys,
            "snapshot_datetime",
            "user_id",
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("first_row").alias("streams"),
            F.sum("viewer_count").alias("viewers"),
            F.grouping_id().alias("gid"),
        )
    )
    gid = F.col("gid")
    summary = sets.groupBy(*keys).agg(
        F.sum(F.when(gid == per_poll, F.col("n"))).alias("observations"),
        F.sum(F.when(gid == per_poll, F.col("streams"))).alias("streams"),
        F.count(F.when((gid == per_user) & F.col("user_id").isNotNull(), F.lit(1))).alias("streamers"),
        F.sum(F.when(gid == per_poll, F.col("viewers"))).alias("total_viewers"),
        F.max(F.when(gid == per_poll, F.col("viewers"))).alias("peak_viewers"),
    )
    polls = (
        raw_streams.select(stamp_day_prefix("snapshot_datetime").alias("snapshot_date"), "snapshot_datetime")
        .groupBy("snapshot_date")
        .agg(F.count_distinct("snapshot_datetime").alias("polls"))
    )
    return summary.join(polls, "snapshot_date", "left").select(
        *keys,
        "observations",
        "streams",
        "streamers",
        "total_viewers",
        "peak_viewers",
        (F.col("total_viewers") / F.col("polls")).alias("avg_viewers"),
    )


def top_games(raw_streams: DataFrame, n: int = TOP_N, *, deduplicated: bool = False) -> DataFrame:
    """Per poll, the ``n`` categories with the most concurrent viewers (ties by id)."""
    per_game = (
        _obs(raw_streams, deduplicated)
        .groupBy("snapshot_datetime", "game_id")
        .agg(F.sum("viewer_count").alias("total_viewers"), F.count(F.lit(1)).alias("live_streams"))
    )
    return rank_games(per_game, n)


def rank_games(per_game: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank per-poll category totals and keep ranks 1..n."""
    w = Window.partitionBy("snapshot_datetime").orderBy(
        F.col("total_viewers").desc_nulls_last(), F.col("game_id").asc_nulls_last()
    )
    return (
        per_game.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("snapshot_datetime", F.col("rank").cast("int").alias("rank"), "game_id", "total_viewers", "live_streams")
    )


def streamer_activity(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per day and streamer: polls live, broadcasts, peak and mean viewers."""
    return (
        _daily(_obs(raw_streams, deduplicated))
        .groupBy("snapshot_date", "user_id")
        .agg(
            F.count_distinct("snapshot_datetime").alias("polls_live"),
            F.count_distinct("id").alias("streams"),
            F.max("viewer_count").alias("peak_viewers"),
            F.avg("viewer_count").alias("avg_viewers"),
        )
    )


def broadcast_sessions(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per broadcast: first and last poll seen, observations, peak viewers, categories.

    A broadcast has at most one observation per poll, so clustering the rows
    by ``id`` once serves the deduplication, the aggregation and the distinct
    category count without a second shuffle.
    """
    first = F.min_by(F.struct("user_id", "started_at"), "snapshot_datetime")
    return (
        _obs(raw_streams, deduplicated, ["id"])
        .groupBy("id")
        .agg(
            first.alias("first"),
            F.min("snapshot_datetime").alias("first_stamp"),
            F.max("snapshot_datetime").alias("last_stamp"),
            F.count(F.lit(1)).alias("observations"),
            F.max("viewer_count").alias("peak_viewers"),
            F.count_distinct("game_id").alias("games"),
        )
        .select(
            F.col("id").alias("stream_id"),
            F.col("first.user_id").alias("user_id"),
            F.col("first.started_at").alias("started_at"),
            stamp_to_wallclock("first_stamp").alias("first_seen"),
            stamp_to_wallclock("last_stamp").alias("last_seen"),
            "observations",
            "peak_viewers",
            "games",
        )
    )


def language_share(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per day and language: viewers and their share of the day's viewers."""
    per_lang = (
        _daily(_obs(raw_streams, deduplicated))
        .groupBy("snapshot_date", "language")
        .agg(F.sum("viewer_count").alias("viewers"))
    )
    day_total = F.sum("viewers").over(Window.partitionBy("snapshot_date"))
    return per_lang.select(
        "snapshot_date",
        "language",
        "viewers",
        F.when(day_total != 0, F.col("viewers") / day_total).alias("share"),
    )


def approx_distinct_streamers(raw_streams: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct live streamers."""
    return (
        raw_streams.select(stamp_day_prefix("snapshot_datetime").alias("snapshot_date"), "user_id")
        .groupBy("snapshot_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("streamers_estimate"))
    )


def approx_viewer_median(raw_streams: DataFrame, accuracy: int = MEDIAN_ACCURACY, *, deduplicated: bool = False) -> DataFrame:
    """Per day and category: observation count and an approximate median viewer count."""
    return (
        _daily(_obs(raw_streams, deduplicated))
        .groupBy("snapshot_date", "game_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.percentile_approx("viewer_count", 0.5, accuracy).cast("bigint").alias("median_viewers"),
        )
    )


def tag_usage(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per day and tag (exactly as written): broadcasts and observations carrying it."""
    tags = F.array_distinct(F.filter(F.col("tags"), lambda t: t.isNotNull()))
    return (
        _daily(_obs(raw_streams, deduplicated))
        .select("snapshot_date", "id", F.explode(tags).alias("tag"))
        .groupBy("snapshot_date", "tag")
        .agg(F.count_distinct("id").alias("broadcasts"), F.count(F.lit(1)).alias("observations"))
    )


def category_changes(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Every poll at which a broadcast is seen under another category than at its previous poll.

    The window is partitioned by broadcast, whose observations are bounded by
    the number of polls, and the rows are clustered by broadcast once.
    """
    w = Window.partitionBy("id").orderBy("snapshot_datetime")
    obs = _obs(raw_streams, deduplicated, ["id"]).select(
        "id", "user_id", "snapshot_datetime", "game_id", F.lag("game_id").over(w).alias("previous_game_id")
    )
    return obs.where(~F.col("previous_game_id").eqNullSafe(F.col("game_id")) & F.col("previous_game_id").isNotNull()).select(
        F.col("id").alias("stream_id"),
        "user_id",
        "snapshot_datetime",
        "previous_game_id",
        F.col("game_id").alias("new_game_id"),
    )


def cohort_retention(raw_streams: DataFrame) -> DataFrame:
    """Per first-live day (cohort) and later day: streamers of the cohort live that day.

    Each streamer's live days are reduced to distinct (user, day) pairs before
    the first-day aggregate and the join, so both sides are bounded by
    streamers times days, not by observations.
    """
    live = raw_streams.select("user_id", stamp_day_prefix("snapshot_datetime").alias("snapshot_date")).where(
        F.col("user_id").isNotNull() & F.col("snapshot_datetime").isNotNull()
    ).distinct()
    first = live.groupBy("user_id").agg(F.min("snapshot_date").alias("cohort_date"))
    day = F.to_date("snapshot_date", "yyyyMMdd")
    return (
        live.join(first, "user_id")
        .groupBy("cohort_date", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("streamers_live"))
        .select(
            "cohort_date",
            F.datediff(day, F.to_date("cohort_date", "yyyyMMdd")).alias("day_offset"),
            "snapshot_date",
            "streamers_live",
        )
    )


def broadcast_segments(raw_streams: DataFrame, max_gap_seconds: int = SEGMENT_GAP_SECONDS, *, deduplicated: bool = False) -> DataFrame:
    """Each broadcast split into runs of polls no more than ``max_gap_seconds`` apart.

    A new segment starts at a broadcast's first observation and after every
    gap longer than the limit (a missed poll or a restart under the same id).
    The window is partitioned by broadcast, whose observations are bounded by
    the number of polls.
    """
    w = Window.partitionBy("id").orderBy("snapshot_datetime")
    seconds = F.unix_seconds(stamp_to_instant("snapshot_datetime"))
    obs = _obs(raw_streams, deduplicated, ["id"]).select("id", "snapshot_datetime", "viewer_count", seconds.alias("t"))
    gap = F.col("t") - F.lag("t").over(w)
    starts = obs.withColumn("new_segment", F.when(gap.isNull() | (gap > max_gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn("segment", F.sum("new_segment").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("id", "segment")
        .agg(
            F.min("snapshot_datetime").alias("first_stamp"),
            F.max("snapshot_datetime").alias("last_stamp"),
            F.count(F.lit(1)).alias("observations"),
            F.max("viewer_count").alias("peak_viewers"),
        )
        .select(
            F.col("id").alias("stream_id"),
            F.col("segment").cast("int").alias("segment"),
            stamp_to_wallclock("first_stamp").alias("first_seen"),
            stamp_to_wallclock("last_stamp").alias("last_seen"),
            "observations",
            "peak_viewers",
        )
    )


def poll_intervals(raw_streams: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Per poll: the seconds until the next poll, at most one slot (one slot for the last).

    The next poll is found within the day, or else as the first poll of the
    next day, so every window is partitioned by day.
    """
    polls = (
        raw_streams.select("snapshot_datetime")
        .where(F.col("snapshot_datetime").isNotNull())
        .distinct()
        .select(
            "snapshot_datetime",
            stamp_day_prefix("snapshot_datetime").alias("snapshot_date"),
            F.unix_seconds(stamp_to_instant("snapshot_datetime")).alias("t"),
        )
    )
    in_day = F.lead("t").over(Window.partitionBy("snapshot_date").orderBy("t"))
    firsts = polls.groupBy("snapshot_date").agg(F.min("t").alias("next_day_first")).select(
        F.date_format(F.date_sub(F.to_date("snapshot_date", "yyyyMMdd"), 1), "yyyyMMdd").alias("snapshot_date"),
        "next_day_first",
    )
    following = F.coalesce(F.col("next_t"), F.col("next_day_first"))
    return (
        polls.withColumn("next_t", in_day)
        .join(firsts, "snapshot_date", "left")
        .select(
            "snapshot_datetime",
            "snapshot_date",
            F.least(F.coalesce(following - F.col("t"), F.lit(slot_seconds)), F.lit(slot_seconds)).alias("interval_s"),
        )
    )


def viewer_hours(raw_streams: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per day and category: estimated hours watched, each poll's viewers times its interval."""
    intervals = poll_intervals(raw_streams).select("snapshot_datetime", "interval_s")
    # One row per poll and category reaches the join, however many broadcasts a poll has.
    per_poll = (
        _daily(_obs(raw_streams, deduplicated))
        .groupBy("snapshot_date", "snapshot_datetime", "game_id")
        .agg(F.sum("viewer_count").alias("viewers"))
    )
    return (
        per_poll.join(intervals, "snapshot_datetime")
        .groupBy("snapshot_date", "game_id")
        .agg((F.sum(F.col("viewers") * F.col("interval_s")) / F.lit(3600.0)).alias("hours_watched"))
    )


# --- jobs over a folder of tables -----------------------------------------


def concurrent_viewers_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform load curve: live broadcasts, streamers and viewers at every poll."""
    return concurrent_viewers(read_named(spark, tables_dir, "raw_streams"))


def game_daily_viewership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's daily audience."""
    return game_viewership(read_named(spark, tables_dir, "raw_streams"))


def top_games_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten categories by concurrent viewers at every poll."""
    return top_games(read_named(spark, tables_dir, "raw_streams"))


def streamer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamer's day: polls live, broadcasts, peak and average viewers."""
    return streamer_activity(read_named(spark, tables_dir, "raw_streams"))


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broadcast rebuilt from its observations."""
    return broadcast_sessions(read_named(spark, tables_dir, "raw_streams"))


def language_viewer_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's viewers split by broadcast language."""
    return language_share(read_named(spark, tables_dir, "raw_streams"))


def approx_distinct_streamers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap per-day estimate of distinct live streamers (1% standard error)."""
    return approx_distinct_streamers(read_named(spark, tables_dir, "raw_streams"))


def approx_viewer_median_per_game_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median viewer count per category and day, rank error <= n/10000."""
    return approx_viewer_median(read_named(spark, tables_dir, "raw_streams"))


def tag_usage_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day broadcast and observation counts of every tag."""
    return tag_usage(read_named(spark, tables_dir, "raw_streams"))



def category_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category changes of broadcasts between consecutive polls."""
    return category_changes(read_named(spark, tables_dir, "raw_streams"))


def streamer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many streamers first seen on a day are live again on each later day."""
    return cohort_retention(read_named(spark, tables_dir, "raw_streams"))


def broadcast_segments_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broadcasts split where consecutive polls are more than a slot apart."""
    return broadcast_segments(read_named(spark, tables_dir, "raw_streams"))


def viewer_hours_per_game_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hours watched per category and day."""
    return viewer_hours(read_named(spark, tables_dir, "raw_streams"))
