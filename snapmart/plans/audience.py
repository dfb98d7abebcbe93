"""Audience reports that compare categories: which are related, how evenly viewers spread, and which draw more of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.operators.effects import group_effects
from snapmart.operators.measures import by_fraction, concentration, set_overlaps
from snapmart.plans.staging import observations
from snapmart.sources.raw import read_named

RELATED = 10


def related(raw_streams: DataFrame, top: int = RELATED) -> DataFrame:
    """Per category the others whose streamers overlap most with its own, as a share of the streamers of either."""
    pairs = set_overlaps(raw_streams.select("game_id", "user_id").distinct(), "game_id", "user_id")
    order = Window.partitionBy("a").orderBy(*by_fraction("shared", "either"), "b")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            F.col("a").alias("game_id"),
            "rank",
            F.col("b").alias("related_game_id"),
            F.col("shared").alias("shared_streamers"),
            (F.col("shared") / F.col("either")).alias("similarity"),
        )
    )


def audience_concentration(raw_streams: DataFrame) -> DataFrame:
    """Per category: its streamers, their viewers over all polls, the largest one's share and the Gini coefficient."""
    seen = observations(raw_streams.select("id", "snapshot_datetime", "_seq", "game_id", "user_id", "viewer_count"))
    audiences = seen.groupBy("game_id", "user_id").agg(F.sum("viewer_count").alias("audience"))
    return concentration(audiences, "game_id", "audience").select(
        "game_id", F.col("members").alias("streamers"), F.col("total").alias("total_viewers"), "top_share", "gini"
    )


def audience_lift(raw_streams: DataFrame) -> DataFrame:
    """Per category: the factor by which it raises a streamer's audience, whoever streams it.

    Streamers who were seen in several categories tell the categories apart.
    The factor compares a category with all that such streamers link it to.
    """
    seen = observations(raw_streams.select("id", "snapshot_datetime", "_seq", "game_id", "user_id", "viewer_count"))
    level = F.log1p(F.greatest("viewer_count", F.lit(0)))
    return group_effects(seen.withColumn("level", level), "user_id", "game_id", "level").select(
        "game_id", "comparable_group", "observations", F.col("units").alias("streamers"), F.exp("effect").alias("lift")
    )


# --- jobs over a folder of tables -----------------------------------------


def related_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories most related to each."""
    return related(read_named(spark, tables_dir, "raw_streams"))


def category_audience_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly each category's audience is spread over its streamers."""
    return audience_concentration(read_named(spark, tables_dir, "raw_streams"))


def category_audience_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each category raises or lowers an audience, apart from who streams it."""
    return audience_lift(read_named(spark, tables_dir, "raw_streams"))
