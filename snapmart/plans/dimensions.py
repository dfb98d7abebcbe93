"""Dimension jobs: staging and upserting categories and streamers, replays,
net updates, change reports and recovered change histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.dates import date_range
from snapmart.operators.history import change_report, value_changes
from snapmart.operators.merge import duplicate_keys
from snapmart.plans.loading import dimension_update, staged_update_rows, upsert_dimension_days
from snapmart.plans.staging import observations, read_staged, stage_days, staged_games, staged_streamers
from snapmart.plans.workspace import Workspace, open_workspace
from snapmart.sources.raw import read_named, select_days

# The backfilled span: every day of the raw zone.
SPAN = ("20260201", "20260302")
# The single day merged by the one-day upsert jobs.
UPSERT_DAY = "20260215"
# The old day replayed after a backfill.
REPLAY_DAY = "20260203"
# The two days whose staged streamers form one unfolded update.
UPDATE_DAYS = ("20260214", "20260215")


def span_days() -> list[str]:
    return date_range(*SPAN)


def staged_games_of(raw_games: DataFrame, days: list[str]) -> DataFrame:
    """Staged category rows of ``days``, computed without writing."""
    return staged_games(select_days(raw_games, days))


def staged_streamers_of(raw_streams: DataFrame, days: list[str]) -> DataFrame:
    """Staged streamer rows of ``days``, computed without writing."""
    return staged_streamers(observations(select_days(raw_streams, days)))


def backfill_dimension(ws: Workspace, dimension: str, days: list[str], *, newer_by: str | None = None) -> None:
    """Stage ``days`` for one dimension (all validated first), then upsert them."""
    tables = ("games",) if dimension == "games_dim" else ("streamers", "streams_fct")
    stage_days(ws.spark, ws.zones, days, tables)
    upsert_dimension_days(ws.spark, ws.zones, ws.warehouse, dimension, days, newer_by=newer_by)


# --- jobs over a folder of tables -----------------------------------------


def stage_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the span's categories; returns the staged games folder read back."""
    ws = open_workspace(spark, tables_dir, "stage_games", seed=())
    stage_days(spark, ws.zones, span_days(), ("games",))
    return read_staged(spark, ws.zones, "games")


def stage_streamers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the span's streams; returns the staged streamers folder read back."""
    ws = open_workspace(spark, tables_dir, "stage_streamers", seed=())
    stage_days(spark, ws.zones, span_days(), ("streamers", "streams_fct"))
    return read_staged(spark, ws.zones, "streamers")


def restage_one_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the span, then stage one day again: that day is replaced, not added."""
    ws = open_workspace(spark, tables_dir, "restage_one_day", seed=())
    stage_days(spark, ws.zones, span_days())
    stage_days(spark, ws.zones, ["20260214"])
    return read_staged(spark, ws.zones, "streamers")


def upsert_games_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one day's categories and merge them into the category dimension."""
    ws = open_workspace(spark, tables_dir, "upsert_games_dim", seed=("games_dim",))
    backfill_dimension(ws, "games_dim", [UPSERT_DAY])
    return ws.dimension("games_dim")


def upsert_streamers_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one day's streamers and merge them into the streamer dimension."""
    ws = open_workspace(spark, tables_dir, "upsert_streamers_dim", seed=("streamers_dim",))
    backfill_dimension(ws, "streamers_dim", [UPSERT_DAY])
    return ws.dimension("streamers_dim")


def backfill_games_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the span into the category dimension."""
    ws = open_workspace(spark, tables_dir, "backfill_games_dim", seed=("games_dim",))
    backfill_dimension(ws, "games_dim", span_days())
    return ws.dimension("games_dim")


def backfill_streamers_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the span into the streamer dimension."""
    ws = open_workspace(spark, tables_dir, "backfill_streamers_dim", seed=("streamers_dim",))
    backfill_dimension(ws, "streamers_dim", span_days())
    return ws.dimension("streamers_dim")


def replay_old_day_games_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill categories, then re-upsert an old day with the default rule."""
    ws = open_workspace(spark, tables_dir, "replay_old_day", seed=("games_dim",))
    backfill_dimension(ws, "games_dim", span_days())
    upsert_dimension_days(spark, ws.zones, ws.warehouse, "games_dim", [REPLAY_DAY])
    return ws.dimension("games_dim")


def replay_old_day_newer_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill categories, then re-upsert an old day where newer stored rows win."""
    ws = open_workspace(spark, tables_dir, "replay_newer_wins", seed=("games_dim",))
    backfill_dimension(ws, "games_dim", span_days())
    upsert_dimension_days(spark, ws.zones, ws.warehouse, "games_dim", [REPLAY_DAY], newer_by="last_updated_date")
    return ws.dimension("games_dim")


def fold_streamer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net streamer update of the whole span."""
    staged = staged_streamers_of(read_named(spark, tables_dir, "raw_streams"), span_days())
    return dimension_update(staged, "streamers_dim").select("user_id", "user_login", "user_name", "last_updated_date")


def fold_game_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net category update of the whole span."""
    staged = staged_games_of(read_named(spark, tables_dir, "raw_games"), span_days())
    return dimension_update(staged, "games_dim").select("game_id", "name", "box_art_url", "last_updated_date")


def dim_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per streamer: kept, inserted or matched by the span's net update, and what changes."""
    new = fold_streamer_updates(spark, tables_dir)
    old = read_named(spark, tables_dir, "streamers_dim")
    return change_report(old, new, "user_id", ["user_login", "user_name"]).select(
        "user_id",
        "status",
        F.col("user_login").alias("login_changed"),
        F.col("user_name").alias("name_changed"),
    )


def duplicate_update_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamer keys repeated in two staged days taken as one unfolded update."""
    staged = staged_streamers_of(read_named(spark, tables_dir, "raw_streams"), list(UPDATE_DAYS))
    return duplicate_keys(staged_update_rows(staged, "streamers_dim"), "user_id")


def streamer_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display-name changes per streamer and day over the span."""
    staged = staged_streamers_of(read_named(spark, tables_dir, "raw_streams"), span_days())
    return value_changes(staged, "user_id", ["user_name"]).select(
        "user_id",
        "snapshot_date",
        F.col("previous_value").alias("previous_name"),
        F.col("new_value").alias("new_name"),
    )


def game_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and box-art changes per category and day over the span."""
    staged = staged_games_of(read_named(spark, tables_dir, "raw_games"), span_days())
    return value_changes(staged, "game_id", ["name", "box_art_url"])
