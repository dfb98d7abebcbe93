"""Forecasts learned from the polls of past days: viewers at the next poll, and who comes back.

Both models are learned by adding up over all rows: Spark sums what the fit
needs, and only those few sums reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.stamps import stamp_day_prefix
from snapmart.plans.staging import observations
from snapmart.sources.raw import read_named


@dataclass(frozen=True)
class Periods:
    """Days (yyyyMMdd, inclusive) to learn from, and the last day to forecast after them."""

    learn_from: str
    learn_until: str
    forecast_until: str

    def learned(self) -> Column:
        return stamp_day_prefix("snapshot_datetime").between(self.learn_from, self.learn_until)

    def forecast(self) -> Column:
        day = stamp_day_prefix("snapshot_datetime")
        return (day > self.learn_until) & (day <= self.forecast_until)


# --- viewers at the next poll ----------------------------------------------

# Polls already seen of a broadcast; longer ones share a fit.
MOST_POLLS = 8
# Weight, in rows, of expecting no change. It decides where few rows were seen.
NO_CHANGE_ROWS = 20.0
# No 64-bit count has a larger logarithm.
MOST_LOG = 43.0


def polls_with_past(raw_streams: DataFrame) -> DataFrame:
    """Every observation with an earlier one, and what the earlier ones of its broadcast tell.

    ``last`` and ``usual`` are the latest and the mean logarithm of one more
    than the viewers, ``polls`` the number of earlier observations. An unknown
    or negative number of viewers counts as none where no other is known.
    """
    seen = observations(raw_streams.select("id", "snapshot_datetime", "_seq", "viewer_count"), cluster_by=["id"])
    before = Window.partitionBy("id").orderBy("snapshot_datetime").rowsBetween(Window.unboundedPreceding, -1)
    level = F.log1p(F.greatest("viewer_count", F.lit(0)))
    return seen.select(
        "id",
        "snapshot_datetime",
        "viewer_count",
        F.last("viewer_count").over(before).alias("previous_viewers"),
        F.coalesce(F.last(level, ignorenulls=True).over(before), F.lit(0.0)).alias("last"),
        F.coalesce(F.avg(level).over(before), F.lit(0.0)).alias("usual"),
        F.least(F.count("*").over(before), F.lit(MOST_POLLS)).cast("int").alias("polls"),
    ).where("polls > 0")


def fit_next_poll(past: DataFrame) -> list[list[float]]:
    """For each number of earlier polls: constant, weight of the last poll and weight of the usual level.

    Least squares on logarithms, from sums of products over all rows.
    """
    terms = {"one": F.lit(1.0), "last": F.col("last"), "usual": F.col("usual")}
    target = F.log1p(F.greatest("viewer_count", F.lit(0)))
    sums = [F.sum(a * b) for a in terms.values() for b in (*terms.values(), target)]
    found = {row[0]: np.array(row[1:]).reshape(3, 4) for row in past.where("viewer_count is not null").groupBy("polls").agg(*sums).collect()}
    no_change = np.array([0.0, 1.0, 0.0])
    weights = []
    for polls in range(1, MOST_POLLS + 1):
        products = found.get(polls, np.zeros((3, 4)))
        left = products[:, :3] + NO_CHANGE_ROWS * np.eye(3)
        weights.append(np.linalg.solve(left, products[:, 3] + NO_CHANGE_ROWS * no_change).tolist())
    return weights


def forecast_next_poll(raw_streams: DataFrame, periods: Periods) -> DataFrame:
    """Previous, actual and predicted viewers of every observation to forecast that has an earlier one."""
    weights = fit_next_poll(polls_with_past(raw_streams.where(periods.learned())))
    constant, last, usual = (F.get(F.lit(list(w)), F.col("polls") - 1) for w in zip(*weights))
    level = constant + last * F.col("last") + usual * F.col("usual")
    until = raw_streams.where(stamp_day_prefix("snapshot_datetime") <= periods.forecast_until)
    return (
        polls_with_past(until)
        .where(periods.forecast())
        .select(
            F.col("id").alias("stream_id"),
            "snapshot_datetime",
            "previous_viewers",
            F.col("viewer_count").alias("actual_viewers"),
            F.expm1(F.least(F.greatest(level, F.lit(0.0)), F.lit(MOST_LOG))).alias("predicted_viewers"),
        )
    )


# --- who comes back --------------------------------------------------------

# Days ahead that a return is forecast for, and days of activity it is judged by.
DAYS_AHEAD = 7
DAYS_OF_ACTIVITY = 14
# From so many active days on, streamers are judged alike.
MOST_ACTIVE = 7
# Weight, in streamers, of the overall share of returns. It decides where few streamers were alike.
OVERALL_STREAMERS = 20.0


def activity(streamer_days: DataFrame, until: Column) -> DataFrame:
    """Per streamer live by ``until``: days since the last live one, active days of late, and whether they returned."""
    known = F.col("day") <= until
    late = known & (F.col("day") > F.date_sub(until, DAYS_OF_ACTIVITY))
    returned = (F.col("day") > until) & (F.col("day") <= F.date_add(until, DAYS_AHEAD))
    return (
        streamer_days.groupBy("user_id")
        .agg(F.max(F.when(known, F.col("day"))).alias("last"), F.count_if(late).alias("active"), F.coalesce(F.bool_or(returned), F.lit(False)).alias("returned"))
        .where("last is not null")
        .select(
            "user_id",
            F.least(F.datediff(until, "last"), F.lit(DAYS_OF_ACTIVITY)).alias("quiet"),
            F.least("active", F.lit(MOST_ACTIVE)).cast("int").alias("active"),
            "returned",
        )
    )


def return_rates(examples: DataFrame) -> tuple[dict[tuple[int, int], float], float]:
    """The share of streamers who returned, for each (quiet, active) and overall."""
    counts = examples.groupBy("quiet", "active").agg(F.count("*"), F.count_if("returned")).collect()
    overall = (sum(r[3] for r in counts) + 1) / (sum(r[2] for r in counts) + 2)
    return {(r[0], r[1]): (r[3] + OVERALL_STREAMERS * overall) / (r[2] + OVERALL_STREAMERS) for r in counts}, overall


def forecast_returns(raw_streams: DataFrame, periods: Periods) -> DataFrame:
    """The chance that each known streamer is live again in the days to forecast, and whether they were.

    Streamers are judged by how those who were alike a week before the end of
    the learned days went on.
    """
    day = F.to_date(stamp_day_prefix("snapshot_datetime"), "yyyyMMdd").alias("day")
    days = lambda rows: raw_streams.where(rows).select("user_id", day).distinct()
    until = F.to_date(F.lit(periods.learn_until), "yyyyMMdd")
    rates, overall = return_rates(activity(days(periods.learned()), F.date_sub(until, DAYS_AHEAD)))
    table = [rates.get((quiet, active), overall) for quiet in range(DAYS_OF_ACTIVITY + 1) for active in range(MOST_ACTIVE + 1)]
    place = F.col("quiet") * (MOST_ACTIVE + 1) + F.col("active")
    return activity(days(periods.learned() | periods.forecast()), until).select(
        "user_id", F.get(F.lit(table), place).alias("return_probability"), "returned"
    )


# --- jobs over a folder of tables -----------------------------------------

FEBRUARY = Periods("20260201", "20260223", "20260302")


def next_poll_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast viewers at every poll of the last week, learned from the weeks before."""
    return forecast_next_poll(read_named(spark, tables_dir, "raw_streams"), FEBRUARY)


def streamer_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast which streamers are live again in the last week, learned from the weeks before."""
    return forecast_returns(read_named(spark, tables_dir, "raw_streams"), FEBRUARY)
