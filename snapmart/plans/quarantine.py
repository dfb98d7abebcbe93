"""Loading facts from a raw zone in which some rows are broken.

One unreadable row makes a strict load fail. Here such rows are set aside
first, whole and with the reason, in a quarantine folder by day, and the rest
is staged and loaded as usual. A good later copy of an observation therefore
takes the place of a broken first one. The returned account says for every
day where each of its raw rows went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.stamps import file_date_of, is_stamp, is_started_at, snapshot_date_of
from snapmart.plans.loading import APPEND, load_fact_days
from snapmart.plans.staging import Zones, read_staged, stage_days
from snapmart.sources.sinks import write_daily_partition
from snapmart.sources.warehouse import Warehouse

MISDATED = "misdated"
UNREADABLE = "unreadable"


def judged_rows(raw_streams: DataFrame) -> DataFrame:
    """Raw rows with the day of their file (``snapshot_date``) and the ``reason`` to set them aside, null for good ones.

    A row is misdated if its stamp is missing or of another day than its file.
    Any other row is unreadable if its stamp or start isn't a time.
    """
    day = file_date_of("source_file")
    dated = F.coalesce(snapshot_date_of("snapshot_datetime") == day, F.lit(False))
    readable = is_stamp("snapshot_datetime") & is_started_at("started_at")
    return raw_streams.withColumn("snapshot_date", day).withColumn(
        "reason", F.when(~dated, MISDATED).when(~readable, UNREADABLE)
    )


def load_with_quarantine(
    spark: SparkSession, zones: Zones, warehouse: Warehouse, raw_streams: DataFrame, quarantine: str, *, mode: str = APPEND
) -> DataFrame:
    """Load the good rows into ``streams_fct``, write the others to ``quarantine``, and account for all rows per day.

    A rerun replaces the quarantined rows of every day that has some; use
    ``mode`` to replace facts too. Days without a good row load nothing.
    """
    judged = judged_rows(raw_streams)
    write_daily_partition(judged.where("reason is not null"), quarantine)
    counts = judged.groupBy("snapshot_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("reason").eqNullSafe(MISDATED)).alias("misdated_rows"),
        F.count_if(F.col("reason").eqNullSafe(UNREADABLE)).alias("unreadable_rows"),
    )
    # One row per day reaches the driver.
    account = [tuple(r) for r in counts.collect()]
    days = [day for day, rows, misdated, unreadable in account if rows > misdated + unreadable]
    loaded = {}
    if days:
        good = judged.where("reason is null").drop("reason")
        # Every good row was found to be of its file's day.
        stage_days(spark, zones, days, ("streams_fct",), raw_streams=good, validated=True)
        load_fact_days(spark, zones, warehouse, days, mode=mode)
        loaded = dict(read_staged(spark, zones, "streams_fct", days).groupBy("snapshot_date").count().collect())
    rows = [(*r, r[1] - r[2] - r[3] - loaded.get(r[0], 0), loaded.get(r[0], 0)) for r in account]
    names = [*counts.columns, "repeated_rows", "loaded_rows"]
    return spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n == 'snapshot_date' else 'bigint'}" for n in names))
