"""Telling apart what two kinds of members add to a value: least squares with an effect for each of both.

Every row's value is taken as the level of its unit plus the effect of its
group. Units (streamers) can be as many as the data has, so their levels are
never solved for: each follows from the effects. What remains are equations
over groups (categories), solved by conjugate gradients. A step is one pass
over counts per unit and group, and only three sums of it reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.session import new_run_folder

# The remaining error, as a share of the first one, at which the effects count as found.
PRECISION = 1e-11
MOST_STEPS = 2_000


class Written:
    """Small tables written one after the other, so that each step reads the last one and Spark knows its size."""

    def __init__(self, df: DataFrame, label: str):
        self.spark, self.folder, self.tables = df.sparkSession, new_run_folder(df.sparkSession, label), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def comparable_groups(links: DataFrame, written: Written) -> DataFrame:
    """``group`` and ``label``, the smallest group that a chain of shared units leads to.

    Each round takes the smallest label of all groups that share a unit, and
    then that label's own label, so that long chains need few rounds.
    """
    labels = written(links.select("group", F.col("group").alias("label")).distinct())
    of_unit = F.min("label").over(Window.partitionBy("unit"))
    while True:
        nearest = links.join(labels, "group").select("group", of_unit.alias("label")).groupBy("group").agg(F.min("label").alias("label"))
        nearest = written(nearest)
        further = nearest.select(F.col("group").alias("label"), F.col("label").alias("further"))
        found = written(nearest.join(further, "label").select("group", F.col("further").alias("label")))
        if found.join(labels, ["group", "label"], "left_anti").isEmpty():
            return found
        labels = found


def solved_effects(links: DataFrame, written: Written) -> DataFrame:
    """``group`` and ``effect``, up to a constant for each set of comparable groups.

    ``links`` has the rows ``n`` and their ``total`` value per unit and group.
    """
    unit = Window.partitionBy("unit")
    rows = F.sum("n").over(unit)
    surplus = F.col("total") - F.col("n") * F.sum("total").over(unit) / rows
    state = written(
        links.select("group", surplus.alias("surplus"), (F.col("n") * (1 - F.col("n") / rows)).alias("weight"))
        .groupBy("group")
        .agg(F.sum("surplus").alias("error"), F.sum("weight").alias("weight"))
        .select("group", "weight", F.lit(0.0).alias("effect"), "error", (F.col("error") / F.col("weight")).alias("step"))
    )
    first = None
    for _ in range(MOST_STEPS):
        # How a step changes the error: what it adds to a group beyond what it adds to the group's units.
        shared = F.sum(F.col("n") * F.col("step")).over(unit) / rows
        change = links.join(state.select("group", "step"), "group").select("group", (F.col("n") * (F.col("step") - shared)).alias("change"))
        state = written(state.join(change.groupBy("group").agg(F.sum("change").alias("change")), "group"))
        product = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("weight"))
        error, curve, mixed, changed = state.agg(
            product("error", "error"), F.sum(F.col("step") * F.col("change")), product("error", "change"), product("change", "change")
        ).first()
        first = error if first is None else first
        if not error or error <= PRECISION**2 * first:
            return state.select("group", "effect")
        length = error / curve
        remaining = max(0.0, error - 2 * length * mixed + length**2 * changed)
        left = F.col("error") - length * F.col("change")
        state = state.select(
            "group",
            "weight",
            (F.col("effect") + length * F.col("step")).alias("effect"),
            left.alias("error"),
            (left / F.col("weight") + remaining / error * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"effects not found within {MOST_STEPS} steps")


def group_effects(values: DataFrame, unit: str, group: str, value: str) -> DataFrame:
    """Per group: ``comparable_group``, ``observations``, ``units`` and ``effect`` on the value.

    Groups are comparable if they share a unit, or through a chain of such
    groups; the smallest names them all, and their effects have the mean 0
    over their rows. Rows without a unit, group or value are left out.
    """
    written = Written(values, "effects")
    known = values.select(F.col(unit).alias("unit"), F.col(group).alias("group"), F.col(value).alias("value")).dropna()
    cells = written(known.groupBy("unit", "group").agg(F.count("*").alias("n"), F.sum("value").alias("total")))
    sizes = cells.groupBy("group").agg(F.sum("n").alias("observations"), F.count("*").alias("units"))
    # A unit of one group says nothing on effects. The others are dealt over tasks once, for all steps.
    several = F.count("*").over(Window.partitionBy("unit")) > 1
    links = cells.repartition("unit").withColumn("several", several).where("several").drop("several").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = solved_effects(links, written).join(comparable_groups(links, written), "group")
        effects = written(
            sizes.join(found, "group", "left").select(
                "group", F.coalesce("label", "group").alias("label"), "observations", "units", F.coalesce("effect", F.lit(0.0)).alias("effect")
            )
        )
    finally:
        links.unpersist()
    means = effects.groupBy("label").agg((F.sum(F.col("observations") * F.col("effect")) / F.sum("observations")).alias("mean"))
    return effects.join(means, "label").select(
        F.col("group").alias(group), F.col("label").alias("comparable_group"), "observations", "units", (F.col("effect") - F.col("mean")).alias("effect")
    )
