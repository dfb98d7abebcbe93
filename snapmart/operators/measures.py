"""Measures over groups that may be too large for one task: overlap of sets and inequality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sets that a member belongs to, paired with all its sets at a time.
SETS_AT_ONCE = 64
# Ranges that values are counted in, for each doubling of the value.
RANGES_PER_DOUBLING = 64


def set_overlaps(members: DataFrame, set_column: str, member_column: str) -> DataFrame:
    """Pairs of different sets that share members: ``a``, ``b``, ``shared`` and ``either`` (the size of their union).

    ``members`` has one row per set and member. A member of very many sets is
    dealt over tasks: its sets are cut into chunks, and each chunk meets all
    of them under a key of its own. Shared members are added up before they
    are shuffled. Every pair comes in both directions.
    """
    sets = members.select(F.col(set_column).alias("s"), F.col(member_column).alias("m"))
    busy = sets.groupBy("m").agg(F.count("*").alias("sets")).where("sets > 1")
    chunks = F.ceil(F.col("sets") / SETS_AT_ONCE).cast("int")
    shared = sets.join(busy, "m").withColumn("chunks", chunks)
    chunk = F.pmod(F.xxhash64("s"), F.col("chunks")).cast("int").alias("chunk")
    grouped = shared.select("m", chunk, "s").groupBy("m", "chunk").agg(F.collect_list("s").alias("others"))
    every = shared.select("m", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.col("s").alias("a"))
    pairs = every.join(grouped, ["m", "chunk"]).select("a", F.explode("others").alias("b")).where("a <> b")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    size = lambda name: sets.groupBy(F.col("s").alias(name)).agg(F.count("*").alias(f"size_{name}"))
    return (
        counts.join(size("a"), "a").join(size("b"), "b").select("a", "b", "shared", (F.col("size_a") + F.col("size_b") - F.col("shared")).alias("either"))
    )


def by_fraction(part: str, whole: str) -> list:
    """Orders fractions from the largest, exactly: equal ones tie whatever their terms (below nine billion)."""
    scaled = F.col(part) * 1_000_000_000
    rest = F.pmod(scaled, F.col(whole)) * 1_000_000_000
    return [F.call_function("div", x, F.col(whole)).desc() for x in (scaled, rest)]


def concentration(amounts: DataFrame, group: str, amount: str) -> DataFrame:
    """Per group: ``members``, ``total``, ``top_share`` and ``gini`` of a whole-number amount.

    ``amounts`` has one row per group and member. The Gini coefficient needs
    every member's rank. Members with equal amounts are counted together,
    amounts are cut into ranges that grow with them, ranks are counted within
    each range, and the members of lower ranges are added. So no task sorts a
    whole group. Both shares are null for a total of 0.
    """
    x = F.col(amount)
    span = F.signum(x) * F.floor(RANGES_PER_DOUBLING * F.log2(F.abs(x) + 1))
    values = amounts.groupBy(group, x.alias("x")).agg(F.count("*").alias("n"), F.first(span.cast("int")).alias("span"))
    in_span = Window.partitionBy(group, "span").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    spans = Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    per_span = (
        values.groupBy(group, "span")
        .agg(F.sum("n").alias("span_n"))
        .select(group, "span", F.coalesce(F.sum("span_n").over(spans), F.lit(0)).alias("lower"), F.sum("span_n").over(Window.partitionBy(group)).alias("members"))
    )
    below = F.col("lower") + F.coalesce("within", F.lit(0))
    exact = lambda c: c.cast("decimal(19,0)")
    # Twice the rank, less the members and one, summed over the members with this amount.
    weight = F.col("n") * (2 * below + F.col("n") - F.col("members"))
    sums = (
        values.withColumn("within", F.sum("n").over(in_span))
        .join(per_span, [group, "span"])
        .groupBy(group)
        .agg(
            F.first("members").alias("members"),
            F.sum(F.col("n") * F.col("x")).alias("total"),
            F.max("x").alias("top"),
            F.sum(exact(weight) * exact(F.col("x"))).cast("double").alias("spread"),
        )
    )
    total = F.nullif("total", F.lit(0))
    return sums.select(
        group, "members", "total", (F.col("top") / total).alias("top_share"), (F.col("spread") / (F.col("members") * total.cast("double"))).alias("gini")
    )
