"""Connected components of a graph given as links, by alternating stars.

Each round first connects every node's larger neighbours to its smallest
one, then its smaller neighbours, until all nodes of a component point at
its smallest node. The rounds grow with the logarithm of a component's size,
and every step is an aggregation and a join of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes of links (``a``, ``b``).

    Nodes without a link, nulls and links of a node with itself give no row.
    """
    links = settled(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = digest(links)
    while True:
        links = settled(small_star(large_star(links)))
        following = digest(links)
        if following == state:
            return links
        state = following


def digest(links: DataFrame) -> tuple:
    """The number of links and an order-free sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours with the smallest of it and its neighbours."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    # A link (node, root) makes ``node`` a larger neighbour of ``root``.
    larger = links.join(least.withColumnRenamed("node", "root"), "root", "left")
    return larger.select("node", F.coalesce("least", "root").alias("root")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours with the smallest of these."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    both = links.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    return both.filter("node <> root").distinct()
