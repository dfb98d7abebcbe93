"""Splitting a corpus into shards of bounded size by extendible hashing.

Each document has an address: the bits of a hash of its id and text. A shard
holds all addresses that start with its prefix. Starting from one shard of
everything, only shards over the byte limit split, on one more bit, until
every shard fits. A growing corpus therefore splits the shards that overflow
and leaves all others as they are.

The splits are found from byte counts of fine cells of the address space, so
documents are counted once and never moved for it.

A document larger than the limit has a shard of its own. Rows that repeat
both id and text share an address and stay together. A null text has no
bytes; a null id is an id like any other. An empty table has no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import row_key, settled

SHARD_BYTES = 64 * 1024 * 1024
ADDRESS_BITS = 64
CELLS_PER_SHARD_BITS = 6
DEEPER_BITS = 8


def prefix(address: str, bits: int | str) -> str:
    """The first bits of an address as a number (0 for none)."""
    return f"if({bits} = 0, 0L, shiftrightunsigned({address}, {ADDRESS_BITS} - greatest({bits}, 1)))"


def shard_directory(sized: DataFrame, shard_bytes: int) -> tuple[int, DataFrame]:
    """From rows of ``address`` and ``bytes``: the bits of a cell, and each cell's ``depth`` and ``shard_bytes``."""
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    bits = min(ADDRESS_BITS, max(0, math.ceil(math.log2(max(1.0, total / shard_bytes)))) + CELLS_PER_SHARD_BITS)
    while True:
        cells = settled(
            sized.groupBy(F.expr(prefix("address", bits)).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), F.min("address").alias("least"), F.max("address").alias("most")
            )
        )
        # A cell over the limit that holds several addresses must split further.
        if bits == ADDRESS_BITS or cells.filter((F.col("bytes") > shard_bytes) & (F.col("least") < F.col("most"))).isEmpty():
            break
        bits = min(ADDRESS_BITS, bits + DEEPER_BITS)
    every = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "prefix", F.expr(prefix("least", "depth"))
    )
    fits = (
        every.groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("shard_bytes"), F.min("least").alias("least"), F.max("most").alias("most"))
        .filter((F.col("shard_bytes") <= shard_bytes) | (F.col("least") == F.col("most")))
        .select("depth", "prefix", "shard_bytes")
    )
    # The shallowest prefix that fits is where splitting stopped.
    first = F.min(F.struct("depth", "shard_bytes")).alias("first")
    return bits, every.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("cell").agg(first).select("cell", "first.*")


def sharded(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``row`` (all input columns), its ``bytes``, and its ``shard`` with the shard's total ``shard_bytes``.

    ``shard`` is the prefix in binary digits, empty when one shard holds everything.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    address = row_key()
    bits, directory = shard_directory(settled(docs.select(address.alias("address"), size.alias("bytes"))), shard_bytes)
    rows = docs.select(F.struct("*").alias("row"), address.alias("address"), size.alias("bytes"))
    digits = F.lpad(F.bin("address"), ADDRESS_BITS, "0")
    return (
        rows.withColumn("cell", F.expr(prefix("address", bits)))
        .join(directory, "cell")
        .select("row", "bytes", digits.substr(F.lit(1), F.col("depth")).alias("shard"), "shard_bytes")
    )


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write each shard as a folder of its own, ``shard=<prefix>``; ``path`` must not exist yet."""
    rows = sharded(docs, shard_bytes).select("row.*", F.concat(F.lit("b"), "shard").alias("shard"))
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document."""
    return sharded(docs.select("doc_id", "text"), shard_bytes).select(
        F.col("row.doc_id").alias("doc_id"), "shard", "bytes", "shard_bytes"
    )
