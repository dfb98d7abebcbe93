"""Near copies by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint has the bits that most of its word shingles' hashes
have. Texts whose fingerprints differ in at most three bits are linked. To
find all such pairs, every fingerprint is looked up in 15 tables, each of
which ignores some of the bits. The ignored sets are built from a linear
code: each bit position gets a vector of four bits, and table ``v`` ignores
the positions whose vector is orthogonal to ``v``. Any three vectors leave
some ``v`` orthogonal to all of them, so any pair within three bits agrees on
the remaining bits of some table. Nothing is left to chance.

Equal fingerprints are one node from the start, however many texts share
them. A table's bucket is searched in one piece only up to a fixed number of
fingerprints. Those in larger buckets are linked through the values next to
them instead: two fingerprints are within three bits exactly if some value
is within one bit of the one and two of the other. That takes a fixed number
of rows for each fingerprint and no bucket at all.

A text with fewer words than a shingle is one shingle; a null text or one
without words has fingerprint zero, which links like any other. Rows without
an id have a fingerprint, but never name a component unless no linked row
has an id. Repeated rows are copies of each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapmart.llm.common import bytes_of, map_rows, row_key, settled
from snapmart.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
BUCKET_LIMIT = 4_000
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint_of(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit number."""
    words = data.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        runs = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    def hashed(data: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(x.as_py(), shingle_words) for x in data), pa.int64())

    return F.arrow_udf(hashed, "long")(bytes_of(text_column))


def covering_masks(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Bit masks such that any values within the distance agree on one of them."""
    vectors = 2 ** (max_distance + 1) - 1
    odd = lambda x: x.bit_count() % 2
    masks = (sum(1 << bit for bit in range(BITS) if odd(v & (1 + bit % vectors))) for v in range(1, vectors + 1))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within the distance connect, at most one for each value."""
    todo = np.ones(len(values), bool)
    out = []
    for seed in range(len(values)):
        if not todo[seed]:
            continue
        todo[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            rest = np.flatnonzero(todo)
            near = rest[np.bitwise_count(values[rest] ^ values[at]) <= max_distance]
            todo[near] = False
            reached += near.tolist()
            out += [(int(values[at].view(np.int64)), int(values[x].view(np.int64))) for x in near]
    return out


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within the distance."""
    tables = F.array(*(F.struct(F.lit(i).alias("t"), F.lit(m).alias("mask")) for i, m in enumerate(covering_masks(max_distance))))
    keyed = prints.select("fingerprint", F.explode(tables).alias("table")).select(
        F.col("table.t").alias("t"), F.col("fingerprint").bitwiseAND(F.col("table.mask")).alias("key"), "fingerprint"
    )
    sizes = keyed.groupBy("t", "key").agg(F.count("*").alias("size")).filter("size > 1")
    shared = settled(keyed.join(sizes, ["t", "key"]))

    def start():
        return lambda values: spanning_links(np.array(values, np.int64).view(np.uint64), max_distance)

    buckets = shared.filter(F.col("size") <= bucket_limit).groupBy("t", "key").agg(F.collect_list("fingerprint").alias("values"))
    links = map_rows(buckets.select("values"), {"a": "long", "b": "long"}, start)
    crowded = shared.filter(F.col("size") > bucket_limit).select("fingerprint").distinct()
    return links.union(neighbour_links(crowded, max_distance)) if not crowded.isEmpty() else links


def neighbour_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """The same links through values close to both ends, without comparing pairs."""
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    flips = np.array([sum(1 << b for b in c) for n in range(outer + 1) for c in combinations(range(BITS), n)], np.uint64)
    close = np.bitwise_count(flips) <= inner

    def start():
        def each(value: int):
            near = (np.int64(value).view(np.uint64) ^ flips).view(np.int64)
            return ((k, value, value if c else None) for k, c in zip(near.tolist(), close.tolist()))

        return each

    around = map_rows(prints, {"key": "long", "b": "long", "hub": "long"}, start)
    hubs = around.groupBy("key").agg(F.min("hub").alias("a"), F.count("*").alias("n")).filter("a is not null and n > 1")
    return around.join(hubs, "key").filter("a <> b").select("a", "b").distinct()


def near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Per document: doc_id, ``row_key``, ``fingerprint`` (signed), ``root`` and ``component_id``.

    ``root`` names the group of near copies by a fingerprint, and
    ``component_id`` is the smallest doc_id in it.
    """
    hashed = settled(
        docs.select("doc_id", row_key().alias("row_key"), fingerprint(shingle_words=shingle_words).alias("fingerprint"))
    )
    prints = settled(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(prints.select("fingerprint"), max_distance, bucket_limit))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").drop("first_id")
    return hashed.join(groups, "fingerprint")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all its columns.

    Of rows that repeat this id one stays, and a group without any id keeps
    one row too.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    chosen = near_copies(docs).groupBy("root").agg(first).select(F.col("first.row_key").alias("key"), F.col("first.doc_id").alias("id"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"), F.col("doc_id").alias("id"))
    same = (rows["key"] == chosen["key"]) & rows["id"].eqNullSafe(chosen["id"])
    return rows.join(chosen, same, "left_semi").dropDuplicates(["key", "id"]).select("row.*")


def copies_report(docs: DataFrame) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    return near_copies(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
