"""Benchmark passages inside documents, by a prefix-filtered containment join.

An item is cut into windows of ten consecutive words (a shorter item is one
window), and a document holds a window when all its words stand there in
order. Such containment has a cheap necessary condition: the document has
the window's rarest word. So words are ordered by how rare they are in the
whole corpus, only the rarest one of each window is looked up (the prefix of
a set join at full containment), the window must fit into the document at
that place (the positional and length bounds), and the few places left are
compared word by word.

Benchmark windows reach the tasks in blocks of bounded size, one after the
other, so a benchmark of any size works; the documents are never shuffled.

A null or empty text has no words and no hits. Items without words or
without an id are ignored; items that repeat an id count once. Repeated
documents are judged alike, and extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import bytes_of, map_rows, settled

WINDOW_WORDS = 10
BLOCK_WORDS = 500_000

# Letters become lower case, other ASCII characters but digits become blanks;
# bytes of characters beyond ASCII belong to words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def split_words(data: bytes) -> list[bytes]:
    return data.translate(WORD_BYTES).split()


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items as (item_id, words), in blocks of about ``block_words`` words."""
    block: list[tuple[int, list[bytes]]] = []
    size = 0
    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long"), bytes_of())
    for item_id, data in items.toLocalIterator():
        words = split_words(bytes(data))
        if not words:
            continue
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    yield block


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""

    def start():
        # Counts leave the task in rows of one document each, but only for
        # words of the vocabulary; Spark adds them up before the shuffle.
        def each(data: bytes):
            return Counter(filter(vocabulary.__contains__, split_words(data))).items()

        return each

    counts = map_rows(docs.select(bytes_of()), {"word": "binary", "n": "long"}, start)
    return {bytes(w): n for w, n in counts.groupBy("word").agg(F.sum("n")).collect()}


def rarest_word_index(
    block: list[tuple[int, list[bytes]]], counts: dict[bytes, int], window_words: int
) -> dict[bytes, list[tuple[int, list[bytes], int]]]:
    """Rarest word -> (its place in the window, the window, item id), for every window."""
    index: dict[bytes, dict[tuple, None]] = defaultdict(dict)
    for item_id, words in block:
        for at in range(max(1, len(words) - window_words + 1)):
            window = words[at : at + window_words]
            place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i]))
            if counts.get(window[place], 0):
                index[window[place]][place, tuple(window), item_id] = None
    return {word: [(place, list(window), item) for place, window, item in found] for word, found in index.items()}


def merged(ranges: list[tuple[int, int]]) -> list[int]:
    """The union of ranges, flat: start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``row`` (all input columns) and ``overlap``: n_words, ``hits`` (word ranges, flat) and the ``items`` found."""
    frame = docs.select(
        F.struct("*").alias("row"), F.lit(None).cast("struct<n_words: long, hits: array<int>, items: array<long>>").alias("overlap")
    )
    blocks = item_blocks(benchmark, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        counts = word_counts(docs, frozenset(w for _, words in block for w in words))
        search = block_search(rarest_word_index(block, counts, window_words))
        frame = frame.withColumn("overlap", search(bytes_of("row.text"), "overlap"))
        if following is not None:
            frame = settled(frame)
        block = following
    return frame


def block_search(index: dict[bytes, list[tuple[int, list[bytes], int]]]):
    """A column function that adds the hits of one block of items to those found before."""
    rare = index.keys()
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.int64()))])

    def found(data: bytes, before: dict | None) -> dict:
        words = split_words(data)
        hits, items = (before["hits"], before["items"]) if before else ([], [])
        present = rare & set(words)
        if present:
            ranges, ids = list(zip(hits[::2], hits[1::2])), set(items)
            for at, word in enumerate(words):
                if word in present:
                    for place, window, item in index[word]:
                        first = at - place
                        if first >= 0 and words[first : first + len(window)] == window:
                            ranges.append((first, first + len(window)))
                            ids.add(item)
            hits, items = merged(ranges), sorted(ids)
        return {"n_words": len(words), "hits": hits, "items": items}

    def search(data: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array([found(d.as_py(), b.as_py()) for d, b in zip(data, before)], kind)

    return F.arrow_udf(search, "n_words long, hits array<int>, items array<long>")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    return with_overlap(docs, benchmark).filter(F.size("overlap.hits") == 0).select("row.*")


def overlap_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words, hit words and a digest of the items found, per document."""
    ids = F.array_sort(F.transform("overlap.items", lambda i: i.cast("string")))
    signed = F.transform("overlap.hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return with_overlap(docs.select("doc_id", "text"), benchmark).select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("overlap.n_words").alias("n_words"),
        F.aggregate(signed, F.lit(0), lambda total, x: total + x).cast("long").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("overlap.hits") > 0).alias("contaminated"),
    )
