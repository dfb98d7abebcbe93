"""The best matching documents for each of a set of queries, ranked exactly.

A document's score for a query is the sum over the query's terms of the
term's weight (higher for rarer terms) times its frequency in the document,
which counts less the more there is of it and the longer the document is.
All scores are whole numbers, so that ranks don't depend on the order of
additions.

Documents are searched in pieces of a few thousand. In each piece the
documents that have a term are clustered by how similar they are, and each
cluster (a block) is summarised by the highest contribution of every term in
it. The summary gives a bound that no document of the block exceeds. Blocks
whose bound lies below the worst result kept so far are skipped; documents of
all other blocks are scored in full. The most common terms need no blocks: if
all that a query could gain from them lies below that bar, every document
worth scoring has another of its terms. Nothing is approximate.

Every task returns its best documents for each query, and the best of these
are the result. Queries are taken in blocks with a bounded number of terms.

Null and empty texts have no terms, and a query without terms has no result.
Query rows that share an id are one query. Documents that repeat are ranked
each by itself; a document without an id comes before others of equal score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import bytes_of, map_rows, settled, words_in_parts
from snapmart.llm.overlap import WORD_BYTES

RESULTS = 20
BLOCK_TERMS = 4_096
# Documents searched at a time, as the number of cells of their term table.
PIECE_CELLS = 8_000_000
CLUSTER_DOCUMENTS = 16
SKETCH_SIZE = 8
NO_ID = -(2**63)

HITS = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


class Queries(NamedTuple):
    """A block of queries: their ids, the terms of all, and per query its terms' numbers and counts."""

    ids: list
    terms: dict[bytes, int]
    parts: list[tuple[np.ndarray, np.ndarray]]


def query_blocks(queries: DataFrame, id_column: str, block_terms: int) -> Iterator[Queries]:
    """The queries in blocks of about ``block_terms`` different terms."""
    texts = queries.groupBy(F.col(id_column).alias("id")).agg(F.collect_set(bytes_of()).alias("texts"))
    block = Queries([], {}, [])
    for query_id, parts in texts.toLocalIterator():
        counts = Counter(w for text in parts for words in words_in_parts(bytes(text), WORD_BYTES) for w in words)
        if not counts:
            continue
        if block.ids and len(block.terms.keys() | counts.keys()) > block_terms:
            yield block
            block = Queries([], {}, [])
        numbers = [block.terms.setdefault(w, len(block.terms)) for w in counts]
        block.ids.append(query_id)
        block.parts.append((np.array(numbers), np.array(list(counts.values()))))
    if block.ids:
        yield block


def postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, its ``length`` in terms, and number and frequency of each of the given terms in it."""

    def start():
        def each(doc_id: int | None, data: bytes):
            length, found = 0, Counter()
            for words in words_in_parts(data, WORD_BYTES):
                length += len(words)
                found.update(map(terms.get, words))
            del found[None]
            return [(doc_id, length, list(found), list(found.values()))] if length else []

        return each

    columns = {"doc_id": "long", "length": "long", "terms": "array<int>", "counts": "array<long>"}
    return map_rows(docs.select(F.col("doc_id").cast("long"), bytes_of()), columns, start)


class Statistics(NamedTuple):
    documents: int
    length: int
    weights: np.ndarray


def statistics(found: DataFrame, terms: int) -> Statistics:
    """Number and total length of all documents with terms, and every term's weight."""
    documents, length = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(terms, np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Statistics(documents, length, np.array(weights, np.int64))


class Search:
    """Searches documents piece by piece and keeps the best results of each query."""

    def __init__(self, queries: Queries, known: Statistics, results: int) -> None:
        self.queries, self.known, self.results = queries, known, results
        self.best = [np.zeros((2, 0), np.int64) for _ in queries.ids]
        self.counts = np.zeros((len(queries.ids), len(queries.terms)), np.int64)
        for row, (terms, counts) in zip(self.counts, queries.parts):
            row[terms] = counts
        self.directions = np.random.default_rng(0).standard_normal((len(queries.terms), SKETCH_SIZE)).astype("f4")

    def contributions(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to the score of each document, for a query that has it once."""
        mean_part = 75 + 25 * lengths * self.known.documents // self.known.length
        out = np.zeros((len(lengths), len(self.known.weights)), np.int64)
        rows = np.repeat(np.arange(len(lengths)), sizes)
        out[rows, terms] = self.known.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * mean_part[rows]))
        return out

    def bar(self, query: int) -> int:
        """The score a document needs to get into the query's results."""
        best = self.best[query]
        return int(best[0, -1]) if best.shape[1] == self.results else 1

    def needed_terms(self, highest: np.ndarray) -> dict[int, list[int]]:
        """Term -> queries that must look through its documents, all their other documents being out of reach."""
        out: dict[int, list[int]] = {}
        for query, (terms, counts) in enumerate(self.queries.parts):
            gains = highest[terms] * counts
            order = np.argsort(gains, kind="stable")
            for at in order[np.cumsum(gains[order]) >= self.bar(query)]:
                out.setdefault(int(terms[at]), []).append(query)
        return out

    def clusters(self, rows: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents ordered by cluster, and where each cluster starts."""
        if len(rows) <= CLUSTER_DOCUMENTS:
            return rows, np.zeros(1, np.int64)
        own = sketches[rows]
        nearest = np.argmax(own @ own[::CLUSTER_DOCUMENTS].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return rows[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def candidates(self, gains: np.ndarray) -> np.ndarray:
        """Which documents of a piece each query must score."""
        wanted = np.zeros((len(self.queries.ids), len(gains)), bool)
        sketches = gains.astype("f4") @ self.directions
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        for term, queries in self.needed_terms(gains.max(axis=0)).items():
            rows, starts = self.clusters(np.flatnonzero(gains[:, term]), sketches)
            columns = np.flatnonzero(self.counts[queries].any(axis=0))
            summaries = np.maximum.reduceat(gains[np.ix_(rows, columns)], starts, axis=0)
            bounds = self.counts[np.ix_(queries, columns)] @ summaries.T
            sizes = np.diff(starts, append=len(rows))
            for query, reachable in zip(queries, bounds):
                wanted[query, rows[np.repeat(reachable >= self.bar(query), sizes)]] = True
        return wanted

    def add(self, doc_ids: np.ndarray, gains: np.ndarray) -> None:
        """Search one piece of documents."""
        full = all(b.shape[1] == self.results for b in self.best)
        # Without results to compare with, no block could be skipped.
        wanted = self.candidates(gains) if full else np.ones((len(self.queries.ids), len(gains)), bool)
        for query, (terms, counts) in enumerate(self.queries.parts):
            rows = np.flatnonzero(wanted[query])
            scores = gains[np.ix_(rows, terms)] @ counts
            rows, scores = rows[scores >= self.bar(query)], scores[scores >= self.bar(query)]
            if len(rows):
                found = np.concatenate([self.best[query], np.stack([scores, doc_ids[rows]])], axis=1)
                self.best[query] = found[:, np.lexsort((found[1], -found[0]))[: self.results]]

    def hits(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.best)), [b.shape[1] for b in self.best])
        scores, doc_ids = np.concatenate(self.best, axis=1)
        ids = pa.array(doc_ids, mask=doc_ids == NO_ID)
        return pa.record_batch([pa.array(query, pa.int32()), ids, pa.array(scores)], schema=HITS)


def search_block(docs: DataFrame, queries: Queries, results: int) -> DataFrame:
    """``query`` (its number in the block), ``doc_id`` and ``score`` of the best documents of every task."""
    found = settled(postings(docs, queries.terms))
    known = statistics(found, len(queries.terms))
    piece = max(1, PIECE_CELLS // len(queries.terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, known, results)
        for batch in batches:
            for at in range(0, len(batch), piece):
                part = batch.slice(at, piece)
                doc_ids, lengths, terms, counts = part.columns
                gains = search.contributions(
                    lengths.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy()
                )
                search.add(doc_ids.fill_null(NO_ID).to_numpy(), gains)
        yield search.hits()

    return found.mapInArrow(run, "query int, doc_id long, score long")


def ranked_documents(
    docs: DataFrame, queries: DataFrame, id_column: str = "item_id", results: int = RESULTS, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """For each query (``id_column``, ``text``) the documents with the highest scores: rank, doc_id and score."""
    spark = docs.sparkSession
    kind = queries.schema[id_column].dataType.simpleString()
    out = spark.createDataFrame([], f"`{id_column}` {kind}, rank int, doc_id long, score long")
    for block in query_blocks(queries, id_column, block_terms):
        hits = search_block(docs, block, results)
        best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        # Results of many tasks are first thinned out in groups, so that none has to sort all of a query's.
        thinned = hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))).withColumn("rank", best("query", "part"))
        ranked = thinned.filter(F.col("rank") <= results).withColumn("rank", best("query")).filter(F.col("rank") <= results)
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"query int, `{id_column}` {kind}")
        out = out.union(ranked.join(F.broadcast(ids), "query").select(id_column, "rank", "doc_id", "score"))
    return out
