"""How differently sources of one language use words.

Each source's word frequencies are compared with those of every other source
of its language, and with those of the language as a whole, whose outcome is
the list of words that mark the source. Boilerplate, mirrored sites and
machine-made text stand out in both.

Copies are counted without reading them again: identical texts of a language
are one text with a number of copies for each source. Every such text is cut
into words once, and its counts are multiplied. Most words occur in few
sources. For a pair of sources all words that neither has differ by the same
amount, so only words that one of the two has are looked at.

A frequency is a share in billionths, with 5 added to every count, and all
arithmetic is in whole numbers. Null texts, languages and sources count as
empty ones. Sources without any counted word are compared like all others.
An empty table has no rows. Repeated rows are copies.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import settled, words_in_parts

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
COUNTED_WORDS = 200_000

# Letters become lower case, other ASCII characters become blanks; bytes of characters beyond ASCII belong to words.
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of a language once: ``lang``, ``data`` (its bytes) and ``copies``, a number for each source."""
    keyed = docs.select(
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    ).withColumn("digest", F.unhex(F.sha2("data", 256)))
    # Copies are counted by digest first, so that a text with very many of them is one row before it moves.
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = keyed.groupBy("lang", "digest").agg(F.any_value("data").alias("data"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "data", "copies")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a language by source, added up within the task."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), words in occurrences.items():
            docs = documents[lang, source]
            terms = pa.array(list(words), pa.binary()).cast(pa.string())
            counts = (pa.array(list(map(c.get, words)), pa.int64()) for c in (words, docs))
            columns = [pa.repeat(lang, len(words)), pa.repeat(source, len(words)), terms, *counts]
            yield pa.record_batch(columns, ["lang", "source", "term", "n", "docs"])
        occurrences.clear()
        documents.clear()

    held = 0
    for batch in batches:
        for lang, data, copies in zip(*batch.columns):
            words = Counter()
            for part in words_in_parts(data.as_py(), LETTER_BYTES):
                words.update(part)
            for copy in copies.as_py():
                key, n = (lang.as_py(), copy["source"]), copy["n"]
                before = len(documents[key])
                occurrences[key].update(words if n == 1 else {w: n * c for w, c in words.items()})
                documents[key].update(words.keys() if n == 1 else dict.fromkeys(words, n))
                held += len(documents[key]) - before
            if held > COUNTED_WORDS:
                yield from counted()
                held = 0
    if held:
        yield from counted()


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed frequency in billionths, from 1; decimals keep the product exact."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, its count ``n`` and ``sources`` (source and count), for terms of enough documents."""
    counts = distinct_texts(docs).mapInArrow(count_words, "lang string, source string, term string, n long, docs long")
    # The tasks have added up their own texts. Dealt by term once, both sums need no further shuffle.
    by_source = (
        counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.filter(F.col("docs") >= min_documents).select("lang", "term", "n", "sources")


def language_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per language: the number of kept ``terms``, their total ``n``, and the total of every source (``source_n``)."""
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    in_source = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    by_source = groups.join(in_source, ["lang", "source"], "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"))
    of_lang = by_source.groupBy("lang").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.array_sort(F.collect_list(F.struct("source", "n")))).alias("source_n")
    )
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    return of_lang.join(sizes, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))


class SourcePairs:
    """Adds up, for one language, by how much more or less than two absent terms the sources' shares differ."""

    def __init__(self, sources: list[str], absent: list[int]) -> None:
        self.sources = sources
        self.place = {s: i for i, s in enumerate(sources)}
        self.absent = np.array(absent, np.int64)
        self.base = np.abs(self.absent[:, None] - self.absent[None, :])
        self.excess = np.zeros_like(self.base)

    def add(self, shares: list[dict]) -> None:
        """Take in one term: the sources that have it, with their shares of it."""
        at = np.array([self.place[s["source"]] for s in shares])
        p = np.array([s["p"] for s in shares], np.int64)
        order = np.argsort(at)
        at, p = at[order], p[order]
        every = self.absent.copy()
        every[at] = p
        excess = np.abs(p[:, None] - every[None, :]) - self.base[at]
        # Two sources that both have the term meet once.
        excess[:, at] = np.triu(excess[:, at])
        self.excess[at] += excess

    def sums(self) -> np.ndarray:
        return self.excess + self.excess.T


def source_distances(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Every pair of sources of a language with the sum of differences over all its kept terms."""
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("n"), F.col("terms"))).otherwise(0)
    groups = defaultdict(lambda: ([], [], []))
    # One row for each source of a language; the result has one for each pair of them.
    for lang, source, p, terms in (
        totals.select("lang", "terms", F.explode("source_n").alias("source", "n")).select("lang", "source", absent, "terms").collect()
    ):
        for values, value in zip(groups[lang], (source, p, terms)):
            values.append(value)
    groups = dict(groups)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, SourcePairs] = {}
        for batch in batches:
            for lang, found in zip(*(c.to_pylist() for c in batch.columns)):
                if lang not in pairs:
                    pairs[lang] = SourcePairs(*groups[lang][:2])
                pairs[lang].add(found)
        for lang, p in pairs.items():
            sums = p.sums()
            for i, source in enumerate(p.sources):
                n = len(p.sources)
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(([lang] * n, [source] * n, p.sources, sums[i]), PAIRS)], schema=PAIRS)

    found = shares.select("lang", "sources").mapInArrow(compare, "lang string, source string, item string, value long")
    left, right = (
        totals.select("lang", "terms", F.explode("source_n").alias(name, "n")).select("lang", name, absent.alias(p), "terms")
        for name, p in (("source", "p"), ("item", "q"))
    )
    # What a pair differs by if neither source has any term.
    base = left.join(right.drop("terms"), "lang").select("lang", "source", "item", (F.col("terms") * F.abs(F.col("p") - F.col("q"))).alias("value"))
    return base.unionByName(found).filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_report(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: all other sources by distance (``pair``) and the terms it overuses most (``term``)."""
    terms = settled(kept_terms(docs, min_documents))
    totals = settled(language_totals(docs, terms))
    # One number for each source of a language, of which the result has all pairs: small enough for every task.
    shares = terms.join(F.broadcast(totals), "lang").select(
        "lang",
        "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("q"),
        F.transform(
            "sources", lambda s: F.struct(s["source"].alias("source"), share(s["n"], F.col("source_n")[s["source"]], F.col("terms")).alias("p"))
        ).alias("sources"),
    )
    marking = (
        shares.select("lang", "term", "q", F.inline("sources"))
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    )
    pairs = source_distances(shares, totals).withColumn("part", F.lit("pair"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", "part", "item", "value", "rank")

    return ranked(marking).filter(F.col("rank") <= top_terms).union(ranked(pairs))
