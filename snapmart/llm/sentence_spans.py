"""Removing repeated runs of consecutive sentences, wherever they stand in a text.

Every run of at least two sentences with twenty words or more is hashed, and
the hashes meet in one join over the whole corpus. Of equal runs the first, by
doc_id and position, stays; the sentences of all others are cut out of their
texts. Only the shortest runs that count are hashed, those that begin and
those that end at each sentence. Longer repeated runs are unions of them.

A sentence ends after a full stop, question or exclamation mark that a blank
follows, or at a line break. Longer ones than 25 words are cut into pieces that
count as sentences, so that text without marks has them too. The words around a
place decide whether it is cut, so a passage falls into the same pieces in
every text. Runs are compared sentence by sentence, whatever the blanks between
words.

Null and empty texts stay as they are. Rows that repeat both id and text are
one document and keep the same sentences. Extra columns are kept.
"""

from __future__ import annotations

import re
from array import array
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapmart.llm.common import bytes_of, map_rows, row_key
from snapmart.llm.line_runs import later_copies, with_marks
from snapmart.session import new_run_folder

LEAST_SENTENCES = 2
LEAST_WORDS = 20
MOST_WORDS = 25
NEIGHBOURS = 2
# Bits of a hash that tell whether a run may repeat; fewer take less room, but let more runs through to the exact step.
SHORT_HASH = (1 << 40) - 1

SENTENCE_END = re.compile(rb"(?<=[.!?])[ \t\v\f\r]+|\n")


def piece_starts(words: list[bytes]) -> list[int]:
    """Where the pieces of a long sentence begin: at words whose hash no neighbour's is below, or after 25 words."""
    hashes = [crc32(w) for w in words]
    starts = [0]
    for i in range(1, len(words)):
        smallest = hashes[i] <= hashes[i - 1] and hashes[i] == min(hashes[max(0, i - NEIGHBOURS) : i + NEIGHBOURS + 1])
        if smallest or i - starts[-1] == MOST_WORDS:
            starts.append(i)
    return starts


def sentences(data: bytes) -> list[tuple[int, int, list[bytes]]]:
    """Start, end and words of each sentence, in bytes; together they cover the text but for outer blanks."""
    out, start = [], 0
    for end, following in [*((m.start(), m.end()) for m in SENTENCE_END.finditer(data)), (len(data), len(data))]:
        words = data[start:end].split()
        if len(words) <= MOST_WORDS:
            if words:
                out.append((start, end, words))
        else:
            found = [m.start() for m in re.finditer(rb"\S+", data[start:end])]
            starts = piece_starts(words)
            for i, j in zip(starts, [*starts[1:], len(words)]):
                out.append((start + found[i], start + found[j] if j < len(words) else end, words[i:j]))
        start = following
    return out


def shortest_runs(sizes: list[int], least_sentences: int, least_words: int) -> tuple[set, set]:
    """The shortest runs (first, end) with enough sentences and words: those that begin and those that end at each sentence."""
    begin, finish = set(), set()
    end = total = 0
    for first, size in enumerate(sizes):
        while end < len(sizes) and (total < least_words or end - first < least_sentences):
            total += sizes[end]
            end += 1
        if total < least_words or end - first < least_sentences:
            break
        begin.add((first, end))
        total -= size
    first = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        while total - sizes[first] >= least_words and end - first > least_sentences:
            total -= sizes[first]
            first += 1
        if total >= least_words and end - first >= least_sentences:
            finish.add((first, end))
    return begin, finish


def signed(digest: int) -> int:
    return digest - (digest >> 63 << 64)


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder, in columns: hashes take half the room of a checkpoint."""
    path = new_run_folder(df.sparkSession, "sentences")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def hashed_sentences(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``ids`` of the sentences: a hash whose last five bits are the number of words."""

    def start():
        def each(key: int, doc_id: int, data: bytes):
            words = [s[2] for s in sentences(data)]
            if len(words) >= LEAST_SENTENCES:
                yield key, doc_id, [signed(xxh64_intdigest(b" ".join(w)) & ~31 | len(w)) for w in words]

        return each

    columns = {"key": "long", "doc_id": "long", "ids": "array<long>"}
    return map_rows(docs.select(row_key(), "doc_id", bytes_of()), columns, start)


def sentence_runs(hashed: DataFrame, least_sentences: int, least_words: int) -> DataFrame:
    """``number``, ``key``, ``doc_id`` and, in lists, ``name`` (a hash), ``start`` and ``lines`` (sentences) of a document's shortest runs.

    Without a column ``repeated``, of those that hold no shorter one, by short
    hashes. With it (starts of such runs), of all that hold one of these.
    """
    known = "repeated" in hashed.columns
    name_of = signed if known else SHORT_HASH.__and__

    def start():
        def each(number: int, key: int, doc_id: int, ids: list[int], repeated: list[int] | None = None):
            begin, finish = shortest_runs([i & 31 for i in ids], least_sentences, least_words)
            runs = begin & finish
            if known:
                starts = set(repeated)
                ends = {end for first, end in runs if first in starts}
                runs = {run for run in begin | finish if run[0] in starts or run[1] in ends}
            if runs:
                data = array("q", ids).tobytes()
                found = [(name_of(xxh64_intdigest(data[8 * first : 8 * end])), first, end - first) for first, end in sorted(runs)]
                yield number, key, doc_id, *map(list, zip(*found))

        return each

    columns = {"number": "long", "key": "long", "doc_id": "long", "name": "array<long>", "start": "array<int>", "lines": "array<int>"}
    return map_rows(hashed.select("number", "key", "doc_id", "ids", *(["repeated"] if known else [])), columns, start)


def repeated_runs(docs: DataFrame, least_sentences: int = LEAST_SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """``name``, ``key``, ``doc_id``, ``start`` and ``lines`` of the shortest runs that may occur twice or more.

    A run can only repeat if the shorter ones in it do. So the runs that hold
    no shorter one are counted first, by their hashes alone. The others are
    only hashed around those that repeat.
    """
    # Numbers of documents are shorter than their keys; written with the rows, they stay the same.
    hashed = written(hashed_sentences(docs).withColumn("number", F.monotonically_increasing_id()))
    inner = sentence_runs(hashed, least_sentences, least_words)
    counts = inner.select(F.explode("name").alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    # Written first, so that Spark can split the join's tasks at a run that many documents share.
    names = written(counts.filter("n > 1").select("name"))
    places = inner.select("number", F.inline(F.arrays_zip("name", "start"))).join(names, "name")
    starts = places.groupBy("number").agg(F.collect_set("start").alias("repeated"))
    around = written(sentence_runs(hashed.join(starts, "number"), least_sentences, least_words))
    return around.select("key", "doc_id", F.inline(F.arrays_zip("name", "start", "lines")))


def cut(data: bytes, repeated: list[int]) -> str:
    """The text without the sentences at the given positions."""
    gone, out, at = set(repeated), [], 0
    found = sentences(data)
    for i, (start, end, _) in enumerate(found):
        if i in gone:
            out.append(data[at:start])
            at = found[i + 1][0] if i + 1 < len(found) else end
    return b"".join((*out, data[at:])).decode()


def without_repeated_sentences(docs: DataFrame) -> DataFrame:
    """``row`` (all input columns), ``text`` without later copies of runs, and how many sentences went."""

    def cleaned(data: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array((cut(d.as_py(), r.as_py() or []) for d, r in zip(data, repeated)), pa.string())

    marked = with_marks(docs, later_copies(repeated_runs(docs), ["name", "lines"]))
    some, none = marked.filter("repeated is not null"), marked.filter("repeated is null")
    changed = some.select("row", F.arrow_udf(cleaned, "string")(bytes_of(), "repeated").alias("text"), F.size("repeated").alias("n_removed"))
    return changed.union(none.select("row", "text", F.lit(0)))


def sentence_report(docs: DataFrame) -> DataFrame:
    """The remaining text of every document and how many of its sentences were later copies."""
    return without_repeated_sentences(docs.select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), "text", "n_removed"
    )
