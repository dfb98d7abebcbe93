"""Removing repeated runs of lines with a suffix array over line ids.

Every document is a sequence of line ids, and every position starts a
suffix. Sorting the suffixes brings equal beginnings together. The sort works
by prefix doubling: ranks by the first line, then by two lines (a pair of
ranks), four lines, and so on. A suffix leaves the sort as soon as no other
one shares its beginning, so each round only carries what still repeats. A
rank comes from a range sort of the distinct pairs, which splits even the most
frequent line over many tasks.

Suffixes of equal rank form an interval with a common prefix of at least that
many lines, which is a repeated run. A run counts when it holds at least
``min_chars`` characters, whether in one long line or in several short ones.
Two overlapping ranks name a run of any length between powers of two. The
maximal repeated runs are unions of the shortest runs that count, so the sort
ends at their depth. The first copy, by doc_id and position, stays. All lines
of a later copy go, unless it overlaps the first one.

Lines are compared without blanks around them, and lines of blanks are
passed over. Null and empty texts stay as they are. Rows that repeat both id
and text are one document and keep the same lines; rows without an id come
last in order. Extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.common import BLANKS, row_key, settled

MIN_CHARS = 50


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and the ``hashed`` lines (``id`` and ``chars``) of every row, without blank ones."""
    trimmed = F.filter(F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS))), lambda x: x != "")
    hashed = F.transform(trimmed, lambda x: F.struct(F.xxhash64(x).alias("id"), F.length(x).alias("chars")))
    return docs.select(row_key().alias("key"), "doc_id", hashed.alias("hashed"))


def line_rows(hashed: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``pos``, line ``id`` and ``chars`` of every hashed line."""
    return hashed.select("key", "doc_id", F.posexplode("hashed").alias("pos", "line")).select(
        "key", "doc_id", "pos", "line.id", "line.chars"
    )


def with_run_lengths(lines: DataFrame, min_chars: int) -> DataFrame:
    """Add how many lines the shortest run that counts has, from (``ahead``) and up to (``back``) each line."""
    of_doc = Window.partitionBy("key", "doc_id").orderBy("pos")
    ends = lines.withColumn("end", F.sum("chars").over(of_doc.rowsBetween(Window.unboundedPreceding, 0)))
    ends = ends.withColumn("start", F.col("end") - F.col("chars"))
    ahead = Window.partitionBy("key", "doc_id").orderBy("start").rangeBetween(0, min_chars - 1)
    back = Window.partitionBy("key", "doc_id").orderBy("end").rangeBetween(1 - min_chars, 0)
    enough = lambda w: F.when(F.sum("chars").over(w) >= min_chars, F.count("*").over(w))
    return ends.withColumn("ahead", enough(ahead)).withColumn("back", enough(back)).drop("start", "end")


def deeper(ranks: DataFrame, width: int) -> DataFrame:
    """Ranks by twice ``width`` lines, of the suffixes that still share them."""
    at = Window.partitionBy("key").orderBy("pos").rangeBetween(width, width)
    pairs = ranks.withColumn("following", F.max("rank").over(at)).filter("following is not null")
    order = (
        pairs.groupBy("rank", "following")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .repartitionByRange("rank", "following")
        .sortWithinPartitions("rank", "following")
        .select("rank", "following", F.monotonically_increasing_id().alias("deeper"))
    )
    return settled(pairs.join(settled(order), ["rank", "following"]).select("key", "pos", F.col("deeper").alias("rank")))


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Shortest counting runs that occur twice or more: ``name``, ``key``, ``doc_id``, ``start`` and ``lines``."""
    hashed = hashed_lines(docs)
    # Rows that repeat both id and text are one document.
    once = hashed.groupBy("key", "doc_id").agg(F.first("hashed").alias("hashed"))
    # Written first, so that Spark can split the join's tasks at a line that many documents have.
    shared = settled(line_rows(hashed).groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id"))
    tied = settled(with_run_lengths(line_rows(once), min_chars).join(shared, "id"))
    ahead = tied.filter("ahead > 1").select("key", "doc_id", F.col("pos").alias("start"), F.col("ahead").alias("lines"))
    back = tied.filter("back > 1").select(
        "key", "doc_id", (F.col("pos") - F.col("back") + 1).alias("start"), F.col("back").alias("lines")
    )
    runs = ahead.union(back).distinct()
    longest = runs.agg(F.max("lines")).first()[0] or 1

    id_ = F.col("id")
    single = tied.filter(F.col("chars") >= min_chars)
    named = single.select(F.lit(1).cast("long").alias("lines"), id_.alias("a"), id_.alias("b"), "key", "doc_id", F.col("pos").alias("start"))
    ranks, width = tied.select("key", "pos", id_.alias("rank")), 1
    while 2 * width <= longest:
        ranks, width = deeper(ranks, width), 2 * width
        due = runs.filter((F.col("lines") >= width) & (F.col("lines") < 2 * width))
        named = named.union(run_names(due, ranks, width))
    # The first copies and the later ones are both found in these rows.
    return settled(named)


def run_names(runs: DataFrame, ranks: DataFrame, width: int) -> DataFrame:
    """Name each run by the ranks of its first and its last ``width`` lines."""
    first = ranks.select("key", F.col("pos").alias("start"), F.col("rank").alias("a"))
    last = ranks.select("key", F.col("pos").alias("tail"), F.col("rank").alias("b"))
    return (
        runs.join(first, ["key", "start"])
        .withColumn("tail", F.col("start") + F.col("lines") - width)
        .join(last, ["key", "tail"])
        .select("lines", "a", "b", "key", "doc_id", "start")
    )


def later_copies(runs: DataFrame, name: list[str]) -> DataFrame:
    """Per document (``key``, ``doc_id``) the positions that only repeat an earlier run of the same name.

    The first run of a name, by doc_id and start, stays, and so does one that
    overlaps it. Counting and finding the first is done before the shuffle,
    and the firsts are written before the join, so that Spark can split its
    tasks at a run that most documents share.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "start")
    firsts = settled(runs.groupBy(*name).agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    later = runs.join(firsts, name).filter(
        (F.col("key") != F.col("first.key")) | (F.col("start") >= F.col("first.start") + F.col("lines"))
    )
    covered = later.select("key", "doc_id", F.explode(F.expr("sequence(start, start + cast(lines as int) - 1)")).alias("pos"))
    return covered.groupBy("key", "doc_id").agg(F.sort_array(F.collect_set("pos")).alias("repeated"))


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``row`` (all input columns), its ``text`` and the ``repeated`` positions of its document, if any."""
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"), "text")
    same = F.expr("row_key = key and row.doc_id <=> doc_id")
    return rows.join(marks, same, "left").select("row", "text", "repeated")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``row`` (all input columns), ``text`` without later copies of runs, and how many lines went (``n_removed``)."""
    marks = later_copies(repeated_runs(docs, min_chars), ["lines", "a", "b"])
    split = with_marks(docs, marks).withColumn("lines", F.when(F.col("repeated").isNotNull(), F.split("text", "\n")))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    filled = split.withColumn("filled", F.filter(every, lambda i: F.btrim(F.get("lines", i), F.lit(BLANKS)) != ""))
    kept = F.array_except(every, F.transform("repeated", lambda i: F.get("filled", i)))
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return filled.select(
        "row",
        F.when(F.col("repeated").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_removed"),
        (F.size("repeated") == F.size("filled")).alias("nothing_left"),
    )


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents without repeated runs, with all their columns; those that lose every line are gone."""
    cleaned = without_repeated_lines(docs).filter(~F.coalesce("nothing_left", F.lit(False)))
    return cleaned.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def line_report(docs: DataFrame) -> DataFrame:
    """The remaining text of every document and how many of its lines were later copies."""
    return without_repeated_lines(docs.select("doc_id", "text")).select(F.col("row.doc_id").alias("doc_id"), "text", "n_removed")
