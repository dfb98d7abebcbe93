"""Quality rules: a table of thresholds compiled into one projection.

Each text is measured once (words, symbols, stop words, repeated lines and
repeated passages) and every rule compares one measure with its bounds. The
plan is a scan and projections, without a shuffle or a user function, so the
work follows the number of characters.

A null or empty text has no words and fails. The share of stop words only
counts for texts in a language whose stop words are known, or where no ``lang``
is given. Repeated rows are judged alike; extra columns are kept by
``good_documents`` whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import BLANKS, words_of

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8  # a power of two

# Frequent function words of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "ein", "nicht",
    "le", "la", "les", "de", "et", "est", "une", "que", "dans", "du", "qui", "pour", "par",
    "el", "los", "las", "y", "en", "se", "del", "con", "por", "una", "un", "no",
)


@dataclass(frozen=True)
class Rule:
    """A measure must lie within its bounds (inclusive) for a text to be kept."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def fails(self) -> Column:
        value = F.expr(self.measure)
        broken = F.lit(False)
        if self.least is not None:
            broken = broken | (value < self.least)
        if self.most is not None:
            broken = broken | (value > self.most)
        return F.coalesce(broken, F.lit(False))


# Rules that hold for any corpus, then those of running prose. Measures that
# divide by a count of zero are null, and a null measure breaks no rule.
BASE_RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("repeated_passages", "100 * n_repeat_words - 30 * n_words", most=0),
)
PROSE_RULES = (
    Rule("word_length", "word_chars / nullif(n_words, 0)", least=2, most=20),
    Rule("symbols_per_word", "n_symbols / nullif(n_words, 0)", most=0.1),
    Rule("stop_words", "n_stop_words / nullif(n_words, 0)", least=0.02),
    Rule("repeated_lines", "dup_line_chars / nullif(line_chars, 0)", most=0.3),
)


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (all input columns as one struct) and the measures of its text.

    ``n_repeat_words`` counts the words inside any window of eight words that
    the text holds more than once, the first copy included.
    """
    text = F.col("text")
    has_word = lambda line: F.btrim(line, F.lit(BLANKS)) != ""
    width = F.lit(REPEAT_WINDOW)

    known = F.coalesce(F.col("lang").isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)

    split = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), known.alias("known")).select(
        "row",
        "known",
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]++", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        words_of(text).alias("words"),
    )
    # Windows are compared by hash. Only texts with an equal pair go on.
    hashed = split.select(
        "row",
        "n_symbols",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join("lines", "")).cast("long").alias("line_chars"),
        (F.length(F.array_join("lines", "")) - F.length(F.array_join(F.array_distinct("lines"), ""))).cast("long").alias("dup_line_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.when(F.col("known"), F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.when(F.size("words") > width, F.transform("words", lambda w: F.xxhash64(w))).alias("windows"),
    )
    # The hash of 2, 4 and 8 words from those of half as many.
    reach = 1
    while reach < REPEAT_WINDOW:
        shifted = F.slice("windows", reach + 1, F.size("windows"))
        hashed = hashed.withColumn("windows", F.zip_with("windows", shifted, lambda a, b: F.xxhash64(a, b)))
        reach *= 2
    hashed = hashed.withColumn("windows", F.slice("windows", 1, F.size("windows") - width + 1))
    ordered = hashed.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    twice = lambda x, k: F.coalesce(F.get("windows", k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
        F.get("windows", k + 1)["h"] == x["h"], F.lit(False)
    )
    starts = ordered.withColumn("windows", F.array_sort(F.transform(F.filter("windows", twice), lambda x: x["i"])))
    new_words = F.transform("windows", lambda s, k: F.least(width, F.coalesce(s - F.get("windows", k - 1), width)))
    return starts.withColumn(
        "n_repeat_words",
        F.coalesce(F.aggregate(new_words, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0)).cast("long"),
    ).drop("windows")


def judged(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, prose: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """``row``, its measures, ``base_failed``, ``kept`` and the names of ``broken_rules``."""
    # Spark would move a filter on the verdict below the measures and work them
    # out again for each mention. It moves none past a column with a row's number.
    numbered = F.monotonically_increasing_id() >= 0
    names = F.array_compact(F.array(*(F.when(r.fails(), F.lit(r.name)) for r in (*base, *prose))))
    return (
        measures(docs)
        .withColumn("broken_rules", names)
        .withColumn("base_failed", F.arrays_overlap("broken_rules", F.array(*(F.lit(r.name) for r in base))))
        .withColumn("kept", (F.size("broken_rules") == 0) & numbered)
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    return judged(docs).filter("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """The measures and the verdict of every document."""
    return judged(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines",
        "n_stop_words",
        "broken_rules",
    )
