"""Personal data in texts, and the terms around it that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers have forms that
patterns find. Removing them is not enough where the words next to them name
the same person. How much a term reveals is measured on the whole corpus: the
information that the term carries about a protected value (their pointwise
mutual information) as a share of the information in the value itself. The
share is 1 for a term that only occurs beside the value and about 0 for common
words. Terms above a threshold, seen beside the value in several different
contexts, are found too, at all their places in every text that holds the
value. ``protected_documents`` puts a label in the place of all that was found,
or removes it.

Everything is expressed in column functions. Positions are counted in code
points and end before the following character.

A null or empty text has no findings. Repeated rows have the same findings and
don't count as different contexts. Extra columns are ignored or kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.common import row_key, settled

CONTEXT_CHARS = 80
LEAST_SHARE = 0.9
LEAST_CONTEXTS = 3

TERM = r"\p{L}{3,}+"

# The forms of personal data. A match starts where a run of its first
# characters starts or the last match ended, so no run is searched twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap condition that any text with a match meets.
HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}

# What stands in a protected text instead of each kind.
LABELS = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "term": "[private]"}

IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 above 9."""
    of_digit = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(number), ""), of_digit), F.lit(0), lambda a, x: a + x) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(f"^{IP_PART}(?:\\.{IP_PART}){{3}}$"),
    "card": lambda value: F.when(F.length(digits(value)).between(13, 19), passes_luhn(digits(value))).otherwise(False),
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Start, end and value of each ``wanted`` match of a pattern, as an array."""
    # The text between matches gives their places.
    between = F.transform(F.split(text, pattern), F.length)
    found = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        spans = F.when(wanted(x["value"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(between) == 1, none).otherwise(
        F.aggregate(F.filter(found, lambda x: x["value"].isNotNull()), begin, place, lambda done: done["spans"])
    )


def with_findings(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each kind that holds its valid matches."""
    text = F.coalesce("text", F.lit(""))
    of_kind = lambda kind: F.filter(matches(text, PATTERNS[kind]), lambda x: CHECKS[kind](x["value"]))
    return docs.withColumns({kind: F.when(text.rlike(HINTS[kind]), of_kind(kind)) for kind in PATTERNS})


def contexts(value: Column) -> Column:
    """A value with the text on both sides of it and where this begins."""
    begin = F.greatest(value["start"] - CONTEXT_CHARS, F.lit(0))
    return F.struct(
        value["value"].alias("value"),
        begin.alias("begin"),
        F.substring("text", begin + 1, value["start"] - begin).alias("before"),
        F.substring("text", value["end"] + 1, F.lit(CONTEXT_CHARS)).alias("after"),
    )


def terms_around(found: DataFrame) -> DataFrame:
    """Each term within reach of a value: ``value``, ``context`` (a hash) and ``term``."""
    sides = found.select(F.explode("contexts").alias("c")).select("c.*")
    # A word cut off at the outer end of a context is no term.
    before = F.filter(matches(F.col("before"), TERM), lambda x: (x["start"] > 0) | (F.col("begin") == 0))
    after = F.filter(matches(F.col("after"), TERM), lambda x: x["end"] < CONTEXT_CHARS)
    terms = F.transform(F.concat(before, after), lambda x: F.lower(x["value"]))
    return sides.select("value", F.xxhash64("before", "after").alias("context"), F.explode(terms).alias("term"))


def revealing_terms(docs: DataFrame, around: DataFrame, chars: int, least_share: float, least_contexts: int) -> DataFrame:
    """Pairs (``value``, ``term``) where the term carries at least this share of the value's information.

    ``chars`` is the length of all texts.
    """
    once = around.groupBy("value", "term", "context").agg(F.count("*").alias("n"))
    pairs = once.groupBy("value", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    counts = docs.select(words.alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    # How likely any place of the corpus is next to the value, and how likely this term is.
    near = F.sum(F.length("term")) / F.lit(max(chars, 1))
    of_value = around.groupBy("value").agg(near.alias("anywhere"))
    beside = F.least(F.col("together") / F.col("n"), F.lit(1.0))
    share = 1 - F.log(beside) / F.log(F.least("anywhere", F.lit(0.5)))
    return (
        pairs.filter(F.col("contexts") >= least_contexts)
        .join(counts, "term")
        .join(of_value, "value")
        .filter(share >= least_share)
        .select("value", "term")
    )


def findings(docs: DataFrame, least_share: float = LEAST_SHARE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """Per row: ``key``, ``doc_id``, the matches of each kind and the revealing ``term`` spans."""
    found = with_findings(docs.select(row_key().alias("key"), "doc_id", "text"))
    values = F.concat(*(F.coalesce(kind, F.array()) for kind in PATTERNS))
    found = found.withColumn("contexts", F.transform(values, contexts)).withColumn("chars", F.length("text"))
    # Only texts that hold a value are searched for terms.
    found = settled(found.withColumn("text", F.when(F.size("contexts") > 0, F.col("text"))))
    chars = found.agg(F.sum("chars")).first()[0] or 0
    pairs = settled(revealing_terms(docs, settled(terms_around(found)), chars, least_share, least_contexts))
    held = found.select("key", F.explode(F.array_distinct("contexts.value")).alias("value"))
    terms = held.join(pairs, "value").groupBy("key").agg(F.collect_set("term").alias("terms"))
    places = matches(F.col("text"), TERM, lambda value: F.array_contains("terms", F.lower(value)))
    return (
        found.drop("contexts", "chars")
        .join(terms, "key", "left")
        .withColumn("term", F.when(F.col("terms").isNotNull(), places))
        .drop("text", "terms")
    )


def without_spans(text: Column, spans: Column) -> Column:
    """A text with the ``label`` of each span in its place; spans that overlap count as one, with the first label."""

    def replace(done: Column, x: Column) -> Column:
        between = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        label = F.when(x["start"] >= done["at"], x["label"]).otherwise("")
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], between, label).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(F.array_sort(spans), begin, replace, rest)


def protected_documents(docs: DataFrame, labels: dict[str, str] = LABELS) -> DataFrame:
    """The documents, with all their columns, without personal data and the terms that reveal it.

    A label stands in the place of each finding; kinds without a label are removed.
    """
    labelled = lambda kind: F.transform(
        F.coalesce(kind, F.array()),
        lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(labels.get(kind, "")).alias("label")),
    )
    spans = F.concat(*map(labelled, [*PATTERNS, "term"]))
    found = findings(docs).select("key", "doc_id", spans.alias("spans")).filter(F.size("spans") > 0).dropDuplicates(["key", "doc_id"])
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"), "text")
    marked = rows.join(found, F.expr("row_key = key and row.doc_id <=> doc_id"), "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans")))
    return marked.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def span_list(kind: str) -> Column:
    return F.transform(F.coalesce(kind, F.array()), lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def disclosure_report(docs: DataFrame) -> DataFrame:
    """Counts of each kind, a digest of the pattern matches and all spans of every document."""
    count = lambda kind: F.coalesce(F.size(kind), F.lit(0)).cast("long").alias(f"n_{kind}")
    return findings(docs).select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(F.array_join(F.concat(*map(span_list, PATTERNS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*map(span_list, [*PATTERNS, "term"])), ",").alias("spans"),
        count("term"),
    )
