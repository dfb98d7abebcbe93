"""The text operators as jobs over a folder of tables, with their usual settings.

Each job takes the session and the folder and reads ``documents`` whole, and
``benchmark`` or ``labels`` where it needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm import (
    disclosure,
    line_runs,
    overlap,
    packing,
    quality,
    ranked_search,
    sentence_spans,
    sharding,
    simhash,
    source_audit,
    token_counts,
    toxicity,
    url_filters,
)
from snapmart.llm.common import read_table
from snapmart.llm.url_filters import ALLOW, BLOCK, Rule

# Sites and language sections that the page filter keeps or leaves out.
URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs out of every document."""
    return line_runs.line_report(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data and the terms that reveal it in every document."""
    return disclosure.disclosure_report(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from confirmed examples and score every document."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def remove_repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut later copies of repeated sentence runs out of every document."""
    return sentence_spans.sentence_report(read_table(spark, tables_dir, "documents"))


def find_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return overlap.overlap_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document its fingerprint and its group of near copies."""
    return simhash.copies_report(read_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise every document and pack the pieces into sequences."""
    return packing.packed(read_table(spark, tables_dir, "documents"))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document a shard of bounded size."""
    return sharding.shard_report(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the unigram tokens of every document."""
    return token_counts.token_report(read_table(spark, tables_dir, "documents"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the documents that match each benchmark item best."""
    return ranked_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the words of every source with those of other sources and of its language."""
    return source_audit.source_report(read_table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the allow and block rules."""
    return url_filters.url_report(read_table(spark, tables_dir, "pages"), URL_RULES)
