"""What the text operators share: reading, cut lineage and word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.session import shared_root

# Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"
ROWS_PER_BATCH = 5_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder.

    Later steps read the written rows, so that a lost executor does not make
    them compute a long chain of steps again.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def words_of(text: Column) -> Column:
    """The blank-separated words of a text; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_PATTERN))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A key of a row's id and text; rows equal in both are one document."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}


def map_rows(df: DataFrame, columns: dict[str, str], start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Turn each row into any number of rows, in Arrow batches.

    ``start`` runs once per task and returns the function that takes a row's
    values and gives output rows, one value for each of ``columns`` (names
    with their types). Rows are handed over one by one and written in small
    batches, so memory holds one long text at a time.
    """
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        rows: list[tuple] = []
        for batch in batches:
            for values in zip(*batch.columns):
                rows.extend(each(*(v.as_py() for v in values)))
                if len(rows) >= ROWS_PER_BATCH:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def bytes_of(text_column: str = "text") -> Column:
    """The UTF-8 bytes of a text, empty for null."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def words_in_parts(data: bytes, word_bytes: bytes, part: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded length, however long the text is.

    ``word_bytes`` maps each byte to itself, to another letter, or to a blank
    where it separates words.
    """
    data = data.translate(word_bytes)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + part)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end
