"""Guards that run before anything is written.

Guards are explicit actions on small aggregates. A check folded into an
unused column can be optimised away, so each guard aggregates its input down
to at most one row per day (a bounded result), collects that, and raises a
named error. Nothing is written when a guard fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.dates import day_ranges
from snapmart.functions.stamps import file_date_of, snapshot_date_of


class MissingDatesError(RuntimeError):
    """Requested days for which no raw data has landed."""


class MisdatedRowsError(RuntimeError):
    """Rows whose stamp date differs from the day of the file they landed in."""


def snapshot_dates_summary(df: DataFrame, stamp: str = "snapshot_datetime") -> DataFrame:
    """Per day present: number of polls (distinct stamps) and of rows.

    The day is the stamp text before its first underscore; a null stamp forms
    its own group.
    """
    return (
        df.select(snapshot_date_of(stamp).alias("snapshot_date"), F.col(stamp))
        .groupBy("snapshot_date")
        .agg(
            F.count_distinct(F.col(stamp)).alias("snapshots"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def file_date_validation(df: DataFrame, stamp: str = "snapshot_datetime", source_file: str = "source_file") -> DataFrame:
    """Per file day: rows, rows whose stamp date is null or differs, and ok.

    The file day is read from the raw file name; the stamp date is the stamp
    text before its first underscore, compared exactly.
    """
    stamp_day = snapshot_date_of(stamp)
    file_day = file_date_of(source_file)
    bad = ~stamp_day.eqNullSafe(file_day) | stamp_day.isNull()
    return (
        df.select(file_day.alias("file_date"), bad.alias("bad"))
        .groupBy("file_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("bad"), F.lit(1))).alias("bad_rows"),
        )
        .withColumn("ok", F.col("bad_rows") == 0)
    )


def missing_days(requested: Iterable[str], present: Iterable[str | None]) -> list[str]:
    """Requested days absent from the present ones, in ascending order."""
    have = {d for d in present if d is not None}
    return sorted({d for d in requested if d not in have})


def _per_day_counts(raw: DataFrame, stamp: str, source_file: str | None) -> DataFrame:
    day_col = snapshot_date_of(stamp)
    candidates = []
    if source_file is not None and source_file in raw.columns:
        candidates.append(file_date_of(source_file))
    if "file_day" in raw.columns:
        candidates.append(F.col("file_day"))
    candidates.append(day_col)
    expected = F.coalesce(*candidates)
    return (
        raw.select(expected.alias("day"), day_col.alias("stamp_day"))
        .groupBy("day")
        .agg(F.count(F.when(~F.col("stamp_day").eqNullSafe(F.col("day")), F.lit(1))).alias("bad"))
    )


def validate_tables(
    tables: dict[str, DataFrame],
    days: Sequence[str],
    stamp: str = "snapshot_datetime",
    source_file: str | None = "source_file",
) -> None:
    """Fail unless, in every table, each requested day has rows and every row is correctly dated.

    A row's expected day is the date in its file name, else the day folder it
    was read from (``file_day``), else its own stamp day. The tables are
    checked together by one aggregate with at most one row per table and day.
    """
    status = day_status(tables, stamp, source_file)
    for label in tables:
        per_day = status[label]
        bad = sorted((d or "<null>", n) for d, n in per_day.items() if n)
        if bad:
            shown = ", ".join(f"{d} ({n} rows)" for d, n in bad)
            raise MisdatedRowsError(f"{label}: rows stamped with another date in {shown}")
        absent = missing_days(days, per_day)
        if absent:
            raise MissingDatesError(f"{label}: no raw data for day(s) {', '.join(absent)}")


def day_status(
    tables: dict[str, DataFrame],
    stamp: str = "snapshot_datetime",
    source_file: str | None = "source_file",
) -> dict[str, dict[str | None, int]]:
    """Per table, the days present and their number of misdated rows (one aggregate for all tables)."""
    parts = [_per_day_counts(df, stamp, source_file).select(F.lit(label).alias("label"), "*") for label, df in tables.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    out: dict[str, dict[str | None, int]] = {label: {} for label in tables}
    for r in combined.collect():
        out[r["label"]][r["day"]] = r["bad"]
    return out


def validate_days(
    raw: DataFrame,
    days: Sequence[str],
    label: str,
    stamp: str = "snapshot_datetime",
    source_file: str | None = "source_file",
) -> None:
    """Fail unless every requested day has rows and every row is correctly dated."""
    validate_tables({label: raw}, days, stamp, source_file)


def validation_rows(
    raw: DataFrame,
    days: Sequence[str],
    stamp: str = "snapshot_datetime",
    file_prefix: str | None = None,
) -> DataFrame:
    """The rows to validate for ``days``: stamped on one of them or landed in one of their files.

    Only the stamp, the file name and the day folder are read. In a raw zone
    laid out by day the day folder prunes the scan. Otherwise, with the raw
    file names' ``file_prefix`` (file names are the prefix, then the stamp),
    text ranges on both the stamp and the file name are pushed into the scan;
    without it the two columns of every row are read.
    """
    wanted = sorted(set(days))
    if "snapshot_date" in raw.columns:
        return raw.where(F.col("snapshot_date").isin(wanted)).select(
            stamp, *(["source_file"] if "source_file" in raw.columns else []), F.col("snapshot_date").alias("file_day")
        )
    exact = snapshot_date_of(stamp).isin(wanted)
    if "source_file" not in raw.columns:
        return raw.select(stamp).where(day_ranges(F.col(stamp), wanted) & exact)
    exact = exact | file_date_of("source_file").isin(wanted)
    if file_prefix is not None:
        prunable = day_ranges(F.col(stamp), wanted) | day_ranges(F.col("source_file"), wanted, file_prefix)
        return raw.select(stamp, "source_file").where(prunable & exact)
    return raw.select(stamp, "source_file").where(exact)