"""DataFrame operators: deduplication, upsert and fold, guards, histories."""

from snapmart.operators.checks import MisdatedRowsError, MissingDatesError, validate_days, validate_tables
from snapmart.operators.dedup import distinct_rows, keep_first, latest_per_key, sort_newest_first
from snapmart.operators.history import change_report, value_changes, versions, with_version_then
from snapmart.operators.merge import (
    DuplicateKeyError,
    SchemaMismatchError,
    duplicate_keys,
    fold_updates,
    merge_coalesce,
    upsert,
)
from snapmart.operators.reconcile import compare_keys, difference_report

__all__ = [
    "DuplicateKeyError",
    "MisdatedRowsError",
    "MissingDatesError",
    "SchemaMismatchError",
    "change_report",
    "compare_keys",
    "difference_report",
    "distinct_rows",
    "duplicate_keys",
    "fold_updates",
    "keep_first",
    "latest_per_key",
    "merge_coalesce",
    "sort_newest_first",
    "upsert",
    "validate_days",
    "validate_tables",
    "value_changes",
    "versions",
    "with_version_then",
]
