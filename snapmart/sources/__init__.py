"""Reading raw and stored tables, writing partitions, and the warehouse catalog."""

from snapmart.sources.raw import read_table, scan_by_date, select_days, union_snapshots
from snapmart.sources.sinks import land_snapshot, write_daily_partition, write_parquet, write_partitions
from snapmart.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "land_snapshot",
    "read_table",
    "scan_by_date",
    "select_days",
    "union_snapshots",
    "write_daily_partition",
    "write_parquet",
    "write_partitions",
]
