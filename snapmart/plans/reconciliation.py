"""Is the warehouse what the raw zone demands, and making it so.

Scheduled runs miss files that land late, and a day loaded twice is doubled.
``reconcile`` compares a warehouse with an expected one, row by row and
repeats included, and reports per table and day how many keys are missing or
changed. It then replaces the fact days that differ and the dimension rows
of the keys that differ, leaves everything else as it is, and compares once
more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.reconcile import compare_keys, difference_report
from snapmart.plans.dimensions import span_days
from snapmart.plans.loading import DIMENSION_SCHEMAS, DIMENSIONS, read_dimension, read_fact
from snapmart.plans.runs import replay_scheduled_runs
from snapmart.plans.transform import run_transform
from snapmart.plans.workspace import open_workspace
from snapmart.session import run_together, shared_root
from snapmart.sources.warehouse import Warehouse

FACT = "streams_fct"
FACT_KEY = ("stream_id", "snapshot_datetime")


class UnrepairedError(RuntimeError):
    """A warehouse still differs after its repair."""


def compare_warehouses(stored: Warehouse, expected: Warehouse) -> dict[str, DataFrame]:
    """Per table the comparison of every key, kept on shared storage, so that a repair doesn't change it."""
    shared_root(stored.spark)
    compared = {FACT: compare_keys(read_fact(stored), read_fact(expected), FACT_KEY, "snapshot_date")}
    for name in DIMENSION_SCHEMAS:
        rows = (read_dimension(warehouse, name) for warehouse in (stored, expected))
        compared[name] = compare_keys(*rows, [DIMENSIONS[name][1]], "last_updated_date")
    return {name: rows.checkpoint() for name, rows in compared.items()}


def repair_fact(stored: Warehouse, expected: Warehouse, compared: DataFrame) -> None:
    """Replace the days that hold a differing key."""
    days = [int(r[0]) for r in compared.where("differs").select("day").distinct().collect()]
    if days:
        stored.replace_days(FACT, days, read_fact(expected))


def repair_dimension(stored: Warehouse, expected: Warehouse, name: str, compared: DataFrame) -> None:
    """Replace the rows of differing keys."""
    key = DIMENSIONS[name][1]
    differing = compared.where("differs").select(F.col(key).alias("__key"))
    if differing.isEmpty():
        return
    same = lambda rows: rows[key].eqNullSafe(differing["__key"])
    old, new = read_dimension(stored, name), read_dimension(expected, name)
    stored.replace(name, old.join(differing, same(old), "left_anti").unionByName(new.join(differing, same(new), "left_semi")))


def reconcile(stored: Warehouse, expected: Warehouse) -> DataFrame:
    """Repair ``stored`` where it differs; returns the differences found before, per table and day."""
    before = compare_warehouses(stored, expected)
    run_together(
        lambda: repair_fact(stored, expected, before[FACT]),
        *(lambda name=name: repair_dimension(stored, expected, name, before[name]) for name in DIMENSION_SCHEMAS),
    )
    left = [name for name, rows in compare_warehouses(stored, expected).items() if not rows.where("differs").isEmpty()]
    if left:
        raise UnrepairedError(f"tables that still differ after their repair: {', '.join(left)}")
    reports = [difference_report(rows).select(F.lit(name).alias("table_name"), "*") for name, rows in before.items()]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# --- jobs over a folder of tables -----------------------------------------


def reconcile_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the scheduled runs left missing or wrong, per table and day; the warehouse is repaired."""
    production = open_workspace(spark, tables_dir, "reconcile")
    replay_scheduled_runs(spark, production.zones, production.warehouse, production.table("transform_runs"))
    complete = open_workspace(spark, tables_dir, "reconcile_expected")
    run_transform(spark, complete.zones, complete.warehouse, span_days())
    return reconcile(production.warehouse, complete.warehouse)
