"""Plan shape of the main jobs: what must hold for them to scale.

No nested-loop or cartesian joins, no row-at-a-time Python, no window without a
partition key over table-sized input, key filters pushed into the Parquet scans and
only the needed columns read."""

from __future__ import annotations

import json

import pytest

from starling.plans import analytics, gold, jobs, quality, reports, silver
from starling.sources.raw import read_feeds, read_raw

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(df) -> list[dict]:
    """The physical plan (before adaptive re-planning) as a flat list of nodes."""
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


# The running offset over per-partition row counts in surrogate-key assignment is the
# one unpartitioned window allowed: its input has one row per partition.
BOUNDED_WINDOW_ORDER = {"_part"}


def _order_names(node: dict) -> set[str]:
    return {e["name"] for spec in node.get("orderSpec", []) for e in spec if "name" in e}


def _windows_without_partition(df) -> list[str]:
    return [n["class"] for n in _nodes(df)
            if n["class"].endswith(".WindowExec") and not n.get("partitionSpec")
            and _order_names(n) != BOUNDED_WINDOW_ORDER]


@pytest.fixture(scope="module")
def feeds(spark, small_dir):
    return read_feeds(spark, small_dir)


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs.star_schema(spark, small_dir, "plan_checks")


def _check(df):
    plan = _plan(df)
    for word in FORBIDDEN:
        assert word not in plan, word
    assert not _windows_without_partition(df)
    return plan


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("rn", F.row_number().over(Window.partitionBy(F.col("id") % 3).orderBy("id")))
    assert _windows_without_partition(bad) and not _windows_without_partition(good)


def test_silver_and_flagship_plans(feeds):
    for df in (silver.stage_orders(feeds["raw_orders"]), silver.stage_order_items(feeds["raw_order_items"]),
               silver.dim_customer_scd(feeds["raw_customers"]),
               reports.daily_revenue_from_raw(feeds["raw_orders"], feeds["raw_order_items"])):
        _check(df)


def test_fact_and_report_plans(star):
    fact = gold.fact_stage(star.table("order_items_clean"), star.table("orders_clean"), star.table("dim_tempo"),
                           star.table("dim_produto"), star.table("dim_cliente_scd"))
    plan = _check(fact)
    scan = next(line for line in plan.splitlines() if "PartitionFilters" in line and "order_date" in line)
    assert ">= 2025-11-02" in scan.split("PartitionFilters")[1]      # older days are not read
    _check(reports.daily_sales(fact, star.table("dim_tempo")))
    _check(reports.revenue_by_state(fact, star.table("dim_tempo"), star.table("dim_cliente")))


def test_quality_plans(feeds):
    for df in (quality.raw_quarantine(feeds), quality.duplicate_keys_report(feeds),
               quality.referential_orphans(feeds), quality.timestamp_parse_audit(feeds)):
        _check(df)


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = analytics.order_status_mix_by_month(silver.stage_orders(read_raw(spark, small_dir, "raw_orders"), days=None))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("total_amount" in line or "order_status" in line for line in scans)
    counts = reports.daily_revenue_from_raw(read_raw(spark, small_dir, "raw_orders"),
                                            read_raw(spark, small_dir, "raw_order_items"))
    item_scans = [line for line in _plan(counts).splitlines() if "raw_order_items" in line and "FileScan" in line]
    assert item_scans and all("promotion_id" not in line for line in item_scans)
