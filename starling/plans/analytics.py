"""Analytical reports over clean orders and the customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.lookup import lookup_as_of
from starling.operators.scd import current_rows
from starling.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def order_status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Share of each order status per order month; a month's shares sum to 1. The
    per-month totals come from a window over the already aggregated rows (months x
    statuses), not over the orders."""
    counts = (orders.groupBy(F.trunc("order_date", "month").alias("month"), "order_status")
                    .agg(F.count(F.lit(1)).alias("orders")))
    total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("orders") / total)


def state_migrations(history: DataFrame) -> DataFrame:
    """Moves between states along each customer's consecutive versions (ordered by
    start, then key). NULL differs from any state."""
    w = Window.partitionBy("customer_id").orderBy("effective_start", "customer_sk")
    moves = (history.withColumn("from_state", F.lag("state").over(w))
                    .withColumn("_has_prev", F.lag("customer_sk").over(w).isNotNull())
                    .where(F.col("_has_prev") & ~F.col("from_state").eqNullSafe(F.col("state")))
                    .withColumnRenamed("state", "to_state"))
    return (moves.groupBy("from_state", "to_state")
                 .agg(F.countDistinct("customer_id").alias("customers"),
                      F.count(F.lit(1)).alias("transitions")))


def customer_version_counts(history: DataFrame) -> DataFrame:
    per = history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    return per.groupBy("versions").agg(F.count(F.lit(1)).alias("customers"))


def approx_distinct_customers_by_month(orders: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++, 1% rsd)."""
    return approx_distinct(orders.withColumn("month", F.trunc("order_date", "month")),
                           ["month"], "customer_id", 0.01, "approx_customers")


def approx_order_value_quantiles_by_state(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order value per state of the
    customer's current version."""
    cur = current_rows(history).select(F.col("customer_id").alias("_cid"), "state")
    rows = (orders.where(F.col("total_amount").isNotNull())
                  .join(cur, F.col("customer_id") == F.col("_cid")))
    q = approx_quantiles(rows, ["state"], "total_amount", [0.5, 0.9], ["p50", "p90"], 1000)
    return q.select("state", F.col("_n").alias("orders"),
                    F.col("p50").cast("decimal(18,2)").alias("p50"),
                    F.col("p90").cast("decimal(18,2)").alias("p90"))


def approx_top_products(raw_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all raw lines (repeats counted)."""
    return heavy_hitters(raw_items.where(F.col("product_id").isNotNull()), "product_id", min_share)


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
                  .select("order_id", "order_date", "order_status", "total_amount"))


def customer_point_in_time(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """For each order, the customer version valid on the order date (0 when none)."""
    base = orders.select("order_id", "customer_id", "order_date")
    return lookup_as_of(base, versions, "customer_id", "customer_id", "order_date", "customer_sk",
                        "customer_sk", default=0, matched_col="matched")
