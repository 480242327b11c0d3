"""What becomes of order lines, which products sell together, and which customers come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.cleanse import cutoff, ts_lit
from starling.plans import silver
from starling.plans.gold import with_revenue

FEWEST_ORDERS = 5


def line_outcomes(raw_items: DataFrame, raw_orders: DataFrame, as_of: dt.datetime = silver.AS_OF,
                  days: int = silver.ORDERS_LOOKBACK_DAYS) -> DataFrame:
    """Lines and net revenue by what becomes of each raw order line on its way to the sales fact.

    Every raw row counts once, under the first reason that keeps it out: no key, no readable
    time, too old, superseded by another row of its order and product, order not in the feed,
    order left out by cleaning. The rest is in the fact. Revenue is NULL where no row has any."""
    time = F.col("updated_at")
    lines = with_revenue(silver.typed_order_items(raw_items)).withColumn(
        "outcome", F.when(F.col("order_id").isNull() | F.col("product_id").isNull(), "no_key")
        .when(time.isNull(), "no_time").when(time < ts_lit(cutoff(as_of, days)), "too_old"))
    latest_first = Window.partitionBy("order_id", "product_id").orderBy(*[F.desc_nulls_last(c) for c in silver.ITEMS_ORDER])
    recent = (lines.where("outcome IS NULL").withColumn("place", F.row_number().over(latest_first))
              .select("order_id", "revenue_net", F.when(F.col("place") > 1, "superseded").alias("outcome")))
    known = raw_orders.where("order_id IS NOT NULL").select("order_id").distinct()
    clean = silver.stage_orders(raw_orders, as_of, days).select("order_id", F.lit("in_fact").alias("found"))
    orders = known.join(clean, "order_id", "left").select("order_id", F.coalesce("found", F.lit("order_left_out")).alias("found"))
    recent = recent.join(orders, "order_id", "left").withColumn("outcome", F.coalesce("outcome", "found", F.lit("order_missing")))
    decided = lines.where("outcome IS NOT NULL").select("outcome", "revenue_net")
    return (decided.union(recent.select("outcome", "revenue_net")).groupBy("outcome")
            .agg(F.count("*").alias("lines"), F.sum("revenue_net").alias("revenue_net")))


def bought_together(items: DataFrame, fewest: int = FEWEST_ORDERS) -> DataFrame:
    """Pairs of products that at least ``fewest`` orders hold, and how much more often than chance.

    ``items`` has one row per order and product. Products in fewer orders can't be in such a
    pair and are dropped before pairs are made; pairs are counted in each task before they are
    shuffled, and the join splits orders that are much larger than others."""
    items = items.select("order_id", "product_id").checkpoint()  # read three times
    holding = items.groupBy("product_id").agg(F.count("*").alias("holding")).where(F.col("holding") >= fewest)
    common = items.join(holding.select("product_id"), "product_id", "left_semi")
    pairs = (common.withColumnRenamed("product_id", "product_a").join(common.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= fewest))
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("product_id").alias(f"product_{side}"), F.col("holding").alias(f"holding_{side}")), f"product_{side}")
    everything = items.agg(F.count_distinct("order_id")).first()[0]
    lift = F.col("orders").cast("double") * everything / (F.col("holding_a").cast("double") * F.col("holding_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in one month ordered again in each later one.

    One shuffle gathers the distinct months of each customer; the rest works on their counts."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    months = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                         "months_since", "customers", (F.col("customers") / everyone).alias("retention"))
