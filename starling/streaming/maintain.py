"""Streaming maintenance of warehouse tables.

Latest-version rules are kept by Structured Streaming state: a streaming aggregation
``max(struct(time, tie-breakers...))`` per key holds the winning row of every key,
so a row that arrives late and is older than the stored winner never replaces it.
Each micro-batch's changed winners are upserted into the stored table by hash
inside ``foreachBatch``; re-running a batch after a failure writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.parsing import parse_money, parse_time, upper_trim
from starling.operators.cleanse import ts_lit
from starling.operators.scd import OPEN_END
from starling.plans import silver
from starling.plans.reports import daily_sales_from_clean
from starling.plans.warehouse import Warehouse

UNDATED = "1900-01-01 00:00:00"


def latest_orders(stream: DataFrame) -> DataFrame:
    """Streaming winner per order: latest time, then greatest customer, status and
    amount (NULLs lose)."""
    typed = (stream.where(F.col("order_id").isNotNull())
             .select("order_id", parse_time("order_date").alias("_t"), "customer_id",
                     upper_trim("order_status").alias("order_status"),
                     parse_money("total_amount").alias("total_amount"))
             .where(F.col("_t").isNotNull()))
    return typed.groupBy("order_id").agg(
        F.max(F.struct("_t", "customer_id", "order_status", "total_amount")).alias("w"))


def clean_orders_from_winners(winners: DataFrame) -> DataFrame:
    return (winners.select("order_id", "w.*")
                   .withColumn("order_date", F.to_date("_t"))
                   .withColumn("row_hash", silver.orders_hash())
                   .select(*silver.ORDERS_COLUMNS))


def latest_items(stream: DataFrame) -> DataFrame:
    """Streaming winner per (order, product): latest time, then greatest line id,
    quantity, unit price and discount."""
    typed = (stream.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("order_id", "product_id", parse_time("updated_at").alias("updated_at"),
                     "order_item_id", parse_money("quantity").alias("quantity"),
                     parse_money("unit_price").alias("unit_price"),
                     parse_money(F.coalesce(F.col("discount_amount"), F.lit("0"))).alias("discount_amount"))
             .where(F.col("updated_at").isNotNull()))
    return typed.groupBy("order_id", "product_id").agg(
        F.max(F.struct("updated_at", "order_item_id", "quantity", "unit_price", "discount_amount")).alias("w"))


def clean_items_from_winners(winners: DataFrame) -> DataFrame:
    return (winners.select("order_id", "product_id", "w.*")
                   .withColumn("row_hash", silver.items_hash())
                   .select(*silver.ITEMS_COLUMNS))


def customer_states(raw: DataFrame) -> DataFrame:
    """The normalised attributes of each customer at each time. A state whose time can't be read
    counts as the oldest, so any dated one replaces it; rows without a customer are left out."""
    typed = raw.select("customer_id", "customer_name", F.lower("email").alias("email"), "city",
                       upper_trim("state").alias("state"), F.coalesce(parse_time("last_update_date"), ts_lit(UNDATED)).alias("effective_start"))
    return (typed.where(F.col("customer_id").isNotNull())
                 .withColumn("row_hash", silver.customer_hash()))


def customer_versions(states: DataFrame) -> DataFrame:
    """Type 2 history of customers from all their states, in any order and with repeats.

    A version opens where the attributes change and lasts until the next one; of several
    states at one time the greatest counts. Keys are fingerprints of customer and start, so
    they don't depend on the order of arrival."""
    attributes = F.struct("customer_name", "email", "city", "state", "row_hash")
    by_time = Window.partitionBy("customer_id").orderBy("effective_start")
    changes = (states.groupBy("customer_id", "effective_start").agg(F.max(attributes).alias("a"))
               .select("customer_id", "effective_start", "a.*")
               .withColumn("before", F.lag("row_hash").over(by_time))
               .where("before is null or before != row_hash"))
    following = F.lead("effective_start").over(by_time)
    return (changes.withColumns({"effective_end": F.coalesce(following, ts_lit(OPEN_END)), "is_current": following.isNull(),
                                 "customer_sk": F.xxhash64("customer_id", "effective_start")})
                   .select(*silver.CUSTOMER_HISTORY_COLUMNS))


def refresh_daily_sales(wh: Warehouse, table: str = "daily_revenue") -> None:
    """Recompute daily revenue from the stored clean orders and lines."""
    orders, items = wh.table("orders_clean"), wh.table("order_items_clean")
    if orders is None or items is None:
        return
    wh.stored.replace(table, daily_sales_from_clean(orders, items))
