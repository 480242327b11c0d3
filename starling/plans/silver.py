"""Silver layer: typed, deduplicated, fingerprinted tables built from the raw feeds.

Each model takes a raw feed and returns the rows to merge into its table. Times are read with the eight accepted
layouts, money with either decimal mark, and each key keeps its latest row. Orders
and lines only look at a recent window (60 days before ``as_of``), customers at 90
days; ``days=None`` loads the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import hashing as H
from starling.functions.parsing import parse_money, parse_time, upper_trim
from starling.operators.cleanse import lookback, require_keys
from starling.operators.dedupe import latest_per_key
from starling.operators.scd import backfill_hash, scd2_changes

AS_OF = dt.datetime(2026, 1, 1)
ORDERS_LOOKBACK_DAYS = 60
CUSTOMERS_LOOKBACK_DAYS = 90

ORDERS_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "total_amount", "row_hash"]
ITEMS_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                 "discount_amount", "updated_at", "row_hash"]
PRODUCTS_COLUMNS = ["product_id", "product_name", "category", "subcategory", "brand", "cost_price",
                    "list_price", "is_active", "last_update", "row_hash"]
CUSTOMER_HISTORY_COLUMNS = ["customer_sk", "customer_id", "customer_name", "email", "city", "state",
                            "effective_start", "effective_end", "is_current", "row_hash"]


def _latest_in_window(typed: DataFrame, ts: str, days: int | None, as_of, keys: list[str],
                      order_by: list[str]) -> DataFrame:
    """Latest row per key among rows whose time lies in the lookback window.

    With a window, rows are filtered first so old history never reaches the shuffle.
    Without one only NULL times are dropped; since a NULL time always ranks last,
    dropping it after picking the latest row gives the same result and lets the time
    be parsed once instead of again inside a pushed-down filter."""
    if days is not None:
        return latest_per_key(lookback(typed, ts, days, as_of), keys, order_by)
    return latest_per_key(typed, keys, order_by).where(F.col(ts).isNotNull())


# -- orders ------------------------------------------------------------------
def orders_hash():
    return H.row_hash(H.text_part("customer_id"), H.date_part("order_date"),
                      H.text_part("order_status"), H.decimal_part("total_amount"))


def stage_orders(raw: DataFrame, as_of=AS_OF, days: int | None = ORDERS_LOOKBACK_DAYS) -> DataFrame:
    """Typed, recent, latest row per order with its fingerprint."""
    typed = require_keys(raw, ["order_id"]).select(
        "order_id", "customer_id",
        parse_time("order_date").alias("_t"),
        upper_trim("order_status").alias("order_status"),
        parse_money("total_amount").alias("total_amount"))
    latest = _latest_in_window(typed, "_t", days, as_of, ["order_id"],
                               ["_t", "customer_id", "order_status", "total_amount"])
    return (latest.withColumn("order_date", F.to_date("_t"))
                  .withColumn("row_hash", orders_hash())
                  .select(*ORDERS_COLUMNS))


# -- order lines ---------------------------------------------------------------
def items_hash():
    return H.row_hash(H.decimal_part("quantity"), H.decimal_part("unit_price"),
                      H.decimal_part("discount_amount"), H.timestamp_part("updated_at"))


ITEMS_ORDER = ["updated_at", "order_item_id", "quantity", "unit_price", "discount_amount"]


def typed_order_items(raw: DataFrame) -> DataFrame:
    """Every raw line with its numbers and time read; what can't be read is NULL."""
    return raw.select(
        "order_item_id", "order_id", "product_id",
        parse_money("quantity").alias("quantity"),
        parse_money("unit_price").alias("unit_price"),
        parse_money(F.coalesce(F.col("discount_amount"), F.lit("0"))).alias("discount_amount"),
        parse_time("updated_at").alias("updated_at"))


def stage_order_items(raw: DataFrame, as_of=AS_OF, days: int | None = ORDERS_LOOKBACK_DAYS) -> DataFrame:
    """Typed, recent, latest line per (order, product). Distinct line ids of one order
    and product collapse to one row; ``promotion_id`` is not kept."""
    typed = typed_order_items(require_keys(raw, ["order_id", "product_id"]))
    latest = _latest_in_window(typed, "updated_at", days, as_of, ["order_id", "product_id"], ITEMS_ORDER)
    return latest.withColumn("row_hash", items_hash()).select(*ITEMS_COLUMNS)


# -- products ----------------------------------------------------------------
def products_hash():
    return H.row_hash(H.text_part("product_name"), H.text_part("category"),
                      H.text_part("subcategory"), H.text_part("brand"),
                      H.decimal_part("cost_price"), H.decimal_part("list_price"),
                      H.text_part("is_active"), H.timestamp_part("last_update"))


def stage_products(raw: DataFrame) -> DataFrame:
    """Typed latest row per product (no lookback); ``is_active`` is upper-cased text."""
    typed = require_keys(raw, ["product_id"]).select(
        "product_id", "product_name", "category", "subcategory", "brand",
        parse_money("cost_price").alias("cost_price"),
        parse_money("list_price").alias("list_price"),
        F.upper("is_active").alias("is_active"),
        parse_time("last_update").alias("last_update"))
    latest = latest_per_key(typed, ["product_id"],
                            ["last_update", "product_name", "category", "subcategory", "brand",
                             "cost_price", "list_price", "is_active"])
    return latest.withColumn("row_hash", products_hash()).select(*PRODUCTS_COLUMNS)


# -- customers (Type 2) ------------------------------------------------------
def customer_hash():
    """Fingerprint of the tracked customer attributes, normalised as stored."""
    return H.row_hash(H.text_part("customer_name"), H.text_part(F.lower("email")),
                      H.text_part("city"), H.text_part(upper_trim("state")))


def stage_customers(raw: DataFrame, as_of=AS_OF, days: int | None = CUSTOMERS_LOOKBACK_DAYS,
                    keep_null_time: bool = True) -> DataFrame:
    """Normalised latest row per customer, with ``_t`` its parsed time (NULL when it
    did not parse). A NULL time counts as ``as_of`` for the window."""
    typed = require_keys(raw, ["customer_id"]).select(
        "customer_id", "customer_name",
        F.lower("email").alias("email"), "city",
        upper_trim("state").alias("state"),
        parse_time("last_update_date").alias("_t"))
    if not keep_null_time:
        typed = typed.where(F.col("_t").isNotNull())
    recent = lookback(typed, "_t", days, as_of, keep_null=True)
    latest = latest_per_key(recent, ["customer_id"],
                            ["_t", "customer_name", "email", "city", "state"])
    return latest.withColumn("row_hash", customer_hash())


def dim_customer_scd(raw: DataFrame, history: DataFrame | None = None, as_of=AS_OF,
                     days: int | None = CUSTOMERS_LOOKBACK_DAYS) -> DataFrame:
    """The versions that one load closes and opens in the Type 2 customer history."""
    incoming = stage_customers(raw, as_of, days)
    return scd2_changes(history, incoming, "customer_id", "_t", as_of).select(*CUSTOMER_HISTORY_COLUMNS)


def backfill_customer_hashes(history: DataFrame) -> DataFrame:
    """Fill missing fingerprints of a stored customer history from each row's own
    normalised attributes; existing fingerprints stay as they are."""
    return backfill_hash(history, customer_hash()).select(*CUSTOMER_HISTORY_COLUMNS)
