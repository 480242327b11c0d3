"""Gold layer: the retail star schema.

* ``dim_tempo`` - calendar over the clean order dates; only ever grows.
* ``dim_produto`` - Type 1 products with stable surrogate keys.
* ``dim_cliente`` - current-customer snapshot plus an unknown member (key 0).
* ``dim_cliente_scd`` - the full customer history, rehashed so closures propagate.
* ``fact_vendas`` - one row per order line with the customer version valid on the
  order date; ``fact_vendas_current`` points each line at the current customer.

Each model takes its inputs and returns the rows to merge into its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import hashing as H
from starling.functions.parsing import upper_trim
from starling.operators.calendar import calendar_attributes, date_bounds, date_spine
from starling.operators.cleanse import cutoff, ts_lit
from starling.operators.lookup import lookup_as_of, lookup_key
from starling.operators.merge import upsert_dimension
from starling.operators.scd import OPEN_END, current_rows, ensure_unknown_member
from starling.plans.silver import AS_OF, ORDERS_LOOKBACK_DAYS, products_hash

TEMPO_COLUMNS = ["tempo_sk", "date_id", "data", "ano", "trimestre", "mes", "dia", "dia_semana",
                 "nome_mes", "nome_dia"]
PRODUTO_COLUMNS = ["product_sk", "nk_product_id", "product_name", "category", "subcategory", "brand",
                   "cost_price", "list_price", "is_active", "last_update", "row_hash"]
CLIENTE_COLUMNS = ["customer_sk", "nk_customer_id", "customer_name", "email", "city", "state",
                   "effective_start", "effective_end", "row_hash"]
CLIENTE_SCD_COLUMNS = ["customer_sk", "customer_id", "customer_name", "email", "city", "state",
                       "effective_start", "effective_end", "is_current", "row_hash"]
FACT_COLUMNS = ["order_id", "order_item_id", "fk_tempo_sk", "fk_customer_sk", "fk_product_sk",
                "quantity", "unit_price", "discount_amount", "revenue_gross", "revenue_net", "row_hash"]

UNKNOWN_CUSTOMER_ID = "_UNKNOWN_"
UNKNOWN_CUSTOMER_NAME = "Desconhecido"
UNKNOWN_START = "1900-01-01 00:00:00"


# -- calendar ----------------------------------------------------------------
def dim_tempo(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date (2019-01-01..2030-12-31 when
    there are no orders)."""
    return calendar_attributes(date_spine(date_bounds(orders, "order_date"))).select(*TEMPO_COLUMNS)


# -- products ----------------------------------------------------------------
def dim_produto(products: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Next contents of the product dimension."""
    return upsert_dimension(target, produto_rows(products), ["nk_product_id"], "product_sk").select(*PRODUTO_COLUMNS)


def produto_rows(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("nk_product_id"), "product_name", "category", "subcategory",
        "brand", "cost_price", "list_price", "is_active", "last_update",
        products_hash().alias("row_hash"))


# -- customers ---------------------------------------------------------------
def cliente_hash():
    return H.row_hash(H.text_part("customer_name"), H.text_part(F.lower("email")),
                      H.text_part(F.trim("city")), H.text_part(upper_trim("state")),
                      H.timestamp_part("effective_start"), H.timestamp_part("effective_end"))


def unknown_customer(spark) -> DataFrame:
    """The unknown-customer member: key 0, used for sales without a known customer."""
    return spark.range(1).select(
        F.lit(0).cast("long").alias("customer_sk"),
        F.lit(UNKNOWN_CUSTOMER_ID).alias("nk_customer_id"),
        F.lit(UNKNOWN_CUSTOMER_NAME).alias("customer_name"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"),
        ts_lit(UNKNOWN_START).alias("effective_start"), ts_lit(OPEN_END).alias("effective_end"),
        F.sha2(F.lit(UNKNOWN_CUSTOMER_ID), 256).alias("row_hash"))


def add_unknown_customer(dim: DataFrame) -> DataFrame:
    """Add the unknown member once, however often this runs."""
    return ensure_unknown_member(dim, unknown_customer(dim.sparkSession), "nk_customer_id")


def dim_cliente(history: DataFrame) -> DataFrame:
    """Current-customer snapshot: the open version's key and cleaned text, plus the unknown member."""
    source = current_rows(history).select(
        "customer_sk", F.col("customer_id").alias("nk_customer_id"), "customer_name",
        F.lower("email").alias("email"), F.trim("city").alias("city"),
        upper_trim("state").alias("state"), "effective_start", "effective_end")
    return add_unknown_customer(source.withColumn("row_hash", cliente_hash())).select(*CLIENTE_COLUMNS)


def dim_cliente_scd(history: DataFrame) -> DataFrame:
    """Copy of every customer version keyed by surrogate key; the hash includes the
    validity and the current flag, so closing a version updates the copy."""
    rows = history.select(*[c for c in CLIENTE_SCD_COLUMNS if c != "row_hash"]).withColumn(
        "row_hash", H.row_hash(H.text_part("customer_name"), H.text_part(F.lower("email")),
                               H.text_part(F.trim("city")), H.text_part(upper_trim("state")),
                               H.timestamp_part("effective_start"), H.timestamp_part("effective_end"),
                               H.bool_part("is_current")))
    return rows.select(*CLIENTE_SCD_COLUMNS)


# -- facts -------------------------------------------------------------------
def fact_hash():
    return H.row_hash(H.optional_part("order_id"), H.optional_part("order_item_id"),
                      H.key_part("fk_tempo_sk"), H.key_part("fk_customer_sk"),
                      H.key_part("fk_product_sk"), H.decimal_part("quantity"),
                      H.decimal_part("unit_price"), H.decimal_part("discount_amount"),
                      H.decimal_part(F.col("quantity") * F.col("unit_price"), 4))


def revenue() -> dict[str, Column]:
    """Gross is quantity x unit price; net is that less the line's discount (NULL as 0).
    Each is rounded half up to two places once."""
    gross = F.col("quantity") * F.col("unit_price")
    return {"revenue_gross": gross.cast("decimal(18,2)"),
            "revenue_net": (gross - F.coalesce(F.col("discount_amount"), F.lit(0))).cast("decimal(18,2)")}


def with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumns(revenue())


def fact_derived() -> dict[str, Column]:
    """The columns of a sales fact that follow from its others."""
    return revenue() | {"row_hash": fact_hash()}


def _fact_orders(orders: DataFrame, calendar: DataFrame, as_of, days: int | None) -> DataFrame:
    """Recent orders with their day key. Customers are looked up here, once for each order
    instead of once for each of its lines."""
    o = orders.select("order_id", "customer_id", "order_date")
    if days is not None:
        o = o.where(F.col("order_date") >= F.lit(cutoff(as_of, days).date()))
    cal = calendar.select(F.col("tempo_sk").alias("fk_tempo_sk"), F.col("data"))
    return o.join(cal, F.col("order_date") == F.col("data")).drop("data")


def _fact_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows for the lines of orders that have their day and customer key."""
    lines = (items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                          "discount_amount")
                  .join(orders.select("order_id", "fk_tempo_sk", "fk_customer_sk"), "order_id"))
    lines = lookup_key(lines, products, "product_id", "nk_product_id", "product_sk", "fk_product_sk")
    return lines.withColumns(fact_derived()).select(*FACT_COLUMNS)


def fact_stage(items: DataFrame, orders: DataFrame, calendar: DataFrame, products: DataFrame,
               history: DataFrame, as_of=AS_OF, days: int | None = ORDERS_LOOKBACK_DAYS,
               bounds: str = "half_open") -> DataFrame:
    """Fact rows for one load with the customer version valid on the order date (key 0
    when none matches or the order has no customer)."""
    placed = lookup_as_of(_fact_orders(orders, calendar, as_of, days), history, "customer_id", "customer_id",
                          "order_date", "customer_sk", "fk_customer_sk", bounds=bounds, default=0)
    return _fact_lines(items, placed, products)


def fact_current_stage(items: DataFrame, orders: DataFrame, calendar: DataFrame,
                       products: DataFrame, snapshot: DataFrame, as_of=AS_OF,
                       days: int | None = ORDERS_LOOKBACK_DAYS) -> DataFrame:
    """Fact rows pointing at the current customer snapshot (key 0 when missing)."""
    placed = lookup_key(_fact_orders(orders, calendar, as_of, days), snapshot, "customer_id", "nk_customer_id",
                        "customer_sk", "fk_customer_sk", default=0)
    return _fact_lines(items, placed, products)
