"""Declared schemas of the stored silver and gold tables, how each is split into partitions, and
what identifies its rows in a merge."""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "orders_clean": "order_id string, customer_id string, order_date date, order_status string, "
                    "total_amount decimal(18,2), row_hash string",
    "order_items_clean": "order_item_id string, order_id string, product_id string, "
                         "quantity decimal(18,2), unit_price decimal(18,2), "
                         "discount_amount decimal(18,2), updated_at timestamp, row_hash string",
    "products_clean": "product_id string, product_name string, category string, subcategory string, "
                      "brand string, cost_price decimal(18,2), list_price decimal(18,2), "
                      "is_active string, last_update timestamp, row_hash string",
    "dim_customer_scd": "customer_sk bigint, customer_id string, customer_name string, email string, "
                        "city string, state string, effective_start timestamp, "
                        "effective_end timestamp, is_current boolean, row_hash string",
    "dim_tempo": "tempo_sk int, date_id int, data date, ano int, trimestre int, mes int, dia int, "
                 "dia_semana int, nome_mes string, nome_dia string",
    "dim_produto": "product_sk bigint, nk_product_id string, product_name string, category string, "
                   "subcategory string, brand string, cost_price decimal(18,2), "
                   "list_price decimal(18,2), is_active string, last_update timestamp, row_hash string",
    "dim_cliente": "customer_sk bigint, nk_customer_id string, customer_name string, email string, "
                   "city string, state string, effective_start timestamp, effective_end timestamp, "
                   "row_hash string",
    "dim_cliente_scd": "customer_sk bigint, customer_id string, customer_name string, email string, "
                       "city string, state string, effective_start timestamp, "
                       "effective_end timestamp, is_current boolean, row_hash string",
    "fact_vendas": "order_id string, order_item_id string, fk_tempo_sk int, fk_customer_sk bigint, "
                   "fk_product_sk bigint, quantity decimal(18,2), unit_price decimal(18,2), "
                   "discount_amount decimal(18,2), revenue_gross decimal(18,2), "
                   "revenue_net decimal(18,2), row_hash string",
}
TABLE_DDL["fact_vendas_current"] = TABLE_DDL["fact_vendas"]

# Partition column of each table and its value. Dates keep a load to the days it touches; tables
# without a date are spread over buckets by key.
_BUCKET = "cast(pmod(xxhash64({}), {{buckets}}) as int)"
PARTITION_BY = {
    "orders_clean": ("order_date", "order_date"),
    "order_items_clean": ("updated_on", "to_date(updated_at)"),
    "products_clean": ("bucket", _BUCKET.format("product_id")),
    "dim_customer_scd": ("bucket", _BUCKET.format("customer_id")),
    "dim_tempo": ("ano", "ano"),
    "dim_produto": ("bucket", _BUCKET.format("nk_product_id")),
    "dim_cliente": ("bucket", _BUCKET.format("nk_customer_id")),
    "dim_cliente_scd": ("bucket", _BUCKET.format("customer_id")),
    "fact_vendas": ("fk_tempo_sk", "fk_tempo_sk"),
    "fact_vendas_current": ("fk_tempo_sk", "fk_tempo_sk"),
}

# A loaded fact line replaces the rows with its line id; lines without one replace those of their order.
_LINE = "coalesce('line ' || order_item_id, 'order ' || order_id)"
MERGE_KEYS = {
    "orders_clean": ["order_id"],
    "order_items_clean": ["order_id", "product_id"],
    "products_clean": ["product_id"],
    "dim_customer_scd": ["customer_sk"],
    "dim_tempo": ["tempo_sk"],
    "dim_produto": ["nk_product_id"],
    "dim_cliente": ["nk_customer_id"],
    "dim_cliente_scd": ["customer_sk"],
    "fact_vendas": [_LINE],
    "fact_vendas_current": [_LINE],
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])
