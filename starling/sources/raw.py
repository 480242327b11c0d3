"""The four raw retail feeds: their declared all-text schemas, reading and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Declared column order of each raw feed; every column is a nullable string.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_products": ["product_id", "product_name", "category", "subcategory", "brand",
                     "cost_price", "list_price", "is_active", "last_update"],
    "raw_customers": ["customer_id", "customer_name", "email", "city", "state",
                      "last_update_date"],
    "raw_orders": ["order_id", "customer_id", "order_date", "order_status", "total_amount"],
    "raw_order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                        "discount_amount", "promotion_id", "updated_at"],
}

FEEDS = list(RAW_COLUMNS)


def raw_schema(name: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[name]])


class MissingColumn(ValueError):
    """A feed lacks a declared column."""


def conform_raw(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, in order, as strings; fail if one is missing.
    Nothing is trimmed, filtered or deduplicated."""
    missing = [c for c in RAW_COLUMNS[name] if c not in df.columns]
    if missing:
        raise MissingColumn(f"{name} lacks declared column(s) {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[name]])


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed under its declared schema (no inference)."""
    return conform_raw(spark.read.parquet(feed_path(data_dir, name)), name)


def read_feeds(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in (names or FEEDS)}
