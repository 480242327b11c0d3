"""Data-quality reports over the raw feeds: what the cleaning jobs will read, drop or
null out, and where the feeds disagree with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.parsing import money_outcome, parse_money, parse_time, time_outcome, upper_trim
from starling.operators.cleanse import cutoff, ts_lit
from starling.operators.profiling import duplicate_keys, orphans, top_k, value_counts
from starling.plans.silver import AS_OF, CUSTOMERS_LOOKBACK_DAYS, ORDERS_LOOKBACK_DAYS

# (feed, time column) pairs the cleaners read.
TIME_COLUMNS = [("raw_products", "last_update"), ("raw_customers", "last_update_date"),
                ("raw_orders", "order_date"), ("raw_order_items", "updated_at")]
# (feed, money or quantity column) pairs the cleaners read as decimals.
MONEY_COLUMNS = [("raw_products", "cost_price"), ("raw_products", "list_price"),
                 ("raw_orders", "total_amount"), ("raw_order_items", "quantity"),
                 ("raw_order_items", "unit_price"), ("raw_order_items", "discount_amount")]
# Natural key of each feed.
NATURAL_KEYS = {"raw_products": "product_id", "raw_customers": "customer_id",
                "raw_orders": "order_id", "raw_order_items": "order_item_id"}
# Columns whose NULL makes a cleaner drop the row.
REQUIRED_KEYS = {"raw_products": ["product_id"], "raw_customers": ["customer_id"],
                 "raw_orders": ["order_id"], "raw_order_items": ["order_id", "product_id"]}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def timestamp_parse_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per (time column, layout that reads it | null_input | unparsed)."""
    return _union([
        feeds[t].groupBy(time_outcome(c).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(f"{t}.{c}").alias("column_name"), "outcome", "n")
        for t, c in TIME_COLUMNS])


def decimal_parse_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per (money column, plain | comma | unreadable | null_input) and the largest
    value read in each group."""
    return _union([
        feeds[t].select(money_outcome(c).alias("outcome"), parse_money(c).alias("_v"))
                .groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), F.max("_v").alias("max_value"))
                .select(F.lit(f"{t}.{c}").alias("column_name"), "outcome", "n",
                        F.col("max_value").cast("decimal(18,2)").alias("max_value"))
        for t, c in MONEY_COLUMNS])


def raw_quarantine(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row and faulty column: a NULL required key, a time that does not
    read, or money that does not read. The feeds themselves are left untouched."""
    parts = []
    for table, df in feeds.items():
        first = df.columns[0]
        checks = [(F.col(k).isNull(), F.lit("null_key"), F.lit(k), F.col(k)) for k in REQUIRED_KEYS[table]]
        for t, c in TIME_COLUMNS:
            if t == table:
                checks.append((F.col(c).isNotNull() & parse_time(c).isNull(), F.lit("bad_time"),
                               F.lit(c), F.col(c)))
        for t, c in MONEY_COLUMNS:
            if t == table:
                checks.append((F.col(c).isNotNull() & parse_money(c).isNull(), F.lit("bad_money"),
                               F.lit(c), F.col(c)))
        # one pass over the feed: every fault of a row becomes an array element
        faults = F.filter(F.array(*[
            F.when(cond, F.struct(reason.alias("reason"), col.alias("column_name"), raw.alias("raw_value")))
            for cond, reason, col, raw in checks]), lambda x: x.isNotNull())
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(first).alias("record_key"),
                               F.explode(faults).alias("_f"))
                       .select("table_name", "record_key", "_f.reason", "_f.column_name", "_f.raw_value"))
    return _union(parts)


def late_rows_report(feeds: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """Per cleaning job, how rows fare against its lookback: ``no_time`` (NULL or
    unreadable), ``too_old``, ``future`` (after ``as_of``) or ``in_window``. Rows the
    job drops for NULL keys are left out first."""
    specs = [("raw_orders", "order_date", ORDERS_LOOKBACK_DAYS),
             ("raw_order_items", "updated_at", ORDERS_LOOKBACK_DAYS),
             ("raw_customers", "last_update_date", CUSTOMERS_LOOKBACK_DAYS)]
    parts = []
    for table, col, days in specs:
        df = feeds[table]
        for k in REQUIRED_KEYS[table]:
            df = df.where(F.col(k).isNotNull())
        t = parse_time(col)
        outcome = (F.when(t.isNull(), F.lit("no_time"))
                    .when(t < ts_lit(cutoff(as_of, days)), F.lit("too_old"))
                    .when(t > ts_lit(as_of), F.lit("future"))
                    .otherwise(F.lit("in_window")))
        parts.append(df.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
                       .select(F.lit(table).alias("table_name"), "outcome", "n"))
    return _union(parts)


def duplicate_keys_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every natural key seen more than once per feed, with its row count and the
    number of distinct whole rows among them."""
    parts = []
    for table, key in NATURAL_KEYS.items():
        df = feeds[table]
        # group by the whole row (NULL equals NULL) to tell exact repeats apart
        per_row = (df.where(F.col(key).isNotNull())
                     .groupBy(*df.columns)
                     .agg(F.count(F.lit(1)).alias("_c"))
                     .withColumnRenamed(key, "key_value"))
        parts.append(per_row.groupBy("key_value")
                            .agg(F.sum("_c").cast("long").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
                            .where(F.col("n") > 1)
                            .select(F.lit(table).alias("table_name"), "key_value", "n", "distinct_rows"))
    return _union(parts)


def order_status_top10(raw_orders: DataFrame) -> DataFrame:
    counts = value_counts(raw_orders, "order_status")
    return top_k(counts, "n", 10, [F.asc_nulls_first("order_status")])


def duplicate_order_ids_top5(raw_orders: DataFrame) -> DataFrame:
    return top_k(duplicate_keys(raw_orders, ["order_id"]), "n", 5, [F.asc("order_id")])


def duplicate_item_pairs_top5(raw_items: DataFrame) -> DataFrame:
    return top_k(duplicate_keys(raw_items, ["order_id", "product_id"]), "n", 5,
                 [F.asc("order_id"), F.asc("product_id")])


def state_value_counts(raw_customers: DataFrame) -> DataFrame:
    return (value_counts(raw_customers, "state")
            .select(F.col("state").alias("raw_state"), upper_trim("state").alias("normalised_state"), "n"))


def referential_orphans(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([
        orphans(feeds["raw_orders"], "customer_id", feeds["raw_customers"], "customer_id",
                "orders.customer_id"),
        orphans(feeds["raw_order_items"], "order_id", feeds["raw_orders"], "order_id",
                "order_items.order_id"),
        orphans(feeds["raw_order_items"], "product_id", feeds["raw_products"], "product_id",
                "order_items.product_id"),
    ])

