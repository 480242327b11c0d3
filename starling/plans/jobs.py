"""Runnable jobs. Each takes a session and the folder holding the raw feeds
(``raw_products``, ``raw_customers``, ``raw_orders``, ``raw_order_items`` as Parquet)
and returns its result as a DataFrame. Jobs that keep tables store them in a fresh
folder under the session's work root (see :mod:`starling.session`).

The business clock is explicit: loads run ``as_of`` 2026-01-01 00:00 UTC. Two-load
jobs first replay the feeds as they stood at an earlier instant (rows whose own time
precedes it), then load everything; this is how a warehouse's state after a sequence
of daily loads is rebuilt.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.profiling import preview, row_counts
from starling.operators.scd import detect_changes
from starling.plans import analytics, baskets, forecast, gold, quality, reports, scoring, silver
from starling.plans.replay import (arrived_before, customer_history_from_batches,
                                   replay_customer_history)
from starling.plans.warehouse import Warehouse, feeds_at, run_concurrently
from starling.session import configure, new_work_dir
from starling.sources.raw import FEEDS, read_feeds, read_raw

AS_OF = silver.AS_OF
# Earlier load used to replay the state the second load starts from.
FIRST_LOAD_AS_OF = dt.datetime(2025, 12, 1)            # orders and lines
FIRST_LOAD_PRODUCTS_BEFORE = dt.datetime(2025, 9, 1)    # product catalog
FIRST_LOAD_CUSTOMERS_AS_OF = dt.datetime(2025, 10, 1)   # customer register
# Day-by-day replay window for the customer history.
REPLAY_FIRST_DAY = dt.date(2025, 10, 1)
REPLAY_LAST_DAY = dt.date(2025, 12, 31)

DAYS = silver.ORDERS_LOOKBACK_DAYS
CUSTOMER_DAYS = silver.CUSTOMERS_LOOKBACK_DAYS


def _start(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return read_feeds(spark, data_dir)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


# -- first loads of each table ------------------------------------------------------
def orders_clean(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "orders_clean")
    wh.load_orders(feeds["raw_orders"], AS_OF, DAYS)
    return wh.table("orders_clean")


def order_items_clean(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "order_items_clean")
    wh.load_items(feeds["raw_order_items"], AS_OF, DAYS)
    return wh.table("order_items_clean")


def products_clean(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "products_clean")
    wh.load_products(feeds["raw_products"])
    return wh.table("products_clean")


def dim_customer_scd(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "dim_customer_scd")
    wh.load_customers(feeds["raw_customers"], AS_OF, CUSTOMER_DAYS)
    return wh.table("dim_customer_scd")


# -- two loads ---------------------------------------------------------------------
def _orders_two_loads(wh: Warehouse, raw: DataFrame) -> None:
    wh.load_orders(arrived_before(raw, "order_date", FIRST_LOAD_AS_OF), FIRST_LOAD_AS_OF, DAYS)
    wh.load_orders(raw, AS_OF, DAYS)


def _items_two_loads(wh: Warehouse, raw: DataFrame) -> None:
    wh.load_items(arrived_before(raw, "updated_at", FIRST_LOAD_AS_OF), FIRST_LOAD_AS_OF, DAYS)
    wh.load_items(raw, AS_OF, DAYS)


def _products_two_loads(wh: Warehouse, raw: DataFrame, with_dimension: bool = False) -> None:
    wh.load_products(arrived_before(raw, "last_update", FIRST_LOAD_PRODUCTS_BEFORE))
    if with_dimension:
        wh.load_product_dim()
    wh.load_products(raw)
    if with_dimension:
        wh.load_product_dim()


def _customers_first_load(wh: Warehouse, raw: DataFrame) -> None:
    wh.load_customers(arrived_before(raw, "last_update_date", FIRST_LOAD_CUSTOMERS_AS_OF),
                      FIRST_LOAD_CUSTOMERS_AS_OF, CUSTOMER_DAYS)


def _customers_two_loads(wh: Warehouse, raw: DataFrame) -> None:
    _customers_first_load(wh, raw)
    wh.load_customers(raw, AS_OF, CUSTOMER_DAYS)


def orders_clean_two_runs(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "orders_two_loads")
    _orders_two_loads(wh, feeds["raw_orders"])
    return wh.table("orders_clean")


def order_items_clean_two_runs(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "items_two_loads")
    _items_two_loads(wh, feeds["raw_order_items"])
    return wh.table("order_items_clean")


def products_clean_two_runs(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "products_two_loads")
    _products_two_loads(wh, feeds["raw_products"])
    return wh.table("products_clean")


def dim_customer_scd_two_runs(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "customers_two_loads")
    _customers_two_loads(wh, feeds["raw_customers"])
    return wh.table("dim_customer_scd")


def dim_produto_two_runs(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "product_dim_two_loads")
    _products_two_loads(wh, feeds["raw_products"], with_dimension=True)
    return wh.table("dim_produto")


def dim_tempo_two_runs(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "calendar_two_loads")
    raw = feeds["raw_orders"]
    wh.load_orders(arrived_before(raw, "order_date", FIRST_LOAD_AS_OF), FIRST_LOAD_AS_OF, DAYS)
    wh.load_calendar()
    wh.load_orders(raw, AS_OF, DAYS)
    wh.load_calendar()
    return wh.table("dim_tempo")


# -- gold dimensions and facts -----------------------------------------------------------
def dim_tempo(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "dim_tempo")
    wh.load_orders(feeds["raw_orders"], AS_OF, DAYS)
    wh.load_calendar()
    return wh.table("dim_tempo")


def dim_produto(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "dim_produto")
    wh.load_products(feeds["raw_products"])
    wh.load_product_dim()
    return wh.table("dim_produto")


def _customer_dimensions(spark, data_dir, label: str) -> Warehouse:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, label)
    _customers_two_loads(wh, feeds["raw_customers"])
    wh.load_customer_dims()
    return wh


def dim_cliente(spark, data_dir) -> DataFrame:
    return _customer_dimensions(spark, data_dir, "dim_cliente").table("dim_cliente")


def dim_cliente_scd(spark, data_dir) -> DataFrame:
    return _customer_dimensions(spark, data_dir, "dim_cliente_scd").table("dim_cliente_scd")


def unknown_member_once(spark, data_dir) -> DataFrame:
    """Re-applies the unknown-member step to the stored snapshot; it stays one row."""
    wh = _customer_dimensions(spark, data_dir, "unknown_member")
    for _ in range(3):
        wh.upsert("dim_cliente", gold.unknown_customer(spark))
    return wh.table("dim_cliente")


def star_schema(spark, data_dir, label: str = "star") -> Warehouse:
    """Silver and gold inputs of the sales facts for a load at ``AS_OF``: clean orders,
    lines and products, the calendar, the product dimension and the customer
    dimensions built from the two-load customer history."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, label)
    run_concurrently(
        lambda: _customers_two_loads(wh, feeds["raw_customers"]),
        lambda: wh.load_orders(feeds["raw_orders"], AS_OF, DAYS),
        lambda: wh.load_items(feeds["raw_order_items"], AS_OF, DAYS),
        lambda: wh.load_products(feeds["raw_products"]))
    wh.load_dimensions()
    return wh


def fact_vendas(spark, data_dir) -> DataFrame:
    wh = star_schema(spark, data_dir, "fact_vendas")
    wh.load_fact(AS_OF, DAYS)
    return wh.table("fact_vendas")


def fact_vendas_current(spark, data_dir) -> DataFrame:
    wh = star_schema(spark, data_dir, "fact_vendas_current")
    wh.load_fact_current(AS_OF, DAYS)
    return wh.table("fact_vendas_current")


def fact_vendas_closed_bounds(spark, data_dir) -> DataFrame:
    """The sales fact under closed validity bounds: a line ordered on a day where one
    customer version ends and the next starts matches both."""
    wh = star_schema(spark, data_dir, "fact_closed_bounds")
    return gold.fact_stage(wh.table("order_items_clean"), wh.table("orders_clean"),
                           wh.table("dim_tempo"), wh.table("dim_produto"),
                           wh.table("dim_cliente_scd"), AS_OF, DAYS, bounds="closed")


def fact_vendas_partitioned_write(spark, data_dir) -> DataFrame:
    """Stores the fact partitioned by day key and reports rows per stored partition."""
    wh = star_schema(spark, data_dir, "fact_partitions")
    wh.load_fact(AS_OF, DAYS)
    stored = wh.table("fact_vendas")
    return stored.groupBy("fk_tempo_sk").agg(F.count(F.lit(1)).alias("row_count"))


def fact_two_loads(spark, data_dir) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Warehouse after a first load of the feeds as they stood at the earlier instants
    and a second load of everything; returns it with the feeds for further loads."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "fact_two_loads")
    # first load: the feeds as they stood at the earlier instants
    wh.load_orders(arrived_before(feeds["raw_orders"], "order_date", FIRST_LOAD_AS_OF),
                   FIRST_LOAD_AS_OF, DAYS)
    wh.load_items(arrived_before(feeds["raw_order_items"], "updated_at", FIRST_LOAD_AS_OF),
                  FIRST_LOAD_AS_OF, DAYS)
    wh.load_products(arrived_before(feeds["raw_products"], "last_update", FIRST_LOAD_PRODUCTS_BEFORE))
    _customers_first_load(wh, feeds["raw_customers"])
    wh.load_calendar()
    wh.load_product_dim()
    wh.load_customer_dims()
    wh.load_fact(FIRST_LOAD_AS_OF, DAYS)
    # second load: everything, merged into the first load's tables
    wh.load_orders(feeds["raw_orders"], AS_OF, DAYS)
    wh.load_items(feeds["raw_order_items"], AS_OF, DAYS)
    wh.load_products(feeds["raw_products"])
    wh.load_customers(feeds["raw_customers"], AS_OF, CUSTOMER_DAYS)
    wh.load_calendar()
    wh.load_product_dim()
    wh.load_customer_dims()
    wh.load_fact(AS_OF, DAYS)
    return wh, feeds


def fact_vendas_two_runs(spark, data_dir) -> DataFrame:
    """Sales fact after two incremental loads: lines re-pointed or re-measured by the
    second load are updated (possibly moving to another day), the others kept; only
    the touched day partitions are rewritten."""
    wh, _ = fact_two_loads(spark, data_dir)
    return wh.table("fact_vendas")


# -- reports -----------------------------------------------------------------------
def vw_vendas_diarias(spark, data_dir) -> DataFrame:
    wh = star_schema(spark, data_dir, "daily_sales")
    wh.load_fact(AS_OF, DAYS)
    wh.publish_views()
    return wh.stored.read("vw_vendas_diarias")


def vw_receita_por_estado(spark, data_dir) -> DataFrame:
    wh = star_schema(spark, data_dir, "revenue_by_state")
    wh.load_fact(AS_OF, DAYS)
    wh.publish_views()
    return wh.stored.read("vw_receita_por_estado")


def revenue_by_state_reconciled(spark, data_dir) -> DataFrame:
    wh = star_schema(spark, data_dir, "revenue_by_state_reconciled")
    wh.load_fact(AS_OF, DAYS)
    customers = reports.state_by_version(wh.table("dim_cliente_scd"), wh.table("dim_cliente"))
    return reports.revenue_by_state(wh.table("fact_vendas"), wh.table("dim_tempo"), customers)


def daily_revenue_full_history(spark, data_dir) -> DataFrame:
    """Daily net revenue and units straight from the raw order and line feeds."""
    configure(spark)
    return reports.daily_revenue_from_raw(read_raw(spark, data_dir, "raw_orders"),
                                          read_raw(spark, data_dir, "raw_order_items"))


# -- whole warehouse loads ---------------------------------------------------------------
def refresh_warehouse(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    return _warehouse(spark, "refresh").refresh(feeds, AS_OF)


def refresh_warehouse_rerun(spark, data_dir) -> DataFrame:
    """Runs the load twice and counts, per stored table, rows present after one run and
    not the other (both ways, whole rows including surrogate keys)."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "rerun")
    wh.refresh(feeds, AS_OF)
    first = {t: wh.stored.folders(t) for t in wh.tables()}
    wh.refresh(feeds, AS_OF)
    changed = [wh.stored.moves(t, folders).select(F.lit(t).alias("table_name"), (F.col("rows_added") + F.col("rows_removed")).alias("rows_changed"))
               for t, folders in first.items()]
    return reduce(DataFrame.union, changed)


# Three daily loads, of which the log and the reports tell.
LOAD_DAYS = [dt.datetime(2025, 12, 30), dt.datetime(2025, 12, 31), AS_OF]


def warehouse_load_log(spark, data_dir) -> DataFrame:
    """Loads an empty warehouse on three successive days, each with the feeds as they stood then,
    and returns the log of what every load added to and removed from each table."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "load_log")
    for as_of in LOAD_DAYS:
        wh.refresh(feeds_at(feeds, as_of), as_of)
        wh.log_load(as_of, f"{as_of:%Y-%m-%d}")
    return wh.load_log()


def report_views_after_reload(spark, data_dir) -> DataFrame:
    """Publishes the two revenue reports after the first of three daily loads and reads them
    after the last, from a session that neither loaded nor published anything."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "report_views")
    for as_of in LOAD_DAYS:
        wh.refresh(feeds_at(feeds, as_of), as_of, publish=as_of == LOAD_DAYS[0])
    return reports.published(configure(spark.newSession()), wh.stored.database)


def refresh_warehouse_restart(spark, data_dir) -> DataFrame:
    """A load stopped after the silver layer and then run again from the start ends in
    the same tables as one uninterrupted load."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "restart")
    wh.refresh(feeds, AS_OF, stop_after="silver")
    return wh.refresh(feeds, AS_OF)


def full_rebuild(spark, data_dir, label: str = "rebuild") -> Warehouse:
    """Warehouse rebuilt from scratch over the whole history (no lookbacks)."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, label)
    wh.rebuild(feeds, AS_OF)
    return wh


def warehouse_full_rebuild(spark, data_dir) -> DataFrame:
    return full_rebuild(spark, data_dir).row_counts()


def land_raw_tables(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "landing")
    wh.land(feeds)
    return row_counts({n: wh.table(n) for n in FEEDS})


# -- whole-history analytics ----------------------------------------------------------------
class WholeHistory:
    """The star schema a rebuild without lookbacks produces (calendar, product and
    customer dimensions, sales fact), as DataFrames computed from the feeds without
    storing them. Surrogate keys are assigned once (their ranking is checkpointed), so
    every use of a dimension sees the same keys."""

    def __init__(self, spark: SparkSession, data_dir: str):
        feeds = _start(spark, data_dir)
        self.orders = silver.stage_orders(feeds["raw_orders"], AS_OF, None)
        self.items = silver.stage_order_items(feeds["raw_order_items"], AS_OF, None)
        self.products = silver.stage_products(feeds["raw_products"])
        self.history = silver.dim_customer_scd(feeds["raw_customers"], None, AS_OF, None).checkpoint(eager=True)
        self.calendar = gold.dim_tempo(self.orders)
        self.dim_produto = gold.dim_produto(self.products).checkpoint(eager=True)
        self.dim_cliente_scd = gold.dim_cliente_scd(self.history)
        self.fact = gold.fact_stage(self.items, self.orders, self.calendar, self.dim_produto,
                                    self.dim_cliente_scd, AS_OF, None)


def monthly_revenue_by_category(spark, data_dir) -> DataFrame:
    w = WholeHistory(spark, data_dir)
    return reports.monthly_revenue_by_category(w.fact, w.calendar, w.dim_produto)


def top_products_by_revenue(spark, data_dir) -> DataFrame:
    w = WholeHistory(spark, data_dir)
    return reports.top_products_by_revenue(w.fact, w.dim_produto)


def customer_lifetime_revenue(spark, data_dir) -> DataFrame:
    w = WholeHistory(spark, data_dir)
    return reports.customer_lifetime_revenue(w.fact, w.calendar, w.dim_cliente_scd)


def revenue_by_weekday(spark, data_dir) -> DataFrame:
    w = WholeHistory(spark, data_dir)
    return reports.revenue_by_weekday(w.fact, w.calendar)


def discount_share_by_category(spark, data_dir) -> DataFrame:
    w = WholeHistory(spark, data_dir)
    return reports.discount_share_by_category(w.fact, w.dim_produto)


def basket_size_distribution(spark, data_dir) -> DataFrame:
    return reports.basket_size_distribution(WholeHistory(spark, data_dir).fact)


def approx_order_value_quantiles_by_state(spark, data_dir) -> DataFrame:
    w = WholeHistory(spark, data_dir)
    orders = silver.stage_orders(read_raw(spark, data_dir, "raw_orders"), days=None)
    return analytics.approx_order_value_quantiles_by_state(orders, w.history)


# -- clean-order analytics ------------------------------------------------------------------
def _orders_whole_history(spark, data_dir) -> DataFrame:
    configure(spark)
    return silver.stage_orders(read_raw(spark, data_dir, "raw_orders"), days=None)


def order_status_mix_by_month(spark, data_dir) -> DataFrame:
    return analytics.order_status_mix_by_month(_orders_whole_history(spark, data_dir))


def approx_distinct_customers_by_month(spark, data_dir) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(_orders_whole_history(spark, data_dir))


def approx_top_products(spark, data_dir) -> DataFrame:
    configure(spark)
    return analytics.approx_top_products(read_raw(spark, data_dir, "raw_order_items"))


def orders_without_lines(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    return analytics.orders_without_lines(silver.stage_orders(feeds["raw_orders"]),
                                          silver.stage_order_items(feeds["raw_order_items"]))


def order_line_reconciliation(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    return baskets.line_outcomes(feeds["raw_order_items"], feeds["raw_orders"], AS_OF, DAYS)


def products_bought_together(spark, data_dir) -> DataFrame:
    configure(spark)
    return baskets.bought_together(silver.stage_order_items(read_raw(spark, data_dir, "raw_order_items"), days=None))


def customer_cohort_retention(spark, data_dir) -> DataFrame:
    return baskets.cohort_retention(_orders_whole_history(spark, data_dir))


def customer_point_in_time_lookup(spark, data_dir) -> DataFrame:
    wh = _customer_dimensions(spark, data_dir, "point_in_time")
    orders = silver.stage_orders(read_raw(spark, data_dir, "raw_orders"), days=None)
    return analytics.customer_point_in_time(orders, wh.table("dim_cliente_scd"))


# -- customer history ----------------------------------------------------------------------
def customer_change_detection(spark, data_dir) -> DataFrame:
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "change_capture")
    _customers_first_load(wh, feeds["raw_customers"])
    incoming = silver.stage_customers(feeds["raw_customers"], AS_OF, CUSTOMER_DAYS)
    changes = detect_changes(wh.table("dim_customer_scd"), incoming, "customer_id")
    return changes.select("customer_id", "change_kind", "old_hash", F.col("row_hash").alias("new_hash"))


def customer_history_replay_daily(spark, data_dir) -> DataFrame:
    """Customer history as merging one batch per day, in day order, would leave it:
    first all rows timed before 2025-10-01, then each day to 2025-12-31.

    Computed in one pass with window functions over (customer, batch), which gives the
    same versions, validity and keys as the sequential merges
    (:func:`starling.plans.replay.replay_customer_history`, which stores the history
    after every batch) at the cost of two shuffles instead of one merge per day."""
    configure(spark)
    return customer_history_from_batches(read_raw(spark, data_dir, "raw_customers"),
                                         REPLAY_FIRST_DAY, REPLAY_LAST_DAY)


def customer_history_replay_stored(spark, data_dir) -> DataFrame:
    """The day-by-day replay run literally: one stored Type 2 merge per batch."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "customer_replay")
    return replay_customer_history(wh, feeds["raw_customers"], REPLAY_FIRST_DAY, REPLAY_LAST_DAY)


def _replayed_history(spark, data_dir) -> DataFrame:
    return customer_history_replay_daily(spark, data_dir)


def state_migrations(spark, data_dir) -> DataFrame:
    return analytics.state_migrations(_replayed_history(spark, data_dir))


def customer_version_counts(spark, data_dir) -> DataFrame:
    return analytics.customer_version_counts(_replayed_history(spark, data_dir))


# -- raw profiling and quality -----------------------------------------------------------------
def raw_row_counts(spark, data_dir) -> DataFrame:
    return row_counts(_start(spark, data_dir))


def raw_preview(spark, data_dir) -> DataFrame:
    configure(spark)
    return preview(read_raw(spark, data_dir, "raw_orders"), 5)


def order_status_top10(spark, data_dir) -> DataFrame:
    configure(spark)
    return quality.order_status_top10(read_raw(spark, data_dir, "raw_orders"))


def duplicate_order_ids_top5(spark, data_dir) -> DataFrame:
    configure(spark)
    return quality.duplicate_order_ids_top5(read_raw(spark, data_dir, "raw_orders"))


def duplicate_item_pairs_top5(spark, data_dir) -> DataFrame:
    configure(spark)
    return quality.duplicate_item_pairs_top5(read_raw(spark, data_dir, "raw_order_items"))


def duplicate_keys_report(spark, data_dir) -> DataFrame:
    return quality.duplicate_keys_report(_start(spark, data_dir))


def state_value_counts(spark, data_dir) -> DataFrame:
    configure(spark)
    return quality.state_value_counts(read_raw(spark, data_dir, "raw_customers"))


def referential_orphans(spark, data_dir) -> DataFrame:
    return quality.referential_orphans(_start(spark, data_dir))


def timestamp_parse_audit(spark, data_dir) -> DataFrame:
    return quality.timestamp_parse_audit(_start(spark, data_dir))


def decimal_parse_audit(spark, data_dir) -> DataFrame:
    return quality.decimal_parse_audit(_start(spark, data_dir))


def late_rows_report(spark, data_dir) -> DataFrame:
    return quality.late_rows_report(_start(spark, data_dir), AS_OF)


def raw_quarantine(spark, data_dir) -> DataFrame:
    """Writes the quarantine table next to the warehouse and returns it; the cleaning
    jobs keep reading the full feeds."""
    feeds = _start(spark, data_dir)
    wh = _warehouse(spark, "quarantine")
    wh.stored.replace("raw_quarantine", quality.raw_quarantine(feeds))
    return wh.stored.read("raw_quarantine")


# -- models ----------------------------------------------------------------------------------
RETURNS_SPLIT = dt.date(2025, 10, 1)
FORECAST_FIRST_DAY = dt.date(2025, 12, 4)
FORECAST_LAST_DAY = dt.date(2025, 12, 31)


def order_return_propensity(spark, data_dir) -> DataFrame:
    """Scores orders from 2025-10-01 on by their risk of being returned, with a model
    trained on the orders before."""
    feeds = _start(spark, data_dir)
    orders = silver.stage_orders(feeds["raw_orders"], days=None)
    items = silver.stage_order_items(feeds["raw_order_items"], days=None)
    customers = silver.stage_customers(feeds["raw_customers"], days=None).select("customer_id", "state")
    return scoring.return_propensity(orders, items, customers, RETURNS_SPLIT)


def daily_revenue_forecast(spark, data_dir) -> DataFrame:
    """Forecast of daily net revenue for 2025-12-04..2025-12-31 from the days before."""
    daily = daily_revenue_full_history(spark, data_dir)
    return forecast.trend_forecast(daily, FORECAST_FIRST_DAY, FORECAST_LAST_DAY)
