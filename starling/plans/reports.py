"""Revenue reports over the star schema, and the whole-history daily revenue that runs
straight from the raw feeds.

All money sums are exact DECIMAL sums (DECIMAL(18,2) inputs sum to DECIMAL(28,2)).
Aggregations run as partial (map-side) plus final hash aggregates, so a day, state or
product holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans.gold import with_revenue
from starling.plans.silver import stage_order_items, stage_orders


def _with_dates(fact: DataFrame, calendar: DataFrame, *cols: str) -> DataFrame:
    cal = calendar.select("tempo_sk", *cols)
    return fact.join(cal, fact["fk_tempo_sk"] == cal["tempo_sk"]).drop("tempo_sk")


# The two published reports. The same text serves DataFrames and the views that SQL users read.
DAILY_SALES = """
    SELECT data, sum(revenue_net) AS receita_liquida, sum(quantity) AS itens
    FROM {fact} JOIN {calendar} ON fk_tempo_sk = tempo_sk
    GROUP BY data"""
REVENUE_BY_STATE = """
    SELECT data, state, sum(revenue_net) AS receita_liquida
    FROM {fact} JOIN {calendar} ON fk_tempo_sk = tempo_sk JOIN {customers} ON fk_customer_sk = customer_sk
    GROUP BY data, state"""


def daily_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net revenue and units per calendar day with sales."""
    return fact.sparkSession.sql(DAILY_SALES, fact=fact, calendar=calendar)


def revenue_by_state(fact: DataFrame, calendar: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue per day and customer state. ``customers`` maps ``customer_sk`` to
    ``state``; fact rows whose key it lacks drop out (inner join)."""
    return fact.sparkSession.sql(REVENUE_BY_STATE, fact=fact, calendar=calendar, customers=customers)


def published(spark: SparkSession, database: str) -> DataFrame:
    """Both reports as their views in the catalog show them, one row for each row of a view."""
    daily, by_state = (spark.table(f"`{database}`.{view}").withColumn("view_name", F.lit(view))
                       for view in ("vw_vendas_diarias", "vw_receita_por_estado"))
    return daily.unionByName(by_state, allowMissingColumns=True).select(
        "view_name", "data", "state", "receita_liquida", "itens")


def state_by_version(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every customer version plus the unknown member, so every fact row finds exactly
    one state and state totals reconcile with the daily report."""
    unknown = snapshot.where(F.col("customer_sk") == 0).select("customer_sk", "state")
    return history.select("customer_sk", "state").unionByName(unknown)


def daily_sales_from_clean(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily net revenue and units from clean orders and lines: lines join their order
    and are summed per order date, each line's net rounded before summing."""
    lines = with_revenue(items.select("order_id", "quantity", "unit_price", "discount_amount")
                         .join(orders.select("order_id", "order_date"), "order_id"))
    return (lines.groupBy(F.col("order_date").alias("data"))
                 .agg(F.sum("revenue_net").alias("receita_liquida"),
                      F.sum("quantity").alias("itens")))


def daily_revenue_from_raw(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Daily net revenue and units straight from the dirty feeds over their whole
    history: clean orders and lines without a lookback, join lines to orders and sum
    per order date. Needs no stored state."""
    return daily_sales_from_clean(stage_orders(raw_orders, days=None),
                                  stage_order_items(raw_items, days=None))


# -- analytics over the whole-history fact -------------------------------------
def monthly_revenue_by_category(fact, calendar, products) -> DataFrame:
    p = products.select(F.col("product_sk").alias("_psk"), "category")
    rows = _with_dates(fact, calendar, "ano", "mes").join(p, F.col("fk_product_sk") == F.col("_psk"), "left")
    return (rows.groupBy("ano", "mes", "category")
                .agg(F.sum("revenue_net").alias("receita_liquida"),
                     F.sum("quantity").alias("itens"),
                     F.countDistinct("order_id").alias("orders")))


def top_products_by_revenue(fact, products, k: int = 20) -> DataFrame:
    """The ``k`` products with most net revenue and their share of all revenue (rows
    without a product count in the total). A top-k report: the limit is the feature."""
    # one row for each product, read twice, so that the fact is computed once
    sums = fact.groupBy("fk_product_sk").agg(F.sum("revenue_net").alias("receita_liquida")).checkpoint()
    per = sums.where(F.col("fk_product_sk").isNotNull())
    total = sums.agg(F.sum("receita_liquida")).first()[0]
    p = products.select(F.col("product_sk").alias("fk_product_sk"), "nk_product_id", "product_name")
    top = (per.join(p, "fk_product_sk", "left")
              .orderBy(F.desc("receita_liquida"), F.asc("nk_product_id"))
              .limit(k))
    w = Window.orderBy(F.desc("receita_liquida"), F.asc("nk_product_id"))  # over k rows
    share = (F.col("receita_liquida").cast("double") / F.lit(float(total))) if total else F.lit(None)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "nk_product_id",
                      "product_name", "receita_liquida", share.cast("double").alias("share"))


def customer_lifetime_revenue(fact, calendar, history) -> DataFrame:
    """Revenue, orders, first and last order date and versions with sales of each customer.

    Lines are summed per order and then per customer version before versions meet their customer,
    so a customer with a large share of all orders never fills one task. Only orders that several
    versions share keep their id until the end, where they count once."""
    ids = history.select(F.col("customer_sk").alias("_sk"), F.col("customer_id").alias("_cid"))
    orders = (_with_dates(fact, calendar, "data").groupBy("order_id", "fk_customer_sk")
              .agg(F.sum("revenue_net").alias("_net"), F.min("data").alias("_first"), F.max("data").alias("_last")))
    shared = F.count("*").over(Window.partitionBy("order_id")) > 1
    versions = (orders.withColumn("_shared", F.when(shared, F.col("order_id"))).groupBy("fk_customer_sk", "_shared")
                .agg(F.sum("_net").alias("_net"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                     F.count(F.when(F.col("_shared").isNull(), F.col("order_id"))).alias("_orders"))
                .join(ids, F.col("fk_customer_sk") == F.col("_sk"), "left")
                .withColumn("customer_id",
                            F.when(F.col("fk_customer_sk") == 0, F.lit("_UNKNOWN_")).otherwise(F.col("_cid"))))
    return (versions.groupBy("customer_id")
                    .agg(F.sum("_net").cast("decimal(28,2)").alias("receita_liquida"),
                         (F.sum("_orders") + F.countDistinct("_shared")).alias("orders"),
                         F.min("_first").alias("first_order"), F.max("_last").alias("last_order"),
                         F.countDistinct("fk_customer_sk").alias("versions")))


def revenue_by_weekday(fact, calendar) -> DataFrame:
    return (_with_dates(fact, calendar, "dia_semana", "nome_dia")
            .groupBy("dia_semana", "nome_dia")
            .agg(F.sum("revenue_net").alias("receita_liquida"), F.count(F.lit(1)).alias("lines"))
            .select("dia_semana", "nome_dia", "receita_liquida", "lines"))


def discount_share_by_category(fact, products) -> DataFrame:
    p = products.select(F.col("product_sk").alias("_psk"), "category")
    agg = (fact.join(p, F.col("fk_product_sk") == F.col("_psk"), "left")
               .groupBy("category")
               .agg(F.sum("revenue_gross").alias("gross"), F.sum("discount_amount").alias("discount")))
    return agg.withColumn(
        "discount_share",
        F.when(F.col("gross") == 0, F.lit(None).cast("double"))
         .otherwise(F.col("discount").cast("double") / F.col("gross").cast("double")))


def basket_size_distribution(fact) -> DataFrame:
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                             F.sum("revenue_net").alias("_net"))
    return (per_order.groupBy("lines")
                     .agg(F.count(F.lit(1)).alias("orders"), F.sum("_net").alias("receita_liquida")))
