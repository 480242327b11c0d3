"""Reports that read an expensive input several times compute it once. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starling import session
from starling.plans import reports, scoring


def counted(spark, kind):
    """A function that returns its argument and counts its calls."""
    calls = spark.sparkContext.accumulator(0)

    def same(value):
        calls.add(1)
        return value

    return calls, F.udf(same, kind)


def test_top_products_compute_the_fact_once(spark):
    calls, same = counted(spark, "decimal(18,2)")
    fact = spark.range(6).select((F.col("id") % 2).alias("fk_product_sk"), same(F.col("id").cast("decimal(18,2)")).alias("revenue_net"))
    products = spark.range(2).select(F.col("id").alias("product_sk"), F.concat(F.lit("P"), "id").alias("nk_product_id"), F.lit("x").alias("product_name"))
    top = reports.top_products_by_revenue(fact, products).collect()
    assert [(r.nk_product_id, float(r.receita_liquida), round(r.share, 2)) for r in top] == [("P1", 9.0, 0.6), ("P0", 6.0, 0.4)]
    assert calls.value == 6


def test_return_risk_builds_features_once(spark):
    calls, same = counted(spark, "decimal(18,2)")
    orders = spark.range(40).select(
        F.concat(F.lit("O"), "id").alias("order_id"), F.lit("C").alias("customer_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("order_date"),
        F.when(F.col("id") % 3 == 0, "RETURNED").otherwise("SHIPPED").alias("order_status"),
        same(F.col("id").cast("decimal(18,2)")).alias("total_amount"))
    items = orders.select("order_id", F.lit("P").alias("product_id"), *(F.lit(1).cast("decimal(18,2)").alias(c) for c in ("quantity", "unit_price", "discount_amount")))
    assert scoring.return_propensity(orders, items, None, dt.date(2025, 1, 31)).count() == 10
    assert calls.value == 40


def test_partition_size_is_bounded_unless_the_session_has_its_own(spark):
    key, size = session.PARTITION_SIZE
    other = spark.newSession()
    assert session.configure(other).conf.get(key) == size
    other.conf.set(key, "1m")
    assert session.configure(other).conf.get(key) == "1m"


def test_lifetime_revenue_sums_versions_before_they_meet_their_customer(spark):
    """Order O1 has lines of two versions of customer A; one order has no known customer."""
    fact = spark.createDataFrame([("O1", 1, 1, 5), ("O1", 1, 2, 7), ("O2", 2, 2, 1), ("O2", 2, 2, 1), ("O3", 1, 0, 4)],
                                 "order_id string, fk_tempo_sk int, fk_customer_sk long, n int").withColumn("revenue_net", F.col("n").cast("decimal(18,2)"))
    calendar = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "tempo_sk int, data date")
    history = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "customer_sk long, customer_id string")
    report = reports.customer_lifetime_revenue(fact, calendar, history)
    assert "Aggregate" in report._jdf.queryExecution().optimizedPlan().toString().split("LeftOuter")[1]
    got = {r.customer_id: tuple(r)[1:] for r in report.collect()}
    assert got == {"A": (14, 2, dt.date(2025, 1, 1), dt.date(2025, 1, 2), 2), "_UNKNOWN_": (4, 1, dt.date(2025, 1, 1), dt.date(2025, 1, 1), 1)}
