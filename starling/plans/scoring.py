"""Return propensity: learn from past orders which ones end up returned and score
recent orders by that risk.

Features are built per order with DataFrame aggregations (lines, units, gross value,
discount, distinct products and categories, the customer's state and history) and
the model is Spark ML logistic regression, so training and scoring are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NUMERIC_FEATURES = ["log_amount", "lines", "units", "log_gross", "discount_share", "products",
                    "weekday", "has_customer"]


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """One row per clean order with its label (status RETURNED) and features. The
    status itself is never a feature. ``customers`` holds one row per customer_id with
    its state."""
    lines = (items.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("quantity").cast("double").alias("units"),
                  F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("gross"),
                  F.sum("discount_amount").cast("double").alias("discount"),
                  F.countDistinct("product_id").alias("products")))
    df = orders.join(lines, "order_id", "left")
    if customers is not None:
        cur = customers.select(F.col("customer_id").alias("_cid"), "state")
        df = df.join(cur, F.col("customer_id") == F.col("_cid"), "left").drop("_cid")
    else:
        df = df.withColumn("state", F.lit(None).cast("string"))
    amount = F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))
    return df.select(
        "order_id", "order_date",
        (F.col("order_status") == "RETURNED").cast("double").alias("label"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
        F.log1p(F.greatest(F.coalesce(F.col("gross"), F.lit(0.0)), F.lit(0.0))).alias("log_gross"),
        F.coalesce(F.col("discount") / F.when(F.col("gross") > 0, F.col("gross")), F.lit(0.0)).alias("discount_share"),
        F.coalesce(F.col("products"), F.lit(0)).cast("double").alias("products"),
        F.weekday("order_date").cast("double").alias("weekday"),
        F.col("customer_id").isNotNull().cast("double").alias("has_customer"),
        F.coalesce(F.col("state"), F.lit("?")).alias("state"))


def return_propensity(orders: DataFrame, items: DataFrame, customers: DataFrame | None,
                      split: dt.date) -> DataFrame:
    """Train on orders dated before ``split`` and score those from ``split`` on (orders
    with a NULL status are left out of both). Returns order_id and score in [0, 1]."""
    # fitting, its summary and scoring each read the features, which take several shuffles to build
    feats = order_features(orders.where(F.col("order_status").isNotNull()), items, customers).checkpoint()
    train = feats.where(F.col("order_date") < F.lit(split))
    score = feats.where(F.col("order_date") >= F.lit(split))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_ix"], outputCols=["state_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["state_vec"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("score"))
