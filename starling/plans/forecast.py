"""Daily revenue forecast: a weighted least-squares trend over the whole series.

The daily series (days without sales count as 0) has a clear trend, so the forecast
extends a straight line fitted to all days before the horizon, in which a day's weight
halves every ``half_life`` days. The fit is a single aggregation of weighted sums over the
daily series, and the forecast rows are generated from the calendar of the horizon, so no
data leaves the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.calendar import date_spine


def complete_days(daily: DataFrame, first: dt.date, last: dt.date, value: str) -> DataFrame:
    """The series on every day from ``first`` to ``last``, missing days as 0."""
    spark = daily.sparkSession
    days = date_spine(spark.range(1).select(F.lit(first).alias("lo"), F.lit(last).alias("hi")))
    return (days.join(daily.select("data", F.col(value).cast("double").alias("y")), "data", "left")
                .select("data", F.coalesce(F.col("y"), F.lit(0.0)).alias("y")))


def trend_forecast(daily: DataFrame, horizon_start: dt.date, horizon_end: dt.date,
                   value: str = "receita_liquida", half_life: float = 30) -> DataFrame:
    """Forecast ``value`` for each day of the horizon from all days before it;
    negative forecasts are clipped to 0, and without earlier days all are 0."""
    fit_last = horizon_start - dt.timedelta(days=1)
    fit_first = daily.where(F.col("data") <= F.lit(fit_last)).agg(F.min("data")).first()[0] or fit_last
    series = complete_days(daily, fit_first, fit_last, value)
    x = F.datediff(F.col("data"), F.lit(horizon_start)).cast("double")
    weighted = series.select(x.alias("x"), "y", F.pow(F.lit(2.0), x / half_life).alias("w"))
    sums = weighted.agg(F.sum("w").alias("n"), F.sum(F.expr("w * x")).alias("sx"), F.sum(F.expr("w * y")).alias("sy"),
                        F.sum(F.expr("w * x * y")).alias("sxy"), F.sum(F.expr("w * x * x")).alias("sxx"))
    slope = F.coalesce(F.try_divide(F.expr("n * sxy - sx * sy"), F.expr("n * sxx - sx * sx")), F.lit(0.0))
    fit = sums.select(slope.alias("b"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("a"))
    # ``fit`` is one row of two coefficients
    coef = fit.first()
    a, b = float(coef["a"] or 0.0), float(coef["b"] or 0.0)
    spark = daily.sparkSession
    horizon = date_spine(spark.range(1).select(F.lit(horizon_start).alias("lo"),
                                               F.lit(horizon_end).alias("hi")))
    hx = F.datediff(F.col("data"), F.lit(horizon_start)).cast("double")
    return horizon.select("data", F.greatest(F.lit(0.0), F.lit(a) + F.lit(b) * hx).alias("forecast"))
