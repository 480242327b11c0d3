"""Approximate aggregates for large volumes: one-pass heavy hitters, distinct counts and
quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def heavy_hitters(df: DataFrame, col: str, min_share: float, tracked: int = 100_000) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, found in one pass.

    Spark's frequent-items sketch tracks ``tracked`` values per partition; its counts err by
    a few rows in ``tracked``. At most 1 / ``min_share`` values can qualify.
    """
    top = F.call_function("approx_top_k", F.col(col), F.lit(int(1 / min_share) + 1), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count(col).alias("total"))
    return (found.select("total", F.inline("top"))
                 .where(F.col("count") >= (min_share - 2 / tracked) * F.col("total"))
                 .select(F.col("item").alias(col), F.col("count").cast("double").alias("approx_lines")))


def approx_distinct(df: DataFrame, group: list, col: str, rsd: float = 0.01, out: str = "approx") -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group: list, col: str, quantiles: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of ``col`` per group; each returned value is one of
    the group's values with rank error at most n / ``accuracy``."""
    q = F.percentile_approx(col, quantiles, accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return agg.select(*group, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
