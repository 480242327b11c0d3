"""Keep the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """First row per key with every ``order_by`` column descending, NULLs last.

    Callers list every non-key column in ``order_by`` so that the winner is fully
    determined whatever the partitioning. ``row_number() == 1`` lets Catalyst insert a
    partial per-key limit before the shuffle, so a key holding a large share of the rows
    is reduced on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))
