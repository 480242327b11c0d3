"""Surrogate keys: unique BIGINTs that never change once given. 0 is left for the
unknown member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def max_key(df: DataFrame | None, sk: str) -> int:
    """Largest existing key, or 0 (one aggregate over a single column)."""
    if df is None:
        return 0
    value = df.agg(F.max(sk)).first()[0]
    return int(value or 0)


def assign_surrogate_keys(new: DataFrame, sk: str, order_by: list[str],
                          start_after: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Give each row ``start_after`` plus its rank by ``order_by`` (which must be unique
    among the new rows).

    The rank is computed without a global window: rows are range-partitioned and
    sorted on ``order_by``, each row's position inside its partition comes from
    ``monotonically_increasing_id``, and a per-partition offset (one small row per
    partition, broadcast) turns it into the global rank. The ranked rows are
    checkpointed once so that the counts and the keys come from the same evaluation
    even if a task is re-run. The rank depends only on the ``order_by`` values, so the
    keys do not depend on how the input was partitioned.
    """
    spark = new.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (new.repartitionByRange(n, *order_by)
                 .sortWithinPartitions(*order_by)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                 .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
                 .drop("_mid"))
    ranked = ranked.checkpoint(eager=True)
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # one row per partition of ``ranked``: bounded by the partition count, not the data
    keyed = ranked.join(F.broadcast(offsets), "_part")
    return (keyed.withColumn(sk, (F.lit(start_after) + F.col("_offset") + F.col("_pos") + 1)
                             .cast("long"))
                 .drop("_part", "_pos", "_offset"))
