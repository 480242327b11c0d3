"""Mix sources to target weights, by whole documents in a random order that reruns repeat.

Every document gets a random key from a hash. Within its source it stands at the prefix sum of
the sizes before it; the source is cut where its budget ends, after as many full epochs as the
budget holds. Key ranges make the prefix sums distributed: each range is summed on its own and
starts where the ranges before it end, so one large source is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import ensure_checkpoint_dir

ROWS_PER_RANGE = 5_000


def source_targets(totals: DataFrame, cycle=(1, 2, 3), epochs: int = 3) -> DataFrame:
    """Add ``target`` to the ``source`` and ``source_size`` of every source.

    Sources in order of code point, NULL last, weigh 1, 2, 3 and so on in turn and share the
    sum of all sizes. No target exceeds ``epochs`` times its source; what it would exceed goes
    to the others by weight. The table has one row per source."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weights = F.array(*map(F.lit, cycle))
    ranked = (totals.withColumn("place", F.row_number().over(by_name))
              .withColumn("weight", weights[(F.col("place") - 1) % len(cycle)])
              .withColumn("most", epochs * F.col("source_size"))
              .withColumn("ratio", F.col("most") / F.col("weight")))
    left = lambda column, total: F.sum(total).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))
    level = ranked.withColumn("level", left("most", "source_size") / left("weight", "weight"))
    open_level = F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "place", "level"))
    return (level.withColumn("level", F.min(open_level).over(everything)["level"])
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, epochs: int = 3, seed: int = 17) -> DataFrame:
    """How much of each document enters the mix.

    ``docs`` has doc_id, source and ``size`` (NULL counts as 0), and may have more. Returns these with
    source_size, target and ``taken``, how much of the document the mix takes, repeats counted:
    the last epoch of a source ends exactly at its target, inside a document if need be.
    ``copies`` (0 to ``epochs``) is for users who want whole documents only: that document
    counts if at least half of it fits. Columns that have these names already are replaced, all
    others stay as they are. An empty table gives an empty mix."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce("size", F.lit(0)).cast("long")
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies", "taken")]
    keyed = docs.select(F.struct(*[size.alias("size") if c == "size" else F.col(f"`{c}`") for c in kept]).alias("doc"), "doc_id", "source",
                        size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    keyed = keyed.checkpoint()
    ranges = max(1, keyed.count() // ROWS_PER_RANGE)
    keyed = keyed.withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges))
    sums = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), epochs=epochs)
    targets = targets.withColumnRenamed("source", "of")
    starts = sums.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("range").alias("at"), "offset", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (keyed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - full * F.col("source_size")) - F.col("offset") - F.col("start")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest.cast("long")))
    return (placed.withColumn("taken", full * F.col("size") + part)
            .withColumn("copies", F.least(full + (rest >= F.col("size") / 2).cast("int"), F.lit(epochs)).cast("int"))
            .select("doc.*", "source_size", "target", "copies", "taken"))
