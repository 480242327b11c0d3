"""Meet each document with the next one by id, without putting all of them in one order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_with_next(docs: DataFrame, function: Callable[[pa.Table, pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Call ``function`` with rows and the rows that follow them in order of doc_id.

    After the last document comes the first. Ids are cut into as many ranges as there are
    shuffle partitions; the first document of each range is also sent to the range before it.
    Both tables have the columns doc_id and text; rows of one id stand in order of text."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranged = docs.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    if cuts:
        ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(ranged)
    else:  # an empty table, or a single range
        ranged = ranged.withColumn("range", F.lit(0))
    ranged = ranged.withColumn("range", F.col("range").cast("int")).drop("at")
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()
    before = {row["first"]: firsts[i - 1]["range"] for i, row in enumerate(firsts) if row["first"] is not None}
    lent = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")] if before else F.lit(None)
    own = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    places = F.when(F.col("doc_id").isin(list(before)), F.array(own, F.struct(lent.cast("int").alias("range"), F.lit(True).alias("borrowed")))
                    ).otherwise(F.array(own))
    placed = ranged.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    ordered = placed.repartitionById(len(splits) - 1, F.col("range")).sortWithinPartitions("borrowed", "doc_id", "text")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([kept, rows]) if kept is not None else rows
            kept = rows.slice(len(rows) - 1)
            own = len(rows) - 1 - sum(rows["borrowed"].to_pylist()[:-1])
            if own > 0:
                yield function(rows.slice(0, own).select(["doc_id", "text"]), rows.slice(1, own).select(["doc_id", "text"]))

    return ordered.mapInArrow(pairs, schema)
