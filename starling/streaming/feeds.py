"""Raw feeds read as streams of arriving Parquet files, under the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.sources.raw import raw_schema

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint)
    unless the session chose a provider: latest-version and dedup state hold one entry
    per key, which outgrows executor memory on large feeds."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, STATE_STORE)


def feed_stream(spark: SparkSession, landing_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of one feed's files in ``landing_dir`` (``<feed>*.parquet``, each a
    file or a folder of part files).
    The schema is declared, never inferred."""
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir}/{name}*.parquet")


def run_to_end(writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available now and stops;
    progress is kept in ``checkpoint``, so running it again only picks up new files."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
