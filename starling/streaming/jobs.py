"""Streaming jobs over the raw feeds. Each reads the feed files in ``data_dir`` as a
stream, runs until everything available is processed, and returns the maintained
result. Tables and progress live in ``work_dir``: a job started again with the same folder
reads only the files that came since. Without one, each call starts afresh in a new folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.parsing import parse_time, upper_trim
from starling.operators.cleanse import ts_lit
from starling.plans.silver import AS_OF
from starling.plans.warehouse import Warehouse
from starling.session import configure, new_work_dir
from starling.sources.raw import raw_schema
from starling.streaming import maintain
from starling.streaming.feeds import configure_streaming, feed_stream, run_to_end


def _warehouse(spark: SparkSession, label: str, work_dir: str | None) -> Warehouse:
    configure(spark)
    configure_streaming(spark)
    return Warehouse(spark, work_dir or new_work_dir(spark, label))


def stream_raw_landing(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the order-line files to a bronze table as they arrive. The file sink
    commits each micro-batch with the checkpoint, so a restart neither loses nor
    repeats rows."""
    wh = _warehouse(spark, "stream_landing", work_dir)
    target, checkpoint = f"{wh.root}/bronze/raw_order_items", f"{wh.root}/_checkpoints/landing"
    writer = (feed_stream(spark, data_dir, "raw_order_items")
              .writeStream.format("parquet").option("path", target).outputMode("append"))
    run_to_end(writer, checkpoint)
    return spark.read.schema(raw_schema("raw_order_items")).parquet(target)


def stream_items_exact_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Drop exact repeated lines (equal in every column, NULL equal to NULL) as they
    arrive; rows that differ in any column are all kept."""
    wh = _warehouse(spark, "stream_dedup", work_dir)
    target, checkpoint = f"{wh.root}/bronze/order_items_distinct", f"{wh.root}/_checkpoints/dedup"
    stream = feed_stream(spark, data_dir, "raw_order_items")
    writer = (stream.dropDuplicates(stream.columns)
              .writeStream.format("parquet").option("path", target).outputMode("append"))
    run_to_end(writer, checkpoint)
    return spark.read.schema(raw_schema("raw_order_items")).parquet(target)


def _maintain_orders(spark, data_dir, wh: Warehouse, after_batch=None) -> None:
    def on_batch(batch, epoch_id):
        wh.upsert("orders_clean", maintain.clean_orders_from_winners(batch))
        if after_batch:
            after_batch()

    writer = (maintain.latest_orders(feed_stream(spark, data_dir, "raw_orders"))
              .writeStream.outputMode("update").foreachBatch(on_batch))
    run_to_end(writer, f"{wh.root}/_checkpoints/orders")


def _maintain_items(spark, data_dir, wh: Warehouse, after_batch=None) -> None:
    def on_batch(batch, epoch_id):
        wh.upsert("order_items_clean", maintain.clean_items_from_winners(batch))
        if after_batch:
            after_batch()

    writer = (maintain.latest_items(feed_stream(spark, data_dir, "raw_order_items"))
              .writeStream.outputMode("update").foreachBatch(on_batch))
    run_to_end(writer, f"{wh.root}/_checkpoints/items")


def stream_orders_clean(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the clean orders table current from the orders stream (no lookback)."""
    wh = _warehouse(spark, "stream_orders", work_dir)
    _maintain_orders(spark, data_dir, wh)
    return wh.table("orders_clean")


def stream_daily_revenue(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily net revenue maintained from the line and order streams; after every batch
    of either, revenue is recomputed from the stored clean tables, so a line that
    arrives before its order counts once the order arrives."""
    wh = _warehouse(spark, "stream_daily_revenue", work_dir)

    def refresh():
        maintain.refresh_daily_sales(wh)

    _maintain_items(spark, data_dir, wh, refresh)
    _maintain_orders(spark, data_dir, wh, refresh)
    return wh.stored.read("daily_revenue")


def stream_order_status_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running count of raw order rows per normalised status (NULL a group)."""
    wh = _warehouse(spark, "stream_status_counts", work_dir)
    counts = (feed_stream(spark, data_dir, "raw_orders")
              .groupBy(upper_trim("order_status").alias("order_status"))
              .agg(F.count(F.lit(1)).alias("n")))

    def on_batch(batch, epoch_id):
        wh.stored.replace("order_status_counts", batch)

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(on_batch),
               f"{wh.root}/_checkpoints/status_counts")
    return wh.stored.read("order_status_counts")


def stream_customer_scd(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Type 2 customer history maintained from the customer stream, one merge per batch.

    Every state of a customer is kept, so a late, older row takes its place between the
    versions around it: the history is the same in whatever order rows arrive."""
    wh = _warehouse(spark, "stream_customers", work_dir)
    states = f"{wh.root}/silver/customer_states"

    def on_batch(batch, epoch_id):
        # a repeated batch only adds equal rows, which the history ignores
        maintain.customer_states(batch).write.mode("append").parquet(states)
        customers = batch.select("customer_id").distinct()
        renewed = maintain.customer_versions(spark.read.parquet(states).join(customers, "customer_id", "left_semi"))
        wh.put("dim_customer_scd", renewed, ["customer_id"])

    run_to_end(feed_stream(spark, data_dir, "raw_customers").writeStream.foreachBatch(on_batch),
               f"{wh.root}/_checkpoints/customers")
    return wh.table("dim_customer_scd")


def stream_hourly_lines_watermark(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                  as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Lines per hour of update time. A one-day watermark bounds the state: lines that arrive
    after the stream has seen times a day past their hour are dropped.

    Times after ``as_of`` are typos. They don't move the watermark, and are counted in one
    row without an hour."""
    wh = _warehouse(spark, "stream_hourly_lines", work_dir)
    target = f"{wh.root}/gold/hourly_lines"
    future = F.col("updated_at") > ts_lit(as_of)
    lines = (feed_stream(spark, data_dir, "raw_order_items")
             .select(parse_time("updated_at").alias("updated_at"))
             .where(F.col("updated_at").isNotNull()))
    hourly = (lines.where(~future).withWatermark("updated_at", "1 day")
              .groupBy(F.window("updated_at", "1 hour")).agg(F.count(F.lit(1)).alias("lines"))
              .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "lines"))
    typos = (lines.where(future).groupBy().agg(F.count(F.lit(1)).alias("lines"))
             .select(F.lit(None).cast("timestamp").alias("hour_start"), F.lit(None).cast("timestamp").alias("hour_end"), "lines"))
    for name, counts in (("hourly", hourly), ("future", typos)):
        # counts only grow, so the largest of an hour is its last
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(
            lambda batch, epoch_id: batch.write.mode("append").parquet(target)), f"{wh.root}/_checkpoints/{name}_lines")
    return (spark.read.parquet(target).groupBy("hour_start", "hour_end").agg(F.max("lines").alias("lines"))
            .where("lines > 0"))
