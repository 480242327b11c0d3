"""Replaying loads: rebuild tables as a sequence of past loads would have left them.

A past load at instant ``T`` saw the rows whose own time was before ``T``; replaying
loads in time order through the incremental models reproduces the tables that daily
(or any other) runs would have produced, including keys and history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.parsing import parse_time
from starling.operators.cleanse import ts_lit
from starling.operators.keys import assign_surrogate_keys
from starling.operators.scd import OPEN_END
from starling.plans import silver
from starling.plans.warehouse import Warehouse


def arrived_before(raw: DataFrame, time_col: str, instant: dt.datetime) -> DataFrame:
    """The feed as it stood at ``instant``: rows whose own time parses and precedes it."""
    return raw.where(parse_time(time_col) < ts_lit(instant))


def arrived_on(raw: DataFrame, time_col: str, day: dt.date) -> DataFrame:
    """Rows whose own time falls on ``day`` (UTC)."""
    start = dt.datetime.combine(day, dt.time())
    t = parse_time(time_col)
    return raw.where((t >= ts_lit(start)) & (t < ts_lit(start + dt.timedelta(days=1))))


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


# -- customer history, one Type 2 merge per day ----------------------------------
def replay_customer_history(wh: Warehouse, raw_customers: DataFrame, start: dt.date,
                            end: dt.date) -> DataFrame:
    """Build the customer history by merging, in day order, first every row timed
    before ``start`` and then each day's rows up to ``end``, each merge with ``as_of``
    the following midnight and no lookback. Rows without a readable time are skipped.
    The history is stored after each merge, which also cuts the plan's lineage."""
    timed = raw_customers.where(parse_time("last_update_date").isNotNull())
    first_as_of = dt.datetime.combine(start, dt.time())
    batches = [(arrived_before(timed, "last_update_date", first_as_of), first_as_of)]
    for day in days_between(start, end):
        batches.append((arrived_on(timed, "last_update_date", day),
                        dt.datetime.combine(day + dt.timedelta(days=1), dt.time())))
    for batch, as_of in batches:
        wh.load_customers(batch, as_of, None)
    return wh.table("dim_customer_scd")


def customer_history_from_batches(raw_customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The same history as :func:`replay_customer_history`, computed in one pass.

    Each batch contributes its latest row per customer; a batch opens a version
    exactly when its hash differs from the previous batch's row for that customer
    (the current version always carries the hash of the last batch row seen). So the
    versions are the hash changes along each customer's batch sequence, closed by
    the next one. Keys are ranked by (batch, customer), as the daily merges give them.
    """
    typed = (raw_customers.where(F.col("customer_id").isNotNull())
             .select("customer_id", "customer_name", F.lower("email").alias("email"), "city",
                     F.trim(F.upper("state")).alias("state"),
                     parse_time("last_update_date").alias("_t"))
             .where(F.col("_t").isNotNull()))
    first = dt.datetime.combine(start, dt.time())
    stop = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    batch = F.when(F.col("_t") < ts_lit(first), F.lit(0)).otherwise(
        F.datediff(F.to_date("_t"), F.lit(start)) + 1)
    typed = typed.where(F.col("_t") < ts_lit(stop)).withColumn("_batch", batch)
    w_latest = Window.partitionBy("customer_id", "_batch").orderBy(
        *[F.col(c).desc_nulls_last() for c in ["_t", "customer_name", "email", "city", "state"]])
    latest = (typed.withColumn("_rn", F.row_number().over(w_latest)).where("_rn = 1").drop("_rn")
              .withColumn("row_hash", silver.customer_hash()))
    w_seq = Window.partitionBy("customer_id").orderBy("_batch")
    opened = (latest.withColumn("_prev", F.lag("row_hash").over(w_seq))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("row_hash"))))
    w_next = Window.partitionBy("customer_id").orderBy("_batch")
    versions = (opened.withColumn("_next_start", F.lead("_t").over(w_next))
                .withColumn("effective_start", F.col("_t"))
                .withColumn("effective_end", F.coalesce(F.col("_next_start"), ts_lit(OPEN_END)))
                .withColumn("is_current", F.col("_next_start").isNull()))
    keyed = assign_surrogate_keys(versions, "customer_sk", ["_batch", "customer_id"])
    return keyed.select(*silver.CUSTOMER_HISTORY_COLUMNS)

