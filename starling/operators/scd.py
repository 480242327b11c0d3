"""Type 2 slowly changing dimensions: change capture, the expire-and-insert merge, hash
backfill and the unknown member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.cleanse import ts_lit
from starling.operators.keys import assign_surrogate_keys, max_key

OPEN_END = "9999-12-31 00:00:00"


def current_rows(history: DataFrame, flag: str = "is_current") -> DataFrame:
    """The open version of each key."""
    return history.where(F.col(flag))


def backfill_hash(df: DataFrame, hash_expr: Column, hash_col: str = "row_hash") -> DataFrame:
    """Fill only NULL hashes, from the row's own (normalised) columns."""
    return df.withColumn(hash_col, F.coalesce(F.col(hash_col), hash_expr))


def detect_changes(history: DataFrame | None, incoming: DataFrame, key: str,
                   hash_col: str = "row_hash", sk: str = "customer_sk") -> DataFrame:
    """Incoming rows that have no current version (``new``) or whose hash differs from
    it (``changed``), with the current version's key and hash. Equal hashes give no row;
    a NULL stored hash counts as unchanged, so backfill hashes first."""
    if history is None:
        return (incoming.withColumn("change_kind", F.lit("new"))
                        .withColumn("old_hash", F.lit(None).cast("string"))
                        .withColumn("_old_sk", F.lit(None).cast("long")))
    cur = current_rows(history).select(
        F.col(key).alias("_cur_key"), F.col(hash_col).alias("old_hash"),
        F.col(sk).alias("_old_sk"))
    j = incoming.join(cur, incoming[key] == cur["_cur_key"], "left")
    kind = (F.when(F.col("_cur_key").isNull(), F.lit("new"))
             .when(F.col("old_hash").isNotNull() & (F.col("old_hash") != F.col(hash_col)),
                   F.lit("changed")))
    return (j.withColumn("change_kind", kind)
             .where(F.col("change_kind").isNotNull())
             .drop("_cur_key"))


def scd2_changes(history: DataFrame | None, incoming: DataFrame, key: str, time_col: str,
                 as_of: str | dt.datetime, sk: str = "customer_sk",
                 hash_col: str = "row_hash", start: str = "effective_start",
                 end: str = "effective_end", flag: str = "is_current") -> DataFrame:
    """The versions that one latest row per key closes and opens; both have their own ``sk``.

    A key with no current version gets a new version; a current version whose hash
    differs is closed at the incoming row's time (``as_of`` when NULL) and a new version
    opens then, valid to 9999-12-31; equal hashes change nothing. Closing and opening
    come from one comparison and one ``as_of``, so the two can never disagree. New
    versions get surrogate keys above every existing key, ranked by key.
    """
    at = F.coalesce(F.col(time_col), ts_lit(as_of))
    changes = detect_changes(history, incoming, key, hash_col, sk)
    if history is not None:
        changes = changes.checkpoint(eager=True)  # feeds both the closing and the opening
    attrs = [c for c in incoming.columns if c not in (key, time_col, hash_col)]
    opened = changes.select(
        F.col(key), *[F.col(c) for c in attrs],
        at.alias(start), ts_lit(OPEN_END).alias(end), F.lit(True).alias(flag),
        F.col(hash_col))
    if history is not None and changes.isEmpty():
        return history.where("false")
    opened = assign_surrogate_keys(opened, sk, [key], start_after=max_key(history, sk)).select(
        sk, key, *attrs, start, end, flag, hash_col)
    if history is None:
        return opened
    closing = changes.where(F.col("change_kind") == "changed").select(
        F.col("_old_sk").alias(sk), at.alias("_close_at"))
    closed = history.join(closing, sk).withColumns({end: F.col("_close_at"), flag: F.lit(False)})
    return closed.select(*history.columns).unionByName(opened.select(*history.columns))


def scd2_merge(history: DataFrame | None, incoming: DataFrame, key: str, time_col: str,
               as_of: str | dt.datetime, sk: str = "customer_sk", **columns: str) -> DataFrame:
    """Next contents of a Type 2 history given one latest row per key (see ``scd2_changes``)."""
    changes = scd2_changes(history, incoming, key, time_col, as_of, sk, **columns)
    if history is None:
        return changes
    changes = changes.checkpoint(eager=True)
    return history.join(changes.select(sk), sk, "left_anti").select(*history.columns).unionByName(changes)


def ensure_unknown_member(dim: DataFrame | None, member: DataFrame, key: str) -> DataFrame:
    """Add the unknown member row unless a row with its key is already there, so the
    step can run any number of times."""
    if dim is None:
        return member
    missing = member.join(dim.select(key), key, "left_anti")
    if missing.isEmpty():
        return dim
    return dim.unionByName(missing.select(*dim.columns))
