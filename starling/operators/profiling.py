"""Profiling operators for landed feeds: counts, frequencies, duplicate keys, top-k,
previews and foreign-key checks. All are aggregations or joins; nothing is collected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (every row counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def value_counts(df: DataFrame, col: str | Column, out: str = "n") -> DataFrame:
    """Frequency of each exact value (NULL is a value of its own)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def duplicate_keys(df: DataFrame, keys: list[str], out: str = "n") -> DataFrame:
    """Keys (NULLs excluded) seen more than once, with their row counts."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
              .where(F.col(out) > 1))


def top_k(df: DataFrame, by: str, k: int, tie_break: list[Column | str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break``. Spark plans
    this as a per-partition top-k followed by a merge, never a full sort."""
    return df.orderBy(F.desc(by), *tie_break).limit(k)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` unmodified rows."""
    return df.limit(n)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, check_name: str) -> DataFrame:
    """Non-NULL foreign-key values of ``child`` missing from ``parent``'s key, with the
    number of referencing rows. The child side is counted per value first, so a value
    referenced by a large share of rows is combined before the anti-join."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("n"))
    domain = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_pk")).distinct()
    missing = counts.join(domain, counts["missing_value"] == domain["_pk"], "left_anti")
    return missing.select(F.lit(check_name).alias("check_name"), "missing_value", "n")


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """The set of non-NULL values of ``col`` (a foreign-key domain), kept distributed."""
    return df.where(F.col(col).isNotNull()).select(col).distinct()
