"""Swapping natural keys for surrogate keys, including the point-in-time (as-of) lookup
against a Type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str,
               sk: str, out: str, default: int | None = None) -> DataFrame:
    """Left-join ``dim`` on its natural key and add its surrogate key as ``out``. A miss
    (or a NULL fact key) gives NULL, or ``default`` when given. ``dim`` must hold one row
    per natural key."""
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = dim.select(F.col(dim_key).alias("_lk_key"), F.col(sk).alias("_lk_sk"))
    j = fact.join(d, fk == F.col("_lk_key"), "left")
    value = F.col("_lk_sk") if default is None else F.coalesce(F.col("_lk_sk"), F.lit(default))
    return j.withColumn(out, value.cast("long")).drop("_lk_key", "_lk_sk")


def lookup_as_of(fact: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
                 at: str, sk: str, out: str, start: str = "effective_start",
                 end: str = "effective_end", bounds: str = "half_open",
                 default: int | None = 0, matched_col: str | None = None) -> DataFrame:
    """Point-in-time lookup: the version of the fact's key whose validity, cut to dates,
    contains the fact's date ``at``.

    ``bounds='half_open'`` matches ``date(start) <= at < date(end)``, so on a change
    day the newer version wins and each fact row matches at most one version of a
    contiguous history. ``'closed'`` matches ``date(start) <= at <= date(end)``: a row
    on a change day then matches both versions and appears once per match.

    The join is an equi-join on the key with the date range as a residual condition,
    so Spark plans a hash or sort-merge join, never a nested loop. A miss gives
    ``default``.
    """
    v = versions.select(F.col(version_key).alias("_v_key"), F.col(sk).alias("_v_sk"),
                        F.to_date(F.col(start)).alias("_v_from"),
                        F.to_date(F.col(end)).alias("_v_to"))
    d = F.col(at)
    upper = d < F.col("_v_to") if bounds == "half_open" else d <= F.col("_v_to")
    if bounds not in ("half_open", "closed"):
        raise ValueError(f"unknown bounds {bounds!r}")
    cond = (F.col(fact_key) == F.col("_v_key")) & (F.col("_v_from") <= d) & upper
    j = fact.join(v, cond, "left")
    value = F.col("_v_sk") if default is None else F.coalesce(F.col("_v_sk"), F.lit(default))
    j = j.withColumn(out, value.cast("long"))
    if matched_col:
        j = j.withColumn(matched_col, F.col("_v_sk").isNotNull())
    return j.drop("_v_key", "_v_sk", "_v_from", "_v_to")
