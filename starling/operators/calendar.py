"""Calendar generation: bounds, a gap-free day spine and calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FIRST_DAY = "2019-01-01"
DEFAULT_LAST_DAY = "2030-12-31"

# Lower-case Portuguese month names, January to December.
MONTH_NAMES = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho",
               "agosto", "setembro", "outubro", "novembro", "dezembro"]
# Lower-case Portuguese weekday names, Monday to Sunday.
DAY_NAMES = ["segunda", "terça", "quarta", "quinta", "sexta", "sábado", "domingo"]


def date_bounds(df: DataFrame, col: str, first_default: str = DEFAULT_FIRST_DAY,
                last_default: str = DEFAULT_LAST_DAY) -> DataFrame:
    """One row (lo, hi): the minimum and maximum of ``col``, or the defaults when there
    are no dates. A global aggregate with map-side partial min/max."""
    return df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).select(
        F.coalesce(F.col("lo"), F.lit(first_default).cast("date")).alias("lo"),
        F.coalesce(F.col("hi"), F.lit(last_default).cast("date")).alias("hi"))


def date_spine(bounds: DataFrame, out: str = "data") -> DataFrame:
    """One row per day from ``lo`` to ``hi``, both included. The row count is the
    number of days in the range, independent of the data volume."""
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(out))


def calendar_attributes(days: DataFrame, col: str = "data") -> DataFrame:
    """Calendar columns for each date: ``tempo_sk`` and ``date_id`` as ``yyyyMMdd``,
    year, quarter, month, day, weekday (Monday 1 .. Sunday 7) and Portuguese names."""
    d = F.col(col)
    key = F.date_format(d, "yyyyMMdd").cast("int")
    weekday = (F.weekday(d) + 1).cast("int")
    return days.select(
        key.alias("tempo_sk"), key.alias("date_id"), d.alias("data"),
        F.year(d).cast("int").alias("ano"), F.quarter(d).cast("int").alias("trimestre"),
        F.month(d).cast("int").alias("mes"), F.dayofmonth(d).cast("int").alias("dia"),
        weekday.alias("dia_semana"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)).alias("nome_mes"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), weekday).alias("nome_dia"))
