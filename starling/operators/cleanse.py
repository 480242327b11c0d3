"""Row filters applied while cleaning raw feeds: required keys and lookback windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal read in the session zone (UTC for warehouse jobs)."""
    return F.lit(as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def cutoff(as_of: str | dt.datetime, days: int) -> dt.datetime:
    """Midnight ``days`` days before the day of ``as_of``."""
    day = as_timestamp(as_of).date() - dt.timedelta(days=days)
    return dt.datetime.combine(day, dt.time())


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def lookback(df: DataFrame, ts: str | Column, days: int | None, as_of: str | dt.datetime,
             keep_null: bool = False) -> DataFrame:
    """Keep rows whose time is at or after midnight ``days`` days before ``as_of``.

    NULL times are dropped, or counted as ``as_of`` (and so kept) with ``keep_null``.
    ``days=None`` disables the window: every parsed time is kept, and NULL times follow
    ``keep_null``. There is no upper bound, so future-dated rows pass.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    if keep_null:
        t = F.coalesce(t, ts_lit(as_of))
    if days is None:
        return df.where(t.isNotNull())
    return df.where(t >= ts_lit(cutoff(as_of, days)))
