"""Row fingerprints for change detection.

A fingerprint is the lower-hex SHA-256 of the tracked columns rendered as text and
joined with ``||``. Rendering is fixed so that the same values always give the same
hash: NULL text and times become the empty string, NULL numbers become zero at the
column's scale (``0.00``, ``0.0000``, ``0``), timestamps render as
``yyyy-MM-dd HH:mm:ss`` in UTC, dates as ``yyyy-MM-dd`` and booleans as
``true``/``false``. The separator is not escaped, so this is a change detector, not a
unique encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "||"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_part(c: str | Column) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def decimal_part(c: str | Column, scale: int = 2) -> Column:
    zero = "0." + "0" * scale if scale else "0"
    return F.coalesce(_col(c).cast("string"), F.lit(zero))


def key_part(c: str | Column) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("0"))


def timestamp_part(c: str | Column) -> Column:
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def date_part(c: str | Column) -> Column:
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(""))


def bool_part(c: str | Column) -> Column:
    return F.when(_col(c), F.lit("true")).otherwise(F.lit("false"))


def optional_part(c: str | Column) -> Column:
    """A part left out entirely when NULL (not rendered as empty)."""
    return _col(c).cast("string")


def row_hash(*parts: Column) -> Column:
    """SHA-256 hex of the rendered parts joined by ``||``."""
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def pack_hashes(df: DataFrame, hash_col: str = "row_hash") -> DataFrame:
    """Hold fingerprints as 32 bytes instead of 64 digits while their rows are shuffled. Other
    text in the column stays as it is."""
    is_hash = F.col(hash_col).rlike("^[0-9a-f]{64}$")
    return df.withColumns({"_digest": F.when(is_hash, F.unhex(hash_col)), hash_col: F.when(~is_hash, F.col(hash_col))})


def unpack_hashes(df: DataFrame, hash_col: str = "row_hash") -> DataFrame:
    return df.withColumn(hash_col, F.coalesce(F.lower(F.hex("_digest")), hash_col)).drop("_digest")


def row_codes(columns: list[str]) -> list[Column]:
    """Two numbers of 64 bits that tell whole rows apart. NULL differs from any value."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"_code{seed}") for seed in (0, 1)]
