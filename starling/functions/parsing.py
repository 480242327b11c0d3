"""Reading dirty text columns into typed values, all as JVM-side column expressions.

Times arrive in eight layouts. A value is read with the first layout that matches the
whole text with zero-padded fields and gives a real calendar date; anything else
(unpadded fields, a leading space, a ``T`` separator, fractional seconds, 31 February)
reads as NULL. The layouts have disjoint shapes, so each value is matched against one
regular expression and parsed at most once instead of trying all eight parsers.

Money and quantities arrive as text with a dot or a comma as decimal mark. A comma
becomes a dot and the text is cast to DECIMAL(18,2), rounding half up; text that still
does not read (``1.234,56``, ``""``, ``n/a``, ``-``) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The eight accepted time layouts, in the order they are tried, each with the
# regular expression for its exact shape.
TIME_FORMATS: list[tuple[str, str]] = [
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy/MM/dd HH:mm:ss", r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("dd/MM/yyyy HH:mm:ss", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("dd-MM-yyyy HH:mm:ss", r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
]

MONEY_TYPE = DecimalType(18, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, formats: list[tuple[str, str]] | None = None) -> Column:
    """TIMESTAMP read with the first matching layout, else NULL."""
    c = _col(c)
    expr = None
    for fmt, shape in formats or TIME_FORMATS:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr.otherwise(F.lit(None).cast("timestamp"))


def time_outcome(c: str | Column, formats: list[tuple[str, str]] | None = None) -> Column:
    """Which layout reads the value: the layout text, ``null_input`` or ``unparsed``."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit("null_input"))
    for fmt, shape in formats or TIME_FORMATS:
        expr = expr.when(c.rlike(shape) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.lit(fmt))
    return expr.otherwise(F.lit("unparsed"))


def parse_money(c: str | Column, on_error: str = "null") -> Column:
    """DECIMAL(18,2) from money text with a dot or comma decimal mark.

    ``on_error='null'`` turns unreadable text into NULL; ``'raise'`` fails the job on it.
    """
    text = F.regexp_replace(_col(c), ",", ".")
    if on_error == "raise":
        return text.cast(MONEY_TYPE)
    return text.try_cast(MONEY_TYPE)


def money_outcome(c: str | Column) -> Column:
    """``null_input``, ``plain`` (reads as is), ``comma`` (reads once commas become dots)
    or ``unreadable``."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("null_input"))
            .when(c.try_cast(MONEY_TYPE).isNotNull(), F.lit("plain"))
            .when(parse_money(c).isNotNull(), F.lit("comma"))
            .otherwise(F.lit("unreadable")))


def upper_trim(c: str | Column) -> Column:
    """Upper case with surrounding spaces removed (spaces only; no Unicode folding)."""
    return F.trim(F.upper(_col(c)))
