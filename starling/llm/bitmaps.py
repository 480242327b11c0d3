"""Sets of hashed values as bitmaps of a fixed size, built on the executors.

A bitmap tells for certain that a value is not in the set; it may claim one that isn't. Its
size doesn't depend on the number of values, so it can be sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def bitmap_of(values: DataFrame, column: Column, bits: int = BITS) -> np.ndarray:
    """A set bit for the leading ``bits`` bits of each 64-bit hash in ``column``; two MB for 24."""
    cell = F.shiftrightunsigned(column, 64 - bits) + 1
    parts = (values.groupBy(F.bitmap_bucket_number(cell).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect())
    out = np.zeros(2**bits // 8, np.uint8)
    for row in parts:
        part = np.frombuffer(row["bits"], np.uint8)
        out[(row["part"] - 1) * len(part):row["part"] * len(part)] = part
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the set."""
    bits = len(bitmap).bit_length() + 2
    cell = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return (bitmap[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
