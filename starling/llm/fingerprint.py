"""Document fingerprints by one-permutation MinHash, in a few bits per bin.

Each shingle of a text is hashed once. The hash picks a bin, and a bin keeps its smallest hash.
Empty bins copy a full one that random draws, alike for all texts, lead to first. Only the low
bits are stored; the likeness of two texts is the share of equal bins, less what equal bits by
chance would add.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starling.llm.text import as_bytes, mix, shingles, words

BINS = 512
BITS = 4
TEXTS_AT_ONCE = 500
NOTHING = np.uint64(2**64 - 1)


def bin_minima(found: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of each text, with empty bins filled."""
    count = len(ends) - 1
    rows = np.repeat(np.arange(count), np.diff(ends))
    bins = (found >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    minima = np.full((count, BINS), NOTHING)
    np.minimum.at(minima.reshape(-1), rows * BINS + bins, found)
    row, column = np.nonzero((minima == NOTHING) & (np.diff(ends) > 0)[:, None])
    filled, draw = minima.copy(), 0
    while len(row):
        draw += 1
        donor = mix(column.astype(np.uint64) + np.uint64(BINS * draw)) % np.uint64(BINS)
        value = minima[row, donor.astype(np.int64)]
        full = value != NOTHING
        filled[row[full], column[full]] = value[full]
        row, column = row[~full], column[~full]
    return filled


def fingerprints(texts: pa.Array, k: int = 5) -> list[str]:
    """One hexadecimal string for each whole text, from its shingles of k words.

    Texts with the same words have the same fingerprint; one without words has an empty one."""
    out = []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        codes, _, _, offsets = words(*as_bytes(texts[first:first + TEXTS_AT_ONCE]))
        found, ends = shingles(codes, offsets, k)
        low = (mix(bin_minima(found, ends)) & np.uint64(2**BITS - 1)).astype(np.uint8)
        packed = low[:, ::2] << 4 | low[:, 1::2]
        out += [row.tobytes().hex() if b > a else "" for row, a, b in zip(packed, ends, ends[1:])]
    return out


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """The estimated Jaccard similarity, 0 to 1, of the texts behind each pair of fingerprints.

    Two empty fingerprints are alike, an empty one and another are not."""
    out = np.array([float(a == b) for a, b in zip(left, right)])
    both = [i for i, (a, b) in enumerate(zip(left, right)) if a and b]
    if both:
        a, b = (np.frombuffer("".join(side[i] for i in both).encode(), np.uint8).reshape(-1, BINS) for side in (left, right))
        chance = 2.0**-BITS
        out[both] = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return out
