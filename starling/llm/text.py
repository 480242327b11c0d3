"""Whole texts as numpy arrays: bytes, word fingerprints and word shingles.

These helpers run inside Spark tasks on Arrow batches. Words are runs of bytes other than
space and ``\\t \\n \\v \\f \\r``, with A-Z lower-cased; a NULL text counts as empty. Working
memory is bounded by the batch plus a fixed block, whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\x0b\x0c\r"


def byte_codes(separators: bytes = SPACES, fold_case: bool = True) -> np.ndarray:
    """A random odd number for each byte, 0 for those between words; A-Z may count as a-z."""
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        codes[list(range(65, 91))] = codes[list(range(97, 123))]
    codes[list(separators)] = 0
    return codes


FOLDED = byte_codes()
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK)
        inverse = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
        for name, base in (("up", MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the n + 1 offsets of the texts in it."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def by_size(texts: pa.Array, most: int = 4 * BLOCK) -> Iterator[pa.Array]:
    """The texts in slices of at most about ``most`` bytes; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield texts.slice(first, last - first)
        first = last


def words(data: np.ndarray, offsets: np.ndarray,
          codes_of: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, start and end of every word, and the n + 1 offsets of the texts in them.

    ``codes_of`` (see ``byte_codes``) says which bytes separate words and which count as equal."""
    inside = (codes_of != 0)[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[last] = inside[last]
    ends = np.flatnonzero(closes) + 1
    codes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        low, high = starts[i], ends[j - 1]
        up, down = _powers_to(high - low)
        sums = np.add.reduceat(codes_of[data[low:high]] * up[:high - low], starts[i:j] - low)
        codes[i:j] = mix(sums * down[starts[i:j] - low])
        i = j
    return codes, starts, ends, np.searchsorted(starts, offsets)


def shingles(codes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every k words in a row, and the offsets of the texts in them.

    A text of 1 to k - 1 words gives one shingle, its whole sequence; an empty one none."""
    counts = np.diff(offsets)
    made = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], made)
    padded = np.concatenate([codes, np.zeros(k, np.uint64)])
    limit = np.repeat(offsets[1:], made)
    out = np.zeros(len(at), np.uint64)
    for j in range(k):
        out = mix(out + np.where(at + j < limit, padded[at + j], np.uint64(0)) + np.uint64(j + 1))
    return out, ends


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text."""
    codes, _, _, offsets = words(*as_bytes(texts))
    found, ends = shingles(codes, offsets, k)
    return [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:])]
