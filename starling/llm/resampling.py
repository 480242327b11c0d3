"""Draw the documents that resemble a target set most, by importance resampling.

Words and pairs of words are hashed into a fixed number of buckets. A bucket's gain is the log of
how much more often the target set uses it than the corpus; a document's weight is its mean gain.
Weights plus Gumbel noise, drawn from a hash of the id, rank the documents: the highest are a
sample without replacement by importance weight, and reruns draw the same one.

Checksums of features are computed for whole matrices. The distinct features of a batch are
grouped by length into two-dimensional arrays of bytes; all checksums of a group advance column
by column, and the buckets are scattered back to where the features occur.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.text import as_bytes, by_size, byte_codes, mix, words
from starling.operators.keys import assign_surrogate_keys
from starling.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: Digits, letters and all bytes of characters beyond ASCII make up words.
LETTERS = byte_codes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
#: Longer features are rare and come one by one: a matrix of a few rows gains nothing.
LONGEST_COLUMN_WISE = 256


def _steps() -> np.ndarray:
    """The CRC-32 of each byte, by its eight divisions."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


STEPS = _steps()


def checksums(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of each column of a matrix; a matrix row holds one byte of every feature."""
    crc = np.full(rows.shape[1], 0xFFFFFFFF, np.uint32)
    for column in rows:
        crc = STEPS[(crc ^ column) & 0xFF] ^ crc >> 8
    return ~crc


def checksums_by_length(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each feature, all features of one length in one matrix."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        length = lengths[group[0]]
        if length > LONGEST_COLUMN_WISE:
            out[group] = [zlib.crc32(data[a:a + length]) for a in starts[group]]
        else:
            out[group] = checksums(data[np.arange(length)[:, None] + starts[group]])
    return out


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and of all pairs, and the n + 1 offsets of the texts in the words.

    A pair stands at its first word's place; a text's last word has bucket 0 and no pair."""
    data, bounds = as_bytes(texts)
    codes, starts, ends, offsets = words(data, bounds, LETTERS)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), offsets
    lengths = ends - starts
    joined = np.full(lengths.sum() + len(lengths), 32, np.uint8)  # all words, a space after each
    firsts = np.cumsum(lengths + 1) - lengths - 1
    inside = (LETTERS != 0)[data]
    joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = LOWERED[data[inside]]
    has_next = np.ones(len(codes), bool)
    has_next[offsets[1:][np.diff(offsets) > 0] - 1] = False
    left = np.flatnonzero(has_next)
    out = []
    for keys, begin, size in ((codes, firsts, lengths),
                              (mix(codes[left] + mix(codes[left + 1] + np.uint64(1))), firsts[left],
                               lengths[left] + 1 + lengths[left + 1])):
        _, example, place = np.unique(keys, return_index=True, return_inverse=True)
        found = checksums_by_length(joined, begin[example], size[example])
        out.append((found % BUCKETS).astype(np.int64)[place])
    pairs = np.zeros(len(codes), np.int64)
    pairs[left] = out[1]
    return out[0], np.where(has_next, pairs, -1), offsets


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches):
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in by_size(batch.column("text")):
                single, pairs, _ = feature_buckets(part)
                seen += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs[pairs >= 0], minlength=BUCKETS)
        full = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(seen[full])], ["bucket", "count"])

    found = texts.select("text").mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    out = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # at most one row for each bucket
        out[row["bucket"]] = row["count"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``docs`` has doc_id and text, ``target`` has text; other columns are left out. Of the documents
    with at least ``least_words`` words, ``percent`` percent are drawn and ranked from 1 by falling
    score, ties by doc_id; the others have no rank. A NULL or empty text has no features and weight
    0. A NULL id draws its noise as an empty one; rows that repeat an id share it."""
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches):
        for batch in batches:
            counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in by_size(batch.column("text")):
                single, pairs, offsets = feature_buckets(part)
                gained = np.append(0, np.cumsum(gains[single] + np.where(pairs >= 0, gains[pairs], 0)))
                total, own = np.diff(gained[offsets]), np.diff(offsets)
                counts.append(own)
                weights.append(total // np.maximum(2 * own - 1, 1))
            n_words = np.concatenate(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(np.maximum(2 * n_words - 1, 0)),
                 pa.array(np.concatenate(weights))], ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise)
              .select("*", (F.col("n_words") < least_words).alias("short"), (-F.col("score")).alias("fall")).checkpoint())
    drawn = percent * scored.where("not short").count() // 100
    ranked = assign_surrogate_keys(scored, "place", ["short", "fall", "doc_id"])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
