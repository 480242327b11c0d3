"""Language identification with a convolutional network over bytes.

A text is cut into overlapping windows of fixed length that cover all of it. Filters of
several widths slide over each window; the highest response of each filter goes to a softmax
layer over the languages. The network is trained in numpy on windows drawn from labelled
texts and applied to batches of windows inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.text import as_bytes

UNKNOWN = "und"
WINDOW = 192
PAD = 32


@dataclass
class ByteConvNet:
    """``embed`` has a vector for each byte. A column of ``filters`` is one filter over the
    vectors of neighbouring bytes, zero beyond its own width."""

    languages: list[str]
    embed: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The vectors under the widest filter at each of its places in each window."""
        vectors = self.embed[windows].reshape(len(windows), -1)
        depth = self.embed.shape[1]
        return np.lib.stride_tricks.sliding_window_view(vectors, len(self.filters), axis=1)[:, ::depth]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        patches = np.ascontiguousarray(self.patches(windows))
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(*patches.shape[:2], -1)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.softmax(self.responses(windows).max(axis=1))


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], widths=(2, 3, 4), per_width: int = 8,
          depth: int = 6, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network by stochastic gradient descent with Adam steps."""
    rng = np.random.default_rng(seed)
    count, longest = len(widths) * per_width, max(widths) * depth
    inside = np.arange(longest)[:, None] < np.repeat(widths, per_width) * depth
    net = ByteConvNet(languages, rng.normal(0, 0.5, (256, depth)).astype(np.float32),
                      (rng.normal(0, 0.3, (longest, count)) * inside).astype(np.float32),
                      rng.normal(0, 0.1, (count, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    params = [net.embed, net.filters, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = windows[rows]
            response = net.responses(x)
            at = response.argmax(axis=1)
            top = np.take_along_axis(response, at[:, None], axis=1)[:, 0]
            error = net.softmax(top)
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (top > 0)
            seen = net.patches(x)[np.arange(len(rows))[:, None], at]
            to_filters = np.einsum("nfk,nf->kf", seen, back) * inside
            to_embed = np.zeros_like(net.embed)
            under = x[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(max(widths))]
            np.add.at(to_embed, under, (back[:, :, None] * net.filters.T).reshape(*under.shape, depth))
            step += 1
            for p, g, m, s in zip(params, (to_embed, to_filters, np.maximum(top, 0).T @ error, error.sum(axis=0)),
                                  means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return net


def cut_windows(texts: pa.Array, overlap: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows over every byte of every text, and the n + 1 offsets of the texts in them.

    Neighbours share ``overlap`` bytes so that no byte sequence of a filter is missed. Ends of
    short windows are filled with spaces. An empty text gives one blank window."""
    data, offsets = as_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - overlap) // (WINDOW - overlap)))
    ends = np.concatenate([[0], np.cumsum(counts)])
    inner = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    starts = np.repeat(offsets[:-1], counts) + inner * (WINDOW - overlap)
    data = np.concatenate([data, np.full(WINDOW, PAD, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[np.minimum(starts, len(data) - WINDOW)]
    left = np.repeat(offsets[1:], counts) - starts
    short = np.flatnonzero(left < WINDOW)
    windows[short] = np.where(np.arange(WINDOW) < left[short, None], windows[short], PAD)
    return windows, ends


def fit_language_model(labelled: DataFrame, windows_per_language: int = 2500,
                       windows_per_text: int = 5) -> ByteConvNet | None:
    """Train on ``text`` and ``lang`` of the labelled rows; None when there are none.

    At most about ``windows_per_language`` windows of each language, drawn by hash from its
    different texts and from all parts of a text, reach the driver: the fit is on a bounded
    sample. Copies of a text count once, so they neither crowd out others nor hide a language."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text", F.lit(11)).alias("hash"))
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not counts:
        return None
    texts_wanted = windows_per_language / windows_per_text * 1.5
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_wanted / max(n, 1)))])
    draw = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")]).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def drawn(batches):
        for batch in batches:
            windows, ends = cut_windows(batch.column("text"))
            langs, rows = batch.column("lang").to_pylist(), {"lang": [], "bytes": []}
            for lang, a, b in zip(langs, ends[:-1], ends[1:]):
                for i in np.unique(np.linspace(a, b - 1, windows_per_text).astype(int)):
                    rows["lang"].append(lang)
                    rows["bytes"].append(windows[i].tobytes())
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("lang", pa.string()), ("bytes", pa.binary())]))

    found: pd.DataFrame = sample.mapInArrow(drawn, "lang string, bytes binary").toPandas()
    found = found.sort_values(["lang", "bytes"]).groupby("lang").sample(frac=1, random_state=3)
    found = found.groupby("lang").head(windows_per_language)
    languages = sorted(found["lang"].unique())
    windows = np.frombuffer(b"".join(found["bytes"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, found["lang"].to_numpy(str)), languages)


def language_of(text: Column, net: ByteConvNet | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text, from all its windows.

    A NULL text and one without a letter give ``und`` and 0, as does a model without data."""
    if net is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        windows, ends = cut_windows(texts)
        chances = np.concatenate([net.probabilities(windows[i:i + 64]) for i in range(0, len(windows), 64)])
        means = np.add.reduceat(chances.astype(float), ends[:-1]) / np.diff(ends)[:, None]
        best = means.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([net.languages[i] for i in best], pa.string()),
             pa.array(np.clip(means[np.arange(len(best)), best], 0, 1))], ["lang", "score"])

    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict(text)
    return F.struct(F.when(readable, found["lang"]).otherwise(UNKNOWN).alias("lang"),
                    F.when(readable, found["score"]).otherwise(0.0).alias("score"))
