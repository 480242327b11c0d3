"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Every frequent word has vectors of its own: two as context, one for each place before the next
word, and one as the next word. Frequent words are split into groups of similar frequency. The
model first predicts the next word's group and then the word within it, so that products with few
vectors normalise it exactly, however large the vocabulary. Rare words share one more group, in
which a word has its discounted relative frequency and one event stands for every word unseen in
training. The chances of all events add up to 1.

Each task trains on all tokens of its own texts; Spark averages what the tasks learnt. A word is
frequent from sqrt(N) / 16 occurrences among N tokens. The vocabulary so grows with the corpus, but
never beyond 16 * sqrt(N) words, and only these and a fixed number of word counts reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.text import as_bytes, words
from starling.session import ensure_checkpoint_dir

DEPTH = 16
HEAD_WORDS = 100_000
STEP, NOISE, RATE = 1024, 64, 0.05
BLOCK, SLICE = 1 << 16, 1 << 10
END = np.uint64(0x5BD1E9955BD1E995)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of all texts, each text closed by END, and the texts' offsets in them."""
    codes, _, _, offsets = words(*as_bytes(texts))
    return np.insert(codes, offsets[1:], END), offsets + np.arange(len(offsets))


@dataclass
class WordTable:
    """Fingerprints in order, with a value for each."""

    codes: np.ndarray
    values: np.ndarray

    def look_up(self, codes: np.ndarray, default) -> np.ndarray:
        if not len(self.codes):
            return np.full(len(codes), default)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], default)


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` (fingerprint) and ``count`` over all training texts, ends included."""
    def count(batches):
        for batch in batches:
            codes, counts = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["word", "count"])

    found = training.select("text").mapInArrow(count, "word long, count long")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def contexts(own: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token and the one before that; a text starts after two ENDs (word 0)."""
    start = np.zeros(len(own), bool)
    start[offsets[:-1]] = True
    return np.where(start, 0, np.roll(own, 1)), np.where(start | np.roll(start, 1), 0, np.roll(own, 2))


def log_sum(logits: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of each row's exponentials; overwrites ``logits``."""
    top = logits.max(axis=1)
    logits -= top[:, None]
    return top + np.log(np.exp(logits, out=logits).sum(axis=1))


class Model:
    """Vectors of ``n`` frequent words, numbered by falling frequency, and of their groups.

    Number ``n`` stands for all rare words. The last component of a next word's or group's vector
    is its bias, which starts at the logarithm of its frequency."""

    def __init__(self, n: int, vectors: np.ndarray):
        self.n, self.vectors, self.size = n, vectors, math.isqrt(n - 1) + 1
        self.starts = np.cumsum([0, n + 1, n + 1, n])
        self.first, self.second, self.word, self.group = np.split(vectors, self.starts[1:])

    @classmethod
    def untrained(cls, counts: np.ndarray, rare: int) -> Model:
        n, size = len(counts), math.isqrt(len(counts) - 1) + 1
        grouped = np.append(np.add.reduceat(counts, np.arange(0, n, size)), rare + 0.5)
        vectors = np.random.default_rng(9).normal(0, 0.1, (3 * n + 2 + len(grouped), DEPTH + 1)).astype(np.float32)
        model = cls(n, vectors)
        model.first[:, -1], model.second[:, -1] = 1, 0
        model.word[:, -1], model.group[:, -1] = np.log(counts / counts.sum()), np.log(grouped / grouped.sum())
        return model

    def group_of(self, own: np.ndarray) -> np.ndarray:
        return np.where(own == self.n, len(self.group) - 1, own // self.size)

    def log_chances(self, own: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's chance after its two context words."""
        out = np.empty(len(own))
        for at in range(0, len(own), BLOCK):
            part = slice(at, at + BLOCK)
            context, group = self.first.take(one[part], axis=0) + self.second.take(two[part], axis=0), self.group_of(own[part])
            value = np.empty(len(group), np.float32)
            for low in range(0, len(group), SLICE):
                rows = slice(low, low + SLICE)
                logits = context[rows] @ self.group.T
                value[rows] = logits[np.arange(len(logits)), group[rows]]
                value[rows] -= log_sum(logits)
            order = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[order], np.arange(len(self.group)))
            for number, rows in enumerate(np.split(order, bounds[1:])[:-1]):
                if len(rows):
                    low = number * self.size
                    logits = context.take(rows, axis=0) @ self.word[low:low + self.size].T
                    value[rows] += logits[np.arange(len(rows)), own[part][rows] - low]
                    value[rows] -= log_sum(logits)
            out[part] = value
        return out


class Training:
    """Noise-contrastive estimation: tell observed next words, and groups, from drawn ones."""

    def __init__(self, model: Model):
        self.model = Model(model.n, model.vectors.copy())
        self.squares = np.ones_like(model.vectors)
        self.touched = np.zeros(len(model.vectors), np.int64)
        self.noise = [(start, table[:, -1].copy(), np.cumsum(np.exp(table[:, -1], dtype=float)))
                      for start, table in zip(model.starts[2:], (model.word, model.group))]
        self.random = np.random.default_rng(5)

    def descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        order = np.argsort(rows)
        rows = rows[order]
        bounds = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1], [True]]))
        total, rows = np.add.reduceat(gradients.take(order, axis=0), bounds[:-1]), rows[bounds[:-1]]
        squares = self.squares.take(rows, axis=0) + total * total
        self.squares[rows] = squares
        total *= RATE
        total /= np.sqrt(squares, out=squares)
        self.model.vectors[rows] -= total
        self.touched[rows] += bounds[1:] - bounds[:-1]

    def contrast(self, context: np.ndarray, seen: np.ndarray, start: int, log_noise: np.ndarray, drawn_by: np.ndarray) -> np.ndarray:
        """Move the seen and the drawn vectors; return the gradient for each context."""
        drawn = np.minimum(np.searchsorted(drawn_by, self.random.random(NOISE) * drawn_by[-1]), len(drawn_by) - 1)
        near, far = (self.model.vectors.take(start + x, axis=0) for x in (seen, drawn))
        offset = np.float32(math.log(NOISE))
        missed = -1 / (1 + np.exp(np.einsum("nd,nd->n", context, near) - offset - log_noise[seen]))
        against = -far
        against[:, -1] += offset + log_noise[drawn]
        taken = context @ against.T
        np.exp(taken, out=taken)
        taken += 1
        np.reciprocal(taken, out=taken)
        self.descend(start + np.concatenate([seen, drawn]), np.concatenate([missed[:, None] * context, taken.T @ context]))
        return missed[:, None] * near + taken @ far

    def learn(self, own: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        model, group = self.model, self.model.group_of(own)
        for at in range(0, len(own), STEP):
            part = slice(at, at + STEP)
            context = model.first.take(one[part], axis=0) + model.second.take(two[part], axis=0)
            frequent = np.flatnonzero(own[part] < model.n)
            back = self.contrast(context, group[part], *self.noise[1])
            if len(frequent):
                back[frequent] += self.contrast(context[frequent], own[part][frequent], *self.noise[0])
            back[:, -1] = 0
            self.descend(np.concatenate([one[part], model.starts[1] + two[part]]), np.concatenate([back, back]))


def train(training: DataFrame, vocabulary: WordTable, model: Model) -> Model:
    """Train on all texts; each vector becomes the mean over tasks, weighted by how often they moved it."""
    names = [f"x{i}" for i in range(DEPTH + 1)]

    def learn(batches):
        task = Training(model)
        for batch in batches:
            codes, offsets = tokens(batch.column("text"))
            own = vocabulary.look_up(codes, model.n)
            task.learn(own, *contexts(own, offsets))
        rows = np.flatnonzero(task.touched)
        columns = [rows, task.touched[rows], *task.model.vectors[rows].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["row", "moves", *names])

    learnt = training.select("text").mapInArrow(learn, "row long, moves long, " + ", ".join(f"{x} float" for x in names))
    means = learnt.groupBy("row").agg(*[(F.sum(F.col(x) * F.col("moves")) / F.sum("moves")).cast("float").alias(x) for x in names])
    means, vectors = means.toArrow(), model.vectors.copy()
    vectors[means["row"].to_numpy()] = np.column_stack([means[x].to_numpy() for x in names])
    return Model(model.n, vectors)


def common_words(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts by falling count: the end, words that occur ``least`` times, and
    the most frequent others as long as there are at most HEAD_WORDS.

    A histogram of counts tells where to stop, so that only chosen words reach the driver."""
    level = F.floor(F.log2("count") * 16)
    stop, held = math.inf, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row[1]
        if held > HEAD_WORDS:
            break
        stop = row[0]
    chosen = (F.col("count") >= least) | (F.col("word") == int(END.view(np.int64)))
    head = counts.where(chosen | (level >= stop) if stop < math.inf else chosen).toPandas()
    head = head.sort_values(["count", "word"], ascending=[False, True])
    return head["word"].to_numpy(np.int64).view(np.uint64), head["count"].to_numpy(np.int64)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 chances of whole texts under the model and under add-one word frequencies.

    ``docs`` has doc_id and text. Returns doc_id, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score and score. A NULL text counts as empty. Without
    training texts every token is the one unseen event, whose chance is 1."""
    ensure_checkpoint_dir(docs.sparkSession)
    counts = word_counts(training).checkpoint()
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1),
        F.count_if(F.col("count") == 2)).first()
    codes, often = common_words(counts, math.sqrt(total) / 16)
    frequent = (often >= math.sqrt(total) / 16) & (codes != END)
    chosen = np.concatenate([codes[codes == END], codes[frequent]])
    order, rank = np.argsort(chosen), np.argsort(codes)
    vocabulary, known = WordTable(chosen[order], order), WordTable(codes[rank], often[rank])
    n, own_counts = len(chosen), known.look_up(chosen, 0)
    shared, members = total - int(own_counts.sum()), distinct - n
    model = train(training, vocabulary, Model.untrained(own_counts, shared)) if total else None

    discount = (once + 0.5) / (once + 2 * twice + 1)
    unseen = math.log10(discount * members / shared) if members else 0.0

    def score(batches):
        for batch in batches:
            codes, offsets = tokens(batch.column("text"))
            own, count = vocabulary.look_up(codes, n), known.look_up(codes, 0)
            value = model.log_chances(own, *contexts(own, offsets)) / math.log(10) if model else np.zeros(len(own))
            common = (own == n) & (count > 0)
            value[common] += np.log10((count[common] - discount) / max(shared, 1))
            rare = count == 0
            sums = [np.add.reduceat(x, offsets[:-1]) for x in (~rare * 1, np.log10(count + 1.0), value)]
            ends = np.concatenate([[0], np.cumsum(rare)])[offsets]
            tail = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), *map(pa.array, sums), tail],
                ["doc_id", "n_tokens", "n_known", "base", "value", "tail"])

    found = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base double, value double, tail array<long>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    seen = F.col("count").isNotNull()
    rest = (found.select("row", F.explode("tail").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("count").alias("more"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("more_base"),
                 F.sum(F.when(seen, F.log10((F.col("count") - discount) / max(shared, 1))).otherwise(unseen)).alias("more_value")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return found.join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        plus("value", "more_value").alias("score"))
