"""Text quality by a sparse ensemble of rules.

Each text is described by a few statistics. Decision trees fitted to labelled texts supply
candidate rules, conjunctions of bounds on statistics, one for each path. A lasso logistic
regression gives most of them no weight; the rest become one Spark column expression.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.text import as_bytes, words

STATISTICS = ("size", "word_length", "capitals", "digits", "marks", "bars", "lines", "distinct_words",
              "commonest_word", "repeated_neighbours")
BYTE_KINDS = np.zeros((5, 256), np.float32)
BYTE_KINDS[0, 65:91] = 1
BYTE_KINDS[1, 48:58] = 1
BYTE_KINDS[2, [*range(33, 44), 47, *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
BYTE_KINDS[3, ord("|")] = 1
BYTE_KINDS[4, ord("\n")] = 1


def describe_texts(texts: pa.Array) -> pa.Array:
    """Shares of kinds of characters and words in each whole text; all 0 for an empty one."""
    data, offsets = as_bytes(texts)
    codes, starts, ends, at = words(data, offsets)
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, (a, b, first, last) in enumerate(zip(offsets, offsets[1:], at, at[1:])):
        if first == last:
            continue
        own = np.sort(codes[first:last])
        runs = np.diff(np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]])))
        kinds = BYTE_KINDS @ np.bincount(data[a:b], minlength=256) / (b - a)
        rows[i] = (np.log(b - a), (ends[last - 1] - starts[first] + 1) / len(own) - 1, *kinds, len(runs) / len(own),
                   runs.max() / len(own), np.mean(codes[first + 1:last] == codes[first:last - 1]) if len(own) > 1 else 0)
    return pa.StructArray.from_arrays([pa.array(x) for x in rows.T], STATISTICS)


def statistics(text: Column) -> Column:
    return F.arrow_udf(describe_texts, f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>")(text)


def tree_rules(description: str) -> set[tuple[tuple[int, str, float], ...]]:
    """Every path of the trees in a model's debug text, as sorted (statistic, sign, bound)."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < len(found[1])]
            path.append((len(found[1]), (int(found[2]), found[3], float(found[4]))))
            rules.add(tuple(sorted({step for _, step in path})))
        elif "Tree" in line:
            path = []
    return rules


def holds(rule: tuple[tuple[int, str, float], ...], values: Column) -> Column:
    """Whether a text's statistics meet all bounds of a rule."""
    bounds = [values[STATISTICS[i]] <= bound if sign == "<=" else values[STATISTICS[i]] > bound
              for i, sign, bound in rule]
    return reduce(lambda a, b: a & b, bounds)


def fit_rules(labelled: DataFrame, trees: int = 15, depth: int = 3, penalty: float = 0.0005,
              seed: int = 5) -> list[tuple[tuple, float]]:
    """Weighted rules from rows with ``stats`` and ``label`` (0 or 1); the empty rule always holds.

    Without labelled rows, every text scores 0.5; with one label only, close to that label."""
    labelled = labelled.where("label is not null and stats is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return [((), 0.0 if not counts else 5.0 if 1 in counts else -5.0)]
    vector = array_to_vector(F.array(*[F.col("stats")[name] for name in STATISTICS]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.5).fit(
        labelled.select(F.col("label").cast("double"), vector.alias("features")))
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        rate = counts[1] / sum(counts.values())
        return [((), float(np.log(rate / (1 - rate))))]
    met = array_to_vector(F.array(*[holds(rule, F.col("stats")).cast("double") for rule in rules]))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
        labelled.select(F.col("label").cast("double"), met.alias("features")))
    weights = lasso.coefficients.toArray().tolist()
    return [((), lasso.intercept), *[(rule, w) for rule, w in zip(rules, weights) if w]]


def rule_score(rules: list[tuple[tuple, float]], stats: Column) -> Column:
    """The chance, from 0 to 1, that a text with these statistics has label 1."""
    total = reduce(lambda a, b: a + b, [F.when(holds(rule, stats), weight).otherwise(0.0) if rule else F.lit(weight)
                                        for rule, weight in rules])
    return 1 / (1 + F.exp(-total))
