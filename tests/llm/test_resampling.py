"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from starling.llm.resampling import resample


def buckets(text: str | None) -> list[int]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(f.encode()) % 10_000 for f in features]


def drawn_plainly(docs: list[tuple], target: list[str]) -> set[tuple]:
    corpus, wanted = (Counter(b for text in texts for b in buckets(text)) for texts in ([d[1] for d in docs], target))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in docs:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
    long = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(long[:25 * len(long) // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_equals_a_plain_computation(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    target = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    odd = [(-1, None), (-2, ""), (-3, "..."), (-4, "One"), (-5, "Ä-ö " * 30), (-6, "z" * 70_000 + " " + "q9 " * 25)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    plain = drawn_plainly([tuple(r) for r in table.collect()], [r.text for r in target.collect()])
    assert {tuple(r) for r in resample(table, target).collect()} == plain


@pytest.mark.parametrize("rows", [[], [(None, "a b " * 20, 1), (1, "a b " * 20, 1), (1, "a b " * 20, 1), (2, "c", 1)]])
def test_odd_tables(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for target in (table, table.where("false")):
        found = resample(table, target, percent=50).collect()
        assert len(found) == len(rows)
        assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, len(rows) // 3 + 1))
