"""Runs of repeated words, against a search by definition."""

from __future__ import annotations

import random

from starling.llm.runs import find_runs


def runs_by_definition(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng: random.Random) -> list[str]:
    """Made-up words that copy themselves at changing distances."""
    words = [rng.choice("aab")]
    while len(words) < 70:
        distance = rng.randint(1, min(len(words), 14))
        for _ in range(rng.randint(1, 2 * distance + 3)):
            words.append(words[-distance])
        words += rng.choices("abc", k=rng.randint(0, 2))
    return words


def test_all_runs_are_found_once(spark):
    rng = random.Random(4)
    texts = [repetitive_text(rng) for _ in range(1500)]
    texts += [list("abababaabababa"), ["x"] * 5000, ["x"] * 700 + ["y"] + ["x"] * 900, ["A", "a"] * 6, ["a"] * 11, []]
    table = spark.createDataFrame([(i, " \n".join(t), i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in find_runs(table).collect():
        words = texts[row.doc_id]
        expected = runs_by_definition(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_null_and_empty_tables(spark):
    table = spark.createDataFrame([(None, None), (1, " "), (1, " ")], "doc_id long, text string")
    assert [(len(r.runs), r.collapsed) for r in find_runs(table).collect()] == [(0, "")] * 3
    assert find_runs(table.where("false")).count() == 0
