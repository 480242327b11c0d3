"""Stored tables: counting what a load changed, and merging few or many changes."""

from __future__ import annotations

from collections import Counter

import pytest

from starling.session import new_work_dir
from starling.sources import tables
from starling.sources.tables import Tables

SCHEMA = "id string, note string, row_hash string, day int"


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _moved(stored, before):
    return tuple(stored.moves("t", before).first())


def test_moves_compare_whole_rows_with_repeats(spark):
    stored = Tables(spark, new_work_dir(spark, "moves"))
    stored.replace("t", _rows(spark, ("a", None, "h", 1), ("b", "x", "h", 1), ("b", "x", "h", 1)))
    assert _moved(stored, []) == (3, 0)
    first = stored.folders("t")
    stored.replace("t", _rows(spark, ("b", "x", "h", 1), ("b", "x", "h", 1), ("a", None, "h", 1)))
    assert _moved(stored, first) == (0, 0)       # same rows in another file
    stored.replace("t", _rows(spark, (None, "a", "h", 1), ("b", "x", "h", 1)))
    assert _moved(stored, first) == (1, 2)       # NULL in another column is another row; one repeat less


@pytest.mark.parametrize("few", [0, 100])
def test_merge_replaces_rows_and_keeps_the_others(spark, monkeypatch, few):
    monkeypatch.setattr(tables, "FEW_CHANGES", few)
    digest = "0f" * 32  # made up for the test, like the other hashes
    stored = Tables(spark, new_work_dir(spark, "merge"))
    stored.create("t", _rows(spark).schema, "day")
    stored.merge("t", _rows(spark, ("a", "1", digest, 1), ("b", "1", "plain", 1), ("c", "1", None, 2)), ["id"])
    kept = [f for f in stored.folders("t") if f.endswith("day=2")]
    assert stored.merge("t", _rows(spark, ("a", "2", digest.upper(), 3)), ["id"])
    assert Counter(map(tuple, stored.read("t").collect())) == Counter(
        [("a", "2", digest.upper(), 3), ("b", "1", "plain", 1), ("c", "1", None, 2)])
    assert kept and set(kept) <= set(stored.folders("t"))
    assert not stored.merge("t", _rows(spark), ["id"])
