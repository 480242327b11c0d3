"""Operator behaviour on small hand-built tables, including NULL keys and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.operators.dedupe import latest_per_key
from starling.operators.keys import assign_surrogate_keys
from starling.operators.merge import DuplicateSourceKeys, insert_missing, upsert
from starling.operators.scd import scd2_merge
from starling.operators.sketches import heavy_hitters
from starling.plans import gold


def test_latest_per_key_breaks_ties_on_every_column(spark):
    df = spark.createDataFrame([("O1", "2024-01-01", "DELIVERED"), ("O1", "2024-01-01", "RETURNED"),
                                ("O1", None, "ZZZ"), ("O2", None, "A")], "k string, t string, s string")
    for parts in (1, 3):
        out = latest_per_key(df.repartition(parts), ["k"], ["t", "s"]).collect()
        assert {r.k: (r.t, r.s) for r in out} == {"O1": ("2024-01-01", "RETURNED"), "O2": (None, "A")}


def test_upsert_updates_changed_and_null_hashes_keeps_others(spark):
    target = spark.createDataFrame([("a", 1, "h1"), ("b", 2, None), ("c", 3, "h3"), (None, 4, "hn")],
                                   "k string, v int, row_hash string")
    source = spark.createDataFrame([("a", 10, "h1x"), ("b", 20, "h2"), ("d", 40, "h4"), (None, 50, "hm")],
                                   "k string, v int, row_hash string")
    out = sorted((r.k or "", r.v) for r in upsert(target, source, ["k"]).collect())
    # a changed, b had no hash, c untouched, d new; a NULL key never matches and is inserted
    assert out == [("", 4), ("", 50), ("a", 10), ("b", 20), ("c", 3), ("d", 40)]


def test_upsert_rejects_duplicate_source_keys(spark):
    src = spark.createDataFrame([("a", "h1"), ("a", "h2")], "k string, row_hash string")
    with pytest.raises(DuplicateSourceKeys):
        upsert(None, src, ["k"], validate=True)


def test_insert_missing_never_changes_existing_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (2, "two")], "k int, v string")
    assert sorted(tuple(r) for r in insert_missing(target, source, ["k"]).collect()) == [(1, "old"), (2, "two")]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select(F.format_string("K%05d", (F.col("id") * 7919) % 500).alias("nk"))
    a = {r.nk: r.sk for r in assign_surrogate_keys(df.repartition(1), "sk", ["nk"], 10, 3).collect()}
    b = {r.nk: r.sk for r in assign_surrogate_keys(df.repartition(7), "sk", ["nk"], 10, 5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 511))
    assert a["K00000"] == 11


def _incoming(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, state string, _t timestamp, row_hash string")


def test_scd2_a_b_a_gives_three_versions(spark):
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    h = scd2_merge(None, _incoming(spark, [("C1", "SP", t1, "a")]), "customer_id", "_t", t1)
    h = scd2_merge(h, _incoming(spark, [("C1", "RJ", t2, "b")]), "customer_id", "_t", t2)
    h = scd2_merge(h, _incoming(spark, [("C1", "SP", t3, "a")]), "customer_id", "_t", t3)
    rows = sorted(h.collect(), key=lambda r: r.customer_sk)
    assert [r.customer_sk for r in rows] == [1, 2, 3]
    assert [r.is_current for r in rows] == [False, False, True]
    assert [r.effective_end for r in rows[:2]] == [t2, t3]
    # an equal hash changes nothing
    again = scd2_merge(h, _incoming(spark, [("C1", "SP", t3, "a")]), "customer_id", "_t", t3)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in h.collect())


def test_unknown_member_is_added_once(spark):
    snap = gold.unknown_customer(spark).limit(0)
    for _ in range(3):
        snap = gold.add_unknown_customer(snap)
    assert snap.where("customer_sk = 0").count() == 1


def test_heavy_hitters_against_exact_counts(spark):
    # one value holds 30% of rows, a few hold ~2%, the rest are rare
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 3, F.lit("hot"))
         .when(F.col("id") % 50 == 3, F.lit("warm1"))
         .when(F.col("id") % 50 == 13, F.lit("warm2"))
         .otherwise(F.concat(F.lit("v"), (F.col("id") % 997).cast("string"))).alias("p")).repartition(6)
    exact = {r.p: r["count"] for r in df.groupBy("p").count().collect()}
    got = {r.p: r.approx_lines for r in heavy_hitters(df, "p", 0.01).collect()}
    n = sum(exact.values())
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got and abs(got[value] - count) <= 0.01 * count
        if count < 0.009 * n:
            assert value not in got


def test_null_safe_upsert_is_idempotent_for_rows_without_an_id(spark):
    # lines without a line id are told apart by their order
    target = spark.createDataFrame([(None, "O1", "h1"), ("I2", "O2", "h2")],
                                   "order_item_id string, order_id string, row_hash string")
    again = upsert(target, target, ["order_item_id", "order_id"], null_safe=True)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, target.collect()), key=str)
    plain = upsert(target, target, ["order_item_id", "order_id"])
    assert plain.count() == 3          # without NULL-safe keys the id-less line is inserted again
