"""Merges and streams on inputs whose keys repeat or whose feeds are folders (made up here)."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.operators.merge import changed_rows
from starling.plans import gold, silver
from starling.plans.schemas import table_schema
from starling.plans.warehouse import Warehouse
from starling.session import new_work_dir
from starling.sources.raw import raw_schema
from starling.streaming.feeds import feed_stream, run_to_end

SCHEMA = "line string, order_id string, row_hash string"


def test_lines_without_an_id_are_not_multiplied(spark):
    stored = spark.createDataFrame([(None, "O1", h) for h in "abc"] + [("L1", "O2", "x")], SCHEMA)
    keys = ["line", "order_id"]
    assert changed_rows(stored, stored, keys, null_safe=True).count() == 0
    one = spark.createDataFrame([(None, "O1", h) for h in "abd"] + [("L1", "O2", "x")], SCHEMA)
    assert sorted(r.row_hash for r in changed_rows(stored, one, keys, null_safe=True).collect()) == ["a", "b", "d"]


def test_stream_reads_a_feed_stored_as_a_folder(spark, tmp_path):
    schema = raw_schema("raw_orders")
    rows = [tuple(f"{f.name}{i}" for f in schema) for i in range(6)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "in/raw_orders.parquet"))
    stream = feed_stream(spark, str(tmp_path / "in"), "raw_orders")
    run_to_end(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


FACTS = "order_id string, order_item_id string, fk_tempo_sk int, row_hash string"


def _after(spark, stored, loaded):
    """(order, line, hash) of the fact rows that a second load leaves."""
    names = table_schema("fact_vendas")
    def rows(values):
        facts = spark.createDataFrame(values, FACTS)
        return facts.select(*[F.col(f.name) if f.name in facts.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in names])
    wh = Warehouse(spark, new_work_dir(spark, "fact_merge"))
    wh.upsert("fact_vendas", rows(stored))
    wh.upsert("fact_vendas", rows(loaded))
    folders = wh.stored.folders("fact_vendas")
    wh.upsert("fact_vendas", rows(loaded))
    assert wh.stored.folders("fact_vendas") == folders  # a repeated load writes nothing
    return sorted((r.order_id, r.order_item_id or "", r.row_hash) for r in wh.table("fact_vendas").collect())


def test_line_that_gains_an_id_is_not_counted_twice(spark):
    stored = [("O1", None, 1, "a"), ("O1", None, 1, "b"), ("O2", None, 1, "c")]
    assert _after(spark, stored, [("O1", None, 1, "a"), ("O1", "L2", 1, "d")]) == [("O1", "", "a"), ("O1", "L2", "d"), ("O2", "", "c")]


def test_line_that_changes_order_leaves_the_old_one(spark):
    assert _after(spark, [("O1", "L1", 1, "a"), ("O3", "L3", 1, "c")], [("O2", "L1", 2, "b")]) == [("O2", "L1", "b"), ("O3", "L3", "c")]


def test_equal_lines_without_an_id_are_counted(spark):
    assert _after(spark, [("O1", None, 1, "a")] * 3, [("O1", None, 1, "a")] * 2) == [("O1", "", "a")] * 2


def test_derived_columns_follow_from_what_is_merged(spark):
    """Rows without their hash are merged as rows with it, and get it when they are stored."""
    def orders(*values):
        typed = spark.createDataFrame(values, "order_id string, day string, order_status string")
        return typed.select("order_id", F.lit("C1").alias("customer_id"), F.to_date("day").alias("order_date"), "order_status",
                            F.lit(1).cast("decimal(18,2)").alias("total_amount"))
    derived = {"row_hash": silver.orders_hash()}
    first = orders(("O1", "2025-01-01", "NEW"), ("O2", "2025-01-01", "NEW"))
    second = orders(("O1", "2025-01-02", "SENT"), ("O2", "2025-01-01", "NEW"), ("O3", "2025-01-03", "NEW"))
    left, right = (Warehouse(spark, new_work_dir(spark, "derived")) for _ in range(2))
    for rows in (first, second):
        left.upsert("orders_clean", rows, derived)
        right.upsert("orders_clean", rows.withColumns(derived))
    stored = sorted(left.table("orders_clean").collect())
    assert stored == sorted(right.table("orders_clean").collect()) and [r.order_status for r in stored] == ["SENT", "NEW", "NEW"]
    assert all(len(r.row_hash) == 64 for r in stored)
    assert not left.upsert("orders_clean", second, derived)


def test_customers_are_looked_up_for_orders_not_for_lines(spark):
    empty = {t: spark.createDataFrame([], table_schema(t)).checkpoint() for t in
             ("order_items_clean", "orders_clean", "dim_tempo", "dim_produto", "dim_cliente_scd")}
    plan = gold.fact_stage(*empty.values(), days=None)._jdf.queryExecution().analyzed().toString()
    lookup = plan[plan.index("(customer_id#"):]  # the condition of the lookup and what it reads
    assert "_v_from" in lookup and "order_item_id" not in lookup
