"""A two-load warehouse scenario on small hand-built feeds, with results worked out by
hand: dirty text, duplicates, an unreadable time, a customer who moves, a sale on the
day of the move, an unknown product and an order without a customer.

All names, e-mail addresses and amounts below are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling.plans import gold, reports
from starling.plans.schemas import MERGE_KEYS
from starling.plans.warehouse import Warehouse
from starling.sources.raw import RAW_COLUMNS
from starling.session import configure, new_work_dir

RUN1 = dt.datetime(2024, 3, 10, 12)
RUN2 = dt.datetime(2024, 3, 20, 12)

CUSTOMERS = [
    ("C1", "Ana", "ANA@X.COM", "Santos", " sp ", "2024-01-15"),
    ("C2", "Bia", "bia@x.com", "Recife", "PE", "2024-02-01 08:00:00.123456"),
    ("C3", "Caio", "", "Natal", "RN", "2023-06-01"),
]
PRODUCTS = [
    ("P1", "Pro A", "Casa", "Cozinha", "Acme", "10,50", "20.0", "yes", "01/02/2024"),
    ("P1", "Pro A", "Casa", "Cozinha", None, "10,50", "20.0", "yes", "2024/01/05"),
]
ORDERS = [
    ("O1", "C1", "05/03/2024", " Shipped", "100,5"),
    ("O2", "C2", "2024-03-06", "delivered", "30"),
    ("O3", None, "07-03-2024 09:30:00", "cancelled", "5"),
    ("O4", "C1", "2024-01-09", "delivered", "9"),
]
ITEMS = [
    ("I1", "O1", "P1", "2", "10,00", "1.5", None, "2024-03-05"),
    ("I1", "O1", "P1", "1", "10.00", None, None, "2024-03-04"),
    ("I2", "O2", "P1", "3", "10", None, None, "2024-03-06"),
    ("I3", "O3", "P9", "1", "5", "0", None, "2024-03-07"),
    ("I4", "O4", "P1", "1", "9", "0", None, "2024-03-01"),
]
CUSTOMERS_2 = [("C1", "Ana", "ana@x.com", "Niterói", "RJ", "2024-03-15 10:00:00")]
ORDERS_2 = [("O5", "C1", "2024-03-15", "processing", "40")]
ITEMS_2 = [("I5", "O5", "P1", "4", "10", "0", None, "2024-03-15")]


def _feeds(spark, customers, products, orders, items):
    def df(name, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS[name]))
    return {"raw_customers": df("raw_customers", customers), "raw_products": df("raw_products", products),
            "raw_orders": df("raw_orders", orders), "raw_order_items": df("raw_order_items", items)}


def _snapshot(wh):
    return {t: Counter(tuple(r) for r in wh.table(t).collect()) for t in wh.tables()}


@pytest.fixture(scope="module")
def loads(spark):
    wh = Warehouse(spark, new_work_dir(spark, "scenario"))
    wh.refresh(_feeds(spark, CUSTOMERS, PRODUCTS, ORDERS, ITEMS), RUN1)
    wh.log_load(RUN1, "first")
    first = {t: wh.table(t).collect() for t in wh.tables()}
    feeds2 = _feeds(spark, CUSTOMERS + CUSTOMERS_2, PRODUCTS, ORDERS + ORDERS_2, ITEMS + ITEMS_2)
    wh.refresh(feeds2, RUN2, publish=False)
    wh.log_load(RUN2, "second")
    return wh, first, feeds2


def test_first_load(loads):
    _, first, _ = loads
    customers = {r.customer_id: r for r in first["dim_customer_scd"]}
    assert set(customers) == {"C1", "C2"}                       # C3 is outside the 90 days
    assert customers["C1"].customer_sk == 1 and customers["C1"].state == "SP"
    assert customers["C1"].effective_start == dt.datetime(2024, 1, 15)
    assert customers["C2"].customer_sk == 2 and customers["C2"].effective_start == RUN1
    (p1,) = first["dim_produto"]
    assert (p1.product_sk, p1.brand, p1.cost_price, p1.is_active) == (1, "Acme", Decimal("10.50"), "YES")
    cal = {r.tempo_sk: r for r in first["dim_tempo"]}
    assert sorted(cal) == [20240305, 20240306, 20240307]
    assert (cal[20240305].dia_semana, cal[20240305].nome_dia, cal[20240305].nome_mes) == (2, "terça", "março")
    assert {r.order_item_id for r in first["order_items_clean"]} == {"I1", "I2", "I3", "I4"}
    o1 = [r for r in first["orders_clean"] if r.order_id == "O1"][0]
    assert o1.row_hash == "ed321078edcdde7e78bb850a74fe3295e41a4a730fba3c8812358193f87331a5"
    fact = {r.order_item_id: r for r in first["fact_vendas"]}
    assert set(fact) == {"I1", "I2", "I3"}
    assert (fact["I1"].fk_tempo_sk, fact["I1"].fk_customer_sk, fact["I1"].fk_product_sk) == (20240305, 1, 1)
    assert (fact["I1"].revenue_gross, fact["I1"].revenue_net) == (Decimal("20.00"), Decimal("18.50"))
    assert fact["I1"].row_hash == "c4c4ebd5414402a17e8682fda77a3619e4f2746cd2c5ee6d6899787fa511a10b"
    assert fact["I2"].fk_customer_sk == 0 and fact["I3"].fk_customer_sk == 0
    assert fact["I3"].fk_product_sk is None and fact["I3"].revenue_net == Decimal("5.00")
    current = {r.order_item_id: r.fk_customer_sk for r in first["fact_vendas_current"]}
    assert current == {"I1": 1, "I2": 2, "I3": 0}


def test_second_load_versions_and_facts(loads):
    wh, _, _ = loads
    hist = {r.customer_sk: r for r in wh.table("dim_customer_scd").collect()}
    assert hist[1].effective_end == dt.datetime(2024, 3, 15, 10) and not hist[1].is_current
    assert hist[3].customer_id == "C1" and hist[3].is_current and hist[3].state == "RJ"
    assert hist[2].effective_start == RUN1                       # C2 unchanged
    assert wh.table("dim_tempo").count() == 11
    fact = {r.order_item_id: r for r in wh.table("fact_vendas").collect()}
    assert fact["I5"].fk_customer_sk == 3 and fact["I5"].revenue_net == Decimal("40.00")
    assert fact["I1"].fk_customer_sk == 1
    current = {r.order_item_id: r.fk_customer_sk for r in wh.table("fact_vendas_current").collect()}
    assert current["I1"] == 3
    daily = reports.daily_sales(wh.table("fact_vendas"), wh.table("dim_tempo"))
    assert daily.agg(F.sum("receita_liquida")).first()[0] == Decimal("93.50")
    by_state = reports.revenue_by_state(wh.table("fact_vendas"), wh.table("dim_tempo"), wh.table("dim_cliente"))
    assert by_state.agg(F.sum("receita_liquida")).first()[0] == Decimal("75.00")
    reconciled = reports.revenue_by_state(
        wh.table("fact_vendas"), wh.table("dim_tempo"),
        reports.state_by_version(wh.table("dim_cliente_scd"), wh.table("dim_cliente")))
    assert reconciled.agg(F.sum("receita_liquida")).first()[0] == Decimal("93.50")


def test_closed_bounds_match_both_versions_on_the_change_day(loads):
    wh, _, _ = loads
    closed = gold.fact_stage(wh.table("order_items_clean"), wh.table("orders_clean"), wh.table("dim_tempo"),
                             wh.table("dim_produto"), wh.table("dim_cliente_scd"), RUN2, 60, bounds="closed")
    assert sorted(r.fk_customer_sk for r in closed.where("order_item_id = 'I5'").collect()) == [1, 3]


def test_views_follow_later_loads_in_other_sessions(spark, loads):
    wh, _, _ = loads
    shown = reports.published(configure(spark.newSession()), wh.stored.database).collect()
    daily = reports.daily_sales(wh.table("fact_vendas"), wh.table("dim_tempo")).collect()
    states = reports.revenue_by_state(wh.table("fact_vendas"), wh.table("dim_tempo"), wh.table("dim_cliente")).collect()
    assert Counter(tuple(r)[1:] for r in shown) == Counter(
        [(r.data, None, r.receita_liquida, r.itens) for r in daily] + [(r.data, r.state, r.receita_liquida, None) for r in states])


def test_load_log_tells_what_each_load_changed(loads):
    wh, first, _ = loads
    log = {(r.as_of, r.table_name): tuple(r)[2:] for r in wh.load_log().collect()}
    assert len(log) == 2 * len(MERGE_KEYS)
    for t in MERGE_KEYS:
        before, after = (Counter(tuple(r) for r in rows) for rows in (first[t], wh.table(t).collect()))
        assert log[RUN1, t] == (before.total(), before.total(), 0)
        assert log[RUN2, t] == (after.total(), (after - before).total(), (before - after).total())
    assert not wh.log_load(RUN2, "second") and wh.load_log().count() == len(log)  # logged once
    assert wh.log_load(RUN2, "third")                                             # nothing new since
    assert sorted(tuple(r)[3:] for r in wh.load_log().collect()).count((0, 0)) >= len(MERGE_KEYS)


def test_repeating_the_second_load_changes_nothing(loads):
    wh, _, feeds2 = loads
    before = _snapshot(wh)
    folders = {t: wh.stored.folders(t) for t in MERGE_KEYS}
    wh.refresh(feeds2, RUN2)
    assert _snapshot(wh) == before
    assert {t: wh.stored.folders(t) for t in MERGE_KEYS} == folders  # nothing was written


def test_fact_partitions_follow_rows(loads):
    wh, _, _ = loads
    days = {f"fk_tempo_sk={r[0]}" for r in wh.table("fact_vendas").select("fk_tempo_sk").distinct().collect()}
    assert wh.stored.partitions("fact_vendas") == days
