"""Whole jobs on the small data set, checked against brute-force versions, exact round
trips, invariants, or held-out quality where no exact answer exists."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from starling.plans import jobs, replay, silver
from starling.plans.warehouse import Warehouse
from starling.session import new_work_dir
from starling.sources.raw import read_raw
from starling.streaming import jobs as streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_one_pass_history_equals_daily_merges(spark, small_dir):
    raw = read_raw(spark, small_dir, "raw_customers")
    first, last = dt.date(2025, 12, 24), dt.date(2025, 12, 31)
    stored = replay.replay_customer_history(Warehouse(spark, new_work_dir(spark, "replay")), raw, first, last)
    assert _rows(stored) == _rows(replay.customer_history_from_batches(raw, first, last))


def test_history_has_one_current_version_and_unique_keys(spark, small_dir):
    h = jobs.dim_customer_scd_two_runs(spark, small_dir)
    assert h.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0
    assert h.select("customer_sk").distinct().count() == h.count()
    assert h.where("customer_sk <= 0").count() == 0


def test_second_load_keeps_first_load_keys(spark, small_dir):
    wh = Warehouse(spark, new_work_dir(spark, "keys"))
    raw = read_raw(spark, small_dir, "raw_products")
    wh.load_products(replay.arrived_before(raw, "last_update", jobs.FIRST_LOAD_PRODUCTS_BEFORE))
    wh.load_product_dim()
    before = {r.nk_product_id: r.product_sk for r in wh.table("dim_produto").collect()}
    wh.load_products(raw)
    wh.load_product_dim()
    after = {r.nk_product_id: r.product_sk for r in wh.table("dim_produto").collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)


def test_fact_keys_unique_and_daily_report_reconciles(spark, small_dir):
    fact = jobs.fact_vendas(spark, small_dir)
    assert fact.groupBy("order_id", "order_item_id").count().where("count > 1").count() == 0
    daily = jobs.vw_vendas_diarias(spark, small_dir)
    reconciled = jobs.revenue_by_state_reconciled(spark, small_dir)
    total = daily.agg(F.sum("receita_liquida")).first()[0]
    assert total == fact.agg(F.sum("revenue_net")).first()[0]
    assert total == reconciled.agg(F.sum("receita_liquida")).first()[0]


def test_calendar_has_no_gaps(spark, small_dir):
    cal = jobs.dim_tempo_two_runs(spark, small_dir)
    lo, hi, n = cal.agg(F.min("data"), F.max("data"), F.count(F.lit(1))).first()
    assert n == (hi - lo).days + 1 == cal.select("tempo_sk").distinct().count()


def test_rerun_changes_no_row(spark, small_dir):
    assert {r.rows_changed for r in jobs.refresh_warehouse_rerun(spark, small_dir).collect()} == {0}


def test_restart_matches_uninterrupted_load(spark, small_dir):
    assert _rows(jobs.refresh_warehouse_restart(spark, small_dir)) == _rows(jobs.refresh_warehouse(spark, small_dir))


def test_landing_round_trip(spark, small_dir):
    landed = streams.stream_raw_landing(spark, small_dir)
    assert _rows(landed) == _rows(read_raw(spark, small_dir, "raw_order_items"))
    counts = {r.table_name: r.row_count for r in jobs.land_raw_tables(spark, small_dir).collect()}
    assert counts["raw_order_items"] == landed.count()


def test_streams_equal_batch_results(spark, small_dir):
    orders = silver.stage_orders(read_raw(spark, small_dir, "raw_orders"), days=None)
    assert _rows(streams.stream_orders_clean(spark, small_dir)) == _rows(orders)
    assert _rows(streams.stream_daily_revenue(spark, small_dir)) == _rows(jobs.daily_revenue_full_history(spark, small_dir))
    raw_items = read_raw(spark, small_dir, "raw_order_items")
    assert _rows(streams.stream_items_exact_dedup(spark, small_dir)) == _rows(raw_items.distinct())
    raw_orders = read_raw(spark, small_dir, "raw_orders")
    expected = raw_orders.groupBy(F.trim(F.upper("order_status")).alias("order_status")).count()
    assert _rows(streams.stream_order_status_counts(spark, small_dir)) == _rows(expected)


def test_approximate_reports_within_bounds(spark, small_dir):
    orders = silver.stage_orders(read_raw(spark, small_dir, "raw_orders"), days=None)
    exact = {r.month: r.n for r in orders.groupBy(F.trunc("order_date", "month").alias("month"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in jobs.approx_distinct_customers_by_month(spark, small_dir).collect():
        assert abs(r.approx_customers - exact[r.month]) <= 0.05 * exact[r.month]
    items = read_raw(spark, small_dir, "raw_order_items").where("product_id IS NOT NULL")
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in jobs.approx_top_products(spark, small_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(v - counts[p]) <= 0.01 * counts[p] for p, v in got.items())


def test_quantiles_are_values_of_the_right_rank(spark, small_dir):
    q = jobs.approx_order_value_quantiles_by_state(spark, small_dir).collect()
    wh_orders = silver.stage_orders(read_raw(spark, small_dir, "raw_orders"), days=None)
    hist = jobs.full_rebuild(spark, small_dir, "quantile_check").table("dim_customer_scd").where("is_current")
    # the stored rebuild and the unstored whole-history star give the same history
    assert _rows(hist) == _rows(jobs.WholeHistory(spark, small_dir).history.where("is_current"))
    rows = wh_orders.where("total_amount IS NOT NULL").join(
        hist.select(F.col("customer_id").alias("c"), "state"), F.col("customer_id") == F.col("c"))
    by_state = {}
    for r in rows.select("state", "total_amount").collect():
        by_state.setdefault(r.state, []).append(r.total_amount)
    for r in q:
        values = sorted(by_state[r.state])
        assert r.orders == len(values)
        for target, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_forecast_beats_repeating_the_recent_mean(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    daily = {r.data: float(r.receita_liquida) for r in jobs.daily_revenue_full_history(spark, data_dir).collect()}
    fc = {r.data: r.forecast for r in jobs.daily_revenue_forecast(spark, data_dir).collect()}
    horizon = [dt.date(2025, 12, 4) + dt.timedelta(days=i) for i in range(28)]
    assert sorted(fc) == horizon and all(v >= 0 for v in fc.values())
    base = [daily.get(dt.date(2025, 11, 6) + dt.timedelta(days=i), 0.0) for i in range(28)]
    naive = sum(base) / 28
    mae = sum(abs(fc[d] - daily.get(d, 0.0)) for d in horizon) / 28
    mae_naive = sum(abs(naive - daily.get(d, 0.0)) for d in horizon) / 28
    assert mae <= mae_naive


def test_return_scores_rank_returns_higher(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = {r.order_id: r.score for r in jobs.order_return_propensity(spark, data_dir).collect()}
    orders = silver.stage_orders(read_raw(spark, data_dir, "raw_orders"), days=None)
    labels = {r.order_id: r.order_status == "RETURNED" for r in
              orders.where("order_status IS NOT NULL AND order_date >= DATE '2025-10-01'").collect()}
    assert set(scores) == set(labels) and all(0.0 <= s <= 1.0 for s in scores.values())
    pos = [scores[k] for k, v in labels.items() if v]
    neg = [scores[k] for k, v in labels.items() if not v]
    # area under the ROC curve by rank sums
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.60


def test_small_load_leaves_other_partitions_alone(spark, small_dir):
    wh, feeds = jobs.fact_two_loads(spark, small_dir)
    days = {f"fk_tempo_sk={r[0]}" for r in wh.table("fact_vendas").select("fk_tempo_sk").distinct().collect()}
    assert wh.stored.partitions("fact_vendas") == days          # no empty partition is left
    tables = ["orders_clean", "order_items_clean", "fact_vendas"]
    before = {t: wh.stored.folders(t) for t in tables}
    wh.load_fact(jobs.AS_OF, jobs.DAYS)                         # the same load again
    assert wh.stored.folders("fact_vendas") == before["fact_vendas"]

    line = feeds["raw_order_items"].join(wh.table("fact_vendas").where("order_item_id is not null").select("order_item_id").limit(1),
                                         "order_item_id").select(feeds["raw_order_items"].columns).limit(1)
    again = line.withColumns({"quantity": F.lit("77"), "updated_at": F.lit("2025-12-31 23:59:59")}).checkpoint()
    wh.load_items(again, jobs.AS_OF, jobs.DAYS)
    wh.load_fact(jobs.AS_OF, jobs.DAYS)
    changed = {t: len(set(before[t]) ^ set(wh.stored.folders(t))) for t in tables}
    assert changed["orders_clean"] == 0 and changed["fact_vendas"] == 2   # one folder for another
    assert changed["order_items_clean"] in (2, 3, 4)                      # the day it left and the one it came to
    assert wh.table("fact_vendas").where("quantity = 77").count() == 1
