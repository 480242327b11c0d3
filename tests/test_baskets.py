"""Order-line outcomes, product pairs and cohorts against plain Python counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starling.plans import baskets, jobs, silver
from starling.sources.raw import read_feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_line_has_one_outcome(spark, data_dir):
    feeds = read_feeds(spark, data_dir)
    found = {r.outcome: (r.lines, r.revenue_net) for r in jobs.order_line_reconciliation(spark, data_dir).collect()}
    assert sum(lines for lines, _ in found.values()) == feeds["raw_order_items"].count()
    fact = jobs.fact_vendas(spark, data_dir).agg(F.count("*"), F.sum("revenue_net")).first()
    assert found.get("in_fact", (0, None)) == tuple(fact)
    clean = silver.stage_order_items(feeds["raw_order_items"])
    orphans = clean.join(feeds["raw_orders"], "order_id", "left_anti")
    assert found.get("order_missing", (0, None))[0] == orphans.count()
    kept = sum(found.get(o, (0, None))[0] for o in ("in_fact", "order_missing", "order_left_out"))
    assert kept == clean.count()


def test_pairs_equal_a_plain_count(spark, data_dir):
    orders = defaultdict(set)
    for r in silver.stage_order_items(read_feeds(spark, data_dir)["raw_order_items"], days=None).collect():
        orders[r.order_id].add(r.product_id)
    single = Counter(p for basket in orders.values() for p in basket)
    pairs = Counter(pair for basket in orders.values() for pair in combinations(sorted(basket), 2))
    expected = {(*pair, n): n * len(orders) / (single[pair[0]] * single[pair[1]]) for pair, n in pairs.items() if n >= 5}
    found = {(r.product_a, r.product_b, r.orders): r.lift for r in jobs.products_bought_together(spark, data_dir).collect()}
    assert found == pytest.approx(expected)


def test_cohorts_equal_a_plain_count(spark, data_dir):
    months = defaultdict(set)
    for r in silver.stage_orders(read_feeds(spark, data_dir)["raw_orders"], days=None).collect():
        if r.customer_id is not None:
            months[r.customer_id].add(r.order_date.replace(day=1))
    expected = Counter((min(seen), (m.year - min(seen).year) * 12 + m.month - min(seen).month) for seen in months.values() for m in seen)
    found = jobs.customer_cohort_retention(spark, data_dir).collect()
    assert {(r.cohort, r.months_since): r.customers for r in found} == expected
    assert all(r.retention == pytest.approx(r.customers / expected[r.cohort, 0]) for r in found)
