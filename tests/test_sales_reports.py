"""The revenue bridge and products bought together, on made-up order lines and the sf0.01 tables."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sluice.entrypoints import retail as Q
from sluice.plans import retail as R
from sluice.sources.tables import read_table
from tests.conftest import data_dir

RAW = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
       "sls_quantity", "sls_price")


def test_lost_revenue_is_told_apart(spark):
    # Made-up order lines: a plain and a repaired one, a key repeated alike, one repeated unlike, and unknown keys.
    line = lambda order, product, sales, customer="1": (
        order, product, customer, "20200101", None, "0", sales, "2", "5")
    rows = [line("SO1", "A", "10"), line("SO2", "A", "0"), line("SO3", "A", "10"), line(" so3", "a ", "10"),
            line("SO4", "A", "10"), line("SO4", "A", "10", "2"), line("SO5", None, "10"), line("SO5", "", None)]
    bridge = R.revenue_bridge(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW))).collect()
    assert {r["outcome"]: tuple(r)[1:] for r in bridge} == {
        "published": (2, 10, 20, 0), "key_repeated": (4, 40, 40, 10), "key_unknown": (2, 10, 20, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_revenue_is_that_of_the_fact(spark, scale):
    root = data_dir(scale)
    bridge = {r["outcome"]: r for r in Q.revenue_bridge(spark, root).collect()}
    fact = Q.fact_sales(spark, root).agg(F.count("*"), F.sum("m_sale_value")).first()
    assert (bridge["published"]["lines"], bridge["published"]["revenue"]) == tuple(fact)
    assert sum(r["lines"] for r in bridge.values()) == read_table(spark, root, "crm_sales_details").count()


def test_pairs_are_counted_by_order(spark):
    root = data_dir("sf0.01")
    orders: dict = {}
    for r in Q.fact_sales(spark, root).collect():
        orders.setdefault(r["dim_sales_order_number"], set()).add(r["dim_product_key"])
    single = Counter(p for held in orders.values() for p in held)
    together = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    found = Q.products_bought_together(spark, root).collect()
    assert len(found) == len(together) > 0
    for r in found:
        a, b = r["product_a"], r["product_b"]
        assert (r["orders_together"], r["orders_a"], r["orders_b"]) == (together[a, b], single[a], single[b])
        assert r["lift"] == pytest.approx(together[a, b] * len(orders) / single[a] / single[b])
