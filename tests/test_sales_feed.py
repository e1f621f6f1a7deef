"""The sales fact that follows its deliveries, and the demand forecast, against plain Python versions."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.entrypoints import retail as Q
from sluice.operators.quality import reject_bad_keys
from sluice.plans import retail as R
from sluice.plans.demand import FADING, product_demand_forecast
from sluice.plans.retail_specs import SALES
from sluice.plans.sales_feed import delivery_log, sales_fact, update_sales_fact
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table
from tests.conftest import data_dir

RAW = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
       "sls_quantity", "sls_price")


def _line(delivery, order, product, sales="10"):
    return (order, product, "1", "20200101", None, "0", sales, "2", "5", delivery)


# Made-up order lines: repeated within a delivery, by the next one, by a third, without a key, a value or a delivery.
DELIVERED = [
    _line(1, "SO1", "A"), _line(1, "SO2", "A"), _line(1, "SO3", "A"), _line(1, "SO3", "A"), _line(1, None, "A"),
    _line(2, " so1", "a "), _line(2, "SO3", "A"), _line(2, "SO4", "A", "x"), _line(2, "SO5", "A", "30"),
    _line(4, "SO1", "A"), _line(4, "SO4", "A"), _line(4, "SO5", "A"), _line(4, "SO5", "A"), _line(None, "SO2", "A"),
]


def _delivered(spark, rows=DELIVERED):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW) + ", delivery int")


def _log(wh):
    return sorted(tuple(r) for r in delivery_log(wh).collect())


EXPECTED = [(1, 5, 2, 0, 2, 20), (2, 4, 2, 1, 3, 40), (4, 4, 0, 2, 1, 10)]


def test_later_deliveries_withdraw_lines(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test"))
    assert update_sales_fact(_delivered(spark), wh) == [1, 2, 4]
    assert _log(wh) == EXPECTED
    assert [r["dim_sales_order_number"] for r in sales_fact(wh).collect()] == ["so2"]
    assert update_sales_fact(_delivered(spark), wh) == []
    assert _log(wh) == EXPECTED
    with pytest.raises(ValueError):
        update_sales_fact(_delivered(spark, [*DELIVERED, _line(3, "SO9", "A")]), wh)


def test_a_stopped_delivery_is_taken_again(spark, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "test"))
    append, calls = Warehouse.append, []

    def stop_once(self, df, layer, name):
        calls.append(name)
        if len(calls) == 2:
            raise KeyboardInterrupt
        append(self, df, layer, name)

    monkeypatch.setattr(Warehouse, "append", stop_once)
    with pytest.raises(KeyboardInterrupt):
        update_sales_fact(_delivered(spark), wh)
    assert _log(wh) == EXPECTED[:1] and sales_fact(wh).count() == 2
    assert update_sales_fact(_delivered(spark), wh) == [2, 4]
    assert _log(wh) == EXPECTED


def test_nothing_delivered(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test"))
    assert update_sales_fact(_delivered(spark, []), wh) == []
    assert _log(wh) == [] and sales_fact(wh).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_last_fact_is_that_of_all_lines(spark, scale):
    raw = read_table(spark, data_dir(scale), SALES.name)
    wh = Warehouse(spark, new_work_dir(spark, "test"))
    update_sales_fact(raw.withColumn("delivery", F.pmod(F.xxhash64(*raw.columns[:3]), F.lit(3)).cast("int")), wh)
    expected = reject_bad_keys(R.prepared_table(raw, SALES), list(SALES.primary_key))
    assert Counter(sales_fact(wh).collect()) == Counter(expected.select(*R.FACT_COLUMNS).collect())


def _lines(spark, rows):
    return spark.createDataFrame(rows, "dim_sales_order_number string, dim_product_key string, "
                                       "dim_sales_order_id date, m_sales_quantity int")


def test_forecast_is_a_fading_mean(spark):
    day, target = datetime.date, datetime.date(2025, 10, 1)
    # Made-up lines: an early and a late product, a returned one, a missing quantity, dates that tell nothing.
    rows = [("1", "a", day(2024, 11, 5), 6), ("2", "a", day(2025, 9, 30), 2), ("3", "b", day(2025, 7, 1), 4),
            ("4", "c", day(2025, 8, 1), -3), ("5", "d", day(2025, 8, 1), None), ("6", "e", day(1, 1, 1), 5),
            ("7", "f", None, 5), ("8", "g", target, 5), ("unknown", "a", day(2025, 8, 1), 50),
            ("9", "a", day(2025, 8, 1), 50), ("9", "a", day(2025, 8, 2), 50)]
    found = {r["dim_product_key"]: tuple(r)[2:] for r in product_demand_forecast(_lines(spark, rows), [target]).collect()}
    mean = (6 * FADING ** 3 + 2) / sum(FADING ** i for i in range(4))
    assert found == {"a": (6, pytest.approx(mean)), "b": (0, pytest.approx(4)), "c": (0, 0.0), "d": (0, 0.0)}


def test_later_lines_change_no_forecast(spark):
    lines = R.prepared_table(read_table(spark, data_dir("sf0.1"), SALES.name), SALES)
    quarter = Q.DEMAND_QUARTERS[0]
    late = F.col("dim_sales_order_id") >= F.lit(quarter)
    forecast = lambda df: {r[1]: r[3] for r in product_demand_forecast(df, [quarter]).collect()}
    whole, without = forecast(lines), forecast(lines.filter(~F.coalesce(late, F.lit(False))))
    assert len(whole) > 300
    assert all(without[product] == pytest.approx(units) for product, units in whole.items())


def test_forecast_beats_last_year(spark):
    root, (quarter, following) = data_dir("sf0.1"), Q.DEMAND_QUARTERS
    rows = [r for r in Q.product_demand_forecast(spark, root).collect() if r["quarter_start"] == quarter]
    ordered = F.col("dim_sales_order_id")
    fact = reject_bad_keys(R.prepared_table(read_table(spark, root, SALES.name), SALES), list(SALES.primary_key))
    actual = dict(fact.filter((ordered >= F.lit(quarter)) & (ordered < F.lit(following))).groupBy("dim_product_key").agg(
        F.sum("m_sales_quantity")).collect())
    of = lambda r: actual.get(r["dim_product_key"], 0)
    error = sum(abs(r["predicted_quantity"] - of(r)) for r in rows)
    assert error <= 0.9 * sum(abs(r["last_year_quantity"] - of(r)) for r in rows)
    assert sum(r["predicted_quantity"] for r in rows) == pytest.approx(sum(map(of, rows)), rel=0.1)
