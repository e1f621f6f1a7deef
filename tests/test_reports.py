"""Reports and gates on small made-up tables."""

from __future__ import annotations

import datetime

import pytest

from sluice.plans import housing as H
from sluice.plans import retail as R
from sluice.session import new_work_dir
from sluice.sinks import Warehouse

D = datetime.date
HISTORY = ("dim_account_number string, dim_year_date date, dim_zip_code string, m_total_market_value long, "
           "dim_name_list array<string>")


def test_value_index_follows_the_same_homes_over_missing_years(spark):
    rows = [(a, D(y, 1, 1), "77001", v, []) for a, y, v in (
        ("a", 2020, 100), ("a", 2022, 150), ("a", 2023, 300), ("b", 2020, 100), ("b", 2022, 100), ("c", 2023, 9),
        ("d", 2022, 0), ("d", 2023, 5))]
    out = H.value_index_by_zip(spark.createDataFrame(rows, HISTORY)).orderBy(H.YEAR).collect()
    assert [(r["dim_year_date"].year, r["homes"], r["value_change"], r["value_index"]) for r in out] == [
        (2022, 2, 1.0, pytest.approx(100)), (2023, 1, 2.0, pytest.approx(200))]


def test_owners_of_several_homes(spark):
    names = [["ann", "bob"], ["ann", ""], ["bob", "unknown"], ["cid"], None]
    rows = [(str(i), D(2025, 1, 1), "77001", 200_000 if i else 900_000, n) for i, n in enumerate(names)]
    rows.append(("9", D(2024, 1, 1), "77001", 200_000, ["cid"]))
    out = {tuple(r) for r in H.multi_home_owners(spark.createDataFrame(rows, HISTORY), "2025-01-01").collect()}
    assert out == {("ann", 2, 1, 1_100_000), ("bob", 2, 1, 1_100_000)}


def test_margin_uses_the_version_of_the_order_date(spark):
    never = D(1, 1, 1)
    fact = spark.createDataFrame(
        [("o1", "p", D(2024, 1, 5), 100, 2), ("o2", "p", D(2024, 1, 31), 100, 2), ("o3", "p", D(2024, 2, 1), 50, 1),
         ("o4", "p", never, 7, 1), ("o5", "p", None, 7, 1), ("o6", "q", D(2024, 2, 2), None, 1)],
        "dim_sales_order_number string, dim_product_key string, dim_sales_order_id date, m_sale_value int, "
        "m_sales_quantity int")
    products = spark.createDataFrame(
        [("p", "road", 30, D(2023, 1, 1), D(2024, 1, 30)), ("p", "road", 40, D(2024, 1, 31), never),
         ("q", "road", 1, D(2023, 1, 1), never), ("q", "road", 2, D(2024, 1, 1), never)],
        "dim_product_key string, dim_product_line string, m_product_cost int, dim_product_start_date date, "
        "dim_product_end_date date")
    assert {tuple(r) for r in R.margin_at_order_date(fact, products).collect()} == {
        (D(2024, 1, 1), "road", 2, 200, 2, 60), (D(2024, 2, 1), "road", 1, 50, 1, 10), (None, None, 2, 14, 0, 0),
        (D(2024, 2, 1), None, 1, 0, 0, 0)}


def test_aborted_first_write_does_not_count_as_a_table(spark):
    warehouse = Warehouse(spark, new_work_dir(spark, "test"))
    leftovers = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse.path('gold', 'report')}/_temporary/0")
    leftovers.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(leftovers)
    first, written = warehouse.create_once(spark.range(3), "gold", "report")
    assert written and first.count() == 3
    again, written = warehouse.create_once(spark.range(5), "gold", "report")
    assert not written and again.count() == 3


def test_input_contract_reports_empty_sources(spark):
    def empty(columns):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    rows = H.input_contract(empty(H.PROPERTY_REQUIRED), empty([*H.OWNER_REQUIRED, "src_file"]), empty(H.ZIP_REQUIRED))
    assert sorted((r["source"], r["complete_rows"], r["status"]) for r in rows.collect()) == [
        ("owner_lines", 0, "FAIL"), ("property_rolls", 0, "FAIL"), ("zip_page_extract", 0, "FAIL")]


def test_orphan_report_reads_the_property_rows_once_for_each_side(spark):
    """Rows without a year, ZIP or account, and repeated ones, count as unmatched or matched like any other."""
    first, second = D(2020, 1, 1), D(2021, 1, 1)
    prop = spark.createDataFrame(
        [("1", first, "77001"), ("1", first, "77001"), ("2", first, None), (None, first, "77002"), ("3", second, "99999"),
         ("4", None, "77001")], f"{H.ACCOUNT} string, {H.YEAR} date, dim_zip_code string")
    owners = spark.createDataFrame([("1", first), ("9", first), ("9", second), ("5", None)], f"{H.ACCOUNT} string, {H.YEAR} date")
    lookup = spark.createDataFrame([("77001",), ("77002",), ("77003",)], "dim_zip_code string")
    report = H.orphan_report(prop, owners, lookup)
    assert {tuple(r) for r in report.collect()} == {(first, 1, 1, 2, 1), (second, 1, 3, 1, 1), (None, 0, 2, 1, 1)}
    sources = report._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert sources == 4  # property rows twice, owners and lookup
    none = H.orphan_report(prop.limit(0), owners, lookup)
    assert none.collect() == []
