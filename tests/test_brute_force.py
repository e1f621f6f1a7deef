"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math

import duckdb
import xxhash
from pyspark.sql import functions as F

from sluice.entrypoints import housing as HQ
from sluice.entrypoints import retail as RQ
from sluice.operators.quality import QuarantineRules, quarantine_split
from tests.compare import TABLES
from tests.conftest import data_dir


def signed_xxh64(text: str) -> int:
    v = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    return v - (1 << 64) if v >= 1 << 63 else v


def test_hash_surrogate_key_matches_python_xxhash(spark):
    rows = RQ.hash_surrogate_key(spark, data_dir("odd")).collect()
    assert rows
    assert len({r.dim_customer_id for r in rows}) == len(rows)
    for r in rows:
        assert r.dim_customer_sk == signed_xxh64(r.dim_customer_id)
    assert signed_xxh64("11001") == -5485033990744338075


def test_registry_holds_every_key_once_with_its_hash(spark):
    root = data_dir("sf0.01")
    reg = RQ.surrogate_key_registry(spark, root).collect()
    keys = {(r.key_name, r.natural_key) for r in reg}
    assert len(keys) == len(reg)
    for r in reg:
        assert r.surrogate_key == signed_xxh64(r.natural_key)
    expected = set()
    for name, tables in {"customer": ["clean_crm_customers", "clean_erp_customers", "clean_erp_locations",
                                      "clean_crm_sales"],
                         "product": ["clean_crm_products", "clean_crm_sales"],
                         "category": ["clean_crm_products", "clean_erp_categories"]}.items():
        column = {"customer": "dim_customer_id", "product": "dim_product_key", "category": "dim_category_id"}[name]
        for t in tables:
            df = getattr(RQ, t)(spark, root)
            expected |= {(name, r[0]) for r in df.select(column).distinct().collect() if r[0] is not None}
    assert keys == expected


def test_attached_keys_keep_every_sales_line(spark):
    root = data_dir("sf0.01")
    attached = RQ.attach_surrogate_keys(spark, root)
    assert attached.count() == RQ.clean_crm_sales(spark, root).count()
    for r in attached.filter(F.col("dim_customer_sk").isNotNull()).limit(200).collect():
        assert r.dim_customer_sk == signed_xxh64(r.dim_customer_id)
        assert r.dim_product_sk == signed_xxh64(r.dim_product_key)


def test_market_value_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    history = HQ.history_backfill(spark, root)
    values: dict = {}
    for r in history.filter(F.col("m_total_market_value") > 0).select("dim_year_date", "m_total_market_value") \
            .collect():
        values.setdefault(r[0], []).append(r[1])
    got = HQ.market_value_quantiles(spark, root).collect()
    assert {r.dim_year_date for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.dim_year_date])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a market value of {r.dim_year_date}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_quarantine_accepts_exactly_the_published_rows(spark):
    root = data_dir("sf0.01")
    report = RQ.quarantine_split(spark, root)
    counts = {r.table_name: (r.total, r.accepted) for r in report.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("accepted").alias("accepted")).collect()}
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    raw_rows = {"clean_crm_customers": "crm_cust_info", "clean_crm_products": "crm_prd_info",
                "clean_crm_sales": "crm_sales_details", "clean_erp_customers": "erp_cust_az12",
                "clean_erp_locations": "erp_loc_a101", "clean_erp_categories": "erp_px_cat_g1v2"}
    for table, raw in raw_rows.items():
        total, accepted = counts[table]
        assert total == con.execute(f"SELECT count(*) FROM {raw}").fetchone()[0]
        assert 0 < accepted <= total
    reasons = {tuple(r.reasons) for r in report.filter(~F.col("accepted")).select("reasons").distinct().collect()}
    assert ("key_repeated",) in reasons
    assert all(r for r in reasons)
    assert report.filter(F.col("accepted") & (F.size("reasons") > 0)).count() == 0
    published = {r["table_name"]: r["rows_published"] for r in RQ.keyed_silver_publish(spark, root).collect()}
    assert {table: accepted for table, (_, accepted) in counts.items()} == published


def test_a_filtered_row_does_not_reject_the_good_one_with_its_key(spark):
    rows = [("1", "ok"), ("1", "bad"), ("2", "ok"), ("2", "ok"), ("2", None), ("unknown", "ok")]
    split = quarantine_split(spark.createDataFrame(rows, "key string, line string"),
                             QuarantineRules(("key",), {"line": ["ok"]}))
    assert sorted((r["key"], r["line"] or "", tuple(r["reasons"])) for r in split.collect()) == [
        ("1", "bad", ("enum:line",)), ("1", "ok", ()), ("2", "", ("enum:line", "key_repeated")),
        ("2", "ok", ("key_repeated",)), ("2", "ok", ("key_repeated",)), ("unknown", "ok", ("key_unknown",))]
