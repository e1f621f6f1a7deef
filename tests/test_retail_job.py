"""The retail job end to end on the sf0.01 extracts: reruns change nothing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from sluice.plans import retail as R
from sluice.plans.retail_specs import SPECS
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table
from tests.compare import as_multiset
from tests.conftest import data_dir


def test_rerun_gives_same_tables_and_registry_gains_nothing(spark):
    root = data_dir("sf0.01")
    raw = {s.name: read_table(spark, root, s.name) for s in SPECS}
    wh = Warehouse(spark, new_work_dir(spark, "test-retail"))
    first = R.build_star(wh, raw)
    fact1 = first["fact_sales"].collect()
    reg1 = first["registry"].count()
    second = R.build_star(wh, raw)
    assert as_multiset(second["fact_sales"].collect()) == as_multiset(fact1)
    assert second["registry"].count() == reg1
    keys = second["registry"].groupBy("key_name", "natural_key").count().filter(F.col("count") > 1)
    assert keys.count() == 0


def test_publish_counts_add_up(spark):
    root = data_dir("sf0.01")
    raw = {s.name: read_table(spark, root, s.name) for s in SPECS}
    wh = Warehouse(spark, new_work_dir(spark, "test-publish"))
    counts = R.build_star(wh, raw)["publish_counts"].collect()
    assert len(counts) == 6
    for r in counts:
        assert r.rows_in == r.rows_published + r.rows_rejected
        assert r.rows_published > 0


def test_registry_surrogates_are_hashes_of_natural_keys(spark):
    root = data_dir("sf0.01")
    raw = {s.name: read_table(spark, root, s.name) for s in SPECS}
    wh = Warehouse(spark, new_work_dir(spark, "test-registry"))
    reg = R.update_registry(wh, R.prepare_all(raw))
    row = reg.filter((F.col("key_name") == "customer") & (F.col("natural_key") == "11001")).first()
    assert row.surrogate_key == -5485033990744338075
    assert reg.filter(F.col("surrogate_key") != F.xxhash64("natural_key")).count() == 0


def test_constrained_write_rejects_a_wrong_length_key(spark):
    from sluice.plans.retail_specs import CATEGORIES_SPEC
    spec = replace(CATEGORIES_SPEC, key_lengths={"dim_category_id": 5})
    wh = Warehouse(spark, new_work_dir(spark, "test-constraint"))
    good = spark.createDataFrame([("bk_rd", "bikes")], "dim_category_id string, dim_category string")
    assert R.constrained_write(wh, good, spec).count() == 1
    bad = spark.createDataFrame([("bk_rdx", "bikes"), (None, "bikes")], "dim_category_id string, dim_category string")
    try:
        R.constrained_write(wh, bad, spec)
    except R.ConstraintViolation as e:
        assert "length:dim_category_id" in str(e) and "not_null:dim_category_id" in str(e)
    else:
        raise AssertionError("a six-character category id must not publish")
    assert wh.read("silver", CATEGORIES_SPEC.clean_name).count() == 1
