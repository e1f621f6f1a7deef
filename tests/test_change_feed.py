"""Laws of the stored history and its changes, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.snapshots import loaded_before
from sluice.plans import change_feed as C
from sluice.plans import housing as H
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table
from tests.compare import as_multiset
from tests.conftest import data_dir

PARAMS = H.HousingParams(min_rows=1, audit=False)


@pytest.fixture(scope="module")
def raw(spark):
    return tuple(read_table(spark, data_dir("sf0.01"), t) for t in ("property_rolls", "owner_lines", "zip_pages"))


@pytest.fixture(scope="module")
def fed(spark, raw):
    """A store that took in all landings at once."""
    wh = Warehouse(spark, new_work_dir(spark, "test-feed"))
    C.update_history(*raw, wh, PARAMS)
    return wh


def values(rows) -> dict:
    return {(r[H.ACCOUNT], r[H.YEAR]): r["m_total_market_value"] for r in rows}


def test_applied_in_order_the_changes_give_the_history(spark, raw, fed):
    built = H.build_history(*raw, Warehouse(spark, new_work_dir(spark, "test-feed-ref")), PARAMS).history.collect()
    assert as_multiset(C.history(fed).collect()) == as_multiset(built)
    state, kinds = {}, set()
    for r in sorted(C.changes(fed).collect(), key=lambda r: r["landed_at"]):
        key = (r[H.ACCOUNT], r[H.YEAR])
        assert (key in state) == (r["change"] != "insert") and state.get(key) == r["old_market_value"]
        assert bool(r["changed_columns"]) == (r["change"] == "update")
        state[key] = r["new_market_value"]
        if r["change"] == "delete":
            del state[key]
        kinds.add(r["change"])
    assert state == values(built) and kinds == {"insert", "update", "delete"}


def test_a_year_is_built_only_once_both_tables_have_it(spark, raw, fed):
    first = {r["year"]: r["landed"] for r in raw[1].groupBy(H.owner_year(raw[1]).cast("int").alias("year")).agg(
        F.min("loaded_at").alias("landed")).collect()}
    staged = spark.read.parquet(f"{fed.root}/_staging/feed-property-*")
    built = staged.select(F.year(H.YEAR).alias("year"), "landed_at").distinct().collect()
    assert {r["year"] for r in built} == set(PARAMS.years)
    assert all(r["landed_at"] >= first[r["year"]] for r in built)


def test_an_earlier_state_can_still_be_read(spark, raw, fed):
    early = [loaded_before(t, "2021-01-01") for t in raw[:2]]
    built = H.build_history(*early, raw[2], Warehouse(spark, new_work_dir(spark, "test-feed-early")), PARAMS).history
    landed = max(s.landed_at for s in C.commits(fed) if s.landed_at.year < 2021)
    assert as_multiset(C.history(fed, landed).collect()) == as_multiset(built.collect())


def test_a_stop_inside_a_landing_neither_loses_nor_repeats_a_change(spark, raw, fed, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "test-feed-stop"))
    compare, calls = C.compare, []

    def stop(before, after):
        calls.append(1)
        if len(calls) == 2:
            raise ConnectionError("stopped after the second batch's states were written")
        return compare(before, after)

    monkeypatch.setattr(C, "compare", stop)
    with pytest.raises(ConnectionError):
        C.update_history(*raw, wh, PARAMS, landings_per_batch=12)
    assert C.changes(wh).count() > 0
    C.update_history(*raw, wh, PARAMS, landings_per_batch=12)
    assert as_multiset(C.changes(wh).collect()) == as_multiset(C.changes(fed).collect())
    assert C.update_history(*raw, wh, PARAMS) == []


def test_landings_of_both_tables_are_found_in_one_search(spark):
    """Made-up lines: one without a landing time, one without a year, one of a year nobody asked for, one repeated."""
    import datetime as dt
    first, second, third = (dt.datetime(2020, month, 1) for month in (1, 2, 3))
    schema = "yr string, src_file string, loaded_at timestamp_ntz"
    prop = spark.createDataFrame([(" 2019", "p", first), ("2019", "p", second), ("2019", "p", second), ("2020", "p", None),
                                  (None, "p", second), ("1999", "p", third)], schema)
    owners = spark.createDataFrame([("", "owners_2019.txt", second), ("", "owners_2020.txt", third)], schema)
    for c in {*H.PROPERTY_REQUIRED, *H.OWNER_REQUIRED} - {"yr"}:
        prop, owners = prop.withColumn(c, F.lit(None).cast("string")), owners.withColumn(c, F.lit(None).cast("string"))
    found = C.arrivals(prop, owners, Warehouse(spark, new_work_dir(spark, "test-arrivals")), PARAMS)
    assert {(a.table, a.landed_at, a.year) for a in found} == {
        ("property", first, 2019), ("property", second, 2019), ("property", None, 2020), ("property", second, None),
        ("property", third, None), ("owners", second, 2019), ("owners", third, 2020)}
    assert len(found) == 7
    assert [(s.landed_at, s.year) for s in C._new_snapshots(found, first)] == [
        (second, None), (second, 2019), (third, None), (third, 2020)]
    assert C._complete_since(found) == {2019: second}


def test_states_compare_with_nulls_equal(spark):
    def state(*rows):
        return spark.createDataFrame(rows, C.STATE_SCHEMA).drop("batch")
    import datetime as dt
    year, landed = dt.date(2020, 1, 1), dt.datetime(2020, 4, 1)
    row = lambda account, city, names: (account, year, "77001", city, None, "a1", 1, None, 5, names, landed, None)
    found = C.compare(state(row("1", None, ["x"]), row("2", "a", None), row("3", "a", [])),
                      state(row("1", None, ["x"]), row("2", None, ["y"]), row("4", "a", []))).orderBy(H.ACCOUNT).collect()
    assert [(r[H.ACCOUNT], r["change"], r["changed_columns"]) for r in found] == [
        ("2", "update", ["dim_city", "dim_name_list"]), ("3", "delete", []), ("4", "insert", [])]
