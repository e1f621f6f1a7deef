"""Laws of the incremental housing maintenance paths, on the sf0.01 tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sluice.entrypoints import housing as Q
from sluice.plans import change_feed
from sluice.plans import history as HI
from sluice.plans import housing as H
from sluice.plans.audit import AuditLog
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table
from tests.compare import as_multiset
from tests.conftest import data_dir

ROOT_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def raw(spark):
    root = data_dir(ROOT_SCALE)
    return (read_table(spark, root, "property_rolls"), read_table(spark, root, "owner_lines"),
            read_table(spark, root, "zip_pages"))


@pytest.fixture(scope="module")
def params():
    return H.HousingParams(min_rows=1, audit=False)


@pytest.fixture(scope="module")
def backfill(spark, raw, params):
    wh = Warehouse(spark, new_work_dir(spark, "test-backfill"))
    return H.build_history(*raw, wh, params).history.collect()


def test_backfill_has_one_row_per_account_year(backfill):
    keys = [(r["dim_account_number"], r["dim_year_date"]) for r in backfill]
    assert len(keys) == len(set(keys)) > 0


def test_failed_year_is_left_out(backfill):
    years = {r["dim_year_date"].year for r in backfill}
    assert 2021 not in years
    assert {2017, 2020, 2025} <= years


def test_yearly_loop_equals_backfill_and_rerun_changes_nothing(spark, raw, params, backfill):
    wh = Warehouse(spark, new_work_dir(spark, "test-loop"))
    looped = HI.yearly_history_loop(*raw, wh, params).collect()
    assert as_multiset(looped) == as_multiset(backfill)
    again = HI.yearly_history_loop(*raw, wh, params).collect()
    assert as_multiset(again) == as_multiset(backfill)


def test_loop_stopped_inside_a_merge_resumes_at_that_year(spark, raw, params, backfill, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "test-resume"))
    merge = HI.merge_year

    def stop_at_2018(warehouse, source, year):
        if year == "2018-01-01":
            raise ConnectionError("stopped")
        return merge(warehouse, source, year)

    monkeypatch.setattr(HI, "merge_year", stop_at_2018)
    with pytest.raises(ConnectionError):
        HI.yearly_history_loop(*raw, wh, params)
    monkeypatch.setattr(HI, "merge_year", merge)
    resumed = HI.yearly_history_loop(*raw, wh, params).collect()
    assert as_multiset(resumed) == as_multiset(backfill)


def test_late_file_that_mends_a_failed_year_adds_all_its_accounts(spark, raw, params):
    """A made-up line without an account, twice, fails 2019 until the corrected file lands."""
    lines, owners, pages = raw
    early = lines.filter((F.col("yr") == "2019") & (F.col("src_file") == "real_acct_2019.txt")
                         & F.upper(F.trim("state_class")).isin("A1") & F.col("site_addr_3").rlike("^[0-9]{5}$"))
    blank = early.limit(1).withColumn("acct", F.lit(""))
    twice = blank.unionByName(blank.withColumn("str_num", F.lit("made up")))
    mended = blank.withColumns({"src_file": F.lit("real_acct_2019_corrected.txt"),
                                "loaded_at": F.lit("2025-12-31").cast("timestamp_ntz")})
    lines = lines.unionByName(twice).unionByName(mended)
    updated = HI.correct_late_files(lines, owners, pages, Warehouse(spark, new_work_dir(spark, "test-mend")),
                                    params, "2025-12-01")
    whole = H.build_history(lines, owners, pages, Warehouse(spark, new_work_dir(spark, "test-mend-ref")), params)
    assert 2019 in {y.year for y in whole.passing_years}
    assert as_multiset(updated.collect()) == as_multiset(H.bracket_runs(whole.history).collect())


def test_year_merge_updates_listed_columns_and_is_idempotent(spark, raw, params):
    wh = Warehouse(spark, new_work_dir(spark, "test-merge"))
    before = H.build_history(*raw, wh, replace(params, files_before="2023-01-01")).history
    before_rows = {(r["dim_account_number"], r["dim_year_date"]): r for r in before.collect()}
    merged = HI.merge_year_into_history(*raw, wh, params, 2019, "2023-01-01").collect()
    source = HI.year_rows(*raw, Warehouse(spark, new_work_dir(spark, "test-merge-src")), params, [2019]).history
    source_rows = {(r["dim_account_number"], r["dim_year_date"]): r for r in source.collect()}
    after = {(r["dim_account_number"], r["dim_year_date"]): r for r in merged}
    assert set(after) == set(before_rows) | set(source_rows)
    for key, row in after.items():
        if key in source_rows and key in before_rows:
            for c in H.HISTORY_UPDATE_COLUMNS:
                assert row[c] == source_rows[key][c]
            assert row["m_total_market_value"] == before_rows[key]["m_total_market_value"]
            assert row["m_land_area"] == before_rows[key]["m_land_area"]
        elif key in before_rows:
            assert row == before_rows[key]
        else:
            assert row == source_rows[key]
    again = HI.merge_year(wh, source, "2019-01-01").collect()
    assert as_multiset(again) == as_multiset(merged)


def test_late_correction_equals_runs_from_all_files(spark, raw, params, backfill):
    wh = Warehouse(spark, new_work_dir(spark, "test-late"))
    updated = HI.correct_late_files(*raw, wh, params, "2026-01-01").collect()
    expected = H.bracket_runs(spark.createDataFrame(backfill, H.build_history(
        *raw, Warehouse(spark, new_work_dir(spark, "test-late-ref")), params).history.schema)).collect()
    assert as_multiset(updated) == as_multiset(expected)
    again = HI.correct_late_files(*raw, wh, params, "2026-01-01").collect()
    assert as_multiset(again) == as_multiset(expected)


def test_late_correction_looks_up_the_landings_once(spark, raw, params, monkeypatch):
    look_up, calls = change_feed.arrivals, []

    def counted(*args):
        calls.append(1)
        return look_up(*args)

    for module in (change_feed, HI):
        monkeypatch.setattr(module, "arrivals", counted)
    wh = Warehouse(spark, new_work_dir(spark, "test-late-once"))
    HI.correct_late_files(*raw, wh, params, "2026-01-01")
    assert len(calls) == 1 and len({s.batch for s in change_feed.commits(wh)}) == 2


def test_runs_never_overlap_and_neighbours_differ(spark):
    runs = Q.bracket_runs(spark, data_dir(ROOT_SCALE))
    by_account: dict[str, list] = {}
    for r in runs.collect():
        by_account.setdefault(r["dim_account_number"], []).append(r)
    for rows in by_account.values():
        rows.sort(key=lambda r: r["start_date"])
        for a, b in zip(rows, rows[1:]):
            assert a["end_date"] < b["start_date"]
            assert a["quartile"] != b["quartile"]


def test_reports_sum_to_current_runs(spark):
    root = data_dir(ROOT_SCALE)
    runs = Q.bracket_runs(spark, root)
    current = runs.filter(F.col("end_date") == F.lit("2025-01-01").cast("date")).count()
    counts = H.current_bracket_counts(runs).agg(F.sum("amount_of_properties_in_quartile")).first()[0]
    cells = [F.col(c) for c in H.BRACKET_COLUMNS]
    stab = H.stability_report(runs).select(sum(cells[1:], cells[0]).alias("s")).agg(F.sum("s")).first()[0]
    chg = H.bracket_change_report(runs).select(sum(cells[1:], cells[0]).alias("s")).agg(F.sum("s")).first()[0]
    assert current == counts == stab == chg > 0


def test_create_once_keeps_first_reports(spark, raw, params):
    wh = Warehouse(spark, new_work_dir(spark, "test-once"))
    p = replace(params, as_of="2024-01-01")
    reports = HI.create_reports_once(*raw, wh, p, "2024-06-01")
    first = H.build_history(*raw, Warehouse(spark, new_work_dir(spark, "test-once-ref")),
                            replace(p, files_before="2024-06-01")).history
    expected = H.stability_report(H.bracket_runs(first), "2024-01-01").collect()
    assert as_multiset(reports["stability_report"].collect()) == as_multiset(expected)


def test_second_run_of_the_reports_cleans_only_years_with_later_lines(spark, raw, params, monkeypatch):
    """Made-up lines: two of 2022 without an account, which fail that year from then on, and one without a load time."""
    import datetime as dt
    prop, owners, pages = raw
    made_up = [dict({c: None for c in prop.columns}, acct=account, yr=year, site_addr_1=street, site_addr_2="TALLOW",
                    site_addr_3="77015", state_class="A1", bld_ar="1", land_ar="1", tot_mkt_val="100000",
                    src_file="made_up.txt", loaded_at=landed)
               for account, year, street, landed in (("", "2022", "1 A ST", dt.datetime(2026, 3, 1)),
                                                     ("", "2022", "2 B ST", dt.datetime(2026, 3, 1)),
                                                     ("made up", "2018", "3 C ST", None))]
    prop = prop.unionByName(spark.createDataFrame([tuple(r[c] for c in prop.columns) for r in made_up], prop.schema))
    wh, ref = (Warehouse(spark, new_work_dir(spark, f"test-once-{name}")) for name in ("later", "later-ref"))
    clean, cleaned = H.clean_property, []

    def noted(lines, years):
        cleaned.append(set(years))
        return clean(lines, years)

    with monkeypatch.context() as patched:
        patched.setattr(H, "clean_property", noted)
        HI.create_reports_once(prop, owners, pages, wh, params, "2024-06-01")
    whole = H.build_history(prop, owners, pages, ref, params)
    assert 2022 not in {y.year for y in whole.passing_years}
    for layer, name in (HI.HISTORY, HI.RUNS):
        expected = whole.history if name == "history" else H.bracket_runs(whole.history)
        assert as_multiset(wh.read(layer, name).select(*expected.columns).collect()) == as_multiset(expected.collect())
    logged = [{(r["notebook"], r["stage"], r["metric_name"]): r["metric_value"]
               for r in AuditLog(store, "run").read("metric_log").collect()} for store in (wh, ref)]
    assert logged[0] == logged[1]

    later = {int(r["y"]) for t, year in ((prop, H.property_year(prop)), (owners, H.owner_year(owners)))
             for r in t.filter("loaded_at >= '2024-06-01' or loaded_at is null").select(year.alias("y")).distinct().collect()
             if r["y"] and int(r["y"]) in params.years}
    assert cleaned == [set(params.years), later] and later < set(params.years)


def test_audit_logs_record_every_stage(spark):
    root = data_dir(ROOT_SCALE)
    runs = {(r["notebook"], r["stage"]): r for r in Q.run_log(spark, root).collect()}
    assert runs[("joined_silver", "2021")]["status"] == "FAILURE"
    assert runs[("joined_silver", "2020")]["status"] == "SUCCESS"
    assert runs[("zip_codes_silver", "")]["status"] == "SUCCESS"
    assert all(r["status"] in ("SUCCESS", "FAILURE") for r in runs.values())
    checks = {(r["test_table"], r["test_name"]): r for r in Q.check_log(spark, root).collect()}
    assert checks[("property_2021", "market_value_range")]["status"] == "FAIL"
    assert checks[("property_2021", "unique_account")]["status"] == "FAIL"
    assert checks[("zip", "unique_zip")]["status"] == "PASS"
    metrics = {(r["notebook"], r["stage"], r["metric_name"]) for r in Q.metric_log(spark, root).collect()}
    assert ("property_silver", "2020", "raw_rows") in metrics
    assert ("joined_silver", "2020", "owner_rows_without_property") in metrics


def test_late_file_that_fails_its_year_removes_the_year(spark, raw, params):
    import datetime as dt
    prop, owners, pages = raw
    # Made-up late lines: two different 2022 lines without an account, so the
    # corrected 2022 roll repeats the 'unknown' account and fails its gate.
    late = [dict({c: None for c in prop.columns}, acct="", yr="2022", site_addr_1=street, site_addr_2="TALLOW",
                 site_addr_3="77015", state_class="A1", bld_ar="1", land_ar="1", tot_mkt_val="100000",
                 src_file="real_acct_2022_late.txt", loaded_at=dt.datetime(2026, 3, 1))
            for street in ("1 A ST", "2 B ST")]
    late_df = spark.createDataFrame([tuple(r[c] for c in prop.columns) for r in late], prop.schema)
    prop2 = prop.unionByName(late_df)
    wh = Warehouse(spark, new_work_dir(spark, "test-late-fail"))
    updated = HI.correct_late_files(prop2, owners, pages, wh, params, "2026-01-01").collect()
    full = H.build_history(prop2, owners, pages, Warehouse(spark, new_work_dir(spark, "test-late-fail-ref")), params)
    assert 2022 not in {d.year for d in full.passing_years}
    expected = H.bracket_runs(full.history).collect()
    assert as_multiset(updated) == as_multiset(expected)
    assert change_feed.history(wh).filter(F.year(H.YEAR) == 2022).count() == 0


def test_a_crash_leaves_the_start_of_its_steps(spark, raw, params, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "test-crash"))

    def crash(*args):
        raise ConnectionError("stopped while cleaning")

    monkeypatch.setattr(H, "clean_owners", crash)
    with pytest.raises(ConnectionError):
        H.build_history(*raw, wh, replace(params, run_id="crashed"))
    log = {(r["notebook"], r["stage"]): r["status"] for r in AuditLog(wh, "crashed").read("run_log").collect()}
    assert log["property_silver", "2019"] == log["joined_silver", "2025"] == "START"
    assert log["zip_codes_silver", ""] == "SUCCESS"


def test_metrics_counted_while_writing_equal_the_profile(spark, raw, params):
    wh = Warehouse(spark, new_work_dir(spark, "test-metrics"))
    H.build_history(*raw, wh, replace(params, audit=True))
    logged = {(r["stage"], r["metric_name"]): r["metric_value"] for r in AuditLog(wh, "run").read("metric_log").collect()
              if r["notebook"] == "property_silver"}
    profile = H.property_profile(raw[0], H.clean_property(raw[0], params.years)).collect()
    assert logged == {(str(r[H.YEAR].year), name): r[name] for r in profile for name in r.asDict() if name != H.YEAR}


@pytest.mark.parametrize("missing", [(0,), (0, 1)])
def test_a_history_without_lines_is_empty(spark, raw, params, missing):
    wh = Warehouse(spark, new_work_dir(spark, "test-none"))
    tables = [t.limit(0) if i in missing else t for i, t in enumerate(raw)]
    assert H.build_history(*tables, wh, params).history.collect() == []


def test_written_tables_are_packed_tightly(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-packed"))
    rows = spark.range(3).withColumn("note", F.lit("text"))
    wh.append(rows, "gold", "appended")
    for table in (wh.stage(rows, "staged"), wh.overwrite(rows, "gold", "replaced"), wh.create_once(rows, "gold", "once")[0],
                  wh.read("gold", "appended")):
        assert table.count() == 3
        assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
