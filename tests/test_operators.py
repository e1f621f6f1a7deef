"""Operator behaviour on small hand-built frames, including odd rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.brackets import bracket_of, duration_class_of
from sluice.functions.casting import date_or_default
from sluice.functions.hashing import surrogate_hash
from sluice.functions.text import SEPARATOR_MODES
from sluice.operators.cleaning import (
    enum_filter,
    impute_arithmetic,
    map_aliases,
    normalize_text,
    split_composite_key,
)
from sluice.operators.joins import consolidate_sources
from sluice.operators.quality import Check, QuarantineRules, quarantine_split, reject_bad_keys, run_checks
from sluice.operators.rollups import share_rollup
from sluice.operators.snapshots import latest_file_lines
from sluice.operators.runs import change_flags, collapse_runs
from sluice.plans import housing
from sluice.plans.retail_specs import KeySplit, split_bounds
from sluice.sinks import upsert
from sluice.sources.html_tables import table_body_rows

S = T.StringType()


def strings(spark, rows, cols):
    return spark.createDataFrame(rows, T.StructType([T.StructField(c, S) for c in cols]))


def test_normalize_text_trims_spaces_and_lowercases(spark):
    df = strings(spark, [("main st",), ("  Elm AVE ",), ("ÅSE",), ("\tTab ",), ("",), (None,)],
                 ["col1"])
    got = [r.col1 for r in normalize_text(df).collect()]
    assert got == ["main st", "elm ave", "åse", "\ttab", "", None]


def test_alias_map_then_enum_filter(spark):
    df = strings(spark, [("deutschland", "a"), ("fr", "b"), ("mars", "c"), (None, "d")], ["country", "note"])
    mapped = map_aliases(df, {"country": {"de": ["deutschland", "germany"], "fr": ["france"]}})
    out = enum_filter(mapped, {"country": ["de", "fr"]}).collect()
    assert [(r.country, r.note, r.is_valid) for r in out] == [("de", "a", True), ("fr", "b", True)]


def test_enum_filter_without_rules_adds_no_flag(spark):
    df = strings(spark, [("a",)], ["col1"])
    assert enum_filter(df, {}).columns == ["col1"]


def test_emptiness_probe(spark):
    assert strings(spark, [], ["col1"]).isEmpty()
    assert not strings(spark, [("value",)], ["col1"]).isEmpty()


def test_reject_bad_keys_cases(spark):
    def run(rows):
        out = reject_bad_keys(strings(spark, rows, ["col1", "col2"]), ["col1"]).collect()
        return sorted((r.col1, r.col2) for r in out)
    once, twice = ("k7", "x"), [("k3", "x"), ("k3", "x"), ("k5", "x"), ("k5", "y")]
    assert run([once, *twice]) == [once]
    assert run([once, ("unknown", "x"), (None, "x"), ("", "x")]) == [("", "x"), once]
    assert run(twice) == []


def test_compact_dates(spark):
    df = strings(spark, [("",), ("0",), ("20200230",), ("20200229",), (None,), ("2020111",)], ["d"])
    got = [r.d for r in df.select(date_or_default("d", "yyyyMMdd").alias("d")).collect()]
    assert got == [datetime.date(1, 1, 1), None, None, datetime.date(2020, 2, 29), datetime.date(1, 1, 1), None]


def test_separator_modes(spark):
    df = strings(spark, [("a - b",)], ["v"])
    row = df.select(*[SEPARATOR_MODES[m]("v").alias(m) for m in ("collapse", "delete", "space")]).first()
    assert (row.collapse, row.delete, row.space) == ("a_b", "a  b", "a_-_b")


def test_impute_reads_the_original_row(spark):
    schema = T.StructType([T.StructField(c, T.IntegerType()) for c in ("v", "q", "p")])
    df = spark.createDataFrame([(0, 2, 5), (5, 2, 0), (10, 0, 5), (0, 0, 5), (-4, 2, 5), (None, 2, 5), (7, 2, 0)],
                               schema)
    out = impute_arithmetic(df, {"v": ("q", "*", "p"), "p": ("v", "/", "q"), "q": ("v", "/", "p")})
    assert [tuple(r) for r in out.collect()] == [
        (10, 2, 5), (5, 2, 3), (10, 2, 5), (0, 0, 5), (-4, 2, 5), (None, 2, 5), (7, 2, 4)]


def test_key_splits(spark):
    df = strings(spark, [("ab_cd_ef_123",), ("unknown",)], ["k"])
    out = split_composite_key(df, "k", {"cat": (1, 5), "prod": (7, None)}).collect()
    assert [(r.cat, r.prod, r.intelligent_key) for r in out] == [
        ("ab_cd", "ef_123", "ab_cd_ef_123"), ("unknown", "unknown", "unknown")]
    df2 = strings(spark, [("xyz00011001",), ("unknown",), ("123",)], ["cid"])
    parts = split_bounds(KeySplit("cid", "trailing", prefix_name="prefix", id_name="id"))
    out2 = split_composite_key(df2, "cid", {"pre": parts["prefix"], "id": parts["id"]}).collect()
    assert [(r.pre, r.id) for r in out2] == [("xyz000", "11001"), ("unknown", "unknown"), ("", "123")]


def test_value_brackets_and_duration_classes(spark):
    v = spark.createDataFrame([(165603,), (165604,), (334368,), (612000,)], "v long")
    assert [r.b for r in v.select(bracket_of("v").alias("b")).collect()] == ["<25%", "25-50%", "50-75%", "75%>"]
    d = spark.createDataFrame([(730,), (731,), (1460,), (1461,), (2920,), (2921,)], "d int")
    assert [r.c for r in d.select(duration_class_of("d").alias("c")).collect()] == [
        "variable price", "stable price", "stable price", "Very stable price", "Very stable price",
        "Very very stable price"]


def test_surrogate_hash_is_xxhash64_of_text(spark):
    df = strings(spark, [("11001",), (None,)], ["k"])
    assert [r.h for r in df.select(surrogate_hash("k").alias("h")).collect()] == [-5485033990744338075, None]


def test_share_rollup_vectors(spark):
    rows = []
    for acct, shares in {"a": ["0.5", "0.5"], "b": ["0.9"], "c": ["1.1"], "d": ["0.89"], "e": ["1", "1"],
                         "f": ["x"], "h": [".004", ".004", ".004"]}.items():
        rows += [(acct, f"{acct}{i}", s) for i, s in enumerate(shares)]
    rows.append(("g", None, "1"))
    df = strings(spark, rows, ["acct", "name", "pct"]).withColumn(
        "share", F.round(F.col("pct").try_cast("decimal(38,18)"), 2))
    out = {r.acct: (r.dim_name_list, r.total_share) for r in share_rollup(df, ["acct"], "name", "share").collect()}
    assert out == {"a": (["a0", "a1"], Decimal("1.00")), "b": (["b0"], Decimal("0.90")),
                   "c": (["c0"], Decimal("1.10")), "g": ([], Decimal("1.00"))}


def test_runs_ignore_missing_years(spark):
    rows = [("x", datetime.date(y, 1, 1), b) for y, b in
            [(2021, "l"), (2022, "l"), (2023, "h"), (2024, "l"), (2025, "l")]]
    rows += [("y", datetime.date(2017, 1, 1), "l"), ("y", datetime.date(2025, 1, 1), "l")]
    df = spark.createDataFrame(rows, "acct string, d date, b string")
    runs = collapse_runs(change_flags(df, "acct", "d", "b"), "acct", "d", "b")
    got = sorted((r.acct, r.b, r.start_date.year, r.end_date.year) for r in runs.collect())
    assert got == [("x", "h", 2023, 2023), ("x", "l", 2021, 2022), ("x", "l", 2024, 2025), ("y", "l", 2017, 2025)]


def test_upsert_lets_null_overwrite_listed_columns(spark):
    schema = "k string, city string, v long"
    target = spark.createDataFrame([("k1", "a", 100)], schema)
    source = spark.createDataFrame([("k1", None, 200), ("k2", "b", 300)], schema)
    out = sorted(tuple(r) for r in upsert(target, source, ["k"], ["city"]).collect())
    assert out == [("k1", None, 100), ("k2", "b", 300)]


def test_consolidate_prefers_table_order_and_optional_missing_values(spark):
    crm = spark.createDataFrame([("1", "unknown"), ("2", "male")], "id string, g string")
    erp = spark.createDataFrame([("1", "female"), ("3", "f")], "id string, g string")
    plain = {r.id: r.g for r in consolidate_sources([crm, erp], "id", ["id", "g"]).collect()}
    assert plain == {"1": "unknown", "2": "male", "3": "f"}
    known = {r.id: r.g for r in consolidate_sources([crm, erp], "id", ["id", "g"], ["unknown"]).collect()}
    assert known == {"1": "female", "2": "male", "3": "f"}


def test_checks_count_violations_and_null_passes(spark):
    df = spark.createDataFrame([("2020", "a", "77001", 5), ("2020", "a", "7701", None), ("2021", None, None, -1)],
                               "y string, acct string, zip string, v long")
    checks = [Check("nn", "not_null", "acct"), Check("len", "length", "zip", 5),
              Check("rng", "range", "v", (0, 10)), Check("uniq", "unique", "acct"),
              Check("min", "min_rows", None, (F.col("acct").isNotNull(), 2))]
    got = {(r.group_key, r.check_name): (r.measure, r.status) for r in run_checks(df, "t", checks, "y").collect()}
    assert got[("2020", "len")] == (1, "FAIL")
    assert got[("2020", "rng")] == (0, "PASS")
    assert got[("2021", "rng")] == (1, "FAIL")
    assert got[("2020", "uniq")] == (1, "FAIL")
    assert got[("2021", "nn")] == (1, "FAIL")
    assert got[("2020", "min")] == (2, "PASS")
    assert got[("2021", "min")] == (0, "FAIL")


def test_quarantine_reasons_in_order(spark):
    df = strings(spark, [("1", "road"), ("1", "x"), ("unknown", None), ("2", "road")], ["id", "line"])
    out = quarantine_split(df, QuarantineRules(("id",), {"line": ["road"]})).collect()
    got = sorted((r.id, r.line, r.accepted, tuple(r.reasons)) for r in out)
    # keys are counted among the rows that the value rules leave
    assert got == [("1", "road", True, ()), ("1", "x", False, ("enum:line",)),
                   ("2", "road", True, ()), ("unknown", None, False, ("enum:line", "key_unknown"))]


def test_html_cells_strip_fragments_and_decode_entities():
    # Made-up page for the test: a navigation table, then the listing table.
    html = ('<table class="nav"><tr><td>Home</td></tr></table>'
            '<table class="t x"><thead><tr><th>h</th></tr></thead><tbody>'
            '<tr><td> A <b>&amp; B</b></td><td>2</td></tr>'
            '<tr><td>only</td></tr></tbody></table>')
    assert table_body_rows(html, "t x") == [["A& B", "2"], ["only"]]
    assert table_body_rows(html, "missing") == []
    assert table_body_rows(None, "t x") == []


def test_share_rollup_with_a_hot_account(spark):
    # Made-up owner lines: one timeshare-like account holds most lines with tiny shares,
    # another holds one full share plus many zero shares; both must be exact.
    rows = [("hot", f"owner {i:05d}", "0.00002") for i in range(20000)]
    rows += [("full", "main owner", "1")] + [("full", f"minor {i:04d}", "0") for i in range(3000)]
    rows += [("small", "a", "0.5"), ("small", "b", "0.5")]
    df = strings(spark, rows, ["acct", "name", "pct"]).repartition(8).withColumn(
        "share", F.round(F.col("pct").try_cast("decimal(38,18)"), 2))
    out = {r.acct: r for r in share_rollup(df, ["acct"], "name", "share").collect()}
    assert set(out) == {"full", "small"}
    assert len(out["full"].dim_name_list) == 3001
    assert out["full"].dim_name_list == sorted(out["full"].dim_name_list)
    assert out["small"].dim_name_list == ["a", "b"]


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition")


def test_latest_file_lines_tell_repeats_by_whole_lines(spark):
    rows = [("a", "1", "x", 1), ("a", "2", "x", 2), ("a", "2", "x", 2), ("a", "2", "y", 2),  # the second file counts
            (None, "3", "x", 1), (None, "4", None, 2), (None, "4", "", 2), ("", "5", "x", 1)]
    df = spark.createDataFrame(rows, "acct string, value string, note string, loaded_at int")
    kept = latest_file_lines(df, {"key": F.col("acct")}, ["value"])
    assert sorted(map(tuple, kept.collect()), key=str) == [("", "5"), ("a", "2"), ("a", "2"), (None, "4"), (None, "4")]


def test_latest_file_lines_may_keep_repeats_and_then_shuffle_fewer_columns(spark):
    rows = [("a", "1", "x", 1), ("a", "2", "x", 2), ("a", "2", "x", 2), (None, "3", "x", 1), (None, "4", "x", 2)]
    df = spark.createDataFrame(rows, "acct string, value string, note string, loaded_at int")
    kept = latest_file_lines(df, {"key": F.col("acct")}, ["value", "note"], repeats=True)
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", "2", "x"), ("a", "2", "x"), (None, "4", "x")]
    plan = kept.select("key", "value")._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" not in plan and "note" not in plan.split("LogicalRDD")[0]


def test_lines_are_shuffled_once_for_the_latest_file_and_once_for_the_roll_up(spark):
    df = spark.createDataFrame([("a", "n", "note", "1", 1)], "acct string, name string, note string, share string, loaded_at int")
    kept = latest_file_lines(df, {"key": F.col("acct")}, ["name", "share"])
    assert shuffles(kept) == 2  # the lines and the latest load time of every key
    shares = df.withColumn("share", F.col("share").cast("decimal(10,2)"))
    assert shuffles(share_rollup(shares, ["acct"], "name", "share")) == 2  # the lines and the total of every key


def test_owner_lines_are_shuffled_once_for_totals_and_names_joined_by_year(spark, tmp_path):
    # Made-up owner lines.
    spark.createDataFrame(
        [("1", "1", "DOE", "", "0.5", "owners_2020.txt", 1), ("1", "2", "ROE", "", "0.5", "owners_2020.txt", 1)],
        "acct string, ln_num string, name string, aka string, pct_own string, src_file string, loaded_at int",
    ).write.parquet(str(tmp_path / "owners"))
    homes = spark.createDataFrame([("1", datetime.date(2020, 1, 1))], "dim_account_number string, dim_year_date date")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        owners = housing.clean_owners(spark.read.parquet(str(tmp_path / "owners")), [2020])
        joined = housing.enrich_owners(homes, owners)
        assert [r["dim_name_list"] for r in joined.collect()] == [["doe", "roe"]]
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("ReusedExchange") == 2  # the lines and the latest load time of every key
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
