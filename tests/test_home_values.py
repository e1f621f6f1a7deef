"""Home status, forecasts, area quantiles and bracket survival against plain Python over the same history."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from sluice.plans import home_values as V
from sluice.plans import housing as H
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table
from tests.conftest import data_dir

PARAMS = H.HousingParams(min_rows=1, audit=False)


@pytest.fixture(scope="module")
def build(spark):
    raw = [read_table(spark, data_dir("sf0.01"), t) for t in ("property_rolls", "owner_lines", "zip_pages")]
    return H.build_history(*raw, Warehouse(spark, new_work_dir(spark, "test-values")), PARAMS)


@pytest.fixture(scope="module")
def kept(build):
    return H.exclude_sentinels(build.history).collect()


def test_counted_homes_are_those_of_the_brackets(spark, build, kept):
    raw = read_table(spark, data_dir("sf0.01"), "property_rolls")
    found = V.home_report_status(raw, build.passing_years, build.zip_lookup, PARAMS.years).collect()
    status = {(r[H.ACCOUNT], r[H.YEAR]): r["status"] for r in found}
    assert len(status) == len(found) and set(status.values()) == set(V.STATUSES)
    assert {key for key, s in status.items() if s == "counted"} == {(r[H.ACCOUNT], r[H.YEAR]) for r in kept}
    assert {(r[0], r[1]) for r in build.property_clean.select(H.ACCOUNT, H.YEAR).collect()} <= set(status)
    disguised = raw.withColumns({"acct": F.concat(F.lit(" "), F.upper("acct")), "state_class": F.lower("state_class")})
    again = V.home_report_status(disguised, build.passing_years, build.zip_lookup, PARAMS.years)
    assert {(r[H.ACCOUNT], r[H.YEAR]): r["status"] for r in again.collect()} == status


def test_the_furthest_of_a_homes_lines_decides(spark, build):
    # Made-up lines of homes that each stop at another rule.
    lines = [("1", "X1", "77001", "5"), ("2", "a1", "123", "5"), ("3", "A2 ", "77001", None), ("3", "x", "77001", "5"),
             ("4", "a1", "", "5"), ("5", "a1", "99999", "5"), ("", None, None, None)]
    raw = spark.createDataFrame([(a, "2020", "", "", z, c, "1", "1", v, "f", datetime.datetime(2020, 4, 1))
                                 for a, c, z, v in lines],
                                "acct string, yr string, site_addr_1 string, site_addr_2 string, site_addr_3 string, "
                                "state_class string, bld_ar string, land_ar string, tot_mkt_val string, "
                                "src_file string, loaded_at timestamp_ntz")
    status = lambda years: {r[H.ACCOUNT]: r["status"] for r in
                            V.home_report_status(raw, years, build.zip_lookup, (2020,)).collect()}
    assert status([datetime.date(2020, 1, 1)]) == {
        "1": "other_class", "2": "bad_zip", "3": "no_value", "4": "unknown_zip", "5": "unknown_zip", "unknown": "other_class"}
    assert status([])["4"] == "year_failed"


def test_forecasts_are_close_and_rest_on_earlier_years_alone(spark, build, kept):
    found = V.next_year_values(build.history, (2025, 2026)).collect()
    predicted = {(r[H.ACCOUNT], r[H.YEAR].year): r for r in found}
    value = {(r[H.ACCOUNT], r[H.YEAR].year): r[V.VALUE] for r in kept}
    assert len(found) == len(predicted)
    assert {(a, y - 1) for a, y in predicted} == {(a, y) for a, y in value if y in (2024, 2025)}
    assert all(r["predicted_value"] > 0 and r["last_value"] == value[a, y - 1] for (a, y), r in predicted.items())
    known = [(r["predicted_value"] / value[a, y], r["last_value"] / value[a, y])
             for (a, y), r in predicted.items() if (a, y) in value]
    assert len(known) >= 500 and 0.98 <= median(p for p, _ in known) <= 1.02
    assert median(abs(p - 1) for p, _ in known) <= 1.1 * median(abs(q - 1) for _, q in known)
    changed = build.history.withColumn(V.VALUE, F.when(F.year(H.YEAR) == 2025, 7 * F.col(V.VALUE)).otherwise(F.col(V.VALUE)))
    again = V.next_year_values(changed, (2025,)).collect()
    assert {(r[H.ACCOUNT], 2025): r for r in again} == {k: r for k, r in predicted.items() if k[1] == 2025}


def test_small_groups_follow_the_larger_one(spark):
    # Made-up homes: one ZIP doubles every year, the county's others stand still; one ZIP has a single home.
    homes = [(f"{z}-{i}", z, y, 100 * (2 ** (y - 2020) if z == "A" else 1)) for z, n in (("A", 9), ("B", 40), ("C", 1))
             for i in range(n) for y in (2020, 2021)]
    history = spark.createDataFrame([(a, datetime.date(y, 1, 1), z, "a1", v) for a, z, y, v in homes],
                                    "dim_account_number string, dim_year_date date, dim_zip_code string, "
                                    "dim_state_class string, m_total_market_value bigint")
    found = {r[H.ACCOUNT]: r["predicted_value"] for r in V.next_year_values(history, (2022,), least_homes=5).collect()}
    assert (found["A-1"], found["B-1"], found["C-0"]) == (400, 100, 100)
    first = V.next_year_values(history.filter("year(dim_year_date) = 2020"), (2021,)).collect()
    assert len(first) == 50 and all(r["predicted_value"] == r["last_value"] for r in first)


def test_area_quantiles_come_within_a_hundredth(spark, build, kept):
    wh = Warehouse(spark, new_work_dir(spark, "test-sketches"))
    found = V.area_value_quantiles(V.store_value_sketches(build.history, wh)).collect()
    values = defaultdict(list)
    for r in kept:
        for area in (("zip", r["dim_zip_code"]), ("city", r["dim_city"]), ("county", "all")):
            for year in (r[H.YEAR], None):
                values[(*area, year)].append(r[V.VALUE])
    assert {(r["level"], r["area"], r[H.YEAR]) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        group = sorted(values[r["level"], r["area"], r[H.YEAR]])
        assert r["n"] == len(group) and r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            places = [i for i, x in enumerate(group, 1) if x == v]
            assert places and min(abs(p - math.ceil(q * len(group))) for p in places) <= 1 + len(group) / 100


def test_survival_counts_open_stays(spark, build):
    runs = H.bracket_runs(build.history)
    by_account, ages = defaultdict(list), defaultdict(list)
    for r in runs.collect():
        by_account[r[H.ACCOUNT]].append(r)
    for own in by_account.values():
        own.sort(key=lambda r: r["start_date"])
        for r, following in zip(own, [*own[1:], None]):
            end = following["start_date"] if following else r["end_date"]
            ages[r["quartile"]].append((end.year - r["start_date"].year, following is not None))
    wanted = {}
    for bracket, seen in ages.items():
        share = 1.0
        for age in sorted({a for a, ended in seen if ended}):
            at_risk, ended = sum(a >= age for a, _ in seen), seen.count((age, True))
            share *= 1 - ended / at_risk
            wanted[bracket, age] = (at_risk, ended, pytest.approx(share))
    found = V.bracket_survival(runs).collect()
    assert {(r["quartile"], r["age_years"]): tuple(r)[2:] for r in found} == wanted


def test_comparables_are_the_nearest_in_size(spark):
    rng = random.Random(6)
    # Made-up homes: many of one size, sizes that tie on both sides, and homes without a size.
    homes = [(f"{i:03d}", rng.choice(["77001", "77002"]), rng.choice(["a", "b"]),
              rng.choice([None, 0, 1000, 1000, 1010, 990, rng.randrange(900, 1100)]), rng.randrange(1, 9) * 10_000)
             for i in range(150)] + [("900", "77003", "a", 1000, 5), ("901", "77004", "a", 9, 5), ("902", "77004", "a", 9, 7)]
    history = spark.createDataFrame([(a, datetime.date(2025, 1, 1), z, c, s, v) for a, z, c, s, v in homes],
                                    "dim_account_number string, dim_year_date date, dim_zip_code string, "
                                    "dim_state_class string, m_building_area bigint, m_total_market_value bigint")
    wanted = {}
    for a, z, c, s, v in homes:
        near = sorted((abs(o[3] - s), o[0], o[4] / o[3]) for o in homes
                      if s and o[3] and o[0] != a and o[1:3] == (z, c))[:4]
        rates = sorted(r for _, _, r in near)
        value = s * rates[math.ceil(len(rates) / 2) - 1] if rates else None
        wanted[a] = (z, v, len(near), value and pytest.approx(value), value and pytest.approx(v / value))
    found = V.comparable_home_values(history, comparables=4).collect()
    assert len(found) == len(homes) and {r[H.ACCOUNT]: tuple(r)[1:] for r in found} == wanted
