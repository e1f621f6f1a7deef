"""Published housing queries: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the landed tables ``property_rolls``,
``owner_lines`` and ``zip_pages`` as Parquet.  Queries that publish
tables write them under a fresh folder inside the cluster's shared
folder (``spark.checkpoint.dir``) and return what they read back.

Gates use ``ENTRY_MIN_ROWS`` usable rows per year instead of the
production floor of 1,000,000 so that small extracts can be published;
the job functions in ``sluice.plans.housing`` take ``min_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import UNKNOWN, blank_to, trim_lower
from sluice.operators.cleaning import alias_expr
from sluice.operators.formats import format_drift
from sluice.operators.quality import Check, run_checks
from sluice.plans import change_feed, home_values
from sluice.plans import housing as H
from sluice.plans.history import (
    correct_late_files,
    create_reports_once,
    merge_year_into_history,
    publish_runs,
)
from sluice.plans.history import yearly_history_loop as run_yearly_loop
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table

ENTRY_MIN_ROWS = 1


def _raw(spark: SparkSession, root: str):
    return (read_table(spark, root, "property_rolls"), read_table(spark, root, "owner_lines"),
            read_table(spark, root, "zip_pages"))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _params(**kw) -> H.HousingParams:
    kw.setdefault("min_rows", ENTRY_MIN_ROWS)
    return H.HousingParams(**kw)


def _build(spark: SparkSession, root: str, label: str = "housing", **kw) -> H.HistoryBuild:
    return H.build_history(*_raw(spark, root), _warehouse(spark, label), _params(**kw))


def _history(spark: SparkSession, root: str) -> DataFrame:
    """The published history of a gated build (stage metrics not collected)."""
    return _build(spark, root, audit=False).history


def _runs(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    """Build and publish the history, then publish and return the bracket runs."""
    wh = _warehouse(spark, "housing")
    params = _params(audit=False)
    build = H.build_history(*_raw(spark, root), wh, params)
    return wh, publish_runs(wh, build.history, params)


# --- row-wise cleaning views --------------------------------------------------


def normalize_owner_text(spark: SparkSession, root: str) -> DataFrame:
    """Owner lines with account and name trimmed of spaces and lower-cased."""
    raw = read_table(spark, root, "owner_lines")
    return raw.select(trim_lower("acct").alias("dim_account_number"), "ln_num",
                      trim_lower("name").alias("dim_name"), "src_file", "loaded_at")


def property_validity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw property lines that are a1/a2 homes with a five-digit ZIP."""
    raw = read_table(spark, root, "property_rolls")
    typed = raw.select(
        blank_to(trim_lower("acct"), UNKNOWN).alias("dim_account_number"),
        "yr",
        blank_to(trim_lower("state_class"), UNKNOWN).alias("dim_state_class"),
        blank_to(trim_lower("site_addr_3"), H.ZIP_SENTINEL).alias("dim_zip_code"),
    )
    return H.validity_filter(typed, "dim_account_number", "dim_state_class", "dim_zip_code")


def replace_values(spark: SparkSession, root: str) -> DataFrame:
    """Whole-value replacements of ZIP classifications and property classes."""
    raw, pages = read_table(spark, root, "property_rolls"), read_table(spark, root, "zip_pages")
    zip_rows = H.zip_page_rows(pages)
    zip_part = zip_rows.select(
        F.lit("zip").alias("source"), F.col("classification_class").alias("original"),
        alias_expr(trim_lower("classification_class"),
                   {v: [k] for k, v in H.CLASSIFICATION_REPLACEMENTS.items()}).alias("replaced"))
    prop_part = raw.select(
        F.lit("property").alias("source"), F.col("state_class").alias("original"),
        alias_expr(trim_lower("state_class"), {v: [k] for k, v in H.STATE_CLASS_NAMES.items()}).alias("replaced"))
    return zip_part.unionByName(prop_part)


def distinct_state_classes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` distinct cleaned state classes with their line counts."""
    raw = read_table(spark, root, "property_rolls")
    cls = blank_to(trim_lower("state_class"), UNKNOWN).alias("dim_state_class")
    return (raw.groupBy(cls).agg(F.count(F.lit(1)).alias("value_rows"))
            .orderBy("dim_state_class").limit(n))


def landing_nonempty_probe(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: whether it has lines and a line with a usable account."""
    def probe(name: str) -> DataFrame:
        raw = read_table(spark, root, name)
        files = raw.select("src_file").distinct()
        out = files.select("src_file", F.lit(False).alias("usable"))
        for (file,) in files.collect():
            # a file's search ends at its first usable line
            found = raw.filter((F.col("src_file") == file) & (F.trim("acct") != "")).select("src_file").limit(1)
            out = out.union(found.select("src_file", F.lit(True)))
        return out.groupBy("src_file").agg(F.bool_or("usable").alias("has_usable_account")).select(
            F.lit(name).alias("table_name"), "src_file", F.lit(True).alias("has_rows"), "has_usable_account")
    return probe("property_rolls").unionByName(probe("owner_lines"))


def owner_share_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every raw owner line rolled up per account and year; accounts whose shares total 0.90-1.10."""
    return H.owner_share_rollup(read_table(spark, root, "owner_lines"))


def zip_page_extract(spark: SparkSession, root: str) -> DataFrame:
    """Body rows of the ZIP listing table on every fetched page (raw ZIP table overwritten)."""
    rows = H.zip_page_rows(read_table(spark, root, "zip_pages"))
    return _warehouse(spark, "zip").overwrite(rows, "bronze", "zip_codes")


def zip_lookup_clean(spark: SparkSession, root: str) -> DataFrame:
    """The gated, published ZIP lookup of the latest listing page."""
    return H.publish_zip_lookup(read_table(spark, root, "zip_pages"), _warehouse(spark, "zip"), _params())


def property_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean property rows of every year, staged and gated; passing years are published."""
    raw, params = read_table(spark, root, "property_rolls"), _params()
    H.require_columns(raw, H.PROPERTY_REQUIRED, "property")
    clean = H.clean_property(raw, params.years).select(*H.PROPERTY_CLEAN_COLUMNS)
    return H.publish_clean_years(clean, "property", raw.count(), _warehouse(spark, "property"), params, {
        "empty_street_rows": F.count_if(F.col("dim_street") == UNKNOWN),
        "empty_market_value_rows": F.count_if(F.col("m_total_market_value") == 0),
        "invalid_zips": F.count_if(F.col("dim_zip_code") == H.ZIP_SENTINEL)})


def owner_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean owner name lists of every year, staged and gated; passing years are published."""
    raw, params = read_table(spark, root, "owner_lines"), _params()
    H.require_columns(raw, H.OWNER_REQUIRED, "owners")
    clean = H.clean_owners(raw, params.years).select(H.ACCOUNT, H.YEAR, "dim_name_list")
    return H.publish_clean_years(clean, "owners", raw.count(), _warehouse(spark, "owners"), params,
                                 {"empty_name_lists": F.count_if(F.size("dim_name_list") == 0)})


def stage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per year: raw lines, clean rows, and clean rows with an unknown street, zero value or sentinel ZIP."""
    raw = read_table(spark, root, "property_rolls")
    return H.property_profile(raw, H.clean_property(raw, _params().years))


def conform_zip(spark: SparkSession, root: str) -> DataFrame:
    """Clean property rows with ZIP and city conformed to the ZIP lookup ('00000' when unmatched)."""
    raw_p, _, pages = _raw(spark, root)
    lookup = H.publish_zip_lookup(pages, _warehouse(spark, "zip"), _params())
    return H.conform_zip(H.clean_property(raw_p, _params().years), lookup).select(*H.PROPERTY_CLEAN_COLUMNS)


def owner_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Conformed property rows with the same year's owner name list (NULL when none)."""
    raw_p, raw_o, pages = _raw(spark, root)
    lookup = H.publish_zip_lookup(pages, _warehouse(spark, "zip"), _params())
    conformed = H.conform_zip(H.clean_property(raw_p, _params().years), lookup)
    return H.enrich_owners(conformed, H.clean_owners(raw_o, _params().years)).select(*H.HISTORY_COLUMNS)


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per year, unmatched rows both ways for property/ZIP lookup and property/owners."""
    return H.orphan_report(*_clean_tables(spark, root))


def input_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per raw source and year: missing required columns and rows with every required field."""
    raw_p, raw_o, pages = _raw(spark, root)
    return H.input_contract(raw_p, raw_o, H.zip_page_rows(pages))


# --- checks -------------------------------------------------------------------


def _clean_tables(spark: SparkSession, root: str):
    (raw_p, raw_o, pages), years = _raw(spark, root), _params().years
    return H.clean_property(raw_p, years), H.clean_owners(raw_o, years), H.clean_zip_lookup(pages)


def _check_rows(prop, owners, lookup, checks_by_table: dict) -> DataFrame:
    parts = []
    tables = {"zip_lookup_clean": (lookup, None), "owner_clean": (owners, H.YEAR), "property_clean": (prop, H.YEAR)}
    for table, checks in checks_by_table.items():
        df, group = tables[table]
        parts.append(run_checks(df, table, checks, group))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(H.YEAR, F.col("group_key").cast("date"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required columns of the ZIP lookup, owners and property, per year."""
    prop, owners, lookup = _clean_tables(spark, root)
    rows = _check_rows(prop, owners, lookup, {
        "zip_lookup_clean": [Check("not_null_dim_zip_code", "not_null", "dim_zip_code"),
                             Check("not_null_dim_city", "not_null", "dim_city")],
        "owner_clean": [Check("not_null_dim_account_number", "not_null", H.ACCOUNT)],
        "property_clean": [Check("not_null_dim_account_number", "not_null", H.ACCOUNT)],
    })
    return rows.select("check_name", "test_table", H.YEAR, F.col("measure").alias("violations"), "status")


def _violations(rows: DataFrame) -> DataFrame:
    return rows.select("test_table", H.YEAR, F.col("measure").alias("violations"), "status")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys per clean table and year (accounts; ZIP codes in the lookup)."""
    prop, owners, lookup = _clean_tables(spark, root)
    return _violations(_check_rows(prop, owners, lookup, {
        "zip_lookup_clean": [Check("unique", "unique", "dim_zip_code")],
        "owner_clean": [Check("unique", "unique", H.ACCOUNT)],
        "property_clean": [Check("unique", "unique", H.ACCOUNT)],
    }))


def check_min_rows(spark: SparkSession, root: str, min_rows: int = ENTRY_MIN_ROWS) -> DataFrame:
    """Usable rows per clean owner and property year against the minimum."""
    prop, owners, lookup = _clean_tables(spark, root)
    rows = _check_rows(prop, owners, lookup, {
        "owner_clean": [Check("min_rows", "min_rows", None, (F.col(H.ACCOUNT).isNotNull(), min_rows))],
        "property_clean": [Check("min_rows", "min_rows", None, (H.usable_property(), min_rows))],
    })
    return rows.select("test_table", H.YEAR, F.col("measure").alias("usable_rows"), "status")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Clean property rows per year whose state class is not a mapped class name."""
    prop, owners, lookup = _clean_tables(spark, root)
    return _violations(_check_rows(prop, owners, lookup, {"property_clean": [
        Check("accepted", "accepted", "dim_state_class", tuple(H.STATE_CLASS_NAMES.values()))]}))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Clean property rows per year whose market value is outside 0-100,000,000."""
    prop, owners, lookup = _clean_tables(spark, root)
    return _violations(_check_rows(prop, owners, lookup, {"property_clean": [
        Check("range", "range", "m_total_market_value", H.MARKET_VALUE_RANGE)]}))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """ZIP codes whose length is not five, in the lookup and per property year."""
    prop, owners, lookup = _clean_tables(spark, root)
    return _violations(_check_rows(prop, owners, lookup, {
        "zip_lookup_clean": [Check("length", "length", "dim_zip_code", 5)],
        "property_clean": [Check("length", "length", "dim_zip_code", 5)],
    }))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every gate's outcome per year; a failing gate does not keep the others from running."""
    return H.evaluate_gates(*_raw(spark, root), _warehouse(spark, "gates"), _params())


# --- history and reports --------------------------------------------------------


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The per-account yearly history of every passing year, published partitioned by year, with orphan counts and metrics logged."""
    return _build(spark, root).history


def exclude_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """History rows with a real market value and ZIP (sentinels dropped)."""
    return H.exclude_sentinels(_history(spark, root))


def value_brackets(spark: SparkSession, root: str) -> DataFrame:
    """Each kept history row with its fixed income-based price bracket."""
    return H.value_brackets(_history(spark, root))


def bracket_change_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per kept history row: whether the bracket changed since the previous kept row, and its run."""
    return H.bracket_change_flags(_history(spark, root))


def bracket_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of unchanged price bracket, published to the runs table."""
    return _runs(spark, root)[1]


def duration_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every bracket run with its length in days and stability class."""
    return H.duration_classes(H.bracket_runs(_history(spark, root)))


def current_bracket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Homes per bracket among runs ending on the as-of date (published)."""
    wh, runs = _runs(spark, root)
    return wh.overwrite(H.current_bracket_counts(runs), "gold", "current_bracket_counts")


def stability_report(spark: SparkSession, root: str) -> DataFrame:
    """Current homes by how long their bracket has held, most stable first (published)."""
    wh, runs = _runs(spark, root)
    return wh.overwrite(H.stability_report(runs), "gold", "stability_report").orderBy("sort_order")


def bracket_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Current homes by number of bracket changes and current bracket (published)."""
    wh, runs = _runs(spark, root)
    return wh.overwrite(H.bracket_change_report(runs), "gold", "bracket_change_report").orderBy("quartile_changes")


def supply_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Current homes per bracket against the household demand named for it."""
    return H.supply_vs_demand(H.bracket_runs(_history(spark, root)))


def median_stability(spark: SparkSession, root: str) -> DataFrame:
    """Lower medians of run length and change count per bracket and overall."""
    return H.median_stability(H.bracket_runs(_history(spark, root)))


def market_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate quartile cut points of market value per year."""
    return H.market_value_quantiles(_history(spark, root))


def bracket_counts_by_zip_class(spark: SparkSession, root: str) -> DataFrame:
    """Current homes per bracket by the ZIP's classification."""
    build = _build(spark, root)
    return H.bracket_counts_by_zip_class(H.bracket_runs(build.history), build.history, build.zip_lookup)


def stability_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Current homes by city, stability class and bracket."""
    build = _build(spark, root, audit=False)
    return H.stability_by_city(H.bracket_runs(build.history), build.history, build.zip_lookup)


def bracket_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year price-bracket transition matrix of the history."""
    return H.bracket_transitions(_history(spark, root))


def owner_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per year and bracket, homes whose owners changed since their previous kept year."""
    return H.owner_turnover(_history(spark, root))


def run_log(spark: SparkSession, root: str, run_id: str = "run") -> DataFrame:
    """The run log of a logged history build: one status row per step and year."""
    from sluice.plans.audit import AuditLog
    wh = _warehouse(spark, "housing")
    H.build_history(*_raw(spark, root), wh, _params(run_id=run_id))
    return AuditLog(wh, run_id).read("run_log")


def check_log(spark: SparkSession, root: str, run_id: str = "run") -> DataFrame:
    """The check log of a logged history build: the latest result of every check."""
    from sluice.plans.audit import AuditLog
    wh = _warehouse(spark, "housing")
    H.build_history(*_raw(spark, root), wh, _params(run_id=run_id))
    return AuditLog(wh, run_id).read("check_log")


def metric_log(spark: SparkSession, root: str, run_id: str = "run") -> DataFrame:
    """The metric log of a logged history build: stage counts as named numbers."""
    from sluice.plans.audit import AuditLog
    wh = _warehouse(spark, "housing")
    H.build_history(*_raw(spark, root), wh, _params(run_id=run_id))
    return AuditLog(wh, run_id).read("metric_log")


# --- incremental maintenance ------------------------------------------------------

MERGE_CUTOFF = "2023-01-01"
MERGE_YEAR = 2022
LATE_CUTOFF = "2026-01-01"
REPORT_CUTOFF = "2024-06-01"
REPORT_AS_OF = "2024-01-01"


def history_year_merge(spark: SparkSession, root: str, year: int = MERGE_YEAR,
                       cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """History from files before ``cutoff``, then ``year`` merged from all files."""
    return merge_year_into_history(*_raw(spark, root), _warehouse(spark, "merge"), _params(audit=False), year, cutoff)


def yearly_history_loop(spark: SparkSession, root: str) -> DataFrame:
    """The history built one gated year at a time, each merged before the next."""
    return run_yearly_loop(*_raw(spark, root), _warehouse(spark, "loop"), _params(audit=False))


def late_year_correction(spark: SparkSession, root: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Bracket runs after late corrected files, recomputed for touched accounts only."""
    return correct_late_files(*_raw(spark, root), _warehouse(spark, "late"), _params(audit=False), cutoff)


def create_once_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stability report of the first of two runs; reports are written only once."""
    reports = create_reports_once(*_raw(spark, root), _warehouse(spark, "reports"),
                                  _params(as_of=REPORT_AS_OF, audit=False), REPORT_CUTOFF)
    return reports["stability_report"]


def multi_home_owners(spark: SparkSession, root: str) -> DataFrame:
    """Owners of several current homes, with those in the target households' bracket."""
    return H.multi_home_owners(_history(spark, root))


def value_index_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Per ZIP, how the same homes' market values moved from year to year (index from 100)."""
    return H.value_index_by_zip(_history(spark, root))


def history_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every change that each landing made to the stored history: inserted, updated and deleted home years."""
    wh = _warehouse(spark, "feed")
    change_feed.update_history(*_raw(spark, root), wh, _params(audit=False))
    return change_feed.changes(wh)


def home_report_status(spark: SparkSession, root: str) -> DataFrame:
    """For every home and year of the rolls, whether the price-bracket reports count it and, if not, why."""
    build = _build(spark, root, audit=False)
    return home_values.home_report_status(
        read_table(spark, root, "property_rolls"), build.passing_years, build.zip_lookup, _params().years)


FORECAST_YEARS = (2025, 2026)


def next_year_values(spark: SparkSession, root: str) -> DataFrame:
    """Expected market value and bracket of every home, for the coming year and, as proof, the last known one."""
    return home_values.next_year_values(_history(spark, root), FORECAST_YEARS)


def area_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Market value quartiles of every ZIP, city and the county, from summaries stored per ZIP and year."""
    sketches = home_values.store_value_sketches(_history(spark, root), _warehouse(spark, "sketches"))
    return home_values.area_value_quantiles(sketches)


def bracket_survival(spark: SparkSession, root: str) -> DataFrame:
    """How likely homes are to stay in a price bracket beyond each age, open stays included."""
    return home_values.bracket_survival(H.bracket_runs(_history(spark, root)))


def delivery_format_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and column, lines in formats never delivered before and how far the mix of formats moved."""
    drift = [format_drift(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*")
             for name in ("property_rolls", "owner_lines")]
    return drift[0].unionByName(drift[1])


def comparable_home_values(spark: SparkSession, root: str) -> DataFrame:
    """Every current home's market value against that of the homes most like it in its ZIP."""
    return home_values.comparable_home_values(_history(spark, root))
