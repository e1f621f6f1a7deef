"""The housing-stability job.

Yearly property rolls and owner lists, plus a fetched ZIP listing page,
become a per-account yearly history, then runs of unchanged price
bracket, then stability reports:

    raw lines --clean--> staged yearly tables --gate--> history
    history --exclude sentinels, bracket, runs--> runs --> reports

Every year is handled in one plan with the year as a column (and as the
partition of every written table), so a backfill of all years costs the
same shuffles as one year.  Cleaning is row-wise; the shuffles are the
latest-file choice, owner roll-up, owner join and the run window, each
keyed by account (and year).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.brackets import (
    HOUSING_BRACKETS,
    HOUSING_DURATIONS,
    BracketCuts,
    DurationClasses,
    bracket_of,
    duration_class_of,
    duration_order_of,
)
from sluice.functions.casting import lenient_integer, rounded_decimal, year_start
from sluice.functions.text import (
    UNKNOWN,
    blank_to,
    is_exact_digits,
    spaces_to_underscores,
    trim_lower,
    year_in_text,
)
from sluice.operators.cleaning import alias_expr
from sluice.operators.joins import conform_to_lookup, enrich_left, orphan_counts
from sluice.operators.quality import Check, GateFailed, gate_outcome, run_checks
from sluice.operators.rollups import share_rollup
from sluice.operators.runs import change_flags, collapse_runs, run_ordinals
from sluice.operators.snapshots import latest_file_lines, loaded_before
from sluice.plans.audit import AuditLog
from sluice.sinks import Warehouse, upsert
from sluice.sources.html_tables import extract_table_rows

# Raw property columns the job reads, in landed order.
PROPERTY_COLUMNS = (
    "acct", "yr", "mailto", "mail_addr_1", "mail_city", "mail_state", "mail_zip",
    "str_num", "str", "str_sfx", "site_addr_1", "site_addr_2", "site_addr_3",
    "state_class", "school_dist", "neighborhood_code", "yr_impr", "bld_ar", "land_ar",
    "acreage", "land_val", "bld_val", "tot_appr_val", "tot_mkt_val", "prior_tot_mkt_val",
    "new_own_dt", "lgl_1",
)
PROPERTY_REQUIRED = (
    "acct", "yr", "site_addr_1", "site_addr_2", "site_addr_3", "state_class",
    "bld_ar", "land_ar", "tot_mkt_val",
)
OWNER_COLUMNS = ("acct", "ln_num", "name", "aka", "pct_own")
OWNER_REQUIRED = ("acct", "name", "pct_own")
ZIP_REQUIRED = ("zip_code", "classification_class", "city")

# Class attribute of the ZIP listing table on the county page, and the
# positional names given to its five body cells.
ZIP_TABLE_CLASS = (
    "table table-striped table-hover table-bordered small border rounded-3 "
    "overflow-hidden sortableTbl"
)
ZIP_CELL_NAMES = ("zip_code", "classification_class", "city", "random1", "random2")
ZIP_LISTING_URL = "https://zip-lookup.example/county/harrow-county.asp"

# Whole-value replacements: ZIP classification spelling, property class names.
CLASSIFICATION_REPLACEMENTS = {"p.o. box": "p.o.box"}
STATE_CLASS_NAMES = {"a1": "single_family_residential", "a2": "mobile_home"}

ZIP_SENTINEL = "00000"
MIN_USABLE_ROWS = 1_000_000
MARKET_VALUE_RANGE = (0, 100_000_000)
YEARS = tuple(range(2017, 2026))
AS_OF = "2025-01-01"

# Columns a yearly merge updates on a matched history row; market value
# and land area keep the stored values.
HISTORY_UPDATE_COLUMNS = (
    "dim_zip_code", "dim_city", "dim_street", "m_building_area", "dim_name_list", "dim_state_class",
)

ACCOUNT, YEAR = "dim_account_number", "dim_year_date"
PROPERTY_CLEAN_COLUMNS = (
    ACCOUNT, YEAR, "dim_zip_code", "dim_city", "dim_street", "dim_state_class",
    "m_building_area", "m_land_area", "m_total_market_value",
)
HISTORY_COLUMNS = (*PROPERTY_CLEAN_COLUMNS, "dim_name_list")
RUN_COLUMNS = (ACCOUNT, "quartile", "start_date", "end_date")
BRACKET_COLUMNS = ("q_0_25", "q_25_50", "q_50_75", "q_75_100")


@dataclass(frozen=True)
class HousingParams:
    min_rows: int = MIN_USABLE_ROWS
    years: tuple[int, ...] = YEARS
    listing_url: str = ZIP_LISTING_URL
    table_class: str = ZIP_TABLE_CLASS
    as_of: str = AS_OF
    files_before: str | None = None
    brackets: BracketCuts = HOUSING_BRACKETS
    durations: DurationClasses = HOUSING_DURATIONS
    run_id: str = "run"
    audit: bool = True


# --- cleaning ---------------------------------------------------------------


def _text_or(c: str, default: str) -> Column:
    """NULL -> default, then trim and lower-case, then empty -> default."""
    return blank_to(trim_lower(F.coalesce(F.col(c), F.lit(default))), default)


def property_year(raw: DataFrame) -> Column:
    return F.trim(F.col("yr"))


def validity_filter(df: DataFrame, account: str, state_class: str, zip_code: str) -> DataFrame:
    """Single-family or mobile homes (a1, a2) with a five-digit ZIP."""
    return df.filter(
        F.col(state_class).isin(list(STATE_CLASS_NAMES))
        & is_exact_digits(zip_code, 5)
        & F.col(account).isNotNull()
    )


def typed_property(raw: DataFrame, years: Sequence[int] | None = None, within: Sequence[str] = (),
                   repeats: bool = False) -> DataFrame:
    """Property lines that count, typed and with defaults, before any class or ZIP is judged.

    ``within`` names further columns that, like the year, tell snapshots apart.
    With ``repeats`` exact repeats stay, for callers that they make no difference to.
    """
    lines = raw.withColumn("__yr", property_year(raw))
    if years is not None:
        lines = lines.filter(F.col("__yr").isin([str(y) for y in years]))
    keys = {"__acct": F.trim("acct"), "__ykey": F.col("__yr"), **{c: F.col(c) for c in within}}
    kept = latest_file_lines(lines, keys, ["site_addr_1", "site_addr_2", "site_addr_3", "state_class",
                                           "bld_ar", "land_ar", "tot_mkt_val"], repeats=repeats)
    return kept.select(
        _text_or("__acct", UNKNOWN).alias(ACCOUNT),
        year_start(F.col("__ykey")).alias(YEAR),
        _text_or("site_addr_3", ZIP_SENTINEL).alias("dim_zip_code"),
        _text_or("site_addr_2", UNKNOWN).alias("dim_city"),
        _text_or("site_addr_1", UNKNOWN).alias("dim_street"),
        _text_or("state_class", UNKNOWN).alias("dim_state_class"),
        *[lenient_integer(_text_or(src, "0"), "bigint", allow_plus=True).alias(dst)
          for src, dst in (("bld_ar", "m_building_area"), ("land_ar", "m_land_area"),
                           ("tot_mkt_val", "m_total_market_value"))],
        *within,
    )


def clean_property(raw: DataFrame, years: Sequence[int] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Raw property lines of the given years to the nine typed columns (and ``within``).

    Per (trimmed account, year) only the latest landed file's lines count,
    and exact repeats count once.  Missing text becomes 'unknown' (ZIP
    '00000', numbers 0); areas and value are BIGINT when the text is an
    integer, else NULL.  Only classes a1/a2 with a five-digit ZIP and a
    four-digit year stay.
    """
    typed = typed_property(raw, years, within)
    # A line without a valid year belongs to no yearly snapshot.
    valid = validity_filter(typed, ACCOUNT, "dim_state_class", "dim_zip_code").filter(F.col(YEAR).isNotNull())
    return valid.withColumns({
        "dim_state_class": alias_expr(F.col("dim_state_class"), {v: [k] for k, v in STATE_CLASS_NAMES.items()}),
        "dim_street": spaces_to_underscores("dim_street"),
    }).select(*PROPERTY_CLEAN_COLUMNS, *within)


def owner_year(raw: DataFrame) -> Column:
    return year_in_text(F.col("src_file"))


def normalized_owner_lines(raw: DataFrame) -> DataFrame:
    """Account, name and share per raw owner line, with its year."""
    return _typed_owner_lines(raw, F.col("acct"), owner_year(raw), ())


def _typed_owner_lines(lines: DataFrame, account: Column, year: Column, within: Sequence[str]) -> DataFrame:
    return lines.select(
        trim_lower(account).alias(ACCOUNT),
        year_start(year).alias(YEAR),
        trim_lower("name").alias("__name"),
        rounded_decimal(F.trim("pct_own"), 2).alias("__share"),
        *within,
    )


def clean_owners(raw: DataFrame, years: Sequence[int] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """One sorted name list per account and year whose shares total about one."""
    lines = raw.withColumn("__y", owner_year(raw))
    if years is not None:
        lines = lines.filter(F.col("__y").isin([str(y) for y in years]))
    keys = {"__acct": F.trim("acct"), "__ykey": F.col("__y"), **{c: F.col(c) for c in within}}
    kept = latest_file_lines(lines, keys, ["name", "pct_own"])
    norm = _typed_owner_lines(kept, F.col("__acct"), F.col("__ykey"), within).filter(F.col(ACCOUNT).isNotNull())
    if years is not None:
        # True of every line here.  A join on the year asks for it again, but of the names' lines only, which
        # would then differ from the totals' lines and be shuffled apart from them.
        norm = norm.filter(F.col(YEAR).isNotNull())
    rolled = share_rollup(norm, [ACCOUNT, YEAR, *within], "__name", "__share")
    return rolled.select(ACCOUNT, YEAR, "dim_name_list", *within)


def owner_share_rollup(raw: DataFrame) -> DataFrame:
    """Every raw owner line (repeats and corrections included) rolled up."""
    return share_rollup(normalized_owner_lines(raw), [ACCOUNT, YEAR], "__name", "__share")


def zip_page_rows(pages: DataFrame, table_class: str = ZIP_TABLE_CLASS) -> DataFrame:
    """Body rows of the ZIP listing table, as raw positional cells."""
    return extract_table_rows(pages, table_class, names=ZIP_CELL_NAMES)


def latest_listing(pages: DataFrame, url: str = ZIP_LISTING_URL) -> DataFrame:
    """The most recent fetch of the listing page."""
    listing = pages.filter(F.col("url") == F.lit(url))
    latest = listing.groupBy("url").agg(F.max("fetched_at").alias("__latest"))
    return listing.join(
        latest, (listing["url"] == latest["url"]) & (listing["fetched_at"] == latest["__latest"]), "left_semi")


def normalize_zip_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        trim_lower("zip_code").alias("dim_zip_code"),
        alias_expr(trim_lower("classification_class"),
                   {v: [k] for k, v in CLASSIFICATION_REPLACEMENTS.items()}).alias("dim_classification_class"),
        trim_lower("city").alias("dim_city"),
    )


def clean_zip_lookup(pages: DataFrame, url: str = ZIP_LISTING_URL, table_class: str = ZIP_TABLE_CLASS) -> DataFrame:
    """Trusted ZIP lookup: five-digit ZIPs of the latest listing, distinct rows."""
    rows = zip_page_rows(latest_listing(pages, url), table_class)
    norm = normalize_zip_rows(rows)
    return norm.filter(is_exact_digits("dim_zip_code", 5)).distinct()


# --- profiles, checks and gates ---------------------------------------------


def property_profile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per year: raw lines, clean rows, unknown streets, zero values, sentinel ZIPs."""
    raw_counts = raw.groupBy(year_start(property_year(raw)).alias(YEAR)).agg(
        F.count(F.lit(1)).alias("raw_rows"))
    clean_counts = clean.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("dim_street") == UNKNOWN).alias("empty_street_rows"),
        F.count_if(F.col("m_total_market_value") == 0).alias("empty_market_value_rows"),
        F.count_if(F.col("dim_zip_code") == ZIP_SENTINEL).alias("invalid_zips"),
    )
    out = raw_counts.join(clean_counts, raw_counts[YEAR].eqNullSafe(clean_counts[YEAR]), "left")
    return out.select(raw_counts[YEAR], *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                              ("raw_rows", "clean_rows", "empty_street_rows",
                               "empty_market_value_rows", "invalid_zips")])


def usable_property() -> Column:
    return (
        (F.col(ACCOUNT) != UNKNOWN) & (F.col("dim_state_class") != UNKNOWN)
        & (F.col("dim_city") != UNKNOWN) & (F.col("dim_zip_code") != ZIP_SENTINEL)
        & F.coalesce(F.col("m_total_market_value") != 0, F.lit(False))
    )


def property_checks(min_rows: int) -> list[Check]:
    return [
        Check("min_rows", "min_rows", None, (usable_property(), min_rows)),
        Check("unique_account", "unique", ACCOUNT),
        Check("not_null_account", "not_null", ACCOUNT),
        Check("zip_length", "length", "dim_zip_code", 5),
        Check("accepted_state_class", "accepted", "dim_state_class", tuple(STATE_CLASS_NAMES.values())),
        Check("market_value_range", "range", "m_total_market_value", MARKET_VALUE_RANGE),
    ]


def owner_checks(min_rows: int) -> list[Check]:
    return [
        Check("min_rows", "min_rows", None, (F.col(ACCOUNT).isNotNull(), min_rows)),
        Check("unique_account", "unique", ACCOUNT),
        Check("not_null_account", "not_null", ACCOUNT),
    ]


ZIP_CHECKS = [
    Check("not_null_zip", "not_null", "dim_zip_code"),
    Check("not_null_city", "not_null", "dim_city"),
    Check("zip_length", "length", "dim_zip_code", 5),
    Check("unique_zip", "unique", "dim_zip_code"),
]


def all_check_results(property_clean: DataFrame, owner_clean: DataFrame, zip_lookup: DataFrame,
                      min_rows: int) -> DataFrame:
    """Every check of the three gates, one row per (gate, year, check)."""
    return (
        run_checks(owner_clean, "owners", owner_checks(min_rows), YEAR)
        .unionByName(run_checks(property_clean, "property", property_checks(min_rows), YEAR))
        .unionByName(run_checks(zip_lookup, "zip", ZIP_CHECKS))
        .withColumnRenamed("test_table", "gate")
        .withColumn(YEAR, F.col("group_key").cast("date")).drop("group_key")
    )


def gate_table(results: DataFrame) -> DataFrame:
    g = gate_outcome(results.withColumnRenamed(YEAR, "group_key"), "gate")
    return g.select("gate", F.col("group_key").alias(YEAR), "status", "failed_checks")


def input_contract(raw_property: DataFrame, raw_owners: DataFrame, zip_rows: DataFrame) -> DataFrame:
    """Required columns present, and rows with every required field, per source and year."""
    def one(df: DataFrame, source: str, required: Sequence[str], year: Column | None) -> DataFrame:
        missing = sorted(set(required) - set(df.columns))
        present = [c for c in required if c in df.columns]
        complete = F.lit(True)
        for c in present:
            complete = complete & F.col(c).isNotNull()
        no_year = F.lit(None).cast("date").alias(YEAR)
        whole = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows"))
        if year is None:
            counts = whole.select(no_year, "complete_rows")
        else:
            # an empty source has no year, but it is reported all the same
            counts = df.groupBy(year.alias(YEAR)).agg(F.count_if(complete).alias("complete_rows")).unionByName(
                whole.filter("rows = 0").select(no_year, "complete_rows"))
        return counts.select(
            F.lit(source).alias("source"), YEAR,
            F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
            F.col("complete_rows").cast("bigint"),
            F.when((F.lit(len(missing)) == 0) & (F.col("complete_rows") > 0), "PASS")
            .otherwise("FAIL").alias("status"),
        )
    property_year_col = year_start(F.trim(F.col("yr"))) if "yr" in raw_property.columns else None
    owner_year_col = year_start(owner_year(raw_owners)) if "src_file" in raw_owners.columns else None
    return (
        one(raw_property, "property_rolls", PROPERTY_REQUIRED, property_year_col)
        .unionByName(one(raw_owners, "owner_lines", OWNER_REQUIRED, owner_year_col))
        .unionByName(one(zip_rows, "zip_page_extract", ZIP_REQUIRED, None))
    )


# --- joins ------------------------------------------------------------------


def conform_zip(property_clean: DataFrame, zip_lookup: DataFrame, matched_flag: str | None = None) -> DataFrame:
    """Unmatched ZIPs become '00000'; the lookup's city wins when matched."""
    return conform_to_lookup(property_clean, zip_lookup, "dim_zip_code", {"dim_city": "dim_city"},
                             ZIP_SENTINEL, matched_flag=matched_flag)


def enrich_owners(conformed: DataFrame, owner_clean: DataFrame, matched_flag: str | None = None) -> DataFrame:
    """Add the same year's owner name list; NULL when the account has none."""
    return enrich_left(conformed, owner_clean, [ACCOUNT, YEAR], ["dim_name_list"], matched_flag)


def join_history_rows(property_clean: DataFrame, owner_clean: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    return enrich_owners(conform_zip(property_clean, zip_lookup), owner_clean).select(*HISTORY_COLUMNS)


def orphan_report(property_clean: DataFrame, owner_clean: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Unmatched rows both ways, per year, for property/ZIP and property/owners.

    Counts are of rows, not keys.  The owner side is one full outer join of per-key counts.
    """
    n_lookup = zip_lookup.count()
    p_zip = property_clean.select(YEAR, "dim_zip_code")
    lk = zip_lookup.select(F.col("dim_zip_code").alias("__z")).distinct()
    matched = p_zip.join(lk, p_zip["dim_zip_code"] == lk["__z"], "left")
    zip_side = matched.groupBy(YEAR).agg(
        F.count_if(F.col("__z").isNull()).alias("property_rows_without_zip"),
        F.count_distinct(F.col("__z")).alias("__used"),
    ).select(YEAR, "property_rows_without_zip",
             (F.lit(n_lookup) - F.col("__used")).alias("zip_rows_without_property"))
    owners = orphan_counts(property_clean.select(ACCOUNT, YEAR), owner_clean.select(ACCOUNT, YEAR),
                           [ACCOUNT, YEAR], YEAR, "property_rows_without_owner", "owner_rows_without_property")
    # the ZIP side has a row for every year of the property table
    out = zip_side.join(owners, zip_side[YEAR].eqNullSafe(owners[YEAR]), "left")
    return out.select(
        zip_side[YEAR],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "property_rows_without_zip", "zip_rows_without_property",
            "property_rows_without_owner", "owner_rows_without_property")])


# --- runs and reports -------------------------------------------------------


def exclude_sentinels(history: DataFrame) -> DataFrame:
    """Drop rows with a zero/NULL market value or a '00000'/NULL ZIP."""
    return history.filter(
        F.coalesce(F.col("m_total_market_value") != 0, F.lit(False))
        & F.coalesce(F.col("dim_zip_code") != ZIP_SENTINEL, F.lit(False))
    )


def value_brackets(history: DataFrame, brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    kept = exclude_sentinels(history)
    return kept.select(ACCOUNT, YEAR, "m_total_market_value",
                       bracket_of("m_total_market_value", brackets).alias("quartile"))


def bracket_change_flags(history: DataFrame, brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    flagged = change_flags(value_brackets(history, brackets), ACCOUNT, YEAR, "quartile")
    return flagged.select(ACCOUNT, YEAR, "quartile", "change_flag", "run_id")


def bracket_runs(history: DataFrame, brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    """Maximal runs of one bracket per account, first and last year inclusive."""
    flagged = bracket_change_flags(history, brackets)
    runs = collapse_runs(flagged, ACCOUNT, YEAR, "quartile")
    return runs.select(*RUN_COLUMNS)


def duration_classes(runs: DataFrame, durations: DurationClasses = HOUSING_DURATIONS) -> DataFrame:
    days = F.datediff("end_date", "start_date")
    return runs.select(ACCOUNT, "start_date", "end_date", "quartile",
                       days.cast("int").alias("run_days"),
                       duration_class_of(days, durations).alias("stability_categorization"))


def current_runs(runs: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return runs.filter(F.col("end_date") == F.lit(as_of).cast("date"))


def _bracket_cells(brackets: BracketCuts) -> list[Column]:
    return [F.count_if(F.col("quartile") == F.lit(label)).cast("bigint").alias(name)
            for label, name in zip(brackets.labels, BRACKET_COLUMNS)]


def current_bracket_counts(runs: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return current_runs(runs, as_of).groupBy("quartile").agg(
        F.count(F.lit(1)).cast("bigint").alias("amount_of_properties_in_quartile"))


def stability_report(runs: DataFrame, as_of: str = AS_OF, brackets: BracketCuts = HOUSING_BRACKETS,
                     durations: DurationClasses = HOUSING_DURATIONS) -> DataFrame:
    classed = duration_classes(current_runs(runs, as_of), durations)
    counts = classed.groupBy("stability_categorization").agg(*_bracket_cells(brackets))
    return counts.withColumn(
        "sort_order", duration_order_of("stability_categorization", durations).cast("int")
    ).orderBy("sort_order")


def bracket_change_report(runs: DataFrame, as_of: str = AS_OF, brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    numbered = run_ordinals(runs, ACCOUNT, "end_date", "quartile_changes")
    return (current_runs(numbered, as_of).groupBy("quartile_changes").agg(*_bracket_cells(brackets))
            .orderBy("quartile_changes"))


def current_accounts(runs: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Current runs with their change count and length in days."""
    numbered = run_ordinals(runs, ACCOUNT, "end_date", "quartile_changes")
    return current_runs(numbered, as_of).withColumn(
        "run_days", F.datediff("end_date", "start_date").cast("int"))


def _lower_median(c: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("int")


def median_stability(runs: DataFrame, as_of: str = AS_OF,
                     durations: DurationClasses = HOUSING_DURATIONS) -> DataFrame:
    """Lower medians of run length and change count, per bracket and overall.

    ``percentile_disc`` keeps a count per distinct value, and run lengths
    and change counts take few distinct values, so a bracket holding most
    homes costs no more memory than a small one.
    """
    cur = current_accounts(runs, as_of)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("current_accounts"),
            _lower_median("run_days").alias("median_run_days"),
            _lower_median("quartile_changes").alias("median_changes")]
    per = cur.groupBy("quartile").agg(*aggs)
    overall = cur.agg(*aggs).select(F.lit("all").alias("quartile"), "*")
    both = per.unionByName(overall)
    return both.select("quartile", "current_accounts", "median_run_days",
                       duration_class_of("median_run_days", durations).alias("median_duration_class"),
                       "median_changes")


# Household demand the design names for each bracket: a county population
# of 5,000,000, a quarter of households per bracket, 2.5 people per household.
DEMAND_POPULATION = 5_000_000
DEMAND_SHARE = 0.25
DEMAND_HOUSEHOLD_SIZE = 2.5


def supply_vs_demand(runs: DataFrame, as_of: str = AS_OF, population: int = DEMAND_POPULATION,
                     share: float = DEMAND_SHARE, household_size: float = DEMAND_HOUSEHOLD_SIZE) -> DataFrame:
    demand = int(round(population * share / household_size))
    counts = current_bracket_counts(runs, as_of)
    return counts.select(
        "quartile",
        F.col("amount_of_properties_in_quartile").alias("supply"),
        F.lit(demand).cast("bigint").alias("demand"),
        (F.col("amount_of_properties_in_quartile") - F.lit(demand)).cast("bigint").alias("surplus"),
        (F.col("amount_of_properties_in_quartile") / F.lit(float(demand))).alias("supply_ratio"),
    )


def market_value_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartile cut points of market value per year.

    ``percentile_approx`` keeps a bounded sketch per year (rank error at
    most 1/accuracy of n) instead of sorting a year's values.
    """
    valued = history.filter(F.col("m_total_market_value") > 0)
    q = F.percentile_approx("m_total_market_value", [0.25, 0.5, 0.75], accuracy)
    return valued.groupBy(YEAR).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("__q")).select(
        YEAR, "n", *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def bracket_counts_by_zip_class(runs: DataFrame, history: DataFrame, zip_lookup: DataFrame,
                                as_of: str = AS_OF) -> DataFrame:
    cur = current_runs(runs, as_of).select(ACCOUNT, "quartile")
    at = history.filter(F.col(YEAR) == F.lit(as_of).cast("date")).select(ACCOUNT, "dim_zip_code")
    lk = zip_lookup.select("dim_zip_code", "dim_classification_class")
    joined = cur.join(at, ACCOUNT, "inner").join(lk, "dim_zip_code", "inner")
    return joined.groupBy("dim_classification_class", "quartile").agg(
        F.count(F.lit(1)).cast("bigint").alias("homes"))


def stability_by_city(runs: DataFrame, history: DataFrame, zip_lookup: DataFrame, as_of: str = AS_OF,
                      brackets: BracketCuts = HOUSING_BRACKETS,
                      durations: DurationClasses = HOUSING_DURATIONS) -> DataFrame:
    """The stability report split by the city of each home's ZIP in the as-of year.

    Current runs join the account's as-of history row (one per account)
    and the ZIP lookup; cells count homes per bracket.
    """
    cur = duration_classes(current_runs(runs, as_of), durations).select(
        ACCOUNT, "quartile", "stability_categorization")
    at = history.filter(F.col(YEAR) == F.lit(as_of).cast("date")).select(ACCOUNT, "dim_zip_code")
    lk = zip_lookup.select("dim_zip_code", F.col("dim_city").alias("zip_city"))
    joined = cur.join(at, ACCOUNT, "inner").join(lk, "dim_zip_code", "inner")
    return joined.groupBy(F.col("zip_city").alias("dim_city"), "stability_categorization").agg(
        *_bracket_cells(brackets)).withColumn(
        "sort_order", duration_order_of("stability_categorization", durations).cast("int"))


def bracket_transitions(history: DataFrame, brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    """Year-over-year bracket moves: per year, accounts by previous and current bracket.

    Each bracketed row is compared with the account's previous kept row
    (a missing or dropped year is skipped, as in the runs); the first
    row of an account has no previous bracket and is not counted.
    Staying in the same bracket counts as a move to itself, so the
    matrix of one year sums to the accounts present in two kept years.
    """
    ordered = Window.partitionBy(ACCOUNT).orderBy(YEAR)
    rows = value_brackets(history, brackets).withColumn("from_quartile", F.lag("quartile", 1).over(ordered))
    return (rows.filter(F.col("from_quartile").isNotNull())
            .groupBy(YEAR, "from_quartile", F.col("quartile").alias("to_quartile"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts")))


def owner_turnover(history: DataFrame, brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    """Per year and bracket, accounts whose owner list changed since their previous kept year.

    Only rows whose owner list is known in both years are compared; a
    changed list is the usual trace of a sale.
    """
    ordered = Window.partitionBy(ACCOUNT).orderBy(YEAR)
    kept = exclude_sentinels(history).select(
        ACCOUNT, YEAR, "dim_name_list", bracket_of("m_total_market_value", brackets).alias("quartile"))
    rows = kept.withColumn("__prev", F.lag("dim_name_list", 1).over(ordered))
    compared = rows.filter(F.col("__prev").isNotNull() & F.col("dim_name_list").isNotNull())
    return compared.groupBy(YEAR, "quartile").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts_compared"),
        F.count_if(F.col("__prev") != F.col("dim_name_list")).cast("bigint").alias("owner_changes"),
    )


def multi_home_owners(history: DataFrame, as_of: str = AS_OF, target: str = "25-50%",
                      brackets: BracketCuts = HOUSING_BRACKETS) -> DataFrame:
    """Owners named on at least two homes of the as-of year, with their homes in the ``target`` bracket.

    A home with several owners counts in full for each; blank and unknown
    names are nobody.
    """
    homes = exclude_sentinels(history).filter(F.col(YEAR) == F.lit(as_of).cast("date"))
    named = homes.select(F.explode(F.array_distinct("dim_name_list")).alias("dim_name"), "m_total_market_value",
                         bracket_of("m_total_market_value", brackets).alias("quartile"))
    return named.filter(~F.col("dim_name").isin("", UNKNOWN)).groupBy("dim_name").agg(
        F.count(F.lit(1)).alias("homes"), F.count_if(F.col("quartile") == target).alias("target_homes"),
        F.sum("m_total_market_value").alias("market_value")).filter("homes >= 2")


def value_index_by_zip(history: DataFrame) -> DataFrame:
    """Per ZIP and year, the median change of the same homes' values, chained to an index from 100.

    A home is compared with its own row in the history's previous year, so
    homes that enter or leave the rolls do not move the index.
    """
    # one row for each year of the history
    years = history.select(YEAR).distinct().withColumn("__before", F.lag(YEAR).over(Window.orderBy(YEAR)))
    kept = exclude_sentinels(history)
    later = kept.join(years, YEAR).select(ACCOUNT, YEAR, "dim_zip_code", "__before", "m_total_market_value")
    earlier = kept.select(ACCOUNT, F.col(YEAR).alias("__before"), F.col("m_total_market_value").alias("__value"))
    pairs = later.join(earlier, [ACCOUNT, "__before"]).withColumn(
        "change", F.col("m_total_market_value") / F.col("__value"))
    changes = pairs.groupBy("dim_zip_code", YEAR).agg(
        F.count(F.lit(1)).alias("homes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change)").alias("value_change"))
    so_far = Window.partitionBy("dim_zip_code").orderBy(YEAR).rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("value_index", 100 * F.product("value_change").over(so_far))


# --- the job ----------------------------------------------------------------


@dataclass
class HistoryBuild:
    history: DataFrame
    zip_lookup: DataFrame
    property_clean: DataFrame
    owner_clean: DataFrame
    checks: DataFrame
    gates: list = field(default_factory=list)
    passing_years: list = field(default_factory=list)
    raw_rows: dict = field(default_factory=dict)


NOTEBOOK = {"zip": "zip_codes_silver", "owners": "owners_silver", "property": "property_silver"}


def _stage_name(year) -> str:
    return "" if year is None else str(year.year)


def _log_checks(log: AuditLog, checks: list) -> None:
    for r in checks:
        table = "zip" if r["gate"] == "zip" else f"{r['gate']}_{_stage_name(r[YEAR])}"
        msg = "" if r["status"] == "PASS" else str(r["measure"])
        log.check(NOTEBOOK[r["gate"]], table, r["check_name"], r["status"], msg)


class MissingColumns(ValueError):
    """A raw source lacks columns the job requires."""


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumns(f"{source} lacks required columns: {', '.join(missing)}")


def publish_zip_lookup(pages: DataFrame, warehouse: Warehouse, params: HousingParams,
                       log: AuditLog | None = None) -> DataFrame:
    """Clean the latest listing page into the ZIP lookup, gate it, publish it.

    Raises ``GateFailed`` (after logging) when the lookup is empty or a
    ZIP check fails; nothing is published then.  A ``log`` passed in is
    left for the caller to save.
    """
    own_log = log is None
    log = log or AuditLog(warehouse, params.run_id)
    log.start("zip_codes_silver", "", "bronze.zip_codes", "silver.zip_codes")
    require_columns(pages, ("page_id", "url", "fetched_at", "html"), "zip pages")
    # The raw ZIP table holds the latest listing's extracted rows; pages are parsed once.
    bronze = warehouse.overwrite(zip_page_rows(latest_listing(pages, params.listing_url), params.table_class),
                                 "bronze", "zip_codes")
    lookup = normalize_zip_rows(bronze).filter(is_exact_digits("dim_zip_code", 5)).distinct()
    staged = warehouse.stage(lookup, "zip_lookup")
    rows = [r.asDict() for r in run_checks(staged, "zip", ZIP_CHECKS).collect()]
    failed = sorted(r["check_name"] for r in rows if r["status"] == "FAIL")
    clean_rows = staged.count()
    if clean_rows == 0:
        failed = sorted(set(failed) | {"no_rows"})
    for r in rows:
        log.check("zip_codes_silver", "zip", r["check_name"], r["status"], "" if r["status"] == "PASS" else str(r["measure"]))
    if params.audit:
        log.metrics("zip_codes_silver", "", ["raw_rows", "clean_rows"], [bronze.count(), clean_rows])
    log.finish("zip_codes_silver", "", failed)
    if failed:
        log.flush()
        raise GateFailed("zip", None, failed)
    published = warehouse.overwrite(staged, "silver", "zip_codes")
    if own_log:
        log.flush()
    return published


def evaluate_gates(raw_property: DataFrame, raw_owners: DataFrame, pages: DataFrame, warehouse: Warehouse,
                   params: HousingParams) -> DataFrame:
    """Run and log every check of all three gates, whatever the others find; returns ``gate_table``.

    Only what passes its gate is published: the ZIP lookup, and single years of the other tables.
    """
    log = AuditLog(warehouse, params.run_id)
    prop = warehouse.stage(clean_property(raw_property, params.years), "property_clean")
    owners = warehouse.stage(clean_owners(raw_owners, params.years), "owner_clean")
    lookup = warehouse.stage(clean_zip_lookup(pages), "zip_lookup")
    results = warehouse.stage(all_check_results(prop, owners, lookup, params.min_rows), "checks")
    _log_checks(log, [r.asDict() for r in results.collect()])
    log.flush()
    outcome = gate_table(results)
    passing: dict[str, list] = {}
    for r in outcome.filter("status = 'PASS'").collect():
        passing.setdefault(r["gate"], []).append(r[YEAR])
    for gate, staged in (("property", prop), ("owners", owners)):
        if gate in passing:
            warehouse.overwrite(staged.filter(F.col(YEAR).isin(passing[gate])), "silver", gate, [YEAR], partitions_only=True)
    if "zip" in passing:
        warehouse.overwrite(lookup, "silver", "zip_codes")
    return outcome


def publish_clean_years(clean: DataFrame, gate: str, raw_rows: int, warehouse: Warehouse, params: HousingParams,
                        measures: dict[str, Column]) -> DataFrame:
    """Stage one clean table, gate it year by year, publish the passing years; returns all staged rows.

    ``gate`` is ``property`` or ``owners``.  Checks, row counts and the
    ``measures`` (aggregates over the clean rows) are logged.
    """
    log = AuditLog(warehouse, params.run_id)
    log.start(NOTEBOOK[gate], "", f"bronze.{gate}", f"silver.{gate}")
    staged = warehouse.stage(clean, f"{gate}_clean", [YEAR]).select(*clean.columns)
    checks = {"property": property_checks, "owners": owner_checks}[gate](params.min_rows)
    results = run_checks(staged, gate, checks, YEAR).withColumnsRenamed({"test_table": "gate", "group_key": YEAR})
    rows = [r.asDict() for r in results.collect()]
    _log_checks(log, rows)
    failed = {r[YEAR] for r in rows if r["status"] == "FAIL"}
    passing = sorted({r[YEAR] for r in rows} - failed)
    found = staged.agg(F.count(F.lit(1)), *measures.values()).first()
    log.metrics(NOTEBOOK[gate], "", ["raw_rows", "clean_rows", *measures], [raw_rows, *found])
    if passing:
        warehouse.overwrite(staged.filter(F.col(YEAR).isin(passing)), "silver", gate, [YEAR], partitions_only=True)
    log.finish(NOTEBOOK[gate], "", sorted({r["check_name"] for r in rows if r["status"] == "FAIL"}))
    log.flush()
    return staged


# Conditions on clean rows whose yearly counts are logged.
PROPERTY_MEASURES = {
    "clean_rows": "true",
    "empty_street_rows": f"dim_street = '{UNKNOWN}'",
    "empty_market_value_rows": "m_total_market_value = 0",
    "invalid_zips": f"dim_zip_code = '{ZIP_SENTINEL}'",
}
OWNER_MEASURES = {"clean_rows": "true", "empty_name_lists": "size(dim_name_list) = 0"}


def by_year(measures: dict[str, str], years: Sequence) -> dict[str, Column]:
    """Each measure counted apart for each year, as ``<measure>_<year>``."""
    return {f"{name}_{y.year}": F.count_if(F.expr(condition) & (F.year(YEAR) == y.year))
            for y in years for name, condition in measures.items()}


def landed_years(raw_property: DataFrame, raw_owners: DataFrame, years: Sequence[int]) -> tuple[list, dict]:
    """The years (as dates) that either table has lines of, and the number of lines per table and year."""
    found = {}
    for table, raw, year in (("property", raw_property, property_year(raw_property)),
                             ("owners", raw_owners, owner_year(raw_owners))):
        lines = raw.groupBy(year_start(year).alias(YEAR)).count().collect()  # a row for each year
        found[table] = {r[YEAR]: r["count"] for r in lines if r[YEAR] is not None and r[YEAR].year in years}
    return sorted({y for counts in found.values() for y in counts}), found


def build_history(
    raw_property: DataFrame,
    raw_owners: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    params: HousingParams = HousingParams(),
    log: AuditLog | None = None,
    write: bool = True,
    zip_lookup: DataFrame | None = None,
    landed: tuple[list, dict] | None = None,
) -> HistoryBuild:
    """Clean, gate and join every year at once into the history table.

    Staged clean tables are written once (partitioned by year) and both
    the checks and the publish step read them.  The ZIP gate failing
    stops the job; a failed property or owner gate drops only its year.
    Gate results (a few rows per year) are the only data collected.
    A ``zip_lookup`` already published by ``publish_zip_lookup`` is
    reused instead of rebuilt, and so is what ``landed_years`` has found of
    these lines (``landed``).  With ``write`` off, a ``log`` passed in is
    left for the caller to save once it has stored the rows.
    """
    save_log = write or log is None
    log = log or AuditLog(warehouse, params.run_id)
    require_columns(raw_property, PROPERTY_REQUIRED, "property")
    require_columns(raw_owners, OWNER_REQUIRED, "owners")
    raw_property = loaded_before(raw_property, params.files_before)
    raw_owners = loaded_before(raw_owners, params.files_before)

    if zip_lookup is None:
        zip_lookup = publish_zip_lookup(pages, warehouse, params, log)
    years, raw_rows = landed or landed_years(raw_property, raw_owners, params.years)
    steps = (("property_silver", "bronze.property", "silver.property_{}"),
             ("owners_silver", "bronze.owners", "silver.owners_{}"), ("joined_silver", "silver", "silver.history"))
    for y in years:
        for notebook, source, target in steps:
            log.start(notebook, _stage_name(y), source, target.format(_stage_name(y)))
    log.flush()  # a run that stops from here on leaves its open steps in the log
    prop, in_property = warehouse.stage_measured(
        clean_property(raw_property, params.years), "property_clean", [YEAR], by_year(PROPERTY_MEASURES, years))
    owners, in_owners = warehouse.stage_measured(
        clean_owners(raw_owners, params.years), "owner_clean", [YEAR], by_year(OWNER_MEASURES, years))

    checks = all_check_results(prop, owners, zip_lookup, params.min_rows)
    check_rows = [r.asDict() for r in checks.filter(F.col("gate") != "zip").collect()]
    _log_checks(log, check_rows)
    gates: dict[tuple, list[str]] = {}
    for r in check_rows:
        gates.setdefault((r["gate"], r[YEAR]), [])
        if r["status"] == "FAIL":
            gates[(r["gate"], r[YEAR])].append(r["check_name"])

    passing = []
    for y in years:
        stage = _stage_name(y)
        pf = gates.get(("property", y), ["no_rows"])
        of = gates.get(("owners", y), ["no_rows"])
        for notebook, table, measures, found in (("property_silver", "property", PROPERTY_MEASURES, in_property),
                                                 ("owners_silver", "owners", OWNER_MEASURES, in_owners)):
            log.metrics(notebook, stage, ["raw_rows", *measures],
                        [raw_rows[table].get(y, 0), *[found[f"{m}_{stage}"] for m in measures]])
        log.finish("property_silver", stage, sorted(pf))
        log.finish("owners_silver", stage, sorted(of))
        if pf or of:
            log.finish("joined_silver", stage, sorted(set(pf) | set(of)))
        else:
            passing.append(y)

    gated_prop = prop.filter(F.col(YEAR).isin(passing)) if passing else prop.limit(0)
    gated_owners = owners.filter(F.col(YEAR).isin(passing)) if passing else owners.limit(0)
    orphans = {}
    if params.audit:
        orphans = {r[YEAR]: r for r in orphan_report(gated_prop, gated_owners, zip_lookup).collect()}
    for y in passing:
        stage = _stage_name(y)
        r = orphans.get(y)
        if r is not None:
            log.metrics("joined_silver", stage,
                        ["property_rows_without_zip", "zip_rows_without_property",
                         "property_rows_without_owner", "owner_rows_without_property"],
                        [r["property_rows_without_zip"], r["zip_rows_without_property"],
                         r["property_rows_without_owner"], r["owner_rows_without_property"]])
        log.finish("joined_silver", stage, [])

    if write and passing:
        # Publish each passing year's clean tables; failed years stay staged only.
        warehouse.overwrite(gated_prop, "silver", "property", [YEAR], partitions_only=True)
        warehouse.overwrite(gated_owners, "silver", "owners", [YEAR], partitions_only=True)
    history = join_history_rows(gated_prop, gated_owners, zip_lookup)
    if write:
        history = warehouse.overwrite(history, "silver", "history", [YEAR]).select(*HISTORY_COLUMNS)
    if save_log:
        log.flush()
    gate_rows = [(g, y, "FAIL" if f else "PASS", sorted(f)) for (g, y), f in gates.items()]
    return HistoryBuild(history, zip_lookup, prop, owners, checks, gate_rows, passing, raw_rows)


def merge_year(history: DataFrame | None, source: DataFrame,
               update_columns: Sequence[str] = HISTORY_UPDATE_COLUMNS) -> DataFrame:
    """Upsert one year's joined rows into the history rows of that year."""
    return upsert(history, source.select(*HISTORY_COLUMNS), [ACCOUNT, YEAR], update_columns)
