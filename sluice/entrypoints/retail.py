"""Published retail queries: ``(spark, root) -> DataFrame``.

``root`` is the folder holding the six raw extracts as Parquet tables of
text columns (``crm_cust_info``, ``crm_prd_info``, ``crm_sales_details``,
``erp_cust_az12``, ``erp_loc_a101``, ``erp_px_cat_g1v2``).  Queries that
publish tables write them under a fresh folder inside the cluster's
shared folder and return what they read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.casting import DEFAULT_DATE, date_or_default, lenient_integer
from sluice.functions.hashing import surrogate_hash
from sluice.functions.text import SEPARATOR_MODES, UNKNOWN, blank_to, trim_lower
from sluice.operators.cleaning import alias_expr, enum_condition, impute_arithmetic
from sluice.operators.quality import reject_bad_keys as reject_keys
from sluice.plans import demand
from sluice.plans import retail as R
from sluice.plans.retail_specs import (
    CATEGORIES_SPEC,
    COUNTRY_ALIASES,
    CUSTOMERS,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    PRODUCT_LINE_ALIASES,
    PRODUCT_LINES,
    PRODUCTS,
    SALES,
    SPECS,
    SPECS_BY_CLEAN_NAME,
    TableSpec,
)
from sluice.session import new_work_dir
from sluice.sinks import Warehouse
from sluice.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, root, spec.name) for spec in SPECS}


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _prepared(spark: SparkSession, root: str, clean_name: str) -> DataFrame:
    spec = SPECS_BY_CLEAN_NAME[clean_name]
    return R.prepared_table(read_table(spark, root, spec.name), spec)


# --- single cleaning rules -------------------------------------------------------

SALES_TEXT = ("sls_ord_num", "sls_prd_key", "sls_cust_id")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def fill_sales_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed raw sales values with missing ones replaced by their sentinels."""
    raw = read_table(spark, root, "crm_sales_details")
    defaults = {**{c: UNKNOWN for c in SALES_TEXT}, **{c: DEFAULT_DATE for c in SALES_DATES},
                **{c: "0" for c in SALES_MEASURES}}
    return raw.select(*[blank_to(F.trim(c), d).alias(c) for c, d in defaults.items()])


def clean_separators(spark: SparkSession, root: str) -> DataFrame:
    """The three separator modes on product keys, location ids and streets."""
    parts = [
        ("collapse", "crm_prd_info", "prd_key"),
        ("delete", "erp_loc_a101", "cid"),
        ("space", "property_rolls", "site_addr_1"),
    ]
    out = None
    for mode, table, column in parts:
        df = read_table(spark, root, table).select(
            F.lit(mode).alias("mode"), F.col(column).alias("source_value"),
            SEPARATOR_MODES[mode](column).alias("cleaned"))
        out = df if out is None else out.unionByName(df)
    return out


def cast_sales_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales dates and measures typed leniently (malformed NULL, missing the sentinel)."""
    raw = read_table(spark, root, "crm_sales_details")
    dates = [date_or_default(F.trim(c), "yyyyMMdd").alias(n)
             for c, n in zip(SALES_DATES, ("order_date", "ship_date", "due_date"))]
    measures = [lenient_integer(blank_to(F.trim(c), "0"), "int").alias(n)
                for c, n in zip(SALES_MEASURES, ("sales", "quantity", "price"))]
    return raw.select("sls_ord_num", *dates, *measures)


def map_country_aliases(spark: SparkSession, root: str) -> DataFrame:
    """ERP location countries mapped to one canonical code each."""
    raw = read_table(spark, root, "erp_loc_a101")
    return raw.select("cid", alias_expr(trim_lower("cntry"), COUNTRY_ALIASES).alias("country"))


def product_line_filter(spark: SparkSession, root: str) -> DataFrame:
    """CRM products whose mapped product line is one of the four accepted lines."""
    raw = read_table(spark, root, "crm_prd_info")
    mapped = raw.select("prd_id", alias_expr(trim_lower("prd_line"), PRODUCT_LINE_ALIASES).alias("dim_product_line"))
    return mapped.filter(enum_condition({"dim_product_line": PRODUCT_LINES})).withColumn("is_valid", F.lit(True))


def impute_sales_measures(spark: SparkSession, root: str) -> DataFrame:
    """Sales measures with a zero value, quantity or price repaired from the other two."""
    raw = read_table(spark, root, "crm_sales_details")
    typed = raw.select(
        "sls_ord_num", "sls_prd_key",
        *[lenient_integer(blank_to(F.trim(c), "0"), "int").alias(n)
          for c, n in zip(SALES_MEASURES, ("sales", "quantity", "price"))])
    return impute_arithmetic(typed, {
        "sales": ("quantity", "*", "price"),
        "price": ("sales", "/", "quantity"),
        "quantity": ("sales", "/", "price"),
    })


# --- clean tables ---------------------------------------------------------------


def clean_crm_customers(spark: SparkSession, root: str) -> DataFrame:
    """CRM customers cleaned, typed and renamed, with canonical marital status and gender."""
    return _prepared(spark, root, "clean_crm_customers")


def clean_crm_products(spark: SparkSession, root: str) -> DataFrame:
    """CRM products cleaned, key split into category and product, accepted lines only."""
    return _prepared(spark, root, "clean_crm_products")


def clean_crm_sales(spark: SparkSession, root: str) -> DataFrame:
    """CRM order lines cleaned and typed, with zero measures repaired."""
    return _prepared(spark, root, "clean_crm_sales")


def clean_erp_customers(spark: SparkSession, root: str) -> DataFrame:
    """ERP customer demographics cleaned, id split into prefix and five-character id."""
    return _prepared(spark, root, "clean_erp_customers")


def clean_erp_locations(spark: SparkSession, root: str) -> DataFrame:
    """ERP customer countries cleaned and mapped, accepted countries only."""
    return _prepared(spark, root, "clean_erp_locations")


def clean_erp_categories(spark: SparkSession, root: str) -> DataFrame:
    """ERP product categories cleaned, maintenance as true/false, accepted categories only."""
    return _prepared(spark, root, "clean_erp_categories")


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Every standardised row with accepted flag and reasons; rejects are written."""
    report = R.quarantine_report(_raw(spark, root))
    wh = _warehouse(spark, "quarantine")
    wh.overwrite(report.filter(~F.col("accepted")), "quarantine", "rejected_rows")
    return report


# --- keys -----------------------------------------------------------------------


def hash_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct cleaned CRM customer id with its xxHash64 surrogate key."""
    raw = read_table(spark, root, "crm_cust_info")
    ids = raw.select(blank_to(trim_lower("cst_id"), UNKNOWN).alias("dim_customer_id")).distinct()
    return ids.select("dim_customer_id", surrogate_hash("dim_customer_id").alias("dim_customer_sk"))


def surrogate_key_registry(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only registry of every customer, product and category key with its surrogate."""
    wh = _warehouse(spark, "registry")
    return R.update_registry(wh, R.prepare_all(_raw(spark, root)))


def attach_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales lines with customer and product surrogate keys from the registry."""
    wh = _warehouse(spark, "registry")
    clean = R.prepare_all(_raw(spark, root))
    registry = R.update_registry(wh, clean)
    return R.attach_keys(clean[SALES.clean_name], SALES, registry)


def reject_bad_keys(spark: SparkSession, root: str) -> DataFrame:
    """CRM customers whose id is known and occurs exactly once."""
    return reject_keys(_prepared(spark, root, CUSTOMERS.clean_name), list(CUSTOMERS.primary_key))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values that repeat or are unknown, per clean table, with row counts."""
    return R.key_violation_report(R.prepare_all(_raw(spark, root)))


def keyed_silver_publish(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, published and rejected per table after keying and key gating."""
    wh = _warehouse(spark, "retail")
    clean = R.prepare_all(_raw(spark, root))
    published, _ = R.key_and_publish(wh, clean)
    return R.publish_counts(clean, published)


# --- star schema ------------------------------------------------------------------


DIM_CUSTOMER_SOURCES = (CUSTOMERS, ERP_CUSTOMERS, ERP_LOCATIONS)
DIM_PRODUCT_SOURCES = (PRODUCTS, CATEGORIES_SPEC)


class _Star:
    """The star's tables, each published from just the extracts that it needs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.wh = spark, root, _warehouse(spark, "retail")

    def published(self, *specs: TableSpec) -> dict[str, DataFrame]:
        return {spec.clean_name: R.constrained_write(
            self.wh, R.publish_table(_prepared(self.spark, self.root, spec.clean_name), spec), spec) for spec in specs}

    def customers(self, missing_values: tuple[str, ...] = ()) -> DataFrame:
        merged = R.dim_customers(self.published(*DIM_CUSTOMER_SOURCES), missing_values)
        return self.wh.overwrite(merged, "gold", "dim_customers")

    def products(self) -> DataFrame:
        return self.wh.overwrite(R.dim_products(self.published(*DIM_PRODUCT_SOURCES)), "gold", "dim_products")

    def sales(self) -> DataFrame:
        return R.fact_sales(self.published(SALES))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension: CRM, ERP demographics and ERP country merged on customer id."""
    return _Star(spark, root).customers()


def dim_customers_prefer_known(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension where 'unknown' counts as missing when merging sources."""
    return _Star(spark, root).customers(missing_values=(UNKNOWN,))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension: every product version merged with its category."""
    return _Star(spark, root).products()


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact: clean order lines whose order and product key pair is unique and known."""
    return _Star(spark, root).sales()


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines and distinct keys missing from the customer and product dimensions."""
    star = _Star(spark, root)
    return R.fact_orphan_keys(star.sales(), star.customers(), star.products())


def sales_by_category_country(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue, quantity and lines by product category and customer country."""
    star = _Star(spark, root)
    return R.sales_by_category_country(star.sales(), star.customers(), star.products())


def margin_at_order_date(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross margin per product line, each line costed with the product version of its order date."""
    star = _Star(spark, root)
    return R.margin_at_order_date(star.sales(), star.products())


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Order-line revenue published in the sales fact, lost to unknown or repeated keys, and recoverable."""
    return R.revenue_bridge(read_table(spark, root, SALES.name))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs that customers buy in one order, with their lift over chance."""
    return R.products_bought_together(reject_keys(_prepared(spark, root, SALES.clean_name), list(SALES.primary_key)))


DEMAND_QUARTERS = (datetime.date(2025, 10, 1), datetime.date(2026, 1, 1))


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product expected next quarter, and in the last known quarter as proof."""
    return demand.product_demand_forecast(_prepared(spark, root, SALES.clean_name), DEMAND_QUARTERS)
