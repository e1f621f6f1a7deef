"""The retail star-schema job.

Six landed CRM/ERP extracts (all text) become typed silver tables, then
a customer dimension, a product dimension and a sales fact:

    land -> clean -> standardise -> key -> publish -> gold

Cleaning and standardising are row-wise projections and filters driven
by ``retail_specs``.  Keying unions each natural key over every table
that carries it, appends unseen values to an insert-only registry, and
left-joins the registries back.  Publishing removes every row of a
repeated or unknown primary key with an aggregate and an anti join.
Gold joins the published tables with full outer joins on their keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.hashing import surrogate_hash
from sluice.functions.text import UNKNOWN
from sluice.operators.cleaning import (
    cast_columns,
    clean_separators,
    enum_filter,
    fill_defaults,
    impute_arithmetic,
    map_aliases,
    normalize_text,
    select_rename,
    split_composite_key,
)
from sluice.operators.joins import consolidate_sources
from sluice.operators.quality import (
    QuarantineRules,
    key_is_unknown,
    key_violations,
    quarantine_split,
    reject_bad_keys,
)
from sluice.plans.retail_specs import (
    CATEGORIES_SPEC,
    CUSTOMERS,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    PRODUCTS,
    SALES,
    SPECS,
    SURROGATE_COLUMNS,
    TableSpec,
    split_bounds,
)
from sluice.sinks import Warehouse

REGISTRY_SCHEMA = T.StructType([
    T.StructField("key_name", T.StringType()),
    T.StructField("natural_key", T.StringType()),
    T.StructField("surrogate_key", T.LongType()),
])


def clean_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim and lower-case, rename, fill missing values, fix separators, type."""
    rules = spec.columns
    return (
        raw.transform(normalize_text)
        .transform(select_rename, [(r.source, r.target) for r in rules])
        .transform(fill_defaults, {r.target: r.default for r in rules})
        .transform(clean_separators, {r.target: r.separator for r in rules if r.separator})
        .transform(cast_columns, {r.target: r.cast for r in rules if r.cast})
    )


def standardize_table(clean: DataFrame, spec: TableSpec, validate: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Map aliases, keep accepted values, repair measures, split the key; ``keep`` names further columns to pass on."""
    df = clean.transform(map_aliases, spec.aliases)
    if validate:
        df = df.transform(enum_filter, spec.enums)
    df = df.transform(impute_arithmetic, spec.repairs) if spec.repairs else df
    if spec.key_split is not None:
        df = split_composite_key(df, spec.key_split.column, split_bounds(spec.key_split))
    out = [c for c in spec.output if c in df.columns]
    return df.select(*out, *keep)


def prepared_table(raw: DataFrame, spec: TableSpec, validate: bool = True) -> DataFrame:
    return standardize_table(clean_table(raw, spec), spec, validate)


def prepare_all(raw: Mapping[str, DataFrame], validate: bool = True) -> dict[str, DataFrame]:
    """Clean and standardise every extract; keyed by clean table name."""
    return {spec.clean_name: prepared_table(raw[spec.name], spec, validate) for spec in SPECS}


# --- keys ------------------------------------------------------------------------


def key_domain(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (key_name, natural_key) over every table carrying each key."""
    parts = []
    for spec in SPECS:
        df = clean[spec.clean_name]
        for column, key_name in spec.surrogates.items():
            parts.append(df.select(F.lit(key_name).alias("key_name"), F.col(column).alias("natural_key")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.filter(F.col("natural_key").isNotNull()).distinct()


def new_registry_rows(domain: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Unseen keys with their hash surrogate; existing rows never change."""
    fresh = domain if registry is None else domain.join(
        registry.select("key_name", "natural_key"), ["key_name", "natural_key"], "left_anti")
    return fresh.select("key_name", "natural_key", surrogate_hash("natural_key").alias("surrogate_key"))


def update_registry(wh: Warehouse, clean: Mapping[str, DataFrame]) -> DataFrame:
    """Append unseen natural keys to the registry table; return the registry."""
    existing = read_registry(wh)
    staged = wh.stage(new_registry_rows(key_domain(clean), existing), "registry")
    wh.append(staged, "keys", "registry")
    return read_registry(wh)


def read_registry(wh: Warehouse) -> DataFrame | None:
    if not wh.exists("keys", "registry"):
        return None
    return wh.spark.read.schema(REGISTRY_SCHEMA).parquet(wh.path("keys", "registry"))


def attach_keys(df: DataFrame, spec: TableSpec, registry: DataFrame) -> DataFrame:
    """Left-join each key's registry; the surrogate is NULL when absent.

    Registries grow with the data, so the join strategy is left to the
    optimizer (adaptive execution broadcasts a registry only when small).
    """
    out = df
    for column, key_name in spec.surrogates.items():
        reg = registry.filter(F.col("key_name") == key_name).select(
            F.col("natural_key").alias(f"__nk_{column}"),
            F.col("surrogate_key").alias(SURROGATE_COLUMNS[key_name]))
        out = out.join(reg, out[column] == reg[f"__nk_{column}"], "left").drop(f"__nk_{column}")
    return out


def publish_table(keyed: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop every row of a repeated or unknown primary key."""
    return reject_bad_keys(keyed, list(spec.primary_key))


class ConstraintViolation(ValueError):
    """A table about to be published breaks a declared key constraint."""


def key_constraint_violations(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """NULL key parts and wrong-length keys, counted in one aggregate."""
    checks = {f"not_null:{k}": F.count_if(F.col(k).isNull()) for k in spec.primary_key}
    checks.update({f"length:{k}": F.count_if(F.coalesce(F.length(k) != F.lit(n), F.lit(False)))
                   for k, n in spec.key_lengths.items()})
    row = df.agg(*[c.alias(name) for name, c in checks.items()]).first()
    return {name: row[name] for name in checks if row[name]}


def constrained_write(wh: Warehouse, df: DataFrame, spec: TableSpec, layer: str = "silver") -> DataFrame:
    """Stage the table, check its key constraints, then publish it.

    Key columns must be non-NULL and, where a length is declared, exactly
    that long.  On a violation nothing is published.
    """
    staged = wh.stage(df, spec.clean_name)
    bad = key_constraint_violations(staged, spec)
    if bad:
        raise ConstraintViolation(f"{spec.clean_name}: {bad}")
    return wh.overwrite(staged, layer, spec.clean_name)


def publish_counts(clean: Mapping[str, DataFrame], published: Mapping[str, DataFrame]) -> DataFrame:
    """Rows in, published and rejected per table, one aggregate per table."""
    parts = []
    for spec in SPECS:
        tagged = clean[spec.clean_name].select(F.lit(1).alias("__in"), F.lit(0).alias("__out")).unionByName(
            published[spec.clean_name].select(F.lit(0).alias("__in"), F.lit(1).alias("__out")))
        parts.append(tagged.agg(F.sum("__in").alias("rows_in"), F.sum("__out").alias("rows_published")).select(
            F.lit(spec.clean_name).alias("table_name"),
            F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
            F.coalesce("rows_published", F.lit(0)).cast("bigint").alias("rows_published"),
            F.coalesce(F.col("rows_in") - F.col("rows_published"), F.lit(0)).cast("bigint").alias("rows_rejected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violation_report(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated or unknown primary-key values of every clean table."""
    parts = []
    for spec in SPECS:
        keys = list(spec.primary_key)
        v = key_violations(clean[spec.clean_name], keys)
        shown = [F.coalesce(F.col(k), F.lit(UNKNOWN)) for k in keys]
        parts.append(v.select(F.lit(spec.clean_name).alias("table_name"),
                              F.concat_ws("|", *shown).alias("key_value"),
                              F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every standardised row (before value filters) with its reasons, if any."""
    parts = []
    for spec in SPECS:
        pre = prepared_table(raw[spec.name], spec, validate=False)
        keys = list(spec.primary_key)
        q = quarantine_split(pre, QuarantineRules(tuple(keys), spec.enums))
        parts.append(q.select(
            F.lit(spec.clean_name).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(k), F.lit(UNKNOWN)) for k in keys]).alias("row_key"),
            "accepted", "reasons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- gold ------------------------------------------------------------------------

DIM_CUSTOMER_COLUMNS = (
    "dim_customer_id", "dim_customer_first_name", "dim_customer_last_name", "dim_customer_marital_status",
    "dim_customer_gender", "dim_customer_create_date", "dim_customer_birthdate", "dim_country",
)
DIM_PRODUCT_COLUMNS = (
    "dim_product_key", "dim_product_name", "dim_product_line", "dim_product_start_date",
    "dim_product_end_date", "m_product_cost", "dim_category_id", "dim_category", "dim_subcategory",
    "dim_maintenence",
)
FACT_COLUMNS = SALES.output


def dim_customers(published: Mapping[str, DataFrame], missing_values=()) -> DataFrame:
    """CRM customers, ERP demographics and ERP country merged on customer id."""
    tables = [
        published[CUSTOMERS.clean_name].select(
            "dim_customer_id", "dim_customer_first_name", "dim_customer_last_name",
            "dim_customer_marital_status", "dim_customer_gender", "dim_customer_create_date"),
        published[ERP_CUSTOMERS.clean_name].select(
            "dim_customer_id", "dim_customer_birthdate", "dim_customer_gender"),
        published[ERP_LOCATIONS.clean_name].select("dim_customer_id", "dim_country"),
    ]
    return consolidate_sources(tables, "dim_customer_id", DIM_CUSTOMER_COLUMNS, missing_values)


def dim_products(published: Mapping[str, DataFrame]) -> DataFrame:
    """Products merged with categories on category id (every price version)."""
    tables = [
        published[PRODUCTS.clean_name].select(
            "dim_product_key", "dim_product_name", "dim_product_line", "dim_product_start_date",
            "dim_product_end_date", "m_product_cost", "dim_category_id"),
        published[CATEGORIES_SPEC.clean_name].select(
            "dim_category_id", "dim_category", "dim_subcategory", "dim_maintenence"),
    ]
    return consolidate_sources(tables, "dim_category_id", DIM_PRODUCT_COLUMNS)


def fact_sales(published: Mapping[str, DataFrame]) -> DataFrame:
    return published[SALES.clean_name].select(*FACT_COLUMNS)


def fact_orphan_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines (and distinct keys) missing from each dimension."""
    def orphans(kind: str, key: str, dim: DataFrame) -> DataFrame:
        keys = dim.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
        missing = fact.join(keys, fact[key] == keys["__k"], "left_anti")
        return missing.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_lines"),
                           F.count_distinct(key).cast("bigint").alias("orphan_keys")).select(
            F.lit(kind).alias("kind"), "orphan_lines", "orphan_keys")
    return orphans("customer", "dim_customer_id", customers).unionByName(
        orphans("product", "dim_product_key", products))


def sales_by_category_country(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue, quantity and lines by product category and customer country."""
    current = products.filter(F.col("dim_product_end_date") == F.lit("0001-01-01").cast("date")).select(
        F.col("dim_product_key").alias("__pk"), "dim_category")
    cust = customers.select(F.col("dim_customer_id").alias("__ck"), "dim_country")
    j = (fact.join(cust, fact["dim_customer_id"] == cust["__ck"], "left")
         .join(current, fact["dim_product_key"] == current["__pk"], "left"))
    order_date = F.col("dim_sales_order_id")
    year = F.when(order_date != F.lit("0001-01-01").cast("date"), F.year(order_date))
    return j.groupBy(year.cast("int").alias("order_year"), "dim_category", "dim_country").agg(
        F.sum("m_sale_value").cast("bigint").alias("revenue"),
        F.sum("m_sales_quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def margin_at_order_date(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly gross margin per product line, at the cost in force on the order date.

    A line is costed only when exactly one product version covers its date;
    an order number and product key name one line of the fact.
    """
    never, date = F.lit("0001-01-01").cast("date"), F.col("dim_sales_order_id")
    line_key = ["dim_sales_order_number", "dim_product_key"]
    versions = products.select(F.col("dim_product_key").alias("__pk"), "dim_product_line", "m_product_cost",
                               F.col("dim_product_start_date").alias("__from"),
                               F.col("dim_product_end_date").alias("__to"))
    in_force = ((F.col("dim_product_key") == F.col("__pk")) & (date != never) & (date >= F.col("__from"))
                & ((F.col("__to") == never) | (date <= F.col("__to"))))
    covered = fact.join(versions, in_force).groupBy(*line_key).agg(
        F.count(F.lit(1)).alias("__versions"), F.first("dim_product_line").alias("dim_product_line"),
        F.first("m_product_cost").alias("__cost")).filter("__versions = 1")
    value, quantity, cost = F.col("m_sale_value"), F.col("m_sales_quantity"), F.col("__cost")
    costed = value.isNotNull() & quantity.isNotNull() & F.coalesce(cost != 0, F.lit(False))
    month = F.when(date != never, F.trunc(date, "month")).alias("order_month")
    return fact.join(covered, line_key, "left").groupBy(month, "dim_product_line").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_if(costed).alias("costed_lines"),
        F.coalesce(F.sum(F.when(costed, value - quantity * cost)), F.lit(0)).cast("bigint").alias("margin"))


def revenue_bridge(raw_sales: DataFrame) -> DataFrame:
    """Where the revenue of the source's order lines went: published, or lost to an unknown or repeated key.

    One aggregate per key tells whether it repeats and whether its lines are
    all alike; such a key's revenue could be recovered by keeping one line.
    """
    cleaned = clean_table(raw_sales, SALES).withColumn("__source", F.col("m_sale_value"))
    lines = standardize_table(cleaned, SALES, keep=["__source"])
    whole = F.struct(*SALES.output)
    keys = lines.groupBy(*SALES.primary_key).agg(
        F.count("*").alias("lines"), F.sum("__source").alias("source"), F.sum("m_sale_value").alias("value"),
        F.min(whole).eqNullSafe(F.max(whole)).alias("alike"), F.first("m_sale_value").alias("one"))
    outcome = (F.when(key_is_unknown(SALES.primary_key), "key_unknown").when(F.col("lines") > 1, "key_repeated")
               .otherwise("published"))
    recoverable = F.when((F.col("outcome") == "key_repeated") & F.col("alike"), F.col("one"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return keys.withColumn("outcome", outcome).groupBy("outcome").agg(
        F.sum("lines").alias("lines"), total("source").alias("source_revenue"), total("value").alias("revenue"),
        total(recoverable).alias("recoverable_revenue"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and how much more often than chance would have it.

    An order holds few products, so its pairs are few; they are counted
    before they leave their task.
    """
    held = fact.select("dim_sales_order_number", "dim_product_key").distinct()
    orders = held.groupBy("dim_product_key").agg(F.count("*").alias("orders"))
    every = held.select("dim_sales_order_number").distinct().agg(F.count("*").alias("every"))
    a = held.withColumnRenamed("dim_product_key", "product_a")
    b = held.withColumnRenamed("dim_product_key", "product_b")
    pairs = a.join(b, "dim_sales_order_number").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b").join(F.broadcast(every))  # one row
    lift = F.col("orders_together") * F.col("every") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# --- the job ---------------------------------------------------------------------


def key_and_publish(wh: Warehouse, clean: Mapping[str, DataFrame]) -> tuple[dict, DataFrame]:
    """Append registries, attach surrogates, reject bad keys, write silver tables."""
    registry = update_registry(wh, clean)
    published = {}
    for spec in SPECS:
        keyed = attach_keys(clean[spec.clean_name], spec, registry)
        published[spec.clean_name] = constrained_write(wh, publish_table(keyed, spec), spec)
    return published, registry


def build_star(wh: Warehouse, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean, standardise, key, publish and build the star schema from raw extracts.

    Each stage writes its tables and the next stage reads them, so a
    failed stage leaves the earlier layers intact and stops the rest.
    """
    cleaned = {spec.clean_name: wh.overwrite(clean_table(raw[spec.name], spec), "silver_clean", spec.clean_name)
               for spec in SPECS}
    clean = {spec.clean_name: wh.overwrite(standardize_table(cleaned[spec.clean_name], spec),
                                           "silver_standard", spec.clean_name)
             for spec in SPECS}
    published, registry = key_and_publish(wh, clean)
    gold = {
        "dim_customers": wh.overwrite(dim_customers(published), "gold", "dim_customers"),
        "dim_products": wh.overwrite(dim_products(published), "gold", "dim_products"),
        "fact_sales": wh.overwrite(fact_sales(published), "gold", "fact_sales"),
    }
    return {**gold, "registry": registry, **{f"published.{k}": v for k, v in published.items()},
            "publish_counts": publish_counts(clean, published)}
