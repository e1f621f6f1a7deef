"""Table metadata for the retail star-schema job.

Each landed CRM/ERP extract is described once: which raw column becomes
which clean column with what default, separator handling and type, which
spellings map to a canonical value, which values are accepted, which
measures repair each other, how a composite key splits, and the primary
and surrogate keys.  The cleaning code reads only these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import functions as F

from sluice.functions.casting import DEFAULT_DATE
from sluice.functions.text import UNKNOWN

DEFAULTS_BY_CAST = {"int": "0", "date_iso": DEFAULT_DATE, "date_compact": DEFAULT_DATE}


@dataclass(frozen=True)
class ColumnRule:
    source: str
    target: str
    cast: str | None = None
    separator: str | None = None

    @property
    def default(self) -> str:
        return DEFAULTS_BY_CAST.get(self.cast, UNKNOWN)


@dataclass(frozen=True)
class KeySplit:
    """Split ``column`` into named parts; see ``operators.cleaning.split_composite_key``.

    kind ``fixed``: parts are ``name -> (pos, length or None)``.
    kind ``trailing``: ``id_name`` gets the last ``id_len`` characters and
    ``prefix_name`` the rest.
    """

    column: str
    kind: str
    parts: tuple = ()
    id_name: str = ""
    prefix_name: str = ""
    id_len: int = 5


@dataclass(frozen=True)
class TableSpec:
    name: str
    clean_name: str
    columns: tuple[ColumnRule, ...]
    output: tuple[str, ...]
    primary_key: tuple[str, ...]
    aliases: dict = field(default_factory=dict)
    enums: dict = field(default_factory=dict)
    repairs: dict = field(default_factory=dict)
    key_split: KeySplit | None = None
    surrogates: dict = field(default_factory=dict)
    key_lengths: dict = field(default_factory=dict)


# Surrogate-key registries: registry name -> surrogate column.
SURROGATE_COLUMNS = {"customer": "dim_customer_sk", "product": "dim_product_sk", "category": "dim_category_sk"}

# Canonical values and the spellings that map to them, per column.
MARITAL_ALIASES = {"single": ["s"], "married": ["m"]}
GENDER_ALIASES = {"male": ["m"], "female": ["f"]}
PRODUCT_LINE_ALIASES = {"road": ["r"], "standard": ["s"], "mountain": ["m"], "touring": ["t"]}
COUNTRY_ALIASES = {
    "au": ["australia"],
    "us": ["us", "usa", "united states"],
    "ca": ["canada"],
    "de": ["deutschland", "de", "germany"],
    "uk": ["united kingdom"],
    "france": ["france"],
}
MAINTENANCE_ALIASES = {"true": ["yes"], "false": ["no"]}

# Accepted values after mapping.
PRODUCT_LINES = ["road", "standard", "mountain", "touring"]
COUNTRIES = ["au", "us", "ca", "de", "uk", "france", "unknown"]
CATEGORIES = ["accessories", "bikes", "clothing", "components"]
MAINTENANCE_VALUES = ["true", "false"]


CUSTOMERS = TableSpec(
    name="crm_cust_info",
    clean_name="clean_crm_customers",
    columns=(
        ColumnRule("cst_id", "dim_customer_id"),
        ColumnRule("cst_key", "dim_customer_key"),
        ColumnRule("cst_firstname", "dim_customer_first_name"),
        ColumnRule("cst_lastname", "dim_customer_last_name"),
        ColumnRule("cst_marital_status", "dim_customer_marital_status"),
        ColumnRule("cst_gndr", "dim_customer_gender"),
        ColumnRule("cst_create_date", "dim_customer_create_date", cast="date_iso"),
    ),
    output=("dim_customer_id", "dim_customer_key", "dim_customer_first_name", "dim_customer_last_name",
            "dim_customer_marital_status", "dim_customer_gender", "dim_customer_create_date"),
    primary_key=("dim_customer_id",),
    aliases={"dim_customer_marital_status": MARITAL_ALIASES, "dim_customer_gender": GENDER_ALIASES},
    surrogates={"dim_customer_id": "customer"},
)

PRODUCTS = TableSpec(
    name="crm_prd_info",
    clean_name="clean_crm_products",
    columns=(
        ColumnRule("prd_id", "dim_product_id"),
        ColumnRule("prd_key", "prd_key", separator="collapse"),
        ColumnRule("prd_nm", "dim_product_name", separator="collapse"),
        ColumnRule("prd_cost", "m_product_cost", cast="int"),
        ColumnRule("prd_line", "dim_product_line"),
        ColumnRule("prd_start_dt", "dim_product_start_date", cast="date_iso"),
        ColumnRule("prd_end_dt", "dim_product_end_date", cast="date_iso"),
    ),
    output=("dim_product_id", "dim_category_id", "dim_product_key", "intelligent_key", "dim_product_name",
            "m_product_cost", "dim_product_line", "dim_product_start_date", "dim_product_end_date",
            "is_valid"),
    primary_key=("dim_product_id",),
    aliases={"dim_product_line": PRODUCT_LINE_ALIASES},
    enums={"dim_product_line": PRODUCT_LINES},
    key_split=KeySplit("prd_key", "fixed", parts=(("dim_category_id", 1, 5), ("dim_product_key", 7, None))),
    surrogates={"dim_category_id": "category", "dim_product_key": "product"},
)

SALES = TableSpec(
    name="crm_sales_details",
    clean_name="clean_crm_sales",
    columns=(
        ColumnRule("sls_ord_num", "dim_sales_order_number"),
        ColumnRule("sls_prd_key", "dim_product_key", separator="collapse"),
        ColumnRule("sls_cust_id", "dim_customer_id"),
        ColumnRule("sls_order_dt", "dim_sales_order_id", cast="date_compact"),
        ColumnRule("sls_ship_dt", "dim_sales_ship_date", cast="date_compact"),
        ColumnRule("sls_due_dt", "dim_sales_due_date", cast="date_compact"),
        ColumnRule("sls_sales", "m_sale_value", cast="int"),
        ColumnRule("sls_quantity", "m_sales_quantity", cast="int"),
        ColumnRule("sls_price", "m_sales_price", cast="int"),
    ),
    output=("dim_sales_order_number", "dim_product_key", "dim_customer_id", "dim_sales_order_id",
            "dim_sales_ship_date", "dim_sales_due_date", "m_sale_value", "m_sales_quantity", "m_sales_price"),
    primary_key=("dim_sales_order_number", "dim_product_key"),
    repairs={
        "m_sale_value": ("m_sales_quantity", "*", "m_sales_price"),
        "m_sales_price": ("m_sale_value", "/", "m_sales_quantity"),
        "m_sales_quantity": ("m_sale_value", "/", "m_sales_price"),
    },
    surrogates={"dim_customer_id": "customer", "dim_product_key": "product"},
)

ERP_CUSTOMERS = TableSpec(
    name="erp_cust_az12",
    clean_name="clean_erp_customers",
    columns=(
        ColumnRule("cid", "cid"),
        ColumnRule("bdate", "dim_customer_birthdate", cast="date_iso"),
        ColumnRule("gen", "dim_customer_gender"),
    ),
    output=("dim_customer_id", "dim_customer_id_prefix", "intelligent_key", "dim_customer_birthdate",
            "dim_customer_gender"),
    primary_key=("dim_customer_id",),
    key_split=KeySplit("cid", "trailing", id_name="dim_customer_id", prefix_name="dim_customer_id_prefix"),
    surrogates={"dim_customer_id": "customer"},
)

ERP_LOCATIONS = TableSpec(
    name="erp_loc_a101",
    clean_name="clean_erp_locations",
    columns=(
        ColumnRule("cid", "cid", separator="delete"),
        ColumnRule("cntry", "dim_country"),
    ),
    output=("dim_customer_id", "dim_customer_id_prefix", "intelligent_key", "dim_country", "is_valid"),
    primary_key=("dim_customer_id",),
    aliases={"dim_country": COUNTRY_ALIASES},
    enums={"dim_country": COUNTRIES},
    key_split=KeySplit("cid", "trailing", id_name="dim_customer_id", prefix_name="dim_customer_id_prefix"),
    surrogates={"dim_customer_id": "customer"},
)

CATEGORIES_SPEC = TableSpec(
    name="erp_px_cat_g1v2",
    clean_name="clean_erp_categories",
    columns=(
        ColumnRule("id", "dim_category_id"),
        ColumnRule("cat", "dim_category"),
        ColumnRule("subcat", "dim_subcategory", separator="collapse"),
        ColumnRule("maintenance", "dim_maintenence"),
    ),
    output=("dim_category_id", "dim_category", "dim_subcategory", "dim_maintenence", "is_valid"),
    primary_key=("dim_category_id",),
    aliases={"dim_maintenence": MAINTENANCE_ALIASES},
    enums={"dim_category": CATEGORIES, "dim_maintenence": MAINTENANCE_VALUES},
    surrogates={"dim_category_id": "category"},
)

SPECS = (CUSTOMERS, PRODUCTS, SALES, ERP_CUSTOMERS, ERP_LOCATIONS, CATEGORIES_SPEC)
SPECS_BY_CLEAN_NAME = {s.clean_name: s for s in SPECS}


def split_bounds(split: KeySplit) -> dict:
    """``name -> (pos, length)`` bounds for ``split_composite_key``."""
    if split.kind == "fixed":
        return {name: (pos, length) for name, pos, length in split.parts}
    n = F.length(F.col(split.column))
    return {
        split.prefix_name: (F.lit(1), F.greatest(n - F.lit(split.id_len), F.lit(0))),
        split.id_name: (F.greatest(n - F.lit(split.id_len - 1), F.lit(1)), None),
    }
