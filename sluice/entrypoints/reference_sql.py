"""Reference SQL (DuckDB dialect) stating what published queries return.

Each constant is a complete query over the raw tables, registered as
views under their own names, and is named for what it computes.  Tests
run them with DuckDB and compare the rows with the Spark queries'.  The
housing history SQL gates with one usable row per year, as the entry
points do.
"""

from __future__ import annotations

# Text helpers used inside the SQL below.
_UNKNOWN_IF_BLANK = "coalesce(nullif(lower(trim({c})), ''), '{d}')"


def _blank(c: str, d: str = "unknown") -> str:
    return _UNKNOWN_IF_BLANK.format(c=c, d=d)


def _int_text(c: str, t: str = "INTEGER", plus: bool = False) -> str:
    sign = "[+-]?" if plus else "-?"
    return f"CASE WHEN regexp_full_match({c}, '{sign}[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _year_date(y: str) -> str:
    return f"CASE WHEN regexp_full_match({y}, '[0-9]{{4}}') THEN make_date(CAST({y} AS INTEGER), 1, 1) END"


NORMALIZE_OWNER_TEXT_SQL = """
SELECT lower(trim(acct)) AS dim_account_number, ln_num, lower(trim(name)) AS dim_name, src_file, loaded_at
FROM owner_lines
"""

PROPERTY_VALIDITY_FILTER_SQL = f"""
WITH t AS (
  SELECT {_blank('acct')} AS dim_account_number, yr,
         {_blank('state_class')} AS dim_state_class,
         {_blank('site_addr_3', '00000')} AS dim_zip_code
  FROM property_rolls)
SELECT * FROM t WHERE dim_state_class IN ('a1', 'a2') AND regexp_full_match(dim_zip_code, '[0-9]{{5}}')
"""

_SHARE = ("round(CASE WHEN regexp_full_match(trim(pct_own), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
          "THEN TRY_CAST(trim(pct_own) AS DECIMAL(38,18)) END, 2)")

OWNER_SHARE_ROLLUP_SQL = f"""
WITH n AS (
  SELECT lower(trim(acct)) AS acct, {_year_date("regexp_extract(src_file, '([0-9]{4})', 1)")} AS d,
         lower(trim(name)) AS name, {_SHARE} AS share
  FROM owner_lines)
SELECT acct AS dim_account_number, d AS dim_year_date,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS dim_name_list,
       CAST(sum(share) AS DECIMAL(10,2)) AS total_share
FROM n GROUP BY acct, d
HAVING sum(share) BETWEEN 0.90 AND 1.10
"""

# Lines of the latest landed file per (trimmed account, year), exact repeats once.
_PROPERTY_LINES = """
pl AS (SELECT *, trim(yr) AS y_, trim(acct) AS a_ FROM property_rolls),
pl_latest AS (SELECT a_, y_, max(loaded_at) AS m_ FROM pl GROUP BY a_, y_),
pk AS (SELECT DISTINCT pl.* FROM pl JOIN pl_latest
        ON pl.a_ IS NOT DISTINCT FROM pl_latest.a_ AND pl.y_ IS NOT DISTINCT FROM pl_latest.y_
       AND pl.loaded_at = pl_latest.m_)
"""

_PROPERTY_CLEAN = _PROPERTY_LINES + f""",
pt AS (
  SELECT coalesce(nullif(lower(trim(coalesce(acct, 'unknown'))), ''), 'unknown') AS dim_account_number,
         {_year_date('y_')} AS dim_year_date,
         coalesce(nullif(lower(trim(coalesce(site_addr_3, '00000'))), ''), '00000') AS dim_zip_code,
         coalesce(nullif(lower(trim(coalesce(site_addr_2, 'unknown'))), ''), 'unknown') AS dim_city,
         coalesce(nullif(lower(trim(coalesce(site_addr_1, 'unknown'))), ''), 'unknown') AS dim_street,
         coalesce(nullif(lower(trim(coalesce(state_class, 'unknown'))), ''), 'unknown') AS dim_state_class,
         coalesce(nullif(lower(trim(coalesce(bld_ar, '0'))), ''), '0') AS bld,
         coalesce(nullif(lower(trim(coalesce(land_ar, '0'))), ''), '0') AS land,
         coalesce(nullif(lower(trim(coalesce(tot_mkt_val, '0'))), ''), '0') AS val
  FROM pk),
property_clean AS (
  SELECT dim_account_number, dim_year_date, dim_zip_code, dim_city, replace(dim_street, ' ', '_') AS dim_street,
         CASE dim_state_class WHEN 'a1' THEN 'single_family_residential' WHEN 'a2' THEN 'mobile_home' END
           AS dim_state_class,
         {_int_text('bld', 'BIGINT', True)} AS m_building_area,
         {_int_text('land', 'BIGINT', True)} AS m_land_area,
         {_int_text('val', 'BIGINT', True)} AS m_total_market_value
  FROM pt
  WHERE dim_state_class IN ('a1', 'a2') AND regexp_full_match(dim_zip_code, '[0-9]{{5}}')
    AND dim_year_date IS NOT NULL)
"""

PROPERTY_CLEAN_SQL = "WITH " + _PROPERTY_CLEAN + " SELECT * FROM property_clean"

_OWNER_CLEAN = f"""
ol AS (SELECT *, regexp_extract(src_file, '([0-9]{{4}})', 1) AS y_, trim(acct) AS a_ FROM owner_lines),
ol_latest AS (SELECT a_, y_, max(loaded_at) AS m_ FROM ol GROUP BY a_, y_),
ok AS (SELECT DISTINCT ol.* FROM ol JOIN ol_latest
        ON ol.a_ IS NOT DISTINCT FROM ol_latest.a_ AND ol.y_ IS NOT DISTINCT FROM ol_latest.y_
       AND ol.loaded_at = ol_latest.m_),
onorm AS (SELECT lower(trim(acct)) AS acct, {_year_date('y_')} AS d, lower(trim(name)) AS name, {_SHARE} AS share
          FROM ok WHERE acct IS NOT NULL),
owner_clean AS (
  SELECT acct AS dim_account_number, d AS dim_year_date,
         coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS dim_name_list
  FROM onorm GROUP BY acct, d HAVING sum(share) BETWEEN 0.90 AND 1.10)
"""

OWNER_CLEAN_SQL = "WITH " + _OWNER_CLEAN + " SELECT * FROM owner_clean"

STAGE_PROFILE_SQL = "WITH " + _PROPERTY_CLEAN + f""",
raw_counts AS (SELECT {_year_date('trim(yr)')} AS d, count(*) AS raw_rows FROM property_rolls GROUP BY 1),
clean_counts AS (
  SELECT dim_year_date AS d, count(*) AS clean_rows,
         count(*) FILTER (WHERE dim_street = 'unknown') AS empty_street_rows,
         count(*) FILTER (WHERE m_total_market_value = 0) AS empty_market_value_rows,
         count(*) FILTER (WHERE dim_zip_code = '00000') AS invalid_zips
  FROM property_clean GROUP BY 1)
SELECT r.d AS dim_year_date, r.raw_rows, coalesce(clean_rows, 0) AS clean_rows,
       coalesce(empty_street_rows, 0) AS empty_street_rows,
       coalesce(empty_market_value_rows, 0) AS empty_market_value_rows, coalesce(invalid_zips, 0) AS invalid_zips
FROM raw_counts r LEFT JOIN clean_counts c ON r.d IS NOT DISTINCT FROM c.d
"""

# ZIP listing rows: the first table with the listing class, its body rows
# and their cells, each cell's text fragments stripped and joined.
_ZIP_ROWS = """
zp_tables AS (
  SELECT page_id, url, fetched_at,
         regexp_extract(html, '(?s)<table class="table table-striped table-hover table-bordered small border rounded-3 overflow-hidden sortableTbl"[^>]*>(.*?)</table>', 1) AS t
  FROM zip_pages),
zp_bodies AS (SELECT page_id, url, fetched_at, regexp_extract(t, '(?s)<tbody[^>]*>(.*?)</tbody>', 1) AS b
              FROM zp_tables WHERE t <> ''),
zp_rows AS (SELECT page_id, url, fetched_at,
                   unnest(regexp_extract_all(b, '(?s)<tr[^>]*>(.*?)</tr>', 1)) AS tr,
                   generate_subscripts(regexp_extract_all(b, '(?s)<tr[^>]*>(.*?)</tr>', 1), 1) AS row_no
            FROM zp_bodies),
zip_rows AS (
  SELECT page_id, url, fetched_at, CAST(row_no AS INTEGER) AS row_no,
         list_transform(regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1),
           lambda c: replace(replace(replace(replace(replace(
                  array_to_string(list_transform(regexp_split_to_array(c, '<[^>]*>'),
                                                 lambda f: trim(f, ' ' || chr(9) || chr(10) || chr(13))), ''),
                '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS cells
  FROM zp_rows)
"""

ZIP_PAGE_EXTRACT_SQL = "WITH " + _ZIP_ROWS + """
SELECT page_id, row_no, cells[1] AS zip_code, cells[2] AS classification_class, cells[3] AS city,
       cells[4] AS random1, cells[5] AS random2, cells
FROM zip_rows
"""

_ZIP_LOOKUP = _ZIP_ROWS + """,
zl_latest AS (SELECT max(fetched_at) AS m FROM zip_pages
              WHERE url = 'https://zip-lookup.example/county/harrow-county.asp'),
zip_lookup AS (
  SELECT DISTINCT lower(trim(cells[1])) AS dim_zip_code,
         CASE WHEN lower(trim(cells[2])) = 'p.o. box' THEN 'p.o.box' ELSE lower(trim(cells[2])) END
           AS dim_classification_class,
         lower(trim(cells[3])) AS dim_city
  FROM zip_rows JOIN zl_latest ON zip_rows.fetched_at = zl_latest.m
  WHERE url = 'https://zip-lookup.example/county/harrow-county.asp'
    AND regexp_full_match(lower(trim(cells[1])), '[0-9]{5}'))
"""

ZIP_LOOKUP_CLEAN_SQL = "WITH " + _ZIP_LOOKUP + " SELECT * FROM zip_lookup"

# Years whose property and owner gates pass (one usable row suffices).
_HISTORY = _PROPERTY_CLEAN + "," + _OWNER_CLEAN + "," + _ZIP_LOOKUP + """,
p_gate AS (
  SELECT dim_year_date AS d FROM property_clean GROUP BY 1
  HAVING count(DISTINCT dim_account_number) = count(*)
     AND count(*) FILTER (WHERE m_total_market_value < 0 OR m_total_market_value > 100000000) = 0
     AND count(*) FILTER (WHERE dim_account_number <> 'unknown' AND dim_state_class <> 'unknown'
                          AND dim_city <> 'unknown' AND dim_zip_code <> '00000'
                          AND coalesce(m_total_market_value <> 0, false)) >= 1),
o_gate AS (
  SELECT dim_year_date AS d FROM owner_clean GROUP BY 1
  HAVING count(DISTINCT dim_account_number) = count(*) AND count(*) >= 1),
history AS (
  SELECT p.dim_account_number, p.dim_year_date,
         CASE WHEN z.dim_zip_code IS NULL THEN '00000' ELSE p.dim_zip_code END AS dim_zip_code,
         coalesce(z.dim_city, p.dim_city) AS dim_city,
         p.dim_street, p.dim_state_class, p.m_building_area, p.m_land_area, p.m_total_market_value,
         o.dim_name_list
  FROM property_clean p
  JOIN p_gate ON p.dim_year_date = p_gate.d
  JOIN o_gate ON p.dim_year_date = o_gate.d
  LEFT JOIN zip_lookup z ON p.dim_zip_code = z.dim_zip_code
  LEFT JOIN owner_clean o ON p.dim_account_number = o.dim_account_number AND p.dim_year_date = o.dim_year_date),
kept AS (
  SELECT *, CASE WHEN m_total_market_value < 165604 THEN '<25%'
                 WHEN m_total_market_value < 334368 THEN '25-50%'
                 WHEN m_total_market_value < 612000 THEN '50-75%' ELSE '75%>' END AS quartile
  FROM history WHERE m_total_market_value <> 0 AND dim_zip_code <> '00000'),
flags AS (
  SELECT *, CASE WHEN lag(quartile) OVER w IS NULL OR lag(quartile) OVER w = quartile THEN 0 ELSE 1 END
              AS change_flag
  FROM kept WINDOW w AS (PARTITION BY dim_account_number ORDER BY dim_year_date)),
numbered AS (
  SELECT *, sum(change_flag) OVER (PARTITION BY dim_account_number ORDER BY dim_year_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flags),
runs AS (
  SELECT dim_account_number, any_value(quartile) AS quartile, min(dim_year_date) AS start_date,
         max(dim_year_date) AS end_date, run_id
  FROM numbered GROUP BY dim_account_number, run_id),
current_runs AS (
  SELECT *, CAST(end_date - start_date AS INTEGER) AS run_days,
         CAST(row_number() OVER (PARTITION BY dim_account_number ORDER BY end_date) - 1 AS INTEGER)
           AS quartile_changes
  FROM runs QUALIFY end_date = DATE '2025-01-01'),
classed AS (
  SELECT *, CASE WHEN run_days > 2920 THEN 'Very very stable price' WHEN run_days > 1460 THEN 'Very stable price'
                 WHEN run_days > 730 THEN 'stable price' ELSE 'variable price' END AS stability_categorization
  FROM current_runs)
"""

_BRACKET_CELLS = """
count(*) FILTER (WHERE quartile = '<25%') AS q_0_25, count(*) FILTER (WHERE quartile = '25-50%') AS q_25_50,
count(*) FILTER (WHERE quartile = '50-75%') AS q_50_75, count(*) FILTER (WHERE quartile = '75%>') AS q_75_100
"""

HISTORY_BACKFILL_SQL = "WITH " + _HISTORY + " SELECT * FROM history"
EXCLUDE_SENTINELS_SQL = "WITH " + _HISTORY + " SELECT * EXCLUDE (quartile) FROM kept"
VALUE_BRACKETS_SQL = ("WITH " + _HISTORY
                      + " SELECT dim_account_number, dim_year_date, m_total_market_value, quartile FROM kept")
BRACKET_CHANGE_FLAGS_SQL = ("WITH " + _HISTORY + " SELECT dim_account_number, dim_year_date, quartile, "
                            "CAST(change_flag AS INTEGER) AS change_flag, CAST(run_id AS BIGINT) AS run_id "
                            "FROM numbered")
BRACKET_RUNS_SQL = "WITH " + _HISTORY + " SELECT dim_account_number, quartile, start_date, end_date FROM runs"
DURATION_CLASSES_SQL = "WITH " + _HISTORY + """
SELECT dim_account_number, start_date, end_date, quartile, CAST(end_date - start_date AS INTEGER) AS run_days,
       CASE WHEN end_date - start_date > 2920 THEN 'Very very stable price'
            WHEN end_date - start_date > 1460 THEN 'Very stable price'
            WHEN end_date - start_date > 730 THEN 'stable price' ELSE 'variable price' END
         AS stability_categorization
FROM runs
"""
CURRENT_BRACKET_COUNTS_SQL = ("WITH " + _HISTORY + " SELECT quartile, count(*) AS amount_of_properties_in_quartile "
                              "FROM current_runs GROUP BY quartile")
STABILITY_REPORT_SQL = "WITH " + _HISTORY + f"""
SELECT stability_categorization, {_BRACKET_CELLS},
       CAST(CASE stability_categorization WHEN 'Very very stable price' THEN 1 WHEN 'Very stable price' THEN 2
            WHEN 'stable price' THEN 3 ELSE 4 END AS INTEGER) AS sort_order
FROM classed GROUP BY stability_categorization
"""
BRACKET_CHANGE_REPORT_SQL = ("WITH " + _HISTORY + f" SELECT quartile_changes, {_BRACKET_CELLS} "
                             "FROM current_runs GROUP BY quartile_changes")
SUPPLY_VS_DEMAND_SQL = "WITH " + _HISTORY + """
SELECT quartile, count(*) AS supply, CAST(500000 AS BIGINT) AS demand, count(*) - 500000 AS surplus,
       count(*) / 500000.0 AS supply_ratio
FROM current_runs GROUP BY quartile
"""
MEDIAN_STABILITY_SQL = "WITH " + _HISTORY + """,
med AS (
  SELECT quartile, count(*) AS current_accounts,
         CAST(quantile_disc(run_days, 0.5) AS INTEGER) AS median_run_days,
         CAST(quantile_disc(quartile_changes, 0.5) AS INTEGER) AS median_changes
  FROM current_runs GROUP BY quartile
  UNION ALL
  SELECT 'all', count(*), CAST(quantile_disc(run_days, 0.5) AS INTEGER),
         CAST(quantile_disc(quartile_changes, 0.5) AS INTEGER)
  FROM current_runs)
SELECT quartile, current_accounts, median_run_days,
       CASE WHEN median_run_days > 2920 THEN 'Very very stable price'
            WHEN median_run_days > 1460 THEN 'Very stable price'
            WHEN median_run_days > 730 THEN 'stable price' ELSE 'variable price' END AS median_duration_class,
       median_changes
FROM med
"""
BRACKET_COUNTS_BY_ZIP_CLASS_SQL = "WITH " + _HISTORY + """
SELECT z.dim_classification_class, c.quartile, count(*) AS homes
FROM current_runs c
JOIN history h ON h.dim_account_number = c.dim_account_number AND h.dim_year_date = DATE '2025-01-01'
JOIN zip_lookup z ON z.dim_zip_code = h.dim_zip_code
GROUP BY 1, 2
"""

# --- retail -----------------------------------------------------------------------

FILL_SALES_DEFAULTS_SQL = """
SELECT coalesce(nullif(trim(sls_ord_num), ''), 'unknown') AS sls_ord_num,
       coalesce(nullif(trim(sls_prd_key), ''), 'unknown') AS sls_prd_key,
       coalesce(nullif(trim(sls_cust_id), ''), 'unknown') AS sls_cust_id,
       coalesce(nullif(trim(sls_order_dt), ''), '0001-01-01') AS sls_order_dt,
       coalesce(nullif(trim(sls_ship_dt), ''), '0001-01-01') AS sls_ship_dt,
       coalesce(nullif(trim(sls_due_dt), ''), '0001-01-01') AS sls_due_dt,
       coalesce(nullif(trim(sls_sales), ''), '0') AS sls_sales,
       coalesce(nullif(trim(sls_quantity), ''), '0') AS sls_quantity,
       coalesce(nullif(trim(sls_price), ''), '0') AS sls_price
FROM crm_sales_details
"""


def _compact_date(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN DATE '0001-01-01' "
            f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN TRY_CAST(try_strptime({t}, '%Y%m%d') AS DATE) END")


def _measure(c: str) -> str:
    t = f"coalesce(nullif(trim({c}), ''), '0')"
    return _int_text(t)


CAST_SALES_COLUMNS_SQL = f"""
SELECT sls_ord_num, {_compact_date('sls_order_dt')} AS order_date, {_compact_date('sls_ship_dt')} AS ship_date,
       {_compact_date('sls_due_dt')} AS due_date, {_measure('sls_sales')} AS sales,
       {_measure('sls_quantity')} AS quantity, {_measure('sls_price')} AS price
FROM crm_sales_details
"""

IMPUTE_SALES_MEASURES_SQL = f"""
WITH m AS (SELECT sls_ord_num, sls_prd_key, {_measure('sls_sales')} AS s, {_measure('sls_quantity')} AS q,
                  {_measure('sls_price')} AS p FROM crm_sales_details)
SELECT sls_ord_num, sls_prd_key,
       CASE WHEN s = 0 AND coalesce(q <> 0, false) AND coalesce(p <> 0, false) THEN q * p ELSE s END AS sales,
       CASE WHEN q = 0 AND coalesce(s <> 0, false) AND coalesce(p <> 0, false)
            THEN CAST(round(CAST(s AS DECIMAL(20,0)) / p) AS INTEGER) ELSE q END AS quantity,
       CASE WHEN p = 0 AND coalesce(s <> 0, false) AND coalesce(q <> 0, false)
            THEN CAST(round(CAST(s AS DECIMAL(20,0)) / q) AS INTEGER) ELSE p END AS price
FROM m
"""

MAP_COUNTRY_ALIASES_SQL = """
SELECT cid, CASE WHEN lower(trim(cntry)) = 'australia' THEN 'au'
                 WHEN lower(trim(cntry)) IN ('us', 'usa', 'united states') THEN 'us'
                 WHEN lower(trim(cntry)) = 'canada' THEN 'ca'
                 WHEN lower(trim(cntry)) IN ('deutschland', 'de', 'germany') THEN 'de'
                 WHEN lower(trim(cntry)) = 'united kingdom' THEN 'uk'
                 WHEN lower(trim(cntry)) = 'france' THEN 'france'
                 ELSE lower(trim(cntry)) END AS country
FROM erp_loc_a101
"""

PRODUCT_LINE_FILTER_SQL = """
WITH m AS (SELECT prd_id, CASE lower(trim(prd_line)) WHEN 'r' THEN 'road' WHEN 's' THEN 'standard'
                               WHEN 'm' THEN 'mountain' WHEN 't' THEN 'touring' END AS dim_product_line
           FROM crm_prd_info)
SELECT prd_id, dim_product_line, true AS is_valid FROM m WHERE dim_product_line IS NOT NULL
"""


def _iso_date(c: str) -> str:
    v = _blank(c, "0001-01-01")
    return (f"CASE WHEN {v} = '0001-01-01' THEN DATE '0001-01-01' "
            f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END")


_CLEAN_CUSTOMERS = f"""
clean_customers AS (
  SELECT {_blank('cst_id')} AS dim_customer_id, {_blank('cst_key')} AS dim_customer_key,
         {_blank('cst_firstname')} AS dim_customer_first_name, {_blank('cst_lastname')} AS dim_customer_last_name,
         CASE {_blank('cst_marital_status')} WHEN 's' THEN 'single' WHEN 'm' THEN 'married'
              ELSE {_blank('cst_marital_status')} END AS dim_customer_marital_status,
         CASE {_blank('cst_gndr')} WHEN 'm' THEN 'male' WHEN 'f' THEN 'female'
              ELSE {_blank('cst_gndr')} END AS dim_customer_gender,
         {_iso_date('cst_create_date')} AS dim_customer_create_date
  FROM crm_cust_info)
"""

CLEAN_CRM_CUSTOMERS_SQL = "WITH " + _CLEAN_CUSTOMERS + " SELECT * FROM clean_customers"

REJECT_BAD_KEYS_SQL = "WITH " + _CLEAN_CUSTOMERS + """
SELECT * FROM clean_customers
WHERE dim_customer_id <> 'unknown'
  AND dim_customer_id IN (SELECT dim_customer_id FROM clean_customers GROUP BY 1 HAVING count(*) = 1)
"""

CLEAN_ERP_CATEGORIES_SQL = f"""
WITH c AS (
  SELECT {_blank('id')} AS dim_category_id, {_blank('cat')} AS dim_category,
         regexp_replace({_blank('subcat')}, '[\\s-]+', '_', 'g') AS dim_subcategory,
         CASE {_blank('maintenance')} WHEN 'yes' THEN 'true' WHEN 'no' THEN 'false'
              ELSE {_blank('maintenance')} END AS dim_maintenence
  FROM erp_px_cat_g1v2)
SELECT *, true AS is_valid FROM c
WHERE dim_category IN ('accessories', 'bikes', 'clothing', 'components') AND dim_maintenence IN ('true', 'false')
"""

_CLEAN_SALES = f"""
sales_text AS (
  SELECT {_blank('sls_ord_num')} AS dim_sales_order_number,
         regexp_replace({_blank('sls_prd_key')}, '[\\s-]+', '_', 'g') AS dim_product_key,
         {_blank('sls_cust_id')} AS dim_customer_id,
         {_compact_date('lower(sls_order_dt)')} AS dim_sales_order_id,
         {_compact_date('lower(sls_ship_dt)')} AS dim_sales_ship_date,
         {_compact_date('lower(sls_due_dt)')} AS dim_sales_due_date,
         {_measure('sls_sales')} AS s, {_measure('sls_quantity')} AS q, {_measure('sls_price')} AS p
  FROM crm_sales_details),
clean_sales AS (
  SELECT dim_sales_order_number, dim_product_key, dim_customer_id, dim_sales_order_id, dim_sales_ship_date,
         dim_sales_due_date,
         CASE WHEN s = 0 AND coalesce(q <> 0, false) AND coalesce(p <> 0, false) THEN q * p ELSE s END
           AS m_sale_value,
         CASE WHEN q = 0 AND coalesce(s <> 0, false) AND coalesce(p <> 0, false)
              THEN CAST(round(CAST(s AS DECIMAL(20,0)) / p) AS INTEGER) ELSE q END AS m_sales_quantity,
         CASE WHEN p = 0 AND coalesce(s <> 0, false) AND coalesce(q <> 0, false)
              THEN CAST(round(CAST(s AS DECIMAL(20,0)) / q) AS INTEGER) ELSE p END AS m_sales_price
  FROM sales_text)
"""

CLEAN_CRM_SALES_SQL = "WITH " + _CLEAN_SALES + " SELECT * FROM clean_sales"

FACT_SALES_SQL = "WITH " + _CLEAN_SALES + """,
single AS (SELECT dim_sales_order_number, dim_product_key FROM clean_sales GROUP BY 1, 2 HAVING count(*) = 1)
SELECT c.* FROM clean_sales c
JOIN single s ON c.dim_sales_order_number = s.dim_sales_order_number AND c.dim_product_key = s.dim_product_key
WHERE c.dim_sales_order_number <> 'unknown' AND c.dim_product_key <> 'unknown'
"""


def _collapse(c: str) -> str:
    return f"regexp_replace({c}, '[\\s-]+', '_', 'g')"


_CLEAN_PRODUCTS_ALL = f"""
prd AS (
  SELECT {_blank('prd_id')} AS dim_product_id, {_collapse(_blank('prd_key'))} AS k,
         {_collapse(_blank('prd_nm'))} AS dim_product_name, {_blank('prd_cost', '0')} AS cost,
         CASE {_blank('prd_line')} WHEN 'r' THEN 'road' WHEN 's' THEN 'standard' WHEN 'm' THEN 'mountain'
              WHEN 't' THEN 'touring' ELSE {_blank('prd_line')} END AS dim_product_line,
         {_iso_date('prd_start_dt')} AS dim_product_start_date, {_iso_date('prd_end_dt')} AS dim_product_end_date
  FROM crm_prd_info),
clean_products AS (
  SELECT dim_product_id,
         CASE WHEN k = 'unknown' THEN 'unknown' ELSE substr(k, 1, 5) END AS dim_category_id,
         CASE WHEN k = 'unknown' THEN 'unknown' ELSE substr(k, 7) END AS dim_product_key,
         CASE WHEN k = 'unknown' THEN 'unknown' ELSE substr(k, 1, 100) END AS intelligent_key,
         dim_product_name, {_int_text('cost')} AS m_product_cost, dim_product_line,
         dim_product_start_date, dim_product_end_date, true AS is_valid
  FROM prd WHERE dim_product_line IN ('road', 'standard', 'mountain', 'touring'))
"""

CLEAN_CRM_PRODUCTS_SQL = "WITH " + _CLEAN_PRODUCTS_ALL + " SELECT * FROM clean_products"


def _trailing_split(k: str) -> str:
    return (f"CASE WHEN {k} = 'unknown' THEN 'unknown' ELSE substr({k}, greatest(length({k}) - 4, 1)) END "
            f"AS dim_customer_id, "
            f"CASE WHEN {k} = 'unknown' THEN 'unknown' ELSE substr({k}, 1, greatest(length({k}) - 5, 0)) END "
            f"AS dim_customer_id_prefix, "
            f"CASE WHEN {k} = 'unknown' THEN 'unknown' ELSE substr({k}, 1, 100) END AS intelligent_key")


_CLEAN_ERP = f"""
ec_raw AS (SELECT {_blank('cid')} AS k, {_iso_date('bdate')} AS dim_customer_birthdate,
                  {_blank('gen')} AS dim_customer_gender FROM erp_cust_az12),
clean_erp_customers AS (SELECT {_trailing_split('k')}, dim_customer_birthdate, dim_customer_gender FROM ec_raw),
el_raw AS (
  SELECT replace({_blank('cid')}, '-', '') AS k,
         CASE WHEN {_blank('cntry')} = 'australia' THEN 'au'
              WHEN {_blank('cntry')} IN ('us', 'usa', 'united states') THEN 'us'
              WHEN {_blank('cntry')} = 'canada' THEN 'ca'
              WHEN {_blank('cntry')} IN ('deutschland', 'de', 'germany') THEN 'de'
              WHEN {_blank('cntry')} = 'united kingdom' THEN 'uk'
              WHEN {_blank('cntry')} = 'france' THEN 'france' ELSE {_blank('cntry')} END AS dim_country
  FROM erp_loc_a101),
clean_erp_locations AS (
  SELECT {_trailing_split('k')}, dim_country, true AS is_valid FROM el_raw
  WHERE dim_country IN ('au', 'us', 'ca', 'de', 'uk', 'france', 'unknown'))
"""

CLEAN_ERP_CUSTOMERS_SQL = "WITH " + _CLEAN_ERP + " SELECT * FROM clean_erp_customers"
CLEAN_ERP_LOCATIONS_SQL = "WITH " + _CLEAN_ERP + " SELECT * FROM clean_erp_locations"

_CATEGORIES = f"""
cat_c AS (
  SELECT {_blank('id')} AS dim_category_id, {_blank('cat')} AS dim_category,
         {_collapse(_blank('subcat'))} AS dim_subcategory,
         CASE {_blank('maintenance')} WHEN 'yes' THEN 'true' WHEN 'no' THEN 'false'
              ELSE {_blank('maintenance')} END AS dim_maintenence
  FROM erp_px_cat_g1v2),
clean_categories AS (
  SELECT *, true AS is_valid FROM cat_c
  WHERE dim_category IN ('accessories', 'bikes', 'clothing', 'components') AND dim_maintenence IN ('true', 'false'))
"""


def _published(name: str, source: str, key: str) -> str:
    return (f"{name} AS (SELECT * FROM {source} WHERE {key} <> 'unknown' AND {key} IN "
            f"(SELECT {key} FROM {source} GROUP BY 1 HAVING count(*) = 1))")


_STAR = ("WITH " + _CLEAN_CUSTOMERS + "," + _CLEAN_ERP + "," + _CLEAN_PRODUCTS_ALL + "," + _CATEGORIES + ","
         + _CLEAN_SALES + "," + ",".join([
             _published("pub_customers", "clean_customers", "dim_customer_id"),
             _published("pub_erp_customers", "clean_erp_customers", "dim_customer_id"),
             _published("pub_locations", "clean_erp_locations", "dim_customer_id"),
             _published("pub_products", "clean_products", "dim_product_id"),
             _published("pub_categories", "clean_categories", "dim_category_id"),
         ]) + """,
single_sales AS (SELECT dim_sales_order_number, dim_product_key FROM clean_sales GROUP BY 1, 2 HAVING count(*) = 1),
fact AS (
  SELECT c.* FROM clean_sales c
  JOIN single_sales s ON c.dim_sales_order_number = s.dim_sales_order_number AND c.dim_product_key = s.dim_product_key
  WHERE c.dim_sales_order_number <> 'unknown' AND c.dim_product_key <> 'unknown'),
dim_customers AS (
  SELECT coalesce(a.dim_customer_id, b.dim_customer_id, c.dim_customer_id) AS dim_customer_id,
         a.dim_customer_first_name, a.dim_customer_last_name, a.dim_customer_marital_status,
         coalesce(a.dim_customer_gender, b.dim_customer_gender) AS dim_customer_gender,
         a.dim_customer_create_date, b.dim_customer_birthdate, c.dim_country
  FROM pub_customers a
  FULL JOIN pub_erp_customers b ON a.dim_customer_id = b.dim_customer_id
  FULL JOIN pub_locations c ON coalesce(a.dim_customer_id, b.dim_customer_id) = c.dim_customer_id),
dim_products AS (
  SELECT p.dim_product_key, p.dim_product_name, p.dim_product_line, p.dim_product_start_date,
         p.dim_product_end_date, p.m_product_cost, coalesce(p.dim_category_id, c.dim_category_id) AS dim_category_id,
         c.dim_category, c.dim_subcategory, c.dim_maintenence
  FROM pub_products p FULL JOIN pub_categories c ON p.dim_category_id = c.dim_category_id)
""")

DIM_CUSTOMERS_SQL = _STAR + " SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = _STAR + " SELECT * FROM dim_products"
SALES_BY_CATEGORY_COUNTRY_SQL = _STAR + """
SELECT CAST(CASE WHEN f.dim_sales_order_id <> DATE '0001-01-01' THEN year(f.dim_sales_order_id) END AS INTEGER)
         AS order_year,
       p.dim_category, c.dim_country, sum(f.m_sale_value) AS revenue, sum(f.m_sales_quantity) AS quantity,
       count(*) AS lines
FROM fact f
LEFT JOIN dim_customers c ON f.dim_customer_id = c.dim_customer_id
LEFT JOIN (SELECT * FROM dim_products WHERE dim_product_end_date = DATE '0001-01-01') p
  ON f.dim_product_key = p.dim_product_key
GROUP BY 1, 2, 3
"""
FACT_ORPHAN_KEYS_SQL = _STAR + """
SELECT 'customer' AS kind, count(*) AS orphan_lines, count(DISTINCT dim_customer_id) AS orphan_keys
FROM fact WHERE dim_customer_id NOT IN (SELECT dim_customer_id FROM dim_customers WHERE dim_customer_id IS NOT NULL)
UNION ALL
SELECT 'product', count(*), count(DISTINCT dim_product_key)
FROM fact WHERE dim_product_key NOT IN (SELECT dim_product_key FROM dim_products WHERE dim_product_key IS NOT NULL)
"""

CONFORM_ZIP_SQL = "WITH " + _PROPERTY_CLEAN + "," + _ZIP_LOOKUP + """
SELECT p.dim_account_number, p.dim_year_date,
       CASE WHEN z.dim_zip_code IS NULL THEN '00000' ELSE p.dim_zip_code END AS dim_zip_code,
       coalesce(z.dim_city, p.dim_city) AS dim_city, p.dim_street, p.dim_state_class, p.m_building_area,
       p.m_land_area, p.m_total_market_value
FROM property_clean p LEFT JOIN zip_lookup z ON p.dim_zip_code = z.dim_zip_code
"""

OWNER_ENRICHMENT_SQL = "WITH " + _PROPERTY_CLEAN + "," + _OWNER_CLEAN + "," + _ZIP_LOOKUP + """
SELECT p.dim_account_number, p.dim_year_date,
       CASE WHEN z.dim_zip_code IS NULL THEN '00000' ELSE p.dim_zip_code END AS dim_zip_code,
       coalesce(z.dim_city, p.dim_city) AS dim_city, p.dim_street, p.dim_state_class, p.m_building_area,
       p.m_land_area, p.m_total_market_value, o.dim_name_list
FROM property_clean p LEFT JOIN zip_lookup z ON p.dim_zip_code = z.dim_zip_code
LEFT JOIN owner_clean o ON p.dim_account_number = o.dim_account_number AND p.dim_year_date = o.dim_year_date
"""

ORPHAN_COUNTS_SQL = "WITH " + _PROPERTY_CLEAN + "," + _OWNER_CLEAN + "," + _ZIP_LOOKUP + """,
years AS (SELECT DISTINCT dim_year_date FROM property_clean)
SELECT y.dim_year_date,
  (SELECT count(*) FROM property_clean p WHERE p.dim_year_date IS NOT DISTINCT FROM y.dim_year_date
     AND p.dim_zip_code NOT IN (SELECT dim_zip_code FROM zip_lookup)) AS property_rows_without_zip,
  (SELECT count(*) FROM zip_lookup z WHERE z.dim_zip_code NOT IN (
     SELECT dim_zip_code FROM property_clean p WHERE p.dim_year_date IS NOT DISTINCT FROM y.dim_year_date))
     AS zip_rows_without_property,
  (SELECT count(*) FROM property_clean p WHERE p.dim_year_date IS NOT DISTINCT FROM y.dim_year_date
     AND NOT EXISTS (SELECT 1 FROM owner_clean o WHERE o.dim_account_number = p.dim_account_number
                     AND o.dim_year_date = p.dim_year_date)) AS property_rows_without_owner,
  (SELECT count(*) FROM owner_clean o WHERE o.dim_year_date IS NOT DISTINCT FROM y.dim_year_date
     AND NOT EXISTS (SELECT 1 FROM property_clean p WHERE o.dim_account_number = p.dim_account_number
                     AND o.dim_year_date = p.dim_year_date)) AS owner_rows_without_property
FROM years y
"""

CHECK_UNIQUE_SQL = "WITH " + _PROPERTY_CLEAN + "," + _OWNER_CLEAN + "," + _ZIP_LOOKUP + """
SELECT 'zip_lookup_clean' AS test_table, CAST(NULL AS DATE) AS dim_year_date,
       count(*) FILTER (WHERE n > 1) AS violations,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT dim_zip_code, count(*) AS n FROM zip_lookup GROUP BY 1)
UNION ALL
SELECT 'owner_clean', d, count(*) FILTER (WHERE n > 1),
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT dim_year_date AS d, dim_account_number, count(*) AS n FROM owner_clean GROUP BY 1, 2) GROUP BY d
UNION ALL
SELECT 'property_clean', d, count(*) FILTER (WHERE n > 1),
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT dim_year_date AS d, dim_account_number, count(*) AS n FROM property_clean GROUP BY 1, 2) GROUP BY d
"""

CHECK_RANGE_SQL = "WITH " + _PROPERTY_CLEAN + """
SELECT 'property_clean' AS test_table, dim_year_date,
       count(*) FILTER (WHERE m_total_market_value < 0 OR m_total_market_value > 100000000) AS violations,
       CASE WHEN count(*) FILTER (WHERE m_total_market_value < 0 OR m_total_market_value > 100000000) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM property_clean GROUP BY dim_year_date
"""

LANDING_NONEMPTY_PROBE_SQL = """
SELECT 'property_rolls' AS table_name, src_file, true AS has_rows,
       bool_or(coalesce(trim(acct) <> '', false)) AS has_usable_account
FROM property_rolls GROUP BY src_file
UNION ALL
SELECT 'owner_lines', src_file, true, bool_or(coalesce(trim(acct) <> '', false)) FROM owner_lines GROUP BY src_file
"""

CLEAN_SEPARATORS_SQL = """
SELECT 'collapse' AS mode, prd_key AS source_value, regexp_replace(prd_key, '[\\s-]+', '_', 'g') AS cleaned
FROM crm_prd_info
UNION ALL SELECT 'delete', cid, replace(cid, '-', '') FROM erp_loc_a101
UNION ALL SELECT 'space', site_addr_1, replace(site_addr_1, ' ', '_') FROM property_rolls
"""

BRACKET_TRANSITIONS_SQL = "WITH " + _HISTORY + """,
moves AS (SELECT dim_year_date, lag(quartile) OVER (PARTITION BY dim_account_number ORDER BY dim_year_date)
                   AS from_quartile, quartile AS to_quartile FROM kept)
SELECT dim_year_date, from_quartile, to_quartile, count(*) AS accounts
FROM moves WHERE from_quartile IS NOT NULL GROUP BY 1, 2, 3
"""

OWNER_TURNOVER_SQL = "WITH " + _HISTORY + """,
prev AS (SELECT dim_year_date, quartile, dim_name_list,
                lag(dim_name_list) OVER (PARTITION BY dim_account_number ORDER BY dim_year_date) AS p
         FROM kept)
SELECT dim_year_date, quartile, count(*) AS accounts_compared,
       count(*) FILTER (WHERE p <> dim_name_list) AS owner_changes
FROM prev WHERE p IS NOT NULL AND dim_name_list IS NOT NULL GROUP BY 1, 2
"""

_CLEAN3 = "WITH " + _PROPERTY_CLEAN + "," + _OWNER_CLEAN + "," + _ZIP_LOOKUP


def _status(v: str) -> str:
    return f"CASE WHEN {v} = 0 THEN 'PASS' ELSE 'FAIL' END"


_USABLE_PROPERTY = ("dim_account_number <> 'unknown' AND dim_state_class <> 'unknown' AND dim_city <> 'unknown' "
                    "AND dim_zip_code <> '00000' AND coalesce(m_total_market_value <> 0, false)")

CHECK_NOT_NULL_SQL = _CLEAN3 + f"""
SELECT 'not_null_dim_zip_code' AS check_name, 'zip_lookup_clean' AS test_table, CAST(NULL AS DATE) AS dim_year_date,
       count(*) FILTER (WHERE dim_zip_code IS NULL) AS violations,
       {_status("count(*) FILTER (WHERE dim_zip_code IS NULL)")} AS status FROM zip_lookup
UNION ALL
SELECT 'not_null_dim_city', 'zip_lookup_clean', NULL, count(*) FILTER (WHERE dim_city IS NULL),
       {_status("count(*) FILTER (WHERE dim_city IS NULL)")} FROM zip_lookup
UNION ALL
SELECT 'not_null_dim_account_number', 'owner_clean', dim_year_date,
       count(*) FILTER (WHERE dim_account_number IS NULL),
       {_status("count(*) FILTER (WHERE dim_account_number IS NULL)")} FROM owner_clean GROUP BY dim_year_date
UNION ALL
SELECT 'not_null_dim_account_number', 'property_clean', dim_year_date,
       count(*) FILTER (WHERE dim_account_number IS NULL),
       {_status("count(*) FILTER (WHERE dim_account_number IS NULL)")} FROM property_clean GROUP BY dim_year_date
"""

CHECK_MIN_ROWS_SQL = _CLEAN3 + f"""
SELECT 'owner_clean' AS test_table, dim_year_date,
       count(*) FILTER (WHERE dim_account_number IS NOT NULL) AS usable_rows,
       CASE WHEN count(*) FILTER (WHERE dim_account_number IS NOT NULL) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status
FROM owner_clean GROUP BY dim_year_date
UNION ALL
SELECT 'property_clean', dim_year_date, count(*) FILTER (WHERE {_USABLE_PROPERTY}),
       CASE WHEN count(*) FILTER (WHERE {_USABLE_PROPERTY}) >= 1 THEN 'PASS' ELSE 'FAIL' END
FROM property_clean GROUP BY dim_year_date
"""

_BAD_CLASS = "dim_state_class NOT IN ('single_family_residential', 'mobile_home')"
CHECK_ACCEPTED_VALUES_SQL = "WITH " + _PROPERTY_CLEAN + f"""
SELECT 'property_clean' AS test_table, dim_year_date, count(*) FILTER (WHERE {_BAD_CLASS}) AS violations,
       {_status(f"count(*) FILTER (WHERE {_BAD_CLASS})")} AS status
FROM property_clean GROUP BY dim_year_date
"""

CHECK_LENGTH_SQL = _CLEAN3 + f"""
SELECT 'zip_lookup_clean' AS test_table, CAST(NULL AS DATE) AS dim_year_date,
       count(*) FILTER (WHERE length(dim_zip_code) <> 5) AS violations,
       {_status("count(*) FILTER (WHERE length(dim_zip_code) <> 5)")} AS status FROM zip_lookup
UNION ALL
SELECT 'property_clean', dim_year_date, count(*) FILTER (WHERE length(dim_zip_code) <> 5),
       {_status("count(*) FILTER (WHERE length(dim_zip_code) <> 5)")} FROM property_clean GROUP BY dim_year_date
"""

QUALITY_GATE_SQL = _CLEAN3 + f""",
checks AS (
  SELECT 'owners' AS gate, dim_year_date AS d, 'min_rows' AS name,
         count(*) FILTER (WHERE dim_account_number IS NOT NULL) < 1 AS failed FROM owner_clean GROUP BY 2
  UNION ALL SELECT 'owners', dim_year_date, 'unique_account', count(DISTINCT dim_account_number) < count(*)
  FROM owner_clean GROUP BY 2
  UNION ALL SELECT 'owners', dim_year_date, 'not_null_account', count(*) FILTER (WHERE dim_account_number IS NULL) > 0
  FROM owner_clean GROUP BY 2
  UNION ALL SELECT 'property', dim_year_date, 'min_rows', count(*) FILTER (WHERE {_USABLE_PROPERTY}) < 1
  FROM property_clean GROUP BY 2
  UNION ALL SELECT 'property', dim_year_date, 'unique_account', count(DISTINCT dim_account_number) < count(*)
  FROM property_clean GROUP BY 2
  UNION ALL SELECT 'property', dim_year_date, 'not_null_account',
         count(*) FILTER (WHERE dim_account_number IS NULL) > 0 FROM property_clean GROUP BY 2
  UNION ALL SELECT 'property', dim_year_date, 'zip_length', count(*) FILTER (WHERE length(dim_zip_code) <> 5) > 0
  FROM property_clean GROUP BY 2
  UNION ALL SELECT 'property', dim_year_date, 'accepted_state_class', count(*) FILTER (WHERE {_BAD_CLASS}) > 0
  FROM property_clean GROUP BY 2
  UNION ALL SELECT 'property', dim_year_date, 'market_value_range',
         count(*) FILTER (WHERE m_total_market_value < 0 OR m_total_market_value > 100000000) > 0
  FROM property_clean GROUP BY 2
  UNION ALL SELECT 'zip', NULL, 'not_null_zip', count(*) FILTER (WHERE dim_zip_code IS NULL) > 0 FROM zip_lookup
  UNION ALL SELECT 'zip', NULL, 'not_null_city', count(*) FILTER (WHERE dim_city IS NULL) > 0 FROM zip_lookup
  UNION ALL SELECT 'zip', NULL, 'zip_length', count(*) FILTER (WHERE length(dim_zip_code) <> 5) > 0 FROM zip_lookup
  UNION ALL SELECT 'zip', NULL, 'unique_zip', count(DISTINCT dim_zip_code) < count(*) FROM zip_lookup)
SELECT gate, CAST(d AS DATE) AS dim_year_date, CASE WHEN bool_or(failed) THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_sort(list(name) FILTER (WHERE failed)), []::VARCHAR[]) AS failed_checks
FROM checks GROUP BY gate, d
"""

INPUT_CONTRACT_SQL = "WITH " + _ZIP_ROWS + f"""
SELECT 'property_rolls' AS source, {_year_date('trim(yr)')} AS dim_year_date, []::VARCHAR[] AS missing_columns,
       count(*) FILTER (WHERE acct IS NOT NULL AND yr IS NOT NULL AND site_addr_1 IS NOT NULL
                          AND site_addr_2 IS NOT NULL AND site_addr_3 IS NOT NULL AND state_class IS NOT NULL
                          AND bld_ar IS NOT NULL AND land_ar IS NOT NULL AND tot_mkt_val IS NOT NULL)
         AS complete_rows
FROM property_rolls GROUP BY 2
UNION ALL
SELECT 'owner_lines', {_year_date("regexp_extract(src_file, '([0-9]{4})', 1)")}, []::VARCHAR[],
       count(*) FILTER (WHERE acct IS NOT NULL AND name IS NOT NULL AND pct_own IS NOT NULL)
FROM owner_lines GROUP BY 2
UNION ALL
SELECT 'zip_page_extract', NULL, []::VARCHAR[],
       count(*) FILTER (WHERE cells[1] IS NOT NULL AND cells[2] IS NOT NULL AND cells[3] IS NOT NULL)
FROM zip_rows
"""
INPUT_CONTRACT_SQL = ("SELECT source, dim_year_date, missing_columns, complete_rows, "
                      "CASE WHEN complete_rows > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
                      + INPUT_CONTRACT_SQL + ")")

REPLACE_VALUES_SQL = "WITH " + _ZIP_ROWS + """
SELECT 'zip' AS source, cells[2] AS original,
       CASE WHEN lower(trim(cells[2])) = 'p.o. box' THEN 'p.o.box' ELSE lower(trim(cells[2])) END AS replaced
FROM zip_rows
UNION ALL
SELECT 'property', state_class,
       CASE lower(trim(state_class)) WHEN 'a1' THEN 'single_family_residential' WHEN 'a2' THEN 'mobile_home'
            ELSE lower(trim(state_class)) END
FROM property_rolls
"""

DISTINCT_STATE_CLASSES_SQL = f"""
SELECT {_blank('state_class')} AS dim_state_class, count(*) AS value_rows
FROM property_rolls GROUP BY 1 ORDER BY 1 LIMIT 10
"""


def _key_rows(table: str, source: str, keys: list[str]) -> str:
    shown = " || '|' || ".join(f"coalesce({k}, 'unknown')" for k in keys)
    bad = " OR ".join(f"{k} IS NULL OR {k} = 'unknown'" for k in keys)
    return (f"SELECT '{table}' AS table_name, {shown} AS key_value, count(*) AS row_count FROM {source} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {bad}")


KEY_VIOLATIONS_SQL = _STAR + " " + " UNION ALL ".join([
    _key_rows("clean_crm_customers", "clean_customers", ["dim_customer_id"]),
    _key_rows("clean_crm_products", "clean_products", ["dim_product_id"]),
    _key_rows("clean_crm_sales", "clean_sales", ["dim_sales_order_number", "dim_product_key"]),
    _key_rows("clean_erp_customers", "clean_erp_customers", ["dim_customer_id"]),
    _key_rows("clean_erp_locations", "clean_erp_locations", ["dim_customer_id"]),
    _key_rows("clean_erp_categories", "clean_categories", ["dim_category_id"]),
])


def _publish_row(table: str, source: str, published: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {source}) AS rows_in, "
            f"(SELECT count(*) FROM {published}) AS rows_published, "
            f"(SELECT count(*) FROM {source}) - (SELECT count(*) FROM {published}) AS rows_rejected")


KEYED_SILVER_PUBLISH_SQL = _STAR + " " + " UNION ALL ".join([
    _publish_row("clean_crm_customers", "clean_customers", "pub_customers"),
    _publish_row("clean_crm_products", "clean_products", "pub_products"),
    _publish_row("clean_crm_sales", "clean_sales", "fact"),
    _publish_row("clean_erp_customers", "clean_erp_customers", "pub_erp_customers"),
    _publish_row("clean_erp_locations", "clean_erp_locations", "pub_locations"),
    _publish_row("clean_erp_categories", "clean_categories", "pub_categories"),
])

# The year-by-year loop must equal the one-plan backfill, and a late
# correction must equal the runs built from all files.
YEARLY_HISTORY_LOOP_SQL = HISTORY_BACKFILL_SQL
LATE_YEAR_CORRECTION_SQL = BRACKET_RUNS_SQL

# Reports are written once: the first run sees files landed before
# 2024-06-01 and reports as of 2024-01-01.
_FIRST_RUN_HISTORY = (_HISTORY
                      .replace("FROM property_rolls)", "FROM property_rolls WHERE loaded_at < TIMESTAMP '2024-06-01')")
                      .replace("FROM owner_lines)", "FROM owner_lines WHERE loaded_at < TIMESTAMP '2024-06-01')")
                      .replace("DATE '2025-01-01'", "DATE '2024-01-01'"))
CREATE_ONCE_REPORTS_SQL = STABILITY_REPORT_SQL.replace(_HISTORY, _FIRST_RUN_HISTORY)

DIM_CUSTOMERS_PREFER_KNOWN_SQL = _STAR + """
SELECT coalesce(nullif(a.dim_customer_id, 'unknown'), nullif(b.dim_customer_id, 'unknown'),
                nullif(c.dim_customer_id, 'unknown'), a.dim_customer_id, b.dim_customer_id, c.dim_customer_id)
         AS dim_customer_id,
       a.dim_customer_first_name, a.dim_customer_last_name, a.dim_customer_marital_status,
       coalesce(nullif(a.dim_customer_gender, 'unknown'), nullif(b.dim_customer_gender, 'unknown'),
                a.dim_customer_gender, b.dim_customer_gender) AS dim_customer_gender,
       a.dim_customer_create_date, b.dim_customer_birthdate, c.dim_country
FROM pub_customers a
FULL JOIN pub_erp_customers b ON a.dim_customer_id = b.dim_customer_id
FULL JOIN pub_locations c ON coalesce(a.dim_customer_id, b.dim_customer_id) = c.dim_customer_id
"""

_BEFORE_2023 = (_HISTORY
                .replace("FROM property_rolls)", "FROM property_rolls WHERE loaded_at < TIMESTAMP '2023-01-01')")
                .replace("FROM owner_lines)", "FROM owner_lines WHERE loaded_at < TIMESTAMP '2023-01-01')"))
_MERGE_UPDATED = ("dim_zip_code", "dim_city", "dim_street", "m_building_area", "dim_name_list", "dim_state_class")
_MERGE_COLUMNS = ("dim_zip_code", "dim_city", "dim_street", "dim_state_class", "m_building_area", "m_land_area",
                  "m_total_market_value", "dim_name_list")

# History of files landed before 2023-01-01, with year 2022 from all files
# upserted: matched rows take the listed columns from the source.
HISTORY_YEAR_MERGE_SQL = f"""
WITH tgt AS (WITH {_BEFORE_2023} SELECT *, true AS in_t FROM history),
src AS (WITH {_HISTORY} SELECT *, true AS in_s FROM history WHERE dim_year_date = DATE '2022-01-01')
SELECT CASE WHEN t.in_t THEN t.dim_account_number ELSE s.dim_account_number END AS dim_account_number,
       CASE WHEN t.in_t THEN t.dim_year_date ELSE s.dim_year_date END AS dim_year_date,
       {", ".join(
           f"CASE WHEN s.in_s THEN s.{c} ELSE t.{c} END AS {c}" if c in _MERGE_UPDATED
           else f"CASE WHEN t.in_t THEN t.{c} ELSE s.{c} END AS {c}" for c in _MERGE_COLUMNS)}
FROM tgt t FULL JOIN src s
  ON t.dim_account_number = s.dim_account_number AND t.dim_year_date = s.dim_year_date
"""

STABILITY_BY_CITY_SQL = "WITH " + _HISTORY + f"""
SELECT z.dim_city, c.stability_categorization, {_BRACKET_CELLS.replace("quartile", "c.quartile")},
       CAST(CASE c.stability_categorization WHEN 'Very very stable price' THEN 1 WHEN 'Very stable price' THEN 2
            WHEN 'stable price' THEN 3 ELSE 4 END AS INTEGER) AS sort_order
FROM classed c
JOIN history h ON h.dim_account_number = c.dim_account_number AND h.dim_year_date = DATE '2025-01-01'
JOIN zip_lookup z ON z.dim_zip_code = h.dim_zip_code
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "normalize_owner_text": NORMALIZE_OWNER_TEXT_SQL,
    "property_validity_filter": PROPERTY_VALIDITY_FILTER_SQL,
    "owner_share_rollup": OWNER_SHARE_ROLLUP_SQL,
    "property_clean": PROPERTY_CLEAN_SQL,
    "owner_clean": OWNER_CLEAN_SQL,
    "stage_profile": STAGE_PROFILE_SQL,
    "zip_page_extract": ZIP_PAGE_EXTRACT_SQL,
    "zip_lookup_clean": ZIP_LOOKUP_CLEAN_SQL,
    "history_backfill": HISTORY_BACKFILL_SQL,
    "exclude_sentinels": EXCLUDE_SENTINELS_SQL,
    "value_brackets": VALUE_BRACKETS_SQL,
    "bracket_change_flags": BRACKET_CHANGE_FLAGS_SQL,
    "bracket_runs": BRACKET_RUNS_SQL,
    "duration_classes": DURATION_CLASSES_SQL,
    "current_bracket_counts": CURRENT_BRACKET_COUNTS_SQL,
    "stability_report": STABILITY_REPORT_SQL,
    "bracket_change_report": BRACKET_CHANGE_REPORT_SQL,
    "supply_vs_demand": SUPPLY_VS_DEMAND_SQL,
    "median_stability": MEDIAN_STABILITY_SQL,
    "bracket_counts_by_zip_class": BRACKET_COUNTS_BY_ZIP_CLASS_SQL,
    "fill_sales_defaults": FILL_SALES_DEFAULTS_SQL,
    "cast_sales_columns": CAST_SALES_COLUMNS_SQL,
    "impute_sales_measures": IMPUTE_SALES_MEASURES_SQL,
    "map_country_aliases": MAP_COUNTRY_ALIASES_SQL,
    "product_line_filter": PRODUCT_LINE_FILTER_SQL,
    "clean_crm_customers": CLEAN_CRM_CUSTOMERS_SQL,
    "reject_bad_keys": REJECT_BAD_KEYS_SQL,
    "clean_erp_categories": CLEAN_ERP_CATEGORIES_SQL,
    "clean_crm_sales": CLEAN_CRM_SALES_SQL,
    "fact_sales": FACT_SALES_SQL,
    "clean_crm_products": CLEAN_CRM_PRODUCTS_SQL,
    "clean_erp_customers": CLEAN_ERP_CUSTOMERS_SQL,
    "clean_erp_locations": CLEAN_ERP_LOCATIONS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "sales_by_category_country": SALES_BY_CATEGORY_COUNTRY_SQL,
    "fact_orphan_keys": FACT_ORPHAN_KEYS_SQL,
    "conform_zip": CONFORM_ZIP_SQL,
    "owner_enrichment": OWNER_ENRICHMENT_SQL,
    "orphan_counts": ORPHAN_COUNTS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_range": CHECK_RANGE_SQL,
    "landing_nonempty_probe": LANDING_NONEMPTY_PROBE_SQL,
    "clean_separators": CLEAN_SEPARATORS_SQL,
    "bracket_transitions": BRACKET_TRANSITIONS_SQL,
    "owner_turnover": OWNER_TURNOVER_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_min_rows": CHECK_MIN_ROWS_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_length": CHECK_LENGTH_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "input_contract": INPUT_CONTRACT_SQL,
    "replace_values": REPLACE_VALUES_SQL,
    "distinct_state_classes": DISTINCT_STATE_CLASSES_SQL,
    "key_violations": KEY_VIOLATIONS_SQL,
    "keyed_silver_publish": KEYED_SILVER_PUBLISH_SQL,
    "yearly_history_loop": YEARLY_HISTORY_LOOP_SQL,
    "late_year_correction": LATE_YEAR_CORRECTION_SQL,
    "create_once_reports": CREATE_ONCE_REPORTS_SQL,
    "dim_customers_prefer_known": DIM_CUSTOMERS_PREFER_KNOWN_SQL,
    "history_year_merge": HISTORY_YEAR_MERGE_SQL,
    "stability_by_city": STABILITY_BY_CITY_SQL,
}
