"""Reference SQL for the dimension builds, the key audit and the lookups."""

COMPANY = "Distribution Company"

DIM_PRODUCT_REFRESH = f"""
SELECT CAST('100' || CAST(product_id AS VARCHAR) AS BIGINT) AS product_key, product_id,
  '{COMPANY}' AS company_name, type_title AS type, category_title AS category, brand_title AS brand,
  segment_title AS segment, variant_name AS variant, product_code, company_code AS product_company_code,
  product_name, display_name, uom, packaging_type, main_code, unit_per_carton,
  CAST(unit_weight AS DECIMAL(18,4)) AS unit_weight, tonnage_factor, active
FROM product_master WHERE principal_id IS NOT NULL
"""

# Unit prices use exact integer arithmetic: a case price has 4 decimals, so
# price x 10^8 is a whole number of 1e-8 units; dividing by the pack with
# halves rounded away from zero gives the 8-decimal unit price.
DIM_BATCH_REFRESH = """
WITH b AS (
  SELECT bp.*, NULLIF(p.unit_per_carton, 0) AS pack,
         lower(trim(bp.tax_description)) LIKE 'mrp%' AS is_mrp
  FROM batch_prices bp JOIN product_master p ON bp.product_id = p.product_id
  WHERE lower(trim(bp.tax_description)) LIKE 'mrp%' OR lower(trim(bp.tax_description)) LIKE 'gst%'),
u AS (
  SELECT *,
    CAST(distribution_case_price * 100000000 AS HUGEINT) AS dist_u,
    CAST(retail_case_price * 100000000 AS HUGEINT) AS ret_u,
    CAST(consumer_case_price * 100000000 AS HUGEINT) AS con_u
  FROM b),
r AS (
  SELECT *,
    sign(dist_u) * ((abs(dist_u) * 2 + pack) // (2 * pack)) AS inv_units,
    sign(ret_u) * ((abs(ret_u) * 2 + pack) // (2 * pack)) AS trade_units,
    CASE WHEN is_mrp THEN sign(con_u) * ((abs(con_u) * 2 + pack) // (2 * pack))
         ELSE sign(ret_u) * ((abs(ret_u) * 2 + pack) // (2 * pack)) END AS retail_units,
    CAST(tax_percentage * 10000 AS HUGEINT) AS pct_u
  FROM u),
t AS (
  SELECT *,
    -- tax in cents = retail x p / (100 + p) with retail in 1e-8 and p in 1e-4 units
    sign(retail_units * pct_u) * ((abs(retail_units * pct_u) * 2 + 1000000 * (1000000 + pct_u))
        // (2 * 1000000 * (1000000 + pct_u))) AS tax_cents
  FROM r)
SELECT CAST(batch_code_id AS BIGINT) AS batch_key, batch_code_name, product_id, product_detail_id, tax_id,
  tax_description, tax_percentage, expiry_date,
  CAST(CAST(inv_units AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS invoice_price,
  CAST(CAST(trade_units AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS trade_price,
  CAST(CAST(retail_units AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS retail_price,
  CAST(CAST(tax_cents AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(18,2)) AS DECIMAL(18,8)) AS tax,
  CAST(CAST(inv_units AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8))
       - CAST(tax_cents AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(18,2)) AS DECIMAL(18,8)) AS invoice_price_without_tax
FROM t
"""

DIM_OUTLET_REFRESH = f"""
SELECT CAST('100' || CAST(customer_id AS VARCHAR) AS BIGINT) AS customer_key, customer_id,
  CAST('100' || CAST(distribution_id AS VARCHAR) AS BIGINT) AS distribution_key, '{COMPANY}' AS company_name,
  code AS customer_code, main_code AS company_customer_code, customer_name, channel AS channel_name,
  sub_channel, element, locality AS locality_name, sub_locality AS sub_locality_name, town, address, status,
  active AS active_status, latitude, longitude, owner_name, mobile, sales_tax_status
FROM outlets
"""

DIM_DISTRIBUTOR_REFRESH = f"""
SELECT CAST('100' || CAST(distribution_id AS VARCHAR) AS BIGINT) AS distribution_key, distribution_id,
  '{COMPANY}' AS company_name, code AS distribution_code, display_name AS distribution_name, legal_name, address,
  province, CASE WHEN active_flag = 1 THEN 'Active' ELSE 'InActive' END AS status, level1_attribute AS zone,
  level1_name AS level1, level2_name AS level2, level3_name AS level3, level4_name AS level4,
  distribution_type, class_name, owner_name, owner_email, phone
FROM distributors
"""

DIM_BOOKER_REFRESH = f"""
SELECT CAST('100' || CAST(staff_id AS VARCHAR) AS BIGINT) AS order_booker_key, staff_id AS order_booker_id,
  distribution_id, '{COMPANY}' AS company_name, code, staff_name AS order_booker_name,
  CASE WHEN status_flag = 1 THEN 'Active' ELSE 'InActive' END AS status, user_id, email, phone, designation,
  CASE WHEN len(list_filter(localities, lambda x: x IS NOT NULL)) > 0
       THEN array_to_string(list_sort(list_distinct(list_filter(localities, lambda x: x IS NOT NULL))), ', ') END AS locality,
  CASE WHEN len(list_filter(sub_localities, lambda x: x IS NOT NULL)) > 0
       THEN array_to_string(list_sort(list_distinct(list_filter(sub_localities, lambda x: x IS NOT NULL))), ', ') END AS sub_locality
FROM field_staff
WHERE role = 'OrderBooker' AND designation_id = 1 AND user_id IS NOT NULL
"""

DIM_SALESMAN_REFRESH = f"""
SELECT CAST('100' || CAST(staff_id AS VARCHAR) AS BIGINT) AS salesman_key, staff_id AS salesman_id, distribution_id,
  '{COMPANY}' AS company_name, code AS salesman_code, staff_name AS salesman_name,
  CASE WHEN status_flag = 1 THEN 'Active' ELSE 'InActive' END AS status, user_id, email, phone, designation
FROM field_staff WHERE role = 'Salesman' AND user_id IS NOT NULL
"""

DIM_VAN_REFRESH = f"""
SELECT CAST('100' || CAST(van_id AS VARCHAR) AS BIGINT) AS van_key, van_id, '{COMPANY}' AS company_name,
  code AS van_code, van_name, registration_number, vehicle_type,
  CASE WHEN status_flag = 1 THEN 'Active' ELSE 'InActive' END AS status
FROM vans
"""

BOOKER_SALESMAN_LINK = """
WITH b AS (SELECT * FROM field_staff WHERE role = 'OrderBooker' AND designation_id = 1 AND user_id IS NOT NULL),
s AS (SELECT * FROM field_staff WHERE role = 'Salesman' AND user_id IS NOT NULL),
bc AS (SELECT distribution_id, user_id, COUNT(*) AS nb FROM b GROUP BY ALL),
sc AS (SELECT distribution_id, user_id, COUNT(*) AS ns, MIN(staff_id) AS sid FROM s GROUP BY ALL)
SELECT b.staff_id AS order_booker_id, b.distribution_id,
  CASE WHEN bc.nb = 1 AND sc.ns = 1 THEN sc.sid END AS salesman_id,
  CASE WHEN bc.nb = 1 AND sc.ns = 1 THEN CAST('100' || CAST(sc.sid AS VARCHAR) AS BIGINT) END AS salesman_key
FROM b JOIN bc ON b.distribution_id = bc.distribution_id AND b.user_id = bc.user_id
LEFT JOIN sc ON b.distribution_id = sc.distribution_id AND b.user_id = sc.user_id
"""

BATCH_KEY_ATTACH = """
WITH lines AS (
  SELECT s.* FROM sales_dump s JOIN product_master p ON s.product_id = p.product_id
  WHERE s.delivery_date IS NOT NULL),
lk AS (SELECT product_id, lower(trim(batch_code_name)) AS code, MIN(batch_code_id) AS batch_key
       FROM batch_prices GROUP BY ALL)
SELECT l.invoice_code, l.product_id, l.batch_code, l.delivery_date, lk.batch_key
FROM lines l LEFT JOIN lk ON l.product_id = lk.product_id AND lower(trim(l.batch_code)) = lk.code
"""


def _audit(table: str, keys: tuple[str, ...]) -> str:
    key_text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, {key_text} AS key_value,
  CASE WHEN {any_null} THEN 'null' ELSE 'duplicate' END AS reason, COUNT(*) AS row_count
FROM {table} GROUP BY {cols} HAVING ({any_null}) OR COUNT(*) > 1"""


WAREHOUSE_KEY_AUDIT = " UNION ALL ".join(
    _audit(t, k)
    for t, k in (
        ("product_master", ("product_id",)),
        ("batch_prices", ("batch_code_id",)),
        ("distributors", ("distribution_id",)),
        ("outlets", ("customer_id",)),
        ("field_staff", ("staff_id",)),
        ("vans", ("van_id",)),
        ("route_plans", ("customers_route_id",)),
        ("visit_log", ("visit_id",)),
        ("sales_dump", ("invoice_code", "product_id")),
    )
)

# Id columns with the dimension that must hold them: its table, id and members.
BOOKER = ("field_staff", "staff_id", "role = 'OrderBooker' AND designation_id = 1 AND user_id IS NOT NULL")
SALESMAN = ("field_staff", "staff_id", "role = 'Salesman' AND user_id IS NOT NULL")
PRODUCT = ("product_master", "product_id", "principal_id IS NOT NULL")
DISTRIBUTOR, OUTLET, VAN = (("distributors", "distribution_id", "TRUE"), ("outlets", "customer_id", "TRUE"), ("vans", "van_id", "TRUE"))
REFERENCES = {
    "distribution_id": (DISTRIBUTOR, ("sales_dump", "primary_lines", "stock_snapshots", "monthly_targets", "route_plans", "visit_log")),
    "product_id": (PRODUCT, ("sales_dump", "primary_lines", "stock_snapshots", "monthly_targets")),
    "order_booker_id": (BOOKER, ("sales_dump", "monthly_targets", "route_plans", "visit_log")),
    "customer_id": (OUTLET, ("sales_dump", "route_plans")),
    "salesman_id": (SALESMAN, ("sales_dump",)),
    "van_id": (VAN, ("sales_dump",)),
}


def _missing(table: str, column: str, dimension: str, key: str, members: str) -> str:
    targets = table == "monthly_targets" and column == "order_booker_id"
    rows = "lower(trim(target_level)) IS DISTINCT FROM 'distributor'" if targets else "TRUE"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, COUNT(*) AS row_count FROM {table} t
WHERE {rows} AND NOT EXISTS (SELECT 1 FROM {dimension} m WHERE m.{key} = t.{column} AND {members}) GROUP BY {column}"""


DIMENSION_ORPHAN_AUDIT = " UNION ALL ".join(
    _missing(table, column, *dimension) for column, (dimension, tables) in REFERENCES.items() for table in tables
)
