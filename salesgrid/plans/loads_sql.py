"""Reference SQL for the fact loads, over their default windows."""

HISTORY_START = "2024-12-01"
HISTORY_END = "2026-07-31"

SECONDARY_SALES_DAILY_LOAD = f"""
SELECT s.invoice_code, s.distribution_id, s.customer_id, s.order_booker_id, s.product_id, s.delivery_date,
  s.status, s.type, s.total_pieces_delivered AS pieces_delivered,
  CAST(trunc(s.total_pieces_delivered / NULLIF(p.unit_per_carton, 0)) AS INTEGER) AS cases,
  CAST(s.total_pieces_delivered - trunc(s.total_pieces_delivered / NULLIF(p.unit_per_carton, 0)) * p.unit_per_carton AS INTEGER) AS loose_pieces,
  CAST(s.total_pieces_delivered AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0 AS total_kg,
  CAST(s.total_pieces_delivered AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0
    / CAST(CASE WHEN p.tonnage_factor IS NULL OR p.tonnage_factor = 0 THEN 1000 ELSE p.tonnage_factor END AS DOUBLE) AS total_tons,
  s.net_amount, coalesce(s.discount_value, 0) AS discount_value, coalesce(s.discount_reversal, 0) AS discount_reversal,
  CAST('100' || CAST(s.customer_id AS VARCHAR) AS BIGINT) AS customer_key, strftime(s.delivery_date, '%d%m%Y') AS date_key
FROM sales_dump s JOIN product_master p ON s.product_id = p.product_id
WHERE s.delivery_date BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}'
"""

PRIMARY_LEDGER = """
WITH l AS (
  SELECT pl.*, p.unit_per_carton, p.unit_weight, p.tonnage_factor, lower(trim(pl.stock_status)) AS st
  FROM primary_lines pl JOIN product_master p ON pl.product_id = p.product_id
  WHERE {window}),
k AS (
  SELECT * FROM l
  WHERE doc_kind = 'Return'
     OR (doc_kind = 'Order' AND ((is_auto_da AND st NOT IN ('rejected', 'intransit')) OR (NOT is_auto_da AND st = 'po')))),
d AS (
  SELECT distribution_id,
    CASE WHEN doc_kind = 'Return' THEN coalesce(manufacturer_invoice_date, return_date) ELSE manufacturer_invoice_date END AS invoice_date,
    return_date, stock_type, stock_status, manufacturer_invoice_number, invoice_number, product_id, batch_code,
    expiry_date, CAST(created_on AS DATE) AS created_date, gst_rate, invoice_price_case, retail_price_case,
    consumer_price_case, CASE WHEN doc_kind = 'Return' THEN 'Return' ELSE 'Sales' END AS type,
    CASE WHEN doc_kind = 'Return' THEN -1 ELSE 1 END AS sgn,
    coalesce(cartons, 0) * coalesce(unit_per_carton, 0) + coalesce(pieces, 0) AS pcs,
    unit_per_carton, unit_weight, tonnage_factor, net_amount, coalesce(to_amount, 0) AS to_amt
  FROM k),
e AS (
  SELECT *, CAST(pcs AS DOUBLE) * CAST(coalesce(unit_weight, 0) AS DOUBLE) / 1000.0 AS kg,
    trunc(pcs / NULLIF(unit_per_carton, 0)) AS cs
  FROM d)
SELECT distribution_id, invoice_date, return_date, stock_type, stock_status, manufacturer_invoice_number,
  invoice_number, product_id, batch_code, expiry_date, created_date, gst_rate, invoice_price_case,
  retail_price_case, consumer_price_case, type,
  CAST(SUM(pcs) * ANY_VALUE(sgn) AS BIGINT) AS total_pieces,
  CAST(SUM(cs) * ANY_VALUE(sgn) AS BIGINT) AS cases,
  SUM(kg) * ANY_VALUE(sgn) AS total_kg,
  SUM(kg / CAST(CASE WHEN tonnage_factor IS NULL OR tonnage_factor = 0 THEN 1000 ELSE tonnage_factor END AS DOUBLE)) * ANY_VALUE(sgn) AS total_tons,
  CAST(SUM(net_amount) * ANY_VALUE(sgn) AS DECIMAL(38,4)) AS net_amount,
  CAST(SUM(to_amt) * ANY_VALUE(sgn) AS DECIMAL(38,4)) AS to_amount
FROM e
GROUP BY distribution_id, invoice_date, return_date, stock_type, stock_status, manufacturer_invoice_number,
  invoice_number, product_id, batch_code, expiry_date, created_date, gst_rate, invoice_price_case,
  retail_price_case, consumer_price_case, type
"""

PRIMARY_ORDERS_DAILY_LOAD = PRIMARY_LEDGER.replace(
    "{window}", f"CAST(pl.created_on AS DATE) BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}'"
)
PRIMARY_LEDGER_ALL = PRIMARY_LEDGER.replace("{window}", "TRUE")

STOCK_FACT = """
WITH r AS (
  SELECT s.*, CAST(s.snapshot_at AS DATE) AS snapshot_date, p.unit_per_carton, p.unit_weight, p.tonnage_factor
  FROM stock_snapshots s JOIN product_master p ON s.product_id = p.product_id
  WHERE {window})
SELECT distribution_id, product_id, batch_code, stock_type, snapshot_date,
  CAST(SUM(coalesce(total_pieces, 0)) AS BIGINT) AS total_pieces,
  CAST(SUM(coalesce(hold_pieces, 0)) AS BIGINT) AS hold_pieces,
  SUM(CAST(total_pieces AS DOUBLE) * CAST(unit_weight AS DOUBLE) / 1000.0) AS total_kg,
  SUM(CAST(total_pieces AS DOUBLE) * CAST(unit_weight AS DOUBLE) / 1000.0
      / CAST(CASE WHEN tonnage_factor IS NULL OR tonnage_factor = 0 THEN 1000 ELSE tonnage_factor END AS DOUBLE)) AS total_tons,
  CAST(SUM(trunc(total_pieces / NULLIF(unit_per_carton, 0))) AS BIGINT) AS cases,
  CAST(SUM(total_pieces - trunc(total_pieces / NULLIF(unit_per_carton, 0)) * unit_per_carton) AS BIGINT) AS loose_pieces,
  strftime(snapshot_date, '%d%m%Y') AS date_key
FROM r GROUP BY distribution_id, product_id, batch_code, stock_type, snapshot_date
"""

STOCK_SNAPSHOT_DAILY_LOAD = STOCK_FACT.replace("{window}", "s.snapshot_at IS NOT NULL")
STOCK_FACT_ALL = STOCK_FACT.replace("{window}", "TRUE")

# The monthly loads default to a run on 2026-01-01, which loads December 2025.
BOOKER_TARGETS_MONTHLY_LOAD = """
WITH t AS (
  SELECT m.* FROM monthly_targets m
  WHERE lower(trim(m.target_level)) = 'booker' AND m.target_year = 2025 AND m.target_month = 12
    AND m.product_id IN (SELECT product_id FROM product_master)
    AND m.product_id IN (SELECT product_id FROM batch_prices WHERE price_active)),
g AS (
  SELECT distribution_id, order_booker_id, product_id, target_year, target_month,
    SUM(coalesce(target_pieces, 0)) AS pieces, SUM(target_tonnage) AS tons, SUM(coalesce(target_value, 0)) AS val
  FROM t GROUP BY ALL)
SELECT g.distribution_id, g.order_booker_id, g.product_id, g.target_month, g.target_year,
  CAST(g.pieces AS DOUBLE) AS target_pieces,
  CAST(g.pieces AS DOUBLE) / CAST(NULLIF(p.unit_per_carton, 0) AS DOUBLE) AS target_cases,
  CAST(g.pieces AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0 AS target_kg,
  CAST(g.tons AS DOUBLE) AS target_tons, CAST(g.val AS DOUBLE) AS target_value,
  lpad(CAST(g.target_month AS VARCHAR), 2, '0') || CAST(g.target_year AS VARCHAR) AS date_target_key
FROM g JOIN product_master p ON g.product_id = p.product_id
"""

PRIMARY_TARGETS_MONTHLY_LOAD = """
WITH t AS (
  SELECT m.* FROM monthly_targets m
  WHERE lower(trim(m.target_level)) = 'distributor' AND m.target_year = 2025 AND m.target_month = 12
    AND m.product_id IN (SELECT product_id FROM product_master)),
g AS (
  SELECT distribution_id, product_id, target_year, target_month,
    SUM(coalesce(target_pieces, 0)) AS pieces, SUM(coalesce(target_tonnage, 0)) AS tons,
    SUM(coalesce(target_value, 0)) AS val
  FROM t GROUP BY ALL),
f AS (
  SELECT g.distribution_id, g.product_id, g.target_month, g.target_year,
    CAST(day(last_day(make_date(g.target_year, g.target_month, 1))) AS INTEGER) AS days_in_month,
    CAST(g.pieces AS DOUBLE) AS target_pieces, CAST(g.tons AS DOUBLE) AS target_tons, CAST(g.val AS DOUBLE) AS target_value,
    CAST(g.pieces AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0 AS target_kg,
    CAST(g.pieces AS DOUBLE) / CAST(NULLIF(p.unit_per_carton, 0) AS DOUBLE) AS target_cases
  FROM g JOIN product_master p ON g.product_id = p.product_id)
SELECT distribution_id, product_id, target_month, target_year, days_in_month, target_pieces, target_tons,
  target_value, target_kg, target_cases,
  target_pieces / days_in_month AS per_day_pieces, target_tons / days_in_month AS per_day_tons,
  target_value / days_in_month AS per_day_value, target_kg / days_in_month AS per_day_kg,
  target_cases / days_in_month AS per_day_cases,
  lpad(CAST(target_month AS VARCHAR), 2, '0') || CAST(target_year AS VARCHAR) AS month_year_key
FROM f
"""

ROUTE_PLAN_DAILY_LOAD = f"""
SELECT customers_route_id, distribution_id, order_booker_id, customer_id, weeks, day_name, is_route, visit_date,
  route_name, created_on AS route_created_on,
  CAST('100' || CAST(distribution_id AS VARCHAR) AS BIGINT) AS distribution_key,
  CAST('100' || CAST(order_booker_id AS VARCHAR) AS BIGINT) AS order_booker_key,
  CAST('100' || CAST(customer_id AS VARCHAR) AS BIGINT) AS customer_key,
  CAST('100' || CAST(customers_route_id AS VARCHAR) AS BIGINT) AS customers_route_key,
  strftime(visit_date, '%d%m%Y') AS date_key
FROM route_plans
WHERE CAST(created_on AS DATE) BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}'
"""

FAILED_VISITS_DAILY_LOAD = f"""
WITH v AS (
  SELECT DISTINCT ON (visit_id) * FROM visit_log
  WHERE lower(trim(outcome)) = 'nonproductive'
    AND CAST(visited_at AS DATE) BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}')
SELECT visit_id, distribution_id, order_booker_id, customer_id, customers_route_id, reason_code_id, reason,
  latitude, longitude, synchronized, visited_at AS created_on,
  CAST('100' || coalesce(CAST(distribution_id AS VARCHAR), '') AS BIGINT) AS distribution_key,
  CAST('100' || coalesce(CAST(order_booker_id AS VARCHAR), '') AS BIGINT) AS order_booker_key,
  CAST('100' || coalesce(CAST(customer_id AS VARCHAR), '') AS BIGINT) AS customer_key,
  CAST('100' || coalesce(CAST(customers_route_id AS VARCHAR), '') AS BIGINT) AS customers_route_key,
  strftime(CAST(visited_at AS DATE), '%d%m%Y') AS date_key
FROM v
"""
