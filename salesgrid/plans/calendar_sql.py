"""Reference SQL for the calendar dimensions, for an independent engine (DuckDB)."""

from salesgrid.plans.loads_sql import PRIMARY_LEDGER_ALL

DIM_DATE_BUILD = f"""
WITH known AS (SELECT product_id FROM product_master),
ledger AS ({PRIMARY_LEDGER_ALL}),
days AS (
  SELECT delivery_date AS d FROM sales_dump WHERE product_id IN (FROM known)
  UNION ALL SELECT invoice_date FROM ledger WHERE created_date IS NOT NULL
  UNION ALL SELECT CAST(snapshot_at AS DATE) FROM stock_snapshots WHERE product_id IN (FROM known)
  UNION ALL SELECT visit_date FROM route_plans WHERE created_on IS NOT NULL
  UNION ALL SELECT CAST(visited_at AS DATE) FROM visit_log WHERE lower(trim(outcome)) = 'nonproductive'
  UNION ALL SELECT make_date(target_year, target_month, 1) FROM monthly_targets
    WHERE product_id IN (FROM known) AND (lower(trim(target_level)) = 'distributor' OR (
      lower(trim(target_level)) = 'booker' AND product_id IN (SELECT product_id FROM batch_prices WHERE price_active)))),
calendar AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(d)), last_day(MAX(d)), INTERVAL 1 DAY)) AS DATE) AS date FROM days)
SELECT strftime(date, '%d%m%Y') AS date_key, date, CAST(week(date) AS INTEGER) AS week_no, CAST(day(date) AS INTEGER) AS day,
  CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, strftime(date, '%Y%m') AS sale_month,
  strftime(date, '%m%Y') AS date_target_key, monthname(date) AS month_name, left(monthname(date), 3) AS month_short_name,
  'Q' || quarter(date) AS quarter_name, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
  'Week ' || week(date) AS week_name, isoyear(date) || '-W' || lpad(CAST(week(date) AS VARCHAR), 2, '0') AS year_week
FROM calendar
"""

DIM_MONTH_BUILD = f"SELECT DISTINCT month, year, sale_month, date_target_key FROM ({DIM_DATE_BUILD})"
