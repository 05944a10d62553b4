"""Reference SQL for the follow-up sheets, for an independent engine (DuckDB)."""

from salesgrid.plans.loads_sql import STOCK_FACT_ALL
from salesgrid.plans.reports_sql import BOOKERS
from salesgrid.plans.sales_measures_sql import SALES_LINES

BOOKER_DAILY_SALES = f"""
WITH {SALES_LINES},{BOOKERS},
days AS (SELECT CAST(unnest(generate_series(MIN(delivery_date), MAX(delivery_date), INTERVAL 1 DAY)) AS DATE) AS date FROM lines),
a AS (SELECT order_booker_id, delivery_date AS date,
        SUM(CASE WHEN is_booked THEN total_pieces_ordered END) AS bp, SUM(CASE WHEN is_booked THEN net_amount END) AS bv,
        SUM(CASE WHEN is_settled THEN total_pieces_delivered END) AS dp, SUM(CASE WHEN is_settled THEN net_amount END) AS dv,
        SUM(CASE WHEN is_settled THEN line_tons END) AS dt
      FROM lines GROUP BY ALL)
SELECT bk.order_booker_id, bk.distribution_id, days.date, CAST(coalesce(a.bp, 0) AS BIGINT) AS booked_pieces,
  coalesce(a.bv, 0) AS booked_value, CAST(coalesce(a.dp, 0) AS BIGINT) AS delivered_pieces,
  coalesce(a.dv, 0) AS delivered_value, coalesce(a.dt, 0) AS delivered_tons,
  coalesce(b.dv, 0) AS previous_value, coalesce(a.dv, 0) - coalesce(b.dv, 0) AS change
FROM bk CROSS JOIN days
LEFT JOIN a ON a.order_booker_id = bk.order_booker_id AND a.date = days.date
LEFT JOIN a b ON b.order_booker_id = bk.order_booker_id AND b.date = days.date - 1
"""

OUTLET_CHANNEL_ROLLUP = f"""
WITH {SALES_LINES},
t AS (SELECT l.*, o.channel, o.sub_channel, o.element
      FROM lines l LEFT JOIN outlets o ON o.customer_id = l.customer_id WHERE l.is_settled)
SELECT CAST(3 - (grouping(channel) + grouping(sub_channel) + grouping(element)) AS INTEGER) AS level,
  channel, sub_channel, element, SUM(net_amount) AS value,
  COUNT(DISTINCT CASE WHEN is_sales THEN customer_id END) AS productive_outlets
FROM t GROUP BY ROLLUP (channel, sub_channel, element)
"""

UNDELIVERED_ORDER_BACKLOG = """
SELECT s.distribution_id, CASE lower(trim(s.status)) WHEN 'open' THEN 'Open' ELSE 'Pending' END AS status,
  year(s.invoice_date) AS year, month(s.invoice_date) AS month, COUNT(DISTINCT s.invoice_code) AS orders,
  COUNT(DISTINCT CASE WHEN s.delivery_date IS NULL THEN s.invoice_code END) AS undated_orders,
  COUNT(DISTINCT s.customer_id) AS outlets, CAST(SUM(s.total_pieces_ordered) AS BIGINT) AS pieces_ordered,
  SUM(CAST(s.total_pieces_ordered AS DOUBLE) * CAST(s.invoice_price_case AS DOUBLE) / NULLIF(p.unit_per_carton, 0)) AS order_value
FROM sales_dump s JOIN product_master p ON p.product_id = s.product_id
WHERE lower(trim(s.status)) IN ('open', 'pending') AND lower(trim(s.type)) = 'sales'
GROUP BY ALL
"""

OUTLET_LAST_ACTIVITY = f"""
WITH {SALES_LINES}
SELECT o.customer_id, o.distribution_id, o.order_booker_id,
  (SELECT CAST(MAX(r.visit_date) AS DATE) FROM route_plans r WHERE r.customer_id = o.customer_id AND r.is_route) AS last_planned,
  (SELECT CAST(MAX(v.visited_at) AS DATE) FROM visit_log v WHERE v.customer_id = o.customer_id) AS last_visit,
  (SELECT MAX(l.delivery_date) FROM lines l WHERE l.customer_id = o.customer_id AND is_settled AND is_sales) AS last_sale,
  coalesce((SELECT SUM(l.net_amount) FROM lines l WHERE l.customer_id = o.customer_id AND is_settled), 0) AS delivered_value
FROM outlets o WHERE o.active
"""

STOCK_BY_BATCH_EXPIRY = f"""
WITH stock AS ({STOCK_FACT_ALL}),
b AS (SELECT *, lower(trim(batch_code_name)) AS code FROM batch_prices
      QUALIFY row_number() OVER (PARTITION BY product_id, lower(trim(batch_code_name)) ORDER BY batch_code_id, tax_id) = 1)
SELECT s.distribution_id, s.snapshot_date, s.product_id, s.stock_type, b.expiry_date,
  upper(trim(b.tax_description)) AS tax_description, b.expiry_date - s.snapshot_date AS days_to_expiry,
  CAST(SUM(s.total_pieces) AS BIGINT) AS pieces, SUM(s.total_tons) AS tons,
  SUM(CAST(s.total_pieces AS DOUBLE) * CAST(b.distribution_case_price AS DOUBLE) / NULLIF(p.unit_per_carton, 0)) AS invoice_value
FROM stock s JOIN product_master p ON p.product_id = s.product_id
LEFT JOIN b ON b.product_id = s.product_id AND b.code = lower(trim(s.batch_code))
GROUP BY ALL
"""

PRIMARY_TAX_AND_VALUE = """
WITH k AS (
  SELECT pl.*, doc_kind = 'Return' AS back, lower(trim(stock_status)) AS st
  FROM primary_lines pl WHERE product_id IN (SELECT product_id FROM product_master)),
d AS (
  SELECT *, CASE WHEN back THEN -1 ELSE 1 END AS sgn,
    CASE WHEN back THEN coalesce(manufacturer_invoice_date, return_date) ELSE manufacturer_invoice_date END AS day
  FROM k WHERE back OR (doc_kind = 'Order' AND ((is_auto_da AND st NOT IN ('rejected', 'intransit')) OR (NOT is_auto_da AND st = 'po'))))
SELECT distribution_id, year(day) AS year, month(day) AS month, CASE WHEN back THEN 'Return' ELSE 'Sales' END AS type,
  SUM(sgn * value_without_tax) AS value_without_tax, SUM(sgn * gst_value) AS gst_value, SUM(sgn * total_tax) AS total_tax,
  SUM(sgn * total_value_with_tax) AS total_value_with_tax, SUM(sgn * coalesce(to_percentage_value, 0)) AS to_percentage_value
FROM d GROUP BY ALL
"""
