"""Reference SQL for orders, visits and batches, for an independent engine (DuckDB)."""

from salesgrid.plans.loads_sql import PRIMARY_LEDGER_ALL, STOCK_FACT_ALL
from salesgrid.plans.sales_measures_sql import SALES_LINES

ORDER_FULFILMENT = f"""
WITH {SALES_LINES},
s AS (SELECT *, total_pieces_ordered - total_pieces_delivered AS gap, delivery_date - invoice_date AS days
      FROM lines WHERE is_settled AND is_sales)
SELECT distribution_id, product_id, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
  COUNT(*) AS lines, COUNT(*) FILTER (WHERE gap > 0) AS short_lines,
  CAST(SUM(total_pieces_ordered) AS BIGINT) AS pieces_ordered, CAST(SUM(total_pieces_delivered) AS BIGINT) AS pieces_delivered,
  CASE WHEN coalesce(SUM(total_pieces_ordered), 0) = 0 THEN 0.0
       ELSE SUM(total_pieces_delivered) / SUM(total_pieces_ordered) END AS fill_rate,
  coalesce(SUM(gap * CAST(invoice_price_case AS DOUBLE) / NULLIF(unit_per_carton, 0)) FILTER (WHERE gap > 0), 0.0) AS short_value,
  AVG(days) AS mean_days, CAST(MAX(days) AS INTEGER) AS max_days
FROM s GROUP BY distribution_id, product_id, year(invoice_date), month(invoice_date)
"""

FAILED_VISIT_REASONS = """
WITH v AS (SELECT DISTINCT ON (visit_id) *, NULLIF(lower(trim(reason)), '') AS why FROM visit_log
           WHERE lower(trim(outcome)) = 'nonproductive')
SELECT distribution_id, CAST(year(visited_at) AS INTEGER) AS year, CAST(month(visited_at) AS INTEGER) AS month, why AS reason,
  COUNT(*) AS visits, COUNT(DISTINCT customer_id) AS outlets, COUNT(DISTINCT order_booker_id) AS bookers,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY distribution_id, year(visited_at), month(visited_at)) AS share
FROM v GROUP BY distribution_id, year(visited_at), month(visited_at), why
"""

VISIT_INVOICE_RECONCILIATION = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM visit_log),
a AS (SELECT order_booker_id AS b, customer_id AS c, CAST(visited_at AS DATE) AS d,
        COUNT(*) FILTER (WHERE lower(trim(outcome)) = 'productive') AS good,
        COUNT(*) FILTER (WHERE lower(trim(outcome)) = 'nonproductive') AS bad
      FROM v GROUP BY ALL),
i AS (SELECT order_booker_id AS b, customer_id AS c, invoice_date AS d, COUNT(DISTINCT invoice_code) AS n,
        SUM(total_pieces_ordered) AS pieces
      FROM sales_dump GROUP BY ALL)
SELECT coalesce(a.b, i.b) AS order_booker_id, coalesce(a.c, i.c) AS customer_id, coalesce(a.d, i.d) AS date,
  coalesce(good, 0) AS productive_visits, coalesce(bad, 0) AS failed_visits, coalesce(n, 0) AS invoices,
  CAST(coalesce(pieces, 0) AS BIGINT) AS pieces_ordered,
  CASE WHEN coalesce(n, 0) = 0 THEN 'no_invoice' WHEN good > 0 THEN 'matched'
       WHEN bad > 0 THEN 'reported_failed' ELSE 'no_visit' END AS result
FROM a FULL JOIN i ON a.b IS NOT DISTINCT FROM i.b AND a.c IS NOT DISTINCT FROM i.c AND a.d IS NOT DISTINCT FROM i.d
WHERE good > 0 OR n > 0
"""

BATCH_RECALL_TRACE = f"""
WITH {SALES_LINES},
l AS (SELECT distribution_id AS d, product_id AS p, NULLIF(upper(trim(batch_code)), '') AS b,
        SUM(total_pieces_delivered) AS pieces, COUNT(DISTINCT CASE WHEN is_sales THEN customer_id END) AS outlets,
        MIN(delivery_date) AS first_day, MAX(delivery_date) AS last_day
      FROM lines WHERE is_settled GROUP BY ALL),
r AS (SELECT distribution_id AS d, product_id AS p, NULLIF(upper(trim(batch_code)), '') AS b, SUM(total_pieces) AS pieces
      FROM ({PRIMARY_LEDGER_ALL}) GROUP BY ALL),
s0 AS (SELECT distribution_id AS d, product_id AS p, NULLIF(upper(trim(batch_code)), '') AS b, snapshot_date AS day,
         SUM(total_pieces) AS pieces
       FROM ({STOCK_FACT_ALL}) GROUP BY ALL),
s AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY d, p, b ORDER BY day DESC) = 1),
k AS (SELECT d, p, b FROM l UNION SELECT d, p, b FROM r UNION SELECT d, p, b FROM s)
SELECT k.d AS distribution_id, k.p AS product_id, k.b AS batch_code, CAST(coalesce(r.pieces, 0) AS BIGINT) AS received_pieces,
  CAST(coalesce(l.pieces, 0) AS BIGINT) AS delivered_pieces, coalesce(l.outlets, 0) AS outlets,
  l.first_day AS first_delivery, l.last_day AS last_delivery, s.day AS stock_date, CAST(s.pieces AS BIGINT) AS stock_pieces
FROM k
LEFT JOIN l ON l.d IS NOT DISTINCT FROM k.d AND l.p = k.p AND l.b IS NOT DISTINCT FROM k.b
LEFT JOIN r ON r.d IS NOT DISTINCT FROM k.d AND r.p = k.p AND r.b IS NOT DISTINCT FROM k.b
LEFT JOIN s ON s.d IS NOT DISTINCT FROM k.d AND s.p = k.p AND s.b IS NOT DISTINCT FROM k.b
"""
