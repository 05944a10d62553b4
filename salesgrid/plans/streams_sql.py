"""Reference SQL for the streaming jobs: once every upload has arrived, each
equals the same computation over the whole table read at once."""

from salesgrid.plans.loads_sql import FAILED_VISITS_DAILY_LOAD
from salesgrid.plans.visits_sql import COMPLIANCE_FLAGS

SALES_STREAM_DAILY_TOTALS = """
SELECT s.distribution_id, s.delivery_date, CAST(SUM(s.net_amount) AS DECIMAL(38,4)) AS value,
  CAST(SUM(s.total_pieces_delivered) AS BIGINT) AS pieces, COUNT(*) AS lines
FROM sales_dump s JOIN product_master p ON s.product_id = p.product_id
WHERE s.delivery_date IS NOT NULL AND lower(trim(s.status)) = 'settled'
GROUP BY s.distribution_id, s.delivery_date
"""

VISIT_COMPLIANCE_STREAM = COMPLIANCE_FLAGS

FAILED_VISITS_STREAM_LOAD = f"""
WITH all_failed AS ({FAILED_VISITS_DAILY_LOAD.replace("AND CAST(visited_at AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2026-07-31'", "")})
SELECT visit_id, order_booker_id, customer_id, customers_route_id, reason_code_id, created_on, customers_route_key, date_key
FROM all_failed
"""
