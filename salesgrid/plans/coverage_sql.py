"""Reference SQL for the coverage and productivity jobs."""

from salesgrid.plans.sales_measures_sql import SALES_LINES

PLANNED = """
planned AS (
  SELECT r.distribution_id, r.order_booker_id, r.customer_id, r.visit_date, 'PJP' AS src
  FROM route_plans r
  WHERE r.is_route
    AND r.customer_id IN (SELECT customer_id FROM outlets WHERE active)
    AND r.order_booker_id IN (SELECT staff_id FROM field_staff
                              WHERE role = 'OrderBooker' AND designation_id = 1 AND user_id IS NOT NULL))"""

UNPLANNED_SOLD = """
unplanned_sold AS (
  SELECT distribution_id, order_booker_id, customer_id, visit_date, 'UnplannedProductiveShops' AS src
  FROM (SELECT DISTINCT distribution_id, order_booker_id, customer_id, delivery_date AS visit_date, invoice_code
        FROM lines
        WHERE is_settled AND is_sales AND lower(trim(route_name)) IN ('', 'unplaned route')))"""

UNPLANNED_FAILED = """
unplanned_failed AS (
  SELECT DISTINCT distribution_id, order_booker_id, customer_id, CAST(visited_at AS DATE) AS visit_date,
    'Unplanned_NonProductiveShops' AS src
  FROM visit_log WHERE lower(trim(outcome)) = 'nonproductive' AND customers_route_id IS NULL)"""

COVERAGE = f"""{SALES_LINES},{PLANNED},{UNPLANNED_SOLD},{UNPLANNED_FAILED},
coverage AS (
  SELECT *, CAST(year(visit_date) AS INTEGER) AS year, CAST(month(visit_date) AS INTEGER) AS month FROM (
    SELECT * FROM planned UNION ALL SELECT * FROM unplanned_sold UNION ALL SELECT * FROM unplanned_failed))"""

PLANNED_SHOPS = f"WITH {PLANNED} SELECT * FROM planned"
UNPLANNED_SALE_SHOPS = f"WITH {SALES_LINES},{UNPLANNED_SOLD} SELECT * FROM unplanned_sold"
UNPLANNED_FAILED_SHOPS = f"WITH {UNPLANNED_FAILED} SELECT * FROM unplanned_failed"

ASSIGNED_SHOPS_BUILD = f"""
WITH {COVERAGE}
SELECT distribution_id, order_booker_id, customer_id, visit_date, src,
  CAST('100' || CAST(distribution_id AS VARCHAR) AS BIGINT) AS distribution_key,
  CAST('100' || CAST(order_booker_id AS VARCHAR) AS BIGINT) AS order_booker_key,
  strftime(visit_date, '%d%m%Y') AS date_key,
  CAST(customer_id AS VARCHAR) || strftime(visit_date, '%d%m%Y') AS customer_date_key
FROM coverage
"""

ASSIGNED_SHOP_COUNTS = f"""
WITH {COVERAGE}
SELECT distribution_id, order_booker_id, year, month,
  COUNT(DISTINCT customer_id) AS assigned_unique, COUNT(customer_id) AS assigned_scheduled
FROM coverage GROUP BY ALL
"""


def productivity_rates_sql(brand: str | None = None) -> str:
    brand_cond = "" if brand is None else f" AND brand_title = '{brand}'"
    return f"""
WITH {COVERAGE},
prod AS (
  SELECT distribution_id, order_booker_id, year, month,
    COUNT(DISTINCT CASE WHEN is_settled AND is_sales{brand_cond} THEN customer_id END) AS outlets,
    COUNT(DISTINCT CASE WHEN is_settled AND is_sales{brand_cond} THEN invoice_code END) AS calls
  FROM lines GROUP BY ALL),
asg AS (
  SELECT distribution_id, order_booker_id, year, month,
    COUNT(DISTINCT customer_id) AS au, COUNT(customer_id) AS sch
  FROM coverage GROUP BY ALL)
SELECT coalesce(p.distribution_id, a.distribution_id) AS distribution_id,
  coalesce(p.order_booker_id, a.order_booker_id) AS order_booker_id,
  coalesce(p.year, a.year) AS year, coalesce(p.month, a.month) AS month,
  CASE WHEN coalesce(a.au, 0) = 0 THEN 0.0 ELSE coalesce(p.outlets, 0) / a.au END AS unique_productivity,
  CASE WHEN coalesce(a.sch, 0) = 0 THEN 0.0 ELSE coalesce(p.calls, 0) / a.sch END AS scheduled_productivity
FROM prod p FULL OUTER JOIN asg a
  ON p.distribution_id = a.distribution_id AND p.order_booker_id = a.order_booker_id
 AND p.year = a.year AND p.month = a.month
"""


PRODUCTIVITY_RATES = productivity_rates_sql(None)

PRODUCTIVITY_MONTHLY_BUILD = f"""
WITH {COVERAGE},
failed AS (
  SELECT DISTINCT ON (visit_id) distribution_id, order_booker_id, customer_id,
    CAST(year(visited_at) AS INTEGER) AS year, CAST(month(visited_at) AS INTEGER) AS month
  FROM visit_log WHERE lower(trim(outcome)) = 'nonproductive'),
keys AS (
  SELECT distribution_id, order_booker_id, year, month FROM coverage
  UNION SELECT distribution_id, order_booker_id, year, month FROM lines
  UNION SELECT distribution_id, order_booker_id, year, month FROM failed),
pl AS (SELECT distribution_id, order_booker_id, year, month, COUNT(*) AS sp, COUNT(DISTINCT customer_id) AS up
       FROM coverage GROUP BY ALL),
pr AS (SELECT distribution_id, order_booker_id, year, month,
         COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN invoice_code END) AS spr,
         COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN customer_id END) AS upr
       FROM lines GROUP BY ALL),
fc AS (SELECT distribution_id, order_booker_id, year, month, COUNT(*) AS nf FROM failed GROUP BY ALL),
uv AS (SELECT distribution_id, order_booker_id, year, month, COUNT(DISTINCT customer_id) AS uv FROM (
         SELECT distribution_id, order_booker_id, year, month, customer_id FROM lines WHERE is_settled AND is_sales
         UNION ALL SELECT distribution_id, order_booker_id, year, month, customer_id FROM failed) GROUP BY ALL)
SELECT k.distribution_id, k.order_booker_id, k.year, k.month,
  lpad(CAST(k.month AS VARCHAR), 2, '0') || CAST(k.year AS VARCHAR) AS date_target_key,
  coalesce(pl.sp, 0) AS scheduled_planned, coalesce(pl.up, 0) AS unique_planned,
  coalesce(pr.spr, 0) + coalesce(fc.nf, 0) AS scheduled_visits, coalesce(uv.uv, 0) AS unique_visits,
  coalesce(pr.spr, 0) AS scheduled_productive, coalesce(pr.upr, 0) AS unique_productive
FROM keys k
LEFT JOIN pl USING (distribution_id, order_booker_id, year, month)
LEFT JOIN pr USING (distribution_id, order_booker_id, year, month)
LEFT JOIN fc USING (distribution_id, order_booker_id, year, month)
LEFT JOIN uv USING (distribution_id, order_booker_id, year, month)
"""

COVERAGE_MIX = f"""
WITH {COVERAGE},
c AS (
  SELECT distribution_id, year, month, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE src = 'PJP') AS pjp_visits,
    COUNT(DISTINCT CASE WHEN src = 'PJP' THEN customer_id END) AS pjp_outlets,
    COUNT(*) FILTER (WHERE src = 'UnplannedProductiveShops') AS ups_visits,
    COUNT(DISTINCT CASE WHEN src = 'UnplannedProductiveShops' THEN customer_id END) AS ups_outlets,
    COUNT(*) FILTER (WHERE src = 'Unplanned_NonProductiveShops') AS unf_visits,
    COUNT(DISTINCT CASE WHEN src = 'Unplanned_NonProductiveShops' THEN customer_id END) AS unf_outlets
  FROM coverage GROUP BY ALL)
SELECT distribution_id, year, month,
  pjp_visits, pjp_outlets, pjp_visits / n AS pjp_share,
  ups_visits, ups_outlets, ups_visits / n AS ups_share,
  unf_visits, unf_outlets, unf_visits / n AS unf_share
FROM c
"""

ROUTE_COMPLIANCE = f"""
WITH {SALES_LINES},{PLANNED},
p AS (SELECT DISTINCT distribution_id, order_booker_id, customer_id, visit_date FROM planned),
s AS (SELECT DISTINCT order_booker_id, customer_id, invoice_date AS d FROM lines WHERE is_settled AND is_sales),
v AS (SELECT DISTINCT order_booker_id, customer_id, CAST(visited_at AS DATE) AS d FROM visit_log)
SELECT p.distribution_id, p.order_booker_id, p.customer_id, p.visit_date,
  CASE WHEN s.d IS NOT NULL THEN 'sold' WHEN v.d IS NOT NULL THEN 'visited' ELSE 'missed' END AS outcome
FROM p
LEFT JOIN s ON s.order_booker_id = p.order_booker_id AND s.customer_id = p.customer_id AND s.d = p.visit_date
LEFT JOIN v ON v.order_booker_id = p.order_booker_id AND v.customer_id = p.customer_id AND v.d = p.visit_date
"""

BOOKER_DAILY_PRODUCTIVITY = f"""
WITH {COVERAGE},
a AS (SELECT distribution_id, order_booker_id, visit_date AS date, COUNT(DISTINCT customer_id) AS au,
        COUNT(customer_id) AS sch FROM coverage GROUP BY ALL),
p AS (SELECT distribution_id, order_booker_id, delivery_date AS date, COUNT(DISTINCT customer_id) AS po,
        COUNT(DISTINCT invoice_code) AS pc FROM lines WHERE is_settled AND is_sales GROUP BY ALL),
j AS (SELECT coalesce(a.distribution_id, p.distribution_id) AS distribution_id,
        coalesce(a.order_booker_id, p.order_booker_id) AS order_booker_id, coalesce(a.date, p.date) AS date,
        coalesce(au, 0) AS au, coalesce(sch, 0) AS sch, coalesce(po, 0) AS po, coalesce(pc, 0) AS pc
      FROM a FULL OUTER JOIN p ON a.distribution_id = p.distribution_id
        AND a.order_booker_id = p.order_booker_id AND a.date = p.date)
SELECT distribution_id, order_booker_id, date, au AS assigned_unique, sch AS assigned_scheduled,
  po AS productive_outlets, pc AS productive_calls,
  CASE WHEN au = 0 THEN 0.0 ELSE po / au END AS unique_productivity,
  CASE WHEN sch = 0 THEN 0.0 ELSE pc / sch END AS scheduled_productivity
FROM j
"""
