"""Reference SQL for the management reports."""

from salesgrid.plans.coverage_sql import COVERAGE
from salesgrid.plans.sales_measures_sql import SALES_LINES
from salesgrid.plans.targets_and_stock_sql import BOOKER_TARGETS, SALES_DAYS, days_of
from salesgrid.plans.visits_sql import COORDS, VISITS

OUTLET_PARETO = f"""
WITH {SALES_LINES},
v AS (SELECT distribution_id, customer_id, SUM(net_amount) AS value FROM lines WHERE is_settled GROUP BY ALL),
k AS (SELECT * FROM v WHERE value > 0),
r AS (SELECT *,
        ROW_NUMBER() OVER (PARTITION BY distribution_id ORDER BY value DESC, customer_id) AS rank,
        SUM(value) OVER (PARTITION BY distribution_id ORDER BY value DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
        SUM(value) OVER (PARTITION BY distribution_id) AS total
      FROM k)
SELECT distribution_id, customer_id, CAST(value AS DECIMAL(38,4)) AS value, CAST(rank AS INTEGER) AS rank,
  CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share, (run - value) < 0.8 * total AS is_core
FROM r
"""

PREVIOUS_DAY_CHANGE = f"""
WITH {SALES_LINES},
d AS (SELECT distribution_id, delivery_date AS date, SUM(net_amount) AS value FROM lines WHERE is_settled GROUP BY ALL)
SELECT a.distribution_id, a.date, CAST(a.value AS DECIMAL(38,4)) AS value,
  CAST(b.value AS DECIMAL(38,4)) AS previous_value, CAST(a.value - b.value AS DECIMAL(38,4)) AS change
FROM d a LEFT JOIN d b ON b.distribution_id = a.distribution_id AND b.date = a.date - 1
"""

PREVIOUS_MONTH_CHANGE = f"""
WITH {SALES_LINES},
m AS (SELECT distribution_id, year, month, year * 12 + month - 1 AS mi, SUM(net_amount) AS value
      FROM lines WHERE is_settled GROUP BY distribution_id, year, month)
SELECT a.distribution_id, a.year, a.month, CAST(a.value AS DECIMAL(38,4)) AS value,
  CAST(b.value AS DECIMAL(38,4)) AS previous_value, CAST(a.value - b.value AS DECIMAL(38,4)) AS change
FROM m a LEFT JOIN m b ON b.distribution_id = a.distribution_id AND b.mi = a.mi - 1
"""

PRODUCT_MIX = f"""
WITH {SALES_LINES},
c AS (SELECT brand_title AS brand, category_title AS category, SUM(net_amount) AS value
      FROM lines WHERE is_settled GROUP BY ALL),
b AS (SELECT brand, SUM(value) AS brand_value FROM c GROUP BY brand),
t AS (SELECT SUM(brand_value) AS total FROM b)
SELECT c.brand, c.category, CAST(c.value AS DECIMAL(38,4)) AS value, CAST(b.brand_value AS DECIMAL(38,4)) AS brand_value,
  CASE WHEN t.total <> 0 THEN CAST(b.brand_value AS DOUBLE) / CAST(t.total AS DOUBLE) END AS brand_share
FROM c JOIN b ON b.brand IS NOT DISTINCT FROM c.brand CROSS JOIN t
"""

BOOKERS = """
bk AS (SELECT staff_id AS order_booker_id, distribution_id FROM field_staff
       WHERE role = 'OrderBooker' AND designation_id = 1 AND user_id IS NOT NULL)"""

BOOKER_ACTIVITY_GRID = f"""
WITH {SALES_LINES},{BOOKERS},
days AS ({days_of(SALES_DAYS)}),
a AS (SELECT order_booker_id, delivery_date AS date,
        COUNT(DISTINCT CASE WHEN is_sales THEN invoice_code END) AS calls, SUM(net_amount) AS value
      FROM lines WHERE is_settled GROUP BY ALL)
SELECT bk.order_booker_id, bk.distribution_id, days.date, coalesce(a.calls, 0) AS productive_calls,
  CAST(coalesce(a.value, 0) AS DECIMAL(38,4)) AS value
FROM bk CROSS JOIN days LEFT JOIN a ON a.order_booker_id = bk.order_booker_id AND a.date = days.date
"""

SALES_BY_DIMENSION_SLICE = f"""
WITH {SALES_LINES}
SELECT v.vehicle_type, o.channel, CAST(SUM(l.net_amount) AS DECIMAL(38,4)) AS value,
  CAST(SUM(l.total_pieces_delivered) AS BIGINT) AS pieces, COUNT(*) AS lines
FROM lines l
LEFT JOIN vans v ON v.van_id = l.van_id
LEFT JOIN outlets o ON o.customer_id = l.customer_id
WHERE l.is_settled AND l.distribution_id IN (SELECT distribution_id FROM distributors WHERE active_flag = 1)
GROUP BY ALL
"""

SALES_BY_BATCH_EXPIRY = f"""
WITH {SALES_LINES},
ids AS (SELECT product_id, lower(trim(batch_code_name)) AS code, MIN(batch_code_id) AS batch_code_id
        FROM batch_prices GROUP BY ALL),
attrs0 AS (SELECT batch_code_id, arg_min(struct_pack(e := expiry_date, t := tax_description), tax_id) AS a
           FROM batch_prices GROUP BY batch_code_id),
attrs AS (SELECT batch_code_id, a.e AS expiry_date, a.t AS tax_description FROM attrs0),
ba AS (SELECT ids.product_id, ids.code, attrs.expiry_date, attrs.tax_description FROM ids JOIN attrs USING (batch_code_id))
SELECT CAST(year(ba.expiry_date) AS INTEGER) AS expiry_year, CAST(month(ba.expiry_date) AS INTEGER) AS expiry_month,
  upper(trim(ba.tax_description)) AS tax_description,
  CAST(SUM(l.net_amount) AS DECIMAL(38,4)) AS value, CAST(SUM(l.total_pieces_delivered) AS BIGINT) AS pieces
FROM lines l LEFT JOIN ba ON ba.product_id = l.product_id AND ba.code = lower(trim(l.batch_code))
WHERE l.is_settled
GROUP BY ALL
"""

SALES_HIERARCHY_ROLLUP = f"""
WITH {SALES_LINES}
SELECT CAST(3 - (grouping(category_title) + grouping(brand_title) + grouping(product_id)) AS INTEGER) AS level,
  category_title AS category, brand_title AS brand, product_id,
  CAST(SUM(net_amount) AS DECIMAL(38,4)) AS value,
  COUNT(DISTINCT CASE WHEN is_sales THEN customer_id END) AS productive_outlets
FROM lines WHERE is_settled
GROUP BY ROLLUP (category_title, brand_title, product_id)
"""

TERRITORY_SALES_ROLLUP = f"""
WITH {SALES_LINES},
t AS (SELECT l.*, d.level1_name AS level1, d.level2_name AS level2, d.level3_name AS level3
      FROM lines l LEFT JOIN distributors d ON d.distribution_id = l.distribution_id WHERE l.is_settled)
SELECT CAST(4 - (grouping(level1) + grouping(level2) + grouping(level3) + grouping(distribution_id)) AS INTEGER) AS level,
  level1, level2, level3, distribution_id, CAST(SUM(net_amount) AS DECIMAL(38,4)) AS value,
  COUNT(DISTINCT CASE WHEN is_sales THEN customer_id END) AS productive_outlets
FROM t GROUP BY ROLLUP (level1, level2, level3, distribution_id)
"""

CALENDAR_SALES_ROLLUP = f"""
WITH {SALES_LINES},
t AS (SELECT *, CAST(quarter(delivery_date) AS INTEGER) AS quarter, delivery_date AS date FROM lines WHERE is_settled)
SELECT CAST(4 - (grouping(year) + grouping(quarter) + grouping(month) + grouping(date)) AS INTEGER) AS level,
  year, quarter, month, date, CAST(SUM(net_amount) AS DECIMAL(38,4)) AS value,
  COUNT(DISTINCT CASE WHEN is_sales THEN invoice_code END) AS productive_calls
FROM t GROUP BY ROLLUP (year, quarter, month, date)
"""

TOTAL_OUTLETS = """
SELECT distribution_id, channel, COUNT(DISTINCT code) AS total_outlets FROM outlets GROUP BY ALL
"""

BOOKER_SCORECARD = f"""
WITH {COVERAGE},{BOOKERS},{BOOKER_TARGETS},{VISITS},{COORDS},
fl AS (SELECT order_booker_id, date, COUNT(*) AS visits,
         COUNT(*) FILTER (WHERE NOT coalesce(distance_m > 100.0, false) AND NOT (clock_s < 32400.0 OR clock_s >= 64800.0)) AS ok
       FROM dist GROUP BY ALL),
present AS (
  SELECT order_booker_id, year, month FROM lines
  UNION SELECT order_booker_id, year, month FROM coverage
  UNION SELECT order_booker_id, CAST(year(visited_at) AS INTEGER), CAST(month(visited_at) AS INTEGER) FROM v),
tons AS (SELECT order_booker_id, year, month, SUM(line_tons) AS t FROM lines WHERE is_settled GROUP BY ALL),
tgt AS (SELECT order_booker_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS t FROM bt GROUP BY ALL),
calls AS (SELECT order_booker_id, year, month, COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN invoice_code END) AS c,
            COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN brand_title END) AS nb
          FROM lines GROUP BY ALL),
sched AS (SELECT order_booker_id, year, month, COUNT(customer_id) AS s FROM coverage GROUP BY ALL),
comp AS (SELECT order_booker_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           SUM(ok) AS ok, SUM(visits) AS n FROM fl GROUP BY ALL),
allb AS (SELECT COUNT(DISTINCT brand_title) AS nb FROM product_master),
raw AS (
  SELECT bk.distribution_id, order_booker_id, year, month,
    CASE WHEN tgt.t IS NULL OR tgt.t = 0 THEN 0.0 ELSE tons.t / tgt.t END AS s1,
    CASE WHEN coalesce(sched.s, 0) = 0 THEN 0.0 ELSE coalesce(calls.c, 0) / sched.s END AS s2,
    CASE WHEN coalesce(comp.n, 0) = 0 THEN 0.0 ELSE comp.ok / comp.n END AS s3,
    CASE WHEN allb.nb = 0 THEN 0.0 ELSE coalesce(calls.nb, 0) / allb.nb END AS s4
  FROM present p JOIN bk USING (order_booker_id) CROSS JOIN allb
  LEFT JOIN tons USING (order_booker_id, year, month)
  LEFT JOIN tgt USING (order_booker_id, year, month)
  LEFT JOIN calls USING (order_booker_id, year, month)
  LEFT JOIN sched USING (order_booker_id, year, month)
  LEFT JOIN comp USING (order_booker_id, year, month)),
c AS (SELECT distribution_id, order_booker_id, year, month,
        greatest(0.0, least(1.0, coalesce(s1, 0.0))) AS sales, greatest(0.0, least(1.0, coalesce(s2, 0.0))) AS route,
        greatest(0.0, least(1.0, coalesce(s3, 0.0))) AS time_gps, greatest(0.0, least(1.0, coalesce(s4, 0.0))) AS mix
      FROM raw),
s AS (SELECT *, sales * 0.35 + route * 0.3 + time_gps * 0.2 + mix * 0.15 AS score FROM c)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY distribution_id, year, month ORDER BY score DESC) AS INTEGER) AS rank FROM s
"""

BOOKER_MONTH_PERFORMANCE = f"""
WITH {COVERAGE},{BOOKER_TARGETS},
s AS (SELECT distribution_id, order_booker_id, year, month,
        SUM(CASE WHEN is_settled THEN line_tons END) AS delivered_tons,
        SUM(CASE WHEN is_settled THEN line_kg END) AS kg,
        COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN invoice_code END) AS calls,
        COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN customer_id END) AS outlets
      FROM lines GROUP BY ALL),
t AS (SELECT distribution_id, order_booker_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS target_tons
      FROM bt GROUP BY ALL),
a AS (SELECT distribution_id, order_booker_id, year, month, COUNT(DISTINCT customer_id) AS au, COUNT(customer_id) AS sch
      FROM coverage GROUP BY ALL),
k AS (SELECT distribution_id, order_booker_id, year, month FROM s
      UNION SELECT distribution_id, order_booker_id, year, month FROM t
      UNION SELECT distribution_id, order_booker_id, year, month FROM a)
SELECT k.distribution_id, k.order_booker_id, k.year, k.month, s.delivered_tons, t.target_tons,
  CASE WHEN t.target_tons IS NULL OR t.target_tons = 0 THEN 0.0 ELSE s.delivered_tons / t.target_tons END AS achievement,
  coalesce(s.calls, 0) AS productive_calls, coalesce(s.outlets, 0) AS unique_productive_outlets,
  coalesce(a.au, 0) AS assigned_unique,
  CASE WHEN coalesce(a.au, 0) = 0 THEN 0.0 ELSE coalesce(s.outlets, 0) / a.au END AS unique_productivity,
  CASE WHEN coalesce(a.sch, 0) = 0 THEN 0.0 ELSE coalesce(s.calls, 0) / a.sch END AS scheduled_productivity,
  CASE WHEN coalesce(s.outlets, 0) = 0 THEN 0.0 ELSE s.kg / s.outlets END AS drop_size_kg
FROM k
LEFT JOIN s ON s.distribution_id IS NOT DISTINCT FROM k.distribution_id AND s.order_booker_id IS NOT DISTINCT FROM k.order_booker_id AND s.year IS NOT DISTINCT FROM k.year AND s.month IS NOT DISTINCT FROM k.month
LEFT JOIN t ON t.distribution_id IS NOT DISTINCT FROM k.distribution_id AND t.order_booker_id IS NOT DISTINCT FROM k.order_booker_id AND t.year IS NOT DISTINCT FROM k.year AND t.month IS NOT DISTINCT FROM k.month
LEFT JOIN a ON a.distribution_id IS NOT DISTINCT FROM k.distribution_id AND a.order_booker_id IS NOT DISTINCT FROM k.order_booker_id AND a.year IS NOT DISTINCT FROM k.year AND a.month IS NOT DISTINCT FROM k.month
"""

SALESMAN_VAN_DELIVERY = f"""
WITH {SALES_LINES}
SELECT distribution_id, salesman_id, van_id, year, month,
  CAST(SUM(net_amount) AS DECIMAL(38,4)) AS delivered_value,
  CAST(SUM(total_pieces_delivered) AS BIGINT) AS delivered_pieces,
  COUNT(DISTINCT CASE WHEN is_sales THEN customer_id END) AS drops,
  CAST(SUM(CASE WHEN NOT is_sales THEN net_amount END) AS DECIMAL(38,4)) AS return_value
FROM lines WHERE is_settled
GROUP BY distribution_id, salesman_id, van_id, year, month
"""

RETURN_RATE_BY_OUTLET = f"""
WITH {SALES_LINES},
s AS (SELECT distribution_id, customer_id, year, month,
        SUM(CASE WHEN is_sales THEN net_amount END) AS sales_value,
        SUM(CASE WHEN NOT is_sales THEN net_amount END) AS return_value
      FROM lines WHERE is_settled GROUP BY ALL)
SELECT distribution_id, customer_id, year, month, CAST(sales_value AS DECIMAL(38,4)) AS sales_value,
  CAST(return_value AS DECIMAL(38,4)) AS return_value,
  CASE WHEN coalesce(sales_value, 0) = 0 AND coalesce(return_value, 0) <> 0 THEN NULL
       WHEN coalesce(sales_value, 0) = 0 THEN 0.0
       ELSE CAST(abs(coalesce(return_value, 0)) AS DOUBLE) / CAST(sales_value AS DOUBLE) END AS return_rate
FROM s
"""

BOOKER_DAILY_SCORECARD = f"""
WITH {COVERAGE},{BOOKERS},{BOOKER_TARGETS},{VISITS},{COORDS},
days AS ({days_of(SALES_DAYS)}),
fl AS (SELECT order_booker_id, date, COUNT(*) AS visits,
         COUNT(*) FILTER (WHERE NOT coalesce(distance_m > 100.0, false) AND NOT (clock_s < 32400.0 OR clock_s >= 64800.0)) AS ok
       FROM dist GROUP BY ALL),
s AS (SELECT order_booker_id, delivery_date AS date, SUM(CASE WHEN is_settled THEN line_tons END) AS tons,
        COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN invoice_code END) AS calls,
        COUNT(DISTINCT CASE WHEN is_settled AND is_sales THEN brand_title END) AS nb
      FROM lines GROUP BY ALL),
sc AS (SELECT order_booker_id, visit_date AS date, COUNT(customer_id) AS n FROM coverage GROUP BY ALL),
tg AS (SELECT order_booker_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS t FROM bt GROUP BY ALL),
allb AS (SELECT COUNT(DISTINCT brand_title) AS nb FROM product_master),
g AS (SELECT bk.order_booker_id, bk.distribution_id, days.date FROM bk CROSS JOIN days),
raw AS (
  SELECT g.distribution_id, g.order_booker_id, g.date,
    CASE WHEN tg.t IS NULL OR tg.t = 0 THEN 0.0 ELSE s.tons / (tg.t / day(last_day(g.date))) END AS s1,
    CASE WHEN coalesce(sc.n, 0) = 0 THEN 0.0 ELSE coalesce(s.calls, 0) / sc.n END AS s2,
    CASE WHEN coalesce(fl.visits, 0) = 0 THEN 0.0 ELSE fl.ok / fl.visits END AS s3,
    CASE WHEN allb.nb = 0 THEN 0.0 ELSE coalesce(s.nb, 0) / allb.nb END AS s4
  FROM g CROSS JOIN allb
  LEFT JOIN s ON s.order_booker_id = g.order_booker_id AND s.date = g.date
  LEFT JOIN sc ON sc.order_booker_id = g.order_booker_id AND sc.date = g.date
  LEFT JOIN fl ON fl.order_booker_id = g.order_booker_id AND fl.date = g.date
  LEFT JOIN tg ON tg.order_booker_id = g.order_booker_id AND tg.year = year(g.date) AND tg.month = month(g.date)),
c AS (SELECT distribution_id, order_booker_id, date,
        greatest(0.0, least(1.0, coalesce(s1, 0.0))) AS sales, greatest(0.0, least(1.0, coalesce(s2, 0.0))) AS route,
        greatest(0.0, least(1.0, coalesce(s3, 0.0))) AS time_gps, greatest(0.0, least(1.0, coalesce(s4, 0.0))) AS mix
      FROM raw),
x AS (SELECT *, sales * 0.35 + route * 0.3 + time_gps * 0.2 + mix * 0.15 AS score FROM c)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY distribution_id, date ORDER BY score DESC) AS INTEGER) AS rank FROM x
"""

SALES_REPORT_TABLE = f"""
WITH {SALES_LINES},
codes AS (SELECT product_id, lower(trim(batch_code_name)) AS code, MIN(batch_code_id) AS id FROM batch_prices GROUP BY ALL),
expiry AS (SELECT batch_code_id AS id, arg_min(struct_pack(e := expiry_date), tax_id).e AS expiry_date FROM batch_prices GROUP BY ALL),
staff AS (SELECT staff_id, staff_name, role = 'Salesman' AS sells FROM field_staff
          WHERE user_id IS NOT NULL AND (role = 'Salesman' OR (role = 'OrderBooker' AND designation_id = 1)))
SELECT l.invoice_code, l.invoice_date, l.delivery_date, l.distribution_id, l.customer_id, l.order_booker_id, l.salesman_id,
  l.van_id, l.product_id, l.total_pieces_delivered, l.line_tons AS total_tons, l.net_amount,
  coalesce(l.is_booked, false) AS is_booked, coalesce(l.is_settled, false) AS is_delivered, coalesce(l.is_sales, false) AS is_sale,
  coalesce(lower(trim(l.route_name)) NOT IN ('', 'unplaned route'), false) AS is_planned,
  d.display_name AS distribution_name, d.level1_name AS level1, d.level2_name AS level2, d.level3_name AS level3,
  p.category_title AS category, p.brand_title AS brand, p.product_name,
  o.customer_name, o.channel AS channel_name, o.sub_channel, b.staff_name AS order_booker_name, s.staff_name AS salesman_name,
  v.vehicle_type, e.expiry_date
FROM lines l
LEFT JOIN distributors d ON d.distribution_id = l.distribution_id
LEFT JOIN product_master p ON p.product_id = l.product_id AND p.principal_id IS NOT NULL
LEFT JOIN outlets o ON o.customer_id = l.customer_id
LEFT JOIN staff b ON b.staff_id = l.order_booker_id AND NOT b.sells
LEFT JOIN staff s ON s.staff_id = l.salesman_id AND s.sells
LEFT JOIN vans v ON v.van_id = l.van_id
LEFT JOIN codes c ON c.product_id = l.product_id AND c.code = lower(trim(l.batch_code))
LEFT JOIN expiry e ON e.id = c.id
"""
