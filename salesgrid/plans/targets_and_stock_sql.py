"""Reference SQL for the target, primary, stock and cross-fact jobs over
their default period."""

from salesgrid.plans.dimensions_sql import DIM_BATCH_REFRESH
from salesgrid.plans.loads_sql import PRIMARY_LEDGER_ALL
from salesgrid.plans.sales_measures_sql import SALES_LINES

SALES_DAYS = "SELECT delivery_date FROM sales_dump"
STOCK_DAYS = "SELECT CAST(snapshot_at AS DATE) FROM stock_snapshots"
TARGET_DAYS = "SELECT make_date(target_year, target_month, 1) FROM monthly_targets WHERE target_month BETWEEN 1 AND 12"
PRIMARY_DAYS = "SELECT CAST(invoice_date AS DATE) FROM ledger"


def days_of(*recorded: str) -> str:
    """Every day of the months from the first to the last recorded day."""
    return f"""SELECT CAST(unnest(generate_series(date_trunc('month', MIN(d)), last_day(MAX(d)), INTERVAL 1 DAY)) AS DATE) AS date
        FROM ({" UNION ALL ".join(recorded)}) t(d)"""


def _calendar(*recorded: str) -> str:
    return f"""
cal AS (SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM ({days_of(*recorded)})),
months AS (SELECT year, month, MIN(date) AS first_day, MAX(date) AS last_day, CAST(COUNT(*) AS INTEGER) AS selected_days,
             CAST(day(last_day(MIN(date))) AS INTEGER) AS days_in_month FROM cal GROUP BY year, month)"""


BOOKER_TARGETS = """
bt AS (SELECT * FROM monthly_targets
       WHERE lower(trim(target_level)) = 'booker'
         AND product_id IN (SELECT product_id FROM product_master)
         AND product_id IN (SELECT product_id FROM batch_prices WHERE price_active))"""

DISTRIBUTOR_TARGETS = """
dt AS (SELECT * FROM monthly_targets
       WHERE lower(trim(target_level)) = 'distributor' AND product_id IN (SELECT product_id FROM product_master))"""


def _by_day(targets: str, name: str) -> str:
    return f"""
WITH {targets},{_calendar(TARGET_DAYS)},
ms AS (SELECT distribution_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS tons,
         SUM(target_pieces) AS pieces, SUM(target_value) AS val FROM {name} GROUP BY ALL)
SELECT ms.distribution_id, cal.date,
  CAST(ms.tons AS DOUBLE) / CAST(day(last_day(cal.date)) AS DOUBLE) AS target_tons,
  CAST(ms.pieces AS DOUBLE) / CAST(day(last_day(cal.date)) AS DOUBLE) AS target_pieces,
  CAST(ms.val AS DOUBLE) / CAST(day(last_day(cal.date)) AS DOUBLE) AS target_value
FROM ms JOIN cal ON cal.year = ms.year AND cal.month = ms.month
"""


BOOKER_TARGET_BY_GRAIN = _by_day(BOOKER_TARGETS, "bt")
PRIMARY_TARGET_BY_GRAIN = _by_day(DISTRIBUTOR_TARGETS, "dt")

TARGET_FOR_SELECTED_DAYS = f"""
WITH {BOOKER_TARGETS},{_calendar(TARGET_DAYS)},
ms AS (SELECT distribution_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS tons
       FROM bt GROUP BY ALL)
SELECT ms.distribution_id, ms.year, ms.month, m.selected_days, m.days_in_month, ms.tons AS monthly_tons,
  CASE WHEN m.selected_days < m.days_in_month THEN ms.tons * m.selected_days / m.days_in_month ELSE ms.tons END
    AS target_tons_selected
FROM ms JOIN months m ON m.year = ms.year AND m.month = ms.month
"""

TARGETS_FOR_DATE_SELECTION = f"""
WITH {BOOKER_TARGETS},{_calendar(TARGET_DAYS)},
ms AS (SELECT distribution_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS tons,
         SUM(target_pieces) AS pieces, SUM(target_value) AS val FROM bt GROUP BY ALL)
SELECT distribution_id, CAST(COUNT(*) AS INTEGER) AS months, CAST(SUM(tons) AS DOUBLE) AS target_tons,
  CAST(SUM(pieces) AS DOUBLE) AS target_pieces, CAST(SUM(val) AS DOUBLE) AS target_value
FROM ms JOIN months m USING (year, month)
GROUP BY distribution_id
"""

DELIVERED_TONS = """
dlv AS (SELECT distribution_id, year, month, SUM(CASE WHEN is_settled THEN line_tons END) AS delivered_tons
        FROM lines GROUP BY ALL)"""

LEDGER = f"ledger AS ({PRIMARY_LEDGER_ALL})"

PRIMARY_TONS = """
prim AS (SELECT distribution_id, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
           SUM(total_tons) AS primary_tons FROM ledger GROUP BY ALL)"""


def _achievement(actual_cte: str, actual: str, target_cte: str, target_name: str, extra: str) -> str:
    return f"""
WITH {extra},{actual_cte},{target_cte},
tg AS (SELECT distribution_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS target_tons
       FROM {target_name} GROUP BY ALL),
a AS (SELECT * FROM {actual.split('.')[0]})
SELECT coalesce(a.distribution_id, tg.distribution_id) AS distribution_id, coalesce(a.year, tg.year) AS year,
  coalesce(a.month, tg.month) AS month, a.{actual.split('.')[1]}, tg.target_tons,
  CASE WHEN tg.target_tons IS NULL OR tg.target_tons = 0 THEN 0.0 ELSE a.{actual.split('.')[1]} / tg.target_tons END AS achievement
FROM a FULL OUTER JOIN tg ON a.distribution_id IS NOT DISTINCT FROM tg.distribution_id
  AND a.year IS NOT DISTINCT FROM tg.year AND a.month IS NOT DISTINCT FROM tg.month
"""


SECONDARY_ACHIEVEMENT = _achievement(DELIVERED_TONS, "dlv.delivered_tons", BOOKER_TARGETS, "bt", SALES_LINES)
PRIMARY_ACHIEVEMENT = _achievement(PRIMARY_TONS, "prim.primary_tons", DISTRIBUTOR_TARGETS, "dt", LEDGER)

PRIMARY_TOTALS = f"""
WITH {LEDGER}
SELECT distribution_id, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, type,
  CAST(SUM(total_pieces) AS BIGINT) AS total_pieces, CAST(SUM(cases) AS BIGINT) AS cases,
  SUM(total_kg) AS total_kg, SUM(total_tons) AS total_tons,
  CAST(SUM(net_amount) AS DECIMAL(38,4)) AS net_amount, CAST(SUM(to_amount) AS DECIMAL(38,4)) AS to_amount,
  CAST(SUM(gst_rate) AS DECIMAL(38,4)) AS gst_rate_sum,
  CAST(SUM(invoice_price_case) AS DECIMAL(38,4)) AS invoice_price_case_sum,
  CAST(SUM(retail_price_case) AS DECIMAL(38,4)) AS retail_price_case_sum,
  CAST(SUM(consumer_price_case) AS DECIMAL(38,4)) AS consumer_price_case_sum
FROM ledger GROUP BY ALL
"""

STOCK_ROWS = """
srows AS (
  SELECT s.distribution_id, s.product_id, s.batch_code, CAST(s.snapshot_at AS DATE) AS sd,
    CAST(coalesce(s.total_pieces, 0) AS BIGINT) AS pcs,
    CAST(s.total_pieces AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0 AS kg,
    CAST(s.total_pieces AS DOUBLE) * CAST(p.unit_weight AS DOUBLE) / 1000.0
      / CAST(CASE WHEN p.tonnage_factor IS NULL OR p.tonnage_factor = 0 THEN 1000 ELSE p.tonnage_factor END AS DOUBLE) AS tons,
    trunc(s.total_pieces / NULLIF(p.unit_per_carton, 0)) AS cs,
    s.total_pieces - trunc(s.total_pieces / NULLIF(p.unit_per_carton, 0)) * p.unit_per_carton AS loose
  FROM stock_snapshots s JOIN product_master p ON s.product_id = p.product_id),
dists AS (SELECT DISTINCT distribution_id FROM srows),
bounds AS (SELECT year, month, last_day AS closing_day, first_day - 1 AS opening_day FROM months)"""


def _stock(prefix: str, day_col: str) -> str:
    return f"""
WITH {_calendar(STOCK_DAYS)},{STOCK_ROWS},
s AS (SELECT r.distribution_id, b.year, b.month, SUM(pcs) AS p, SUM(kg) AS kg, SUM(tons) AS t, SUM(cs) AS c, SUM(loose) AS l
      FROM srows r JOIN bounds b ON r.sd = b.{day_col} GROUP BY ALL)
SELECT d.distribution_id, b.year, b.month,
  CAST(s.p AS BIGINT) AS {prefix}_pieces, s.kg AS {prefix}_kg, s.t AS {prefix}_tons,
  CAST(s.c AS BIGINT) AS {prefix}_cases, CAST(s.l AS BIGINT) AS {prefix}_loose
FROM dists d CROSS JOIN bounds b
LEFT JOIN s ON s.distribution_id = d.distribution_id AND s.year = b.year AND s.month = b.month
"""


CLOSING_STOCK = _stock("closing", "closing_day")
OPENING_STOCK = _stock("opening", "opening_day")

_FIGURES = (
    ("invoice_price", "invoice_value"),
    ("invoice_price_without_tax", "ex_tax_value"),
    ("trade_price", "trade_value"),
    ("retail_price", "retail_value"),
    ("tax", "tax_value"),
)


def _valuation_sums(prefix: str, day_col: str) -> str:
    sums = ", ".join(f"CAST(SUM(r.pcs * pr.{f}) AS DOUBLE) AS {prefix}_{n}" for f, n in _FIGURES)
    return f"""
{prefix} AS (SELECT r.distribution_id, b.year, b.month, {sums}
  FROM srows r JOIN bounds b ON r.sd = b.{day_col}
  LEFT JOIN prices pr ON pr.product_id = r.product_id AND pr.code = lower(trim(r.batch_code))
  GROUP BY ALL)"""


STOCK_VALUATION = f"""
WITH {_calendar(STOCK_DAYS)},{STOCK_ROWS},
dimb AS ({DIM_BATCH_REFRESH}),
prices0 AS (SELECT product_id, lower(trim(batch_code_name)) AS code,
             arg_min(struct_pack(ip := invoice_price, ipx := invoice_price_without_tax, tp := trade_price,
                                 rp := retail_price, tx := tax), tax_id) AS a
           FROM dimb GROUP BY ALL),
prices AS (SELECT product_id, code, a.ip AS invoice_price, a.ipx AS invoice_price_without_tax, a.tp AS trade_price,
             a.rp AS retail_price, a.tx AS tax FROM prices0),
{_valuation_sums("opening", "opening_day")},
{_valuation_sums("closing", "closing_day")}
SELECT d.distribution_id, b.year, b.month,
  {", ".join(f"o.opening_{n}" for _, n in _FIGURES)},
  {", ".join(f"c.closing_{n}" for _, n in _FIGURES)}
FROM dists d CROSS JOIN bounds b
LEFT JOIN opening o ON o.distribution_id = d.distribution_id AND o.year = b.year AND o.month = b.month
LEFT JOIN closing c ON c.distribution_id = d.distribution_id AND c.year = b.year AND c.month = b.month
"""

IN_RANGE = "year IS NOT NULL AND month IS NOT NULL"

DISTRIBUTOR_MONTH_DRILL_ACROSS = f"""
WITH {SALES_LINES},{LEDGER},{BOOKER_TARGETS},{DISTRIBUTOR_TARGETS},{_calendar(SALES_DAYS, PRIMARY_DAYS, TARGET_DAYS, STOCK_DAYS)},{STOCK_ROWS},{DELIVERED_TONS},{PRIMARY_TONS},
btt AS (SELECT distribution_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS v FROM bt GROUP BY ALL),
dtt AS (SELECT distribution_id, target_year AS year, target_month AS month, SUM(target_tonnage) AS v FROM dt GROUP BY ALL),
cs AS (SELECT r.distribution_id, b.year, b.month, SUM(tons) AS t FROM srows r JOIN bounds b ON r.sd = b.closing_day GROUP BY ALL),
clo AS (SELECT d.distribution_id, b.year, b.month, cs.t FROM dists d CROSS JOIN bounds b
        LEFT JOIN cs ON cs.distribution_id = d.distribution_id AND cs.year = b.year AND cs.month = b.month),
keys AS (
  SELECT distribution_id, year, month FROM dlv WHERE {IN_RANGE}
  UNION SELECT distribution_id, year, month FROM prim WHERE {IN_RANGE}
  UNION SELECT distribution_id, year, month FROM btt WHERE {IN_RANGE}
  UNION SELECT distribution_id, year, month FROM dtt WHERE {IN_RANGE}
  UNION SELECT distribution_id, year, month FROM clo WHERE {IN_RANGE})
SELECT k.distribution_id, k.year, k.month, dlv.delivered_tons, prim.primary_tons, btt.v AS booker_target_tons,
  dtt.v AS distributor_target_tons, clo.t AS closing_tons
FROM keys k
LEFT JOIN dlv USING (distribution_id, year, month)
LEFT JOIN prim USING (distribution_id, year, month)
LEFT JOIN btt USING (distribution_id, year, month)
LEFT JOIN dtt USING (distribution_id, year, month)
LEFT JOIN clo USING (distribution_id, year, month)
"""

PRIMARY_SECONDARY_DRIFT = f"""
WITH {SALES_LINES},{LEDGER},{_calendar(SALES_DAYS, PRIMARY_DAYS, STOCK_DAYS)},{STOCK_ROWS},
rin AS (SELECT distribution_id, product_id, CAST(year(invoice_date) AS INTEGER) AS year,
          CAST(month(invoice_date) AS INTEGER) AS month, SUM(total_pieces) AS v FROM ledger GROUP BY ALL),
sout AS (SELECT distribution_id, product_id, year, month, SUM(total_pieces_delivered) AS v
         FROM lines WHERE is_settled GROUP BY ALL),
op AS (SELECT r.distribution_id, r.product_id, b.year, b.month, SUM(pcs) AS v
       FROM srows r JOIN bounds b ON r.sd = b.opening_day GROUP BY ALL),
cl AS (SELECT r.distribution_id, r.product_id, b.year, b.month, SUM(pcs) AS v
       FROM srows r JOIN bounds b ON r.sd = b.closing_day GROUP BY ALL),
keys AS (
  SELECT distribution_id, product_id, year, month FROM rin WHERE {IN_RANGE}
  UNION SELECT distribution_id, product_id, year, month FROM sout WHERE {IN_RANGE}
  UNION SELECT distribution_id, product_id, year, month FROM op
  UNION SELECT distribution_id, product_id, year, month FROM cl)
SELECT k.distribution_id, k.product_id, k.year, k.month, CAST(rin.v AS BIGINT) AS primary_in,
  CAST(sout.v AS BIGINT) AS secondary_out, CAST(op.v AS BIGINT) AS opening, CAST(cl.v AS BIGINT) AS closing,
  CAST(cl.v - op.v AS BIGINT) AS stock_change,
  CAST(coalesce(rin.v, 0) - coalesce(sout.v, 0) - (cl.v - op.v) AS BIGINT) AS drift
FROM keys k
LEFT JOIN rin USING (distribution_id, product_id, year, month)
LEFT JOIN sout USING (distribution_id, product_id, year, month)
LEFT JOIN op USING (distribution_id, product_id, year, month)
LEFT JOIN cl USING (distribution_id, product_id, year, month)
"""

STOCK_COVER_DAYS = f"""
WITH {SALES_LINES},{_calendar(STOCK_DAYS)},{STOCK_ROWS},
cl AS (SELECT r.distribution_id, r.product_id, b.year, b.month, b.closing_day, SUM(pcs) AS p
       FROM srows r JOIN bounds b ON r.sd = b.closing_day GROUP BY ALL),
sold AS (SELECT c.distribution_id, c.product_id, c.year, c.month, SUM(l.total_pieces_delivered) AS t
         FROM cl c JOIN lines l ON l.distribution_id = c.distribution_id AND l.product_id = c.product_id
           AND l.is_settled AND l.delivery_date BETWEEN c.closing_day - 29 AND c.closing_day
         GROUP BY ALL)
SELECT cl.distribution_id, cl.product_id, cl.year, cl.month, CAST(cl.p AS BIGINT) AS closing_pieces,
  CAST(sold.t AS DOUBLE) / 30.0 AS avg_daily_pieces,
  CASE WHEN CAST(sold.t AS DOUBLE) / 30.0 > 0 THEN CAST(cl.p AS DOUBLE) / (CAST(sold.t AS DOUBLE) / 30.0) END AS cover_days
FROM cl LEFT JOIN sold USING (distribution_id, product_id, year, month)
"""

PRIMARY_FILL_RATE = f"""
WITH {SALES_LINES},{LEDGER},{DISTRIBUTOR_TARGETS},
r AS (SELECT distribution_id, product_id, CAST(year(invoice_date) AS INTEGER) AS year,
        CAST(month(invoice_date) AS INTEGER) AS month, SUM(total_pieces) AS v FROM ledger GROUP BY ALL),
t AS (SELECT distribution_id, product_id, target_year AS year, target_month AS month, SUM(target_pieces) AS v
      FROM dt GROUP BY ALL),
s AS (SELECT distribution_id, product_id, year, month, SUM(total_pieces_delivered) AS v
      FROM lines WHERE is_settled GROUP BY ALL),
k AS (SELECT distribution_id, product_id, year, month FROM r
      UNION SELECT distribution_id, product_id, year, month FROM t
      UNION SELECT distribution_id, product_id, year, month FROM s)
SELECT k.distribution_id, k.product_id, k.year, k.month, CAST(r.v AS BIGINT) AS received_pieces,
  CAST(t.v AS BIGINT) AS target_pieces, CAST(s.v AS BIGINT) AS sold_pieces,
  CASE WHEN t.v IS NULL OR t.v = 0 THEN 0.0 ELSE CAST(r.v AS DOUBLE) / CAST(t.v AS DOUBLE) END AS fill_vs_target,
  CASE WHEN s.v IS NULL OR s.v = 0 THEN 0.0 ELSE CAST(r.v AS DOUBLE) / CAST(s.v AS DOUBLE) END AS fill_vs_sales
FROM k
LEFT JOIN r ON r.distribution_id IS NOT DISTINCT FROM k.distribution_id AND r.product_id IS NOT DISTINCT FROM k.product_id
  AND r.year IS NOT DISTINCT FROM k.year AND r.month IS NOT DISTINCT FROM k.month
LEFT JOIN t ON t.distribution_id IS NOT DISTINCT FROM k.distribution_id AND t.product_id IS NOT DISTINCT FROM k.product_id
  AND t.year IS NOT DISTINCT FROM k.year AND t.month IS NOT DISTINCT FROM k.month
LEFT JOIN s ON s.distribution_id IS NOT DISTINCT FROM k.distribution_id AND s.product_id IS NOT DISTINCT FROM k.product_id
  AND s.year IS NOT DISTINCT FROM k.year AND s.month IS NOT DISTINCT FROM k.month
"""
