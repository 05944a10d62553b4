"""Reference SQL for the visit-log jobs."""

VISITS = """
v AS (SELECT DISTINCT ON (visit_id) *, CAST(visited_at AS DATE) AS date,
        epoch_us(visited_at) / 1e6 - epoch_us(CAST(CAST(visited_at AS DATE) AS TIMESTAMP)) / 1e6 AS clock_s
      FROM visit_log)"""

# Valid coordinate: trimmed text parses as a finite number within range.
COORDS = """
o AS (SELECT customer_id,
        CASE WHEN isfinite(TRY_CAST(trim(latitude) AS DOUBLE)) AND TRY_CAST(trim(latitude) AS DOUBLE) BETWEEN -90 AND 90
             THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS olat,
        CASE WHEN isfinite(TRY_CAST(trim(longitude) AS DOUBLE)) AND TRY_CAST(trim(longitude) AS DOUBLE) BETWEEN -180 AND 180
             THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS olon
      FROM outlets),
vd AS (SELECT v.*,
        CASE WHEN isfinite(TRY_CAST(trim(v.latitude) AS DOUBLE)) AND TRY_CAST(trim(v.latitude) AS DOUBLE) BETWEEN -90 AND 90
             THEN TRY_CAST(trim(v.latitude) AS DOUBLE) END AS vlat,
        CASE WHEN isfinite(TRY_CAST(trim(v.longitude) AS DOUBLE)) AND TRY_CAST(trim(v.longitude) AS DOUBLE) BETWEEN -180 AND 180
             THEN TRY_CAST(trim(v.longitude) AS DOUBLE) END AS vlon,
        o.olat, o.olon
      FROM v LEFT JOIN o ON o.customer_id = v.customer_id),
dist0 AS (SELECT *,
        pow(sin((radians(olat) - radians(vlat)) / 2), 2)
          + cos(radians(vlat)) * cos(radians(olat)) * pow(sin((radians(olon) - radians(vlon)) / 2), 2) AS hav
      FROM vd),
dist AS (SELECT *, 2 * 6371000.0 * asin(sqrt(CASE WHEN hav > 1.0 THEN 1.0 ELSE hav END)) AS distance_m FROM dist0)"""

MARKET_TIME = f"""
WITH {VISITS}
SELECT order_booker_id, date, COUNT(*) AS visits, MIN(visited_at) AS first_visit, MAX(visited_at) AS last_visit,
  (epoch_us(MAX(visited_at)) - epoch_us(MIN(visited_at))) / 6e7 AS span_minutes,
  median(clock_s) AS median_seconds
FROM v GROUP BY order_booker_id, date
"""

IDLE_TIME = f"""
WITH {VISITS},
g AS (SELECT order_booker_id, date,
        (epoch_us(visited_at) - epoch_us(lag(visited_at) OVER (PARTITION BY order_booker_id, date ORDER BY visited_at))) / 1e6 AS gap
      FROM v)
SELECT order_booker_id, date, coalesce(SUM(greatest(0.0, gap - 1800.0)), 0.0) / 60.0 AS idle_minutes
FROM g GROUP BY order_booker_id, date
"""

GPS_DISTANCE = f"""
WITH {VISITS},{COORDS}
SELECT visit_id, order_booker_id, customer_id, date, distance_m FROM dist
"""

COMPLIANCE_FLAGS = f"""
WITH {VISITS},{COORDS},
f AS (SELECT *, coalesce(distance_m > 100.0, false) AS far, (clock_s < 32400.0 OR clock_s >= 64800.0) AS off FROM dist)
SELECT order_booker_id, date, COUNT(*) AS visits, COUNT(*) FILTER (WHERE NOT far AND NOT off) AS compliant_visits,
  bool_or(far) AS distance_breach, bool_or(off) AS time_breach, bool_or(far) OR bool_or(off) AS flagged
FROM f GROUP BY order_booker_id, date
"""

BOOKER_DAY_TRAVEL = f"""
WITH {VISITS},
p AS (SELECT *,
        CASE WHEN isfinite(TRY_CAST(trim(latitude) AS DOUBLE)) AND TRY_CAST(trim(latitude) AS DOUBLE) BETWEEN -90 AND 90
             THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS la,
        CASE WHEN isfinite(TRY_CAST(trim(longitude) AS DOUBLE)) AND TRY_CAST(trim(longitude) AS DOUBLE) BETWEEN -180 AND 180
             THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lo
      FROM v),
h AS (SELECT *,
        lag(la) OVER (PARTITION BY order_booker_id, date ORDER BY visited_at, visit_id) AS pla,
        lag(lo) OVER (PARTITION BY order_booker_id, date ORDER BY visited_at, visit_id) AS plo
      FROM p),
k AS (SELECT *, pow(sin((radians(la) - radians(pla)) / 2), 2)
          + cos(radians(pla)) * cos(radians(la)) * pow(sin((radians(lo) - radians(plo)) / 2), 2) AS hav FROM h)
SELECT order_booker_id, date,
  coalesce(SUM(2 * 6371000.0 * asin(sqrt(CASE WHEN hav > 1.0 THEN 1.0 ELSE hav END))), 0.0) AS travel_m,
  COUNT(*) AS visits, COUNT(*) FILTER (WHERE customers_route_id IS NOT NULL) / COUNT(*) AS planned_share
FROM k GROUP BY order_booker_id, date
"""
