import datetime as dt
import math

import pytest

from salesgrid.operators import visits as V
from salesgrid.plans import visits as jobs
from salesgrid.plans import visits_sql as sql
from tests.compare import assert_same

CASES = [
    (jobs.market_time, sql.MARKET_TIME),
    (jobs.idle_time, sql.IDLE_TIME),
    (jobs.gps_distance, sql.GPS_DISTANCE),
    (jobs.compliance_flags, sql.COMPLIANCE_FLAGS),
    (jobs.booker_day_travel, sql.BOOKER_DAY_TRAVEL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def _visits(spark, rows):
    schema = "visit_id long, order_booker_id long, customer_id long, visited_at timestamp_ntz, latitude string, longitude string"
    return V.unique_visits(spark.createDataFrame(rows, schema))


def test_one_day_of_visits(spark):
    day = dt.datetime(2026, 2, 3)
    times = [(9, 0), (9, 20), (10, 30), (17, 0)]
    rows = [(i, 1, 10, day.replace(hour=h, minute=m), "0", "0") for i, (h, m) in enumerate(times)]
    rows.append((0, 1, 10, day.replace(hour=9), "0", "0"))  # a resent copy of the first visit
    visits = _visits(spark, rows)
    mt = V.market_time(visits).first()
    assert mt.visits == 4
    assert mt.median_seconds == pytest.approx(35_700.0)
    assert mt.span_minutes == pytest.approx(480.0)
    assert V.idle_time(visits).first().idle_minutes == pytest.approx(400.0)


def test_distance_and_invalid_coordinates(spark):
    outlets = spark.createDataFrame(
        [(10, "0", "0.001"), (11, "NaN", "0"), (12, " ", "0")], "customer_id long, latitude string, longitude string"
    )
    when = dt.datetime(2026, 2, 3, 10)
    visits = _visits(
        spark, [(1, 1, 10, when, "0", "0"), (2, 1, 11, when, "0", "0"), (3, 1, 12, when, "0", "0"), (4, 1, 99, when, "0", "0")]
    )
    got = {r.visit_id: r.distance_m for r in V.with_distance(visits, outlets).collect()}
    assert got[1] == pytest.approx(111.195, abs=1e-3)
    assert got[2] is None and got[3] is None and got[4] is None
    flags = V.compliance_flags(V.with_distance(visits, outlets)).first()
    assert flags.distance_breach and flags.flagged and not flags.time_breach
    assert flags.compliant_visits == 3


def test_approx_quantiles_stay_within_rank_error(spark, mid_dir):
    visits = V.unique_visits(spark.read.parquet(f"{mid_dir}/visit_log.parquet"))
    approx = {(r.order_booker_id, r.year, r.month): r for r in V.approx_visit_time_quantiles(visits).collect()}
    groups = {}
    for r in visits.select("order_booker_id", "visited_at", "clock_s").collect():
        groups.setdefault((r.order_booker_id, r.visited_at.year, r.visited_at.month), []).append(r.clock_s)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.visits == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.1, row.p10_s), (0.5, row.p50_s), (0.9, row.p90_s)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (key, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (key, q)


def test_travel_between_consecutive_visits(spark):
    schema = (
        "visit_id long, order_booker_id long, customer_id long, customers_route_id long, visited_at timestamp_ntz, "
        "latitude string, longitude string"
    )
    day = dt.datetime(2026, 2, 3)
    rows = [
        (1, 1, 10, 5, day.replace(hour=9), "0", "0"),
        (2, 1, 11, None, day.replace(hour=10), "0", "0.001"),
        (3, 1, 12, None, day.replace(hour=11), "NaN", "0"),  # an invalid point adds no distance
        (2, 1, 11, None, day.replace(hour=10), "0", "0.001"),  # a resent copy
    ]
    got = V.booker_day_travel(V.unique_visits(spark.createDataFrame(rows, schema))).first()
    assert got.travel_m == pytest.approx(111.195, abs=1e-3)
    assert (got.visits, got.planned_share) == (3, pytest.approx(1 / 3))
