"""Results must not depend on the session time zone: source times are
wall-clock values without a zone."""

import pytest

from salesgrid.plans import loads, loads_sql, targets_and_stock, targets_and_stock_sql, visits, visits_sql
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job,statement",
    [
        (targets_and_stock.closing_stock, targets_and_stock_sql.CLOSING_STOCK),
        (visits.compliance_flags, visits_sql.COMPLIANCE_FLAGS),
        (loads.route_plan_daily_load, loads_sql.ROUTE_PLAN_DAILY_LOAD),
    ],
    ids=["closing_stock", "compliance_flags", "route_plan_daily_load"],
)
def test_same_results_in_another_time_zone(spark, small_dir, job, statement):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Karachi")
    try:
        assert_same(job(spark, small_dir), small_dir, statement)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
