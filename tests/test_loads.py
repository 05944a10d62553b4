import pytest

from salesgrid.plans import loads as jobs
from salesgrid.plans import loads_sql as sql
from tests.compare import assert_same

CASES = [
    (jobs.secondary_sales_daily_load, sql.SECONDARY_SALES_DAILY_LOAD),
    (jobs.primary_orders_daily_load, sql.PRIMARY_ORDERS_DAILY_LOAD),
    (jobs.stock_snapshot_daily_load, sql.STOCK_SNAPSHOT_DAILY_LOAD),
    (jobs.booker_targets_monthly_load, sql.BOOKER_TARGETS_MONTHLY_LOAD),
    (jobs.primary_targets_monthly_load, sql.PRIMARY_TARGETS_MONTHLY_LOAD),
    (jobs.route_plan_daily_load, sql.ROUTE_PLAN_DAILY_LOAD),
    (jobs.failed_visits_daily_load, sql.FAILED_VISITS_DAILY_LOAD),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_rerun_adds_nothing(spark, small_dir, tmp_path, job):
    target = str(tmp_path / "t")
    first = sorted(map(tuple, job(spark, small_dir, target=target).collect()), key=repr)
    second = sorted(map(tuple, job(spark, small_dir, target=target).collect()), key=repr)
    assert first == second
