import pytest

from salesgrid.plans import targets_and_stock as jobs
from salesgrid.plans import targets_and_stock_sql as sql
from tests.compare import assert_same

CASES = [
    (jobs.booker_target_by_grain, sql.BOOKER_TARGET_BY_GRAIN),
    (jobs.primary_target_by_grain, sql.PRIMARY_TARGET_BY_GRAIN),
    (jobs.target_for_selected_days, sql.TARGET_FOR_SELECTED_DAYS),
    (jobs.targets_for_date_selection, sql.TARGETS_FOR_DATE_SELECTION),
    (jobs.secondary_achievement, sql.SECONDARY_ACHIEVEMENT),
    (jobs.primary_achievement, sql.PRIMARY_ACHIEVEMENT),
    (jobs.primary_totals, sql.PRIMARY_TOTALS),
    (jobs.closing_stock, sql.CLOSING_STOCK),
    (jobs.opening_stock, sql.OPENING_STOCK),
    (jobs.stock_valuation, sql.STOCK_VALUATION),
    (jobs.distributor_month_drill_across, sql.DISTRIBUTOR_MONTH_DRILL_ACROSS),
    (jobs.primary_secondary_drift, sql.PRIMARY_SECONDARY_DRIFT),
    (jobs.stock_cover_days, sql.STOCK_COVER_DAYS),
    (jobs.primary_fill_rate, sql.PRIMARY_FILL_RATE),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)
