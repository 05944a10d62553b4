import pytest

from salesgrid.plans import sales_measures as jobs
from salesgrid.plans import sales_measures_sql as sql
from tests.compare import assert_same

CASES = [
    (jobs.booked_vs_delivered_monthly, sql.BOOKED_VS_DELIVERED_MONTHLY),
    (jobs.delivered_sales, sql.DELIVERED_SALES),
    (jobs.gross_and_net_amounts, sql.GROSS_AND_NET_AMOUNTS),
    (jobs.secondary_components, sql.SECONDARY_COMPONENTS),
    (jobs.tax_amount, sql.TAX_AMOUNT),
    (jobs.discount_totals, sql.DISCOUNT_TOTALS),
    (jobs.productive_counts, sql.PRODUCTIVE_COUNTS),
    (jobs.sku_ratios, sql.SKU_RATIOS),
    (jobs.outlets_by_route_plan, sql.OUTLETS_BY_ROUTE_PLAN),
    (jobs.drop_size, sql.DROP_SIZE),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)
