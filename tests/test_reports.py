import pytest
from pyspark.sql import functions as F

from salesgrid.operators.reports import distinct_rollup, pre_aggregate
from salesgrid.operators.sales import sales_lines
from salesgrid.plans import reports as jobs
from salesgrid.plans import reports_sql as sql
from salesgrid.sources import Sources
from tests.compare import assert_same

CASES = [
    (jobs.outlet_pareto, sql.OUTLET_PARETO),
    (jobs.previous_day_change, sql.PREVIOUS_DAY_CHANGE),
    (jobs.previous_month_change, sql.PREVIOUS_MONTH_CHANGE),
    (jobs.product_mix, sql.PRODUCT_MIX),
    (jobs.booker_activity_grid, sql.BOOKER_ACTIVITY_GRID),
    (jobs.sales_by_dimension_slice, sql.SALES_BY_DIMENSION_SLICE),
    (jobs.sales_by_batch_expiry, sql.SALES_BY_BATCH_EXPIRY),
    (jobs.sales_hierarchy_rollup, sql.SALES_HIERARCHY_ROLLUP),
    (jobs.territory_sales_rollup, sql.TERRITORY_SALES_ROLLUP),
    (jobs.calendar_sales_rollup, sql.CALENDAR_SALES_ROLLUP),
    (jobs.total_outlets, sql.TOTAL_OUTLETS),
    (jobs.booker_scorecard, sql.BOOKER_SCORECARD),
    (jobs.booker_month_performance, sql.BOOKER_MONTH_PERFORMANCE),
    (jobs.salesman_van_delivery, sql.SALESMAN_VAN_DELIVERY),
    (jobs.return_rate_by_outlet, sql.RETURN_RATE_BY_OUTLET),
    (jobs.booker_daily_scorecard, sql.BOOKER_DAILY_SCORECARD),
    (jobs.sales_report_table, sql.SALES_REPORT_TABLE),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_rollup_counts_each_outlet_once_a_level(spark):
    lines = [  # category, brand, outlet, amount, whether it is a sale
        ("A", "x", 1, 10, True), ("A", "x", 1, 10, True), ("A", "y", 1, 5, True), ("B", "x", 1, 1, True),
        ("A", "y", 2, 7, False), ("B", "x", 2, 2, True), ("B", None, 2, 3, True), (None, None, 2, 4, None),
        (None, None, 3, None, True), ("A", "x", None, 8, True), ("C", "z", None, None, None),
    ]
    levels = ["category", "brand"]
    df = spark.createDataFrame(lines, "category string, brand string, outlet long, net_amount long, is_sales boolean")
    found = distinct_rollup(pre_aggregate(df, levels, "outlet"), levels, "outlet", "outlets")
    assert found.columns == [*levels, "value", "outlets", "level"]
    groups = {}
    for category, brand, outlet, amount, sale in lines:
        for key in ((None, None, 0), (category, None, 1), (category, brand, 2)):
            amounts, outlets = groups.setdefault(key, ([], set()))
            amounts += [] if amount is None else [amount]
            outlets |= {outlet} if sale and outlet is not None else set()
    expected = {key: (sum(amounts) if amounts else None, len(outlets)) for key, (amounts, outlets) in groups.items()}
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {(r.category, r.brand, r.level): (r.value, r.outlets) for r in rows} == expected
    none = distinct_rollup(pre_aggregate(df.limit(0), levels, "outlet"), levels, "outlet", "outlets")
    assert none.collect() == []


def test_approx_outlet_reach_is_close_to_exact(spark, mid_dir):
    approx = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_outlet_reach(spark, mid_dir).collect()}
    from tests.compare import rows_of_sql
    from salesgrid.plans.sales_measures_sql import SALES_LINES

    _, exact = rows_of_sql(
        mid_dir,
        f"WITH {SALES_LINES} SELECT distribution_id, year, month, COUNT(DISTINCT customer_id) FROM lines "
        "WHERE is_settled AND is_sales GROUP BY ALL",
    )
    exact = {(r[0], r[1], r[2]): r[3] for r in exact}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n)


def test_the_wide_table_keeps_every_line_and_amount(spark, mid_dir):
    wide = jobs.sales_report_table(spark, mid_dir)
    src = Sources(spark, mid_dir)
    total = [F.count(F.lit(1)), F.sum("net_amount")]
    assert wide.agg(*total).first() == sales_lines(src.sales_dump, src.product_master).agg(*total).first()
