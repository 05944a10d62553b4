"""Physical-plan checks: no Python evaluation, date windows reach the scan,
only needed columns are read, and dimensions join without a shuffle of the
lines when they are small."""

import pytest

from salesgrid.plans import coverage, loads, reports, sales_measures, targets_and_stock, visits
from salesgrid.sources import Sources, scan_window


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        sales_measures.delivered_sales,
        sales_measures.productive_counts,
        coverage.productivity_rates,
        targets_and_stock.closing_stock,
        targets_and_stock.stock_valuation,
        reports.outlet_pareto,
        reports.booker_scorecard,
        visits.compliance_flags,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_window_filter_reaches_the_scan(spark, small_dir):
    src = Sources(spark, small_dir)
    plan = _plan(scan_window(src.sales_dump, "delivery_date", "2026-01-01", "2026-01-31").select("invoice_code"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(delivery_date), GreaterThanOrEqual(delivery_date" in scan
    assert "ReadSchema: struct<invoice_code:string,delivery_date:date>" in scan


def test_measures_read_only_their_columns(spark, small_dir):
    plan = _plan(sales_measures.tax_amount(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_dump" in line][0]
    assert "gst_rate" not in scan and "route_name" not in scan and "total_tax" in scan


def test_small_product_dimension_is_broadcast(spark, small_dir):
    plan = _plan(sales_measures.delivered_sales(spark, small_dir))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "job", [reports.sales_hierarchy_rollup, reports.calendar_sales_rollup], ids=lambda j: j.__name__
)
def test_rollups_do_not_shuffle_distinct_values_for_each_level(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "grouping_id" in line]
    assert shuffles and not any("customer_id" in line or "invoice_code" in line for line in shuffles)


def test_loads_partition_the_fact_by_day(spark, small_dir, tmp_path):
    target = str(tmp_path / "fact")
    loads.secondary_sales_daily_load(spark, small_dir, "2026-01-01", "2026-01-31", target)
    plan = _plan(loads.secondary_sales_daily_load(spark, small_dir, "2026-01-10", "2026-01-12", target))
    assert "PartitionFilters: [isnotnull(delivery_date" in plan
