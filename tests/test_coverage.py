import pytest
from pyspark.sql import functions as F

from salesgrid.plans import coverage as jobs
from salesgrid.plans import coverage_sql as sql
from salesgrid.sources import Sources
from tests.compare import assert_same

CASES = [
    (jobs.planned_shops, sql.PLANNED_SHOPS),
    (jobs.unplanned_sale_shops, sql.UNPLANNED_SALE_SHOPS),
    (jobs.unplanned_failed_shops, sql.UNPLANNED_FAILED_SHOPS),
    (jobs.assigned_shops_build, sql.ASSIGNED_SHOPS_BUILD),
    (jobs.assigned_shop_counts, sql.ASSIGNED_SHOP_COUNTS),
    (jobs.productivity_rates, sql.PRODUCTIVITY_RATES),
    (jobs.productivity_monthly_build, sql.PRODUCTIVITY_MONTHLY_BUILD),
    (jobs.coverage_mix, sql.COVERAGE_MIX),
    (jobs.route_compliance, sql.ROUTE_COMPLIANCE),
    (jobs.booker_daily_productivity, sql.BOOKER_DAILY_PRODUCTIVITY),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_brand_filter_shrinks_only_the_numerator(spark, mid_dir):
    brand = spark.read.parquet(f"{mid_dir}/product_master.parquet").first()["brand_title"]
    assert_same(jobs.productivity_rates(spark, mid_dir, brand), mid_dir, sql.productivity_rates_sql(brand))


def test_a_nightly_rebuild_of_touched_months_equals_a_full_one(spark, small_dir, tmp_path):
    """The day before, one outlet was still closed, and the last nights' sales and visits
    weren't there yet."""
    before, lo, hi = str(tmp_path / "before"), "2026-06-28", "2026-06-30"
    now = Sources(spark, small_dir)
    planned = now.route_plans.where("is_route and visit_date < '2025-03-01'")
    opened = planned.join(now.outlets.where("active"), "customer_id").agg(F.min("customer_id")).first()[0]
    kept = {
        "product_master": now.product_master,
        "field_staff": now.field_staff,
        "outlets": now.outlets.withColumn("active", F.col("active") & (F.col("customer_id") != opened)),
        "sales_dump": now.sales_dump.where(f"delivery_date is null or delivery_date not between '{lo}' and '{hi}'"),
        "route_plans": now.route_plans,
        "visit_log": now.visit_log.where(f"visited_at < '{lo}' or visited_at >= '2026-07-01'"),
    }
    for name, rows in kept.items():
        rows.write.parquet(f"{before}/{name}.parquet")
    everything = {r[0] for r in now.route_plans.select(F.date_format("visit_date", "yyyyMM").cast("int")).distinct().collect()}
    for job, statement in ((jobs.assigned_shops_build, sql.ASSIGNED_SHOPS_BUILD), (jobs.productivity_monthly_build, sql.PRODUCTIVITY_MONTHLY_BUILD)):
        path = str(tmp_path / job.__name__)
        job(spark, before, path)
        touched = jobs.touched_months(now, path, lo, hi)
        plans = now.route_plans.where(F.col("customer_id") == opened).select(F.date_format("visit_date", "yyyyMM").cast("int"))
        assert {202606, *(r[0] for r in plans.collect())} <= set(touched)
        assert set(touched) <= everything | {202606, 202607}
        assert_same(job(spark, small_dir, path, lo, hi), small_dir, statement)
        assert jobs.touched_months(now, path, hi, hi)[0] >= 202606  # the outlet is known by now


def test_months_are_read_as_ranges_of_the_bare_column(spark, small_dir):
    src = Sources(spark, small_dir)
    part = src.of_months([202512, 202601, 202604])
    months = {tuple(r) for r in part.sales_dump.select(F.year("delivery_date"), F.month("delivery_date")).distinct().collect()}
    assert months == {(2025, 12), (2026, 1), (2026, 4)}
    plan = part.visit_log.select("visit_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(visited_at" in plan
    assert src.of_months([]).sales_dump.count() == 0
