import pytest
from pyspark.sql import functions as F

from salesgrid.operators.references import missing_members
from salesgrid.plans import calendar, calendar_sql
from salesgrid.plans import dimensions as jobs
from salesgrid.plans import dimensions_sql as sql
from tests.compare import assert_same

CASES = [
    (jobs.dim_product_refresh, sql.DIM_PRODUCT_REFRESH),
    (jobs.dim_batch_refresh, sql.DIM_BATCH_REFRESH),
    (jobs.dim_outlet_refresh, sql.DIM_OUTLET_REFRESH),
    (jobs.dim_distributor_refresh, sql.DIM_DISTRIBUTOR_REFRESH),
    (jobs.dim_booker_refresh, sql.DIM_BOOKER_REFRESH),
    (jobs.dim_salesman_refresh, sql.DIM_SALESMAN_REFRESH),
    (jobs.dim_van_refresh, sql.DIM_VAN_REFRESH),
    (jobs.booker_salesman_link, sql.BOOKER_SALESMAN_LINK),
    (jobs.batch_key_attach, sql.BATCH_KEY_ATTACH),
    (jobs.warehouse_key_audit, sql.WAREHOUSE_KEY_AUDIT),
    (jobs.dimension_orphan_audit, sql.DIMENSION_ORPHAN_AUDIT),
    (calendar.dim_date_build, calendar_sql.DIM_DATE_BUILD),
    (calendar.dim_month_build, calendar_sql.DIM_MONTH_BUILD),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_ids_without_a_member_are_counted_once_for_each_column(spark):
    # Invented sales and targets: product 9 and the NULL van have no member.
    sales = spark.createDataFrame([(1, 5), (9, 5), (9, None), (9, None)], "product_id int, van_id long")
    targets = spark.createDataFrame([(9, "a"), (8, "b")], "product_id long, level string")
    found = missing_members(
        {
            "sales": (sales, {"product_id": "product", "van_id": "van"}),
            "targets": (targets, {"product_id": ("product", F.col("level") == "a")}),
        },
        {"product": spark.createDataFrame([(1,), (1,)], "id long"), "van": spark.createDataFrame([(5,)], "id long")},
    )
    assert {(r.table_name, r.column_name, r.missing_id, r.row_count) for r in found.collect()} == {
        ("sales", "product_id", 9, 3), ("sales", "van_id", None, 2), ("targets", "product_id", 9, 1)
    }


def test_the_calendar_replaces_an_older_one_and_gives_the_months(spark, small_dir, tmp_path):
    path = str(tmp_path / "calendar")
    built = calendar.dim_date_build(spark, small_dir, path)
    again = calendar.dim_date_build(spark, small_dir, path)
    assert again.count() == built.count()
    months = calendar.dim_month_build(spark, small_dir, calendar_path=path)
    assert {r[0] for r in months.select("date_target_key").collect()} == {r[0] for r in built.select("date_target_key").collect()}
