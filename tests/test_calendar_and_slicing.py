import datetime as dt

from pyspark.sql import functions as F

from salesgrid.operators.calendar import dim_date, dim_month, selected_months
from salesgrid.operators.slicing import drill_across, slice_fact


def test_calendar_attributes(spark):
    cal = {r.date: r for r in dim_date(spark, "2025-12-29", "2026-02-14").collect()}
    assert len(cal) == 48 and len(cal[dt.date(2026, 2, 14)]) == 15
    sat = cal[dt.date(2026, 2, 14)]
    assert (sat.date_key, sat.sale_month, sat.date_target_key) == ("14022026", "202602", "022026")
    assert (sat.week_no, sat.week_name, sat.year_week, sat.is_weekend) == (7, "Week 7", "2026-W07", True)
    assert (sat.day_name, sat.month_name, sat.month_short_name, sat.quarter_name) == ("Saturday", "February", "Feb", "Q1")
    monday = cal[dt.date(2025, 12, 29)]
    assert (monday.year_week, monday.is_weekend) == ("2026-W01", False)
    months = sorted((r.year, r.month) for r in dim_month(dim_date(spark, "2025-12-29", "2026-02-14")).collect())
    assert months == [(2025, 12), (2026, 1), (2026, 2)]
    sel = {(r.year, r.month): (r.selected_days, r.days_in_month) for r in selected_months(spark, "2025-12-29", "2026-02-14").collect()}
    assert sel == {(2025, 12): (3, 31), (2026, 1): (31, 31), (2026, 2): (14, 28)}


def test_slice_keeps_unmatched_keys_under_null_labels(spark):
    # Invented fact and dimension rows for the test.
    fact = spark.createDataFrame([(1, 10, 5.0), (2, 11, 7.0), (3, None, 1.0), (4, 99, 2.0)], "line long, van_id long, v double")
    vans = spark.createDataFrame([(10, "Truck"), (11, None)], "van_id long, vehicle_type string")
    keep = spark.createDataFrame([(1,), (2,), (3,), (4,)], "line long")
    out = {r.line: r.vehicle_type for r in slice_fact(fact, labels=[(vans, "van_id", ["vehicle_type"])], filters=[(keep, "line")]).collect()}
    assert out == {1: "Truck", 2: None, 3: None, 4: None}


def test_drill_across_lines_up_measures_without_multiplying(spark):
    a = spark.createDataFrame([(1, 2026, 1, 5.0), (1, 2026, 2, 6.0)], "d long, y int, m int, sales double")
    b = spark.createDataFrame([(1, 2026, 2, 9.0), (2, 2026, 2, 1.0)], "d long, y int, m int, target double")
    got = {(r.d, r.m): (r.sales, r.target) for r in drill_across([a, b], ["d", "y", "m"]).collect()}
    assert got == {(1, 1): (5.0, None), (1, 2): (6.0, 9.0), (2, 2): (None, 1.0)}
    assert drill_across([a, b], ["d", "y", "m"]).agg(F.sum("sales")).first()[0] == 11.0
