import datetime as dt

from salesgrid.operators.reports import booker_days
from salesgrid.plans.defaults import period


def _days(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "day date")


def test_default_period_spans_the_months_of_all_recorded_days(spark):
    sales = _days(spark, dt.date(2026, 3, 9), dt.date(2023, 11, 20), None)
    stock = _days(spark, dt.date(2027, 2, 3))
    assert period(None, None, sales, stock) == (dt.date(2023, 11, 1), dt.date(2027, 2, 28))
    assert period("2026-01-05", None, sales) == ("2026-01-05", dt.date(2026, 3, 31))


def test_nothing_recorded_gives_no_days(spark):
    lo, hi = period(None, None, _days(spark))
    staff = spark.createDataFrame([(1, 2)], "staff_id long, distribution_id long")
    assert booker_days(staff, lo, hi).count() == 0
