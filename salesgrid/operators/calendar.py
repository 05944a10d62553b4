"""Calendar dimensions generated by Spark from a date range.

The calendar is the frame for every date-sliced measure: stock and target
date bounds come from the selected calendar days, never from fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions import day_key, month_key
from salesgrid.sources.tables import as_date


def dim_date(spark: SparkSession, lo, hi) -> DataFrame:
    """One row per day in [lo, hi] with 15 calendar attributes: ISO weeks,
    Saturday and Sunday as the weekend, sale month ``yyyyMM``, week name
    ``Week n`` and year-week ``2026-W07``."""
    lo_d, hi_d = as_date(lo), as_date(hi)
    days = (hi_d - lo_d).days + 1
    d = F.col("date")
    iso_year = F.expr("extract(YEAROFWEEK FROM date)")
    return (
        spark.range(max(days, 0))
        .select(F.date_add(F.lit(lo_d), F.col("id").cast("int")).alias("date"))
        .select(
            day_key(d).alias("date_key"),
            d,
            F.date_format(d, "yyyyMM").alias("sale_month"),
            month_key(d).alias("date_target_key"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "MMM").alias("month_short_name"),
            F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.concat(F.lit("Week "), F.weekofyear(d).cast("string")).alias("week_name"),
            F.concat(iso_year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0")).alias(
                "year_week"
            ),
            F.weekofyear(d).alias("week_no"),
            F.dayofmonth(d).alias("day"),
            F.month(d).alias("month"),
            F.year(d).alias("year"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        )
    )


def dim_month(calendar: DataFrame) -> DataFrame:
    """One row per month of a calendar, keyed ``MMyyyy``."""
    return calendar.select("month", "year", "sale_month", "date_target_key").distinct()


def selected_months(spark: SparkSession, lo, hi) -> DataFrame:
    """Each month with a day in [lo, hi]: its first and last selected day,
    the number of selected days and the days of the whole month."""
    cal = dim_date(spark, lo, hi)
    return cal.groupBy("year", "month").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("*").cast("int").alias("selected_days"),
        F.dayofmonth(F.last_day(F.min("date"))).alias("days_in_month"),
    )
