"""Target measures: prorating month-grain plans onto days and date
selections, and achievement against delivered or received tons.

Targets are planned per month.  A day-level selection reaches them through
the months it touches: each month is counted once per group, and per-day
figures divide the monthly sum by the days of the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import safe_div
from salesgrid.operators.slicing import full_join

DIST_MONTH = ("distribution_id", "year", "month")


def monthly_sums(targets: DataFrame) -> DataFrame:
    """Tons, pieces and value per distributor and month, NULLs skipped."""
    return (
        targets.withColumnsRenamed({"target_year": "year", "target_month": "month"})
        .groupBy(*DIST_MONTH)
        .agg(
            F.sum("target_tonnage").alias("tons"),
            F.sum("target_pieces").alias("pieces"),
            F.sum("target_value").alias("value"),
        )
    )


def targets_by_day(targets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each selected calendar day of a distributor's targeted months with the
    monthly sums divided by the days of the month."""
    sums = monthly_sums(targets)
    days = calendar.select("date", "year", "month")
    per = F.dayofmonth(F.last_day(F.col("date"))).cast("double")
    return sums.join(days, ["year", "month"], "inner").select(
        "distribution_id",
        "date",
        (F.col("tons").cast("double") / per).alias("target_tons"),
        (F.col("pieces").cast("double") / per).alias("target_pieces"),
        (F.col("value").cast("double") / per).alias("target_value"),
    )


def target_for_selected_days(targets: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly target tons scaled to the share of the month's days selected;
    a fully selected month keeps its whole target."""
    sums = monthly_sums(targets).join(months, ["year", "month"], "inner")
    sel, days = F.col("selected_days"), F.col("days_in_month")
    tons = F.col("tons").cast("double")
    return sums.select(
        *DIST_MONTH,
        sel.alias("selected_days"),
        days.alias("days_in_month"),
        tons.alias("monthly_tons"),
        F.when(sel < days, tons * sel / days).otherwise(tons).alias("target_tons_selected"),
    )


def targets_for_selection(targets: DataFrame, months: DataFrame) -> DataFrame:
    """Targets of every month a selection touches, each month counted once
    per distributor however many of its days are selected."""
    sums = monthly_sums(targets).join(months.select("year", "month"), ["year", "month"], "inner")
    return sums.groupBy("distribution_id").agg(
        F.count("*").cast("int").alias("months"),
        F.sum("tons").cast("double").alias("target_tons"),
        F.sum("pieces").cast("double").alias("target_pieces"),
        F.sum("value").cast("double").alias("target_value"),
    )


def achievement(actual: DataFrame, target: DataFrame, actual_col: str, target_col: str) -> DataFrame:
    """Actual over target per distributor and month, as a fraction: 0 when
    the target is 0 or NULL, NULL when the actual is NULL."""
    both = full_join(actual, target, DIST_MONTH)
    return both.select(
        *DIST_MONTH,
        F.col(actual_col),
        F.col(target_col),
        safe_div(F.col(actual_col), F.col(target_col)).alias("achievement"),
    )
