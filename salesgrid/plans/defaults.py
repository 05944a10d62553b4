"""The period of jobs that are run without one: the whole months from the first
to the last day that their sources record."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.sources import Sources


def sales_days(src: Sources) -> DataFrame:
    return src.sales_dump.select("delivery_date")


def stock_days(src: Sources) -> DataFrame:
    return src.stock_snapshots.select(F.to_date("snapshot_at"))


def target_days(src: Sources) -> DataFrame:
    months = src.monthly_targets.where("target_month between 1 and 12")
    return months.select(F.make_date("target_year", "target_month", F.lit(1)))


def period(lo, hi, *days: DataFrame) -> tuple:
    """``lo`` and ``hi``; one that is None is taken from ``days``, frames of one
    date column.  Without any recorded day the period is empty."""
    if lo is not None and hi is not None:
        return lo, hi
    recorded = reduce(DataFrame.unionAll, [d.toDF("day") for d in days])
    first, last = recorded.agg(F.trunc(F.min("day"), "MM"), F.last_day(F.max("day"))).first()
    if first is None:
        return dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    return (first if lo is None else lo), (last if hi is None else hi)
