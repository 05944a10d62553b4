"""Fact load jobs.

Without ``lo`` and ``hi`` a load covers every dated row of its source.  Sales and
primary loads rewrite the days that differ from the source, so late and amended
lines arrive and reruns change nothing.  Plans and visits have ids of their own;
their loads append those not yet in the window.  Snapshot
and monthly loads replace whole partitions.  Each job writes to ``target``
(a fresh folder under the session's checkpoint folder when none is given) and
returns the loaded window read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators import facts as FX
from salesgrid.operators import loads as L
from salesgrid.operators.conform import conform, parse_schema
from salesgrid.operators.versions import replace_partitions
from salesgrid.session import work_dir
from salesgrid.sources import Sources, scan_window
from salesgrid.sources.tables import as_date, wall_clock


def _in_window(col: str, lo, hi):
    inside = F.col(col).isNotNull()
    if lo is not None:
        inside &= F.col(col) >= F.lit(as_date(lo))
    if hi is not None:
        inside &= F.col(col) <= F.lit(as_date(hi))
    return inside


def write_sales_window(
    sales_dump: DataFrame,
    product_master: DataFrame,
    target: str,
    lo,
    hi,
    loaded_at: dt.datetime | None = None,
) -> None:
    """Bring the sales fact at ``target``, partitioned by delivery date, in line
    with the window's invoice lines; lines already loaded are skipped."""
    window_rows = scan_window(sales_dump, "delivery_date", lo, hi)
    fact = conform(FX.secondary_sales_fact(window_rows, product_master), FX.SALES_FACT_COLUMNS)
    L.load_changed_days(fact, target, "delivery_date", _in_window("delivery_date", lo, hi), loaded_at)


def load_sales_window(
    spark: SparkSession, source_dir: str, target: str, lo, hi, loaded_at: dt.datetime | None = None
) -> None:
    """Load the window's invoice lines from the source folder."""
    src = Sources(spark, source_dir)
    write_sales_window(src.sales_dump, src.product_master, target, lo, hi, loaded_at)


def secondary_sales_daily_load(
    spark: SparkSession, source_dir: str, lo=None, hi=None, target: str | None = None
) -> DataFrame:
    """Rolling-window load of invoice lines into the sales fact."""
    target = target or work_dir(spark, "fact_secondary_sales")
    load_sales_window(spark, source_dir, target, lo, hi)
    loaded = L.read_table(spark, target, parse_schema(FX.SALES_FACT_COLUMNS)).where(_in_window("delivery_date", lo, hi))
    return conform(loaded, FX.SALES_FACT_COLUMNS)


def primary_orders_daily_load(
    spark: SparkSession, source_dir: str, lo=None, hi=None, target: str | None = None
) -> DataFrame:
    """Load orders and returns created in [lo, hi] into the signed primary
    ledger, partitioned by creation date."""
    target = target or work_dir(spark, "fact_primary_orders")
    src = Sources(spark, source_dir)
    window_rows = scan_window(src.primary_lines, "created_on", lo, hi)
    ledger = conform(FX.primary_ledger(window_rows, src.product_master), FX.PRIMARY_COLUMNS)
    L.load_changed_days(ledger, target, "created_date", _in_window("created_date", lo, hi))
    loaded = L.read_table(spark, target, parse_schema(FX.PRIMARY_COLUMNS)).where(_in_window("created_date", lo, hi))
    return conform(loaded, FX.PRIMARY_COLUMNS)


def primary_ledger_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The primary ledger over every creation date (no window), unwritten."""
    src = Sources(spark, source_dir)
    return conform(FX.primary_ledger(src.primary_lines, src.product_master), FX.PRIMARY_COLUMNS)


def stock_snapshot_daily_load(
    spark: SparkSession, source_dir: str, as_of=None, target: str | None = None
) -> DataFrame:
    """Load snapshots dated from the day before ``as_of`` onward, or all of them
    when it is None, into the daily stock fact, replacing the days the run covers."""
    target = target or work_dir(spark, "fact_stock")
    src = Sources(spark, source_dir)
    start = None if as_of is None else as_date(as_of) - dt.timedelta(days=1)
    covered = _in_window("snapshot_date", start, None)
    rows = src.stock_snapshots.where(
        F.col("snapshot_at").isNotNull() if start is None else F.col("snapshot_at") >= wall_clock(start)
    )
    fact = conform(FX.stock_fact(rows, src.product_master), FX.STOCK_COLUMNS)
    L.overwrite_partitions(fact, target, ["snapshot_date"])
    L.drop_withdrawn_days(fact, target, "snapshot_date", covered)
    loaded = L.read_table(spark, target, parse_schema(FX.STOCK_COLUMNS)).where(covered)
    return conform(loaded, FX.STOCK_COLUMNS)


def stock_fact_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily stock fact over every snapshot date, unwritten."""
    src = Sources(spark, source_dir)
    return conform(FX.stock_fact(src.stock_snapshots, src.product_master), FX.STOCK_COLUMNS)


def target_month(as_of) -> tuple[int, int] | None:
    """(year, month) of the day before ``as_of``: a run on the 1st loads the
    previous month.  None, for every month, when ``as_of`` is None."""
    if as_of is None:
        return None
    d = as_date(as_of) - dt.timedelta(days=1)
    return d.year, d.month


def _month_filter(df: DataFrame, month: tuple[int, int] | None) -> DataFrame:
    if month is None:
        return df.where("target_year is not null and target_month is not null")
    return df.where((F.col("target_year") == month[0]) & (F.col("target_month") == month[1]))


MONTH_KEYS = ("target_year", "target_month")


def _load_months(fact: DataFrame, target: str, month: tuple[int, int] | None) -> DataFrame:
    """Replace one month, or every month, and return what was loaded.  Readers find
    the old version of a month until the new one is complete."""
    return _month_filter(replace_partitions(fact, target, MONTH_KEYS, month and [month]), month)


def booker_targets_monthly_load(
    spark: SparkSession, source_dir: str, as_of="2026-01-01", target: str | None = None
) -> DataFrame:
    """Refresh booker targets for the month containing yesterday, replacing
    that month's partition (an emptied month is removed).  With ``as_of`` None
    every month is refreshed."""
    target = target or work_dir(spark, "fact_booker_targets")
    src = Sources(spark, source_dir)
    month = target_month(as_of)
    rows = FX.booker_targets(_month_filter(src.monthly_targets, month), src.product_master, src.batch_prices)
    fact = conform(FX.booker_target_fact(rows, src.product_master), FX.BOOKER_TARGET_COLUMNS)
    return conform(_load_months(fact, target, month), FX.BOOKER_TARGET_COLUMNS)


def primary_targets_monthly_load(
    spark: SparkSession, source_dir: str, as_of="2026-01-01", target: str | None = None
) -> DataFrame:
    """Refresh distributor targets for yesterday's month with per-day
    figures, replacing that month's partition.  With ``as_of`` None every month
    is refreshed."""
    target = target or work_dir(spark, "fact_primary_targets")
    src = Sources(spark, source_dir)
    month = target_month(as_of)
    rows = FX.distributor_targets(_month_filter(src.monthly_targets, month), src.product_master)
    fact = conform(FX.primary_target_fact(rows, src.product_master), FX.PRIMARY_TARGET_COLUMNS)
    return conform(_load_months(fact, target, month), FX.PRIMARY_TARGET_COLUMNS)


def route_plan_daily_load(
    spark: SparkSession, source_dir: str, lo=None, hi=None, target: str | None = None
) -> DataFrame:
    """Load plans created in [lo, hi] into the route-plan fact, partitioned
    by creation date and keyed on visit date; route ids already loaded are
    skipped."""
    target = target or work_dir(spark, "fact_route_plan")
    src = Sources(spark, source_dir)
    rows = FX.route_plan_fact(scan_window(src.route_plans, "created_on", lo, hi))
    L.load_new_keys(rows, target, "created_date", ["customers_route_id"], _in_window("created_date", lo, hi))
    loaded = L.read_table(spark, target, parse_schema(FX.ROUTE_PLAN_COLUMNS + ", created_date date")).where(_in_window("created_date", lo, hi))
    return conform(loaded, FX.ROUTE_PLAN_COLUMNS)


def failed_visits_daily_load(
    spark: SparkSession, source_dir: str, lo=None, hi=None, target: str | None = None
) -> DataFrame:
    """Load no-sale visits recorded in [lo, hi] into the failed-visit fact,
    partitioned by creation date; visit ids already loaded are skipped."""
    target = target or work_dir(spark, "fact_failed_visits")
    src = Sources(spark, source_dir)
    visits = FX.failed_visit_rows(scan_window(src.visit_log, "visited_at", lo, hi))
    rows = FX.failed_visit_fact(visits)
    L.load_new_keys(rows, target, "created_date", ["visit_id"], _in_window("created_date", lo, hi))
    loaded = L.read_table(spark, target, parse_schema(FX.FAILED_VISIT_COLUMNS + ", created_date date")).where(_in_window("created_date", lo, hi))
    return conform(loaded, FX.FAILED_VISIT_COLUMNS)
