"""The nightly warehouse refresh: one entry point per run date.

Steps run in order: every dimension is rebuilt, every fact loads its window
(sales, routes and failed visits the days up to yesterday, primary orders by
creation date, stock from yesterday onward, targets for yesterday's month; a
first run takes all stock and every target month), then the months of coverage
and productivity that the window touches are rebuilt.  Each step is idempotent on its
own, and a run log in the warehouse records finished steps, so a run that
stopped resumes at the first unfinished step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators import loads as L
from salesgrid.plans import coverage, dimensions, loads
from salesgrid.session import work_dir
from salesgrid.sources import Sources
from salesgrid.sources.tables import as_date

RUN_LOG = "run_date date, step string, table_path string, row_count bigint, finished_at timestamp_ntz"


def refresh_steps(as_of: dt.date, lo: dt.date | None) -> list[tuple[str, Callable[[SparkSession, str, str], DataFrame]]]:
    """The ordered (step, job) list of one run; each job writes one table.
    Without ``lo`` the whole history is loaded."""
    hi = as_of - dt.timedelta(days=1)
    since = None if lo is None else as_of
    return [
        ("dim_product", lambda s, d, t: dimensions.dim_product_refresh(s, d, t)),
        ("dim_batch", lambda s, d, t: dimensions.dim_batch_refresh(s, d, t)),
        ("dim_outlet", lambda s, d, t: dimensions.dim_outlet_refresh(s, d, t)),
        ("dim_distributor", lambda s, d, t: dimensions.dim_distributor_refresh(s, d, t)),
        ("dim_booker", lambda s, d, t: dimensions.dim_booker_refresh(s, d, t)),
        ("dim_salesman", lambda s, d, t: dimensions.dim_salesman_refresh(s, d, t)),
        ("dim_van", lambda s, d, t: dimensions.dim_van_refresh(s, d, t)),
        ("fact_secondary_sales", lambda s, d, t: loads.secondary_sales_daily_load(s, d, lo, hi, t)),
        ("fact_primary_orders", lambda s, d, t: loads.primary_orders_daily_load(s, d, lo, hi, t)),
        ("fact_stock", lambda s, d, t: loads.stock_snapshot_daily_load(s, d, since, t)),
        ("fact_booker_targets", lambda s, d, t: loads.booker_targets_monthly_load(s, d, since, t)),
        ("fact_primary_targets", lambda s, d, t: loads.primary_targets_monthly_load(s, d, since, t)),
        ("fact_route_plan", lambda s, d, t: loads.route_plan_daily_load(s, d, lo, hi, t)),
        ("fact_failed_visits", lambda s, d, t: loads.failed_visits_daily_load(s, d, lo, hi, t)),
        ("assigned_shops", lambda s, d, t: coverage.assigned_shops_build(s, d, t, lo, hi)),
        ("fact_productivity", lambda s, d, t: coverage.productivity_monthly_build(s, d, t, lo, hi)),
    ]


def run_refresh(
    spark: SparkSession, source_dir: str, warehouse: str, as_of, lookback_days: int | None = 7
) -> DataFrame:
    """Refresh the warehouse at ``warehouse`` for run date ``as_of``.

    ``lookback_days`` sets the rolling window of the windowed loads; ``None``
    loads the whole history (a first, back-filling run).  Returns the run's
    log: one row per step with the rows the step's table now holds for its
    window.
    """
    as_of_d = as_date(as_of)
    lo = None if lookback_days is None else as_of_d - dt.timedelta(days=lookback_days)
    base = warehouse.rstrip("/")
    log_path = f"{base}/_run_log"
    done = set()
    if L.table_exists(spark, log_path):
        done = {
            r.step
            for r in L.read_table(spark, log_path).where(F.col("run_date") == F.lit(as_of_d)).select("step").collect()
        }
    for step, job in refresh_steps(as_of_d, lo):
        if step in done:
            continue
        table = f"{base}/{step}"
        rows = job(spark, source_dir, table).count()
        entry = spark.createDataFrame(
            [(as_of_d, step, table, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))], RUN_LOG
        )
        entry.write.mode("append").parquet(log_path)
    return L.read_table(spark, log_path).where(F.col("run_date") == F.lit(as_of_d))


def day_after_last(src: Sources) -> dt.date:
    """The day after the last delivery, order, plan or visit on record; today without any."""
    recorded = [("sales_dump", "delivery_date"), ("primary_lines", "created_on"), ("route_plans", "created_on"), ("visit_log", "visited_at")]
    days = [src.table(name).agg(F.max(F.to_date(day)).alias("day")) for name, day in recorded]
    last = reduce(DataFrame.unionAll, days).agg(F.max("day")).first()[0]
    return dt.date.today() if last is None else last + dt.timedelta(days=1)


def nightly_warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of=None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Run the nightly refresh; by default a first run that back-fills the
    whole history into a fresh warehouse folder.  Without ``as_of`` the run date is
    the day after the last one that the sources record."""
    warehouse = warehouse or work_dir(spark, "warehouse")
    as_of = as_of or day_after_last(Sources(spark, source_dir))
    return run_refresh(spark, source_dir, warehouse, as_of, lookback_days)
