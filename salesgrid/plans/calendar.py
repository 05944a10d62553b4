"""The calendar dimensions, built for the whole span of the loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators import calendar as K
from salesgrid.operators import facts as FX
from salesgrid.operators.conform import conform, parse_schema
from salesgrid.operators.versions import read_current, replace_table
from salesgrid.plans.defaults import period
from salesgrid.session import work_dir
from salesgrid.sources import Sources

DIM_DATE = (
    "date_key string, date date, week_no int, day int, month int, year int, sale_month string, "
    "date_target_key string, month_name string, month_short_name string, quarter_name string, day_name string, "
    "is_weekend boolean, week_name string, year_week string"
)
DIM_MONTH = "month int, year int, sale_month string, date_target_key string"


def fact_days(src: Sources) -> list[DataFrame]:
    """The dates of every fact, as its load would keep them: one column each, before
    any grouping, so that finding the first and last takes a single light pass."""
    known = src.product_master.select("product_id")
    targets = src.monthly_targets.where("target_month between 1 and 12")
    month = F.make_date("target_year", "target_month", F.lit(1))
    dated = [
        src.sales_dump.join(known, "product_id", "left_semi").select("delivery_date"),
        FX.counted_primary_lines(src.primary_lines.where("created_on is not null"), known).select("invoice_date"),
        src.stock_snapshots.join(known, "product_id", "left_semi").select(F.to_date("snapshot_at")),
        src.route_plans.where("created_on is not null").select("visit_date"),
        src.visit_log.where(FX.is_failed_visit()).select(F.to_date("visited_at")),
        FX.booker_targets(targets, src.product_master, src.batch_prices).select(month),
        FX.distributor_targets(targets, src.product_master).select(month),
    ]
    return dated


def dim_date_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write one row per day, in whole months, from the month of the first fact to that
    of the last, replacing the calendar at ``target``.

    Date filters and prorated targets rely on this table, so it must reach as far as
    any fact, plans and targets ahead of today included.  Without facts it is empty.
    """
    lo, hi = period(None, None, *fact_days(Sources(spark, source_dir)))
    calendar = conform(K.dim_date(spark, lo, hi), DIM_DATE)
    return replace_table(calendar, target or work_dir(spark, "dim_date"))


def dim_month_build(
    spark: SparkSession, source_dir: str, target: str | None = None, calendar_path: str | None = None
) -> DataFrame:
    """Write the months of the calendar at ``calendar_path``, through which monthly
    targets and productivity reach it.  Without a path the calendar is built first."""
    if calendar_path is None:
        calendar = dim_date_build(spark, source_dir)
    else:
        calendar = read_current(spark, calendar_path, parse_schema(DIM_DATE))
    return replace_table(conform(K.dim_month(calendar), DIM_MONTH), target or work_dir(spark, "dim_month"))
