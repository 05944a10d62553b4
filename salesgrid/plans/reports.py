"""Management report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.operators import dimensions as D
from salesgrid.operators import facts as FX
from salesgrid.operators import reports as R
from salesgrid.operators import sales as S
from salesgrid.operators import visits as V
from salesgrid.operators.conform import conform
from salesgrid.operators.versions import replace_table
from salesgrid.plans.coverage import coverage_of
from salesgrid.plans.defaults import period, sales_days
from salesgrid.session import work_dir
from salesgrid.sources import Sources


def _lines(src: Sources) -> DataFrame:
    return S.sales_lines(src.sales_dump, src.product_master)


def outlet_pareto(spark: SparkSession, source_dir: str, cut: float = 0.8) -> DataFrame:
    """Outlets ranked by delivered value within each distributor, with
    cumulative share and the core flag."""
    src = Sources(spark, source_dir)
    return conform(
        R.outlet_pareto(_lines(src), cut),
        "distribution_id bigint, customer_id bigint, value decimal(38,4), rank int, cum_share double, is_core boolean",
    )


def previous_day_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily delivered value beside the previous calendar day's."""
    src = Sources(spark, source_dir)
    return conform(
        R.previous_day_change(_lines(src)),
        "distribution_id bigint, date date, value decimal(38,4), previous_value decimal(38,4), change decimal(38,4)",
    )


def previous_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered value beside the previous calendar month's."""
    src = Sources(spark, source_dir)
    return conform(
        R.previous_month_change(_lines(src)),
        "distribution_id bigint, year int, month int, value decimal(38,4), previous_value decimal(38,4), "
        "change decimal(38,4)",
    )


def product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand by category delivered value with each brand's share."""
    src = Sources(spark, source_dir)
    return conform(
        R.product_mix(_lines(src)),
        "brand string, category string, value decimal(38,4), brand_value decimal(38,4), brand_share double",
    )


def booker_activity_grid(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Every booker on every day of the period with calls and value."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, sales_days(src))
    return conform(
        R.booker_activity_grid(D.bookers(src.field_staff), _lines(src), lo, hi),
        "order_booker_id bigint, distribution_id bigint, date date, productive_calls bigint, value decimal(38,4)",
    )


def sales_by_dimension_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales of active distributors by vehicle type and channel."""
    src = Sources(spark, source_dir)
    return conform(
        R.sales_by_dimension_slice(_lines(src), src.distributors, src.vans, src.outlets),
        "vehicle_type string, channel string, value decimal(38,4), pieces bigint, lines bigint",
    )


def sales_by_batch_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales by batch expiry month and tax type."""
    src = Sources(spark, source_dir)
    return conform(
        R.sales_by_batch_expiry(_lines(src), src.batch_prices),
        "expiry_year int, expiry_month int, tax_description string, value decimal(38,4), pieces bigint",
    )


def sales_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered value and productive outlets along the product hierarchy."""
    src = Sources(spark, source_dir)
    return conform(
        R.sales_hierarchy_rollup(_lines(src)),
        "level int, category string, brand string, product_id bigint, value decimal(38,4), productive_outlets bigint",
    )


def territory_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered value and productive outlets along the territory hierarchy."""
    src = Sources(spark, source_dir)
    return conform(
        R.territory_sales_rollup(_lines(src), src.distributors),
        "level int, level1 string, level2 string, level3 string, distribution_id bigint, value decimal(38,4), "
        "productive_outlets bigint",
    )


def calendar_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered value and productive calls along the calendar."""
    src = Sources(spark, source_dir)
    return conform(
        R.calendar_sales_rollup(_lines(src)),
        "level int, year int, quarter int, month int, date date, value decimal(38,4), productive_calls bigint",
    )


def total_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct outlet codes per distributor and channel."""
    src = Sources(spark, source_dir)
    return conform(R.total_outlets(src.outlets), "distribution_id bigint, channel string, total_outlets bigint")


def approx_outlet_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct productive outlets per distributor and month."""
    src = Sources(spark, source_dir)
    return conform(
        R.approx_outlet_reach(_lines(src)), "distribution_id bigint, year int, month int, approx_outlets bigint"
    )


def booker_scorecard(
    spark: SparkSession, source_dir: str, weights: tuple[float, float, float, float] = (0.35, 0.30, 0.20, 0.15)
) -> DataFrame:
    """Weighted monthly booker score ranked within distributor and month."""
    src = Sources(spark, source_dir)
    visits = V.unique_visits(src.visit_log)
    flags = V.compliance_flags(V.with_distance(visits, src.outlets))
    targets = FX.booker_targets(src.monthly_targets, src.product_master, src.batch_prices)
    out = R.booker_scorecard(
        D.bookers(src.field_staff), _lines(src), coverage_of(src), flags, targets, src.product_master, weights
    )
    return conform(
        out,
        "distribution_id bigint, order_booker_id bigint, year int, month int, sales double, route double, "
        "time_gps double, mix double, score double, rank int",
    )


def booker_month_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end booker pack of delivery, target, productivity and drop size."""
    src = Sources(spark, source_dir)
    targets = FX.booker_targets(src.monthly_targets, src.product_master, src.batch_prices)
    return conform(
        R.booker_month_performance(_lines(src), coverage_of(src), targets),
        "distribution_id bigint, order_booker_id bigint, year int, month int, delivered_tons double, "
        "target_tons double, achievement double, productive_calls bigint, unique_productive_outlets bigint, "
        "assigned_unique bigint, unique_productivity double, scheduled_productivity double, drop_size_kg double",
    )


def salesman_van_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deliveries, drops and returns per salesman and van."""
    src = Sources(spark, source_dir)
    return conform(
        R.salesman_van_delivery(_lines(src)),
        "distribution_id bigint, salesman_id bigint, van_id bigint, year int, month int, "
        "delivered_value decimal(38,4), delivered_pieces bigint, drops bigint, return_value decimal(38,4)",
    )


def return_rate_by_outlet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly settled sales and returns per outlet with the returned share."""
    src = Sources(spark, source_dir)
    return conform(
        R.return_rate_by_outlet(_lines(src)),
        "distribution_id bigint, customer_id bigint, year int, month int, sales_value decimal(38,4), "
        "return_value decimal(38,4), return_rate double",
    )


def booker_daily_scorecard(
    spark: SparkSession,
    source_dir: str,
    lo=None,
    hi=None,
    weights: tuple[float, float, float, float] = (0.35, 0.30, 0.20, 0.15),
) -> DataFrame:
    """Every booker on every day of the period, scored and ranked daily."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, sales_days(src))
    visits = V.unique_visits(src.visit_log)
    flags = V.compliance_flags(V.with_distance(visits, src.outlets))
    targets = FX.booker_targets(src.monthly_targets, src.product_master, src.batch_prices)
    out = R.booker_daily_scorecard(
        D.bookers(src.field_staff), _lines(src), coverage_of(src), flags, targets, src.product_master, lo, hi, weights
    )
    return conform(
        out,
        "distribution_id bigint, order_booker_id bigint, date date, sales double, route double, time_gps double, "
        "mix double, score double, rank int",
    )


WIDE_SALES = (
    "invoice_code string, invoice_date date, delivery_date date, distribution_id bigint, customer_id bigint, "
    "order_booker_id bigint, salesman_id bigint, van_id bigint, product_id bigint, total_pieces_delivered int, "
    "total_tons double, net_amount decimal(18,4), is_booked boolean, is_delivered boolean, is_sale boolean, "
    "is_planned boolean, distribution_name string, level1 string, level2 string, level3 string, category string, "
    "brand string, product_name string, customer_name string, channel_name string, sub_channel string, "
    "order_booker_name string, salesman_name string, vehicle_type string, expiry_date date"
)


def sales_report_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write one wide table of all sales lines with their dimensions, for dashboard and
    pivot users who can't join, and return it.

    Lines are written in order of delivery date and distributor, so a filter on these
    skips most of the files.
    """
    src = Sources(spark, source_dir)
    wide = R.wide_sales(
        _lines(src),
        D.dim_distributor(src.distributors),
        D.dim_product(src.product_master),
        D.dim_outlet(src.outlets),
        D.dim_booker(src.field_staff),
        D.dim_salesman(src.field_staff),
        D.dim_van(src.vans),
        src.batch_prices,
    )
    order = ["delivery_date", "distribution_id", "customer_id"]
    ordered = conform(wide, WIDE_SALES).repartitionByRange(*order).sortWithinPartitions(*order)
    return replace_table(ordered, target or work_dir(spark, "sales_report"))
