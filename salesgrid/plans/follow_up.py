"""Jobs for the sheets that sales managers follow up on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.operators import dimensions as D
from salesgrid.operators import facts as FX
from salesgrid.operators import follow_up as U
from salesgrid.operators import sales as S
from salesgrid.operators.conform import conform
from salesgrid.plans.loads import stock_fact_all
from salesgrid.sources import Sources


def _lines(src: Sources) -> DataFrame:
    return S.sales_lines(src.sales_dump, src.product_master)


def booker_daily_sales(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Daily sales sheet of every booker, by default over all delivery dates."""
    src = Sources(spark, source_dir)
    return conform(
        U.booker_daily_sales(D.bookers(src.field_staff), _lines(src), lo, hi),
        "order_booker_id bigint, distribution_id bigint, date date, booked_pieces bigint, booked_value decimal(38,4), "
        "delivered_pieces bigint, delivered_value decimal(38,4), delivered_tons double, previous_value decimal(38,4), "
        "change decimal(38,4)",
    )


def outlet_channel_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered value and productive outlets along the outlet hierarchy."""
    src = Sources(spark, source_dir)
    return conform(
        U.outlet_channel_rollup(_lines(src), src.outlets),
        "level int, channel string, sub_channel string, element string, value decimal(38,4), productive_outlets bigint",
    )


def undelivered_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders booked but not yet delivered, by distributor and invoice month."""
    src = Sources(spark, source_dir)
    return conform(
        U.undelivered_order_backlog(src.sales_dump, src.product_master),
        "distribution_id bigint, status string, year int, month int, orders bigint, undated_orders bigint, "
        "outlets bigint, pieces_ordered bigint, order_value double",
    )


def outlet_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last planned visit, actual visit and delivered sale of every active outlet."""
    src = Sources(spark, source_dir)
    return conform(
        U.outlet_last_activity(src.outlets, src.route_plans, src.visit_log, _lines(src)),
        "customer_id bigint, distribution_id bigint, order_booker_id bigint, last_planned date, last_visit date, "
        "last_sale date, delivered_value decimal(38,4)",
    )


def stock_by_batch_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily stock by batch expiry date and tax type, over every snapshot date."""
    src = Sources(spark, source_dir)
    return conform(
        U.stock_by_batch_expiry(stock_fact_all(spark, source_dir), src.product_master, src.batch_prices),
        "distribution_id bigint, snapshot_date date, product_id bigint, stock_type string, expiry_date date, "
        "tax_description string, days_to_expiry int, pieces bigint, tons double, invoice_value double",
    )


def primary_tax_and_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary value and tax per distributor, invoice month and movement type;
    adding both types nets returns off."""
    src = Sources(spark, source_dir)
    return conform(
        FX.primary_tax_and_value(src.primary_lines, src.product_master),
        "distribution_id bigint, year int, month int, type string, value_without_tax decimal(38,4), "
        "gst_value decimal(38,4), total_tax decimal(38,4), total_value_with_tax decimal(38,4), "
        "to_percentage_value decimal(38,4)",
    )
