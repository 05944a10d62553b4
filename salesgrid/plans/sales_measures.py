"""Secondary-sales reports per distributor or booker and delivery month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.operators import sales as S
from salesgrid.operators.conform import conform
from salesgrid.sources import Sources


def lines_of(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return S.sales_lines(src.sales_dump, src.product_master)


def booked_vs_delivered_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distributor and delivery month: pieces and value booked across open,
    pending and settled orders beside what was delivered (settled)."""
    out = S.booked_vs_delivered(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, year int, month int, booked_pieces_ordered bigint, booked_pieces bigint, "
        "booked_value decimal(38,4), delivered_pieces bigint, delivered_value decimal(38,4), delivered_tons double",
    )


def delivered_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered net amount, pieces, kilograms, tons and cartons per
    distributor and month, returns netted in."""
    out = S.delivered_sales(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, year int, month int, net_sales_amount decimal(38,4), pieces bigint, "
        "kg double, tons double, cartons double",
    )


def gross_and_net_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross amounts with and without tax and total net amount of settled
    sales per distributor and month."""
    out = S.gross_and_net_amounts(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, year int, month int, gross_amount_without_tax decimal(38,4), "
        "gross_amount_with_tax decimal(38,4), total_net_amount decimal(38,4)",
    )


def secondary_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component sums (tax, rates, case prices, discounts, units) per
    distributor and month over every status."""
    out = S.secondary_components(lines_of(spark, source_dir))
    dec = ", ".join(
        f"{c}_sum decimal(38,4)"
        for c in (
            "gst_value",
            "advance_tax_value",
            "further_tax_value",
            "total_tax",
            "total_value_with_tax",
            "to_amount",
            "total_bill_discount",
            "other_discount",
        )
    )
    ints = ", ".join(f"{c}_sum bigint" for c in ("free_sku_quantity", "total_pieces_ordered", "total_pieces_delivered"))
    rates = ", ".join(
        f"{c}_sum decimal(38,4)" for c in ("gst_rate", "invoice_price_case", "retail_price_case", "consumer_price_case")
    )
    return conform(out, f"distribution_id bigint, year int, month int, {dec}, {ints}, {rates}")


def tax_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax net of advance and further tax per distributor and month."""
    out = S.tax_amount(lines_of(spark, source_dir))
    return conform(out, "distribution_id bigint, year int, month int, tax_amount decimal(38,4)")


def discount_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount, total discount, reversal and net discount per distributor
    and month."""
    out = S.discount_totals(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, year int, month int, discount_amount decimal(38,4), "
        "total_discount_amount decimal(38,4), discount_reversal decimal(38,4), net_discount_amount decimal(38,4)",
    )


def productive_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Productive calls, outlets and SKU counts per booker and month."""
    out = S.productive_counts(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, order_booker_id bigint, year int, month int, productive_calls bigint, "
        "unique_productive_outlets bigint, unique_sku_sold bigint, total_sku_sold bigint, sku_lines bigint",
    )


def sku_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs per productive outlet and per bill, per booker and month."""
    out = S.sku_ratios(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, order_booker_id bigint, year int, month int, sku_per_outlet double, sku_per_bill double",
    )


def outlets_by_route_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Productive outlets on and off the planned route per booker and month."""
    out = S.outlets_by_route_plan(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, order_booker_id bigint, year int, month int, "
        "planned_productive_outlets bigint, unplanned_productive_outlets bigint",
    )


def drop_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kilograms, tons and value delivered per productive outlet, per booker
    and month."""
    out = S.drop_size(lines_of(spark, source_dir))
    return conform(
        out,
        "distribution_id bigint, order_booker_id bigint, year int, month int, "
        "drop_size_kg double, drop_size_tons double, drop_size_value double",
    )
