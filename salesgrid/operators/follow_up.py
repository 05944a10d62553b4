"""Sheets that sales managers follow up on: each booker's day, orders still to be
delivered, outlets nobody covers any more, stock about to expire, and sales by
outlet channel.

Every source is aggregated to the sheet's grain first; only the aggregates are
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import norm
from salesgrid.functions.text import SALES
from salesgrid.operators.reports import distinct_rollup, pre_aggregate


def booker_daily_sales(bookers: DataFrame, lines: DataFrame, lo=None, hi=None) -> DataFrame:
    """Every booker on every day of [lo, hi] with booked beside delivered volume
    and value, and the change in delivered value from the previous calendar day.

    Without bounds the days run from the first to the last delivery date of the
    lines.  Idle days hold zeros.
    """
    if lo is None or hi is None:
        first, last = lines.agg(F.min("delivery_date"), F.max("delivery_date")).first()
        lo, hi = lo or first, hi or last
    start, end = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    key = ["order_booker_id", "date"]
    booked, settled = F.col("is_booked"), F.col("is_settled")
    daily = (
        lines.where(F.col("delivery_date").between(F.date_sub(start, 1), end))
        .groupBy("order_booker_id", F.col("delivery_date").alias("date"))
        .agg(
            F.sum(F.when(booked, F.col("total_pieces_ordered"))).alias("booked_pieces"),
            F.sum(F.when(booked, F.col("net_amount"))).alias("booked_value"),
            F.sum(F.when(settled, F.col("total_pieces_delivered"))).alias("delivered_pieces"),
            F.sum(F.when(settled, F.col("net_amount"))).alias("delivered_value"),
            F.sum(F.when(settled, F.col("line_tons"))).alias("delivered_tons"),
        )
    )
    before = daily.select(
        "order_booker_id", F.date_add("date", 1).alias("date"), F.col("delivered_value").alias("previous_value")
    )
    grid = bookers.select(
        F.col("staff_id").alias("order_booker_id"), "distribution_id", F.explode(F.sequence(start, end)).alias("date")
    )
    joined = grid.join(daily, key, "left").join(before, key, "left")
    figures = [c for c in joined.columns if c not in (*key, "distribution_id")]
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in figures}).withColumn(
        "change", F.col("delivered_value") - F.col("previous_value")
    )


def outlet_channel_rollup(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Settled value and productive outlets with subtotals by channel,
    sub-channel and element, and a grand total."""
    levels = ["channel", "sub_channel", "element"]
    per_outlet = pre_aggregate(lines.where(F.col("is_settled")), [], "customer_id")
    named = per_outlet.join(outlets.select("customer_id", *levels), "customer_id", "left")
    return distinct_rollup(named, levels, "customer_id", "productive_outlets")


def undelivered_order_backlog(sales_dump: DataFrame, product_master: DataFrame) -> DataFrame:
    """Open and pending orders per distributor, status and invoice month, with
    or without a delivery date, valued at the invoice price of a case.

    Lines are reduced to one row per invoice and outlet before the distinct
    counts.
    """
    key = ["distribution_id", "status", "year", "month"]
    cases = F.col("total_pieces_ordered").cast("double") / F.nullif(F.col("unit_per_carton"), F.lit(0))
    per_order = (
        sales_dump.where(norm("status").isin("open", "pending") & (norm("type") == SALES))
        .join(product_master.select("product_id", "unit_per_carton"), "product_id")
        .withColumns(
            {
                "status": F.initcap(norm("status")),
                "year": F.year("invoice_date"),
                "month": F.month("invoice_date"),
                "_value": cases * F.col("invoice_price_case").cast("double"),
            }
        )
        .groupBy(*key, "invoice_code", "customer_id")
        .agg(
            F.bool_or(F.col("delivery_date").isNull()).alias("_undated"),
            F.sum("total_pieces_ordered").alias("_pieces"),
            F.sum("_value").alias("_value"),
        )
    )
    return per_order.groupBy(*key).agg(
        F.count_distinct("invoice_code").alias("orders"),
        F.count_distinct(F.when(F.col("_undated"), F.col("invoice_code"))).alias("undated_orders"),
        F.count_distinct("customer_id").alias("outlets"),
        F.sum("_pieces").alias("pieces_ordered"),
        F.sum("_value").alias("order_value"),
    )


def outlet_last_activity(
    outlets: DataFrame, route_plans: DataFrame, visit_log: DataFrame, lines: DataFrame
) -> DataFrame:
    """Every active outlet with the dates of its last planned visit, actual
    visit and delivered sale, and its delivered value.  A date is NULL where
    nothing ever happened."""
    planned = route_plans.where(F.col("is_route")).groupBy("customer_id").agg(F.max("visit_date").alias("last_planned"))
    visited = visit_log.groupBy("customer_id").agg(F.to_date(F.max("visited_at")).alias("last_visit"))
    sold = (
        lines.where(F.col("is_settled"))
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("is_sales"), F.col("delivery_date"))).alias("last_sale"),
            F.sum("net_amount").alias("delivered_value"),
        )
    )
    active = outlets.where(F.col("active")).select("customer_id", "distribution_id", "order_booker_id")
    joined = active
    for activity in (planned, visited, sold):
        joined = joined.join(activity, "customer_id", "left")
    return joined.withColumn("delivered_value", F.coalesce("delivered_value", F.lit(0)))


def stock_by_batch_expiry(stock: DataFrame, product_master: DataFrame, batch_prices: DataFrame) -> DataFrame:
    """Each day's stock by the expiry date and tax type of its batch, valued at
    the batch's case price.

    ``stock`` is the daily stock fact.  Of several batches with a product's code
    the one with the smallest id counts, by its smallest tax line.  Stock without a
    batch stays under NULL.
    """
    batches = batch_prices.groupBy("product_id", norm("batch_code_name").alias("_code")).agg(
        F.min_by(
            F.struct("expiry_date", "tax_description", "distribution_case_price"), F.struct("batch_code_id", "tax_id")
        ).alias("_batch")
    )
    cases = F.col("total_pieces").cast("double") / F.nullif(F.col("unit_per_carton"), F.lit(0))
    key = ["distribution_id", "snapshot_date", "product_id", "stock_type", "expiry_date", "tax_description"]
    return (
        stock.withColumn("_code", norm("batch_code"))
        .join(batches, ["product_id", "_code"], "left")
        .join(product_master.select("product_id", "unit_per_carton"), "product_id")
        .withColumns(
            {
                "expiry_date": F.col("_batch.expiry_date"),
                "tax_description": F.upper(F.trim("_batch.tax_description")),
                "_value": cases * F.col("_batch.distribution_case_price").cast("double"),
            }
        )
        .groupBy(*key)
        .agg(
            F.sum("total_pieces").alias("pieces"),
            F.sum("total_tons").alias("tons"),
            F.sum("_value").alias("invoice_value"),
        )
        .withColumn("days_to_expiry", F.date_diff("expiry_date", "snapshot_date"))
    )
