"""Secondary sales: the shared line definition and the delivered, booked,
component, tax and discount measures over it.

*Sales lines* are invoice lines with a known product and a delivery date.
Exact repeated lines count each time.  Status and type labels are compared
trimmed and case-blind.  Measures follow the source model's formulas:

* delivered figures sum ``Settled`` lines of every type, so returns (negative
  in the source) net off;
* component, tax and discount sums take every status and type;
* productive counts take ``Settled`` lines of type ``Sales`` only.

Every measure is one grouped aggregate with conditional sums: Spark combines
partial aggregates map-side, so a distributor holding a third of the lines
costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import kilograms, norm, safe_div, tons
from salesgrid.functions.text import BOOKED_STATUSES, SALES, SETTLED, UNPLANNED_ROUTE
from salesgrid.operators.conform import nulls_as_zero_sum

DIST_MONTH = ("distribution_id", "year", "month")
BOOKER_MONTH = ("distribution_id", "order_booker_id", "year", "month")

# Product attributes the sales measures read.
PRODUCT_ATTRS = ("product_id", "unit_weight", "tonnage_factor", "unit_per_carton", "brand_title", "category_title")


def sales_lines(sales_dump: DataFrame, product_master: DataFrame) -> DataFrame:
    """Invoice lines with a known product and a delivery date, product
    attributes attached and labels normalised.

    Adds ``is_settled``, ``is_sales``, ``is_booked``, ``line_kg``, ``line_tons``
    and the delivery ``year`` and ``month``.  The product join is a filter and
    a lookup at once (product ids are unique); the product table is a small
    dimension, which adaptive execution broadcasts once its size is measured.
    """
    product = product_master.select(*PRODUCT_ATTRS)
    lines = sales_dump.where(F.col("delivery_date").isNotNull()).join(product, "product_id", "inner")
    status = norm("status")
    return lines.withColumns(
        {
            "is_settled": status == SETTLED,
            "is_booked": status.isin(list(BOOKED_STATUSES)),
            "is_sales": norm("type") == SALES,
            "line_kg": kilograms("total_pieces_delivered", "unit_weight"),
            "line_tons": tons("total_pieces_delivered", "unit_weight", "tonnage_factor"),
            "year": F.year("delivery_date"),
            "month": F.month("delivery_date"),
        }
    )


def is_productive() -> Column:
    """Settled lines of type Sales: the ones that count as calls and outlets."""
    return F.col("is_settled") & F.col("is_sales")


def is_unplanned_route(route: Column | str = "route_name") -> Column:
    """Off-route: NULL, blank or the source's 'Unplaned Route' label."""
    r = norm(route)
    return r.isNull() | (r == "") | (r == UNPLANNED_ROUTE)


def _when(cond: Column, col: str | Column) -> Column:
    return F.when(cond, F.col(col) if isinstance(col, str) else col)


def booked_vs_delivered(lines: DataFrame, by: Sequence[str] = DIST_MONTH) -> DataFrame:
    """Volume and value booked (open, pending and settled) beside delivered
    (settled) per group.  Other status text counts in neither."""
    booked, settled = F.col("is_booked"), F.col("is_settled")
    return lines.groupBy(*by).agg(
        F.sum(_when(booked, "total_pieces_ordered")).alias("booked_pieces_ordered"),
        F.sum(_when(booked, "total_pieces_delivered")).alias("booked_pieces"),
        F.sum(_when(booked, "net_amount")).alias("booked_value"),
        F.sum(_when(settled, "total_pieces_delivered")).alias("delivered_pieces"),
        F.sum(_when(settled, "net_amount")).alias("delivered_value"),
        F.sum(_when(settled, "line_tons")).alias("delivered_tons"),
    )


def delivered_sales(lines: DataFrame, by: Sequence[str] = DIST_MONTH) -> DataFrame:
    """Net amount, pieces, kilograms, tons and cartons of settled lines."""
    settled = F.col("is_settled")
    carton = F.col("total_pieces_delivered").cast("double") / F.nullif(F.col("unit_per_carton"), F.lit(0)).cast("double")
    return lines.groupBy(*by).agg(
        F.sum(_when(settled, "net_amount")).alias("net_sales_amount"),
        F.sum(_when(settled, "total_pieces_delivered")).alias("pieces"),
        F.sum(_when(settled, "line_kg")).alias("kg"),
        F.sum(_when(settled, "line_tons")).alias("tons"),
        F.sum(_when(settled, carton)).alias("cartons"),
    )


def gross_and_net_amounts(lines: DataFrame, by: Sequence[str] = DIST_MONTH) -> DataFrame:
    """Gross amounts with and without tax, and net after bill discount, of
    settled lines.  A NULL term counts as 0; a result is NULL only when every
    term is."""
    s = F.col("is_settled")
    sums = lines.groupBy(*by).agg(
        F.sum(_when(s, "total_value_with_tax")).alias("_tvwt"),
        F.sum(_when(s, "total_tax")).alias("_tax"),
        F.sum(_when(s, "advance_tax_value")).alias("_adv"),
        F.sum(_when(s, "further_tax_value")).alias("_fur"),
        F.sum(_when(s, "net_amount")).alias("_net"),
        F.sum(_when(s, "total_bill_discount")).alias("_bill"),
    )
    c = F.col
    return sums.select(
        *by,
        nulls_as_zero_sum((c("_tvwt"), 1), (c("_tax"), -1)).alias("gross_amount_without_tax"),
        nulls_as_zero_sum((c("_tvwt"), 1), (c("_adv"), -1), (c("_fur"), -1)).alias("gross_amount_with_tax"),
        nulls_as_zero_sum((c("_net"), 1), (c("_bill"), -1)).alias("total_net_amount"),
    )


# Source columns summed by the component measure, every status and type.
COMPONENT_COLUMNS = (
    "gst_value",
    "advance_tax_value",
    "further_tax_value",
    "total_tax",
    "total_value_with_tax",
    "to_amount",
    "total_bill_discount",
    "other_discount",
    "free_sku_quantity",
    "total_pieces_ordered",
    "total_pieces_delivered",
    "gst_rate",
    "invoice_price_case",
    "retail_price_case",
    "consumer_price_case",
)


def secondary_components(lines: DataFrame, by: Sequence[str] = DIST_MONTH) -> DataFrame:
    """Plain sums of tax, rate, case-price, discount and unit columns over all
    lines.  Rates and case prices are summed as the source model does, and
    every output is named ``<column>_sum`` so nobody reads them as averages."""
    return lines.groupBy(*by).agg(*[F.sum(c).alias(f"{c}_sum") for c in COMPONENT_COLUMNS])


def tax_amount(lines: DataFrame, by: Sequence[str] = DIST_MONTH) -> DataFrame:
    """Total tax net of advance and further tax, over all lines."""
    sums = lines.groupBy(*by).agg(
        F.sum("total_tax").alias("_tax"), F.sum("advance_tax_value").alias("_adv"), F.sum("further_tax_value").alias("_fur")
    )
    c = F.col
    return sums.select(*by, nulls_as_zero_sum((c("_tax"), 1), (c("_adv"), -1), (c("_fur"), -1)).alias("tax_amount"))


def discount_totals(lines: DataFrame, by: Sequence[str] = DIST_MONTH) -> DataFrame:
    """Discount amount (other + trade offer), total (adding the bill
    discount), reversal and net discount over all lines.  NULL sums count as 0."""
    sums = lines.groupBy(*by).agg(
        F.sum("other_discount").alias("_other"),
        F.sum("to_amount").alias("_to"),
        F.sum("total_bill_discount").alias("_bill"),
        F.sum(F.coalesce(F.col("discount_reversal"), F.lit(0))).alias("_rev"),
    )
    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    discount = z("_other") + z("_to")
    total = discount + z("_bill")
    return sums.select(
        *by,
        discount.alias("discount_amount"),
        total.alias("total_discount_amount"),
        z("_rev").alias("discount_reversal"),
        (total - z("_rev")).alias("net_discount_amount"),
    )


def productive_counts(lines: DataFrame, by: Sequence[str] = BOOKER_MONTH) -> DataFrame:
    """Productive calls (invoices), unique productive outlets, unique SKUs,
    invoice-product pairs and line count over settled Sales lines.  Exact
    distinct counts; groups with no qualifying line get 0."""
    p = is_productive()
    return lines.groupBy(*by).agg(
        F.count_distinct(_when(p, "invoice_code")).alias("productive_calls"),
        F.count_distinct(_when(p, "customer_id")).alias("unique_productive_outlets"),
        F.count_distinct(_when(p, "product_id")).alias("unique_sku_sold"),
        F.count_distinct(_when(p, "invoice_code"), F.col("product_id")).alias("total_sku_sold"),
        F.count_if(p).alias("sku_lines"),
    )


def sku_ratios(lines: DataFrame, by: Sequence[str] = BOOKER_MONTH) -> DataFrame:
    """Invoice-product pairs per productive outlet and per call; 0 on a zero
    denominator."""
    counts = productive_counts(lines, by)
    return counts.select(
        *by,
        safe_div("total_sku_sold", "unique_productive_outlets").alias("sku_per_outlet"),
        safe_div("total_sku_sold", "productive_calls").alias("sku_per_bill"),
    )


def outlets_by_route_plan(lines: DataFrame, by: Sequence[str] = BOOKER_MONTH) -> DataFrame:
    """Productive outlets split by the invoice's route name into planned and
    unplanned; an outlet can count in both."""
    p = is_productive()
    unplanned = is_unplanned_route()
    return lines.groupBy(*by).agg(
        F.count_distinct(_when(p & ~unplanned, "customer_id")).alias("planned_productive_outlets"),
        F.count_distinct(_when(p & unplanned, "customer_id")).alias("unplanned_productive_outlets"),
    )


def drop_size(lines: DataFrame, by: Sequence[str] = BOOKER_MONTH) -> DataFrame:
    """Settled kilograms, tons and gross value with tax per productive outlet.

    0 when there is no productive outlet; NULL when the numerator is NULL."""
    s = F.col("is_settled")
    sums = lines.groupBy(*by).agg(
        F.sum(_when(s, "line_kg")).alias("_kg"),
        F.sum(_when(s, "line_tons")).alias("_tons"),
        F.sum(_when(s, "total_value_with_tax")).alias("_tvwt"),
        F.sum(_when(s, "advance_tax_value")).alias("_adv"),
        F.sum(_when(s, "further_tax_value")).alias("_fur"),
        F.count_distinct(_when(is_productive(), "customer_id")).alias("_outlets"),
    )
    c = F.col
    value = nulls_as_zero_sum((c("_tvwt"), 1), (c("_adv"), -1), (c("_fur"), -1))
    return sums.select(
        *by,
        safe_div("_kg", "_outlets").alias("drop_size_kg"),
        safe_div("_tons", "_outlets").alias("drop_size_tons"),
        safe_div(value, c("_outlets")).alias("drop_size_value"),
    )
