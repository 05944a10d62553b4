"""Stock measures: opening and closing positions of the daily snapshot.

Stock is a snapshot, never summed across days.  A month closes on its last
selected calendar day and opens on the calendar day before its first
selected day; there is no carry-forward, so a day without a snapshot gives
NULL.  The selected days come from the parameters, so the snapshot scan is
limited to a date range pushed into the Parquet reader plus a per-row test.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import cases, kilograms, loose_pieces, norm, tons
from salesgrid.sources.tables import as_date, wall_clock

STOCK_MEASURES = ("pieces", "kg", "tons", "cases", "loose")


def stock_rows(stock_snapshots: DataFrame, product_master: DataFrame) -> DataFrame:
    """Snapshot rows of known products with their day and unit figures."""
    product = product_master.select("product_id", "unit_per_carton", "unit_weight", "tonnage_factor")
    p = F.col("total_pieces")
    return (
        stock_snapshots.join(product, "product_id", "inner")
        .withColumn("snapshot_date", F.to_date("snapshot_at"))
        .withColumns(
            {
                "_pieces": F.coalesce(p, F.lit(0)).cast("long"),
                "_kg": kilograms(p, "unit_weight"),
                "_tons": tons(p, "unit_weight", "tonnage_factor"),
                "_cases": cases(p, "unit_per_carton"),
                "_loose": loose_pieces(p, "unit_per_carton"),
            }
        )
    )


def _ts(d: dt.date) -> Column:
    return wall_clock(d)


def closing_day(date: Column, lo, hi) -> Column:
    """The closing day of a date's month within [lo, hi]."""
    return F.least(F.last_day(date), F.lit(as_date(hi)))


def opening_day(date: Column, lo, hi) -> Column:
    """The calendar day before the first selected day of a date's month."""
    return F.date_sub(F.greatest(F.trunc(date, "MM"), F.lit(as_date(lo))), 1)


def rows_on_closing_days(rows: DataFrame, lo, hi) -> DataFrame:
    lo_d, hi_d = as_date(lo), as_date(hi)
    d = F.col("snapshot_date")
    ranged = rows.where((F.col("snapshot_at") >= _ts(lo_d)) & (F.col("snapshot_at") < _ts(hi_d + dt.timedelta(days=1))))
    return ranged.where(d == closing_day(d, lo, hi)).withColumn("_month_of", d)


def rows_on_opening_days(rows: DataFrame, lo, hi) -> DataFrame:
    lo_d, hi_d = as_date(lo), as_date(hi)
    d = F.col("snapshot_date")
    nxt = F.date_add(d, 1)
    ranged = rows.where((F.col("snapshot_at") >= _ts(lo_d - dt.timedelta(days=1))) & (F.col("snapshot_at") < _ts(hi_d)))
    return ranged.where((F.dayofmonth(nxt) == 1) | (nxt == F.lit(lo_d))).withColumn("_month_of", nxt)


def month_grid(keys: DataFrame, lo, hi) -> DataFrame:
    """Every key row paired with every month that has a day in [lo, hi].

    Months are generated per row from the parameters (a bounded sequence),
    so the grid grows only with the output itself.
    """
    lo_d, hi_d = as_date(lo), as_date(hi)
    months = F.sequence(F.trunc(F.lit(lo_d), "MM"), F.trunc(F.lit(hi_d), "MM"), F.expr("INTERVAL 1 MONTH"))
    return keys.withColumn("_m", F.explode(months)).withColumns(
        {"year": F.year("_m"), "month": F.month("_m")}
    ).drop("_m")


def sums_by(rows: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    return rows.groupBy(*by, F.year("_month_of").alias("year"), F.month("_month_of").alias("month")).agg(
        *[F.sum(f"_{m}").alias(f"{prefix}_{m}") for m in STOCK_MEASURES]
    )


def stock_keys(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.select(*by).distinct()


def closing_stock(rows: DataFrame, lo, hi, by: Sequence[str] = ("distribution_id",)) -> DataFrame:
    """Stock on each month's last selected day, per key and month."""
    grid = month_grid(stock_keys(rows, by), lo, hi)
    sums = sums_by(rows_on_closing_days(rows, lo, hi), by, "closing")
    return grid.join(sums, [*by, "year", "month"], "left")


def opening_stock(rows: DataFrame, lo, hi, by: Sequence[str] = ("distribution_id",)) -> DataFrame:
    """Stock on the day before each month's first selected day."""
    grid = month_grid(stock_keys(rows, by), lo, hi)
    sums = sums_by(rows_on_opening_days(rows, lo, hi), by, "opening")
    return grid.join(sums, [*by, "year", "month"], "left")


# Unit figures of a batch used to value stock, and their output names.
VALUATION_FIGURES = (
    ("invoice_price", "invoice_value"),
    ("invoice_price_without_tax", "ex_tax_value"),
    ("trade_price", "trade_value"),
    ("retail_price", "retail_value"),
    ("tax", "tax_value"),
)


def batch_unit_prices(dim_batch: DataFrame) -> DataFrame:
    """One priced row per product and batch code (trimmed, case-blind): the
    tax line with the smallest tax id."""
    figures = [f for f, _ in VALUATION_FIGURES]
    picked = dim_batch.groupBy("product_id", norm("batch_code_name").alias("_code")).agg(
        F.min_by(F.struct(*figures), F.col("tax_id")).alias("_p")
    )
    return picked.select("product_id", "_code", *[F.col(f"_p.{f}").alias(f) for f in figures])


def stock_valuation(rows: DataFrame, dim_batch: DataFrame, lo, hi) -> DataFrame:
    """Opening and closing stock valued at each batch unit figure: total
    pieces x figure summed per distributor and month; unmatched rows and NULL
    figures add nothing."""
    prices = batch_unit_prices(dim_batch)
    priced = rows.withColumn("_code", norm("batch_code")).join(prices, ["product_id", "_code"], "left")
    out = month_grid(stock_keys(rows, ["distribution_id"]), lo, hi)
    for prefix, picked in (
        ("opening", rows_on_opening_days(priced, lo, hi)),
        ("closing", rows_on_closing_days(priced, lo, hi)),
    ):
        sums = picked.groupBy(
            "distribution_id", F.year("_month_of").alias("year"), F.month("_month_of").alias("month")
        ).agg(*[F.sum(F.col("_pieces").cast("decimal(18,0)") * F.col(f)).cast("double").alias(f"{prefix}_{n}") for f, n in VALUATION_FIGURES])
        out = out.join(sums, ["distribution_id", "year", "month"], "left")
    return out


def stock_cover_days(rows: DataFrame, lines: DataFrame, lo, hi, trailing_days: int = 30) -> DataFrame:
    """Days of stock on hand per distributor, product and month: closing
    pieces over the average daily settled pieces delivered in the
    ``trailing_days`` ending on the closing day.  NULL when nothing sold.

    A sales day falls in the trailing window of the closing days of its own
    month and of every later month that begins within ``trailing_days``.  Days are
    mapped to those closing days and summed with an equi-join; there is no range
    join.
    """
    lo_d, hi_d = as_date(lo), as_date(hi)
    by = ("distribution_id", "product_id")
    closing = sums_by(rows_on_closing_days(rows, lo, hi), by, "c").select(
        *by, "year", "month", F.col("c_pieces").alias("closing_pieces")
    ).where(F.col("closing_pieces").isNotNull())
    d = F.col("delivery_date")
    months = F.sequence(
        F.trunc(d, "MM"), F.trunc(F.date_add(d, trailing_days - 1), "MM"), F.expr("INTERVAL 1 MONTH")
    )
    closes = F.array_distinct(F.transform(months, lambda m: closing_day(m, lo, hi)))
    daily = (
        lines.where(F.col("is_settled"))
        .groupBy(*by, "delivery_date")
        .agg(F.sum("total_pieces_delivered").alias("_pieces"))
        .withColumn("_close", F.explode(closes))
        .where(
            (F.col("_close") >= d)
            & (F.col("_close") <= F.date_add(d, trailing_days - 1))
            & (F.col("_close") >= F.lit(lo_d))
            & (F.col("_close") <= F.lit(hi_d))
        )
        .groupBy(*by, F.year("_close").alias("year"), F.month("_close").alias("month"))
        .agg(F.sum("_pieces").alias("trailing_pieces"))
    )
    out = closing.join(daily, [*by, "year", "month"], "left")
    avg = F.col("trailing_pieces").cast("double") / F.lit(float(trailing_days))
    return out.select(
        *by,
        "year",
        "month",
        "closing_pieces",
        avg.alias("avg_daily_pieces"),
        F.when(avg > 0, F.col("closing_pieces").cast("double") / avg).alias("cover_days"),
    )
