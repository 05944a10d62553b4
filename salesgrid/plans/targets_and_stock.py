"""Target, primary, stock and cross-fact jobs per distributor and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions import safe_div
from salesgrid.operators import calendar as CAL
from salesgrid.operators import dimensions as D
from salesgrid.operators import facts as FX
from salesgrid.operators import sales as S
from salesgrid.operators import stock as ST
from salesgrid.operators import targets as T
from salesgrid.operators.conform import conform
from salesgrid.operators.slicing import drill_across
from salesgrid.plans.defaults import period, sales_days, stock_days, target_days
from salesgrid.plans.loads import primary_ledger_all
from salesgrid.sources import Sources
from salesgrid.sources.tables import as_date

BY_DAY = "distribution_id bigint, date date, target_tons double, target_pieces double, target_value double"
DIST_MONTH = ("distribution_id", "year", "month")


def _booker_targets(src: Sources) -> DataFrame:
    return FX.booker_targets(src.monthly_targets, src.product_master, src.batch_prices)


def _distributor_targets(src: Sources) -> DataFrame:
    return FX.distributor_targets(src.monthly_targets, src.product_master)


def booker_target_by_grain(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Booker targets per distributor and day, each month's target spread
    evenly over its days."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, target_days(src))
    out = T.targets_by_day(_booker_targets(src), CAL.dim_date(spark, lo, hi))
    return conform(out, BY_DAY)


def primary_target_by_grain(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Distributor targets per day, each month's target spread evenly over
    its days."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, target_days(src))
    out = T.targets_by_day(_distributor_targets(src), CAL.dim_date(spark, lo, hi))
    return conform(out, BY_DAY)


def target_for_selected_days(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Booker target tons per distributor and month scaled to the selected
    share of the month's days."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, target_days(src))
    out = T.target_for_selected_days(_booker_targets(src), CAL.selected_months(spark, lo, hi))
    return conform(
        out,
        "distribution_id bigint, year int, month int, selected_days int, days_in_month int, monthly_tons double, "
        "target_tons_selected double",
    )


def targets_for_date_selection(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Booker targets of every month a date selection touches, per
    distributor, each month counted once."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, target_days(src))
    out = T.targets_for_selection(_booker_targets(src), CAL.selected_months(spark, lo, hi))
    return conform(
        out, "distribution_id bigint, months int, target_tons double, target_pieces double, target_value double"
    )


def _delivered_tons(src: Sources) -> DataFrame:
    lines = S.sales_lines(src.sales_dump, src.product_master)
    return S.delivered_sales(lines).select(*DIST_MONTH, F.col("tons").alias("delivered_tons"))


def _target_tons(targets: DataFrame) -> DataFrame:
    return T.monthly_sums(targets).select(*DIST_MONTH, F.col("tons").cast("double").alias("target_tons"))


def _primary_tons(spark: SparkSession, source_dir: str) -> DataFrame:
    ledger = primary_ledger_all(spark, source_dir)
    return ledger.groupBy(
        "distribution_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.sum("total_tons").alias("primary_tons"))


ACHIEVEMENT = "distribution_id bigint, year int, month int, {a} double, target_tons double, achievement double"


def secondary_achievement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered tons over booker target tons per distributor and month."""
    src = Sources(spark, source_dir)
    out = T.achievement(_delivered_tons(src), _target_tons(_booker_targets(src)), "delivered_tons", "target_tons")
    return conform(out, ACHIEVEMENT.format(a="delivered_tons"))


def primary_achievement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary tons received over distributor target tons per distributor
    and month."""
    src = Sources(spark, source_dir)
    out = T.achievement(
        _primary_tons(spark, source_dir), _target_tons(_distributor_targets(src)), "primary_tons", "target_tons"
    )
    return conform(out, ACHIEVEMENT.format(a="primary_tons"))


def primary_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary ledger sums per distributor, invoice month and movement type;
    summing both types nets returns off."""
    ledger = primary_ledger_all(spark, source_dir)
    out = ledger.groupBy(
        "distribution_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"), "type"
    ).agg(
        *[F.sum(c).alias(c) for c in ("total_pieces", "cases", "total_kg", "total_tons", "net_amount", "to_amount")],
        *[F.sum(c).alias(f"{c}_sum") for c in ("gst_rate", "invoice_price_case", "retail_price_case", "consumer_price_case")],
    )
    return conform(
        out,
        "distribution_id bigint, year int, month int, type string, total_pieces bigint, cases bigint, "
        "total_kg double, total_tons double, net_amount decimal(38,4), to_amount decimal(38,4), "
        "gst_rate_sum decimal(38,4), invoice_price_case_sum decimal(38,4), retail_price_case_sum decimal(38,4), "
        "consumer_price_case_sum decimal(38,4)",
    )


STOCK_OUT = (
    "distribution_id bigint, year int, month int, {p}_pieces bigint, {p}_kg double, {p}_tons double, "
    "{p}_cases bigint, {p}_loose bigint"
)


def closing_stock(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Stock on each month's last selected day per distributor."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, stock_days(src))
    rows = ST.stock_rows(src.stock_snapshots, src.product_master)
    return conform(ST.closing_stock(rows, lo, hi), STOCK_OUT.format(p="closing"))


def opening_stock(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Stock on the day before each month's first selected day per
    distributor."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, stock_days(src))
    rows = ST.stock_rows(src.stock_snapshots, src.product_master)
    return conform(ST.opening_stock(rows, lo, hi), STOCK_OUT.format(p="opening"))


def stock_valuation(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Opening and closing stock valued at the batch unit prices and tax."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, stock_days(src))
    rows = ST.stock_rows(src.stock_snapshots, src.product_master)
    dim_batch = D.dim_batch(src.batch_prices, src.product_master)
    cols = ", ".join(f"{p}_{n} double" for p in ("opening", "closing") for _, n in ST.VALUATION_FIGURES)
    return conform(ST.stock_valuation(rows, dim_batch, lo, hi), f"distribution_id bigint, year int, month int, {cols}")


def _in_months(df: DataFrame, lo, hi) -> DataFrame:
    """Rows whose (year, month) has a day in [lo, hi]."""
    lo_d, hi_d = as_date(lo), as_date(hi)
    ym = F.col("year") * 12 + F.col("month")
    return df.where((ym >= lo_d.year * 12 + lo_d.month) & (ym <= hi_d.year * 12 + hi_d.month))


def distributor_month_drill_across(
    spark: SparkSession, source_dir: str, lo=None, hi=None
) -> DataFrame:
    """Delivered, primary, target and closing tons lined up per distributor
    and month, each aggregated within its own fact first."""
    src = Sources(spark, source_dir)
    primary_days = primary_ledger_all(spark, source_dir).select("invoice_date")
    lo, hi = period(lo, hi, sales_days(src), primary_days, target_days(src), stock_days(src))
    rows = ST.stock_rows(src.stock_snapshots, src.product_master)
    parts = [
        _delivered_tons(src),
        _primary_tons(spark, source_dir),
        _target_tons(_booker_targets(src)).withColumnRenamed("target_tons", "booker_target_tons"),
        _target_tons(_distributor_targets(src)).withColumnRenamed("target_tons", "distributor_target_tons"),
        ST.closing_stock(rows, lo, hi).select(*DIST_MONTH, F.col("closing_tons")),
    ]
    out = drill_across([_in_months(p, lo, hi) for p in parts], DIST_MONTH)
    return conform(
        out,
        "distribution_id bigint, year int, month int, delivered_tons double, primary_tons double, "
        "booker_target_tons double, distributor_target_tons double, closing_tons double",
    )


def primary_secondary_drift(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Per distributor, product and month: stock received minus stock sold,
    set against the recorded change in stock."""
    src = Sources(spark, source_dir)
    keys = ("distribution_id", "product_id", "year", "month")
    ledger = primary_ledger_all(spark, source_dir)
    lo, hi = period(lo, hi, sales_days(src), ledger.select("invoice_date"), stock_days(src))
    received = ledger.groupBy(
        "distribution_id", "product_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.sum("total_pieces").alias("primary_in"))
    lines = S.sales_lines(src.sales_dump, src.product_master)
    sold = (
        lines.where(F.col("is_settled"))
        .groupBy(*keys)
        .agg(F.sum("total_pieces_delivered").alias("secondary_out"))
    )
    rows = ST.stock_rows(src.stock_snapshots, src.product_master)
    by = ("distribution_id", "product_id")
    opening = ST.sums_by(ST.rows_on_opening_days(rows, lo, hi), by, "o").select(*keys, F.col("o_pieces").alias("opening"))
    closing = ST.sums_by(ST.rows_on_closing_days(rows, lo, hi), by, "c").select(*keys, F.col("c_pieces").alias("closing"))
    out = drill_across([_in_months(p, lo, hi) for p in (received, sold, opening, closing)], keys)
    change = F.col("closing") - F.col("opening")
    out = out.select(
        *keys,
        "primary_in",
        "secondary_out",
        "opening",
        "closing",
        change.alias("stock_change"),
        (F.coalesce("primary_in", F.lit(0)) - F.coalesce("secondary_out", F.lit(0)) - change).alias("drift"),
    )
    return conform(
        out,
        "distribution_id bigint, product_id bigint, year int, month int, primary_in bigint, secondary_out bigint, "
        "opening bigint, closing bigint, stock_change bigint, drift bigint",
    )


def stock_cover_days(spark: SparkSession, source_dir: str, lo=None, hi=None) -> DataFrame:
    """Days of stock on hand per distributor, product and month."""
    src = Sources(spark, source_dir)
    lo, hi = period(lo, hi, stock_days(src))
    rows = ST.stock_rows(src.stock_snapshots, src.product_master)
    lines = S.sales_lines(src.sales_dump, src.product_master)
    return conform(
        ST.stock_cover_days(rows, lines, lo, hi),
        "distribution_id bigint, product_id bigint, year int, month int, closing_pieces bigint, "
        "avg_daily_pieces double, cover_days double",
    )


def primary_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distributor, product and month: primary pieces received (both
    movement types, by invoice month) against the distributor target pieces
    and against settled secondary pieces sold (by delivery month).  Each
    side is aggregated within its own fact first; a rate is 0 when its
    denominator is 0 or missing."""
    src = Sources(spark, source_dir)
    keys = ("distribution_id", "product_id", "year", "month")
    ledger = primary_ledger_all(spark, source_dir)
    received = ledger.groupBy(
        "distribution_id", "product_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.sum("total_pieces").alias("received_pieces"))
    target = (
        _distributor_targets(src)
        .groupBy("distribution_id", "product_id", F.col("target_year").alias("year"), F.col("target_month").alias("month"))
        .agg(F.sum("target_pieces").alias("target_pieces"))
    )
    lines = S.sales_lines(src.sales_dump, src.product_master)
    sold = lines.where(F.col("is_settled")).groupBy(*keys).agg(F.sum("total_pieces_delivered").alias("sold_pieces"))
    out = drill_across([received, target, sold], keys).select(
        *keys,
        "received_pieces",
        "target_pieces",
        "sold_pieces",
        safe_div(F.col("received_pieces"), F.col("target_pieces")).alias("fill_vs_target"),
        safe_div(F.col("received_pieces"), F.col("sold_pieces")).alias("fill_vs_sales"),
    )
    return conform(
        out,
        "distribution_id bigint, product_id bigint, year int, month int, received_pieces bigint, target_pieces bigint, "
        "sold_pieces bigint, fill_vs_target double, fill_vs_sales double",
    )
