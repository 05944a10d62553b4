"""Management reports over the sales lines, coverage and visits.

Each report aggregates first and compares or ranks the small aggregate:
day-over-day and month-over-month changes are self-joins of daily or monthly
totals on the previous calendar period (not the previous row with sales);
rankings run within one distributor's outlets or one distributor-month's
bookers.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.functions import norm, safe_div
from salesgrid.operators.coverage import z
from salesgrid.operators.ranking import ranked_running_sum
from salesgrid.operators.sales import is_productive, is_unplanned_route
from salesgrid.operators.slicing import drill_across, hierarchy_rollup, slice_fact
from salesgrid.sources.tables import as_date


def settled_value(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Delivered net amount of settled lines of any type per group."""
    return lines.where(F.col("is_settled")).groupBy(*by).agg(F.sum("net_amount").alias("value"))


def outlet_pareto(lines: DataFrame, cut: float = 0.8) -> DataFrame:
    """Rank each distributor's outlets by delivered value (ties on outlet id)
    with the cumulative share; an outlet is core while the share before it is
    under ``cut``.  Outlets without positive value are left out.

    Lines are first reduced to one row per outlet; ranks and running sums
    come from a range-partitioned prefix sum, so one distributor's outlets
    never have to fit in a single task.
    """
    per_outlet = settled_value(lines, ["distribution_id", "customer_id"]).where(F.col("value") > 0)
    ranked = ranked_running_sum(
        per_outlet, ["distribution_id"], [F.col("value").desc(), F.col("customer_id").asc()], "value"
    )
    before = F.col("running") - F.col("value")
    return ranked.select(
        "distribution_id",
        "customer_id",
        "value",
        "rank",
        (F.col("running").cast("double") / F.col("group_total").cast("double")).alias("cum_share"),
        (before < F.lit(Decimal(str(cut))) * F.col("group_total")).alias("is_core"),
    )


def previous_day_change(lines: DataFrame) -> DataFrame:
    """Daily settled value per distributor beside the previous calendar
    day's, with the change."""
    daily = settled_value(lines, ["distribution_id", F.col("delivery_date").alias("date")])
    prev = daily.select(
        "distribution_id", F.date_add("date", 1).alias("date"), F.col("value").alias("previous_value")
    )
    out = daily.join(prev, ["distribution_id", "date"], "left")
    return out.withColumn("change", F.col("value") - F.col("previous_value"))


def previous_month_change(lines: DataFrame) -> DataFrame:
    """Monthly settled value per distributor beside the previous calendar
    month's (January follows December), with the change."""
    monthly = settled_value(lines, ["distribution_id", "year", "month"]).withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1
    )
    prev = monthly.select("distribution_id", (F.col("_m") + 1).alias("_m"), F.col("value").alias("previous_value"))
    out = monthly.join(prev, ["distribution_id", "_m"], "left").drop("_m")
    return out.withColumn("change", F.col("value") - F.col("previous_value"))


def product_mix(lines: DataFrame) -> DataFrame:
    """Brand by category settled value, each brand's total and its share of
    all settled value."""
    cells = settled_value(lines, [F.col("brand_title").alias("brand"), F.col("category_title").alias("category")])
    brands = cells.groupBy("brand").agg(F.sum("value").alias("brand_value"))
    grand = brands.select(F.sum("brand_value")).scalar()
    shares = brands.withColumn(
        "brand_share", F.when(grand != 0, F.col("brand_value").cast("double") / grand.cast("double"))
    )
    return cells.join(shares, "brand", "inner")


def booker_days(bookers: DataFrame, lo, hi) -> DataFrame:
    """Every booker on every day of [lo, hi], generated per booker row from
    the parameters (the output itself is bookers x days)."""
    days = F.sequence(F.lit(as_date(lo)), F.lit(as_date(hi)))
    return bookers.where(F.lit(as_date(lo) <= as_date(hi))).select(
        F.col("staff_id").alias("order_booker_id"), "distribution_id", F.explode(days).alias("date")
    )


def booker_activity_grid(bookers: DataFrame, lines: DataFrame, lo, hi) -> DataFrame:
    """Productive calls and settled value for every booker and day, zero on
    idle days."""
    lo_d, hi_d = as_date(lo), as_date(hi)
    window = lines.where(
        F.col("is_settled") & (F.col("delivery_date") >= F.lit(lo_d)) & (F.col("delivery_date") <= F.lit(hi_d))
    )
    daily = window.groupBy("order_booker_id", F.col("delivery_date").alias("date")).agg(
        F.count_distinct(F.when(F.col("is_sales"), F.col("invoice_code"))).alias("productive_calls"),
        F.sum("net_amount").alias("value"),
    )
    grid = booker_days(bookers, lo_d, hi_d)
    out = grid.join(daily, ["order_booker_id", "date"], "left")
    return out.select(
        "order_booker_id",
        "distribution_id",
        "date",
        F.coalesce("productive_calls", F.lit(0)).alias("productive_calls"),
        F.coalesce(F.col("value"), F.lit(0).cast("decimal(38,4)")).alias("value"),
    )


def sales_by_dimension_slice(lines: DataFrame, distributors: DataFrame, vans: DataFrame, outlets: DataFrame) -> DataFrame:
    """Settled sales of active distributors by van vehicle type and outlet
    channel; unmatched vans or outlets stay under a NULL label.

    Lines are summed per (van, outlet) before the dimension lookups, so the
    joins see one row per pair instead of every line, and a hot or NULL van
    key costs one partial row per task.
    """
    active = distributors.where(F.col("active_flag") == 1)
    pairs = (
        slice_fact(lines.where(F.col("is_settled")), filters=[(active, "distribution_id")])
        .groupBy("van_id", "customer_id")
        .agg(
            F.sum("net_amount").alias("value"),
            F.sum("total_pieces_delivered").alias("pieces"),
            F.count("*").alias("lines"),
        )
    )
    labelled = slice_fact(pairs, [(vans, "van_id", ["vehicle_type"]), (outlets, "customer_id", ["channel"])])
    return labelled.groupBy("vehicle_type", "channel").agg(
        F.sum("value").alias("value"), F.sum("pieces").alias("pieces"), F.sum("lines").alias("lines")
    )


def batch_attributes(batch_prices: DataFrame) -> DataFrame:
    """Per product and batch code (trimmed, case-blind): the batch id and the
    expiry date and tax text of that batch's smallest tax line."""
    ids = batch_prices.groupBy("product_id", norm("batch_code_name").alias("_code")).agg(
        F.min("batch_code_id").alias("batch_code_id")
    )
    attrs = batch_prices.groupBy("batch_code_id").agg(
        F.min_by(F.struct("expiry_date", "tax_description"), F.col("tax_id")).alias("_a")
    )
    return ids.join(attrs, "batch_code_id", "inner").select(
        "product_id", "_code", F.col("_a.expiry_date").alias("expiry_date"), F.col("_a.tax_description").alias("tax_description")
    )


def sales_by_batch_expiry(lines: DataFrame, batch_prices: DataFrame) -> DataFrame:
    """Settled sales by the expiry month and tax type of the batch sold.

    Lines are summed per product and batch code before the batch lookup, so lines
    without a code don't pile up on one join key.
    """
    sold = (
        lines.where(F.col("is_settled"))
        .groupBy("product_id", norm("batch_code").alias("_code"))
        .agg(F.sum("net_amount").alias("value"), F.sum("total_pieces_delivered").alias("pieces"))
    )
    return (
        sold.join(batch_attributes(batch_prices), ["product_id", "_code"], "left")
        .groupBy(
            F.year("expiry_date").alias("expiry_year"),
            F.month("expiry_date").alias("expiry_month"),
            F.upper(F.trim("tax_description")).alias("tax_description"),
        )
        .agg(F.sum("value").alias("value"), F.sum("pieces").alias("pieces"))
    )


def wide_sales(
    lines: DataFrame, distributors: DataFrame, products: DataFrame, outlets: DataFrame, bookers: DataFrame,
    salesmen: DataFrame, vans: DataFrame, batch_prices: DataFrame,
) -> DataFrame:
    """Every sales line with the attributes of its dimension members and the rules for
    booked, delivered and planned sales as flags.  The dimensions have unique ids, so no
    line is repeated or lost; without a member its attributes are NULL."""
    labelled = slice_fact(
        lines.withColumn("_code", norm("batch_code")),
        [
            (distributors, "distribution_id", ["distribution_name", "level1", "level2", "level3"]),
            (products, "product_id", ["category", "brand", "product_name"]),
            (outlets, "customer_id", ["customer_name", "channel_name", "sub_channel"]),
            (bookers, "order_booker_id", ["order_booker_name"]),
            (salesmen, "salesman_id", ["salesman_name"]),
            (vans, "van_id", ["vehicle_type"]),
        ],
    )
    return labelled.join(batch_attributes(batch_prices), ["product_id", "_code"], "left").withColumns(
        {
            "total_tons": F.col("line_tons"),
            "is_delivered": F.col("is_settled"),
            "is_sale": F.coalesce("is_sales", F.lit(False)),
            "is_planned": ~F.coalesce(is_unplanned_route(), F.lit(True)),
        }
    )


def rollup_measures(counts: Sequence[str]):
    """Settled value, and the sum of each of the columns ``counts``."""
    return [F.sum("_value").alias("value"), *(F.sum(c).alias(c) for c in counts)]


def pre_aggregate(settled: DataFrame, keys: Sequence[str], distinct_col: str) -> DataFrame:
    """Settled lines reduced to one row per hierarchy path and distinct value,
    with their value (``_value``) and whether any of them is a Sales line
    (``_productive``)."""
    return settled.groupBy(*keys, distinct_col).agg(
        F.sum("net_amount").alias("_value"), F.bool_or("is_sales").alias("_productive")
    )


def distinct_rollup(rows: DataFrame, levels: Sequence[str], distinct_col: str, alias: str) -> DataFrame:
    """Settled value and a distinct count over settled Sales lines at each level
    of a hierarchy, from pre-aggregated ``rows``.

    With the rows of a distinct value sorted by their path, a row is the value's
    first in a group if its path up to that level differs from the row before.
    Only first rows count, so the rollup adds up one row per path instead of
    copying every distinct value for each level.
    """
    by_path = Window.partitionBy(distinct_col, "_productive").orderBy(*levels)
    first = [F.row_number().over(by_path) == 1]
    for level in levels:
        first.append(first[-1] | ~F.lag(level).over(by_path).eqNullSafe(F.col(level)))
    counted = F.col("_productive") & F.col(distinct_col).isNotNull()
    counts = {f"_count_{depth}": counted & is_first for depth, is_first in enumerate(first)}
    paths = rows.withColumns(counts).groupBy(*levels)
    paths = paths.agg(F.sum("_value").alias("_value"), *(F.count_if(c).alias(c) for c in counts))
    rolled = hierarchy_rollup(paths, levels, rollup_measures([*counts]))
    return rolled.select(*levels, "value", F.get(F.array(*counts), F.col("level")).alias(alias), "level")


def sales_hierarchy_rollup(lines: DataFrame) -> DataFrame:
    """Settled value and productive outlets with subtotals by category,
    brand and product, and a grand total."""
    levels = ["category", "brand", "product_id"]
    settled = lines.where(F.col("is_settled")).withColumnsRenamed({"category_title": "category", "brand_title": "brand"})
    return distinct_rollup(pre_aggregate(settled, levels, "customer_id"), levels, "customer_id", "productive_outlets")


def territory_sales_rollup(lines: DataFrame, distributors: DataFrame) -> DataFrame:
    """Settled value and productive outlets with subtotals by region, area,
    territory and distributor, and a grand total."""
    levels = distributors.select(
        "distribution_id",
        F.col("level1_name").alias("level1"),
        F.col("level2_name").alias("level2"),
        F.col("level3_name").alias("level3"),
    )
    per_outlet = pre_aggregate(lines.where(F.col("is_settled")), ["distribution_id"], "customer_id")
    named = per_outlet.join(levels, "distribution_id", "left")
    return distinct_rollup(
        named, ["level1", "level2", "level3", "distribution_id"], "customer_id", "productive_outlets"
    )


def calendar_sales_rollup(lines: DataFrame) -> DataFrame:
    """Settled value and productive calls with subtotals by year, quarter,
    month and day, and a grand total."""
    settled = lines.where(F.col("is_settled")).withColumns(
        {"quarter": F.quarter("delivery_date"), "date": F.col("delivery_date")}
    )
    levels = ["year", "quarter", "month", "date"]
    return distinct_rollup(pre_aggregate(settled, levels, "invoice_code"), levels, "invoice_code", "productive_calls")


def total_outlets(outlets: DataFrame) -> DataFrame:
    """Distinct outlet codes per distributor and channel."""
    return outlets.groupBy("distribution_id", "channel").agg(F.count_distinct("code").alias("total_outlets"))


def approx_outlet_reach(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct productive outlets per distributor and delivery
    month from a HyperLogLog++ sketch (relative standard deviation ``rsd``);
    the groups themselves are exact."""
    return (
        lines.where(is_productive())
        .groupBy("distribution_id", "year", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_outlets"))
    )


def clamp01(col) -> F.Column:
    c = F.coalesce(col, F.lit(0.0))
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def booker_scorecard(
    bookers: DataFrame,
    lines: DataFrame,
    coverage: DataFrame,
    visits_flags: DataFrame,
    booker_targets: DataFrame,
    product_master: DataFrame,
    weights: Sequence[float] = (0.35, 0.30, 0.20, 0.15),
) -> DataFrame:
    """Weighted monthly booker score from sales achievement, route
    productivity, visit compliance and brand breadth, each clamped to [0, 1]
    and 0 when missing, ranked within distributor and month.

    ``visits_flags`` holds the compliance-flag rows (booker, date, visits,
    compliant_visits).  A booker-month is scored when it has any sales line,
    coverage row or visit; each source is aggregated once to that grain.
    """
    key = ["order_booker_id", "year", "month"]
    sales = lines.groupBy(*key).agg(
        F.sum(F.when(F.col("is_settled"), F.col("line_tons"))).alias("_tons"),
        F.count_distinct(F.when(is_productive(), F.col("invoice_code"))).alias("_calls"),
        F.count_distinct(F.when(is_productive(), F.col("brand_title"))).alias("_brands"),
    )
    sched = coverage.withColumns({"year": F.year("visit_date"), "month": F.month("visit_date")}).groupBy(*key).agg(
        F.count("customer_id").alias("_sched")
    )
    compliance = (
        visits_flags.withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy(*key)
        .agg(F.sum("compliant_visits").alias("_ok"), F.sum("visits").alias("_visits"))
    )
    target = booker_targets.groupBy(
        "order_booker_id", F.col("target_year").alias("year"), F.col("target_month").alias("month")
    ).agg(F.sum("target_tonnage").alias("_target"))
    all_brands = product_master.select(F.count_distinct("brand_title")).scalar()
    staff = bookers.select(F.col("staff_id").alias("order_booker_id"), "distribution_id")
    present = drill_across([sales, sched, compliance], key).join(staff, "order_booker_id", "inner")
    scored = present.join(target, key, "left").select(
        "distribution_id",
        *key,
        clamp01(safe_div(F.col("_tons"), F.col("_target"))).alias("sales"),
        clamp01(safe_div(F.coalesce("_calls", F.lit(0)), F.col("_sched"))).alias("route"),
        clamp01(safe_div(F.col("_ok"), F.col("_visits"))).alias("time_gps"),
        clamp01(safe_div(F.coalesce("_brands", F.lit(0)), all_brands)).alias("mix"),
    )
    w = [float(x) for x in weights]
    score = F.col("sales") * w[0] + F.col("route") * w[1] + F.col("time_gps") * w[2] + F.col("mix") * w[3]
    order = Window.partitionBy("distribution_id", "year", "month").orderBy(F.col("score").desc())
    return scored.withColumn("score", score).withColumn("rank", F.dense_rank().over(order))


def booker_month_performance(
    lines: DataFrame, coverage: DataFrame, booker_targets: DataFrame
) -> DataFrame:
    """Month-end booker pack: delivered tons, target tons and achievement,
    productive calls and outlets, assigned shops, productivity rates and drop
    size in kilograms, each aggregated within its own fact first."""
    key = ["distribution_id", "order_booker_id", "year", "month"]
    sales = lines.groupBy(*key).agg(
        F.sum(F.when(F.col("is_settled"), F.col("line_tons"))).alias("delivered_tons"),
        F.sum(F.when(F.col("is_settled"), F.col("line_kg"))).alias("_kg"),
        F.count_distinct(F.when(is_productive(), F.col("invoice_code"))).alias("productive_calls"),
        F.count_distinct(F.when(is_productive(), F.col("customer_id"))).alias("unique_productive_outlets"),
    )
    target = booker_targets.groupBy(
        "distribution_id", "order_booker_id", F.col("target_year").alias("year"), F.col("target_month").alias("month")
    ).agg(F.sum("target_tonnage").alias("target_tons"))
    assigned = coverage.withColumns({"year": F.year("visit_date"), "month": F.month("visit_date")}).groupBy(*key).agg(
        F.count_distinct("customer_id").alias("assigned_unique"), F.count("customer_id").alias("_sched")
    )
    out = drill_across([sales, target, assigned], key)
    return out.select(
        *key,
        "delivered_tons",
        "target_tons",
        safe_div(F.col("delivered_tons"), F.col("target_tons")).alias("achievement"),
        z("productive_calls").alias("productive_calls"),
        z("unique_productive_outlets").alias("unique_productive_outlets"),
        z("assigned_unique").alias("assigned_unique"),
        safe_div(z("unique_productive_outlets"), F.col("assigned_unique")).alias("unique_productivity"),
        safe_div(z("productive_calls"), F.col("_sched")).alias("scheduled_productivity"),
        safe_div(F.col("_kg"), z("unique_productive_outlets")).alias("drop_size_kg"),
    )


def salesman_van_delivery(lines: DataFrame) -> DataFrame:
    """Settled deliveries per salesman and van each month: value, pieces,
    drops (distinct outlets delivered to) and the value of returns taken
    back.  Lines without a salesman or van stay under a NULL key."""
    key = ["distribution_id", "salesman_id", "van_id", "year", "month"]
    settled = lines.where(F.col("is_settled"))
    is_return = ~F.col("is_sales")
    return settled.groupBy(*key).agg(
        F.sum("net_amount").alias("delivered_value"),
        F.sum("total_pieces_delivered").alias("delivered_pieces"),
        F.count_distinct(F.when(F.col("is_sales"), F.col("customer_id"))).alias("drops"),
        F.sum(F.when(is_return, F.col("net_amount"))).alias("return_value"),
    )


def return_rate_by_outlet(lines: DataFrame) -> DataFrame:
    """Settled return value against settled sales value per outlet and
    month; the rate is the returned share, NULL where returns meet no sales."""
    key = ["distribution_id", "customer_id", "year", "month"]
    settled = lines.where(F.col("is_settled"))
    sums = settled.groupBy(*key).agg(
        F.sum(F.when(F.col("is_sales"), F.col("net_amount"))).alias("sales_value"),
        F.sum(F.when(~F.col("is_sales"), F.col("net_amount"))).alias("return_value"),
    )
    returned = F.abs(F.coalesce("return_value", F.lit(0)))
    unmatched = (returned > 0) & (F.coalesce("sales_value", F.lit(0)) == 0)
    return sums.withColumn("return_rate", F.when(~unmatched, safe_div(returned, F.col("sales_value"))))


def booker_daily_scorecard(
    bookers: DataFrame,
    lines: DataFrame,
    coverage: DataFrame,
    visits_flags: DataFrame,
    booker_targets: DataFrame,
    product_master: DataFrame,
    lo,
    hi,
    weights: Sequence[float] = (0.35, 0.30, 0.20, 0.15),
) -> DataFrame:
    """The daily tracker: every booker on every day of [lo, hi], idle days at
    zero, scored on the same four components as the monthly scorecard at day
    grain: delivered tons against the day's share of the monthly target,
    calls against scheduled shops, compliant visits against visits, and
    brands sold against all brands.  Ranked within distributor and day."""
    key = ["order_booker_id", "date"]
    sales = lines.groupBy("order_booker_id", F.col("delivery_date").alias("date")).agg(
        F.sum(F.when(F.col("is_settled"), F.col("line_tons"))).alias("_tons"),
        F.count_distinct(F.when(is_productive(), F.col("invoice_code"))).alias("_calls"),
        F.count_distinct(F.when(is_productive(), F.col("brand_title"))).alias("_brands"),
    )
    sched = coverage.groupBy("order_booker_id", F.col("visit_date").alias("date")).agg(
        F.count("customer_id").alias("_sched")
    )
    compliance = visits_flags.select(*key, F.col("compliant_visits").alias("_ok"), F.col("visits").alias("_visits"))
    monthly = booker_targets.groupBy(
        "order_booker_id", F.col("target_year").alias("year"), F.col("target_month").alias("month")
    ).agg(F.sum("target_tonnage").alias("_month_target"))
    all_brands = product_master.select(F.count_distinct("brand_title")).scalar()
    grid = booker_days(bookers, lo, hi).withColumns({"year": F.year("date"), "month": F.month("date")})
    joined = (
        grid.join(sales, key, "left")
        .join(sched, key, "left")
        .join(compliance, key, "left")
        .join(monthly, ["order_booker_id", "year", "month"], "left")
    )
    day_target = F.col("_month_target") / F.dayofmonth(F.last_day("date")).cast("double")
    scored = joined.select(
        "distribution_id",
        *key,
        clamp01(safe_div(F.col("_tons"), day_target)).alias("sales"),
        clamp01(safe_div(F.coalesce("_calls", F.lit(0)), F.col("_sched"))).alias("route"),
        clamp01(safe_div(F.col("_ok"), F.col("_visits"))).alias("time_gps"),
        clamp01(safe_div(F.coalesce("_brands", F.lit(0)), all_brands)).alias("mix"),
    )
    w = [float(x) for x in weights]
    score = F.col("sales") * w[0] + F.col("route") * w[1] + F.col("time_gps") * w[2] + F.col("mix") * w[3]
    order = Window.partitionBy("distribution_id", "date").orderBy(F.col("score").desc())
    return scored.withColumn("score", score).withColumn("rank", F.dense_rank().over(order))
