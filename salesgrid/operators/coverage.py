"""Coverage: which outlets a booker was meant to or did cover each day, and
the productivity measures built on it.

The assigned-shops table stacks three sources without deduplication:
planned visits (the journey plan), off-route settled sales (one row per
invoice) and off-route failed visits (one row per outlet and day).  Every
measure here aggregates each source to the booker-period grain first and only
then joins, so no fact multiplies another's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions import day_key, is_text, month_key_of, norm, safe_div, surrogate_key
from salesgrid.functions.text import NON_PRODUCTIVE, SRC_PLANNED, SRC_UNPLANNED_FAILED, SRC_UNPLANNED_SALE, UNPLANNED_ROUTE
from salesgrid.operators.dimensions import bookers
from salesgrid.operators.sales import is_productive
from salesgrid.operators.slicing import full_join

COVERAGE_COLUMNS = ("distribution_id", "order_booker_id", "customer_id", "visit_date", "src")
BOOKER_MONTH = ("distribution_id", "order_booker_id", "year", "month")


def planned_shops(route_plans: DataFrame, outlets: DataFrame, field_staff: DataFrame) -> DataFrame:
    """Planned visits to outlets that are active today, by existing bookers.

    Not deduplicated: an outlet planned twice for a day gives two rows.
    Deactivating an outlet removes its past plans too.  Both lookups are
    semi-joins, which never multiply plan rows.
    """
    active = outlets.where(F.col("active")).select("customer_id")
    staff = bookers(field_staff).select(F.col("staff_id").alias("order_booker_id"))
    return (
        route_plans.where(F.col("is_route"))
        .join(active, "customer_id", "left_semi")
        .join(staff, "order_booker_id", "left_semi")
        .select("distribution_id", "order_booker_id", "customer_id", "visit_date", F.lit(SRC_PLANNED).alias("src"))
    )


def unplanned_sale_shops(lines: DataFrame) -> DataFrame:
    """Settled sales off the planned route (blank or 'Unplaned Route'; NULL
    does not qualify), one row per invoice, the invoice itself not output."""
    route = norm("route_name")
    off_route = (route == "") | (route == UNPLANNED_ROUTE)
    return (
        lines.where(is_productive() & off_route)
        .select("distribution_id", "order_booker_id", "customer_id", "delivery_date", "invoice_code")
        .distinct()
        .select(
            "distribution_id",
            "order_booker_id",
            "customer_id",
            F.col("delivery_date").alias("visit_date"),
            F.lit(SRC_UNPLANNED_SALE).alias("src"),
        )
    )


def unplanned_failed_shops(visit_log: DataFrame) -> DataFrame:
    """No-sale visits without a route, one row per booker, outlet and day."""
    return (
        visit_log.where(is_text("outcome", NON_PRODUCTIVE) & F.col("customers_route_id").isNull())
        .select("distribution_id", "order_booker_id", "customer_id", F.to_date("visited_at").alias("visit_date"))
        .distinct()
        .withColumn("src", F.lit(SRC_UNPLANNED_FAILED))
    )


def assigned_shops(planned: DataFrame, sold: DataFrame, failed: DataFrame) -> DataFrame:
    """The three coverage sources stacked, with keys added."""
    rows = planned.select(*COVERAGE_COLUMNS).unionByName(sold.select(*COVERAGE_COLUMNS)).unionByName(
        failed.select(*COVERAGE_COLUMNS)
    )
    dk = day_key("visit_date")
    return rows.select(
        *COVERAGE_COLUMNS,
        surrogate_key("distribution_id").alias("distribution_key"),
        surrogate_key("order_booker_id").alias("order_booker_key"),
        dk.alias("date_key"),
        F.concat(F.col("customer_id").cast("string"), dk).alias("customer_date_key"),
    )


def z(name: str) -> Column:
    """A count column with absent values read as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def assigned_counts(coverage: DataFrame, by: Sequence[str] = BOOKER_MONTH, date_col: str = "visit_date") -> DataFrame:
    """Distinct outlets and scheduled rows (rows with an outlet) of the
    coverage table.  Product and outlet filters never apply here."""
    cov = with_month(coverage, date_col) if "year" in by else coverage
    return cov.groupBy(*by).agg(
        F.count_distinct("customer_id").alias("assigned_unique"),
        F.count("customer_id").alias("assigned_scheduled"),
    )


def productive_outlets_and_calls(lines: DataFrame, by: Sequence[str], extra: Column | None = None) -> DataFrame:
    """Distinct outlets and invoices of settled Sales lines, optionally under
    an extra condition (a brand filter shrinks only this numerator)."""
    cond = is_productive() if extra is None else is_productive() & extra
    return lines.groupBy(*by).agg(
        F.count_distinct(F.when(cond, F.col("customer_id"))).alias("productive_outlets"),
        F.count_distinct(F.when(cond, F.col("invoice_code"))).alias("productive_calls"),
    )


def productivity_rates(lines: DataFrame, coverage: DataFrame, brand: str | None = None) -> DataFrame:
    """Productive outlets over unique assigned shops, and calls over
    scheduled shops, per booker and month; 0 when the denominator is 0 or
    absent.  Values may exceed 1."""
    extra = (F.col("brand_title") == F.lit(brand)) if brand is not None else None
    prod = productive_outlets_and_calls(lines, BOOKER_MONTH, extra)
    assigned = assigned_counts(coverage)
    both = full_join(prod, assigned, BOOKER_MONTH)
    return both.select(
        *BOOKER_MONTH,
        safe_div(F.coalesce("productive_outlets", F.lit(0)), F.col("assigned_unique")).alias("unique_productivity"),
        safe_div(F.coalesce("productive_calls", F.lit(0)), F.col("assigned_scheduled")).alias("scheduled_productivity"),
    )


def productivity_monthly(lines: DataFrame, coverage: DataFrame, visit_log: DataFrame) -> DataFrame:
    """Monthly planned, visited and productive counts per booker.

    Planned = coverage rows and their outlets; productive = settled Sales
    invoices and their outlets; visited = productive invoices plus failed
    visits (one per visit id), and the outlets of both together.
    """
    planned = with_month(coverage, "visit_date").groupBy(*BOOKER_MONTH).agg(
        F.count("*").alias("scheduled_planned"), F.count_distinct("customer_id").alias("unique_planned")
    )
    productive = lines.groupBy(*BOOKER_MONTH).agg(
        F.count_distinct(F.when(is_productive(), F.col("invoice_code"))).alias("scheduled_productive"),
        F.count_distinct(F.when(is_productive(), F.col("customer_id"))).alias("unique_productive"),
    )
    failed = with_month(
        visit_log.where(is_text("outcome", NON_PRODUCTIVE)).dropDuplicates(["visit_id"]), "visited_at"
    )
    failed_counts = failed.groupBy(*BOOKER_MONTH).agg(F.count("*").alias("_failed"))
    visited_outlets = (
        lines.where(is_productive()).select(*BOOKER_MONTH, "customer_id")
        .unionByName(failed.select(*BOOKER_MONTH, "customer_id"))
        .groupBy(*BOOKER_MONTH)
        .agg(F.count_distinct("customer_id").alias("unique_visits"))
    )
    out = full_join(full_join(full_join(planned, productive, BOOKER_MONTH), failed_counts, BOOKER_MONTH), visited_outlets, BOOKER_MONTH)
    return out.select(
        *BOOKER_MONTH,
        month_key_of("year", "month").alias("date_target_key"),
        z("scheduled_planned").alias("scheduled_planned"),
        z("unique_planned").alias("unique_planned"),
        (z("scheduled_productive") + z("_failed")).alias("scheduled_visits"),
        z("unique_visits").alias("unique_visits"),
        z("scheduled_productive").alias("scheduled_productive"),
        z("unique_productive").alias("unique_productive"),
    )


# Coverage sources and their column prefixes in the mix report.
MIX_SOURCES = (("pjp", SRC_PLANNED), ("ups", SRC_UNPLANNED_SALE), ("unf", SRC_UNPLANNED_FAILED))


def coverage_mix(coverage: DataFrame) -> DataFrame:
    """Visits, outlets and share of visits per coverage source, per
    distributor and month, in one conditional aggregate."""
    by = ("distribution_id", "year", "month")
    aggs = [F.count("*").alias("_all")]
    for prefix, label in MIX_SOURCES:
        is_src = F.col("src") == label
        aggs += [
            F.count_if(is_src).alias(f"{prefix}_visits"),
            F.count_distinct(F.when(is_src, F.col("customer_id"))).alias(f"{prefix}_outlets"),
        ]
    counted = with_month(coverage, "visit_date").groupBy(*by).agg(*aggs)
    cols = [*by]
    for prefix, _ in MIX_SOURCES:
        cols += [
            f"{prefix}_visits",
            f"{prefix}_outlets",
            safe_div(F.col(f"{prefix}_visits"), F.col("_all")).alias(f"{prefix}_share"),
        ]
    return counted.select(*cols)


def route_compliance(planned: DataFrame, lines: DataFrame, visit_log: DataFrame) -> DataFrame:
    """Class each planned booker-outlet-day as sold (a settled Sales order
    booked that day), visited (any logged visit that day) or missed."""
    keys = ["order_booker_id", "customer_id", "visit_date"]
    plan = planned.select("distribution_id", *keys).distinct()
    sold = (
        lines.where(is_productive())
        .select("order_booker_id", "customer_id", F.col("invoice_date").alias("visit_date"))
        .distinct()
        .withColumn("_sold", F.lit(True))
    )
    seen = (
        visit_log.select("order_booker_id", "customer_id", F.to_date("visited_at").alias("visit_date"))
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    flagged = plan.join(sold, keys, "left").join(seen, keys, "left")
    outcome = (
        F.when(F.col("_sold"), F.lit("sold")).when(F.col("_seen"), F.lit("visited")).otherwise(F.lit("missed"))
    )
    return flagged.select("distribution_id", *keys, outcome.alias("outcome"))


def booker_daily_productivity(lines: DataFrame, coverage: DataFrame) -> DataFrame:
    """Daily assigned shops, productive outlets and calls, and the two rates,
    per booker; days come from coverage or productive lines."""
    by = ("distribution_id", "order_booker_id", "date")
    assigned = assigned_counts(coverage.withColumnRenamed("visit_date", "date"), by, "date")
    prod = (
        lines.where(is_productive())
        .withColumnRenamed("delivery_date", "date")
        .groupBy(*by)
        .agg(
            F.count_distinct("customer_id").alias("productive_outlets"),
            F.count_distinct("invoice_code").alias("productive_calls"),
        )
    )
    both = full_join(assigned, prod, by)
    return both.select(
        *by,
        z("assigned_unique").alias("assigned_unique"),
        z("assigned_scheduled").alias("assigned_scheduled"),
        z("productive_outlets").alias("productive_outlets"),
        z("productive_calls").alias("productive_calls"),
        safe_div(z("productive_outlets"), z("assigned_unique")).alias("unique_productivity"),
        safe_div(z("productive_calls"), z("assigned_scheduled")).alias("scheduled_productivity"),
    )
