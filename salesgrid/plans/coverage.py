"""Coverage and productivity jobs.

Both tables are kept by month.  A nightly run rebuilds the months that its changes
touch, those of outlets and bookers included, and leaves the others as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators import coverage as C
from salesgrid.operators import dimensions as D
from salesgrid.operators import facts as FX
from salesgrid.operators import sales as S
from salesgrid.operators.conform import conform, parse_schema
from salesgrid.operators.versions import read_current, replace_partitions, replace_table
from salesgrid.session import ensure_checkpoint_dir, work_dir
from salesgrid.sources import Sources, scan_window

COVERAGE_PART = "distribution_id bigint, order_booker_id bigint, customer_id bigint, visit_date date, src string"
ASSIGNED_SHOPS = (
    COVERAGE_PART + ", distribution_key bigint, order_booker_key bigint, date_key string, customer_date_key string"
)


def coverage_of(src: Sources) -> DataFrame:
    """The assigned-shops rows built from the sources, unwritten."""
    lines = S.sales_lines(src.sales_dump, src.product_master)
    return C.assigned_shops(
        C.planned_shops(src.route_plans, src.outlets, src.field_staff),
        C.unplanned_sale_shops(lines),
        C.unplanned_failed_shops(src.visit_log),
    )


PERIOD = "period"  # the month as a number such as 202602, 0 for rows without a date
MEMBERS = "kind string, id bigint"


def _period(day: Column | str) -> Column:
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def _members(src: Sources) -> DataFrame:
    """The outlets and bookers whose plans count today."""
    outlets = src.outlets.where(F.col("active")).select(F.lit("customer_id").alias("kind"), F.col("customer_id").alias("id"))
    bookers = D.bookers(src.field_staff).select(F.lit("order_booker_id").alias("kind"), F.col("staff_id").alias("id"))
    return conform(outlets.unionAll(bookers), MEMBERS)


def _members_path(target: str) -> str:
    # Inside the table folder; names starting with "_" are hidden from readers.
    return f"{target.rstrip('/')}/_members"


def touched_months(src: Sources, target: str, lo, hi) -> list[int] | None:
    """Months of the table at ``target`` that need a rebuild after a night that loaded
    [lo, hi], or None for all of them.

    These are the months of the sales, visits and newly created plans in the window, and
    those with plans of outlets or bookers that came, left or were switched on or off
    since the table was last built.
    """
    before = read_current(src.spark, _members_path(target), parse_schema(MEMBERS))
    if lo is None or before.isEmpty():
        return None
    sides = _members(src).withColumn("side", F.lit(1)).unionAll(before.withColumn("side", F.lit(-1)))
    changed = sides.groupBy("kind", "id").agg(F.sum("side").alias("side")).where("side != 0").select("kind", "id")
    plans = src.route_plans
    days = [
        scan_window(src.sales_dump, "delivery_date", lo, hi).select("delivery_date"),
        scan_window(src.visit_log.where(FX.is_failed_visit()), "visited_at", lo, hi).select(F.to_date("visited_at")),
        scan_window(plans, "created_on", lo, hi).select("visit_date"),
        *(
            plans.join(changed.where(F.col("kind") == key).select(F.col("id").alias(key)), key, "left_semi").select("visit_date")
            for key in ("customer_id", "order_booker_id")
        ),
        # Days of the window count even where their last sale was withdrawn.
        src.spark.range(1).select(F.explode(F.sequence(F.lit(lo).cast("date"), F.lit(hi).cast("date")))),
    ]
    months = reduce(DataFrame.unionAll, [d.select(_period(d.columns[0]).alias(PERIOD)) for d in days]).distinct()
    return sorted(r[0] for r in months.where(F.col(PERIOD) > 0).collect())


def _rebuild(src: Sources, target: str, rows, columns: str, months: list[int] | None) -> DataFrame:
    """Replace ``months`` of a table, or all, with what ``rows`` makes of the sources.
    The members are read before and noted last, so no change of theirs is missed."""
    ensure_checkpoint_dir(src.spark)
    members = _members(src).checkpoint()
    built = rows(src if months is None else src.of_months(months))
    table = replace_partitions(built, target, [PERIOD], None if months is None else [(m,) for m in months])
    replace_table(members, _members_path(target))
    return conform(table, columns)


def planned_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage rows from the journey plan."""
    src = Sources(spark, source_dir)
    return conform(C.planned_shops(src.route_plans, src.outlets, src.field_staff), COVERAGE_PART)


def unplanned_sale_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage rows for settled off-route sales, one per invoice."""
    src = Sources(spark, source_dir)
    return conform(C.unplanned_sale_shops(S.sales_lines(src.sales_dump, src.product_master)), COVERAGE_PART)


def unplanned_failed_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage rows for failed visits without a route."""
    src = Sources(spark, source_dir)
    return conform(C.unplanned_failed_shops(src.visit_log), COVERAGE_PART)


def assigned_shops_build(
    spark: SparkSession, source_dir: str, target: str | None = None, lo=None, hi=None
) -> DataFrame:
    """Write the assigned-shops table and read it back.  With ``lo`` and ``hi``, only
    the months that a load of these days touches are rebuilt."""
    src, target = Sources(spark, source_dir), target or work_dir(spark, "assigned_shops")

    def rows(part: Sources) -> DataFrame:
        return conform(coverage_of(part), ASSIGNED_SHOPS).withColumn(PERIOD, _period("visit_date"))

    return _rebuild(src, target, rows, ASSIGNED_SHOPS, touched_months(src, target, lo, hi))


def assigned_shop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique and scheduled assigned shops per booker and month."""
    src = Sources(spark, source_dir)
    return conform(
        C.assigned_counts(coverage_of(src)),
        "distribution_id bigint, order_booker_id bigint, year int, month int, assigned_unique bigint, "
        "assigned_scheduled bigint",
    )


def productivity_rates(spark: SparkSession, source_dir: str, brand: str | None = None) -> DataFrame:
    """Unique and scheduled productivity per booker and month, optionally
    for one brand (which filters only the numerators)."""
    src = Sources(spark, source_dir)
    lines = S.sales_lines(src.sales_dump, src.product_master)
    return conform(
        C.productivity_rates(lines, coverage_of(src), brand),
        "distribution_id bigint, order_booker_id bigint, year int, month int, unique_productivity double, "
        "scheduled_productivity double",
    )


PRODUCTIVITY = (
    "distribution_id bigint, order_booker_id bigint, year int, month int, date_target_key string, "
    "scheduled_planned bigint, unique_planned bigint, scheduled_visits bigint, unique_visits bigint, "
    "scheduled_productive bigint, unique_productive bigint"
)


def productivity_monthly_build(
    spark: SparkSession, source_dir: str, target: str | None = None, lo=None, hi=None
) -> DataFrame:
    """Write the monthly productivity table and read it back.  With ``lo`` and ``hi``,
    only the months that a load of these days touches are rebuilt."""
    src, target = Sources(spark, source_dir), target or work_dir(spark, "fact_productivity")

    def rows(part: Sources) -> DataFrame:
        lines = S.sales_lines(part.sales_dump, part.product_master)
        table = conform(C.productivity_monthly(lines, coverage_of(part), part.visit_log), PRODUCTIVITY)
        return table.withColumn(PERIOD, F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0)))

    return _rebuild(src, target, rows, PRODUCTIVITY, touched_months(src, target, lo, hi))


def coverage_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, outlets and share per coverage source, distributor and month."""
    src = Sources(spark, source_dir)
    cols = ", ".join(
        f"{p}_visits bigint, {p}_outlets bigint, {p}_share double" for p in ("pjp", "ups", "unf")
    )
    return conform(C.coverage_mix(coverage_of(src)), f"distribution_id bigint, year int, month int, {cols}")


def route_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each planned booker-outlet-day classed sold, visited or missed."""
    src = Sources(spark, source_dir)
    lines = S.sales_lines(src.sales_dump, src.product_master)
    planned = C.planned_shops(src.route_plans, src.outlets, src.field_staff)
    return conform(
        C.route_compliance(planned, lines, src.visit_log),
        "distribution_id bigint, order_booker_id bigint, customer_id bigint, visit_date date, outcome string",
    )


def booker_daily_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily assigned shops, productive outlets and rates per booker."""
    src = Sources(spark, source_dir)
    lines = S.sales_lines(src.sales_dump, src.product_master)
    return conform(
        C.booker_daily_productivity(lines, coverage_of(src)),
        "distribution_id bigint, order_booker_id bigint, date date, assigned_unique bigint, "
        "assigned_scheduled bigint, productive_outlets bigint, productive_calls bigint, "
        "unique_productivity double, scheduled_productivity double",
    )
