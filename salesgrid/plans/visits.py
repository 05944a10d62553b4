"""Visit-log jobs: market time, idle time, GPS distance and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.operators import visits as V
from salesgrid.operators.conform import conform
from salesgrid.sources import Sources

COMPLIANCE = (
    "order_booker_id bigint, date date, visits bigint, compliant_visits bigint, distance_breach boolean, "
    "time_breach boolean, flagged boolean"
)


def market_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last visit, span and median clock time per booker and day."""
    src = Sources(spark, source_dir)
    return conform(
        V.market_time(V.unique_visits(src.visit_log)),
        "order_booker_id bigint, date date, visits bigint, first_visit timestamp_ntz, last_visit timestamp_ntz, "
        "span_minutes double, median_seconds double",
    )


def idle_time(spark: SparkSession, source_dir: str, allowance_s: float = 1800) -> DataFrame:
    """Idle minutes per booker and day beyond the allowance between visits."""
    src = Sources(spark, source_dir)
    return conform(
        V.idle_time(V.unique_visits(src.visit_log), allowance_s), "order_booker_id bigint, date date, idle_minutes double"
    )


def gps_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metres from each visit to its outlet's stored location."""
    src = Sources(spark, source_dir)
    return conform(
        V.with_distance(V.unique_visits(src.visit_log), src.outlets),
        "visit_id bigint, order_booker_id bigint, customer_id bigint, date date, distance_m double",
    )


def compliance_flags(
    spark: SparkSession, source_dir: str, max_m: float = 100, hours: tuple[int, int] = (9, 18)
) -> DataFrame:
    """Booker days with a visit too far from its outlet or outside hours."""
    src = Sources(spark, source_dir)
    visits = V.with_distance(V.unique_visits(src.visit_log), src.outlets)
    return conform(V.compliance_flags(visits, max_m, hours), COMPLIANCE)


def approx_visit_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile visit clock times per
    booker and month."""
    src = Sources(spark, source_dir)
    return conform(
        V.approx_visit_time_quantiles(V.unique_visits(src.visit_log)),
        "order_booker_id bigint, year int, month int, visits bigint, p10_s double, p50_s double, p90_s double",
    )


def booker_day_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metres travelled between visits, visits and planned share per booker
    and day."""
    src = Sources(spark, source_dir)
    return conform(
        V.booker_day_travel(V.unique_visits(src.visit_log)),
        "order_booker_id bigint, date date, travel_m double, visits bigint, planned_share double",
    )
