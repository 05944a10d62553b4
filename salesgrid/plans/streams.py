"""Streaming jobs run as incremental batches: each call processes every
upload available in the source folder, commits its checkpoint and returns
the sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.operators import loads as L
from salesgrid.operators.conform import conform, parse_schema
from salesgrid.session import work_dir
from salesgrid.streaming import jobs as J

FAILED_VISITS_STREAM = (
    "visit_id bigint, order_booker_id bigint, customer_id bigint, customers_route_id bigint, reason_code_id int, "
    "created_on timestamp_ntz, customers_route_key bigint, date_key string"
)


def sales_stream_daily_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily settled totals per distributor kept current from the invoice
    line stream."""
    out_dir = out_dir or work_dir(spark, "sales_stream_daily_totals")
    J.start_sales_daily_totals(spark, source_dir, out_dir).awaitTermination()
    return J.read_sales_daily_totals(spark, out_dir)


def visit_compliance_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Booker-day compliance flags kept current from visit uploads."""
    out_dir = out_dir or work_dir(spark, "visit_compliance_stream")
    J.start_visit_compliance(spark, source_dir, out_dir).awaitTermination()
    return J.read_visit_compliance(spark, out_dir)


def failed_visits_stream_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The failed-visit fact appended from the visit upload stream."""
    target = target or work_dir(spark, "fact_failed_visits_stream")
    J.start_failed_visits_load(spark, source_dir, target).awaitTermination()
    written = L.read_table(spark, target, parse_schema(FAILED_VISITS_STREAM + ", created_date date"))
    return conform(written, FAILED_VISITS_STREAM)
