"""Streaming jobs over the source folder.

``trigger`` defaults to processing everything available and stopping (a
scheduled incremental run); pass ``{"processingTime": "1 minute"}`` to keep a
query running.  Each query keeps its checkpoint beside its output, so a
restart resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesgrid.functions import is_text, norm
from salesgrid.functions.text import NON_PRODUCTIVE, SETTLED
from salesgrid.operators import facts as FX
from salesgrid.operators import loads as L
from salesgrid.operators import visits as V
from salesgrid.operators.conform import conform, parse_schema
from salesgrid.sources import read_source, stream_source
from salesgrid.streaming import update_log

AVAILABLE_NOW = {"availableNow": True}

SALES_TOTALS_KEYS = ("distribution_id", "delivery_date")
SALES_TOTALS = "distribution_id bigint, delivery_date date, value decimal(38,4), pieces bigint, lines bigint"


def start_sales_daily_totals(
    spark: SparkSession, source_dir: str, out_dir: str, trigger: dict | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Keep per-distributor daily settled value, pieces and line counts
    current as invoice lines arrive.

    There is no watermark: a line delivered weeks before the others still
    updates its day.  The aggregation state holds one row per distributor and
    day, which grows with the calendar, not with the lines.
    """
    product = read_source(spark, source_dir, "product_master").select("product_id")
    lines = (
        stream_source(spark, source_dir, "sales_dump", max_files)
        .where(F.col("delivery_date").isNotNull())
        .join(product, "product_id", "inner")
        .where(norm("status") == SETTLED)
    )
    totals = lines.groupBy(*SALES_TOTALS_KEYS).agg(
        F.sum("net_amount").cast("decimal(38,4)").alias("value"),
        F.sum("total_pieces_delivered").alias("pieces"),
        F.count("*").alias("lines"),
    )
    log_dir = f"{out_dir.rstrip('/')}/updates"
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: update_log.write_batch(batch, batch_id, log_dir))
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_sales_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = update_log.read_current(spark, f"{out_dir.rstrip('/')}/updates", SALES_TOTALS_KEYS, parse_schema(SALES_TOTALS))
    return conform(cur, SALES_TOTALS)


COMPLIANCE = (
    "order_booker_id bigint, date date, visits bigint, compliant_visits bigint, distance_breach boolean, "
    "time_breach boolean, flagged boolean"
)
VISIT = (
    "visit_id bigint, order_booker_id bigint, customer_id bigint, latitude string, longitude string, "
    "visited_at timestamp_ntz"
)


def _add_visits(batch: DataFrame, outlets: DataFrame, out_dir: str, max_m: float, hours: tuple[int, int]) -> None:
    """Store the visits of a micro-batch that are new, and recompute the flags
    of the days they belong to.  A batch that runs again changes nothing."""
    visits, flags = f"{out_dir}/visits", f"{out_dir}/flags"
    rows = conform(batch, VISIT).withColumn("visit_date", F.to_date("visited_at")).dropDuplicates(["visit_id"])
    days = [r[0] for r in rows.select("visit_date").distinct().collect()]  # the days of one upload
    if not days:
        return
    touched = F.col("visit_date").isin([d for d in days if d is not None])
    if None in days:
        touched |= F.col("visit_date").isNull()
    L.load_new_keys(rows, visits, "visit_date", ["visit_id"], touched)
    stored = L.read_table(batch.sparkSession, visits, rows.schema).where(touched)
    current = V.compliance_flags(V.with_distance(V.unique_visits(stored.drop("visit_date")), outlets), max_m, hours)
    L.overwrite_partitions(conform(current, COMPLIANCE), flags, ["date"])


def start_visit_compliance(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    max_m: float = 100,
    hours: tuple[int, int] = (9, 18),
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Flag booker days with a visit too far from its outlet or outside
    working hours, continuously from visit uploads.

    Visits are kept in a table partitioned by day, each once, and an upload
    recomputes the days it touches.  There is no lateness limit: a visit from last
    year still updates its day, and one from a handheld whose clock runs ahead
    costs no other visit.
    """
    outlets = read_source(spark, source_dir, "outlets")
    out_dir = out_dir.rstrip("/")
    return (
        stream_source(spark, source_dir, "visit_log", max_files)
        .writeStream.foreachBatch(lambda batch, _batch_id: _add_visits(batch, outlets, out_dir, max_m, hours))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_visit_compliance(spark: SparkSession, out_dir: str) -> DataFrame:
    return conform(L.read_table(spark, f"{out_dir.rstrip('/')}/flags", parse_schema(COMPLIANCE)), COMPLIANCE)


def _append_failed_visits(batch: DataFrame, target: str) -> None:
    """Append a micro-batch's no-sale visits to the failed-visit fact,
    skipping visit ids already loaded on the same days (so resent copies and
    replayed batches add nothing)."""
    rows = FX.failed_visit_fact(batch.dropDuplicates(["visit_id"]))
    days = [r[0] for r in rows.select("created_date").distinct().collect()]
    if not days:
        return
    L.load_new_keys(rows, target, "created_date", ["visit_id"], F.col("created_date").isin(days))


def start_failed_visits_load(
    spark: SparkSession, source_dir: str, target: str, trigger: dict | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Append no-sale visits to the failed-visit fact as uploads stream in,
    each visit once."""
    visits = stream_source(spark, source_dir, "visit_log", max_files).where(is_text("outcome", NON_PRODUCTIVE))
    return (
        visits.writeStream.foreachBatch(lambda batch, _batch_id: _append_failed_visits(batch, target))
        .option("checkpointLocation", f"{target.rstrip('/')}_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
