"""Correcting loaded history and maintaining the sales fact's layout.

The source system amends and deletes lines after they are loaded.  Three
corrections are offered:

* a range reload deletes a delivery-date range from the fact and loads it
  afresh, dropping day partitions the source no longer fills;
* change detection finds source lines that are new or amended against what
  was loaded (deletions are invisible to it), and a merge upserts them on
  invoice and product, rewriting only the day partitions holding touched keys;
* a repair of the whole history finds every day that differs, deletions included,
  and reloads exactly these.

Rows that a job both reads and overwrites are staged first with
``checkpoint()`` in the session's shared checkpoint folder, which also cuts
the lineage back to the table being replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators import dimensions as D
from salesgrid.operators import facts as FX
from salesgrid.operators import loads as L
from salesgrid.operators.conform import conform, parse_schema
from salesgrid.operators.layout import write_for_lookups
from salesgrid.plans.loads import load_sales_window
from salesgrid.session import ensure_checkpoint_dir, work_dir
from salesgrid.sources import Sources, scan_window
from salesgrid.sources.tables import as_date


REPAIRED_DAYS = (
    "delivery_date date, loaded_rows bigint, source_rows bigint, surplus_rows bigint, missing_rows bigint, "
    "net_amount_change decimal(38,4)"
)


def stored_fact():
    """The sales fact as stored: its columns plus the row id and load time."""
    return parse_schema(FX.SALES_FACT_COLUMNS + ", row_id bigint, loaded_at timestamp_ntz")


def _window(lo, hi):
    return (F.col("delivery_date") >= F.lit(as_date(lo))) & (F.col("delivery_date") <= F.lit(as_date(hi)))


def source_fact_rows(spark: SparkSession, source_dir: str, lo, hi) -> DataFrame:
    """The fact rows the source holds today for [lo, hi]."""
    src = Sources(spark, source_dir)
    rows = scan_window(src.sales_dump, "delivery_date", lo, hi)
    return conform(FX.secondary_sales_fact(rows, src.product_master), FX.SALES_FACT_COLUMNS)


def _days(df: DataFrame) -> set[dt.date]:
    """Distinct delivery days of a (window-sized) set of rows."""
    return {r[0] for r in df.select("delivery_date").distinct().collect()}


def reload_range(
    spark: SparkSession, source_dir: str, fact_path: str, lo, hi, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Replace the fact's rows delivered in [lo, hi] with the source's
    current lines for those days and return the whole fact read back.

    Days that receive rows are replaced by dynamic partition overwrite; days
    of the range that the source no longer fills are removed.
    """
    fact = L.read_table(spark, fact_path, stored_fact())
    schema = fact.schema
    old_days = _days(fact.where(_window(lo, hi)))
    fresh = source_fact_rows(spark, source_dir, lo, hi)
    new_days = _days(fresh)
    ts = L.load_timestamp(loaded_at)
    first_id = L.reserve_ids(spark, fact_path, ts)
    stamped, obs = L.stamp_rows(fresh, first_id - 1, ts)
    if new_days:
        L.overwrite_partitions(stamped.select(*schema.fieldNames()), fact_path, ["delivery_date"])
        L.record_load(spark, fact_path, first_id, ts, obs, _window(lo, hi))
    L.empty_partitions(spark, fact_path, "delivery_date", sorted(old_days - new_days))
    return conform(L.read_table(spark, fact_path, stored_fact()), FX.SALES_FACT_COLUMNS)


def detect_changes(spark: SparkSession, source_dir: str, fact_path: str, lo, hi) -> DataFrame:
    """Distinct source rows for [lo, hi] with no equal row in the loaded
    fact (NULLs compare equal): new and amended lines.  Deleted lines are not
    reported."""
    loaded = conform(L.read_table(spark, fact_path, stored_fact()).where(_window(lo, hi)), FX.SALES_FACT_COLUMNS)
    return source_fact_rows(spark, source_dir, lo, hi).subtract(loaded)


def merge_changes(
    spark: SparkSession,
    fact_path: str,
    changes: DataFrame,
    loaded_at: dt.datetime | None = None,
    search_lo=None,
    search_hi=None,
) -> DataFrame:
    """Upsert change rows into the fact on (invoice_code, product_id): every
    loaded row of a changed key is replaced by that key's change rows.  Only
    the day partitions holding touched keys are rewritten.  Returns the whole
    fact read back.

    Finding the days that hold a changed key reads the fact's key and date
    columns; ``search_lo``/``search_hi`` bound that search to a delivery-date
    range (and its partitions) when the caller knows loaded rows of changed
    keys lie in it.  Without them the search covers the whole fact, which is
    exact.

    ``changes`` is staged first; change rows computed from the fact itself
    (as ``detect_changes`` does) describe its files before the merge, so a
    caller that merges the same rows again must stage them too.
    """
    ensure_checkpoint_dir(spark)
    keys = list(FX.SALES_FACT_KEY)
    fact = L.read_table(spark, fact_path, stored_fact())
    schema = fact.schema
    changes = conform(changes, FX.SALES_FACT_COLUMNS).checkpoint()
    changed_keys = changes.select(*keys).distinct()
    searched = fact
    if search_lo is not None and search_hi is not None:
        searched = fact.where(_window(search_lo, search_hi))
    touched = searched.join(changed_keys, L.null_safe_on(searched, changed_keys, keys), "left_semi")
    days = _days(touched) | _days(changes)
    if not days:
        return conform(fact, FX.SALES_FACT_COLUMNS)
    in_days = F.col("delivery_date").isin(sorted(days))
    kept = fact.where(in_days).join(changed_keys, L.null_safe_on(fact, changed_keys, keys), "left_anti")
    ts = L.load_timestamp(loaded_at)
    first_id = L.reserve_ids(spark, fact_path, ts)
    added, obs = L.stamp_rows(changes, first_id - 1, ts)
    staged = kept.select(*schema.fieldNames()).unionByName(added.select(*schema.fieldNames())).checkpoint()
    filled = _days(staged)
    if filled:
        L.overwrite_partitions(staged, fact_path, ["delivery_date"])
        L.record_load(spark, fact_path, first_id, ts, obs, in_days)
    L.empty_partitions(spark, fact_path, "delivery_date", sorted(days - filled))
    return conform(L.read_table(spark, fact_path, stored_fact()), FX.SALES_FACT_COLUMNS)


def repair_history(
    spark: SparkSession, source_dir: str, fact_path: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Bring every day of the sales fact in line with the source and return what was
    wrong: for each repaired day the rows before and after, those that were too many
    and too few, and the change in net amount.

    Days are compared by checksum; only the lines of differing days are matched, in all
    columns and with repeats counted.  A second run finds nothing to repair.
    """
    ensure_checkpoint_dir(spark)
    source = source_fact_rows(spark, source_dir, None, None)
    loaded = conform(L.read_table(spark, fact_path, stored_fact()), FX.SALES_FACT_COLUMNS)
    in_days = F.col("delivery_date").isin(L.differing_days(source, loaded, "delivery_date"))
    source, loaded = source.where(in_days), loaded.where(in_days)
    sides = source.withColumn("side", F.lit(1)).unionAll(loaded.withColumn("side", F.lit(-1)))
    lines = sides.groupBy(*source.columns).agg(
        F.count_if(F.col("side") < 0).alias("loaded"), F.count_if(F.col("side") > 0).alias("source")
    )
    missing = F.col("source") - F.col("loaded")
    report = lines.groupBy("delivery_date").agg(
        F.sum("loaded").alias("loaded_rows"),
        F.sum("source").alias("source_rows"),
        F.sum(F.greatest(-missing, F.lit(0))).alias("surplus_rows"),
        F.sum(F.greatest(missing, F.lit(0))).alias("missing_rows"),
        F.coalesce(F.sum(missing * F.col("net_amount")), F.lit(0)).alias("net_amount_change"),
    )
    # Written before the repair, after which there is nothing left to find.
    report = conform(report, REPAIRED_DAYS).checkpoint()
    L.load_changed_days(source, fact_path, "delivery_date", in_days, loaded_at)
    return report


def rewrite_layout(spark: SparkSession, fact_path: str, target: str, max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite the sales fact to the new folder ``target`` partitioned by delivery date,
    rows ordered within each file by status, type and distributor so that
    Parquet statistics skip row groups for the usual filters.

    A rebalance on the partition column gives each day few, large files; a
    hot day is split by adaptive execution, and ``max_rows_per_file`` caps file
    size.  Every row is kept.
    """
    fact = L.read_table(spark, fact_path, stored_fact())
    (
        fact.hint("rebalance", "delivery_date")
        .sortWithinPartitions("delivery_date", "status", "type", "distribution_id")
        .write.option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("delivery_date")
        .parquet(target)
    )
    return L.read_table(spark, target, stored_fact())


def sales_fact_layout_rewrite(
    spark: SparkSession, source_dir: str, fact_path: str | None = None, target: str | None = None
) -> DataFrame:
    """Lay the sales fact out for its usual filters.  Without a fact path,
    the fact is first loaded from the source over the whole history."""
    if fact_path is None:
        fact_path = work_dir(spark, "fact_secondary_sales")
        load_sales_window(spark, source_dir, fact_path, None, None)
    out = rewrite_layout(spark, fact_path, target or work_dir(spark, "fact_secondary_sales_layout"))
    return conform(out, FX.SALES_FACT_COLUMNS)


LOOKUP_COLUMNS = ("delivery_date", "customer_id", "order_booker_id", "product_id")


def sales_lookup_layout(
    spark: SparkSession,
    source_dir: str,
    fact_path: str | None = None,
    target: str | None = None,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """A copy of the sales fact for questions about one outlet, booker or product over
    a long time, which the fact by day can only answer by opening every day.

    Its files are ordered so that a filter on any of these columns, or on the delivery
    date, skips most of them (``operators.layout``).  ``target`` is a new folder.
    Without a fact path, the fact is first loaded from the source over the whole history.
    """
    if fact_path is None:
        fact_path = work_dir(spark, "fact_secondary_sales")
        load_sales_window(spark, source_dir, fact_path, None, None)
    target = target or work_dir(spark, "fact_secondary_sales_lookup")
    write_for_lookups(L.read_table(spark, fact_path, stored_fact()), target, LOOKUP_COLUMNS, rows_per_file)
    return conform(L.read_table(spark, target, stored_fact()), FX.SALES_FACT_COLUMNS)


OUTLET_MEMBERS = (
    "customer_key bigint, customer_id bigint, distribution_key bigint, customer_name string, status string, "
    "active_status boolean"
)


def load_new_outlets(spark: SparkSession, source_dir: str, dim_path: str, company_name: str = D.DEFAULT_COMPANY) -> DataFrame:
    """Add outlets whose key is not yet in the outlet dimension at
    ``dim_path``; existing members stay exactly as they are."""
    src = Sources(spark, source_dir)
    rows = D.dim_outlet(src.outlets, company_name)
    return L.append_new_members(rows, dim_path, ["customer_key"])
