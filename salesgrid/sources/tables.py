"""Source tables.

A source folder holds one Parquet dataset per extract, named ``<table>.parquet``
(a single file or a folder of part files).  Readers never list columns they do
not need: every job selects its columns, so Catalyst prunes the scan and pushes
its filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The operational extracts, in load order: dimensions first, then facts.
SOURCE_TABLES = (
    "product_master",
    "batch_prices",
    "distributors",
    "field_staff",
    "vans",
    "outlets",
    "sales_dump",
    "primary_lines",
    "stock_snapshots",
    "monthly_targets",
    "route_plans",
    "visit_log",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract as a batch DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one extract as a stream of appended files.

    The stream watches ``source_dir`` and picks up every file, and every part file in a
    folder, named like the table, so new uploads dropped beside it arrive as new
    micro-batches.
    """
    pattern = table_path(source_dir, f"{name}*")
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def wall_clock(value: dt.datetime | dt.date, type_name: str = "timestamp_ntz") -> Column:
    """A timestamp literal read as wall-clock text, so its value never
    depends on the session or machine time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast(type_name)


def scan_window(df: DataFrame, col: str, lo: str | dt.date | None, hi: str | dt.date | None) -> DataFrame:
    """Rows whose date (timestamps cut to the day) lies in [lo, hi]; a bound
    that is None does not limit, but rows without a date never qualify.

    The filter is a half-open range on the bare column, so Parquet row-group
    statistics and partition pruning both apply.
    """
    df = df.where(F.col(col).isNotNull())
    if lo is not None:
        df = df.where(F.col(col) >= _bound(df, col, as_date(lo)))
    if hi is not None:
        df = df.where(F.col(col) < _bound(df, col, as_date(hi) + dt.timedelta(days=1)))
    return df


def _bound(df: DataFrame, col: str, day: dt.date) -> Column:
    kind = dict(df.dtypes)[col]
    return wall_clock(day, kind) if kind.startswith("timestamp") else F.lit(day)


def scan_months(df: DataFrame, col: str, months: Iterable[int]) -> DataFrame:
    """Rows dated in one of ``months``, numbers such as 202602; neighbouring months
    share a range on the bare column, as in ``scan_window``."""
    inside, starts = F.lit(False), sorted(dt.date(m // 100, m % 100, 1) for m in months)
    while starts:
        first = last = starts.pop(0)
        while (last := (last + dt.timedelta(days=31)).replace(day=1)) in starts:
            starts.remove(last)
        inside |= (F.col(col) >= _bound(df, col, first)) & (F.col(col) < _bound(df, col, last))
    return df.where(inside)


class Sources:
    """Lazy handles on the extracts of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def of_months(self, months: Iterable[int]) -> Sources:
        """The same extracts with only those sales, plans and visits that fall in
        ``months``, by the day of delivery or visit."""
        part = Sources(self.spark, self.source_dir)
        for name, day in (("sales_dump", "delivery_date"), ("route_plans", "visit_date"), ("visit_log", "visited_at")):
            setattr(part, name, scan_months(self.table(name), day, months))
        return part

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    @cached_property
    def batch_prices(self) -> DataFrame:
        return self.table("batch_prices")

    @cached_property
    def distributors(self) -> DataFrame:
        return self.table("distributors")

    @cached_property
    def field_staff(self) -> DataFrame:
        return self.table("field_staff")

    @cached_property
    def vans(self) -> DataFrame:
        return self.table("vans")

    @cached_property
    def outlets(self) -> DataFrame:
        return self.table("outlets")

    @cached_property
    def sales_dump(self) -> DataFrame:
        return self.table("sales_dump")

    @cached_property
    def primary_lines(self) -> DataFrame:
        return self.table("primary_lines")

    @cached_property
    def stock_snapshots(self) -> DataFrame:
        return self.table("stock_snapshots")

    @cached_property
    def monthly_targets(self) -> DataFrame:
        return self.table("monthly_targets")

    @cached_property
    def route_plans(self) -> DataFrame:
        return self.table("route_plans")

    @cached_property
    def visit_log(self) -> DataFrame:
        return self.table("visit_log")
