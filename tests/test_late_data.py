"""Rows that come late, change or vanish (all rows made up for the tests)."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesgrid import session
from salesgrid.functions import coordinate
from salesgrid.operators import stock
from salesgrid.plans.loads import primary_orders_daily_load, stock_snapshot_daily_load
from salesgrid.streaming import jobs


def _write(spark, folder, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_primary_load_takes_late_lines(spark, small_dir, tmp_path):
    products = spark.read.parquet(f"{small_dir}/product_master.parquet")
    lines = spark.read.parquet(f"{small_dir}/primary_lines.parquet")
    part = _write(spark, tmp_path / "part", product_master=products, primary_lines=lines.where("line_no % 2 = 1"))
    target = str(tmp_path / "ledger")
    primary_orders_daily_load(spark, part, target=target)
    fresh = _rows(primary_orders_daily_load(spark, small_dir))
    assert _rows(primary_orders_daily_load(spark, small_dir, target=target)) == fresh


def test_stock_load_clears_withdrawn_days(spark, small_dir, tmp_path):
    products = spark.read.parquet(f"{small_dir}/product_master.parquet")
    snapshots = spark.read.parquet(f"{small_dir}/stock_snapshots.parquet")
    day = snapshots.selectExpr("max(to_date(snapshot_at))").first()[0]
    left = _write(
        spark,
        tmp_path / "left",
        product_master=products,
        stock_snapshots=snapshots.where(f"to_date(snapshot_at) <> date'{day}'"),
    )
    target = str(tmp_path / "stock")
    assert day in {r.snapshot_date for r in stock_snapshot_daily_load(spark, small_dir, target=target).collect()}
    fresh = _rows(stock_snapshot_daily_load(spark, left))
    assert _rows(stock_snapshot_daily_load(spark, left, target=target)) == fresh


def test_stock_load_takes_old_snapshots(spark, small_dir, tmp_path):
    products = spark.read.parquet(f"{small_dir}/product_master.parquet")
    snapshots = spark.read.parquet(f"{small_dir}/stock_snapshots.parquet")
    old = snapshots.withColumn("snapshot_at", F.expr("snapshot_at - interval 5 years"))
    folder = _write(spark, tmp_path / "old", product_master=products, stock_snapshots=old.select(*snapshots.columns))
    assert stock_snapshot_daily_load(spark, folder).count() == stock_snapshot_daily_load(spark, small_dir).count() > 0


def test_a_wrong_clock_costs_no_other_visit(spark, small_dir, tmp_path):
    visits = spark.read.parquet(f"{small_dir}/visit_log.parquet").dropDuplicates(["visit_id"]).limit(40)
    early = visits.limit(1).selectExpr("* except (visit_id, visited_at)", "-1L as visit_id", "timestamp_ntz'2031-06-01 10:00:00' as visited_at")
    folder = _write(spark, tmp_path / "in", outlets=spark.read.parquet(f"{small_dir}/outlets.parquet"))
    out = str(tmp_path / "out")
    for name, upload in (("visit_log_1", early.select(*visits.columns)), ("visit_log_2", visits), ("visit_log_3", visits)):
        pq.write_table(upload.toArrow(), f"{folder}/{name}.parquet")
        jobs.start_visit_compliance(spark, folder, out).awaitTermination()
    assert sum(r.visits for r in jobs.read_visit_compliance(spark, out).collect()) == 41


def test_cover_days_count_every_closing_day(spark):
    day = dt.date(2026, 1, 10)
    stocked = spark.createDataFrame(
        [(1, 1, dt.datetime(2026, 3, 31, 20), dt.date(2026, 3, 31), 50)],
        "distribution_id long, product_id long, snapshot_at timestamp_ntz, snapshot_date date, _pieces long",
    ).selectExpr("*", "0D as _kg", "0D as _tons", "0L as _cases", "0L as _loose")
    sold = spark.createDataFrame(
        [(1, 1, day, True, 90)],
        "distribution_id long, product_id long, delivery_date date, is_settled boolean, total_pieces_delivered int",
    )
    rows = stock.stock_cover_days(stocked, sold, "2026-01-01", "2026-03-31", trailing_days=90).collect()
    assert [(r.month, r.avg_daily_pieces, r.cover_days) for r in rows] == [(3, 1.0, 50.0)]


def test_coordinates_are_plain_decimals(spark):
    texts = ["24.8", " -24.8 ", "2.48e1", "24.8d", "0x1p3", "1f", "", "NaN", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(coordinate("t", 90.0))
    assert [r[0] for r in df.collect()] == [24.8, -24.8, 24.8, *[None] * 6]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(Session())
