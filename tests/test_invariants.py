"""Invariants that must hold on any data."""

from pyspark.sql import functions as F

from salesgrid.plans import loads, targets_and_stock


def test_cases_and_loose_rebuild_pieces(spark, mid_dir, tmp_path):
    fact = loads.secondary_sales_daily_load(spark, mid_dir, target=str(tmp_path / "fact"))
    pack = spark.read.parquet(f"{mid_dir}/product_master.parquet").select("product_id", "unit_per_carton")
    bad = (
        fact.join(pack, "product_id")
        .where(F.col("unit_per_carton") > 0)
        .where(F.col("cases") * F.col("unit_per_carton") + F.col("loose_pieces") != F.col("pieces_delivered"))
    )
    assert bad.count() == 0


def test_each_month_opens_where_the_previous_closed(spark, mid_dir):
    opening = targets_and_stock.opening_stock(spark, mid_dir, "2025-01-01", "2026-06-30")
    closing = targets_and_stock.closing_stock(spark, mid_dir, "2025-01-01", "2026-06-30")
    prev = closing.select(
        "distribution_id",
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("closing_pieces").alias("prev_closing"),
    )
    joined = opening.where(~((F.col("year") == 2025) & (F.col("month") == 1))).join(
        prev, ["distribution_id", "year", "month"], "inner"
    )
    assert joined.count() > 0
    assert joined.where(~F.col("opening_pieces").eqNullSafe(F.col("prev_closing"))).count() == 0


def test_daily_primary_targets_add_up_to_the_monthly_load(spark, mid_dir, tmp_path):
    monthly = loads.primary_targets_monthly_load(spark, mid_dir, "2026-01-01", target=str(tmp_path / "t"))
    by_month = {r.distribution_id: r.t for r in monthly.groupBy("distribution_id").agg(F.sum("target_tons").alias("t")).collect()}
    daily = targets_and_stock.primary_target_by_grain(spark, mid_dir, "2025-12-01", "2025-12-31")
    by_day = {r.distribution_id: r.t for r in daily.groupBy("distribution_id").agg(F.sum("target_tons").alias("t")).collect()}
    assert set(by_day) <= set(by_month)
    for k, v in by_day.items():
        assert abs(v - by_month[k]) <= 1e-6 * max(1.0, abs(by_month[k]))
