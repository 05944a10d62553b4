import datetime as dt

from pyspark.sql import functions as F

from salesgrid.operators.versions import read_current
from salesgrid.plans import nightly
from salesgrid.plans import loads as L


def test_refresh_resumes_and_reruns_change_nothing(spark, small_dir, tmp_path):
    wh = str(tmp_path / "wh")
    log = nightly.run_refresh(spark, small_dir, wh, "2026-07-01", lookback_days=None)
    steps = [s for s, _ in nightly.refresh_steps(dt.date(2026, 7, 1), dt.date(2024, 12, 1))]
    assert sorted(r.step for r in log.collect()) == sorted(steps)
    sales_before = spark.read.parquet(f"{wh}/fact_secondary_sales").count()
    # A second run for the same date finds every step finished.
    again = nightly.run_refresh(spark, small_dir, wh, "2026-07-01", lookback_days=None)
    assert again.count() == len(steps)
    # The next night's run reloads an overlapping window and adds no line twice.
    nightly.run_refresh(spark, small_dir, wh, "2026-07-02", lookback_days=30)
    assert spark.read.parquet(f"{wh}/fact_secondary_sales").count() == sales_before
    window = L.secondary_sales_daily_load(spark, small_dir, target=f"{wh}/fact_secondary_sales")
    assert window.where(F.col("delivery_date") <= "2026-06-30").count() == sales_before


def test_a_first_run_loads_all_stock_and_every_target_month(spark, small_dir, tmp_path):
    steps = dict(nightly.refresh_steps(dt.date(2026, 7, 1), None))
    stock = steps["fact_stock"](spark, small_dir, str(tmp_path / "stock"))
    assert stock.count() == L.stock_fact_all(spark, small_dir).count()
    targets = spark.read.parquet(f"{small_dir}/monthly_targets.parquet")
    for step, level in (("fact_booker_targets", "booker"), ("fact_primary_targets", "distributor")):
        path = str(tmp_path / step)
        found = steps[step](spark, small_dir, path)
        months = {tuple(r) for r in found.select("target_year", "target_month").distinct().collect()}
        source = targets.where(F.lower(F.trim("target_level")) == level).select("target_year", "target_month")
        assert len(months) > 1 and months == {tuple(r) for r in source.distinct().collect()}
        # The next night replaces its own month only.
        rows = found.count()
        dict(nightly.refresh_steps(dt.date(2026, 7, 2), dt.date(2026, 6, 1)))[step](spark, small_dir, path)
        assert read_current(spark, path, found.schema, L.MONTH_KEYS).count() == rows
