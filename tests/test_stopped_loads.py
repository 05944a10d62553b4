"""Loads that fail or stop halfway."""

import pytest
from pyspark.sql import functions as F

from salesgrid.operators import loads as L


def _rows(spark, count):
    return spark.range(count).select(F.col("id").alias("key"), F.date_add(F.lit("2026-02-01").cast("date"), F.col("id").cast("int") % 2).alias("day"))


@pytest.mark.parametrize("changed_days", [True, False])
def test_load_stopped_before_its_log_reuses_no_id(spark, tmp_path, monkeypatch, changed_days):
    path = str(tmp_path / "fact")

    def load(count):
        if changed_days:
            L.load_changed_days(_rows(spark, count), path, "day", F.lit(True))
        else:
            L.load_new_keys(_rows(spark, count), path, "day", ["key"])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(L, "record_load", stop)
        with pytest.raises(RuntimeError):
            load(4)
    before = {r.key: r.row_id for r in spark.read.parquet(path).collect()}
    load(9)
    load(12)
    after = {r.key: r.row_id for r in spark.read.parquet(path).collect()}
    assert len(before) == 4 and before.items() <= after.items()
    assert len(after) == len(set(after.values())) == 12
    highest = max(after.values())
    assert L.last_row_id(spark, path) == highest
