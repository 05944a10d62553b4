"""Replaced tables: readers find the old version or the new one, never a part."""

import pytest
from pyspark.sql import functions as F

from salesgrid.operators import versions as V
from salesgrid.operators.conform import parse_schema

MONTHS = "amount bigint, year int, month int"


def _stopped(*args):
    raise RuntimeError("stopped")


def _amounts(df):
    return sorted(r["amount"] for r in df.collect())


def test_whole_table_changes_at_once(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "table"), parse_schema("amount bigint")
    assert V.read_current(spark, path, schema).count() == 0
    numbers = [spark.range(n).toDF("amount") for n in range(6)]
    V.replace_table(numbers[3], path)
    with monkeypatch.context() as patched:
        patched.setattr(V, "_point", _stopped)  # all files are there, the pointer isn't
        with pytest.raises(RuntimeError):
            V.replace_table(numbers[5], path)
    assert _amounts(V.read_current(spark, path, schema)) == [0, 1, 2]
    broken = numbers[5].select(F.when(F.col("amount") == 4, F.raise_error(F.lit("bad row"))).otherwise(F.col("amount")).alias("amount"))
    with pytest.raises(Exception, match="bad row"):
        V.replace_table(broken, path)
    assert _amounts(V.read_current(spark, path, schema)) == [0, 1, 2]
    # A new version may be made from the current one.
    for _ in range(3):
        V.replace_table(V.read_current(spark, path, schema).select(F.col("amount") + 1).toDF("amount"), path)
    assert _amounts(V.read_current(spark, path, schema)) == [3, 4, 5]
    assert _amounts(V.replace_table(numbers[0], path)) == []
    assert len(list((tmp_path / "table").glob("slot=*"))) == 2


def test_months_change_at_once(spark, tmp_path, monkeypatch):
    path, keys = str(tmp_path / "table"), ["year", "month"]

    def rows(*values):
        return spark.createDataFrame(values, MONTHS)

    def now():
        return _amounts(V.read_current(spark, path, parse_schema(MONTHS), keys))

    V.replace_partitions(rows((1, 2026, 1), (2, 2026, 2), (3, 2026, 3)), path, keys)
    V.replace_partitions(rows((20, 2026, 2)), path, keys, [(2026, 2)])
    assert now() == [1, 3, 20]
    with monkeypatch.context() as patched:
        patched.setattr(V, "_point", _stopped)
        with pytest.raises(RuntimeError):
            V.replace_partitions(rows((100, 2026, 1), (200, 2026, 2)), path, keys, [(2026, 1), (2026, 2)])
    assert now() == [1, 3, 20]
    # What the stopped job left behind doesn't come back with a month that is emptied.
    V.replace_partitions(rows((30, 2026, 3)), path, keys, [(2026, 1), (2026, 3)])
    assert now() == [20, 30]
    V.replace_partitions(rows((11, 2026, 1)), path, keys, [(2026, 1)])
    assert now() == [11, 20, 30]
    V.replace_partitions(rows((7, 2025, 12)), path, keys)  # all months
    assert now() == [7]
    V.replace_partitions(rows().limit(0), path, keys)
    assert now() == []


def test_first_load_without_rows(spark, tmp_path):
    empty = spark.createDataFrame([], MONTHS)
    assert V.replace_partitions(empty, str(tmp_path / "a"), ["year", "month"]).collect() == []
    assert V.replace_table(empty, str(tmp_path / "b"), ["year"]).collect() == []
