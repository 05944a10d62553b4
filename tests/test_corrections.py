"""Corrections on a tiny hand-built history (all rows made up for the test)."""

import datetime as dt
import os

from salesgrid.operators.loads import differing_days
from salesgrid.plans import corrections as C
from salesgrid.plans.loads import load_sales_window
from tests.rows import PRODUCT_MASTER, SALES_DUMP, product, sale

JAN31, FEB1, FEB2 = dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 2, 2)


def _source(spark, folder, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame([product(1, 12, 250, None)], PRODUCT_MASTER).write.parquet(f"{folder}/product_master.parquet")
    spark.createDataFrame(rows, SALES_DUMP).write.parquet(f"{folder}/sales_dump.parquet")
    return folder


def _loaded(spark, tmp_path):
    old = _source(
        spark,
        str(tmp_path / "old"),
        [sale("I0", 1, 1, "Settled", "Sales", "R", 5, day=JAN31), sale("I1", 1, 1, "Pending", "Sales", "R", 10, day=FEB1),
         sale("I2", 1, 1, "Settled", "Sales", "R", 20, day=FEB2)],
    )
    fact = str(tmp_path / "fact")
    load_sales_window(spark, old, fact, JAN31, FEB2)
    new = _source(
        spark,
        str(tmp_path / "new"),
        [sale("I0", 1, 1, "Settled", "Sales", "R", 5, day=JAN31), sale("I1", 1, 1, "Settled", "Sales", "R", 10, day=FEB1),
         sale("I3", 1, 1, "Settled", "Sales", "R", 30, day=FEB1)],
    )
    return fact, new


def _state(df):
    return sorted((r.invoice_code, r.status) for r in df.collect())


def test_repeated_load_equals_a_fresh_one(spark, tmp_path):
    fact, new = _loaded(spark, tmp_path)
    before = {r.invoice_code: r.row_id for r in spark.read.parquet(fact).collect()}
    load_sales_window(spark, new, fact, None, None)
    rows = spark.read.parquet(fact)
    assert _state(rows) == [("I0", "Settled"), ("I1", "Settled"), ("I3", "Settled")]
    after = {r.invoice_code: r.row_id for r in rows.collect()}
    assert after["I0"] == before["I0"]
    assert len({*before.values(), *after.values()}) == 5  # amended and new lines have ids of their own
    load_sales_window(spark, new, fact, None, None)
    assert {r.invoice_code: r.row_id for r in spark.read.parquet(fact).collect()} == after


def test_detect_and_merge(spark, tmp_path):
    fact, new = _loaded(spark, tmp_path)
    # The change rows read the fact as it was; stage them before the fact changes.
    changes = C.detect_changes(spark, new, fact, FEB1, FEB2).checkpoint()
    assert _state(changes) == [("I1", "Settled"), ("I3", "Settled")]
    merged = _state(C.merge_changes(spark, fact, changes))
    assert merged == [("I0", "Settled"), ("I1", "Settled"), ("I2", "Settled"), ("I3", "Settled")]
    assert _state(C.merge_changes(spark, fact, changes)) == merged
    assert _state(C.merge_changes(spark, fact, changes.limit(0))) == merged


def test_reload_drops_emptied_days(spark, tmp_path):
    fact, new = _loaded(spark, tmp_path)
    out = _state(C.reload_range(spark, new, fact, FEB1, FEB2))
    assert out == [("I0", "Settled"), ("I1", "Settled"), ("I3", "Settled")]
    emptied = os.path.join(fact, "delivery_date=2026-02-02")
    assert not os.path.exists(emptied) or not [f for f in os.listdir(emptied) if f.endswith(".parquet")]
    days = {r.delivery_date for r in spark.read.parquet(fact).select("delivery_date").distinct().collect()}
    assert days == {JAN31, FEB1}
    assert _state(C.reload_range(spark, new, fact, FEB1, FEB2)) == out


def test_layout_rewrite_keeps_every_row(spark, tmp_path):
    fact, _ = _loaded(spark, tmp_path)
    out = C.rewrite_layout(spark, fact, str(tmp_path / "laid_out"))
    assert _state(out) == _state(spark.read.parquet(fact))


def test_row_ids_increase_across_loads(spark, tmp_path):
    fact, new = _loaded(spark, tmp_path)
    first = {r.invoice_code: r.row_id for r in spark.read.parquet(fact).collect()}
    load_sales_window(spark, new, fact, FEB1, FEB2)
    later = {r.invoice_code: r.row_id for r in spark.read.parquet(fact).collect()}
    assert len(set(later.values())) == len(later)
    assert min(later["I1"], later["I3"]) > max(first.values())  # an amended and a new line
    assert later["I0"] == first["I0"]


def test_empty_first_load_then_real_load(spark, tmp_path):
    empty = _source(spark, str(tmp_path / "empty"), [sale("I9", 1, 1, "Settled", "Sales", "R", 5, day=JAN31)])
    fact = str(tmp_path / "fact")
    load_sales_window(spark, empty, fact, FEB1, FEB2)  # no line in the window
    _, new = _loaded(spark, tmp_path / "second")
    load_sales_window(spark, new, fact, FEB1, FEB2)
    assert _state(spark.read.parquet(fact)) == [("I1", "Settled"), ("I3", "Settled")]


def test_repair_finds_and_reloads_exactly_the_differing_days(spark, tmp_path):
    fact, new = _loaded(spark, tmp_path)
    untouched = {r.invoice_code: r.row_id for r in spark.read.parquet(fact).collect()}["I0"]
    found = {r.delivery_date: tuple(r)[1:] for r in C.repair_history(spark, new, fact).collect()}
    # On 1 February I1 was amended and I3 is missing; 2 February has no lines any more.
    assert found == {FEB1: (1, 2, 1, 2, 30), FEB2: (1, 0, 1, 0, -20)}
    rows = spark.read.parquet(fact)
    assert _state(rows) == [("I0", "Settled"), ("I1", "Settled"), ("I3", "Settled")]
    assert {r.invoice_code: r.row_id for r in rows.collect()}["I0"] == untouched
    assert C.repair_history(spark, new, fact).count() == 0


def test_day_checksums_count_repeats_and_ignore_order(spark):
    # Invented rows: the second day has the same lines in another number.
    source = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (2, "b"), (3, None)], "day int, line string")
    loaded = spark.createDataFrame([(1, "b"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, None), (4, "a")], "day int, line string")
    assert sorted(differing_days(source, loaded, "day")) == [2, 4]
