"""The file order for lookups, on made-up sales lines."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesgrid.operators.layout import interleaved, write_for_lookups
from salesgrid.plans.corrections import sales_fact_layout_rewrite, sales_lookup_layout
from salesgrid.plans.loads_sql import SECONDARY_SALES_DAILY_LOAD
from tests.compare import assert_same

COLUMNS = ["day", "outlet", "booker", "product"]


def _rows(count):
    rng = random.Random(4)
    hot = 7  # an outlet with a third of all lines
    for i in range(count):
        outlet = hot if i % 3 == 0 else rng.randrange(10**12)
        yield dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(500)), outlet, rng.randrange(300), rng.randrange(400), "x"


def test_bits_take_turns(spark):
    row = spark.range(1).select(interleaved([F.lit(0b101), F.lit(0b011)], 3)).first()
    assert row[0] == 0b011011


def test_each_column_skips_most_files(spark, tmp_path):
    schema = "day date, outlet long, booker int, product int, _note string"
    rows = [*_rows(20_000), (None, None, None, None, None), (None, None, None, None, None)]
    path = str(tmp_path / "laid_out")
    write_for_lookups(spark.createDataFrame(rows, schema), path, COLUMNS, rows_per_file=80)
    out = spark.read.schema(schema).parquet(path)
    assert Counter(map(tuple, out.collect())) == Counter(rows)

    bounds = [F.struct(F.min(c), F.max(c)).alias(c) for c in COLUMNS]
    files = out.groupBy(F.input_file_name()).agg(F.count("*").alias("lines"), *bounds).collect()
    assert len(files) > 200
    assert max(f.lines for f in files) < 400  # the hot outlet doesn't fill one file
    for column in COLUMNS:
        wanted = [r[COLUMNS.index(column)] for r in rows[1:2000:30] if r[1] != 7]
        read = sum(f[column][0] is not None and f[column][0] <= value <= f[column][1] for f in files for value in wanted)
        assert read < 0.5 * len(files) * len(wanted), column


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "empty")
    write_for_lookups(spark.createDataFrame([], "a long, b date"), path, ["a", "b"])
    assert spark.read.schema("a long, b date").parquet(path).count() == 0


@pytest.mark.parametrize("job", [sales_fact_layout_rewrite, sales_lookup_layout])
def test_laid_out_fact_keeps_every_line(spark, odd_dir, job):
    assert_same(job(spark, odd_dir), odd_dir, SECONDARY_SALES_DAILY_LOAD)
