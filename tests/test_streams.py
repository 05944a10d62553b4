import os
import shutil

import pyarrow.parquet as pq
import pytest

from salesgrid.plans import streams as jobs
from salesgrid.plans import streams_sql as sql
from salesgrid.streaming import jobs as J
from tests.compare import assert_same

CASES = [
    (jobs.sales_stream_daily_totals, sql.SALES_STREAM_DAILY_TOTALS),
    (jobs.visit_compliance_stream, sql.VISIT_COMPLIANCE_STREAM),
    (jobs.failed_visits_stream_load, sql.FAILED_VISITS_STREAM_LOAD),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, statement):
    assert_same(job(spark, mid_dir), mid_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_extracts_in_folders_of_part_files(spark, small_dir, tmp_path, job, statement):
    for name in ("product_master", "outlets", "sales_dump", "visit_log"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(job(spark, str(tmp_path)), small_dir, statement)


def _split_uploads(src_dir, dst_dir, table, parts):
    """Copy the lookups and cut one table into upload files, in row order."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in ("product_master", "outlets"):
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(dst_dir, f"{table}_{i:02d}.parquet"))


@pytest.mark.parametrize(
    "table,start,read,statement",
    [
        ("visit_log", J.start_visit_compliance, J.read_visit_compliance, sql.VISIT_COMPLIANCE_STREAM),
        ("sales_dump", J.start_sales_daily_totals, J.read_sales_daily_totals, sql.SALES_STREAM_DAILY_TOTALS),
    ],
)
def test_uploads_in_several_batches_and_restart(spark, mid_dir, tmp_path, table, start, read, statement):
    uploads = str(tmp_path / "uploads")
    _split_uploads(mid_dir, uploads, table, 4)
    out = str(tmp_path / "out")
    start(spark, uploads, out, max_files=1).awaitTermination()
    first = read(spark, out)
    assert_same(first, mid_dir, statement)
    # A restart from the checkpoint finds nothing new and changes nothing.
    start(spark, uploads, out, max_files=1).awaitTermination()
    assert_same(read(spark, out), mid_dir, statement)


def test_failed_visits_written_once_across_batches(spark, mid_dir, tmp_path):
    uploads = str(tmp_path / "uploads")
    _split_uploads(mid_dir, uploads, "visit_log", 3)
    target = str(tmp_path / "fact")
    J.start_failed_visits_load(spark, uploads, target, max_files=1).awaitTermination()
    J.start_failed_visits_load(spark, uploads, target, max_files=1).awaitTermination()
    got = jobs.failed_visits_stream_load(spark, uploads, target)
    assert_same(got, mid_dir, sql.FAILED_VISITS_STREAM_LOAD)
