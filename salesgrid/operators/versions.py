"""Tables that are replaced without a moment in which readers find half of one.

A replaced table lives in two folders below its path, ``slot=0`` and ``slot=1``.  A new
version is written where no reader looks; then one small file, appended to the table's
pointer log, makes it the current one.  A job that stops at any point leaves the old
version or the new one, whole.  The next replacement reuses the folder of the version
before, so a table takes the room of two versions at most.

A table can also be replaced one partition at a time, such as a month; each partition
then has its own current slot, and one pointer file switches all of a job's partitions.
Read such tables with ``read_current``.  One job may replace a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

POINTER = [StructField("slot", IntegerType()), StructField("number", LongType())]  # no slot: no rows
VERSION = "_version"  # name of the job that wrote a partition, kept in its files


def _pointer_log(path: str) -> str:
    # Spark hides names that start with "_" from readers of the table's folder.
    return f"{path.rstrip('/')}/_current"


def _current(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> dict[tuple, tuple] | None:
    """Slot and job number of each partition, or None for a table that was never
    replaced.  There is one row for each partition, such as a month."""
    fields = StructType([*(schema[k] for k in keys), *POINTER])
    try:
        log = spark.read.schema(fields).parquet(_pointer_log(path))
    except AnalysisException:
        return None
    latest = log.groupBy(*keys).agg(F.max_by(F.struct("slot", "number"), "number").alias("at")).collect()
    return {tuple(r[k] for k in keys): tuple(r["at"]) for r in latest if r["at"] is not None}


def _point(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], rows: list[tuple]) -> None:
    """Make new versions current.  All rows go into one file, which appears at once."""
    fields = StructType([*(schema[k] for k in keys), *POINTER])
    spark.createDataFrame(rows, fields).coalesce(1).write.mode("append").parquet(_pointer_log(path))


def _slot(path: str, slot: int) -> str:
    return f"{path.rstrip('/')}/slot={slot}"


def _folder(path: str, slot: int, keys: Sequence[str], values: Sequence[object]) -> str:
    return "/".join([_slot(path, slot), *(f"{k}={v}" for k, v in zip(keys, values))])


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder with the current version of a whole table; the path itself for a
    table that was never replaced."""
    found = _current(spark, path, StructType(), ())
    return _slot(path, found[()][0]) if found else path


def read_current(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str] = ()) -> DataFrame:
    """The current version of a table, empty where nothing was written.  ``keys`` are
    its replaced partitions' columns: whole numbers or dates."""
    found = _current(spark, path, schema, keys)
    if found is None:
        folders = [path]
    elif keys:
        folders = [_folder(path, at[0], keys, values) for values, at in found.items() if at[0] is not None]
    else:
        folders = [_slot(path, found[()][0])]
    if folders:
        try:
            rows = spark.read.schema(schema)
            rows = rows.option("basePath", path) if keys else rows
            return rows.parquet(*folders).select(*schema.names)
        except AnalysisException:
            pass  # no table yet
    return spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the whole table at ``path`` with ``df`` and read it back.  ``df`` may
    read the table's current version."""
    spark = df.sparkSession
    slot, number = (_current(spark, path, StructType(), ()) or {(): (1, 0)})[()]
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(_slot(path, 1 - slot))
    _point(spark, path, StructType(), (), [(1 - slot, number + 1)])
    return read_current(spark, path, df.schema)


def replace_partitions(
    df: DataFrame, path: str, keys: Sequence[str], replaced: Iterable[tuple] | None = None
) -> DataFrame:
    """Replace partitions of the table at ``path`` with the rows of ``df`` and return
    the whole table.

    ``replaced`` lists the partitions that ``df`` stands for; one that it has no rows
    for is empty afterwards.  None means every partition of the table.  Others stay.
    """
    spark, schema = df.sparkSession, df.schema
    current = _current(spark, path, schema, keys) or {}
    number, job = max((at[1] for at in current.values()), default=0) + 1, uuid.uuid4().hex
    # An emptied partition has no slot; its next version may go to either.
    pointers = [(*values, 1 - (at[0] or 0)) for values, at in current.items()]
    slots = spark.createDataFrame(pointers, StructType([*(schema[k] for k in keys), POINTER[0]]))
    (
        df.join(slots, list(keys), "left")
        .withColumns({"slot": F.coalesce("slot", F.lit(0)), VERSION: F.lit(job)})
        .hint("rebalance", "slot", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot", *keys)
        .parquet(path)
    )
    written = StructType([*(schema[k] for k in keys), POINTER[0], StructField(VERSION, StringType())])
    try:
        fresh = spark.read.schema(written).parquet(path).where(F.col(VERSION) == job)
        filled = {tuple(r[k] for k in keys): r["slot"] for r in fresh.select(*keys, "slot").distinct().collect()}
    except AnalysisException:
        filled = {}  # the first load found no rows
    emptied = {*(current if replaced is None else map(tuple, replaced))} - {*filled}
    rows = [(*values, slot, number) for values, slot in filled.items()] + [(*values, None, number) for values in emptied]
    if rows:
        _point(spark, path, schema, keys, rows)
    return read_current(spark, path, schema, keys)
