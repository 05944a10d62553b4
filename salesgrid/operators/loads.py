"""Loading the warehouse: new-member appends, windowed and idempotent fact loads,
partition replacement and key checks.

Tables are Parquet folders, facts partitioned by a date so that windowed
loads, corrections and queries touch only their days.  Every load is safe to
rerun: appends skip keys already present, and Spark publishes a job's files only
when the job succeeds.  Tables that are replaced whole or by month are in
``operators.versions``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesgrid.operators.conform import parse_schema
from salesgrid.operators.versions import current_folder, replace_table
from salesgrid.session import work_dir
from salesgrid.sources.tables import wall_clock


class KeyCheckError(ValueError):
    """A load found NULL or duplicate keys where they must be unique."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` (infers its schema, so
    meant for small tables; use ``read_if_exists`` with a schema for facts)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` read with a known schema (no inference, only
    the listed columns are read), or None when nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table; with a schema, a table that received no rows
    yet reads as empty."""
    if schema is None:
        return spark.read.parquet(path)
    found = read_if_exists(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def schema_of(df: DataFrame, columns: Sequence[str]) -> StructType:
    return StructType([df.schema[c] for c in columns])


def key_problems(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL in any key column ('null') or occur in more
    than one row ('duplicate'), with their row counts.

    One grouped aggregate: partial counts are combined map-side, so a hot key
    does not gather its rows in one task.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    counted = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counted.select(
        text.alias("key_value"),
        F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
        "row_count",
    ).where((F.col("reason") == "null") | (F.col("row_count") > 1))


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Stop a load whose keys are NULL or repeated."""
    bad = key_problems(df, keys).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r.key_value!r} ({r.reason}, {r.row_count} rows)" for r in bad)
        raise KeyCheckError(f"{table}: key {list(keys)} is not unique: {sample}")


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def append_new_members(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose key is not yet in the table; existing rows stay
    untouched.  Running twice equals running once."""
    spark = df.sparkSession
    folder = current_folder(spark, path)
    existing = read_if_exists(spark, folder, schema_of(df, keys))
    if existing is None:
        return replace_table(df, path)
    existing = existing.distinct()
    df.join(existing, null_safe_on(df, existing, keys), "left_anti").write.mode("append").parquet(folder)
    return read_table(spark, folder, df.schema)


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: Iterable[object]) -> None:
    """Empty the named partitions of a table with one partition column.  Spark keeps
    an emptied folder, which readers see as no partition at all."""
    nothing = spark.createDataFrame([], "part int, rest int")
    for value in values:
        # Partitioned, a write without rows leaves no file.
        writer = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part")
        writer.parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Dynamic partition overwrite: replace exactly the partitions that
    receive rows, leaving every other partition as it was.  Rows are
    clustered by partition first (a rebalance, which adaptive execution
    splits for a hot partition and merges for small ones) so each partition
    is written by few tasks without a flood of small files."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


LOAD_LOG = "loaded_at timestamp_ntz, first_id bigint, last_id bigint"


def _load_log(path: str) -> str:
    # Inside the table folder; names starting with "_" are hidden from readers.
    return f"{path.rstrip('/')}/_load_log"


def _log_ids(spark: SparkSession, path: str, loaded_at: dt.datetime, first_id: int, last_id: int | None) -> None:
    spark.createDataFrame([(loaded_at, first_id, last_id)], LOAD_LOG).write.mode("append").parquet(_load_log(path))


def last_row_id(spark: SparkSession, path: str) -> int:
    """The highest row id handed out so far, from the table's small load log.

    Only after a load that stopped before it logged its last id are the table's
    rows from that load's first id on searched, once.
    """
    log = _load_log(path)
    if not table_exists(spark, log):
        return 0
    loads = spark.read.parquet(log).groupBy("first_id").agg(
        F.max("last_id").alias("last_id"), (F.count(F.lit(1)) > 2 * F.count("last_id")).alias("open")
    )
    last, first_open = loads.agg(F.max("last_id"), F.min(F.when(F.col("open"), F.col("first_id")))).first()
    if first_open is not None:
        rows = read_table(spark, path, parse_schema("row_id bigint")).where(F.col("row_id") >= first_open)
        found = rows.agg(F.max("row_id")).first()[0] or first_open - 1
        _log_ids(spark, path, load_timestamp(None), first_open, found)
        last = max(last or 0, found)
    return int(last or 0)


def reserve_ids(spark: SparkSession, path: str, loaded_at: dt.datetime) -> int:
    """The first id of a load that is about to write.  The log holds it without
    a last id until ``record_load`` adds that."""
    first_id = last_row_id(spark, path) + 1
    _log_ids(spark, path, loaded_at, first_id, None)
    return first_id


def load_timestamp(loaded_at: dt.datetime | None) -> dt.datetime:
    return loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stamp_rows(df: DataFrame, last_id: int, loaded_at: dt.datetime) -> tuple[DataFrame, Observation]:
    """Give new rows an increasing id above ``last_id`` and a load timestamp.

    Ids come from ``monotonically_increasing_id``: unique and increasing
    across partitions without moving rows into one ordered task.  The
    returned observation collects the highest id while the rows are written,
    so recording the load needs no second pass.
    """
    obs = Observation(f"load_{uuid.uuid4().hex}")
    stamped = df.withColumns(
        {"row_id": F.lit(last_id + 1) + F.monotonically_increasing_id(), "loaded_at": wall_clock(loaded_at)}
    ).observe(obs, F.max("row_id").alias("max_id"), F.count(F.lit(1)).alias("rows"))
    return stamped, obs


def observed_max_id(spark: SparkSession, path: str, loaded_at: dt.datetime, obs: Observation, written: Column) -> int | None:
    """The highest id this load wrote.  Normally taken from the write's
    observation; when the optimiser removed the observed step (a load that
    turned out empty), the load's own rows in the partitions it covers are
    read instead."""
    try:
        return obs.get.get("max_id")
    except Exception:
        try:
            rows = spark.read.parquet(path).where(written & (F.col("loaded_at") == wall_clock(loaded_at)))
        except AnalysisException:
            return None  # nothing has been written to the table yet
        return rows.agg(F.max("row_id")).collect()[0][0]


def record_load(
    spark: SparkSession,
    path: str,
    first_id: int,
    loaded_at: dt.datetime,
    obs: Observation,
    written: Column | None = None,
) -> None:
    """Append this load's id range to the table's load log; it closes the
    reservation of ``reserve_ids``."""
    max_id = observed_max_id(spark, path, loaded_at, obs, written if written is not None else F.lit(True))
    _log_ids(spark, path, loaded_at, first_id, first_id - 1 if max_id is None else int(max_id))


def load_new_keys(
    df: DataFrame,
    path: str,
    partition_col: str,
    keys: Sequence[str],
    window: Column | None = None,
    loaded_at: dt.datetime | None = None,
) -> None:
    """Append the rows of ``df`` whose key is not yet loaded.

    ``window`` restricts the comparison to the target partitions the load
    covers, so the anti-join reads only those days.  All rows of a new key are
    appended, repeats included; a key already present is skipped, so reruns
    and restarts after a stop add nothing twice.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path, schema_of(df, [*dict.fromkeys([*keys, partition_col])]))
    if existing is not None:
        if window is not None:
            existing = existing.where(window)
        existing_keys = existing.select(*keys).distinct()
        df = df.join(existing_keys, null_safe_on(df, existing_keys, keys), "left_anti")
    ts = load_timestamp(loaded_at)
    first_id = reserve_ids(spark, path, ts)
    stamped, obs = stamp_rows(df, first_id - 1, ts)
    (
        stamped.hint("rebalance", partition_col)
        .write.mode("append")
        .partitionBy(partition_col)
        .parquet(path)
    )
    record_load(spark, path, first_id, ts, obs, window)


def _line_hash(columns: Sequence[str], seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in columns], *columns)


def differing_days(source: DataFrame, loaded: DataFrame, day_col: str) -> list[object]:
    """Days on which ``loaded`` doesn't hold exactly the rows of ``source``, repeats
    counted.

    A day's checksums are sums of two hashes of its rows, positive on one side and
    negative on the other: the order of rows doesn't matter, each repeat does, and equal
    days come to zero.  Tasks pass on one row for each day, so no line is shuffled.
    """
    columns = source.columns
    rows = source.withColumn("_side", F.lit(1)).unionByName(loaded.select(*columns).withColumn("_side", F.lit(-1)))
    sums = [F.sum(F.col("_side") * _line_hash(columns, seed).cast("decimal(20,0)")) for seed in (1, 2)]
    days = rows.groupBy(day_col).agg(F.struct(F.sum("_side"), *sums).alias("apart"))
    return [r[0] for r in days.where("apart.col1 != 0 or apart.col2 != 0 or apart.col3 != 0").select(day_col).collect()]


def _numbered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row with a hash of its columns and its number among equal rows."""
    df = df.withColumn("_line", _line_hash(columns))
    return df.withColumn("_repeat", F.row_number().over(Window.partitionBy("_line").orderBy(F.lit(1))))


def load_changed_days(
    df: DataFrame, path: str, day_col: str, window: Column, loaded_at: dt.datetime | None = None
) -> None:
    """Make the days of ``window`` hold exactly the rows of ``df``, repeats counted.

    Days whose checksums agree are left alone.  Only those with late, amended or
    withdrawn rows are compared line by line and rewritten; unchanged rows keep their id and load time.
    So a repeated load gives the table that a fresh load would.  The new version
    of all such days is staged in full, and its ids are logged, before any of them
    is replaced: a load that stops in between hands out no id twice.
    """
    spark, columns = df.sparkSession, df.columns
    schema = StructType([*df.schema.fields, *parse_schema("row_id bigint, loaded_at timestamp_ntz").fields])
    existing = read_if_exists(spark, path, schema)
    ts = load_timestamp(loaded_at)
    if existing is None:
        first_id = reserve_ids(spark, path, ts)
        stamped, obs = stamp_rows(df, first_id - 1, ts)
        stamped.hint("rebalance", day_col).write.mode("append").partitionBy(day_col).parquet(path)
        record_load(spark, path, first_id, ts, obs, window)
        return
    existing = existing.where(window)
    days = differing_days(df, existing, day_col)
    if not days:
        return
    keys, in_days = [day_col, "_line", "_repeat"], F.col(day_col).isin(days)
    source = _numbered(df.where(in_days), columns)
    loaded = _numbered(existing.where(in_days), columns).select(*keys, "row_id", "loaded_at")
    first_id = reserve_ids(spark, path, ts)
    rows = source.join(loaded, keys, "left")
    staged_path = work_dir(spark, "staged_days")
    rows.select(
        *columns,
        F.coalesce("row_id", F.lit(first_id) + F.monotonically_increasing_id()).alias("row_id"),
        F.coalesce("loaded_at", wall_clock(ts)).alias("loaded_at"),
    ).write.parquet(staged_path)
    changed = read_table(spark, staged_path, schema)
    last = changed.agg(F.max("row_id")).first()[0]
    _log_ids(spark, path, ts, first_id, max(last or 0, first_id - 1))
    overwrite_partitions(changed, path, [day_col])
    present = {r[0] for r in changed.select(day_col).distinct().collect()}
    empty_partitions(spark, path, day_col, [d for d in days if d not in present])


def drop_withdrawn_days(df: DataFrame, path: str, day_col: str, window: Column) -> None:
    """Remove the loaded days of ``window`` that ``df`` has no rows for."""
    loaded = read_table(df.sparkSession, path, df.schema).where(window).select(day_col).distinct()
    gone = [r[0] for r in loaded.join(df.select(day_col).distinct(), day_col, "left_anti").collect()]
    empty_partitions(df.sparkSession, path, day_col, gone)
