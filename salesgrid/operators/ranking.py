"""Ranks and running sums within groups, without gathering a group in one task.

A window partitioned by the group would sort each group inside a single
task, so a distributor holding a third of all outlets would hold a third of
the work.  Instead the rows are range-partitioned on (group, order): a large
group spans many partitions.  Each partition ranks and sums its own chunk of
each group, the small table of per-chunk counts and sums gives every chunk
its offset within the group, and offset plus local figure is the group-wide
rank and running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based, in ``order``), ``running`` (sum of ``value`` up
    to and including the row) and ``group_total`` within each ``group``.

    ``order`` must make rows unique within a group (add a tie-breaking key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    chunked = df.repartitionByRange(n, *keys, *order).withColumn("_chunk", F.spark_partition_id())
    local = Window.partitionBy("_chunk", *group).orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = chunked.withColumns({"_lrank": F.row_number().over(local), "_lrun": F.sum(value).over(running)})
    chunks = chunked.groupBy(*group, "_chunk").agg(F.count("*").alias("_n"), F.sum(value).alias("_s"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = chunks.select(
        *group,
        "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_s").over(before).alias("_off_s"),
        F.sum("_s").over(whole).alias("group_total"),
    )
    offsets = offsets.withColumnsRenamed({g: f"_o_{g}" for g in group}).withColumnRenamed("_chunk", "_o_chunk")
    cond = F.col("_chunk") == F.col("_o_chunk")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    out = ranked.join(offsets, cond, "inner").drop("_o_chunk", *[f"_o_{g}" for g in group])
    run = F.when(F.col("_off_s").isNull(), F.col("_lrun")).otherwise(F.col("_off_s") + F.col("_lrun"))
    return out.withColumns(
        {"rank": (F.col("_off_n") + F.col("_lrank")).cast("int"), "running": run}
    ).drop("_chunk", "_lrank", "_lrun", "_off_n", "_off_s")
