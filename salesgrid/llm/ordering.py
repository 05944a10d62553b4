"""Order-dependent sums without gathering an order in one task.

An order is given as a number spread evenly over [0, 1), such as a hash or a
fractional rank.  It is cut into about 4 * sqrt(rows) ranges: a small table of
sums per range gives each range its starting value, and a window inside the
range does the rest.  A group that holds most of the rows is spread over as
many tasks as there are ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(*columns: Column | str) -> Column:
    """A hash of the columns as a double in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def preceding_sum(
    df: DataFrame, rows: int, by: Sequence[str], order: str, amount: Column, name: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come before a row
    in its group.  ``rows`` is the size of ``df`` and sets the number of ranges."""
    ranges = 4 * isqrt(rows) + 1
    df = df.withColumn("_range", F.floor(F.col(order) * ranges)).withColumn("_amount", amount)
    keys = [*by, "_range"]
    sums = df.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, keys)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .drop("_range", "_amount", "_start")
    )
