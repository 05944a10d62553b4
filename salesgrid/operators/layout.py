"""A file order for filters on any of several columns.

A table sorted by outlet answers a question about one outlet from few files, but one
about a product from all of them.  Here rows follow a Z-order curve instead: every column
is cut into ranges of about as many rows each, and the bits of a row's range numbers are
interleaved.  Neighbours on that curve are close in all columns, so the smallest and
largest values that Parquet keeps for each file and row group rule out most of the table
for a filter on any one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

RANGES = 128  # for each column; the driver holds this many cuts


def interleaved(numbers: Sequence[Column], bits: int) -> Column:
    """One number from the lowest ``bits`` of several, taking a bit of each in turn."""
    total = F.lit(0).cast("long")
    for place in range(bits):
        for turn, number in enumerate(numbers):
            bit = F.shiftright(number, place).bitwiseAND(F.lit(1)).cast("long")
            total = total.bitwiseOR(F.shiftleft(bit, place * len(numbers) + turn))
    return total


def with_curve_position(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Add each row's place on the curve over ``columns``, which hold numbers or dates.

    The ranges come from approximate quantiles of the whole table, found in one pass
    that reads only these columns.  A value that fills several ranges gets one of its
    own.  NULLs share the last range.
    """
    inputs, outputs = [f"{name}_{i}" for i in range(len(columns))], [f"{name}_{i}_range" for i in range(len(columns))]

    def number(column: str) -> Column:
        value = F.unix_date(column) if isinstance(df.schema[column].dataType, DateType) else F.col(column)
        return value.cast("double")

    numbers = {new: number(column) for new, column in zip(inputs, columns)}
    shares = [i / RANGES for i in range(1, RANGES)]
    quantiles = df.select([value.alias(new) for new, value in numbers.items()]).approxQuantile(inputs, shares, 0.25 / RANGES)
    cuts = [[-float("inf"), *(sorted(set(found)) or [0.0]), float("inf")] for found in quantiles]
    ranges = Bucketizer(splitsArray=cuts, inputCols=inputs, outputCols=outputs, handleInvalid="keep")
    placed = ranges.transform(df.withColumns(numbers))
    position = interleaved([F.col(c).cast("int") for c in outputs], RANGES.bit_length())
    return placed.withColumn(name, position).drop(*inputs, *outputs)


def write_for_lookups(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` to the new folder ``path`` in files that filters on any of ``columns``
    can skip.  Every row is kept.

    Rows are range-partitioned along the curve.  A checksum of the whole row breaks
    ties, so a value that holds a third of the table still spreads over many files.
    """
    files = -(-df.count() // rows_per_file) or 1
    placed = with_curve_position(df, columns, "_place")
    (
        placed.repartitionByRange(files, "_place", F.xxhash64(*df.columns))
        .sortWithinPartitions("_place", *columns)
        .drop("_place")
        .write.parquet(path)
    )
