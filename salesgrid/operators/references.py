"""Ids that refer to a dimension without a member."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_members(
    tables: Mapping[str, tuple[DataFrame, Mapping[str, str | tuple[str, Column]]]], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Each id of ``tables`` that its dimension lacks, with the number of rows that hold it.

    ``tables`` maps a name to its rows and id columns; an id column maps to the name of
    its dimension, or to that and a condition that its rows must meet.  ``dimensions``
    maps these names to frames with one column of member ids.  NULL ids count as one
    missing id of their column.

    A table is read once for all of its id columns.  Ids are counted before they are
    compared with the dimensions, so an id that many rows hold costs one row for each
    task, and the comparison joins distinct ids only.
    """

    def listed(name: str) -> DataFrame:
        rows, columns = tables[name]
        ids = []
        for column, reference in columns.items():
            dimension, counts = reference if isinstance(reference, tuple) else (reference, F.lit(True))
            one = F.struct(
                F.lit(column).alias("column_name"), F.lit(dimension).alias("dimension"), F.col(column).cast("bigint").alias("missing_id")
            )
            ids.append(F.when(counts, one))
        found = rows.select(F.explode(F.array_compact(F.array(*ids))).alias("id"))
        return found.select(F.lit(name).alias("table_name"), "id.*")

    counted = (
        reduce(DataFrame.unionByName, map(listed, tables))
        .groupBy("table_name", "column_name", "dimension", "missing_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    members = reduce(
        DataFrame.unionByName,
        (ids.toDF("missing_id").select(F.lit(name).alias("dimension"), "missing_id") for name, ids in dimensions.items()),
    )
    # A NULL id equals no member, so the anti-join keeps it.
    return counted.join(members, ["dimension", "missing_id"], "left_anti").drop("dimension")
