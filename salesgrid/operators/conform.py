"""Shape a result to a declared schema (renames, casts, absent columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def conform(df: DataFrame, ddl: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to their declared types.

    ``renames`` maps output names to source columns; a declared column the
    input lacks is filled with a typed NULL.
    """
    renames = renames or {}
    have = set(df.columns)
    cols = []
    for field in parse_schema(ddl).fields:
        src = renames.get(field.name, field.name)
        if src in have:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def nulls_as_zero_sum(*sums):
    """Combine already-aggregated sums with signs: a NULL term counts as 0, and
    the result is NULL only when every term is NULL.

    ``sums`` are (Column, sign) pairs.
    """
    all_null = None
    total = None
    for col, sign in sums:
        term = F.coalesce(col, F.lit(0)) * F.lit(sign)
        total = term if total is None else total + term
        cond = col.isNull()
        all_null = cond if all_null is None else all_null & cond
    return F.when(~all_null, total)
