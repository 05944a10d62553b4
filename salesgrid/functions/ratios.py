"""Division with the semantics of the source model's ``DIVIDE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column | str, den: Column | str, fallback: float | None = 0.0) -> Column:
    """``num / den`` as a double.

    A zero or NULL denominator gives ``fallback``; otherwise a NULL numerator
    gives NULL.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    fb = F.lit(fallback).cast("double")
    return F.when(d.isNull() | (d == 0), fb).otherwise(n.cast("double") / d.cast("double"))
