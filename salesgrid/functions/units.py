"""Unit conversions shared by every fact.

kg = pieces x unit weight (grams) / 1000; tons = kg / tonnage factor, where a
NULL or zero factor means 1000.  Cases truncate toward zero and the loose
remainder keeps the sign of the pieces; a pack size of 0 or NULL gives NULL.
Kilograms and tons are doubles, computed per row before any sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tonnage_factor(factor: Column | str) -> Column:
    """Kilograms per ton; NULL or 0 counts as 1000."""
    f = _c(factor)
    return F.when(f.isNull() | (f == 0), F.lit(1000)).otherwise(f)


def kilograms(pieces: Column | str, unit_weight: Column | str) -> Column:
    """Pieces x grams per piece / 1000, as a double."""
    return _c(pieces).cast("double") * _c(unit_weight).cast("double") / F.lit(1000.0)


def tons(pieces: Column | str, unit_weight: Column | str, factor: Column | str) -> Column:
    """Kilograms divided by the tonnage factor, as a double."""
    return kilograms(pieces, unit_weight) / tonnage_factor(factor).cast("double")


def cases(pieces: Column | str, pack: Column | str) -> Column:
    """Whole cases, truncated toward zero; NULL when the pack is 0 or NULL."""
    p = _c(pieces).cast("long")
    k = F.nullif(_c(pack), F.lit(0)).cast("long")
    # p - p % k is an exact multiple of k, so the division is exact.
    return ((p - p % k) / k).cast("long")


def loose_pieces(pieces: Column | str, pack: Column | str) -> Column:
    """Pieces left over after whole cases; the sign follows the pieces."""
    p = F.nullif(_c(pack), F.lit(0))
    return (_c(pieces).cast("long") % p.cast("long")).cast("long")
