"""Warehouse keys.

Surrogate keys are the digits ``100`` followed by the source id, stored as a
64-bit integer (an eight-digit id would overflow a 32-bit key).  Day keys are
``ddMMyyyy`` strings and month keys ``MMyyyy``; neither sorts by time, so every
fact also carries a real date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that turns a source id into a warehouse surrogate key.
KEY_PREFIX = "100"


def surrogate_key(col: Column | str, null_gives_prefix: bool = True) -> Column:
    """``100`` followed by the id, as a long.

    A NULL id gives the bare prefix (100) when ``null_gives_prefix`` is set, as
    the source extracts do for unplanned visits; otherwise NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = c.cast("long").cast("string")
    if null_gives_prefix:
        digits = F.coalesce(digits, F.lit(""))
    return F.concat(F.lit(KEY_PREFIX), digits).cast("long")


def day_key(col: Column | str) -> Column:
    """A date as ``ddMMyyyy`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "ddMMyyyy")


def month_key(col: Column | str) -> Column:
    """The month of a date as ``MMyyyy`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMyyyy")


def month_key_of(year: Column | str, month: Column | str) -> Column:
    """``MMyyyy`` from separate year and month numbers."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lpad(m.cast("string"), 2, "0"), y.cast("string"))
