"""Text matching.

Source text (status, type, route, tax and outcome labels) arrives in mixed case
and with stray spaces; the source system compared it under a collation that
ignores both.  Every label test therefore goes through ``norm``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label values as the source system spells them, lower-cased for matching.
SETTLED = "settled"
BOOKED_STATUSES = ("open", "pending", "settled")
SALES = "sales"
RETURN = "return"
UNPLANNED_ROUTE = "unplaned route"  # the source's own spelling
PRODUCTIVE = "productive"
NON_PRODUCTIVE = "nonproductive"
BOOKER_LEVEL = "booker"
DISTRIBUTOR_LEVEL = "distributor"

# Coverage sources of the assigned-shops table.
SRC_PLANNED = "PJP"
SRC_UNPLANNED_SALE = "UnplannedProductiveShops"
SRC_UNPLANNED_FAILED = "Unplanned_NonProductiveShops"


def norm(col: Column | str) -> Column:
    """Trimmed, lower-cased text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_text(col: Column | str, *values: str) -> Column:
    """True when the trimmed, case-blind text equals one of ``values``."""
    n = norm(col)
    wanted = [v.lower() for v in values]
    return n == wanted[0] if len(wanted) == 1 else n.isin(wanted)
