"""Column helpers shared by every job: keys, text matching, unit conversion,
safe division and coordinates.  All of them return JVM-side ``Column``
expressions, so they stay inside whole-stage code generation."""

from salesgrid.functions.keys import day_key, month_key, month_key_of, surrogate_key
from salesgrid.functions.text import is_text, norm
from salesgrid.functions.units import cases, kilograms, loose_pieces, tonnage_factor, tons
from salesgrid.functions.ratios import safe_div
from salesgrid.functions.geo import coordinate, haversine_m

__all__ = [
    "cases",
    "coordinate",
    "day_key",
    "haversine_m",
    "is_text",
    "kilograms",
    "loose_pieces",
    "month_key",
    "month_key_of",
    "norm",
    "safe_div",
    "surrogate_key",
    "tonnage_factor",
    "tons",
]
