"""Vectors of whole numbers in compact blocks.

Searches and clustering compare vectors exactly, so components become whole
numbers first.  A block packs some hundred vectors into one row: tasks read it as a
matrix, and never hold more than one Arrow batch of blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 2**26  # squares of differences over 64 such components still fit a long


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component in double precision.  Components
    beyond 2^26, far outside any embedding, are set to that bound."""
    limit = F.lit(float(LARGEST))
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, limit), -limit)).cast("int")
    )


def all_finite(vector: str) -> Column:
    """Whether a vector is there and each of its components is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell on the Hilbert curve through a grid.

    ``cells`` has a row of coordinates below ``2**bits`` for each point; all axes
    together may take 63 bits.  Neighbours on the curve are neighbours in the grid.
    """
    x = cells.T.astype(np.int64).copy()
    axes = len(x)
    # From the coarsest bit down, undo the reflections and exchanges of axes by
    # which the curve enters each smaller cube.
    for bit in range(bits - 1, 0, -1):
        q, below = 1 << bit, (1 << bit) - 1
        for i in range(axes):
            inverted = (x[i] & q) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inverted, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= parity
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            place = (place << 1) | ((x[i] >> bit) & 1)
    return place
