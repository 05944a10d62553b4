"""Slicing across the model: lining up measures of different facts, labelling
a fact by its dimensions, and subtotals along a hierarchy.

Facts live at different grains, so each is aggregated to the shared grouping
first and only the aggregates are joined: no fact's rows multiply another's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Outer join of two aggregates on their grouping keys (NULL-safe).

    The right side's keys are renamed first, so aggregates that share
    lineage (two measures over the same lines) join without ambiguity.
    """
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "full_outer")
    key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *others)


def drill_across(results: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Line up already-aggregated measures on shared keys; a measure with no
    row for a key is NULL there."""
    out = results[0]
    for r in results[1:]:
        out = full_join(out, r, keys)
    return out


def slice_fact(
    fact: DataFrame,
    labels: Sequence[tuple[DataFrame, str, Sequence[str]]] = (),
    filters: Sequence[tuple[DataFrame, str]] = (),
) -> DataFrame:
    """Filter and label a fact by its related dimensions.

    ``filters`` are (dimension rows that pass, join key) pairs applied as
    semi-joins; ``labels`` are (dimension, join key, attribute columns)
    attached with left joins, so unmatched keys stay under a NULL label.
    Dimension lookups must have unique keys.
    """
    out = fact
    for dim, key in filters:
        out = out.join(dim.select(key), key, "left_semi")
    for dim, key, attrs in labels:
        out = out.join(dim.select(key, *attrs), key, "left")
    return out


def hierarchy_rollup(df: DataFrame, levels: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Subtotals along an ordered hierarchy: one row per full path (level =
    len(levels)), per each prefix, and a grand total (level 0).

    Spark's ``rollup`` evaluates every aggregate at each level, so distinct
    counts are recomputed rather than summed.  ``level`` tells subtotal rows
    apart from real NULL members.
    """
    n = len(levels)
    gid = F.col("_gid")
    # grouping_id sets one bit per rolled-up column, the last level lowest.
    level = F.lit(n)
    for i in range(n):
        bits = (1 << (i + 1)) - 1
        level = F.when(gid == bits, F.lit(n - 1 - i)).otherwise(level)
    rolled = df.rollup(*levels).agg(*measures, F.grouping_id(*levels).alias("_gid"))
    return rolled.withColumn("level", level).drop("_gid")
