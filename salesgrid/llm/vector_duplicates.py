"""Near-duplicate embeddings by quantised tile products.

Equal vectors are collapsed first.  Those of a label are dealt into tiles, and
each pair of tiles is one product of small integers: vectors scaled to 8 bits
together with the exact length of what the rounding left out.  That length
bounds the error of every approximate cosine, so only pairs that may reach the
threshold are computed again in double precision, and none is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.graph import connected_components
from salesgrid.llm.storage import materialise
from salesgrid.llm.vectors import usable
from salesgrid.sources.tables import read_source

TILE = 2048  # vectors
# Dimensions multiplied at once: 127 * 127 * 1024 is below 2 ** 24, so sums of
# integer products are exact in single precision.
EXACT_DIMENSIONS = 1024


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of each
    vector's rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs whose cosine in double precision is at least the threshold."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantised(left), quantised(right)
    product = np.zeros((len(a), len(b)))
    for start in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(start, start + EXACT_DIMENSIONS)
        product += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    product *= scale_a[:, None] * scale_b[None, :]
    # x.y = x'.y' + (x - x').y + x'.(y - y'), with |y| = 1 and |x'| <= 1 + |x - x'|.
    product += error_a[:, None] + (1 + error_a)[:, None] * error_b[None, :]
    i, j = np.nonzero(product >= threshold - 1e-9)
    norm_a, norm_b = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    close = np.zeros(len(i), bool)
    for start in range(0, len(i), 100_000):
        part = slice(start, start + 100_000)
        exact = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) / (norm_a[i[part]] * norm_b[j[part]])
        close[part] = exact >= threshold
    return i[close], j[close]


def _first_reached(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches over the given links."""
    roots = np.arange(count)
    while True:
        after = roots.copy()
        np.minimum.at(after, i, roots[j])
        np.minimum.at(after, j, roots[i])
        after = after[after]
        if (after == roots).all():
            return roots
        roots = after


def vector_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns a row for each input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether the row has that id).

    Rows without a label, and vectors that are NULL, empty, zero or hold a NULL
    or non-finite component, link with nothing.  Vectors of different lengths
    are not compared.  Repeated rows are linked with each other.  Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("linkable", usable("vector") & F.col("label").isNotNull())
    classes = materialise(
        rows.where("linkable")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    size = F.size("vector").alias("dimensions")
    tiles = classes.groupBy("label", size).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiled = (
        classes.withColumn("dimensions", size)
        .join(tiles, ["label", "dimensions"])
        .withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        data = np.stack(group["vector"].to_numpy()).astype(np.float64)
        first = np.flatnonzero(group["own"] == group["low"].iloc[0])
        if group["low"].iloc[0] == group["high"].iloc[0]:
            i, j = close_pairs(data, data, threshold)
            i, j = i[i < j], j[i < j]
        else:
            second = np.flatnonzero(group["own"] == group["high"].iloc[0])
            i, j = close_pairs(data[first], data[second], threshold)
            i, j = first[i], second[j]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        roots = node[_first_reached(len(node), i, j)]
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found].astype(np.int64), "root": roots[found]})

    links = materialise(
        tiled.groupBy("label", "dimensions", "low", "high").applyInPandas(
            compare, "node bigint, links bigint, root bigint"
        ),
        "vector-links",
    )
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select("node", "root"))
    linked = classes.join(counted, "node", "left").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    first = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    resolved = linked.join(first, "component").select(
        "label",
        "vector",
        "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.lit(True).alias("linkable"),
    )
    component = F.when(F.col("linkable"), F.col("component_id")).otherwise(F.col("id"))
    return (
        rows.join(resolved, ["label", "vector", "linkable"], "left")
        .withColumn("component_id", component)
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all rows of the embedding table."""
    return vector_duplicates(read_source(spark, source_dir, "embeddings"))
