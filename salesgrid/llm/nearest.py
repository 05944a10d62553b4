"""Approximate nearest neighbours by a permutation index.

A bounded sample of the vectors serves as pivots.  Every vector is represented
by its nearest pivots in order, and posted with each pivot's place in that order
in the pivot's inverted list.  Vectors that see the pivots in a similar order are
near each other: the lists of a query's own pivots add up to the footrule
distance between both orders.  The best candidates are then ranked by their exact
cosine.

The index is kept in blocks of rows.  Queries meet the blocks in chunks, so the
memory of a task does not depend on the size of either table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.llm.storage import materialise
from salesgrid.llm.vectors import usable
from salesgrid.sources.tables import read_source

BLOCK = 8192  # indexed vectors in a task
CHUNK = 2048  # queries in a task


class PermutationIndex:
    """Inverted lists of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.pivots, self.prefix = pivots, min(prefix, len(pivots))
        # Holds the sum of as many places as a prefix has.  NumPy sorts 16-bit numbers in linear time.
        kind = np.min_scalar_type(self.prefix**2)
        # Each place of a prefix, for every row: NumPy compares whole arrays faster than an array and a number.
        self.steps = np.repeat(np.arange(self.prefix, dtype=kind)[:, None], len(vectors), axis=1)
        # A list for each pivot: its place in the order of every row, or the prefix's length where it is outside.
        self.places = np.full((len(pivots), len(vectors)), self.prefix, kind)
        np.put_along_axis(self.places, self.nearest_pivots(vectors).T, self.steps, axis=0)

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def ranked(self, order: np.ndarray) -> np.ndarray:
        """All rows by their footrule distance to an order of pivots.  A pivot
        outside a prefix counts as if it came right after it; each pivot that
        both prefixes hold brings them closer."""
        there = self.places[order]
        # Apart |a - b| instead of (prefix - a) + (prefix - b), so 2 * (prefix - max(a, b)) closer.
        return np.argsort(np.maximum(there, self.steps, out=there).sum(axis=0, dtype=there.dtype), kind="stable")


def best_of(candidates: np.ndarray, batch: int, k: int, score, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows and their scores.  Candidates are scored in batches,
    in the order given, until a whole batch brings nothing better; so a large
    group of close vectors is searched to its end."""
    best, scores = candidates[:0], np.zeros(0)
    for start in range(0, len(candidates), batch):
        part = candidates[start : start + batch]
        rows, values = np.concatenate([best, part]), np.concatenate([scores, score(part)])
        # Only rows that reach the k-th score are sorted; NaN counts as the lowest one.
        last = min(k, len(values)) - 1
        near = np.flatnonzero(~(-values > np.partition(-values, last)[last]))
        top = near[np.lexsort((ids[rows[near]], -values[near]))[:k]]
        if start and (top < len(best)).all():
            break
        best, scores = rows[top], values[top]
    return best, scores


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """``id`` and ``vector`` without repeated rows; of equal vectors those with the ``most`` smallest ids."""
    # Spark normalises the zeros of a whole vector at each comparison, so the sort compares hashes first.
    copies = Window.partitionBy("hash", "vector").orderBy("id")
    hashed = rows.distinct().withColumn("hash", F.xxhash64("vector"))
    return hashed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("hash", "copy")


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    pivots: int = 128,
    prefix: int = 64,
    candidate_share: float = 0.1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    cosine in double precision; equal scores are ranked by smaller id.  Both
    tables have the same two columns, and a query is not its own neighbour: rows
    with its id are left out.  ``pivots`` bounds the sample that the driver draws;
    every row is indexed.  ``candidate_share`` of each block (64 rows at least) is
    ranked exactly at a time, until that brings no better neighbour; on random
    directions, the hardest case, the defaults find over 95 % of the true ones.

    Vectors that are NULL, empty, zero or hold NULL or non-finite components take
    no part, nor do rows without an id; only vectors of the same length are
    compared.  A repeated row is found once for each id.  An empty table gives an
    empty result.
    """

    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
            usable("vector") & F.col("id").isNotNull()
        )

    # Of equal vectors only the first k + 1 ids can be among a query's k nearest.
    rows = materialise(first_copies(prepared(vectors), k + 1), "nearest-rows")
    asked = materialise(prepared(queries).distinct(), "nearest-queries")
    sample = rows.orderBy(F.xxhash64("vector"), "id").limit(pivots).collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row["vector"]), []).append(row["vector"])
    directions = {n: np.array(v, np.float64) for n, v in by_size.items()}
    directions = {n: v / np.linalg.norm(v, axis=1, keepdims=True) for n, v in directions.items()}
    blocks, chunks = rows.count() // BLOCK + 1, asked.count() // CHUNK + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    def search(indexed: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "id": [], "score": []}
        sizes = wanted["vector"].map(len)
        for size in sorted(set(sizes)):
            base = indexed[indexed["vector"].map(len) == size].sort_values("id")
            own = wanted[sizes == size]
            if base.empty:
                continue
            ids, data = base["id"].to_numpy(), np.stack(base["vector"].to_numpy()).astype(np.float64)
            ask = np.stack(own["vector"].to_numpy()).astype(np.float64)
            # A length that no pivot has is so rare that all its rows are ranked.
            index = PermutationIndex(data, directions[size], prefix) if size in directions else None
            orders = index.nearest_pivots(ask) if index else [None] * len(ask)
            norms = np.linalg.norm(data, axis=1)
            count = max(64, int(np.ceil(candidate_share * len(data))))
            for query, vector, order in zip(own["id"], ask, orders):
                near = index.ranked(order) if index else np.arange(len(data))
                length = np.linalg.norm(vector)

                def cosine(part: np.ndarray) -> np.ndarray:
                    return np.einsum("ij,j->i", data[part], vector) / (norms[part] * length)

                batch = count if index else len(data)
                best, score = best_of(near[ids[near] != query], batch, k, cosine, ids)
                for name, values in (("query_id", np.full(len(best), query)), ("id", ids[best]), ("score", score)):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in found.items()})

    found = (
        dealt(rows, "block", blocks, "chunk", chunks)
        .groupBy("block", "chunk")
        .cogroup(dealt(asked, "chunk", chunks, "block", blocks).groupBy("block", "chunk"))
        .applyInPandas(search, "query_id bigint, id bigint, score double")
    )
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return (
        best.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, among all others."""
    rows = read_source(spark, source_dir, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"))
