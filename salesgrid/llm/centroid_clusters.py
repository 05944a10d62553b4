"""Centroid clustering over zone maps.

Vectors are ordered along a space-filling curve and cut into blocks; each block
keeps the smallest and largest value of every component.  Between two centroids the
difference of squared distances is linear in the vector, so its largest value over
such a box is known without reading the vectors: most centroids can't be nearest to
any vector of a tight block.  The vectors meet only the remaining ones.  A block left
with a single centroid adds its stored sum.

All arithmetic is on whole numbers, so results don't depend on how Spark deals the
rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.storage import materialise
from salesgrid.llm.zone_blocks import all_finite, hilbert_index, whole_numbers
from salesgrid.sources.tables import read_source

BLOCK = 128  # vectors in a block
AXES, BITS = 7, 9  # grid of the curve: 63 bits
LAYOUT_SAMPLE = 4096  # vectors that choose the grid's axes; results don't depend on them

BLOCKS = "ids array<bigint>, points binary, low array<int>, high array<int>, total array<bigint>"
RESULT = "id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each centre."""
    if max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0)) < 2**21:
        p, c = points.astype(np.float64), centres.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)).astype(np.int64)
    return ((points[:, None].astype(np.int64) - centres) ** 2).sum(2)


def candidate_centres(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Centres that may be nearest to some vector between ``low`` and ``high``.

    One centre, the nearest to the middle, is compared with all others.  Another one
    stays unless it is farther in every corner; equally far ones stay.
    """
    best = centres[squared_distances((low + high)[None] // 2, centres)[0].argmin()]
    slope = 2 * (centres - best)
    lead = np.where(slope > 0, high, low) * slope
    return np.flatnonzero(lead.sum(1) + (best * best).sum() - (centres * centres).sum(1) >= 0)


def _grid_axes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions in which a sample spreads most, with their ranges."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(LAYOUT_SAMPLE).collect()
    x = np.array([r["point"] for r in sample], np.float64)
    _, directions = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    directions = directions[:, ::-1][:, :AXES]
    seen = x @ directions
    return directions, seen.min(0), np.maximum(seen.max(0) - seen.min(0), 1e-9)


def _matrix(column: pa.Array, size: int, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(kind, copy=False)


def zone_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of ``rows`` (id, point) near each other, with their bounds and sums."""
    directions, start, width = _grid_axes(rows)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch["point"], size, np.float64) @ directions - start) / width * 2**BITS
            place = hilbert_index(np.clip(cells, 0, 2**BITS - 1).astype(np.int64), BITS)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["point"], pa.array(place)], ["id", "point", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["point"], size, np.int32)
            parts = [points[i : i + BLOCK] for i in range(0, len(points), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch["id"].slice(i, BLOCK) for i in range(0, len(points), BLOCK)], pa.list_(pa.int64())),
                    pa.array([p.tobytes() for p in parts], pa.binary()),
                    pa.array([p.min(0) for p in parts], pa.list_(pa.int32())),
                    pa.array([p.max(0) for p in parts], pa.list_(pa.int32())),
                    pa.array([p.sum(0, dtype=np.int64) for p in parts], pa.list_(pa.int64())),
                ],
                ["ids", "points", "low", "high", "total"],
            )

    # The hash deals the copies of a frequent vector, which share a place, to many tasks.
    ordered = (
        rows.mapInArrow(placed, "id bigint, point array<int>, place bigint")
        .withColumn("spread", F.xxhash64("id"))
        .repartitionByRange("place", "spread")
        .sortWithinPartitions("place", "spread")
    )
    return materialise(ordered.select("id", "point").mapInArrow(packed, BLOCKS), "zone-blocks")


def _sums(blocks: DataFrame, centres: np.ndarray, distances: bool = False) -> np.ndarray:
    """For each centre the sum of its vectors and, last, their number; or instead
    only the sum of their distances.  The driver receives one row for each of these."""
    count, size = centres.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, 1 if distances else size + 1), np.int64)
        for batch in batches:
            low, high = _matrix(batch["low"], size, np.int64), _matrix(batch["high"], size, np.int64)
            totals = _matrix(batch["total"], size, np.int64)
            for i, packed in enumerate(batch["points"]):
                near = candidate_centres(low[i], high[i], centres)
                if len(near) == 1 and not distances:
                    sums[near[0], :-1] += totals[i]
                    sums[near[0], -1] += len(packed.as_buffer()) // (4 * size)
                    continue
                points = np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, size)
                apart = squared_distances(points, centres[near])
                own = apart.argmin(1)
                if distances:
                    np.add.at(sums[:, 0], near[own], apart.min(1))
                    continue
                chosen = (own == np.arange(len(near))[:, None]).astype(np.int64)
                sums[near, :-1] += chosen @ points
                sums[near, -1] += chosen.sum(1)
        cluster, column = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(column), pa.array(sums[cluster, column])], ["cluster", "part", "amount"]
        )

    parts = blocks.mapInArrow(added, "cluster bigint, part bigint, amount bigint")
    result = np.zeros((count, 1 if distances else size + 1), np.int64)
    for row in parts.groupBy("cluster", "part").agg(F.sum("amount").alias("amount")).collect():
        result[row["cluster"], row["part"]] = row["amount"]
    return result


def centroid_clusters(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    seed: str = "2",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds``
    rounds of moving them to the means of their vectors.

    Components count as ``floor(256 * x)``, and a mean is rounded down.  The first
    centroids are the vectors whose ids have the smallest SHA-256 of ``seed:id``;
    with fewer vectors there are fewer clusters.  An equally near centroid with the
    smaller number wins, and one without vectors stays where it is.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, of the centroid's components joined by commas.  Vectors that
    are NULL, hold NULL or non-finite components or don't have ``size`` of them are
    left out.  Repeated rows and equal vectors each count; a row without an id is
    assigned, but starts no cluster while others can.  An empty table gives an empty
    result; further columns are ignored.
    """
    kept = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
        all_finite("vector") & (F.size("vector") == size)
    )
    rows = kept.select("id", whole_numbers("vector").alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    result = RESULT.replace("id bigint", f"`{id_col}` bigint", 1)
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centres = np.array([r["point"] for r in first], np.int64)
    blocks = zone_blocks(rows, size)
    for _ in range(rounds):
        sums = _sums(blocks, centres)
        filled = sums[:, -1] > 0
        centres[filled] = sums[filled, :-1] // sums[filled, -1:]
    inertia = _sums(blocks, centres, distances=True)[:, 0]
    whole = int(inertia.sum())
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = _matrix(batch["low"], size, np.int64), _matrix(batch["high"], size, np.int64)
            for i, packed in enumerate(batch["points"]):
                near = candidate_centres(low[i], high[i], centres)
                apart = squared_distances(np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, size), centres[near])
                own = near[apart.argmin(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["ids"][i].values,
                        pa.array(own, pa.int32()),
                        pa.array(apart.min(1)),
                        pa.array(inertia[own]),
                        pa.array(np.full(len(own), whole)),
                        pa.array(digests[own], pa.string()),
                    ],
                    [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
                )

    return blocks.mapInArrow(assigned, result)


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return centroid_clusters(read_source(spark, source_dir, "embeddings"))
