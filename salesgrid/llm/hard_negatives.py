"""Hard negatives by threshold joins over a partial inverted index.

For each anchor the rows of other labels are wanted whose scores lie just below that
of a positive.  A search has a threshold, and rows are posted in the lists of their
strongest dimensions only: the rest of a row is left out once it is too short to reach
the threshold alone.  Partial scores from the lists, together with the lengths of what
is left out, show which rows can still qualify; only these are scored in full.  The
threshold starts high and is lowered for the windows that it didn't fill.

Rows are dealt into tiles that a task holds while the anchors stream past, so memory
doesn't depend on the number of anchors.  Scores are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.storage import materialise
from salesgrid.llm.zone_blocks import all_finite, whole_numbers

TILE = 400_000  # rows that a task holds
SLICE = 8192  # rows of one index
BATCH = 256  # anchors that meet an index at once
LIST = 8  # dimensions that share a posting list
LOWERING = (0.6, 0.0)  # heights in the window at which searches begin
HIT = "anchor bigint, window bigint, id bigint, score bigint"


class PostingLists:
    """Inverted lists of some vectors, for scores of at least ``least`` times the
    length of the other vector."""

    def __init__(self, points: np.ndarray, least: float):
        self.order = np.argsort(-np.square(points, dtype=np.float64).sum(0), kind="stable")
        rest = self.lengths_left(points[:, self.order])
        posted = np.minimum((rest >= least).sum(1), rest.shape[1] - 1)
        # With the most widely posted rows first, a list is simply the head of the table.
        self.rows = np.argsort(-posted, kind="stable")
        self.points, self.posted = points[self.rows][:, self.order], posted[self.rows]
        self.rest = rest[self.rows, self.posted]
        self.sizes = [int((posted > i).sum()) for i in range(rest.shape[1] - 1)]

    @staticmethod
    def lengths_left(points: np.ndarray) -> np.ndarray:
        """Length of each vector from each list's first dimension on, and at last 0."""
        squares = np.add.reduceat(np.square(points, dtype=np.float64), np.arange(0, points.shape[1], LIST), axis=1)
        return np.sqrt(np.pad(squares[:, ::-1].cumsum(1)[:, ::-1], ((0, 0), (0, 1))))

    def reaching(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors, rows and exact scores of all pairs that reach the anchor's threshold."""
        anchors = anchors[:, self.order]
        partial = np.zeros((len(anchors), len(self.rows)), self.points.dtype)
        for i, size in enumerate(self.sizes):
            part = slice(i * LIST, (i + 1) * LIST)
            partial[:, :size] += anchors[:, part] @ self.points[:size, part].T
        at_most = partial + self.lengths_left(anchors)[:, self.posted] * self.rest
        slack = 1 + 1e-9 * np.abs(thresholds)
        a, r = np.nonzero(at_most >= (thresholds - slack)[:, None])
        if 16 * len(a) < partial.size:
            scores = np.einsum("ij,ij->i", anchors[a], self.points[r])
        else:
            scores = (anchors @ self.points.T)[a, r]
        enough = scores >= thresholds[a]
        return a[enough], self.rows[r[enough]], scores[enough].astype(np.int64)


def _best(hits: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of (anchor, window, id, score) for each anchor and window."""
    anchor, window, ids, score = hits
    order = np.lexsort((ids, -score, window, anchor))
    anchor, window = anchor[order], window[order]
    starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])][: len(anchor)])
    place = np.arange(len(anchor)) - np.repeat(starts, np.diff(np.r_[starts, len(anchor)]))
    return [column[order][place < k] for column in hits]


def _matrix(vectors: pa.Array, size: int, kind: type) -> np.ndarray:
    """Vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths == size).all():
        return flat.reshape(-1, size).astype(kind)
    out = np.zeros((len(lengths), size), kind)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _searcher(k: int, same_label: bool, size: int, kind: type, least: float):
    """The task of one tile: its rows arrive first, then all anchors."""

    def within(lists, ids, labels, batch) -> list[np.ndarray]:
        anchors, own = _matrix(batch["point"], size, kind), batch["label"].to_numpy()
        names, windows = batch["id"].to_numpy(), batch["windows"].to_pylist()
        thresholds = np.array([min(w["low"] for w in ws) for ws in windows])
        found = []
        for base, index in lists:
            a, r, scores = index.reaching(anchors, thresholds)
            r = r + base
            fits = ((labels[r] == own[a]) == same_label) & (ids[r] != names[a])
            a, r, scores = a[fits], r[fits], scores[fits]
            order = np.lexsort((ids[r], -scores, a))
            a, r, scores = a[order], r[order], scores[order]
            bounds = np.searchsorted(a, np.arange(len(anchors) + 1))
            for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
                own_scores = scores[start:end]
                for w in windows[i] if end > start else ():
                    first = np.searchsorted(-own_scores, -w["high"])
                    top = own_scores[first : first + k]
                    top = top[top >= w["low"]]
                    if len(top):
                        chosen = ids[r[start + first : start + first + len(top)]]
                        found.append((np.full(len(top), names[i]), np.full(len(top), w["name"]), chosen, top))
        return _best([np.concatenate(c) for c in zip(*found)], k) if found else []

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lists = [], None
        for batch in batches:
            asked = batch["windows"].is_valid().to_numpy(zero_copy_only=False)
            rows = int(len(asked) - asked.sum())
            if rows:
                part = batch.slice(0, rows)
                held.append((part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["point"], size, kind)))
            if rows == len(asked) or not held:
                continue
            if lists is None:
                ids, labels, points = (np.concatenate(c) for c in zip(*held))
                lists = [(i, PostingLists(points[i : i + SLICE], least)) for i in range(0, len(points), SLICE)]
                held, points = [(ids, labels)], None
            for i in range(rows, len(asked), BATCH):
                hits = within(lists, ids, labels, batch.slice(i, BATCH))
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in hits], ["anchor", "window", "id", "score"])

    return search


def fill_windows(rows: DataFrame, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of scores, ranked from 1.

    ``rows`` has id, label, point and its length, ``windows`` the anchor's id, a name and the
    lowest and highest score wanted.  Rows have the anchor's label or all others.
    """
    count, size, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("point")), F.max("length")).first()
    tiles = max(-(-count // TILE), rows.sparkSession.sparkContext.defaultParallelism)
    # Whole numbers are exact in the fastest kind that holds the largest score.
    largest = (longest or 0) ** 2 * (1 + 1e-9)
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    ranking = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    filled = []
    for height in LOWERING:
        cut = F.col("low") + (F.lit(height) * (F.col("high") - F.col("low"))).cast("bigint")
        asked = windows.groupBy("anchor").agg(F.collect_list(F.struct("name", cut.alias("low"), "high")).alias("windows"))
        asked = materialise(
            rows.join(asked, rows["id"] == asked["anchor"]).select(*rows.columns, "windows"), "negatives-asked"
        )
        lowest = F.array_min(F.transform("windows", lambda w: w["low"]))
        least = asked.agg(F.min(lowest / F.greatest("length", F.lit(1.0)))).first()[0]
        if least is None:
            break
        pieces = rows.select(
            F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile"),
            "*",
            F.lit(None).cast(asked.schema["windows"].dataType).alias("windows"),
        ).unionByName(asked.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "*"))
        found = (
            pieces.repartitionById(tiles, "tile")
            .sortWithinPartitions(F.col("windows").isNotNull())
            .mapInArrow(_searcher(k, same_label, size, kind, least), HIT)
            .withColumn("rank", F.row_number().over(ranking))
            .where(F.col("rank") <= k)
        )
        found = materialise(found, "negatives-found")
        if height == LOWERING[-1]:
            filled.append(found)
            break
        full = found.where(F.col("rank") == k).select("anchor", F.col("window").alias("name"))
        filled.append(found.join(full.withColumnRenamed("name", "window"), ["anchor", "window"], "left_semi"))
        windows = materialise(windows.join(full, ["anchor", "name"], "left_anti"), "negatives-open")
    if not filled:
        return rows.sparkSession.createDataFrame([], HIT + ", rank int")
    return reduce(DataFrame.unionByName, filled)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column | str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    ``anchors`` is the condition that anchors meet.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each of them, the ``negatives``
    best rows of other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's.  A score is the inner product of both vectors,
    whose components count as ``floor(256 * x)``; equal scores rank by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a whole-number label
    or a vector take no part, nor do vectors with NULL or non-finite components.  A
    shorter vector counts as ending in zeros.  Of several rows with one id the smallest
    counts.  A positive with a negative score has no hard negatives.  An empty table
    gives an empty result; further columns are ignored.
    """
    condition = F.expr(anchors) if isinstance(anchors, str) else anchors
    rows = (
        vectors.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.col(label_col).cast("bigint").alias("label"),
            F.col(vector_col).alias("vector"),
            F.coalesce(condition, F.lit(False)).alias("asked"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & all_finite("vector"))
        .groupBy("id")
        .agg(F.min(F.struct("label", whole_numbers("vector").alias("point"), "asked")).alias("row"))
    )
    length = F.sqrt(F.aggregate("row.point", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = materialise(rows.select("id", "row.*", length.alias("length")), "negatives-rows")
    longest = rows.agg(F.max("length")).first()[0] or 0.0
    highest = F.ceil(F.col("length") * longest).cast("bigint") + 1
    everything = rows.where("asked").select(
        F.col("id").alias("anchor"), F.lit(0).cast("bigint").alias("name"), (-highest).alias("low"), highest.alias("high")
    )
    rows = rows.drop("asked")
    near = fill_windows(rows, everything, positives, True)
    near = near.select("anchor", F.col("id").alias("name"), F.col("score").alias("positive_score"))
    near = materialise(near.where("positive_score >= 0"), "negatives-positives")
    score = F.col("positive_score").cast("decimal(30,0)")
    windows = near.select(
        "anchor",
        "name",
        F.ceil(score * least_percent / 100).cast("bigint").alias("low"),
        F.floor(score * most_percent / 100).cast("bigint").alias("high"),
    ).where("low <= high")
    found = fill_windows(rows, windows, negatives, False)
    return found.withColumnRenamed("window", "name").join(near, ["anchor", "name"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("name").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
