"""Clustering and hard-negative mining against plain versions over all rows."""

import hashlib
import itertools

import numpy as np
import pytest

from salesgrid.llm import hard_negatives as mining
from salesgrid.llm.centroid_clusters import candidate_centres, centroid_clusters, squared_distances
from salesgrid.llm.zone_blocks import hilbert_index

SIZE = 16
SCHEMA = "vec_id long, embedding array<double>, label int, distance string, id long"


@pytest.fixture(scope="module")
def vectors():
    """Groups of close vectors, many equal ones and rows that can't be used."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(9, SIZE)) / 4
    rows = [(i, [float(x) for x in centres[i % 9] + rng.normal(size=SIZE) * 0.08], i % 4) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(150)]
    odd = [None, [], [None, *[1.0] * (SIZE - 1)], [float("nan")] * SIZE, [float("inf"), *[1.0] * (SIZE - 1)], [0.0] * SIZE]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(2100, rows[3][1], None)]
    return [(*r, "x", 0) for r in rows]


def _points(rows, size=None):
    """Rows with usable vectors as whole numbers."""

    def fits(v):
        return v is not None and None not in v and np.isfinite(v).all() and size in (None, len(v))

    return [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label, *_ in rows if fits(v)]


def _plain_clusters(rows, clusters, rounds):
    points = _points(rows, SIZE)
    first = sorted(points, key=lambda p: hashlib.sha256(f"2:{p[0]}".encode()).hexdigest())[:clusters]
    centres, x = np.array([p for _, p, _ in first]), np.array([p for _, p, _ in points])
    for step in range(rounds + 1):
        apart = ((x[:, None] - centres) ** 2).sum(2)
        own = apart.argmin(1)
        for c in set(own) if step < rounds else ():
            centres[c] = x[own == c].sum(0) // (own == c).sum()
    least = apart.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted(
        (i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), digests[c]) for (i, *_), c, d in zip(points, own, least)
    )


def test_clusters_match_plain_version(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA)
    found = centroid_clusters(df, clusters=12, rounds=4, size=SIZE)
    assert sorted(map(tuple, found.collect())) == _plain_clusters(vectors, 12, 4)
    assert centroid_clusters(df.limit(0)).collect() == []
    one = centroid_clusters(df.where("vec_id = 5"), size=SIZE).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in one] == [(0, 0, 0)]


def test_box_bounds_keep_the_nearest_centre():
    rng = np.random.default_rng(2)
    centres = rng.integers(-90, 90, (30, 5))
    dropped = 0
    for _ in range(200):
        points = rng.integers(-90, 90, 5) + rng.integers(-9, 9, (20, 5))
        near = candidate_centres(points.min(0), points.max(0), centres)
        assert set(squared_distances(points, centres).argmin(1)) <= set(near)
        dropped += len(centres) - len(near)
    assert dropped > 200 * 20
    far = np.array([[2**26, -(2**26)]])
    assert squared_distances(far, -far).tolist() == [[2**55]]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbouring_cells(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def _plain_negatives(rows, every):
    points = [(i, np.pad(p, (0, SIZE - len(p))), label) for i, p, label in _points(rows) if label is not None]
    found = []
    for anchor, a, own in (p for p in points if p[0] % every == 0):
        ranked = sorted(((int(-(p @ a)), i, label) for i, p, label in points if i != anchor))
        for positive, i, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [r for r in ranked if r[2] != own and -50 * positive <= -100 * r[0] <= -95 * positive]
            found += [(anchor, i, n, j, -positive, -s) for n, (s, j, _) in enumerate(fits[:3], 1)]
    return sorted(found)


def test_hard_negatives_match_plain_version(spark, vectors, monkeypatch):
    monkeypatch.setattr(mining, "SLICE", 32)
    monkeypatch.setattr(mining, "BATCH", 7)
    df = spark.createDataFrame(vectors, SCHEMA)
    expected = _plain_negatives(vectors, 20)
    assert len(expected) > 100
    assert sorted(map(tuple, mining.hard_negatives(df, "vec_id % 20 = 0").collect())) == expected
    assert mining.hard_negatives(df.limit(0), "vec_id % 20 = 0").collect() == []
    assert mining.hard_negatives(df, "vec_id is null").collect() == []


def test_posting_lists_omit_short_ends():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(500, 32)) * 300 / np.arange(1, 33)
    points = np.rint(points)
    anchors = points[:20] * 2
    thresholds = 0.8 * (anchors**2).sum(1) / 2
    least = (thresholds / np.linalg.norm(anchors, axis=1)).min()
    lists = mining.PostingLists(points, least)
    assert sum(lists.sizes) < 500 * len(lists.sizes) / 2
    a, r, scores = lists.reaching(anchors, thresholds)
    exact = anchors @ points.T
    assert set(zip(a, r)) == set(zip(*np.nonzero(exact >= thresholds[:, None])))
    assert (scores == exact[a, r]).all()
