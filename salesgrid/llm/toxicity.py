"""Toxic texts by compression distance.

Two zstandard dictionaries are built from labelled documents: one holds
ordinary text, the other the same text and, besides, the passages that set toxic
documents apart.  A short window of a toxic text compresses better with the
second; an ordinary window gains nothing from it.  A document's score comes from
the bytes that its windows gain, through a calibrated logistic curve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.sources.tables import read_source

WINDOW = 128  # bytes compressed at once
# Follows each window: a frame that doesn't shrink is stored as it is, whatever the
# dictionary, and would hide what a short toxic word gains.
FILLER = b" " * 64
SAMPLE = 2000  # bytes of a training sample; long texts give several
GRAM = 5  # bytes of the shortest passage that a dictionary match can cover
LIFT = 20  # times as frequent in toxic documents as in ordinary ones
SEGMENTS = 1000
ORDINARY_BYTES = 16_000


def windows(text: bytes) -> Iterator[bytes]:
    """Cut a text into windows that end between words where they can."""
    start = 0
    while start < len(text):
        end = start + WINDOW
        if end < len(text):
            space = text.rfind(b" ", start + 1, end)
            end = space if space > 0 else end
        yield text[start:end]
        start = end


def _grams(text: bytes) -> np.ndarray:
    """Every run of GRAM bytes, as a number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = max(0, len(data) - GRAM + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(GRAM):
        grams = (grams << np.uint64(8)) | data[i : i + count]
    return grams


def _document_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(_grams(t)) for t in texts]]), return_counts=True)


def toxic_segments(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """The most frequent passages, within a word, whose every run of bytes is
    far more common in toxic documents."""
    grams, count = _document_counts(toxic)
    grams, count = grams[count > 2], count[count > 2]
    known, other = _document_counts(ordinary)
    place = np.searchsorted(known, grams).clip(max=max(len(known) - 1, 0))
    elsewhere = np.where(known[place] == grams, other[place], 0) if len(known) else np.zeros(len(grams))
    telling = grams[count * (len(ordinary) + 1) > LIFT * (elsewhere + 1) * len(toxic)]
    found: Counter[bytes] = Counter()
    for text in toxic:
        edges = np.flatnonzero(np.diff(np.isin(_grams(text), telling).astype(np.int8), prepend=0, append=0))
        runs = {text[a : b + GRAM - 1] for a, b in zip(edges[::2], edges[1::2])}
        found.update({w for run in runs for w in re.findall(rb"\s?[^\s]+", run) if len(w) >= GRAM})
    return [w for w, _ in sorted(found.items(), key=lambda x: (-x[1], x[0]))[:SEGMENTS]]


@dataclass
class ToxicityModel:
    """Both dictionaries and the curve; small, and the same for every task."""

    ordinary: bytes
    toxic: bytes
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "curve": self.curve, "_compressors": None}

    def _both(self):
        if self._compressors is None:
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_LAZY2,
                window_log=16,
                hash_log=14,
                chain_log=14,
                search_log=5,
                min_match=GRAM,
                target_length=32,
                write_content_size=False,
                write_dict_id=False,
            )
            self._compressors = [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    compression_params=settings,
                )
                for d in (self.ordinary, self.toxic)
            ]
        return self._compressors

    def gains(self, text: bytes) -> tuple[float, float]:
        """The largest gain of a window, and all gains against the text's length."""
        ordinary, toxic = (c.compress for c in self._both())
        gained = [len(ordinary(w)) - len(toxic(w)) for w in (w + FILLER for w in windows(b" " + text.lower()))]
        positive = sum(g for g in gained if g > 0)
        return float(np.log1p(max(0, *gained, 0))), float(positive / np.sqrt(len(gained)))

    def score(self, text: bytes) -> float:
        a, b, c = self.curve
        top, total = self.gains(text)
        return float(1 / (1 + np.exp(-np.clip(a + b * top + c * total, -30, 30))))


def _fitted_curve(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a slight pull to zero."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, pull = np.zeros(x.shape[1]), np.diag([1e-3, *[1e-1] * features.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - pull @ beta
        step = np.linalg.solve(x.T @ (x * (weights * p * (1 - p))[:, None]) + pull, slope)
        beta += np.clip(step, -2, 2)
    return tuple(float(b) for b in beta)


def fit_toxicity(
    toxic: list[bytes], ordinary: list[bytes], toxic_share: float | None = None
) -> ToxicityModel:
    """Build the model from texts of both kinds.  Two thirds of each go into the
    dictionaries, the rest calibrates the curve.  ``toxic_share`` is that of all
    labelled documents, where the lists are not in proportion."""
    toxic, ordinary = ([b" " + t.lower() for t in dict.fromkeys(texts)] for texts in (toxic, ordinary))
    basis = [[t for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
    held = [texts[::3] for texts in (toxic, ordinary)]
    try:
        samples = [t[i : i + SAMPLE] for t in basis[1] for i in range(0, len(t), SAMPLE)]
        common = zstandard.train_dictionary(ORDINARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: they are the dictionary
        common = b" ".join(basis[1])[:ORDINARY_BYTES] + b" the of and"
    segments = b"\n".join(reversed(toxic_segments(*basis))) + b"\n"
    model = ToxicityModel(common, b"\n" * (-len(segments) % 64) + segments + common)
    features = np.array([model.gains(t) for texts in held for t in texts] or [(0.0, 0.0)])
    labels = np.array([1.0] * len(held[0]) + [0.0] * len(held[1]) or [0.0])
    share = labels.mean() if toxic_share is None else toxic_share
    weights = np.where(labels == 1, share / max(len(held[0]), 1), (1 - share) / max(len(held[1]), 1)) * len(labels)
    model.curve = _fitted_curve(features, labels, weights)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, training=None, rows_per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class, those
    with the smallest hashes of their ids.  ``training`` is a condition on
    ``doc_id`` that labelled rows must meet to be used.  Rows without an id, a
    label or a text teach nothing; of contradicting labels both count."""
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    known = known.where(training) if training is not None else known
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rows = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for kind in (1, 0)
    ]
    texts = (
        docs.select("doc_id", F.col("text").cast("binary").alias("body"))
        .where("body is not null")
        .join(rows[0].unionByName(rows[1]), "doc_id")
        .select("toxic", "body", F.xxhash64("doc_id", "body").alias("order"))
        .collect()  # bounded by the two limits
    )
    texts.sort(key=lambda r: r["order"])
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    return fit_toxicity(*[[bytes(r["body"]) for r in texts if r["toxic"] == kind] for kind in (1, 0)], share)


def toxicity_scores(model: ToxicityModel):
    """A function from a text column to its score between 0 and 1.  NULL and
    empty texts gain nothing and get the curve's lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or b"") for t in texts], dtype=float)

    return lambda text: score(F.col(text).cast("binary"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; every fifth id, by checksum, is held out of learning."""
    docs = read_source(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs, read_source(spark, source_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_scores(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
