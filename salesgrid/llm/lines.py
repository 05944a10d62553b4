"""Removing lines that many documents share.

Every line has a key: its text without white space at the ends and with A-Z in
lower case.  The keys' hashes are counted over all documents and go, each with its
count, into sharded minimal perfect hash tables: compact arrays of fingerprints and
of counts, about 13 bytes a line in all.

The hashes of a document's lines go to the shards, packed, and probe these arrays.  The
counts decide which lines are dropped, and only these come back to the document.  So a
text moves once, to meet its list, and no line is joined or shuffled as text.  A shard
with a very common line gets many probes, which are spread over several copies of its
arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.storage import materialise
from salesgrid.llm.words import mix
from salesgrid.sources.tables import read_source

# Line hashes in one shard, and probes (line uses) that one task answers, about.
SHARD_LINES = 100_000
TASK_PROBES = 500_000


class LineIndex:
    """A minimal perfect hash over distinct 64-bit hashes with their counts.

    Each level is a bit array of twice as many places as it has hashes.  A hash
    alone in its place stays there, the rest go on to the next level.  The
    number of set bits before a place is the slot in both arrays.  The whole
    hash is the fingerprint, so a hash that is not a member is never mistaken
    for one.
    """

    def __init__(self, widths: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray):
        self.widths, self.bits, self.fingerprints, self.counts = widths, bits, fingerprints, counts

    @classmethod
    def stored(cls, row) -> LineIndex:
        """The index of a row that ``_line_indexes`` made."""
        widths = np.frombuffer(row["widths"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(widths.sum())).astype(bool)
        return cls(widths, bits, np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["counts"], np.uint32))

    @cached_property
    def _rank(self) -> np.ndarray:
        return np.cumsum(self.bits) - 1

    @staticmethod
    def _place(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
        salt = np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(hashes ^ salt) % np.uint64(width)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> LineIndex:
        widths, levels, rest = [], [], hashes
        while len(rest):
            width = 2 * len(rest) + 8
            place = cls._place(rest, len(widths), width)
            alone = np.bincount(place, minlength=width) == 1
            widths.append(width)
            levels.append(alone)
            rest = rest[~alone[place]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        index = cls(np.array(widths, np.int64), bits, np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.int64))
        slots = index._slots(hashes)
        index.fingerprints[slots], index.counts[slots] = hashes, counts
        return index

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1 where no level has one."""
        slots, pending, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, width in enumerate(self.widths):
            place = start + self._place(hashes[pending], level, int(width))
            found = self.bits[place]
            slots[pending[found]] = self._rank[place[found]]
            pending, start = pending[~found], start + int(width)
        return slots

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each hash, 0 for those that are not members."""
        slots = self._slots(hashes)
        found = slots >= 0
        found[found] = self.fingerprints[slots[found]] == hashes[found]
        return np.where(found, self.counts[slots] if len(self.counts) else 0, 0)


def line_key(line: bytes) -> int:
    """The hash of a line's key; 0 for an empty key."""
    key = line.strip().lower()
    return xxhash.xxh3_64_intdigest(key) or 1 if key else 0


def _line_hashes(text: bytes | None) -> np.ndarray:
    """The distinct hashes of a text's lines, those with an empty key left out."""
    keys = np.unique(np.array([line_key(x) for x in (text or b"").split(b"\n")], np.uint64)).view(np.int64)
    return keys[keys != 0]


def _hashed_lines(bodies: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row_key": batch["row_key"], "lines": [_line_hashes(t) for t in batch["body"]]})

    return bodies.mapInPandas(hashed, "row_key bigint, lines array<bigint>")


def _line_indexes(lines: DataFrame) -> DataFrame:
    """One row of arrays for each shard, and the ``copies`` that its probes need."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("line")
        index = LineIndex.build(group["line"].to_numpy().view(np.uint64), group["documents"].to_numpy())
        arrays = [index.widths, np.packbits(index.bits), index.fingerprints, index.counts.astype(np.uint32)]
        copies = group["uses"].sum() // TASK_PROBES + 1
        return pd.DataFrame(
            [[group["shard"].iloc[0], copies, *[a.tobytes() for a in arrays]]],
            columns=["shard", "copies", "widths", "bits", "fingerprints", "counts"],
        )

    return lines.groupBy("shard").applyInPandas(
        build, "shard bigint, copies bigint, widths binary, bits binary, fingerprints binary, counts binary"
    )


def _repeated_lines(bodies: DataFrame, counted: DataFrame, shards: int, min_documents: int) -> DataFrame:
    """``row_key`` and ``line`` (hash) of every line that enough documents have.
    ``bodies`` has the text of each row, ``counted`` the line hashes of all rows with their
    counts and shards.  Texts are hashed again here: a step of its own for that would keep
    a second Python worker for each task."""
    indexes = materialise(_line_indexes(counted), "line-indexes")

    def by_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [_line_hashes(t) for t in batch["body"]]
            sizes = np.array([len(x) for x in lines], np.int64)
            if not sizes.sum():
                continue
            line = np.concatenate(lines)
            row = np.repeat(batch["row_key"].to_numpy(), sizes)
            shard = line % shards
            order = np.argsort(shard, kind="stable")
            found, starts = np.unique(shard[order], return_index=True)
            yield pd.DataFrame(
                {
                    "shard": found,
                    "lines": [x.tobytes() for x in np.split(line[order], starts[1:])],
                    "rows": [x.tobytes() for x in np.split(row[order], starts[1:])],
                }
            )

    probes = (
        bodies.mapInPandas(by_shard, "shard bigint, lines binary, rows binary")
        # Two numbers for every SHARD_LINES lines, so the far larger probes needn't move for them.
        .join(F.broadcast(indexes.select("shard", "copies")), "shard")
        .withColumn("copy", F.pmod(F.xxhash64("lines", "rows"), "copies"))
        .drop("copies")
    )
    copied = indexes.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")

    def probe(asked: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        found = {"row_key": np.zeros(0, np.int64), "line": np.zeros(0, np.int64)}
        if len(asked) and len(arrays):
            line = np.frombuffer(b"".join(asked["lines"]), np.int64)
            common = LineIndex.stored(arrays.iloc[0]).lookup(line.view(np.uint64)) >= min_documents
            found = {"row_key": np.frombuffer(b"".join(asked["rows"]), np.int64)[common], "line": line[common]}
        return pd.DataFrame(found)

    return (
        probes.groupBy("shard", "copy")
        .cogroup(copied.groupBy("shard", "copy"))
        .applyInPandas(probe, "row_key bigint, line bigint")
    )


def _line_counts(hashed: DataFrame, copies: DataFrame | None) -> DataFrame:
    """``uses`` of each line, and ``documents`` that have it, a group of copies being one."""
    if copies is None:
        lines = hashed.select(F.explode("lines").alias("line"))
        return lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents")).withColumn("uses", F.col("documents"))
    groups = copies.groupBy("row_key").agg(F.min("component").alias("component"))
    return (
        hashed.join(groups, "row_key", "left")
        .select("component", F.explode("lines").alias("line"))
        .groupBy("line", "component")
        .agg(F.count(F.lit(1)).alias("uses"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum("uses").alias("uses"))
    )


def without_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    copies: DataFrame | None = None,
) -> DataFrame:
    """Drop the lines of every document whose key is found in at least
    ``min_documents`` documents.

    Texts are split at newlines.  Lines with an empty key always stay, and the
    others stay as they are, joined by newlines.  Returns ``document`` (a struct
    of the input row), ``text`` (what is left), ``n_lines`` before dropping and
    ``n_dropped``.  NULL and empty texts have one empty line; what is left of them
    is an empty text.  Repeated rows count as documents of their own.  An empty
    table gives an empty result.

    ``copies`` holds the ``document_links`` of the same rows, with bigint ids.  A group
    of near-copies then counts as one document, so a text doesn't lose its lines
    because it was copied often.
    """
    row_key = F.xxhash64(id_col, text_col)
    bodies = docs.select(row_key.alias("row_key"), F.col(text_col).cast("binary").alias("body"))
    counted = materialise(_line_counts(_hashed_lines(bodies), copies), "line-counts")
    shards = counted.count() // SHARD_LINES + 1
    found = _repeated_lines(bodies, counted.withColumn("shard", F.pmod("line", F.lit(shards))), shards, min_documents)
    dropped = materialise(found.groupBy("row_key").agg(F.collect_set("line").alias("dropped")), "line-drops")

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def clean(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            lines = (text or b"").split(b"\n")
            gone = set() if drop is None else set(drop.view(np.uint64).tolist())
            left = [line for line in lines if line_key(line) not in gone] if gone else lines
            out.append((b"\n".join(left).decode(), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # Otherwise a later filter on the result would clean every text a second time.
    clean = clean.asNondeterministic()
    return (
        docs.select(row_key.alias("row_key"), F.struct("*").alias("document"))
        # Merged at every size: costs measured on a small table then hold for a large one.
        .join(dropped.hint("merge"), "row_key", "left")
        .select("document", clean(F.col("document")[text_col].cast("binary"), "dropped").alias("cleaned"))
        .select("document", "cleaned.*")
    )


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line removal over the whole document table, with a digest of what is left."""
    return without_repeated_lines(read_source(spark, source_dir, "documents")).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
