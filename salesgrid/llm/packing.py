"""Packing documents into training sequences of equal length and equal cost.

A training step takes as long as its most expensive sequence.  The cost of a
sequence is estimated as its length plus a quadratic attention term for each
piece in it.  Pieces are placed from the longest down, each into the cheapest
sequence that still has room, which evens out the cost and leaves the short
pieces to fill the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.storage import materialise
from salesgrid.llm.tokens import TokenBytes, default_tokenizer
from salesgrid.sources.tables import read_source

# Pieces that are packed together; a group wastes at most a few sequences.
GROUP_PIECES = 20_000


def pack(lengths: np.ndarray, capacity: int, attention: float) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.  ``attention`` is the cost of a
    token's attention to a full sequence, in units of its linear cost."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = order[lengths[order] == capacity]
    sequence[full] = np.arange(len(full))
    rest = order[len(full) :]
    opened = int(-(-lengths[rest].sum() // capacity))
    cost, room = np.zeros(len(rest)), np.full(len(rest), capacity)
    for piece in rest:
        length = lengths[piece]
        fitting = np.where(room[:opened] >= length, cost[:opened], np.inf)
        chosen = int(fitting.argmin())
        if fitting[chosen] == np.inf:
            chosen, opened = opened, opened + 1
        sequence[piece], offset[piece] = len(full) + chosen, capacity - room[chosen]
        room[chosen] -= length
        cost[chosen] += length + attention * length * length / capacity
    return sequence, offset


def packed_sequences(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    attention: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut the token ids of every document into pieces and place each piece.

    Returns a row for each piece: the id, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (over little-endian 32-bit ids),
    ``doc_tokens`` (with ``end_id``, which closes each document),
    ``sequence_id`` and ``offset`` in the sequence (gapless from 0).  Only
    documents longer than a sequence are cut.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read, by default one in the folder that TOKENIZER_DIR names.  A NULL or
    empty text has the end id alone.  Repeated rows are packed as often as they
    occur.  Other columns are ignored; an empty table gives an empty result.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = TokenBytes.shared(path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["body"]):
                ids = known.of(text or b"") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"id": "Int64"})

    pieces = materialise(
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("body")).mapInPandas(
            cut, "id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
        ),
        "packing-pieces",
    )
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that a task that runs again numbers the sequences alike.
        group = group.sort_values(["length", "id", "start", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = pack(group["length"].to_numpy(), capacity, attention)
        return group.assign(sequence_id=group["group"] + groups * sequence, offset=offset).drop(columns="group")

    # Dealt by place in the written table, so that repeated rows spread over all groups.
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .repartition(groups, "group")
        .groupBy("group")
        .applyInPandas(
            place,
            "id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
        )
        .withColumnRenamed("id", id_col)
    )


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole document table in sequences of 2048 tokens."""
    return packed_sequences(read_source(spark, source_dir, "documents"))
