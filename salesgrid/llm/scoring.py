"""Document probabilities from a subword lattice.

The model draws a document word by word until it draws the end.  A word is
either recalled whole, with its count in the training documents less a discount,
or, with the mass that the discounts free, spelled: an existing subword vocabulary
gives the pieces, and the word's probability sums over all segmentations.  The
pieces' probabilities are refitted on every word of the training documents.

Word counts are exact and cover the whole corpus.  Tasks keep the most frequent
words, a fixed number; uses of all others are packed by shard of the word table and
looked up there, so a task holds one shard and no word is a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.storage import materialise
from salesgrid.llm.subwords import Pieces
from salesgrid.llm.tokens import default_tokenizer
from salesgrid.llm.words import WordHashes
from salesgrid.sources.tables import read_source

FREQUENT_WORDS = 65_536
SHARD_WORDS = 50_000
TALLY_WORDS = 500_000  # distinct words a task counts before it passes them on
DISCOUNT = 0.7
SUMS = ["known", "base", "model", "pooled"]


def _word_counts(docs: DataFrame) -> DataFrame:
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned: Counter[bytes] = Counter()
        others: set[bytes] = set()

        def passed_on() -> pd.DataFrame:
            words = [*learned, *(others - learned.keys())]
            uses = np.zeros(len(words), np.int64)
            uses[: len(learned)] = list(learned.values())
            return pd.DataFrame({"word": words, "uses": uses})

        for batch in batches:
            for text, held_out in zip(batch["body"], batch["held_out"]):
                (others if held_out else learned).update((text or b"").lower().split())
                if len(learned) + len(others) > TALLY_WORDS:
                    yield passed_on()
                    learned.clear()
                    others.clear()
        yield passed_on()

    return (
        docs.select("body", "held_out")
        .mapInPandas(tally, "word binary, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _refitted(pieces: Pieces, words: DataFrame) -> Pieces:
    """One pass of expectation maximisation over all training words."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros(len(pieces.log_p))
        for batch in batches:
            used += pieces.expected_counts(batch["word"].tolist(), np.ones(len(batch)))
        yield pd.DataFrame({"piece": np.arange(len(used)), "used": used})

    rows = words.where("uses > 0").select("word").mapInPandas(expect, "piece int, used double")
    total = np.zeros(len(pieces.log_p))
    for row in rows.groupBy("piece").agg(F.sum("used").alias("used")).collect():  # one for each piece
        total[row["piece"]] = row["used"]
    return pieces.refitted(total)


def _spelled(pieces: Pieces, words: DataFrame) -> DataFrame:
    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = WordHashes(0)
            spelling = batch["word"].tolist()
            yield pd.DataFrame(
                {
                    "word": known.of(spelling).view(np.int64),
                    "uses": batch["uses"],
                    "spelling": pieces.log_probabilities(spelling) / np.log(10),
                }
            )

    return words.mapInPandas(spell, "word bigint, uses bigint, spelling double")


def _sums_by_document(owner: np.ndarray, times: np.ndarray, values: np.ndarray, count: int) -> list[np.ndarray]:
    return [np.bincount(owner, times * v, count) for v in values.T]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: str | None = None,
    passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Logarithms (base 10) of every document's probability.

    The model learns from the rows for which ``held_out`` is not true.  Returns
    the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram), ``score`` and
    ``pooled_score``.  ``score`` is the probability of the exact word sequence, with
    unseen words spelled by the lattice.  The base treats all unseen words as one
    outcome; so does ``pooled_score``, which makes these two comparable but says
    nothing about how likely an unseen word is.

    ``vocabulary`` is the path of a byte-level vocabulary with word ends, read by
    the driver, by default one in the folder that TOKENIZER_DIR names.

    NULL and empty texts are a single end.  Repeated rows count and are scored as
    often as they occur.  Other columns are ignored; an empty table gives an
    empty result.  Without training rows nothing is known and ``score`` is that of
    the initial vocabulary.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_col).cast("binary").alias("body"),
    )
    words = materialise(_word_counts(rows), "score-words")
    pieces = Pieces.of_vocabulary(vocabulary or default_tokenizer())
    for _ in range(passes):
        pieces = _refitted(pieces, words)
    spelled = materialise(_spelled(pieces, words), "score-spellings")

    ends = rows.where("not held_out").count()
    word_uses, word_types, known_mass = spelled.where("uses > 0").agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.pow(F.lit(10.0), "spelling")), F.lit(0.0))
    ).first()
    total, types = word_uses + ends, word_types + (ends > 0)
    freed = DISCOUNT * word_types / word_uses if word_uses else 1.0
    recalled = F.greatest(F.col("uses") - DISCOUNT, F.lit(0.0)) / max(word_uses, 1)
    spelling = F.pow(F.lit(10.0), "spelling") * freed
    # A word so long that its probability vanishes as a number keeps its logarithm.
    exact = F.when(F.col("uses") > 0, F.log10(recalled + spelling)).otherwise(F.col("spelling") + float(np.log10(freed)))
    unseen = float(np.log10(freed * max(1 - known_mass, 1e-12)))
    table = spelled.select(
        "word",
        "uses",
        (F.col("uses") > 0).cast("double").alias("known"),
        F.log10(F.col("uses") + 1.0).alias("base"),
        exact.alias("model"),
        F.when(F.col("uses") > 0, exact).otherwise(F.lit(unseen)).alias("pooled"),
    )
    frequent = table.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    common, values = frequent["word"].to_numpy(np.int64), frequent[SUMS].to_numpy(np.float64)
    shards = (word_types + 1) // SHARD_WORDS + 1

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [hashes.of((text or b"").lower().split()).view(np.int64) for text in batch["body"]]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            word, owner = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
            place = np.searchsorted(common, word).clip(max=max(len(common) - 1, 0))
            here = common[place] == word if len(common) else np.zeros(len(word), bool)
            sums = _sums_by_document(owner[here], 1, values[place[here]], len(batch))
            yield batch[["row", "id", "held_out"]].assign(n_tokens=sizes + 1, **dict(zip(SUMS, sums)))
            word, row = word[~here], batch["row"].to_numpy()[owner[~here]]
            shard = word % shards
            order = np.argsort(shard, kind="stable")
            present, starts = np.unique(shard[order], return_index=True)
            yield pd.DataFrame(
                {
                    "shard": present,
                    "words": [x.tobytes() for x in np.split(word[order], starts[1:])] if len(word) else [],
                    "rows": [x.tobytes() for x in np.split(row[order], starts[1:])] if len(word) else [],
                }
            )

    id_type = rows.schema["id"].dataType.simpleString()
    sums_type = ", ".join(f"{s} double" for s in SUMS)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["row", "id", "held_out", "n_tokens", *SUMS, "shard", "words", "rows"]
        for part in look_up(batches):
            yield part.reindex(columns=columns).astype({"row": "Int64", "n_tokens": "Int64", "shard": "Int64", "held_out": object})

    looked_up = materialise(
        rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
            complete,
            f"row bigint, id {id_type}, held_out boolean, n_tokens bigint, {sums_type}, shard bigint, words binary, rows binary",
        ),
        "score-lookups",
    )

    def sum_up(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame({"row": [], **{s: [] for s in SUMS}})
        shard = shard.sort_values("word")
        place = np.searchsorted(shard["word"].to_numpy(), np.frombuffer(b"".join(asked["words"]), np.int64))
        row, owner = np.unique(np.frombuffer(b"".join(asked["rows"]), np.int64), return_inverse=True)
        sums = _sums_by_document(owner, 1, shard[SUMS].to_numpy()[place], len(row))
        return pd.DataFrame({"row": row, **dict(zip(SUMS, sums))})

    rest = (
        looked_up.where("shard is not null")
        .select("shard", "words", "rows")
        .groupBy("shard")
        .cogroup(table.withColumn("shard", F.pmod("word", F.lit(shards))).groupBy("shard"))
        .applyInPandas(sum_up, f"row bigint, {sums_type}")
    )
    first = looked_up.where("shard is null").select("row", "id", "held_out", "n_tokens", *SUMS)
    empty = {"id": F.lit(None).cast(id_type), "held_out": F.lit(None).cast("boolean"), "n_tokens": F.lit(None).cast("long")}
    together = (
        first.unionByName(rest.withColumns(empty))
        .groupBy("row")
        .agg(
            *[F.max(c).alias(c) for c in ("id", "held_out", "n_tokens")],
            *[F.sum(s).alias(s) for s in SUMS],
        )
    )
    stop = (ends or 1) / (total or 2)
    more = float(np.log10(max(1 - stop, 1e-12)))
    closing = (F.col("n_tokens") - 1) * more + float(np.log10(stop))
    return together.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"),
        (F.col("model") + closing).alias("score"),
        (F.col("pooled") + closing).alias("pooled_score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; every seventh id, by checksum, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_source(spark, source_dir, "documents"), held_out)
