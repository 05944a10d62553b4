"""Near-duplicate documents by MinHash with tensored banding.

Each document's shingle set gets two small collections of partial keys.  A
table key joins one partial key of either collection, so ``m + m`` partial keys
serve ``m * m`` tables: the number of minhashes grows with the square root of
the number of tables.  Documents that meet in a table are compared on their
full shingle sets, so every reported link is exact.

Identical sets are collapsed first; a text with a million copies costs as much
as one.  A partial key that no second document has can't lead to a table key, so
it is dropped before keys are combined.  Tables are worked through in two passes: the second looks only at
groups whose members the first has not already joined.  Groups above a block
size are compared block against block, each pair of blocks in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.llm.graph import connected_components
from salesgrid.llm.storage import materialise
from salesgrid.llm.words import WordHashes, mix, shingle_set
from salesgrid.sources.tables import read_source

# Documents of one group that are compared in one task; larger groups are split.
BLOCK = 1000
# Documents (with their texts) that one comparing task receives, about.
TASK_DOCUMENTS = 2000


def partial_keys(shingles: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """The two collections of partial keys, ``tables`` each, of one set.

    A partial key combines ``hashes`` minhashes; with the defaults of
    ``near_duplicates`` a pair of similarity 0.8 shares a table with
    probability 0.994, one of 0.85 with 0.999.
    """
    n = 2 * tables * hashes
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64))
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):  # keeps memory flat for very long texts
        part = shingles[start : start + 4096]
        values = (part[None, :] ^ seeds[:, None]) * np.uint64(0x9FB21C651E98DF25)
        values ^= values >> np.uint64(32)
        np.minimum(least, values.min(axis=1), out=least)
    keys = np.arange(1, 2 * tables + 1, dtype=np.uint64)
    for column in least.reshape(2 * tables, hashes).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def linked_roots(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the first set that it reaches over links of at least the
    given Jaccard similarity.  Intersections are counted exactly, as products
    of 0/1 rows over the shingles that several sets share."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    rank = np.cumsum(count > 1) - 1
    owner, column = owner[shared], rank[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        rows = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        rows[owner[lo:hi], column[lo:hi] - start] = 1
        common += rows @ rows.T
    # Whole percents keep the test free of rounding: 100 i >= 80 u.
    percent = round(similarity * 100)
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.float64) >= percent * union.astype(np.float64)
    np.fill_diagonal(linked, True)
    roots = np.arange(n)
    while True:
        after = np.where(linked, roots[None, :], n).min(axis=1)
        after = after[after]
        if (after == roots).all():
            return roots
        roots = after


def _signatures(docs: DataFrame, words: int, tables: int, hashes: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            size, digest, keys = [], [], []
            for text in batch["body"]:
                shingles = shingle_set(text, words, known)
                size.append(len(shingles))
                digest.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(partial_keys(shingles, tables, hashes) if len(shingles) else None)
            yield batch[["id", "row_key"]].assign(n_shingles=size, digest=digest, keys=keys)

    return docs.select("id", "row_key", "body").mapInPandas(
        sign, "id bigint, row_key bigint, n_shingles bigint, digest binary, keys array<bigint>"
    )


def _confirmed(members: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between the members of each group: edges to the first member
    that a document reaches inside the group."""
    size = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (
        members.withColumn("blocks", size)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )
    paired = materialise(paired, "near-duplicate-groups")
    tasks = max(1, paired.count() // TASK_DOCUMENTS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known, found = WordHashes(), []
        group = group.drop_duplicates(["unit", "node"])
        sets = [shingle_set(text, words, known) for text in group["body"]]
        nodes = group["node"].to_numpy()
        for where in group.groupby("unit").indices.values():
            if len(where) > 1:
                where = where[np.argsort(nodes[where])]
                roots = linked_roots([sets[i] for i in where], similarity)
                moved = roots != np.arange(len(where))
                found.append(np.stack([nodes[where][moved], nodes[where][roots[moved]]], axis=1))
        edges = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pd.DataFrame(edges, columns=["a", "b"])

    return (
        paired.join(texts, "node")
        .withColumn("task", F.pmod("unit", F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(compare, "a bigint, b bigint")
    )


def _table_members(classes: DataFrame, tables: int) -> DataFrame:
    """``key``, ``node`` and whether the table is an ``early`` one, for every table
    key that at least two documents have."""
    partial = classes.select("node", F.posexplode("keys").alias("slot", "half"))
    shared = partial.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    # Sizes of exploded keys are underestimated before they are shuffled, so no broadcast is planned for them.
    left = (
        partial.hint("merge")
        .join(shared, "half")
        .groupBy("node")
        .agg(F.collect_list(F.struct("slot", "half")).alias("halves"))
    )
    left = materialise(left, "near-duplicate-keys")
    first = F.explode(F.filter("halves", lambda h: h["slot"] < tables)).alias("x")
    second = F.explode(F.filter("halves", lambda h: h["slot"] >= tables)).alias("y")
    keys = (
        left.select("node", "halves", first)
        .select("node", "x", second)
        .select(
            F.xxhash64("x.half", "y.half").alias("key"), "node", (F.col("x.slot") + tables == F.col("y.slot")).alias("early")
        )
    )
    several = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return materialise(keys.hint("merge").join(several, "key"), "near-duplicate-tables")


def _open_groups(members: DataFrame, joined: DataFrame | None) -> DataFrame:
    """Members of the table groups that hold documents not yet joined with each
    other.  Of several groups with the same members one is kept."""
    state = F.col("node") if joined is None else F.coalesce("component", "node")
    tagged = members if joined is None else members.join(joined, "node", "left")
    groups = (
        tagged.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
            F.min("node").alias("first"),
            F.min(state).alias("lo"),
            F.max(state).alias("hi"),
        )
        .where("lo < hi")
        .groupBy("n", "all", "first")
        .agg(F.min("key").alias("key"))
        .select("key", "n")
    )
    return members.join(groups, "key").select("key", "node", "n")


def document_links(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    tables: int = 8,
    hashes: int = 3,
) -> DataFrame:
    """Like ``near_duplicates``, with a ``row_key`` that tells apart rows of
    the same id with different texts, and the number of their ``component``, NULL
    for texts without words."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("body")).select(
        "id", F.xxhash64("id", "body").alias("row_key"), F.col("body").cast("binary").alias("body")
    )
    signed = materialise(_signatures(docs, words, tables, hashes), "near-duplicate-signatures")
    classes = materialise(
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.min("row_key").alias("row_key"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()),
        "near-duplicate-classes",
    )
    members = _table_members(classes, tables)
    candidates = members.select("node").distinct().join(classes.select("node", "row_key"), "node")
    # The one step that moves texts.
    texts = materialise(
        docs.select("row_key", "body").join(candidates, "row_key").select("node", "body"),
        "near-duplicate-texts",
    )

    early = _open_groups(members.where("early"), None)
    links = materialise(_confirmed(early, texts, words, similarity), "near-duplicate-links")
    joined = connected_components(links)
    late = _open_groups(members.where("not early"), joined)
    more = materialise(_confirmed(late, texts, words, similarity), "near-duplicate-links")
    joined = connected_components(
        more.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))
    )

    grouped = classes.select("node", "digest", "id").join(joined, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    resolved = grouped.join(first, "component").select("digest", "component", "component_id")
    return (
        signed.select("id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(resolved, "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .select(
            "id",
            "row_key",
            "n_shingles",
            "component",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Near-duplicate groups of a document table, one row per input row.

    Returns the id, ``n_shingles`` (size of its set of word shingles),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    the document is the one its group keeps).  Options: ``words`` in a shingle,
    ``similarity`` (Jaccard, whole percents), ``tables`` and ``hashes`` of the
    banding.

    Words are runs between ASCII white space with A-Z in lower case; whole
    texts count.  NULL, empty and blank texts have no shingles and link with
    nothing.  Repeated rows are returned as often as they occur.  Rows without
    an id take part; a group of such rows alone has a NULL ``component_id`` and
    keeps them all.  Other columns of the input are ignored.  An empty table
    gives an empty result.
    """
    return document_links(docs, id_col, text_col, **options).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group.

    The one with the smallest id stays; of several rows with that id, the one
    with the smallest hash, once.  Documents without words all stay.
    """
    links = document_links(docs, id_col, text_col, **options)
    words_of_group = links.where("n_shingles > 0 and kept")
    chosen = words_of_group.groupBy("component_id").agg(F.min("row_key").alias("_kept_row"))
    empty = links.where("n_shingles = 0").select(F.col("row_key").alias("_kept_row")).distinct()
    survivors = chosen.select("_kept_row", F.lit(True).alias("_once")).unionByName(
        empty.withColumn("_once", F.lit(False))
    )
    keyed = docs.withColumn("_kept_row", F.xxhash64(F.col(id_col).cast("bigint"), F.col(text_col)))
    repeat = F.row_number().over(Window.partitionBy("_kept_row").orderBy(F.lit(1)))
    return (
        keyed.join(survivors, "_kept_row")
        .withColumn("_repeat", repeat)
        .where("_repeat = 1 or not _once")
        .select(*docs.columns)
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table, on runs of four words."""
    return near_duplicates(read_source(spark, source_dir, "documents"), words=4)
