"""Shards that all have the mixture of the whole table.

Proportional stratified interleaving: the rows of each source are shuffled with
a seed and ranked; a row's rank divided by the size of its source spreads every
source evenly over [0, 1).  Each source starts at an offset of its own, so sources of
one row are spread too.  Sorted by that fraction and cut into equal parts, each shard
holds every source in its overall proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.ordering import preceding_sum, unit_hash
from salesgrid.llm.storage import materialise
from salesgrid.sources.tables import read_source

# Bytes a stored row takes besides its text.
ROW_OVERHEAD = 16


def stratified_shards(
    docs: DataFrame,
    shards: int = 40,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Assign every row to one of ``shards`` shards and a slot in it.

    Returns the id, ``size`` (UTF-8 bytes of the text plus a fixed overhead),
    ``text_crc32``, ``law`` ('rows': shard sizes differ by one row at most),
    ``shard`` from 0, ``slot`` (gapless from 0) and ``grown_shard`` (NULL: the
    assignment is not meant to survive a change of the number of shards).

    Rows without a source form a source of their own.  A NULL text has size 0
    before the overhead and the checksum of an empty one.  Repeated rows each get
    a slot; rows equal in id, text and source are interchangeable.  Other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialise(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(F.col(source_col).isNull(), source_col).alias("source"),
            unit_hash(F.lit(seed), id_col, text_col).alias("shuffled"),
        ),
        "shard-rows",
    )
    n = rows.count()
    per_source = rows.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"))
    ranked = preceding_sum(rows, n, ["source"], "shuffled", F.lit(1), "rank", ties=["id", "text_crc32"])
    spread = materialise(
        ranked.join(per_source, "source").withColumn(
            "fraction", (F.col("rank") + unit_hash(F.lit(seed), "source")) / F.col("source_rows")
        ),
        "shard-fractions",
    )
    placed = preceding_sum(spread, n, [], "fraction", F.lit(1), "position", ties=["source"])
    shard = F.expr(f"position * {shards} div {max(n, 1)}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        (F.col("position") - first).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole document table in 40 shards of the same source mixture."""
    return stratified_shards(read_source(spark, source_dir, "documents"))
