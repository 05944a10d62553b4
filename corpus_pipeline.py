"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and applies one
operator.  ``run`` writes every stage's result to the shared work folder, where the
next one reads it; a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.lines import without_repeated_lines
from salesgrid.llm.mixing import mixed_documents
from salesgrid.llm.near_duplicates import document_links, without_near_duplicates
from salesgrid.llm.packing import packed_sequences
from salesgrid.llm.storage import materialise
from salesgrid.llm.toxicity import learn_toxicity, toxicity_scores
from salesgrid.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds harmless."""
    model = learn_toxicity(docs, read_source(spark, source_dir, "labels"))
    return docs.where(toxicity_scores(model)("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share.

    Near-copies count as one document here.  Otherwise a text with ten copies would
    lose all its lines in each, and the next stage would have none to keep.  A document
    that consists of such lines only goes; one that was blank before stays.
    """
    copies = materialise(document_links(docs).select("row_key", "component"), "pipeline-copies")
    left = without_repeated_lines(docs, copies=copies).where("n_dropped = 0 or text rlike '[^ \\\\t-\\\\r]'")
    cleaned = left.select("document.*", F.col("text").alias("_left"))
    return cleaned.withColumns({"text": F.col("_left"), "n_chars": F.length("_left").cast("long")}).drop("_left")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Small sources up to twice, each document at least once."""
    return mixed_documents(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, source_dir)
