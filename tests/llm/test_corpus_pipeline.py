"""Stages of the corpus pipeline together, over made-up texts."""

import itertools

import numpy as np
import pytest

import corpus_pipeline
from salesgrid.llm import lines
from salesgrid.llm.lines import without_repeated_lines
from salesgrid.llm.near_duplicates import document_links
from salesgrid.llm.storage import materialise


def _text(rng):
    return "\n".join(" ".join(f"w{i}" for i in rng.integers(0, 5000, 12)) for _ in range(10))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    copied, edited = _text(rng), _text(rng)
    near = [f"{edited} edit{i}" for i in range(15)]
    return [*[copied] * 15, *near, *[f"All rights reserved\n{_text(rng)}" for _ in range(15)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_a_text_with_many_copies_stays_once_and_whole(spark, docs, texts):
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()}
    expected = {i: texts[i].removeprefix("All rights reserved\n") for i in (0, 15, *range(30, 45))}
    assert kept == expected


def test_sharded_tables_count_copies_once_too(docs):
    copies = document_links(docs)
    dropped = without_repeated_lines(docs, copies=copies).select("document.doc_id", "n_dropped").collect()
    assert {r.doc_id: r.n_dropped for r in dropped} == {i: int(i >= 30) for i in range(45)}


def test_line_removal_needs_one_python_worker_for_each_task(docs, monkeypatch):
    plans = []

    def recorded(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df, purpose)

    monkeypatch.setattr(lines, "materialise", recorded)
    without_repeated_lines(docs)
    assert max(plan.count("MapInPandas") for plan in plans) == 1


def test_a_filter_on_what_is_left_cleans_no_text_twice(spark, docs):
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_run_keeps_clean_documents_and_packs_them(spark, tmp_path):
    """Made-up documents: ordinary ones of two sources, toxic ones, and some that hold
    nothing but lines that many share."""
    rng = np.random.default_rng(12)
    ordinary = [(i, _text(rng), f"s{int(i % 10 == 0)}") for i in range(200)]
    toxic = [(i, _text(rng).replace("\n", " snarfle\n", 4), "s0") for i in range(200, 300)]
    notices = [" ".join(f"notice{n}x{w}" for w in range(12)) for n in range(12)]
    shared = [(300 + n, "\n".join(pair), "s0") for n, pair in enumerate(itertools.combinations(notices, 2))]
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in [*ordinary, *toxic, *shared, (400, None, "s1")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(280) if i % 4], "doc_id long, toxic int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept & set(range(200))) >= 196 and len(kept & set(range(200, 300))) <= 2
    assert not kept & set(range(300, 366))
    fill = {}
    for r in pieces:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 2048


def test_an_empty_table_gives_no_sequences(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
