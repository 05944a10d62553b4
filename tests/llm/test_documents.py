"""Document operators against plain Python over small made-up tables."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesgrid.llm import lines, packing
from salesgrid.llm.lines import without_repeated_lines
from salesgrid.llm.mixing import mixed_documents, source_weights
from salesgrid.llm.near_duplicates import near_duplicates, without_near_duplicates
from salesgrid.llm.packing import packed_sequences
from salesgrid.llm.scoring import score_documents
from salesgrid.llm.sharding import stratified_shards

# The extra columns clash with names that the operators return or use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row_key string, kept int, pass int"


def _prose(rng, words):
    return " ".join(rng.choice([f"w{i}" for i in range(400)], words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain ones, chains of edited copies, repeated rows, odd ones."""
    rng = np.random.default_rng(7)
    rows = [(i, f"Shared line\n {_prose(rng, 60)}\n", f"s{i % 3}") for i in range(20)]
    text = _prose(rng, 120).split()
    for i in range(20, 32):  # each differs a little from the one before
        text[(i * 37) % 120] = f"edit{i}"
        rows.append((i, " ".join(text), "s0"))
    rows += [rows[3], rows[3], (40, None, "s1"), (41, "", None), (42, " \n\t ", "s1"), (43, "two Words", "s2")]
    rows += [(44, "TWO words", "s2"), (None, "no id at all here", "s0"), (45, "x" * 30_000 + " é ẞ\x00 y" * 3000, "s0")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, 1, "k", 2, 3) for i, t, s in rows], SCHEMA)


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_match_brute_force(docs, rows):
    sets = [_shingles(t, 4) for _, t, _ in rows]
    roots = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    roots[i] = min(roots[i], roots[j])
    ids = {}
    for root, (i, _, _) in zip(roots, rows):
        ids[root] = min((x for x in (ids.get(root), i) if x is not None), default=None)
    expected = Counter((i, len(s), ids[r], i == ids[r]) for (i, _, _), s, r in zip(rows, sets, roots))
    assert Counter(map(tuple, near_duplicates(docs, words=4).collect())) == expected


def test_one_document_of_each_group_stays(docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == [-1, *range(21), 40, 41, 42, 43, 45]


@pytest.mark.parametrize("shard_lines, task_probes", [(100_000, 500_000), (20, 30)])
def test_repeated_lines(docs, rows, monkeypatch, shard_lines, task_probes):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(lines, "TASK_PROBES", task_probes)
    keys = [[x.strip(b" \t\n\r\v\f").lower() for x in (t or "").encode().split(b"\n")] for _, t, _ in rows]
    count = Counter(k for line in keys for k in set(line))
    expected = Counter()
    for (i, text, _), line in zip(rows, keys):
        left = [x for x, k in zip((text or "").split("\n"), line) if not k or count[k] < 10]
        expected[i, "\n".join(left), len(line), len(line) - len(left)] += 1
    found = without_repeated_lines(docs).select("document.doc_id", "text", "n_lines", "n_dropped")
    assert Counter(map(tuple, found.collect())) == expected


def test_line_hashes_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(lines, "TASK_PROBES", 10)
    bodies = spark.createDataFrame([(i, f"shared\nline {i}".encode()) for i in range(30)], "row_key long, body binary")
    counted = lines._line_counts(lines._hashed_lines(bodies), None).withColumn("shard", F.pmod("line", F.lit(3)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = lines._repeated_lines(bodies, counted, 3, 10)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan[: plan.index("MapInPandas")].count("- Exchange ") == 1
    assert sorted(r.row_key for r in found.collect()) == [*range(30)]


def test_shards_share_the_mixture(docs, rows):
    found = stratified_shards(docs, shards=4).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    shards = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(slots == list(range(len(slots))) for slots in shards)
    source = {i: s for i, _, s in rows}
    hot = [sum(source[r.doc_id] == "s0" for r in found if r.shard == s) for s in range(4)]
    assert max(hot) - min(hot) <= 2


def test_sources_of_one_row_are_spread_over_all_shards(spark):
    # Invented documents: one large source, and many with a single document each.
    rows = [(i, "t", "large" if i < 200 else f"site{i}") for i in range(1000)]
    found = stratified_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=10).collect()
    large = Counter(r.shard for r in found if r.doc_id < 200)
    assert len(found) == 1000 and len(large) == 10 and max(large.values()) < 60


def _weights(tokens, exponent):
    powers = {s: (t / sum(tokens.values())) ** exponent for s, t in tokens.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


@pytest.mark.parametrize("budget", [500, 3_000, 50_000, 10**9])
def test_no_source_is_repeated_beyond_the_limit(spark, budget):
    tokens = {1: 9000, 2: 900, 3: 90, 4: 10}
    totals = spark.createDataFrame(list(tokens.items()), "origin long, tokens long")
    found = {r.origin: r for r in source_weights(totals, max_repetitions=3.0, budget_tokens=budget).collect()}
    assert max(r.repetitions for r in found.values()) <= 3
    # The flattest mixture within the limit, by trying exponents in plain Python.
    whole = min(budget, 3 * sum(tokens.values()))
    fits = [e / 10_000 for e in range(10_001) if max(w * whole / tokens[s] for s, w in _weights(tokens, e / 10_000).items()) <= 3 + 1e-9]
    expected = _weights(tokens, min(fits))
    assert all(r.weight == pytest.approx(expected[s], rel=2e-3) for s, r in found.items())
    assert sum(r.repetitions * tokens[s] for s, r in found.items()) == pytest.approx(whole, rel=1e-6)


def test_the_mixture_reaches_an_entropy(spark):
    tokens = {1: 9000, 2: 900, 3: 90}
    totals = spark.createDataFrame(list(tokens.items()), "origin long, tokens long")
    found = source_weights(totals, target_entropy=0.9).collect()
    assert -sum(r.weight * np.log(r.weight) for r in found) == pytest.approx(0.9, abs=1e-6)
    expected = _weights(tokens, found[0].exponent)
    assert all(r.weight == pytest.approx(expected[r.origin], rel=1e-9) for r in found)


def test_mixture_repeats_small_sources_within_the_limit(docs, rows):
    found = mixed_documents(docs, max_repetitions=2.0).select("document.*", "repetitions", F.col("position")).collect()
    uses = Counter(r.doc_id for r in found)
    assert set(uses) == {i for i, _, _ in rows}
    assert max(r.repetitions for r in found) == pytest.approx(2, abs=1e-3)
    assert min(r.repetitions for r in found) == 1
    assert all(0 <= r.position < 1 for r in found)
    tokens = Counter()
    for r in found:
        tokens[r.source] += len((r.text or "").encode().split()) + 1
    even = mixed_documents(docs, target_entropy=9.0).select("source_weight").distinct().collect()
    assert [round(r[0], 6) for r in even] == [0.25] * len(even)
    assert tokens[None] == 2


def test_packed_ids_are_those_of_the_tokenizer(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = packed_sequences(docs, capacity=256).collect()
    expected = Counter()
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 256):
            piece = ids[start : start + 256]
            expected[i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    places = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 256
    assert sum(places.values()) > 0.9 * 256 * len(places)


def test_repeated_rows_spread_over_packing_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    same = spark.createDataFrame([(1, "one text")] * 800, "doc_id long, text string")
    found = packed_sequences(same, capacity=64).collect()
    groups = Counter(r.sequence_id % 8 for r in found)
    assert len(found) == 800 and len(groups) == 8 and max(groups.values()) < 200


def test_scores(docs, rows):
    found = score_documents(docs, F.col("doc_id") % 3 == 0).collect()
    trained = [t for i, t, _ in rows if i is None or i % 3]
    count = Counter(w for t in trained for w in (t or "").encode().lower().split())
    total, types = sum(count.values()) + len(trained), len(count) + 1
    expected = Counter()
    for i, text, _ in rows:
        words = (text or "").encode().lower().split()
        base = sum(np.log10((count[w] + 1) / (total + types + 1)) for w in words)
        base += np.log10((len(trained) + 1) / (total + types + 1))
        expected[i, len(words) + 1, sum(w in count for w in words) + 1, total, round(float(base), 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(r.score <= r.pooled_score + 1e-6 < 0 for r in found)


def test_unseen_words_are_scored_by_their_spelling(spark):
    # Made-up texts; the last three have one word each that the others don't.
    texts = ["the cat sat on the mat"] * 20 + ["the dog", "the xqzvkjwqpz", "the xqzvkjwqpzxqzvkjwqpz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") >= 20).collect()}
    assert score[20] > score[21] + 1 > score[22] + 2


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (
        near_duplicates(none),
        without_near_duplicates(none),
        without_repeated_lines(none),
        stratified_shards(none),
        mixed_documents(none),
        packed_sequences(none),
        score_documents(none, F.lit(False)),
    ):
        assert result.collect() == []


def test_line_digest_of_an_empty_text(docs):
    left = without_repeated_lines(docs).where("document.doc_id = 40").select(F.sha2("text", 256)).first()[0]
    assert left == hashlib.sha256(b"").hexdigest()
