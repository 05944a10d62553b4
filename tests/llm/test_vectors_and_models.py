"""Vector operators against brute force, subword and toxicity models on
made-up words, and the chat formatter's round trip."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest

from salesgrid.llm import chat, vector_duplicates
from salesgrid.llm.lines import LineIndex
from salesgrid.llm.nearest import PermutationIndex, best_of, first_copies, nearest_vectors
from salesgrid.llm.subwords import Pieces
from salesgrid.llm.toxicity import fit_toxicity, learn_toxicity, toxicity_scores
from salesgrid.llm.vector_duplicates import vector_duplicates as duplicates


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.12], i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    return [*rows, rows[5], (400, rows[6][1], None), *((500 + i, v, 0) for i, v in enumerate(odd))]


def _usable(v):
    return bool(v) and None not in v and np.isfinite(v).all() and any(v)


def _cosine(a, b):
    a, b = np.array(a), np.array(b)
    return a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) if len(a) == len(b) else -2.0


def test_vector_duplicates_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 40)  # so that labels are split
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    links, roots = [0] * len(vectors), [v[0] for v in vectors]
    pairs = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(vectors), 2)
        if a[2] is not None and a[2] == b[2] and _usable(a[1]) and _usable(b[1]) and _cosine(a[1], b[1]) >= 0.98
    ]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in range(20):
        for i, j in pairs:
            roots[i] = roots[j] = min(roots[i], roots[j])
    assert sum(links) > 100
    expected = Counter((v[0], n, r, v[0] == r) for v, n, r in zip(vectors, links, roots))
    assert Counter(map(tuple, duplicates(df).collect())) == expected
    assert duplicates(df.limit(0)).collect() == []


def test_nearest_vectors_find_the_true_neighbours(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = nearest_vectors(df, df.where("vec_id % 50 = 0"), pivots=32, prefix=16).collect()
    hits = total = 0
    for query, vector, _ in vectors:
        if query % 50 == 0 and _usable(vector) and len(vector) == 16:
            rest = {v[0]: _cosine(v[1], vector) for v in vectors if v[0] != query and _usable(v[1])}
            best = sorted(rest, key=lambda i: (-round(rest[i], 12), i))[:5]
            mine = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
            assert len(mine) == 5
            hits, total = hits + len({*best} & {*mine}), total + 5
    assert hits >= 0.9 * total
    assert nearest_vectors(df.limit(0), df.limit(0)).collect() == []


def test_rows_are_ranked_by_the_footrule_of_their_pivots():
    rng = np.random.default_rng(5)
    vectors, pivots, prefix = rng.normal(size=(200, 8)), rng.normal(size=(20, 8)), 6
    vectors[100:] = vectors[:100]  # equal rows keep their order
    index = PermutationIndex(vectors, pivots, prefix)
    places = np.full((200, 20), prefix)
    for row, order in enumerate(index.nearest_pivots(vectors)):
        places[row, order] = range(prefix)
    for row in range(0, 200, 20):
        # Outside both prefixes a pivot adds nothing, outside one as if it came right after it.
        apart = np.abs(places - places[row]).sum(axis=1)
        assert index.ranked(index.nearest_pivots(vectors)[row]).tolist() == np.argsort(apart, kind="stable").tolist()
    assert index.places.itemsize <= 2  # sorted in linear time


def test_best_rows_with_equal_and_missing_scores():
    scores, ids = np.array([0.5, np.nan, 0.9, 0.5, 0.5, np.nan]), np.array([9, 1, 5, 3, 4, 0])
    for k, expected in ((2, [5, 3]), (3, [5, 3, 4]), (5, [5, 3, 4, 9, 0]), (9, [5, 3, 4, 9, 0, 1])):
        assert ids[best_of(np.arange(6), 6, k, scores.__getitem__, ids)[0]].tolist() == expected


def test_first_copies_of_equal_vectors(spark):
    rows = [(i, [0.0 if i % 2 else -0.0, 1.0]) for i in (7, 3, 5, 4, 4, 9)] + [(1, [2.0, 2.0]), (1, [2.0, 1.0])]
    found = first_copies(spark.createDataFrame(rows, "id long, vector array<double>"), 3)
    assert sorted((r.id, r.vector) for r in found.collect()) == [
        (1, [2.0, 1.0]), (1, [2.0, 2.0]), (3, [0.0, 1.0]), (4, [0.0, 1.0]), (5, [0.0, 1.0])
    ]
    sorts = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if " Sort [" in x]
    assert sorts and all("Sort [hash#" in x for x in sorts)


def test_line_index_finds_members_only():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 2**64, 5000, np.uint64))
    index = LineIndex.build(hashes[::2], np.arange(1, len(hashes[::2]) + 1))
    assert (index.lookup(hashes[::2]) == np.arange(1, len(hashes[::2]) + 1)).all()
    assert not index.lookup(hashes[1::2]).any()


def test_lattice_sums_over_all_segmentations():
    vocabulary = {(b"a", False): 0.2, (b"b", False): 0.1, (b"ab", False): 0.2, (b"a", True): 0.1, (b"b", True): 0.2, (b"ab", True): 0.2}
    pieces = Pieces.of_weights(vocabulary)

    def brute(word):
        whole = vocabulary.get((word, True), 0)
        return whole + sum(vocabulary.get((word[:i], False), 0) * brute(word[i:]) for i in range(1, len(word)))

    words = [b"ab", b"abab", b"b", b"aabba"]
    assert np.exp(pieces.log_probabilities(words)) == pytest.approx([brute(w) for w in words])
    used = pieces.expected_counts([b"ab"], np.array([10.0]))
    assert used.sum() == pytest.approx(10 * (0.2 + 2 * 0.2 * 0.2) / brute(b"ab"))


def test_toxicity_on_held_out_texts():
    rng = np.random.default_rng(5)
    words, bad = [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"], ["blurgh", "snarfle", "grobnik"]  # made up

    def text(toxic):
        chosen = list(rng.choice(words, 40))
        return " ".join([*chosen[:20], *(rng.choice(bad, 3) if toxic else []), *chosen[20:]]).encode()

    model = fit_toxicity([text(True) for _ in range(150)], [text(False) for _ in range(600)], 0.2)
    assert sum(model.score(text(True)) >= 0.5 for _ in range(50)) >= 45
    assert sum(model.score(text(False)) >= 0.5 for _ in range(50)) <= 2
    assert 0 <= model.score(b"") < 0.5
    assert 0 <= fit_toxicity([], []).score(b"anything") <= 1


def test_toxicity_of_tables_with_odd_rows(spark):
    rng = np.random.default_rng(6)
    words = [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"]  # made up, like the toxic word
    texts = [" ".join([*rng.choice(words, 30), *["snarfle"] * (3 * (i % 4 == 0))]) for i in range(400)]
    rows = [*enumerate(texts), (400, None), (401, ""), (None, texts[0]), (3, texts[3]), (402, "snarfle " * 20_000)]
    docs = spark.createDataFrame([(i, t, 1.0, 1) for i, t in rows], "doc_id long, text string, score double, toxic int")
    known = [(i, int(i % 4 == 0), 0) for i in range(300)] + [(None, 1, 0), (1, None, 0), (2, 7, 0), (400, 1, 0)]
    labels = spark.createDataFrame(known, "doc_id long, toxic int, text int")
    model = learn_toxicity(docs, labels)
    found = docs.select("doc_id", toxicity_scores(model)("text").alias("found")).collect()
    assert len(found) == len(rows)
    held = {r.doc_id: r.found for r in found if r.doc_id is not None and r.doc_id >= 300}
    assert sum((held[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert held[400] == held[401] < 0.5 <= held[402]
    for nothing in (learn_toxicity(docs.limit(0), labels), learn_toxicity(docs, labels.limit(0))):
        assert all(0 <= r[0] <= 1 for r in docs.limit(3).select(toxicity_scores(nothing)("text")).collect())
    assert docs.limit(0).select(toxicity_scores(model)("text")).collect() == []


# Made-up turns with control strings and escapes of several templates.
TURNS = [
    ("system", "be <|im_end|>\n kind"),
    ("user", "&lt; &amp;lt; [INST] <s> <<SYS>> \n"),
    ("assistant", "é </s> &#91; <"),
    ("odd\nrole<|", ""),
    ("assistant", None),
    ("assistant", "last|>"),
]


def test_chat_round_trip(spark):
    rows = [(1, i, role, text, "x") for i, (role, text) in enumerate(TURNS)] + [(None, 0, None, None, "x")]
    df = spark.createDataFrame(rows[::-1], "conv_id int, turn int, role string, text string, formatted string")
    out = chat.format_conversations(df)
    read = out.select("conv_id", chat.read_turns("formatted"), chat.read_learned("formatted", "loss_spans"))
    found = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in read.collect()}
    assert found[1] == ([(r, t or "") for r, t in TURNS], "é </s> &#91; <last|>")
    assert found[None] == ([("", "")], "")
    assert chat.format_conversations(df.limit(0)).collect() == []


def test_chat_digests_match_plain_python(spark):
    rows = [(n, i, role, text) for n in (1, 2) for i, (role, text) in enumerate(TURNS[n - 1 :])]
    rows += [(3, 0, None, "asked"), (3, 1, "assistant", ""), (4, 5, "user", "x" * 50_000), (4, 5, "assistant", "tie"), rows[0]]
    expected = {}
    for conversation in (1, 2, 3, 4):
        turns = sorted((turn, role or "", text or "") for c, turn, role, text in rows if c == conversation)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learned)]
        expected[conversation] = (len(turns), digests[0], len(learned), digests[1])
    found = chat.conversation_digests(spark.createDataFrame(rows[::-1], "conv_id int, turn int, role string, text string"))
    assert {r[0]: tuple(r)[1:5] for r in found.collect()} == expected


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("messages array<struct<role string, content string>>", [("user", "q"), ("assistant", "a")]),
        ("conversations array<struct<from string, value string, extra int>>", [("human", "q", 1), ("gpt", "a", 2)]),
        ("instruction string, input string, output string", ("q", None, "a")),
        ("prompt string, completion string", ("q", "a")),
        ("prompt string, completion string, role string, output string", ("q", "a", "x", "y")),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, row):
    values = [row] if isinstance(row, list) else row
    df = spark.createDataFrame([(1, *values, 0)], f"conv_id int, {schema}, other int")
    assert [(r.role, r.text) for r in chat.canonical_turns(df).orderBy("turn").collect()] == [("user", "q"), ("assistant", "a")]


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="no known conversation layout"):
        chat.layout_of(spark.createDataFrame([(1,)], "conv_id int").schema)
