"""Finding passwords, keys and tokens in texts.

Three patterns find secrets of known form.  A linear-chain conditional random field
adds those that only their looks and surroundings give away: it tags each token as the
begin of a secret, inside or outside one, and the best tags of a line are decoded
together.  It learns from what the patterns find in the corpus, and from invented
credentials in forms that the patterns don't know, set into lines of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.token_shapes import OFFSETS, text_kind, tokens_of
from salesgrid.sources.tables import read_source

NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "tagged")
PATTERNS = [re.compile(NAMED, re.I | re.A), re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")]
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_VALUE = 6  # characters of a named secret

OUTSIDE, BEGIN, INSIDE = range(3)
PIECE = 2**18  # code points of a text that are tagged at once
GROUP = 2**16  # code points to which short texts are joined
PASSAGE = 300  # code points of a training passage
PASSAGE_TOKENS = 96

Span = tuple[int, int, int]  # kind, start, end


def pattern_matches(text: str) -> list[tuple[Span, int]]:
    """What the patterns find, each with the start of the secret itself, in order."""
    small = text.lower()
    found = []
    if any(name in small for name in NAMES):
        found = [((0, *m.span()), m.start(2)) for m in PATTERNS[0].finditer(text) if len(m[2]) >= LEAST_VALUE]
    for kind in (1, 2):
        found += [((kind, *m.span()), m.start()) for m in PATTERNS[kind].finditer(text)]
    return sorted(found, key=lambda f: (f[0][1], f[0][0]))


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """A text in parts that end at line ends; a line longer than a part is cut at a
    blank, if it has any."""
    start = 0
    while len(text) - start > PIECE:
        end = max(text.rfind("\n", start, start + PIECE), -1) + 1 or text.rfind(" ", start, start + PIECE) + 1
        end = end if end > start else start + PIECE
        yield start, text[start:end]
        start = end
    yield start, text[start:]


class SecretTagger:
    """Weights of each feature for each tag, and of each tag after another."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        # The most that a token gains by being in a secret, whatever its neighbours are.
        into = moves.max(0) - moves[OUTSIDE, OUTSIDE]
        self.gain = (into + max(0.0, moves[1:, OUTSIDE].max() - moves[OUTSIDE, OUTSIDE])).astype(np.float32)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        total = self.weights[features[:, 0]]
        for column in features.T[1:]:
            total += self.weights[column]
        return total

    def best_tags(self, emissions: list[list[float]]) -> list[int]:
        """The best tags of one line (Viterbi)."""
        (oo, ob, _), (bo, bb, bi), (io, ib, ii) = self.moves.tolist()
        o, b, i = emissions[0][0] + oo, emissions[0][1] + ob, -np.inf
        back = []
        for eo, eb, ei in emissions[1:]:
            to_o, to_b = (o + oo, b + bo, i + io), (o + ob, b + bb, i + ib)
            most_o, most_b, from_b, from_i = max(to_o), max(to_b), b + bi, i + ii
            back.append((to_o.index(most_o), to_b.index(most_b), 1 if from_b >= from_i else 2))
            o, b, i = most_o + eo, most_b + eb, max(from_b, from_i) + ei
        tags = [int(np.argmax([o, b, i]))]
        for choices in reversed(back):
            tags.append(choices[tags[-1]])
        return tags[::-1]

    def secrets(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of each secret in each text."""
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        group, size = [], 0
        for number, text in enumerate(texts):
            kind = text_kind(text)
            for offset, piece in _pieces(text):
                group.append((number, offset, kind, piece))
                size += len(piece)
                if size >= GROUP:
                    self._tag(group, found)
                    group, size = [], 0
        self._tag(group, found)
        return found

    def _tag(self, group: list[tuple[int, int, int, str]], found: list[list[tuple[int, int]]]) -> None:
        """Tag some pieces of texts, joined by line ends, and add what they hold."""
        places = np.cumsum([0, *(len(piece) + 1 for *_, piece in group)])[:-1]
        tokens = tokens_of("\n".join(piece for *_, piece in group), [kind for _, _, kind, _ in group], places)
        if not len(tokens.starts):
            return
        emissions = self.emissions(tokens.features)
        emissions[~tokens.attached, INSIDE] = -1e9  # a secret has no blanks
        # Where no token gains by being in a secret, a line has none.
        gains = (emissions[:, 1:] + self.gain[1:]).max(1) > emissions[:, OUTSIDE]
        for line in np.unique(tokens.lines[gains]):
            first, last = np.searchsorted(tokens.lines, [line, line + 1])
            own = np.searchsorted(places, tokens.starts[first], side="right") - 1
            number, offset = group[own][0], group[own][1] - int(places[own])
            for t, tag in enumerate(self.best_tags(emissions[first:last].tolist()), first):
                if tag == BEGIN:
                    found[number].append((offset + int(tokens.starts[t]), offset + int(tokens.ends[t])))
                elif tag == INSIDE:
                    found[number][-1] = (found[number][-1][0], offset + int(tokens.ends[t]))

    @classmethod
    def fit(cls, passages: list[tuple[str, list[tuple[int, int]]]], passes: int = 12) -> SecretTagger:
        """Learn from passages with their secrets, by stochastic gradient ascent on the
        probability of the right tags."""
        size, count = PASSAGE_TOKENS, len(passages)
        features = np.zeros((count, size, len(OFFSETS) - 1), np.int32)
        tags, there = np.zeros((count, size), np.int8), np.zeros((count, size), bool)
        barred = np.zeros((count, size, 3), bool)
        for row, (text, secrets) in enumerate(passages):
            tokens = tokens_of(text.replace("\n", " "), [text_kind(text)])
            n = min(len(tokens.starts), size)
            features[row, :n], there[row, :n] = tokens.features[:n], True
            barred[row, :n, INSIDE] = ~tokens.attached[:n]
            for start, end in secrets:
                own = np.flatnonzero((tokens.starts[:n] >= start) & (tokens.starts[:n] < end))
                own = own[: 1 + int(tokens.attached[own[1:]].cumprod().sum())]
                tags[row, own], tags[row, own[:1]] = INSIDE, BEGIN
        weights, moves = np.zeros((OFFSETS[-1], 3)), np.zeros((3, 3))
        allowed = np.ones((3, 3))
        allowed[OUTSIDE, INSIDE] = 0
        seen_w, seen_m = np.full(weights.shape, 1e-2), np.full((3, 3), 1e-2)
        rng = np.random.default_rng(0)
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(count), max(count // 256, 1)):
                f, y, ok = features[rows], tags[rows], there[rows]
                chances, pairs = _chances(np.where(barred[rows], -1e9, weights[f].sum(2)), np.exp(moves) * allowed, ok)
                slope = (np.eye(3)[y] - chances) * ok[..., None]
                flat = f[ok]
                step = np.stack(
                    [np.bincount(flat.ravel(), np.repeat(slope[ok][:, k], flat.shape[1]), len(weights)) for k in range(3)], 1
                )
                step = step / len(rows) - 1e-6 * weights
                seen_w += step * step
                weights += 0.2 * step / np.sqrt(seen_w)
                both = ok[:, 1:]
                seen = np.zeros((3, 3))
                np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
                step = (seen - pairs) * allowed / len(rows)
                seen_m += step * step
                moves += 0.2 * step / np.sqrt(seen_m)
        return cls(weights.astype(np.float32), np.where(allowed > 0, moves, -np.inf))


def _chances(emissions: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag of each token, and the expected number of each pair of
    tags, by passing probabilities forward and backward through padded rows."""
    local = np.exp(emissions - emissions.max(2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    state = local[:, 0] * np.array([1.0, 1.0, 0.0])
    for t in range(local.shape[1]):
        if t:
            state = np.where(there[:, t, None], state @ moves * local[:, t], state)
        state = state / state.sum(1, keepdims=True)
        forward[:, t] = state
    pairs = np.zeros((3, 3))
    for t in range(local.shape[1] - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1]
        joint = forward[:, t, :, None] * moves * ahead[:, None]
        joint = joint / joint.sum((1, 2), keepdims=True)
        pairs += joint[there[:, t + 1]].sum(0)
        state = ahead @ moves.T
        backward[:, t] = np.where(there[:, t + 1, None], state / state.sum(1, keepdims=True), 1.0)
    chances = forward * backward
    return chances / chances.sum(2, keepdims=True), pairs


# Words before a secret, and what may stand between them.
CALLED = "password passwd pwd passphrase pass secret token key apikey api_key access_key private_key credential auth bearer pin".split()
BETWEEN = (" = ", "=", ": ", ":", " is ", " ", ' = "', ': "', "='", " -> ", " (")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", LETTERS + "0123456789", LETTERS + LETTERS.upper() + "0123456789",
             LETTERS + LETTERS.upper() + "0123456789+/")


def _invented_value(rng: np.random.Generator) -> str:
    """A credential that nobody uses: random signs, or a word with digits and signs."""
    if rng.random() < 0.3:
        word = "".join(rng.choice(list(part)) for _ in range(rng.integers(2, 5)) for part in ("bcdfghklmnprst", "aeiou"))
        word = word.capitalize() if rng.random() < 0.5 else word
        return word + rng.choice(["", "_", "-", "!", "@", "#"]) + str(rng.integers(1, 10000)) + rng.choice(["", "!", "$"])
    value = "".join(rng.choice(list(ALPHABETS[rng.integers(len(ALPHABETS))]), rng.integers(10, 65)))
    return rng.choice(["", "", "", "sk-", "key_", "pk_"]) + value


# Numbers that are no secrets: telephone, address, date, time, card, version, order.
NUMBERS = ("+# (###) ###-####", "###-###-####", "###.###.##.##", "####-##-##", "##:##:##", "################",
           "v#.##.#", "AB-#####", "#####", "#,###.##")


def _invented_number(rng: np.random.Generator) -> str:
    return re.sub("#", lambda _: str(rng.integers(10)), str(rng.choice(NUMBERS)))


def training_passages(passages: list[str], seed: int = 1) -> list[tuple[str, list[tuple[int, int]]]]:
    """Passages with their secrets: what patterns find, and in every second one an
    invented credential.  Now and then a telephone number, a date or the like takes its
    place, or an ordinary word as in "the password is wrong"; these are none."""
    rng = np.random.default_rng(seed)
    result = []
    for text in passages:
        secrets = [(start, span[2]) for span, start in pattern_matches(text)]
        words = [m.span() for m in re.finditer(r"[^\W\d_]+", text)]
        if not secrets and len(words) > 4 and rng.random() < 0.6:
            place = words[rng.integers(len(words) // 2)][0]
            called, between = rng.choice(CALLED), BETWEEN[rng.integers(len(BETWEEN))]
            called = called.upper() if rng.random() < 0.15 else called.capitalize() if rng.random() < 0.2 else called
            plain = rng.random() < 0.4
            if plain and rng.random() < 0.5:
                value, called, between = _invented_number(rng), "", ""
            elif plain:
                a, b = words[rng.integers(len(words))]
                value, between = text[a:b], rng.choice([" is ", " ", " for ", ", "])
            else:
                value = _invented_value(rng)
            lead = "" if rng.random() < 0.1 and not plain else called + between
            closing = ")" if between.endswith("(") else between[-1:].strip(" :=>,")
            text = f"{text[:place]}{lead}{value}{closing if lead else ''} {text[place:]}"
            secrets = [] if plain else [(place + len(lead), place + len(lead) + len(value))]
        result.append((text, secrets))
    return result


def learn_secrets(docs: DataFrame, text_col: str = "text", passages: int = 4000) -> SecretTagger:
    """Fit the tagger on at most ``passages`` passages of 300 characters, each from
    another text and from any place in it, and half as many around secrets that the
    patterns find.  A table without texts gives a tagger that knows the invented
    credentials only."""
    text = F.col(text_col)
    order = F.xxhash64(text)
    start = F.pmod(order, F.greatest(F.length(text) - PASSAGE, F.lit(1)))
    named = F.lit(f"(?i){NAMED}|AKIA[A-Z0-9]{{16}}")
    hit = F.greatest(F.regexp_instr(text, named) - PASSAGE // 3, F.lit(1))
    # Each of n parts of the hashes gives its smallest: the driver gets n rows at most, and
    # tasks pass on no more.
    chosen = [
        texts.groupBy(F.pmod(order, F.lit(n)).alias("part"))
        .agg(F.min_by(F.substring(text, at, F.lit(PASSAGE)), order).alias("passage"))
        .orderBy("part")
        for texts, at, n in (
            (docs.where(F.length(text) > 0), start + 1, passages),
            (docs.where(F.regexp_like(text, named)), hit, passages // 2),
        )
    ]
    texts = list(dict.fromkeys(r["passage"] for rows in chosen for r in rows.collect()))
    return SecretTagger.fit(training_passages(texts or ["one line of text for each credential"] * 200))


def all_spans(text: str, secrets: list[tuple[int, int]]) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that with the tagged secrets that they miss."""
    base = [span for span, _ in pattern_matches(text)]
    tagged, i, reached = [], 0, 0
    for start, end in secrets:
        while i < len(base) and base[i][1] < end:
            reached = max(reached, base[i][2])
            i += 1
        if reached <= start:
            tagged.append((3, start, end))
    return base, sorted([*base, *tagged], key=lambda s: (s[1], s[0]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


SPANS = "n_assign bigint, n_access bigint, n_hex bigint, n_tagged bigint, base_sha256 string, spans string"


def secret_spans(docs: DataFrame, tagger: SecretTagger, text_col: str = "text") -> DataFrame:
    """Add to each row the secrets in its whole text.

    ``scan`` has the number of spans of each kind, ``spans`` as ``kind:start:end`` in
    code points, joined by commas in order, and the SHA-256 of those that the patterns
    found.  A tagged secret that meets one of these is not repeated.  NULL and empty texts
    have no secrets; repeated rows and all columns stay.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows, whole = [], [text or "" for text in texts]
        for text, secrets in zip(whole, tagger.secrets(whole)):
            base, spans = all_spans(text, secrets)
            counts = np.bincount([s[0] for s in spans], minlength=4) if spans else np.zeros(4, int)
            rows.append((*counts.tolist(), hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in SPANS.split(", ")])

    return docs.withColumn("scan", scan(F.col(text_col)))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return secret_spans(docs, learn_secrets(docs)).select("doc_id", "scan.*")
