"""Language identification of code-switched text by a linear-chain conditional random field.

Every word of a text gets a language. A word speaks through its affixes, character runs and
itself; learned transitions tie neighbours together; forward-backward gives each word its
probabilities. A document's language is the one with the largest share over all its words.

The model is fitted on a bounded sample (``per_language`` documents of each language): spans
of words from texts of different languages are strung together, so it sees switches.
Prediction reads whole texts as one chain each; pieces of ``CHAIN`` words are computed side by
side and hand their state on, so no transition is lost between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAIN = 64
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_KEPT_WORDS = 400_000
_SLICE_WORDS = 400_000


def words(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # Signs such as a half count as word characters but aren't letters.
    return [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]


def features(word: str) -> list[str]:
    """The word, its beginnings and ends up to three letters, and its runs of three."""
    ends = [f"^{word[:n]}" for n in (1, 2, 3)] + [f"{word[-n:]}$" for n in (1, 2, 3)]
    return [f"={word}", *ends, *(word[i : i + 3] for i in range(len(word) - 2))]


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected moves between labels, of equal-length chains.

    ``scores`` has the shape (chains, words, labels), ``moves`` holds transition scores.
    """
    local, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        now = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = now / now.sum(axis=1, keepdims=True)
    shares = ahead * back
    shares /= shares.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :] if moves.size and local.shape[1] > 1 else np.zeros((1, 1, *moves.shape))
    return shares, pairs


class Tagger:
    """Languages, feature weights and transitions of a fitted field."""

    def __init__(self, languages: list[str], weights: dict[str, np.ndarray], moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(languages)), np.float32)

    def _rows(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > _KEPT_WORDS:
            self.known, self.table, new = {}, self.table[:0], list(set(words))
        if new:
            zero = np.zeros(len(self.languages), np.float32)
            fresh = [sum((self.weights[f] for f in features(w) if f in self.weights), zero) for w in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.table = np.concatenate([self.table, np.array(fresh, np.float32)])
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its share for each text; ``und`` and 0 for texts without a letter."""
        held: list[list[str]] = []
        for text in texts:
            held.append(words(text or ""))
            if sum(map(len, held[-1:])) > _SLICE_WORDS or len(held) >= 500:
                yield from self._judge(held)
                held = []
        yield from self._judge(held)

    def _judge(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        sizes = np.array([len(t) for t in texts], np.int64)
        if not self.languages or not sizes.sum():
            yield from ((UNKNOWN, 0.0) for _ in texts)
            return
        shares = text_shares(self._rows([w for t in texts for w in t]), sizes, self.moves)
        upto = np.concatenate([np.zeros((1, shares.shape[1])), np.cumsum(shares, axis=0, dtype=float)])
        ends = np.cumsum(sizes)
        total = upto[ends] - upto[ends - sizes]
        for n, row in zip(sizes, total, strict=True):
            best = int(row.argmax())
            yield (self.languages[best], float(min(1.0, row[best] / n))) if n else (UNKNOWN, 0.0)


def text_shares(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Label probabilities of each word of whole texts, each text being one chain.

    ``scores`` (words, labels) holds the texts' words one after another and ``sizes`` their
    numbers. Texts are cut into pieces of ``CHAIN`` words. The product of a piece's steps says
    how a state passes through it; with these, every piece learns what comes before and after
    it, and all pieces are then computed at once.
    """
    k, sizes = scores.shape[1], sizes[sizes > 0]
    count = -(-sizes // CHAIN)
    first = np.cumsum(count) - count
    at = np.repeat(first * CHAIN - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(scores))
    local, real = np.ones((count.sum() * CHAIN, k)), np.zeros(count.sum() * CHAIN, bool)
    local[at], real[at] = np.exp(scores - scores.max(axis=1, keepdims=True)), True
    # Positions first, so that every step works on one block of memory.
    local = np.ascontiguousarray(local.reshape(-1, CHAIN, k).swapaxes(0, 1))
    filled = real.reshape(-1, CHAIN).sum(axis=1)
    step = np.exp(moves.astype(float))
    before, after = np.full((len(filled), k), 1 / k), np.full((len(filled), k), 1 / k)
    inner = np.flatnonzero(np.repeat(count, count) > 1)
    if len(inner):
        opens = np.isin(inner, first)
        through = np.tile(step, (len(inner), 1, 1))
        through[opens] = 1  # a text's first word follows nothing
        for t in range(CHAIN):
            now = (through.reshape(-1, k) @ step).reshape(through.shape) if t else through
            now = now * local[t, inner, None, :]
            if t % 8 == 7:
                now /= now.max(axis=(1, 2), keepdims=True)
            over = np.flatnonzero(filled[inner] <= t)
            now[over] = through[over]
            through = now
        place = np.zeros(len(filled), np.int64)
        place[inner] = np.arange(len(inner))
        for j in range(1, count.max()):
            here = first[count > j] + j
            state = np.einsum("ni,nij->nj", before[here - 1], through[place[here - 1]])
            before[here] = state / state.sum(axis=1, keepdims=True)
            here = (first + count - 1 - j)[count > j]
            state = np.einsum("nij,nj->ni", through[place[here + 1]], after[here + 1])
            after[here] = state / state.sum(axis=1, keepdims=True)
    ahead, back = np.empty_like(local), np.empty_like(local)
    state = before @ step
    state[first] = 1
    for t in range(CHAIN):
        state = state * local[t]
        ahead[t] = state / state.sum(axis=1, keepdims=True)
        state = ahead[t] @ step
    state = after
    for t in range(CHAIN - 1, -1, -1):
        back[t] = state
        state = np.where((t < filled)[:, None], (local[t] * state) @ step.T, state)
        state = state / state.sum(axis=1, keepdims=True)
    shares = ahead * back
    shares /= shares.sum(axis=2, keepdims=True)
    return shares.swapaxes(0, 1).reshape(-1, k)[at]


def _switched(texts: Sequence[str], labels: np.ndarray, chains: int, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Chains of words from spans of different texts, with each word's language."""
    found = [words(t) for t in texts]
    usable = np.array([i for i, w in enumerate(found) if w])
    out, own = [], []
    while len(out) < chains * CHAIN:
        i = rng.choice(usable)
        a = rng.integers(len(found[i]))
        span = found[i][a : a + int(rng.integers(4, 60))]
        out += span
        own += [labels[i]] * len(span)
    return out[: chains * CHAIN], np.array(own[: chains * CHAIN])


def fit(texts: Sequence[str], languages: Sequence[str], chains: int = 3000, rounds: int = 60) -> Tagger:
    """Fits the field by gradient steps on the likelihood of strung-together spans."""
    names = sorted(set(languages))
    if not names or not any(words(t) for t in texts):
        return Tagger([], {}, np.zeros((0, 0)))
    labels = np.array([names.index(x) for x in languages])
    strung, y = _switched(texts, labels, chains, np.random.default_rng(7))
    distinct, at = np.unique(np.array(strung, object), return_inverse=True)
    own = [features(w) for w in distinct]
    index = {f: i for i, f in enumerate(sorted({f for fs in own for f in fs}))}
    col = np.array([index[f] for fs in own for f in fs])
    row = np.repeat(np.arange(len(own)), [len(fs) for fs in own])
    n, k = len(index), len(names)
    w, truth = np.zeros((n + k, k)), np.eye(k)[y]
    seen = np.zeros((k, k))
    chain = y.reshape(-1, CHAIN)
    np.add.at(seen, (chain[:, :-1].ravel(), chain[:, 1:].ravel()), 1)
    speed, scale = np.zeros_like(w), np.zeros_like(w)
    for turn in range(1, rounds + 1):
        table = np.stack([np.bincount(row, w[col, j], len(own)) for j in range(k)], axis=1)
        shares, pairs = forward_backward(table[at].reshape(-1, CHAIN, k), w[n:])
        off = shares.reshape(-1, k) - truth
        by_word = np.stack([np.bincount(at, off[:, j], len(own)) for j in range(k)], axis=1)
        slope = np.empty_like(w)
        slope[:n] = np.stack([np.bincount(col, by_word[row, j], n) for j in range(k)], axis=1)
        pairs = pairs / np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-30)
        slope[n:] = pairs.sum(axis=(0, 1)) - seen
        slope = slope / len(y) + 1e-6 * w
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        w -= 0.1 * (speed / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
    return Tagger(names, {f: w[i].astype(np.float32) for f, i in index.items()}, w[n:].astype(np.float32))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's language is kept from the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def train(docs: DataFrame, per_language: int = 400) -> Tagger:
    """Fits a tagger on documents that are not held out, ``per_language`` of each language at most."""
    known = docs.where(~is_held_out(docs["doc_id"]) & docs["lang"].isNotNull() & docs["text"].isNotNull()).select("doc_id", "lang")
    # The languages of a corpus are few; each keeps the first documents of a seeded order.
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    order = F.xxhash64(F.lit("language"), "doc_id")
    chosen = known.limit(0)
    for name in languages:
        chosen = chosen.union(known.where(F.col("lang") == name).orderBy(order).limit(per_language))
    picked = F.broadcast(chosen.select(F.col("doc_id").alias("_id")).distinct())
    rows = docs.join(picked, docs["doc_id"] == picked["_id"], "left_semi").where("lang IS NOT NULL AND text IS NOT NULL")
    sample = rows.select("doc_id", "lang", "text").toPandas().sort_values(["doc_id", "lang", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every whole text, one row per row.

    Null texts and texts without a letter are ``und`` with score 0, as is every text where
    nothing could be learned. Rows with a null id are held out. Other columns are not read.
    """
    found = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(found)
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            names, shares = zip(*shared.value.predict(part.to_pylist()), strict=True) if len(part) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["lang_pred", "score"])

    scored = docs.select(docs["doc_id"], of(docs["text"]).alias("found"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")
