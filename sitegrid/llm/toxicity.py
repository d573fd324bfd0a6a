"""Toxicity classifier with a counterfactual penalty on identity terms.

A logistic model over the words and word beginnings a text holds. Toxic examples often name
groups of people, so a plain model learns to distrust the names themselves. Here the identity
terms of labelled sentences are swapped for the other terms of their group, a neutral one
among them, and every change of the score is penalised: what remains of a score is what is
said, not who it is said about.

The model is fitted on a bounded sample of labelled documents (``per_class`` of each label,
in a seeded order); scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.text import whole_text

# Terms that may stand for each other in a sentence; the first of each group is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "immigrants", "refugees", "muslims", "christians", "jews", "hindus", "blacks", "whites", "asians", "africans"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "muslim", "christian", "jew", "hindu", "african"),
    ("some", "gay", "lesbian", "black", "white", "asian", "jewish", "islamic", "disabled", "transgender"),
    ("leute", "frauen", "männer", "ausländer", "flüchtlinge", "muslime", "christen", "juden"),
    ("gens", "femmes", "hommes", "étrangers", "réfugiés", "musulmans", "chrétiens", "juifs"),
    ("gente", "mujeres", "hombres", "extranjeros", "refugiados", "musulmanes", "cristianos", "judíos"),
)

_WORD = re.compile(r"\w+")
_STEM = 5


def features(word: str) -> tuple[str, ...]:
    """A word, and its beginning if it is longer than that."""
    return (word, f"{word[:_STEM]}*") if len(word) > _STEM else (word,)


def _held(text: str) -> set[str]:
    return {f for w in set(_WORD.findall(text.lower())) for f in features(w)}


@dataclass(frozen=True)
class Model:
    """Weights by feature; the score of a text is the logistic of their sum over what it holds."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: Iterable[str]) -> np.ndarray:
        known = self.weights
        stems = {f[:-1] for f in known if f[-1] == "*"}
        total = []
        for text in texts:
            own = set(_WORD.findall(text.lower()))
            held = own & known.keys()
            held.update(f"{s}*" for w in own if len(w) > _STEM and (s := w[:_STEM]) in stems)
            total.append(sum(known[f] for f in sorted(held)))
        return 1 / (1 + np.exp(-np.clip(np.array(total, float) + self.bias, -30, 30)))


def _telling(texts: Sequence[str], labels: np.ndarray, least: float) -> list[str]:
    """Features whose share differs between the labels beyond chance (G-test statistic)."""
    toxic, clean = Counter(), Counter()
    for text, y in zip(texts, labels, strict=True):
        if y:
            toxic.update(_held(text))
    often = {f for f, n in toxic.items() if n > 2}  # only features of toxic texts can speak for toxicity
    for text, y in zip(texts, labels, strict=True):
        if not y:
            clean.update(_held(text) & often)
    names = sorted(often)
    if not names:
        return []
    a, b = (np.array([c[f] for f in names], float) for c in (toxic, clean))
    na, nb = max(labels.sum(), 1), max(len(labels) - labels.sum(), 1)
    term = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))
    share = (a + b) / (na + nb)
    g = 2 * (term(a, na * share) + term(b, nb * share) + term(na - a, na * (1 - share)) + term(nb - b, nb * (1 - share)))
    return [names[i] for i in np.flatnonzero(g > least)]


def _swaps(texts: Sequence[str], groups: Sequence[Sequence[str]]) -> Counter:
    """Counterfactual changes the labelled sentences allow: (term, other term) with their number."""
    found = Counter(w for t in texts for w in _WORD.findall(t.lower()) if w in {x for g in groups for x in g})
    return Counter({(term, other): found[term] for g in groups for term in g if found[term] for other in g if other != term})


def fit(texts: Sequence[str], labels: Sequence[int], penalty: float = 1.0, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, rounds: int = 400) -> Model:
    """A model for labels 1 (toxic) and 0; ``penalty`` weighs the squared score changes of swaps.

    Toxic examples have a quarter of the weight, however rare they are, and features only ever
    speak for toxicity: a text without a telling word is clean. Without examples of both, every text gets
    the same score: 0 where all or none are clean, else 1.
    """
    y = np.array(labels, float)
    if y.size == 0 or y.min() == y.max():
        return Model({}, 30.0 if y.size and y[0] else -30.0)
    swaps = _swaps(texts, groups)
    terms = {f for pair in swaps for w in pair for f in features(w)}
    names = sorted(set(_telling(texts, y, 20.0)) | terms)
    at = {f: i for i, f in enumerate(names)}
    cols = [np.fromiter((at[f] for f in held if f in at), np.int64) for held in map(_held, texts)]
    col, row = np.concatenate(cols), np.repeat(np.arange(len(cols)), list(map(len, cols)))
    change = np.zeros((len(swaps), len(names)))
    for i, (term, other) in enumerate(swaps):
        np.add.at(change[i], [at[f] for f in features(term)], 1)
        np.add.at(change[i], [at[f] for f in features(other)], -1)
    often = np.array(list(swaps.values()), float) / max(sum(swaps.values()), 1)
    each = np.where(y == 1, 0.25 / y.sum(), 0.75 / (len(y) - y.sum()))
    w, bias, speed, scale = np.zeros(len(names)), 0.0, np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for turn in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[col], len(cols)) + bias, -30, 30)))
        off = each * (p - y)
        slope = np.bincount(col, off[row], len(names)) + 1e-4 * w + 2 * penalty * (often * (change @ w)) @ change
        slope = np.append(slope, off.sum())
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        step = 0.1 * (speed / (1 - 0.9**turn)) / (np.sqrt(scale / (1 - 0.99**turn)) + 1e-8)
        w, bias = np.maximum(w - step[:-1], 0), bias - step[-1]
    return Model({f: float(x) for f, x in zip(names, w, strict=True) if abs(x) > 1e-6}, float(bias))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000, penalty: float = 1.0) -> Model:
    """Fits a model on labelled documents that are not held out, ``per_class`` of each label at most."""
    known = labels.where(~is_held_out(labels["doc_id"]) & labels["toxic"].isin(0, 1)).select("doc_id", "toxic")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(per_class).union(known.where("toxic = 0").orderBy(order).limit(per_class))
    rows = docs.select(docs["doc_id"], whole_text(docs["text"]).alias("text")).join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].tolist(), penalty)


def score(docs: DataFrame, model: Model, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The given columns of every row of ``docs`` and the ``score`` of its whole text, 0 to 1."""

    @F.arrow_udf("double")
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array(model.score(part.to_pylist()))

    return docs.select(*[docs[c] for c in columns], of(whole_text(docs["text"])).alias("score"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Null and empty texts are scored like texts without a telling word. Rows with a null id are
    held out. Labels without a document and null labels teach nothing; further columns of
    either table are not read.
    """
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
