"""Runs of repeated words against a search of all periods."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from sitegrid.llm import periodic

from .conftest import ROWS, words


def expected(w):
    """Start, length and smallest period of each maximal run, by trying every period."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def drawn_texts(draw, count):
    for _ in range(count):
        w = draw.integers(0, draw.integers(1, 4), draw.integers(0, 60)).tolist()
        if w and draw.random() < 0.5:
            a, p = draw.integers(0, len(w)), draw.integers(1, 8)
            w = (w[:a] + w[a : a + p] * len(w))[: len(w)]
        yield w


@pytest.mark.parametrize("tried", [7, periodic.TRIED])
def test_runs_of_drawn_words(monkeypatch, tried):
    monkeypatch.setattr(periodic, "TRIED", tried)
    draw = np.random.default_rng(3)
    for _ in range(300):
        texts = list(drawn_texts(draw, 4))
        places = np.append(0, np.cumsum([len(t) for t in texts]))
        start, end, period = periodic.runs(np.array([x for t in texts for x in t], np.int64), places)
        want = [(s + p, s + p + n, q) for t, p in zip(texts, places.tolist(), strict=False) for s, n, q in expected(t)]
        assert list(zip(start.tolist(), end.tolist(), period.tolist(), strict=True)) == want


def test_whole_texts(spark, docs, nothing, monkeypatch):
    more = [(20, "so " * 9 + "a b c " * 5 + "a\tb\x0bend"), (21, "x\x1cy " * 6), (22, "na " * 40_000), (22, "na " * 5)]
    table = docs.select("doc_id", "text", "score", "hash").unionByName(spark.createDataFrame([(*r, "x", 0) for r in more], "doc_id bigint, text string, score string, hash int"))
    got = periodic.periodic_runs(table)
    report = sorted(map(tuple, periodic.run_report(got).collect()), key=str)
    want = []
    for i, text in [r[:2] for r in ROWS] + more:
        w = words(text)
        runs = expected(w) if len(set(w)) > 1 else [(0, len(w), 1)] if len(w) > 5 else []
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        milli = 1000 * best[1] // best[2] if runs else None
        want.append((i, len(runs), *best, milli, digest(lines), digest(" ".join(x for k, x in enumerate(w) if k not in gone))))
    assert report == sorted(want, key=str)
    assert periodic.periodic_runs(nothing).count() == 0
