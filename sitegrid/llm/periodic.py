"""Stretches of a text that repeat a few words over and over, by a grammar of the words.

1. Texts become word numbers, some megabytes of text at a time. Pairs of neighbours that occur
   repeatedly are replaced by a new symbol, the locally most frequent ones of a round at once,
   until no pair repeats; what is left is joined two by two up to one symbol for each text.
2. A run lies across the border between the halves of some symbol. Every distinct symbol is
   searched once for runs across its border, whatever the number of its copies. The search
   compares fingerprints of whole stretches, so long runs cost no more than short ones.
3. Runs move to all places of their symbol. Those cut off by the symbol's end lie inside a
   longer one that a larger symbol holds whole, which remains.

Fingerprints have 62 bits; that two different stretches of a text share one is left out of account.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.text import whole_text

TEXT_BYTES = 4_000_000  # texts that share a grammar
TRIED = 4_000_000  # borders and periods tried at once
LEAST_LENGTH, LEAST_REPEATS = 6, 4
_PRIMES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525))  # largest below 2^31, and a base for each
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@lru_cache(maxsize=2)
def _powers(size: int) -> list[np.ndarray]:
    out = []
    for prime, base in _PRIMES:
        p = np.ones(1, np.int64)
        while len(p) < size:
            p = np.append(p, p * (int(p[-1]) * base % prime) % prime)
        out.append(p)
    return out


class Prints:
    """Fingerprints that tell whether two stretches of ``words`` are equal."""

    def __init__(self, words: np.ndarray):
        self.powers = _powers(1 << int(len(words) + 1).bit_length())
        draw = np.random.default_rng(7)
        self.sums = []
        for (prime, _), power in zip(_PRIMES, self.powers, strict=True):
            value = draw.integers(1, prime, int(words.max(initial=0)) + 1)
            self.sums.append(np.append(0, np.cumsum(value[words] * power[: len(words)] % prime) % prime))

    def same(self, at: np.ndarray, ahead: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``at`` equal those ``ahead`` words further on."""
        out = np.ones(len(at), bool)
        for (prime, _), power, s in zip(_PRIMES, self.powers, self.sums, strict=True):
            near, far = (s[at + size] - s[at]) % prime, (s[at + ahead + size] - s[at + ahead]) % prime
            out &= near * power[ahead] % prime == far
        return out

    def reach(self, at: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray, side: int) -> np.ndarray:
        """The largest size between ``low``, which is known to be good, and ``high`` for which the words from ``at`` on (side 1) or before it (side -1) recur one period later."""
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = self.same(at if side > 0 else at - middle, period, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def across(words: np.ndarray, prints: Prints, start: np.ndarray, border: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs over each border, within its start and end: number of the border, first word, end and a period.

    A run of four periods or more has two whole ones before its border or behind it.
    """
    found = [np.zeros((4, 0), np.int64)]
    for behind in (True, False):
        longest = ((end - border) if behind else (border - start)) // 2
        upto = np.cumsum(longest)
        for part in np.split(np.arange(len(border)), np.searchsorted(upto, np.arange(TRIED, int(upto[-1]) if len(upto) else 0, TRIED))):
            which = np.repeat(part, longest[part])
            period = np.arange(1, len(which) + 1) - np.repeat(np.cumsum(longest[part]) - longest[part], longest[part])
            at = border[which]
            fits = words[at] == words[at + period if behind else at - period]
            which, period = which[fits], period[fits]
            first = border[which] - 1 if behind else border[which] - 2 * period
            good = prints.same(first, period, period + 1)
            which, period, first = which[good], period[good], first[good]
            stop = first + prints.reach(first, period, period + 1, end[which] - first - period, 1) + period
            begin = first - prints.reach(first, period, np.zeros_like(first), first - start[which], -1)
            long = stop - begin >= np.maximum(LEAST_LENGTH, LEAST_REPEATS * period)
            found.append(np.stack([which, begin, stop, period])[:, long])
    return tuple(np.concatenate(found, 1))


def chosen_pairs(codes: np.ndarray) -> np.ndarray:
    """Which pairs of neighbours to replace at once: those that repeat and are more frequent than the pairs they overlap.

    ``codes`` number the pair at each place, -1 where none may be. Equal pairs that overlap, as
    in a word said many times, are taken in turns. Where these are few, every other pair is taken.
    """
    times = np.bincount(codes[codes >= 0], minlength=1)[codes]
    # Frequency first, then an order unrelated to that in the text, in which ties would form long slopes.
    repeated = _peaks(np.where((codes >= 0) & (times > 1), (times << 32) + (codes * 2_654_435_761 & 0xFFFFFFFF), -1))
    return repeated if repeated.sum() * 8 > len(codes) else _peaks(np.where(codes >= 0, 0, -1))


def _peaks(rank: np.ndarray) -> np.ndarray:
    """Every other place of the stretches of equal rank that are higher than both neighbours; -1 is never taken."""
    first = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    high = np.concatenate([[-1], rank[first], [-1]])
    best = np.flatnonzero((high[1:-1] > high[:-2]) & (high[1:-1] > high[2:]))
    size = np.diff(first, append=len(rank))[best]
    taken = (size + 1) // 2
    out = np.zeros(len(rank), bool)
    out[np.repeat(first[best], taken) + 2 * (np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken))] = True
    return out


def runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all maximal runs, by start and period.

    ``texts`` are the places where the texts start that follow each other in ``words``, and the
    end of the last one. No run goes from one text to the next.
    """
    prints, found = Prints(words), [np.zeros((3, 0), np.int64)]
    symbol, at = words.astype(np.int64), np.arange(len(words))
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    while len(symbol) > 1 and (together := text[1:] == text[:-1]).any():
        codes = np.where(together, pd.factorize(symbol[:-1] * (int(symbol.max()) + 1) + symbol[1:])[0], -1)
        pair = np.flatnonzero(chosen_pairs(codes))
        _, sample, kind = np.unique(codes[pair], return_index=True, return_inverse=True)
        ends = np.append(at[1:], len(words))
        start, border, end = at[pair], at[pair + 1], ends[pair + 1]
        which, begin, stop, period = across(words, prints, start[sample], border[sample], end[sample])
        # Every place of a symbol gets the runs of its sample.
        order = np.argsort(kind, kind="stable")
        copies = np.bincount(kind, minlength=len(sample))
        first = np.cumsum(copies) - copies
        each = np.repeat(np.arange(len(which)), copies[which])
        turn = np.arange(len(each)) - np.repeat(np.cumsum(copies[which]) - copies[which], copies[which])
        move = start[order[first[which[each]] + turn]] - start[sample][which[each]]
        found.append(np.stack([begin[each] + move, stop[each] + move, period[each]]))
        base = int(symbol.max()) + 1
        symbol[pair] = base + kind
        left = np.ones(len(symbol), bool)
        left[pair + 1] = False
        symbol, at, text = pd.factorize(symbol[left])[0].astype(np.int64), at[left], text[left]
    start, end, period = np.concatenate(found, 1)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    furthest = end + period * (len(words) + 1)
    whole = np.append(True, furthest[1:] > np.maximum.accumulate(furthest)[:-1])[: len(end)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(end)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _described(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    split = [t.split() for t in texts]  # of bytes: at space, \t, \n, \v, \f and \r
    flat = [w for s in split for w in s]
    known = dict.fromkeys(flat)
    known = dict(zip(known, range(len(known)), strict=True))
    words = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
    places = np.append(0, np.cumsum([len(s) for s in split]))
    start, end, period = runs(words, places)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    keep = np.cumsum(depth)[:-1] == 0
    cuts = np.searchsorted(start, places)
    kept = [
        b" ".join(s if a == b else compress(s, keep[p : p + len(s)].tolist()))
        for s, p, a, b in zip(split, places.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=False)
    ]
    own = start - np.repeat(places[:-1], np.diff(cuts))
    fields = pa.StructArray.from_arrays([pa.array(own), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), fields), pa.array(kept, pa.binary()).cast(pa.string())


def _searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // TEXT_BYTES, prepend=0)) if len(size) else []
        edges = sorted({0, *map(int, cuts), batch.num_rows})
        for a, b in zip(edges, edges[1:], strict=False):
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([part.column(0), *_described(part.column("text").to_pylist())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are what stands between spaces, tabs and line breaks. A run is a stretch of words with
    smallest period ``period`` and at least four periods and six words, as long as it goes;
    ``start`` counts from 0, and runs are in order of start and period. ``collapsed`` has the
    words, one space between them, without what any run repeats after its first period. Null and
    empty texts have no runs and an empty ``collapsed``; repeated rows and null ids get a row
    each. Other columns are not read.
    """
    plain = docs.select(docs[id_col].alias("doc_id"), whole_text(docs[text_col]).cast("binary").alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(_searched, f"doc_id {kind}, runs {_RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """For each text of ``periodic_runs``: the number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first counts, then the one with the smaller period.
    Texts without runs have nulls there.
    """
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
