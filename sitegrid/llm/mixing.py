"""Mixing sources to target weights as a minimum-cost flow.

A document may belong to several sources. Documents with the same set of sources form a
pattern, and only the patterns' word totals enter the network: words flow from patterns to
the quotas of their sources. Using a pattern's words once is free, every further pass over
them costs more than the last, so text repeats only where a quota cannot be met otherwise.
The flows are then turned into cuts on a seeded order of each pattern's documents.

Patterns and sources are metadata: their number must fit the driver, however many documents
there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.llm.flow import min_cost_flow
from sitegrid.llm.text import whole_text, words
from sitegrid.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
_BIN_BITS = 12
_FIRST, _LAST = -(1 << 63), (1 << 63) - 1

_CUTS = T.StructType(
    [
        T.StructField("_pattern", T.ArrayType(T.StringType()), False),
        T.StructField("cuts", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("source", T.StringType()), T.StructField("most", T.LongType())])), False),
    ]
)


@dataclass(frozen=True)
class Quota:
    source: str | None
    size: int
    target: float


def shared_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> list[Quota]:
    """Targets by weight: sources in code-point order, null last, take the weights in turn.

    All targets add up to ``share`` times all words. A target stops at ``most`` times its
    source's words; the excess goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if s not in full and target[s] >= most * sizes[s]}
        if not above:
            return [Quota(s, sizes[s], float(target[s])) for s in order]
        full |= above


def _route(totals: dict[tuple, int], quotas: list[Quota], passes: int) -> dict[tuple, list[tuple[str | None, int]]]:
    """Words each pattern gives to each of its sources."""
    arcs, routes = [], []
    for p, size in totals.items():
        arcs += [("all", ("pattern", p), size, n * n) for n in range(passes)]
        for s in p:
            routes.append((len(arcs), p, s))
            arcs.append((("pattern", p), ("source", s), passes * size, 0))
    arcs += [(("source", q.source), "mix", round(q.target), 0) for q in quotas]
    flows = min_cost_flow(arcs, "all", "mix")
    given: dict[tuple, list[tuple[str | None, int]]] = {}
    for k, p, s in routes:
        if flows[k]:
            given.setdefault(p, []).append((s, flows[k]))
    return given


def _places(sized: DataFrame, wanted: dict[tuple, set[int]]) -> dict[tuple, tuple[int, int]]:
    """For each (pattern, word offset), the last place of the seeded order that fits before it.

    Returns the place and the words up to it. A histogram of the order finds the bin of an
    offset; only the documents of that bin are added up one by one.
    """
    offsets = [(list(p), t) for p, ts in wanted.items() for t in sorted(ts)]
    if not offsets:
        return {}
    spark = sized.sparkSession
    asked = spark.createDataFrame(offsets, T.StructType([_CUTS["_pattern"], T.StructField("offset", T.LongType())]))
    binned = sized.where("_size > 0").withColumn("bin", F.shiftright("_at", 64 - _BIN_BITS))
    along = lambda *keys: Window.partitionBy("_pattern", *keys[:-1]).orderBy(keys[-1])
    bins = binned.groupBy("_pattern", "bin").agg(F.sum("_size").alias("words"))
    bins = bins.withColumn("before", F.sum("words").over(along("bin")) - F.col("words"))
    hit = bins.join(F.broadcast(asked), "_pattern").where("before <= offset AND offset < before + words").select("_pattern", "offset", "bin", "before")
    places = binned.join(F.broadcast(hit), ["_pattern", "bin"]).groupBy("_pattern", "offset", "before", "_at").agg(F.sum("_size").alias("words"))
    places = places.withColumn("upto", F.col("before") + F.sum("words").over(along("offset", "_at")))
    last = places.groupBy("_pattern", "offset").agg(
        F.first("before").alias("before"), F.min(F.shiftright("_at", 64 - _BIN_BITS)).alias("bin"),
        F.max(F.when(F.col("upto") <= F.col("offset"), F.struct("upto", "_at"))).alias("fits"),
    )
    found = {}
    for r in last.collect():
        none = ((r["bin"] << (64 - _BIN_BITS)) - 1, r["before"])
        found[tuple(r["_pattern"]), r["offset"]] = (r["fits"]["_at"], r["fits"]["upto"]) if r["fits"] else none
    return found


def _fillers(sized: DataFrame, gaps: dict[tuple, tuple[int, int]], near: float = 0.001) -> dict[tuple, list[tuple[int, int, int]]]:
    """Stretches behind each pattern's last cut that fill the words missing there: first and last place, and the largest size to take.

    A cut stops short at a document that is too large for what is missing. The order then goes
    on with those that are not, up to the next that would exceed the rest, and so forth until
    under ``near`` of the first gap is missing or nothing small enough follows. Each round takes
    as many documents as fit, and leaves less missing than the next one of them has words.
    """
    schema = T.StructType([_CUTS["_pattern"], T.StructField("cut", T.LongType()), T.StructField("gap", T.LongType())])
    chosen: dict[tuple, list[tuple[int, int, int]]] = {p: [] for p in gaps}
    missing = dict(gaps)
    while missing:
        asked = sized.sparkSession.createDataFrame([(list(p), cut, gap) for p, (cut, gap) in missing.items()], schema)
        free = sized.join(F.broadcast(asked), "_pattern").where("_at > cut AND _size BETWEEN 1 AND gap").select("_pattern", "_size", "_at")
        places, left = _places(free, {p: {gap} for p, (_, gap) in missing.items()}), {}
        for p, (cut, gap) in missing.items():
            last, taken = places.get((p, gap), (_LAST, gap))  # no place: all that follow fit
            if taken:
                chosen[p].append((cut + 1, last, gap))
                if gap - taken > near * gaps[p][1]:
                    left[p] = (last, gap - taken)
        missing = left
    return chosen


def sized(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """``docs`` with ``_pattern`` (its set of sources), ``_size`` in words and ``_at``, its place in the seeded order."""
    text = whole_text(docs[text_col])
    return docs.withColumns({
        "_pattern": F.sort_array(F.array_distinct(sources)),
        "_size": F.size(words(text)).cast("long"),
        "_at": F.xxhash64(F.lit(seed), docs[id_col], text),
    })


@dataclass(frozen=True)
class Mix:
    """Quotas by source, and for each pattern the stretches of the seeded order they take."""

    quotas: list[Quota]
    cuts: dict[tuple, list[tuple[int, int, str | None, int | None]]]

    def select(self, docs: DataFrame) -> DataFrame:
        """Adds ``used_by``: the source of every copy the mix takes of a row of ``sized``."""
        cuts = docs.sparkSession.createDataFrame([(list(p), c) for p, c in self.cuts.items()], _CUTS)
        fits = lambda c: c["most"].isNull() | (F.col("_size") <= c["most"])
        mine = F.filter("cuts", lambda c: (F.col("_size") > 0) & F.col("_at").between(c["first"], c["last"]) & fits(c))
        used = F.coalesce(F.transform(mine, lambda c: c["source"]), F.array().cast("array<string>"))
        return docs.join(F.broadcast(cuts), "_pattern", "left").withColumn("used_by", used).drop("cuts")


def plan_mix(sized: DataFrame, targets: Callable[[dict[str | None, int]], list[Quota]] = shared_targets, passes: int = 2) -> Mix:
    """Routes the words of ``sized`` rows to source quotas; no document is used over ``passes`` times.

    Each source gets its target to within a fraction of one document, as far as its documents'
    sizes allow. Rows that repeat with the same id and text share their place in the order and
    are taken together; documents without words are never taken.
    """
    totals = {tuple(r["_pattern"]): r["words"] for r in sized.groupBy("_pattern").agg(F.sum("_size").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for p, n in totals.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    quotas = targets(sizes) if sum(sizes.values()) else [Quota(s, 0, 0.0) for s in sizes]
    given = _route({p: n for p, n in totals.items() if n}, quotas, passes)
    ends = {p: list(accumulate(n for _, n in parts)) for p, parts in given.items()}
    places = _places(sized, {p: {e % totals[p] for e in es} - {0} for p, es in ends.items()})
    start = {p: (_FIRST - 1, 0) for p in ends}
    gaps = {}
    for p, es in ends.items():
        cut, upto = places.get((p, es[-1] % totals[p]), start[p])
        if es[-1] % totals[p] > upto:
            gaps[p] = (cut, es[-1] % totals[p] - upto)
    fillers = _fillers(sized, gaps)
    cuts: dict[tuple, list[tuple[int, int, str | None, int | None]]] = {}
    for p, parts in given.items():
        size, begin, own = totals[p], 0, []
        for (source, _), end in zip(parts, ends[p], strict=True):
            for n in range(begin // size, -(-end // size)):
                a, b = max(begin - n * size, 0), min(end - n * size, size)
                first = places[p, a][0] + 1 if a else _FIRST
                last = places[p, b][0] if b < size else _LAST
                if first <= last:
                    own.append((first, last, source, None))
            begin = end
        own += [(first, last, parts[-1][0], most) for first, last, most in fillers.get(p, [])]
        cuts[p] = own
    return Mix(quotas, cuts)


def mix_report(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What a mix of single-source documents takes of each: one row per row of ``docs``.

    Returns ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, and
    ``taken``, the words used with repeats counted. Null is a source of its own; null and
    empty texts have size 0 and nothing taken; an empty table gives no rows.
    """
    measured = sized(docs, F.array(docs[source_col].cast("string")), id_col, text_col)
    small = reliable_checkpoint(measured.select(measured[id_col].alias("doc_id"), "_pattern", "_size", "_at"))
    mix = plan_mix(small)
    schema = "_pattern array<string>, source_size long, target double"
    quotas = docs.sparkSession.createDataFrame([([q.source], q.size, q.target) for q in mix.quotas], schema)
    taken = F.size("used_by") * F.col("_size")
    return mix.select(small).join(F.broadcast(quotas), "_pattern", "left").select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken.alias("taken"))


def mixed(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of the mix, a document used twice as two rows, with the columns of ``docs``, whatever their names."""
    packed = docs.select(docs[source_col].cast("string").alias("source"), docs[id_col].alias("id"), docs[text_col].alias("text"), F.struct("*").alias("row"))
    measured = sized(packed, F.array("source"), "id", "text")
    mix = plan_mix(reliable_checkpoint(measured.select("_pattern", "_size", "_at")))
    return mix.select(measured).select("row", F.explode("used_by")).select("row.*")
