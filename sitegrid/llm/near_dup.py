"""Near-duplicate documents: a Jaccard join of word shingles by grouped prefixes.

1. Every text becomes the set of its five-word shingles, as hashes.
2. The shingles of all documents are dealt by hash; where two documents hold the same one, it
   is kept with its number of documents. A document most of whose shingles nobody shares can
   have no partner and is done.
3. The others order their shingles rarest first. Two documents that are similar enough share
   one of the first few, their prefix. Documents with the same prefix and size form a group,
   and only groups are matched. A small bitmap of each set bounds how alike two documents can
   be, so most that merely share a passage are never paired.
4. Members of matched groups are verified by their whole shared sets. Groups are first
   matched with a few leaders; what that already connects needs no further comparison, so a
   family of thousands of near copies costs no product of its members. All pairs between
   different components follow, none is skipped.

Hashes have 48 bits. A clash can make a shingle look shared, which costs time only; for it to
count as common to two documents, both must hold the two clashing shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.components import components, moved, written
from sitegrid.llm.text import ascii_lower, bind, whole_text, words

BUCKET_BYTES = 8_000_000  # text per bucket of shingles
MARKS = 8  # 64-bit words of a text's parity bitmap
_NULL_ID = -(2**63)


def shingles(text: Column, size: int = 5) -> Column:
    """Hashes of the distinct runs of ``size`` words; of the whole sequence if it is shorter."""

    def of(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        short = F.when(F.size(w) > 0, F.array(F.shiftrightunsigned(F.xxhash64(w), 16))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) < size, short).otherwise(F.array_distinct(F.transform(runs, lambda h: F.shiftrightunsigned(h, 16))))

    return bind(words(ascii_lower(whole_text(text))), of)


def _pack(values: np.ndarray, width: int) -> bytes:
    """Integers byte by byte, all first bytes first: like bytes stand together and compress."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(parts: Iterable[bytes], width: int) -> np.ndarray:
    out = []
    for part in parts:
        cells = np.zeros((len(part) // width, 8), np.uint8)
        cells[:, :width] = np.frombuffer(part, np.uint8).reshape(width, -1).T
        out.append(cells.view("<i8").ravel())
    return np.concatenate(out) if out else np.empty(0, np.int64)


_PACKED = "bucket int, refs binary, hashes binary, counts binary, ids binary, sizes binary"


def _row(bucket: int, **columns: bytes) -> dict:
    return {"bucket": bucket, **dict.fromkeys(("refs", "hashes", "counts", "ids", "sizes")), **columns}


def _rows(rows: list[dict]) -> pa.RecordBatch:
    binary = pa.binary()
    return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), *[(c, binary) for c in ("refs", "hashes", "counts", "ids", "sizes")]]))


def _by_key(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else []
    for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(keys[a]), slice(a, b)


def _ref_bucket(refs: np.ndarray, buckets: int) -> np.ndarray:
    return ((refs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets


def _deal(buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs shingles by bucket of their hash, a few million at a time, and sizes by bucket of their document."""

    def flush(refs: list, ids: list, sizes: list, hashes: list) -> pa.RecordBatch:
        ref, size = np.concatenate(refs), np.concatenate(sizes)
        every, owner = np.concatenate(hashes), np.repeat(ref, size)
        width = -(-(2**48) // buckets)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        rows = [_row(k, refs=_pack(owner[s], 8), hashes=_pack(every[s], 6)) for k, s in _by_key(every // width)]
        ident, to = np.concatenate(ids), _ref_bucket(ref, buckets)
        order = np.argsort(to, kind="stable")
        rows += [_row(k, refs=_pack(ref[o], 8), ids=_pack(ident[o], 8), sizes=_pack(size[o], 8)) for k, s in _by_key(to[order]) for o in [order[s]]]
        return _rows(rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = ([], [], [], []), 0
        for batch in batches:
            lists = batch.column("shingles")
            new = (batch.column("ref").to_numpy(), batch.column("id").to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64), lists.flatten().to_numpy())
            for mine, values in zip(held, new, strict=True):
                mine.append(values)
            count += len(new[3]) + len(new[0])
            if count > 1_500_000:
                yield flush(*held)
                held, count = ([], [], [], []), 0
        if count:
            yield flush(*held)

    return run


def _shared(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Of one bucket of shingles, those in two documents or more, dealt by document."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        passed = [r for r in rows if r["hashes"] is None]
        held = [r for r in rows if r["hashes"] is not None]
        hashes, refs = _unpack((r["hashes"] for r in held), 6), _unpack((r["refs"] for r in held), 8)
        order = np.lexsort((refs, hashes))
        hashes, refs = hashes[order], refs[order]
        first = np.flatnonzero(np.diff(hashes, prepend=-1) | np.diff(refs, prepend=0))  # rows may repeat
        if len(hashes) and (not len(first) or first[0]):
            first = np.concatenate([[0], first])
        hashes, refs = hashes[first], refs[first]
        starts = np.flatnonzero(np.diff(hashes, prepend=-1))
        count = np.diff(starts, append=len(hashes))
        counts = np.repeat(count, count)
        keep = counts > 1
        hashes, refs, counts = hashes[keep], refs[keep], counts[keep]
        to = _ref_bucket(refs, buckets)
        order = np.argsort(to, kind="stable")
        out = [_row(k, refs=_pack(refs[o], 8), hashes=_pack(hashes[o], 6), counts=_pack(counts[o], 5)) for k, s in _by_key(to[order]) for o in [order[s]]]
        return pa.Table.from_batches([_rows(passed + out)])

    return run


_PREFIXED = "id bigint, size bigint, text bigint, shared array<bigint>, prefix array<bigint>, alone int, family bigint, marks array<bigint>"


def _marks(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the sets ``hashes[begin:end]``, one row each.

    Every shingle flips one bit, so two bitmaps differ in no more bits than their sets do in
    shingles.
    """
    bits, word = np.left_shift(np.uint64(1), (hashes & 63).astype(np.uint64)), (hashes >> 6) % MARKS
    out = np.empty((len(begin), MARKS), np.int64)
    for k in range(MARKS):
        upto = np.bitwise_xor.accumulate(np.concatenate([np.zeros(1, np.uint64), np.where(word == k, bits, np.uint64(0))]))
        out[:, k] = (upto[begin] ^ upto[end]).view(np.int64)
    return out


def _digest(values: np.ndarray, *more: int) -> int:
    return int.from_bytes(blake2b(values.tobytes() + repr(more).encode(), digest_size=8).digest(), "little", signed=True)


def _prefixes(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Puts each document's shared shingles in order and cuts its prefix; null without possible partners."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sizes = [r for r in rows if r["sizes"] is not None]
        held = [r for r in rows if r["counts"] is not None]
        ref, ident, size = (_unpack((r[c] for r in sizes), 8) for c in ("refs", "ids", "sizes"))
        refs, hashes, counts = (_unpack((r[c] for r in held), w) for c, w in (("refs", 8), ("hashes", 6), ("counts", 5)))
        order = np.lexsort((hashes, counts, refs))
        refs, hashes = refs[order], hashes[order]
        begin, end = np.searchsorted(refs, ref), np.searchsorted(refs, ref, side="right")
        need = -(-percent * size // 100)
        alone = size - (end - begin)  # shingles nobody shares stand first in the order
        take = np.where(size > 0, size - need + 1 - alone, 0)
        able = take > 0
        lists = lambda ends: [hashes[a:b] if t else None for a, b, t in zip(begin, ends, able, strict=True)]
        shared, prefix = lists(end), lists(begin + take)
        # Texts with equal sets get one number; a shingle of their own tells all others apart.
        text = [_digest(x) if x is not None and len(x) == n else r for x, n, r in zip(shared, size, ref, strict=True)]
        out = {"id": pa.array(ident, mask=ident == _NULL_ID), "size": size, "text": pa.array(text, pa.int64())}
        out["shared"], out["prefix"] = pa.array(shared, pa.list_(pa.int64())), pa.array(prefix, pa.list_(pa.int64()))
        out["alone"] = pa.array(alone.astype(np.int32))
        out["family"] = pa.array([None if x is None else _digest(x, n) for x, n in zip(prefix, size, strict=True)], pa.int64())
        places = pa.array(np.arange(len(ref) + 1, dtype=np.int32) * MARKS)
        out["marks"] = pa.ListArray.from_arrays(places, pa.array(_marks(hashes, begin, np.where(able, end, begin)).ravel()))
        return pa.table(out)

    return run


def _prefixed(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """One row per row of ``docs`` with the size of its set and a number for its ``text``.

    Where partners are possible, also its ``shared`` shingles, rarest first, their ``prefix``
    and ``family``, a number for documents of the same prefix and size.
    """
    ids, text = docs[id_col].cast("bigint"), whole_text(docs[text_col])
    repeated = docs.groupBy(ids.alias("id")).agg(F.count("*").alias("n")).where("n > 1 OR id IS NULL")
    # An id that names one row stands for it; otherwise id and text do.
    ref = ids if repeated.isEmpty() else F.xxhash64(ids, text)
    volume = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, ceil(volume / BUCKET_BYTES))
    sets = docs.select(ref.alias("ref"), F.coalesce(ids, F.lit(_NULL_ID)).alias("id"), shingles(text).alias("shingles"))
    dealt = sets.mapInArrow(_deal(buckets), _PACKED)
    shared = dealt.groupBy("bucket").applyInArrow(_shared(buckets), _PACKED)
    return shared.groupBy("bucket").applyInArrow(_prefixes(percent), _PREFIXED)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs ``a``, ``b``, those that are similar enough."""
    side = lambda x: sets.select(F.col("text").alias(x), F.col("size").alias(f"{x}_size"), F.col("shared").alias(f"{x}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.col("a_size") + F.col("b_size") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")


POSTING = ("text", "part", "size", "pos", "alone", "marks")  # what stands under a prefix shingle


def _candidates(a: DataFrame, b: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts with a common prefix shingle that may be similar, and ``n``, how many they have.

    Their sizes must allow it, and what stands from the common shingle on must suffice: it does
    at the first one of every similar pair. Nor may their sets differ in too many shingles: in
    all that only one document holds, and in one at least for each bit their bitmaps differ in.
    """
    side = lambda df, x: df.select("hash", *[F.col(c).alias(f"{x}_{c}") for c in POSTING])
    need = F.ceil(percent * (F.col("a_size") + F.col("b_size")) / (100.0 + percent) - 1e-6)
    rest = F.least(F.col("a_size") - F.col("a_pos"), F.col("b_size") - F.col("b_pos"))
    apart = F.col("a_alone") + F.col("b_alone")
    for k in range(MARKS):
        apart += F.bit_count(F.get("a_marks", F.lit(k)).bitwiseXOR(F.get("b_marks", F.lit(k))))
    alike = (rest >= need) & (apart <= F.col("a_size") + F.col("b_size") - 2 * need)
    pairs = side(a, "a").join(side(b, "b"), "hash").where((F.col("a_part") != F.col("b_part")) & alike)
    return pairs.groupBy(F.col("a_text").alias("a"), F.col("b_text").alias("b")).agg(F.count("*").alias("n"))


def _with_leaders(open_: DataFrame, percent: int, turn: int = 0, leaders: int = 4) -> DataFrame:
    """Each text with a few texts that lead the postings it stands in."""
    who = F.struct(*POSTING)
    drawn = [F.min_by(who, F.xxhash64(F.lit(turn * leaders + k), "text")) for k in range(leaders)]
    leading = open_.groupBy("hash").agg(F.array_distinct(F.array(*drawn)).alias("who")).select("hash", F.explode("who").alias("who")).select("hash", "who.*")
    met = _candidates(open_, leading, percent)
    best = met.groupBy("a").agg(F.max(F.struct("n", "b")).alias("most"), F.min_by("b", F.xxhash64("b")).alias("x"), F.max_by("b", F.xxhash64("b")).alias("y"))
    return best.select("a", F.explode(F.array_distinct(F.array("most.b", "x", "y"))).alias("b"))


def _still_open(postings: DataFrame, near: DataFrame) -> DataFrame:
    """The postings that hold texts of different parts, with ``part`` as ``near`` has it."""
    placed = moved(postings.withColumn("part", F.col("text")), near, "part")
    parted = placed.groupBy("hash").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("hash")
    return placed.join(parted, "hash").select("hash", *POSTING)


def _grouped(sets: DataFrame, percent: int) -> list[DataFrame]:
    """Where texts go, in two moves, so that texts end up together when similarities connect them."""
    families = sets.groupBy("family").agg(F.min(F.struct("text", "size", "prefix", "alone")).alias("head"), F.count("*").alias("members"))
    entries = families.select("family", "members", "head.size", "head.alone", F.posexplode("head.prefix").alias("pos", "hash"))
    busy = entries.groupBy("hash").agg(F.sum("members").alias("n")).where("n > 1").select("hash")
    postings = entries.join(busy, "hash").select("hash", "family", "size", "alone", (F.col("pos") + F.col("alone")).alias("pos"))
    open_ = written(postings.join(sets.select("family", "text", "marks"), "family").withColumn("part", F.col("text")).select("hash", *POSTING))
    near = written(components(_verified(_with_leaders(open_, percent), sets, percent)))
    # All pairs of texts that are still in different components.
    open_ = written(_still_open(open_, near))
    pairs = _verified(_candidates(open_, open_, percent).where("a < b").select("a", "b"), sets, percent)
    return [near, components(moved(moved(pairs, near, "a"), near, "b"))]


def similar_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of near duplicates of every document: one row per row of ``docs``.

    Two documents link when their shingle sets have a Jaccard similarity of ``percent`` or
    more. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach, its own included. Null and empty texts have no shingles and link with nothing. Rows
    that repeat an id are documents of their own; a null id never names a component, so it is
    null where no row of the component has an id. Other columns of ``docs`` are not read.
    """
    rows = written(_prefixed(docs, id_col, text_col, percent))
    sets = rows.where("prefix IS NOT NULL").dropDuplicates(["text"]).select("text", "size", "shared", "prefix", "alone", "family", "marks")
    labelled = rows.select("id", "size", F.col("text").alias("label"))
    for move in _grouped(sets, percent):
        labelled = moved(labelled, move, "label")
    smallest = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "label").select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id")


def survivors(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, one of each group of near duplicates.

    The row with the smallest id stays, one without an id only where no row of its group has
    one. Rows are told apart even if they repeat an id or have none.
    """
    repeated = docs.groupBy(docs[id_col].alias("id")).agg(F.count("*").alias("n")).where("n > 1 OR id IS NULL")
    rows, key = docs, id_col
    if not repeated.isEmpty():
        # A number in the order of the ids names each row; it is written, so it stays the same.
        key = "_row"
        rows = written(docs.orderBy(docs[id_col].asc_nulls_last(), F.xxhash64(docs[text_col])).withColumn(key, F.monotonically_increasing_id()))
    groups = similar_groups(rows, percent, key, text_col)
    rest = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return rows.join(rest, rows[key] == rest["_dropped"], "left_anti").select(*docs.columns)
