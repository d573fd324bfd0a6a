"""How the tokens of two tokenizers lie over each other in a corpus, and how often each pair does.

1. Texts are cut before single spaces between other characters, where both tokenizers always
   begin a token. Each distinct part is aligned once by the byte offsets of its tokens, and for
   some texts at a time it is written which parts they have and which ids those link.
2. The distinct pairs of ids that overlap get a minimal perfect hash: every pair a number below
   the number of pairs. It is stored with the pairs, so that foreign ones are told apart.
3. Counts are dense vectors indexed by these numbers, one for each group of files, added up in
   a tree.
4. A second pass looks the counts of the written links up. Tables of more than ``SLICE`` pairs
   are used slice by slice, so executors never hold more.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitegrid.llm.components import written
from sitegrid.llm.text import whole_text

SLICE = 8_000_000  # pairs whose counts executors hold at once, at 20 bytes each
CHUNK = 65_536  # counts in a row of a dense vector
TOGETHER = 500  # texts aligned at once
_KEPT_PARTS = 300_000
_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r" (?:(?=\s)|(?<=\s ))")  # a space beside other white space
_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
_ARRAYS = ("parts", "cuts", "sizes", "links")
_STORED = "docs array<struct<doc_id {id}, " + ", ".join(f"{c} bigint" for c in _COLUMNS[1:-1]) + ", groups_sha256 string>>, " + ", ".join(f"{c} binary" for c in _ARRAYS)


def load_tokenizers(spark: SparkSession, byte_level: str, pieces: str) -> Broadcast:
    """Reads a byte-level BPE file (A) and a model of pieces (B), a few megabytes, and sends them to the executors."""
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Aligns the distinct parts of texts, many at once, and keeps them up to a bounded number.

    Part ``i`` has its numbers of A tokens, B tokens and groups in ``totals[:, i]``, its linked
    pairs of ids (A in the upper half) in ``links[ends[i] : ends[i + 1]]`` and its groups in
    ``groups[i]``. Part 0 stands for all that B can't spell again.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level.decode()), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        code, ids = _printed_bytes(), json.loads(byte_level)["model"]["vocab"]
        if not ids.keys() >= code.keys():
            raise ValueError("the byte-level vocabulary lacks single bytes")  # with them it spells every text
        self.size_a = np.zeros(max(ids.values()) + 1, np.int64)
        self.size_a[list(ids.values())] = [len(t) for t in ids]
        piece = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(piece)]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        # Only if no piece goes on with a space after another character do pieces always end there.
        self.apart = not any("▁" in p.lstrip("▁") for p in piece)
        self.names = [f"{i}{end}" for size, ends in ((len(self.size_a), ",|"), (len(piece), ",;\n")) for end in ends for i in range(size)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.totals, self.links, self.ends, self.groups = np.zeros((3, 1), np.int64), np.zeros(0, np.int64), np.zeros(2, np.int64), [""]

    def parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all texts, and where those of each text start and end; none for texts that are empty or not spelt."""
        cut = [self._cut(t) if t else [] for t in texts]
        new = set(chain.from_iterable(cut))
        if len(self.known) > _KEPT_PARTS:
            self.forget()
        if new := new.difference(self.known):
            self._learn(list(new))
        cuts = np.cumsum([0, *map(len, cut)])
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, int(cuts[-1]))
        spelt = np.diff(np.append(0, np.cumsum(which == 0))[cuts]) == 0
        return which[np.repeat(spelt, np.diff(cuts))], np.append(0, np.cumsum(np.diff(cuts) * spelt))

    def _cut(self, text: str) -> list[str]:
        if not self.apart:
            return [text]
        # Without spaces at an end or beside other white space, every space is a cut.
        return _CUT.split(text) if text[0] == " " or text[-1] == " " or _WIDE.search(text) else text.split(" ")

    def _learn(self, new: list[str]) -> None:
        # Parts without white space at their ends can go to A together, as words of one text.
        plain = [p for p in new if p == p.strip()] if self.apart else []
        new = plain + (list(set(new).difference(plain)))
        encoded = self.b.encode(new, num_threads=1)
        b = np.fromiter(chain.from_iterable(encoded), np.int64)
        if b"".join(map(self.bytes_b.__getitem__, b.tolist())) != f" {' '.join(new)}".encode():
            good = [p for p, ids in zip(new, encoded, strict=True) if b"".join(map(self.bytes_b.__getitem__, ids)) == f" {p}".encode()]
            self.known.update(dict.fromkeys(set(new).difference(good), 0))
            if good:
                self._learn(good)
            return
        lines = [" " + " ".join(plain[i : i + 500]) for i in range(0, len(plain), 500)] + [f" {p}" for p in new[len(plain) :]]
        # Line by line, as the library's own record of a token takes far more room than its id.
        a = np.concatenate([np.array(self.a.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int64) for line in lines])
        self._align(a, b, np.cumsum([len(p.encode()) + 1 for p in new]))
        self.known.update(zip(new, range(len(self.groups) - len(new), len(self.groups)), strict=True))

    def _align(self, a: np.ndarray, b: np.ndarray, part_ends: np.ndarray) -> None:
        """Adds parts from the tokens of both sides over the same bytes."""
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Between two ends of any tokens lies one token of each side: a link.
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")  # merges the two in one go
        ends = ends[np.append(ends[:-1] != ends[1:], True)]
        i, j = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        both = ends[(end_a[i] == ends) & (end_b[j] == ends)]  # ends of groups
        upto_a, upto_b = (np.append(0, np.searchsorted(e, both, "right")) for e in (end_a, end_b))
        counts = [np.diff(np.searchsorted(e, part_ends, "right"), prepend=0) for e in (end_a, end_b, both)]
        self.totals = np.append(self.totals, counts, 1)
        self.ends = np.append(self.ends, self.ends[-1] + np.searchsorted(ends, part_ends, "right"))
        self.links = np.append(self.links, a[i] << 32 | b[j])
        # The names of all tokens with what follows each, A before B in every group.
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        last_b = (both[group_b] == end_b).astype(np.int64) + np.isin(end_b, part_ends)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + upto_b[group_a]] = a + len(self.size_a) * (both[group_a] == end_a)
        names[np.arange(len(b)) + upto_a[group_b + 1]] = b + 2 * len(self.size_a) + len(self.size_b) * last_b
        self.groups += "".join(map(self.names.__getitem__, names.tolist())).split("\n")[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _texts(batches: Iterable[pa.RecordBatch], aligner: Aligner) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            yield part, *aligner.parts([t.decode() for t in part.column("text").to_pylist()])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their count, small ones in little room."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _stored(docs: pa.StructArray, arrays: list[bytes | None]) -> pa.RecordBatch:
    """One row for some texts."""
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(docs)], docs), *(pa.array([x], pa.binary()) for x in arrays)], ["docs", *_ARRAYS])


def _aligned(tokenizers: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Some texts a row: all about them but the counts, and what is needed to look these up.

    ``parts`` are the places of the texts' parts among the row's distinct ones, ``cuts`` where
    each text's begin; a distinct part has so many of the ``links`` as ``sizes`` says.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        for batch, which, cuts in _texts(batches, aligner):
            used, sizes = np.bincount(which, minlength=len(aligner.groups)) > 0, np.diff(aligner.ends)
            totals = [pa.array(_per_text(x, which, cuts)) for x in (*aligner.totals, sizes)]
            names, zeros = [*map(aligner.groups.__getitem__, which.tolist())], pa.array(np.zeros(batch.num_rows, np.int64))
            groups = [sha256(";".join(names[i:j]).encode()).hexdigest() if i < j else "" for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            docs = pa.StructArray.from_arrays([batch.column("doc_id"), *totals, zeros, zeros, pa.array(groups, pa.string())], _COLUMNS)
            arrays = np.cumsum(used)[which] - 1, cuts, sizes[used], aligner.links[np.repeat(used, sizes)]
            yield _stored(docs, [*map(_packed, arrays)])

    return run


def _per_text(of_part: np.ndarray, parts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(of_part[parts]))[cuts])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The linked pairs of ids and how often they occur; a pair may have several rows."""
    total = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("parts", "sizes", "links")), strict=True):
            parts, sizes, links = (_unpacked(x.as_py()) for x in row)
            more = pa.table({"pair": links, "n": np.repeat(np.bincount(parts, minlength=len(sizes)), sizes)})
            total = pa.concat_tables([total, more]).group_by("pair", use_threads=False).aggregate([("n", "sum")]).select(["pair", "n_sum"]).rename_columns(["pair", "n"])
            if len(total) > 1_000_000:
                yield from total.to_batches()
                total = total[:0]
    yield from total.to_batches()


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers the distinct ``keys`` from 0 on without gaps.

    Keys that are alone in their place of a level's bitmap stay there, the others go on to the
    next level; a key's number is the count of bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, before, rest = [], 0, keys
        while len(rest):
            size = np.uint64(2 * len(rest))
            place = (_mixed(rest, len(self.levels)) % size).astype(np.int64)
            bits = np.bincount(place, minlength=int(size)) == 1
            packed = np.packbits(bits)
            self.levels.append((size, packed, before + np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)))
            before, rest = before + int(bits.sum()), rest[~bits[place]]
        self.keys = np.empty(len(keys), np.int64)
        self.keys[self._place(keys)] = keys

    def _place(self, keys: np.ndarray) -> np.ndarray:
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, packed, before) in enumerate(self.levels):
            place = (_mixed(keys[open_], level) % size).astype(np.int64)
            byte, bit = packed[place >> 3], place & 7
            here = (byte >> (7 - bit)) & 1 == 1
            out[open_[here]] = before[place[here] >> 3] + np.bitwise_count(byte[here] >> (8 - bit[here]))
            open_ = open_[~here]
        return out

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that were not among those given."""
        out = self._place(keys)
        return np.where((out >= 0) & (np.append(self.keys, 0)[out] == keys), out, -1)


def _dense(table: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The counts of some rows as a vector in the order of the hash, cut into chunks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(table.value.keys), np.int64)
        for batch in batches:
            place = table.value.number(batch.column("pair").to_numpy())
            np.add.at(total, place[place >= 0], batch.column("n").to_numpy()[place >= 0])
        for chunk, at in enumerate(range(0, len(total), CHUNK)):
            if (part := total[at : at + CHUNK]).any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([part], pa.list_(pa.int64()))], ["chunk", "counts"])

    return run


def _added(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in rows:
        for counts in batch.column("counts"):
            total = counts.values.to_numpy() + (0 if total is None else total)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total], pa.list_(pa.int64()))], ["chunk", "counts"])


def summed(pairs: DataFrame, table: Broadcast) -> np.ndarray:
    """The sum of the counts in ``pairs`` for every key of the hash, added up in a tree."""
    form = "chunk bigint, counts array<bigint>"
    vectors = pairs.mapInArrow(_dense(table), form).withColumn("branch", F.spark_partition_id() % 32)
    twigs = vectors.groupBy("chunk", "branch").applyInArrow(_added, form)
    out = np.zeros(len(table.value.keys), np.int64)
    for chunk, counts in twigs.groupBy("chunk").applyInArrow(_added, form).toLocalIterator():
        out[chunk * CHUNK : chunk * CHUNK + len(counts)] = counts
    return out


def _looked_up(table: Broadcast, last: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what a slice of the counts says to each text; the links are kept for the next slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts, best = table.value
        for batch in batches:
            for docs, *arrays in zip(*(batch.column(c) for c in ("docs", *_ARRAYS)), strict=True):
                arrays = [x.as_py() for x in arrays]
                parts, cuts, sizes, links = map(_unpacked, arrays)
                place, ends = hashed.number(links), np.append(0, np.cumsum(sizes))
                columns = docs.values.flatten()
                for k, values in ((-3, best), (-2, counts)):
                    found = np.where(place >= 0, np.append(values, 0)[place], 0)
                    of_part = np.diff(np.append(0, np.cumsum(found))[ends])
                    columns[k] = pa.array(columns[k].to_numpy() + _per_text(of_part, parts, cuts))
                yield _stored(pa.StructArray.from_arrays(columns, _COLUMNS), [None] * len(arrays) if last else arrays)

    return run


def align(docs: DataFrame, tokenizers: Broadcast, id_col: str = "doc_id", text_col: str = "text", most: int = SLICE) -> DataFrame:
    """Tokens of both tokenizers in every text, the groups they form and how common their links are.

    A is read with a space before the text, B adds it itself. Where tokens of both sides end at
    the same byte a group ends. An A and a B token whose bytes overlap are linked; the count of
    a pair of ids says how many links of the corpus join them.

    Columns: ``doc_id``, the numbers ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, ``n_best``
    (links whose count is the highest that their B id has, ties included), ``count_sum`` (over
    the links) and ``groups_sha256``, a digest of the ids in groups as in ``a1,a2|b1;a3|b2``.
    Null and empty texts, and those one side can't spell again, have no tokens: zeros and an
    empty digest, and they count for nothing. Repeated rows and null ids get a row each; other
    columns are not read.
    """
    spark = docs.sparkSession
    plain = docs.select(docs[id_col].alias("doc_id"), whole_text(docs[text_col]).cast("binary").alias("text"))
    form = _STORED.format(id=plain.schema["doc_id"].dataType.simpleString())
    rows = written(plain.mapInArrow(_aligned(tokenizers), form))
    parts = written(rows.select("parts", "sizes", "links").mapInArrow(_counted, "pair bigint, n bigint"))
    distinct = written(parts.select("pair").distinct())
    slices = max(1, -(-distinct.count() // most))
    # All pairs of a B id are in one slice, which then knows the highest count.
    slot = lambda of: F.pmod(F.xxhash64(of.bitwiseAND(0xFFFFFFFF)), F.lit(slices)).alias("slice")
    for i in range(slices):
        keys = distinct.where(slot(F.col("pair")) == i).toArrow()["pair"].to_numpy()
        hashed = PerfectHash(keys)
        sent = spark.sparkContext.broadcast(hashed)
        counts = summed(parts.where(slot(F.col("pair")) == i), sent)
        target = hashed.keys & 0xFFFFFFFF
        highest = np.zeros(int(target.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, target, counts)
        table = spark.sparkContext.broadcast((hashed, counts, (counts == highest[target]).astype(np.int64)))
        rows = rows.mapInArrow(_looked_up(table, i == slices - 1), form)
        rows = rows if i == slices - 1 else written(rows)
    return rows.select(F.inline("docs"))
