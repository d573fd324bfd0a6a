"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is split by the tokenizer's pattern and each piece is encoded by itself. Pieces of
similar length share one padded matrix of ids. In each round every row merges its leftmost
pair of lowest rank; the mask that drops the merged cells also compacts the matrix, and rows
without a pair to merge leave it. Pair ranks come from a hashed table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.llm.text import whole_text

# How the public 50k rank files split text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)
_SLICE = 1_000_000
_BATCH_CHARS = 500_000
_KEPT_PIECES = 300_000


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Rank of the token two neighbouring tokens make, by open addressing on their pair."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[t[:k]] << 32) | ranks[t[k:]]: r
            for t, r in ranks.items()
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        }
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slot(keys)
        while keys.size:
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; the largest integer where the vocabulary has no such token."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], _NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        while open_.size:
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (at >= 0)]
        return found


class ByteBpe:
    """Encodes and decodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_sizes[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.pairs = PairTable(ranks)
        self.split = regex.compile(split)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges a padded matrix (-1 behind each row's end); yields finished rows and their numbers."""
        rows = np.arange(len(ids))
        ranks = np.where(ids[:, 1:] >= 0, self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1), _NONE)
        while len(ids):
            if ids.shape[1] == 1:
                yield rows, ids
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            going = best != _NONE
            if not going.all():
                yield rows[~going], ids[~going]
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
                if not len(ids):
                    return
            n, row = len(ids), np.arange(len(ids))
            ids[row, at] = best
            stays = np.ones(ids.shape, bool)
            stays[row, at + 1] = False
            ids = ids[stays].reshape(n, -1)
            stays = np.ones(ranks.shape, bool)
            stays[row, at] = False
            ranks = ranks[stays].reshape(n, -1)
            for left in (at - 1, at):  # only the merged token's two neighbours get new ranks
                ok = np.flatnonzero((left >= 0) & (left + 1 < ids.shape[1]))
                a, b = ids[ok, left[ok]], ids[ok, left[ok] + 1]
                ranks[ok, left[ok]] = np.where(b >= 0, self.pairs(a, b), _NONE)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merges one long piece: in each round every pair of the lowest rank, from the left.

        Where a merge makes a neighbour pair of a lower rank, that pair is next, so only the
        leftmost merge of the round is done.
        """
        ranks = self.pairs(ids[:-1], ids[1:])
        while len(ids) > 1 and (best := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of overlapping pairs every other one merges
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            merged = np.full(len(at), best, np.int32)
            after = np.where(at + 2 < len(ids), self.pairs(merged, ids[np.minimum(at + 2, len(ids) - 1)]), _NONE)
            joined = np.diff(at, prepend=-9) == 2
            before = np.where(at > 0, self.pairs(np.where(joined, best, ids[np.maximum(at - 1, 0)]).astype(np.int32), merged), _NONE)
            if min(after.min(), before.min()) < best:
                at = at[:1]
            ids[at] = best
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids = ids[stays]
            at = at - np.arange(len(at))
            ranks = ranks[np.delete(np.arange(len(ranks)), at + np.arange(len(at)))]
            for left in (at - 1, at):
                ok = left[(left >= 0) & (left + 1 < len(ids))]
                ranks[ok] = self.pairs(ids[ok], ids[ok + 1])
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each piece has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]  # merged in place, -1 behind each piece's end
        low = 0
        for width in (2, 4, 6, 8, 12, 16, 24, 32, 64):
            mine = np.flatnonzero((sizes > max(low, 1)) & (sizes <= width))
            low = width
            if mine.size:
                cells = np.arange(width) < sizes[mine, None]
                places = starts[mine, None] + np.arange(width)
                matrix = np.full(cells.shape, -1, np.int32)
                matrix[cells] = ids[places[cells]]
                ids[places[cells]] = -1
                for rows, done in self._merge_rows(matrix):
                    used = done >= 0
                    ids[places[rows, : done.shape[1]][used]] = done[used]
        for i in np.flatnonzero(sizes > low):
            own = slice(starts[i], starts[i] + sizes[i])
            done = self._merge_long(ids[own].copy())
            ids[own] = -1
            ids[starts[i] : starts[i] + len(done)] = done
        used = ids >= 0
        upto = np.concatenate([[0], np.cumsum(used)])
        return ids[used], upto[starts + sizes] - upto[starts]

    def _parts(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], list[str]]]:
        """Pieces of about a million characters at a time: the texts, their piece counts, the pieces."""
        owners, counts, pieces, size = [], [], [], 0
        for i, text in enumerate(texts):
            if len(text) > _BATCH_CHARS:
                yield owners, counts, pieces
                owners, counts, pieces, size = [], [], [], 0
                found = (m.group() for m in self.split.finditer(text))
                while part := list(islice(found, _BATCH_CHARS // 4)):
                    yield [i], [len(part)], part
                continue
            own = self.split.findall(text)
            owners.append(i)
            counts.append(len(own))
            pieces += own
            size += len(text)
            if size > _BATCH_CHARS:
                yield owners, counts, pieces
                owners, counts, pieces, size = [], [], [], 0
        yield owners, counts, pieces

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has.

        Every distinct piece is merged once and its ids are kept for the next texts, up to a
        bounded number of pieces.
        """
        ids, totals = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        for owners, counts, pieces in self._parts(texts):
            new = list(set(pieces).difference(self.known))
            if len(self.known) + len(new) > _KEPT_PIECES:
                self._forget()
                new = list(set(pieces))
            if new:
                fresh, sizes = self.encode_pieces([p.encode() for p in new])
                self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
                self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
                self.sizes = np.concatenate([self.sizes, sizes])
                self.flat = np.concatenate([self.flat, fresh])
            at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            sizes = self.sizes[at]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ids.append(self.flat[np.repeat(self.starts[at] - upto[:-1], sizes) + np.arange(upto[-1])])
            counts = np.array(counts, np.int64)
            ends = np.cumsum(counts)
            totals[owners] += upto[ends] - upto[ends - counts]
        return np.concatenate(ids), totals

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for, one token after another."""
        sizes = self.token_sizes[ids]
        upto = np.cumsum(sizes)
        if not len(ids):
            return np.empty(0, np.uint8)
        return self.token_bytes[np.repeat(self.token_starts[ids] - upto + sizes, sizes) + np.arange(upto[-1])]


def _column_from_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids))


def _slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few megabytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum([0 if v is None else v for v in pc.add(pc.fill_null(batch.column(column), 0), 1).to_pylist()])
        cuts = np.flatnonzero(np.diff(ends // _SLICE)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def encode(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text, one row per row of ``docs``.

    ``ranks`` holds the bytes of a rank file, from ``load_ranks``. Null and empty texts have no
    ids. Strings that look like special tokens are ordinary text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in _slices(batches, 2):
            ids, counts = bpe.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), _column_from_lists(ids, counts)], ["doc_id", "ids"])

    text = whole_text(docs[text_col])
    plain = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.length(text).alias("size"))
    return plain.mapInArrow(run, T.StructType([plain.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``ids`` stand for; null where ``ids`` is null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in _slices(batches, 2):
            lists = batch.column(1)
            ids, counts = lists.flatten().to_numpy(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            upto = np.concatenate([[0], np.cumsum(bpe.token_sizes[ids])])
            ends = np.cumsum(counts, dtype=np.int64)
            data, missing = bpe.decode(ids).tobytes(), lists.is_null().to_pylist()
            texts = [None if no else data[a:b] for a, b, no in zip(upto[ends - counts], upto[ends], missing, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    sized = encoded.select("doc_id", "ids", F.size("ids").alias("size"))
    return sized.mapInArrow(run, T.StructType([encoded.schema["doc_id"], encoded.schema["ids"], T.StructField("decoded", T.BinaryType())]))


@lru_cache(maxsize=1)
def _bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(parse_ranks(rank_file.decode().splitlines()))


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Reads a rank file, under two megabytes, and sends it to the executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def digests(encoded: DataFrame) -> DataFrame:
    """Sizes and SHA-256 of the ids (decimal, joined by spaces) and of the decoded bytes."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
