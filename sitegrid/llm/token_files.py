"""Token ids of a corpus as compact files, in the order of the documents' ids.

The files are a Parquet dataset of coded blocks. A block holds up to 4,096 ids, is coded from
scratch (see ``id_coder``) and carries a checksum, so any block can be read, or found broken,
without the others. Columns: ``shard`` and ``block`` give the order; ``doc_ids`` and
``doc_sizes`` name the documents that begin in the block; ``n_ids``, ``crc32`` and ``data``
are the coded ids. Documents run on from block to block within a shard.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from sitegrid.llm import id_coder
from sitegrid.llm.text import whole_text

_TOGETHER = 1024  # blocks coded in step
_KEPT_WORDS = 400_000
_WORDS_A_CALL = 200
_TEXT_TOGETHER = 8_000_000  # bytes
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_MARKS = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"  # only marks, digits and letters that have one form in Unicode
_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_AS_BYTES = str.maketrans({c: pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in _LETTERS})
_FILE = "shard int, block int, doc_ids array<bigint>, doc_sizes array<bigint>, n_ids int, crc32 bigint, data binary"
_READ = "doc_id bigint, shard int, place bigint, n_tokens bigint, ids binary"


class WordTokenizer:
    """Ids of whole texts by a tokenizer that treats words between white space by themselves.

    A distinct word is encoded once by the library; the first ones are kept, up to a bounded number.
    With ``folds``, words are taken without regard to case, and marks at their ends by themselves.
    """

    def __init__(self, tokenizer: Tokenizer, folds: bool = False):
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer, self.folds = tokenizer, folds
        self.words, self.lists = pa.array([], pa.string()), pa.array([], pa.large_list(pa.uint32()))

    def _parts(self, words: pa.StringArray) -> pa.StringArray:
        """Two parts of each word: all up to its last letter or digit, and the marks behind."""
        ends = np.cumsum(np.append(0, pc.binary_length(words).to_numpy()), dtype=np.int64)
        plain = pc.match_substring_regex(words, _PLAIN) if self.folds else pa.array(np.zeros(len(words), bool))
        marks = pc.subtract(pc.binary_length(words), pc.binary_length(pc.ascii_rtrim(words, characters=_MARKS)))
        cuts = ends[1:] - np.where(plain, marks, 0)
        offsets = np.append(0, np.stack([cuts, ends[1:]], 1)).astype(np.int32)
        data = words.cast(pa.binary()).buffers()[2]
        first = words.offset and int(np.frombuffer(words.buffers()[1], np.int32)[words.offset])
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(offsets + np.int32(first)), data)
        return pc.if_else(pa.array(np.repeat(plain, 2)), pc.ascii_lower(parts), parts)

    def _encoded(self, words: pa.StringArray) -> pa.LargeListArray:
        """The ids of each word. Where case is ignored, words of plain letters need no preparation and go to the model itself."""
        if not self.folds:
            return self._in_lines(words)
        plain = pc.match_substring_regex(words, f"^[a-z{_LETTERS}]+$")
        text = "\n".join(words.filter(plain).to_pylist()).translate(_AS_BYTES)
        found = list(map(self.tokenizer.model.tokenize, text.split("\n") if text else []))
        ends = np.cumsum([0, *map(len, found)])
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(found)), np.uint32, ends[-1])
        both = pa.concat_arrays([pa.LargeListArray.from_arrays(ends, pa.array(ids)), self._in_lines(words.filter(pc.invert(plain)))])
        first = plain.to_numpy(zero_copy_only=False)
        return both.take(pa.array(np.where(first, np.cumsum(first) - 1, len(found) + np.cumsum(~first) - 1)))

    def _in_lines(self, words: pa.StringArray) -> pa.LargeListArray:
        """The ids of each word, which the library gets in lines of many words."""
        cuts = np.append(np.arange(0, len(words), _WORDS_A_CALL), len(words))
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words), " ")
        ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1, dtype=np.int64)
        ids, starts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for line, before in zip(lines.to_pylist(), np.append(0, ends)[cuts[:-1]].tolist(), strict=True):
            found = self.tokenizer.encode([line], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            starts.append(np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2] + before)
        upto = np.searchsorted(np.concatenate(starts), ends)
        return pa.LargeListArray.from_arrays(np.append(0, upto), pa.array(np.concatenate(ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.flatten().dictionary_encode()
        parts = self._parts(coded.dictionary).dictionary_encode()
        place = pc.index_in(parts.dictionary, value_set=self.words)
        new = parts.dictionary.filter(place.is_null())
        lists = pa.concat_arrays([self.lists, self._encoded(new)])
        place = pc.replace_with_mask(place, place.is_null(), pa.array(np.arange(len(self.words), len(lists)), pa.int32()))
        mine = lists.take(place.take(parts.indices))
        self.words, self.lists = pa.concat_arrays([self.words, new])[:_KEPT_WORDS], lists[:_KEPT_WORDS]
        ends = np.append(0, np.cumsum(pc.list_value_length(mine).to_numpy()))[::2]
        places = coded.indices.to_numpy()
        upto = np.append(0, np.cumsum(np.diff(ends)[places]))[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.LargeListArray.from_arrays(ends, mine.flatten()).take(coded.indices).flatten().to_numpy(), np.diff(upto)


def _folds(file: str) -> bool:
    """Whether a tokenizer file ignores case and never joins marks to the letters or digits before them."""
    form = json.loads(file)
    steps, cuts = (form["normalizer"] or {}).get("normalizers", []), (form["pre_tokenizer"] or {}).get("pretokenizers", [])
    patterns = [s.get("pattern") for s in (*steps[1:2], *cuts[:1])]
    return [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and patterns == [{"Regex": r"\s+"}, {"Regex": _SPLIT}]


@lru_cache(maxsize=1)
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(Tokenizer.from_str(file), _folds(file))


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Reads a tokenizer file, a few megabytes at most, and sends it to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows with some megabytes of text at a time; a longer text stands alone."""
    ends, at = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()), 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _TEXT_TOGETHER, side="right")))
        yield batch.slice(at, upto - at)
        at = upto


def _coded(tokenizer: Broadcast, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = id_coder.BLOCK

    def rows(shard: int, first: int, blocks: list[np.ndarray], docs: list[tuple[int, int, int]]) -> pa.RecordBatch:
        data = id_coder.encode(blocks)
        mine = [([], []) for _ in blocks]
        for doc_id, start, n in docs:
            mine[start // size - first][0].append(doc_id)
            mine[start // size - first][1].append(n)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([shard] * len(blocks), pa.int32()), pa.array(range(first, first + len(blocks)), pa.int32()),
                pa.array([m[0] for m in mine], pa.list_(pa.int64())), pa.array([m[1] for m in mine], pa.list_(pa.int64())),
                pa.array([len(b) for b in blocks], pa.int32()), pa.array([zlib.crc32(d) for d in data], pa.int64()), pa.array(data, pa.binary()),
            ],
            ["shard", "block", "doc_ids", "doc_sizes", "n_ids", "crc32", "data"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shard, first, held, docs, count, total = _tokenizer(tokenizer.value), 0, 0, [], [], 0, 0
        for batch in chain.from_iterable(map(_slices, batches)):
            shard = batch.column("shard")[0].as_py()
            ids, sizes = known.encode(batch.column("text"))
            held.append(np.insert(ids, np.cumsum(sizes), end_id))
            sizes = sizes + 1
            docs += zip(batch.column("doc_id").to_pylist(), (total + np.cumsum(sizes) - sizes).tolist(), sizes.tolist(), strict=True)
            total, count = total + len(held[-1]), count + len(held[-1])
            while count >= _TOGETHER * size:
                flat = np.concatenate(held)
                cut = flat[: _TOGETHER * size]
                upto = (first + _TOGETHER) * size
                yield rows(shard, first, np.split(cut, _TOGETHER), [d for d in docs if d[1] < upto])
                first, held, docs = first + _TOGETHER, [flat[len(cut) :]], [d for d in docs if d[1] >= upto]
                count -= len(cut)
        if count:
            flat = np.concatenate(held)
            yield rows(shard, first, [flat[i : i + size] for i in range(0, len(flat), size)], docs)

    return run


def write(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the ids of every whole text, ``end_id`` behind each, in ascending order of the documents' ids.

    Null texts are empty. Rows that repeat an id follow each other by text; null ids come
    first. Other columns of ``docs`` are not read.
    """
    plain = docs.select(docs[id_col].cast("bigint").alias("doc_id"), whole_text(docs[text_col]).alias("text"))
    ordered = plain.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(_coded(tokenizer, end_id), _FILE).write.parquet(path)


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents from blocks in order; a document may run over many blocks."""
    waiting: list[tuple[int, int]] = []
    parts: list[np.ndarray] = []
    shard, place, have = None, 0, 0

    def flush(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        nonlocal waiting, parts, shard, place, have
        for r in rows:
            if zlib.crc32(r["data"]) != r["crc32"]:
                raise ValueError(f"block {r['block']} of shard {r['shard']} is damaged")
        out = []
        for r, ids in zip(rows, id_coder.decode([r["data"] for r in rows], np.array([r["n_ids"] for r in rows], np.int64)), strict=True):
            if r["shard"] != shard:
                shard, place, have, waiting, parts = r["shard"], 0, 0, [], []
            waiting += zip(r["doc_ids"], r["doc_sizes"], strict=True)
            parts.append(ids)
            have += len(ids)
            if waiting and have >= waiting[0][1]:
                flat, at, done = np.concatenate(parts).astype("<u4"), 0, 0
                while done < len(waiting) and at + waiting[done][1] <= have:
                    doc_id, n = waiting[done]
                    out.append((doc_id, shard, place, n, flat[at : at + n].tobytes()))
                    at, place, done = at + n, place + n, done + 1
                waiting, parts, have = waiting[done:], [flat[at:]], have - at
        if out:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["doc_id", "shard", "place", "n_tokens", "ids"])

    held: list[dict] = []
    for batch in batches:
        held += batch.to_pylist()
        while len(held) >= _TOGETHER:
            yield from flush(held[:_TOGETHER])
            held = held[_TOGETHER:]
    if held:
        yield from flush(held)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers. A block that does not match its checksum raises an error.
    """
    blocks = spark.read.schema(_FILE).parquet(path)
    docs = blocks.repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(_decoded, _READ)
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per shard
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return docs.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
