"""Aligned tokens against whole texts encoded by both libraries and compared token by token."""

import hashlib
import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from conftest import data_dir
from sitegrid.llm import alignment, jobs

from .conftest import ROWS


def spans(spelt):
    ends = np.cumsum([len(x) for x in spelt]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def expected(rows):
    file = jobs.tokenizer_file("byte_bpe_50k.json")
    a, b = Tokenizer.from_file(file), SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    visible = alignment._printed_bytes()
    with open(file, encoding="utf-8") as f:
        spell = {i: bytes(visible[c] for c in t) for t, i in json.load(f)["model"]["vocab"].items()}
    docs, times = [], Counter()
    for name, text in rows:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        spelt_a = [spell[i] for i in ids_a]
        spelt_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        links, groups = [], []
        if text and b"".join(spelt_a) == (" " + text).encode() == b"".join(spelt_b):
            over_a, over_b = spans(spelt_a), spans(spelt_b)
            cuts = [0, *sorted({e for _, e in over_a} & {e for _, e in over_b})]
            for low, high in zip(cuts, cuts[1:], strict=False):
                x = [(i, s) for i, s in zip(ids_a, over_a, strict=True) if low <= s[0] < high]
                y = [(i, s) for i, s in zip(ids_b, over_b, strict=True) if low <= s[0] < high]
                groups.append(",".join(str(i) for i, _ in x) + "|" + ",".join(str(i) for i, _ in y))
                links += [(i, j) for i, s in x for j, t in y if s[0] < t[1] and t[0] < s[1]]
        times.update(links)
        docs.append((name, len(ids_a) if groups else 0, len(ids_b) if groups else 0, groups, links))
    highest = {}
    for (_, j), n in times.items():
        highest[j] = max(n, highest.get(j, 0))
    digest = lambda g: hashlib.sha256(";".join(g).encode()).hexdigest() if g else ""
    return Counter(
        (name, n_a, n_b, len(g), len(ls), sum(times[x] == highest[x[1]] for x in ls), sum(times[x] for x in ls), digest(g)) for name, n_a, n_b, g, ls in docs
    )


@pytest.mark.parametrize("most", [alignment.SLICE, 20])
def test_odd_texts(spark, docs, nothing, most):
    more = [
        (30, "a▁b c"), (31, "  two  spaces \n\n and <s> </s> <0x41> lines\t"), (32, "<|endoftext|> it's we'll"), (33, " x 　y \x1c z\x85 a"),
        (34, "नमस्ते \U0001f600\U0001f680 é \x00"), (35, "word " * 3000), (36, " "),
    ]
    table = docs.select("doc_id", "text", "score").unionByName(spark.createDataFrame([(*r, "x") for r in more], "doc_id bigint, text string, score string"))
    files = alignment.load_tokenizers(spark, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model"))
    assert Counter(map(tuple, alignment.align(table, files, most=most).collect())) == expected([r[:2] for r in ROWS] + more)
    assert alignment.align(nothing, files, most=most).count() == 0


def test_whole_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, jobs.aligned_tokens(spark, data_dir("sf0.001")).collect())) == expected(rows)


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(4).integers(0, 2**62, 50_000))
    table = alignment.PerfectHash(keys[::2])
    assert sorted(table.number(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert (table.number(keys[1::2]) == -1).all()
    assert (alignment.PerfectHash(keys[:0]).number(keys[:5]) == -1).all()


def test_counts_are_looked_up_without_aligning_again(spark, monkeypatch):
    seen, align = [], alignment.Aligner._align
    monkeypatch.setattr(alignment.Aligner, "_align", lambda self, *tokens: (seen.append(1), align(self, *tokens)))
    files = alignment.load_tokenizers(spark, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model"))
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, None], "text": [b"a maple, a maple", b""]})
    stored = list(alignment._aligned(files)([texts]))
    calls = len(seen)
    pairs = pa.Table.from_batches(alignment._counted(stored))
    table = alignment.PerfectHash(np.unique(pairs["pair"].to_numpy()))
    ones = np.ones(len(pairs), np.int64)
    (found,) = alignment._looked_up(type("Sent", (), {"value": (table, ones, ones)}), True)(stored)
    docs = found.column("docs")[0].as_py()
    assert [(d["doc_id"], d["n_links"] > 0, d["count_sum"] == d["n_links"]) for d in docs] == [(1, True, True), (None, False, True)]
    assert sum(pairs["n"].to_pylist()) == docs[0]["n_links"] and len(seen) == calls == 1
