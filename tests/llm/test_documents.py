"""Operators on documents against brute-force versions, on small odd tables and whole samples."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from sitegrid.llm import byte_bpe, exact_dedup, jobs, mixing, near_dup, quality

from .conftest import BASE, ROWS, SPACE, words


def expected_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[SPACE.sub(" ", text or "")].append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        seen = set()
        for i in ids:
            out.append((i, keep, len(ids), i == keep and i not in seen, hashlib.sha256(text.encode()).hexdigest()))
            seen.add(i)
    return Counter(out)


def test_exact_copies(docs, nothing):
    assert Counter(map(tuple, exact_dedup.deduplicate(docs).collect())) == expected_copies([r[:2] for r in ROWS])
    assert exact_dedup.deduplicate(nothing).count() == 0


def test_ambiguous_fingerprints_are_told_apart(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_fingerprint", lambda chunk: exact_dedup.F.length(chunk).cast("bigint"))
    assert Counter(map(tuple, exact_dedup.deduplicate(docs).collect())) == expected_copies([r[:2] for r in ROWS])


def test_survivors_keep_their_columns(docs):
    kept = exact_dedup.survivors(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({SPACE.sub(" ", t or "") for _, t, _, _ in ROWS})


def measures(text):
    w = words(text)
    runs = Counter(zip(w, w[1:], w[2:], strict=False))
    covered = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(docs, nothing):
    found = quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter((i, *measures(t)) for i, t, _, _ in ROWS)
    assert not quality.judge(docs.where("text IS NULL")).first()["kept"]
    assert quality.judge(nothing).count() == 0


def linked(sets, percent=80):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    return [root(i) for i in range(len(sets))]


def shingle_set(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def expected_groups(rows):
    sets = [shingle_set(t) for _, t in rows]
    roots = linked(sets)
    low = {r: min((i for (i, _), x in zip(rows, roots, strict=True) if x == r and i is not None), default=None) for r in roots}
    return Counter((i, len(s), low[r]) for (i, _), s, r in zip(rows, sets, roots, strict=True))


def test_near_copies(docs, nothing):
    assert Counter(map(tuple, near_dup.similar_groups(docs).collect())) == expected_groups([r[:2] for r in ROWS])
    assert near_dup.similar_groups(nothing).count() == 0


def test_near_copies_of_one_family(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(f"v{i}" if k == i % 60 else w for k, w in enumerate(base))) for i in range(150)]
    rows += [(200 + i, " ".join(base[: 40 + i])) for i in range(20)]
    found = near_dup.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, found.collect())) == expected_groups(rows)


def test_near_copies_go_row_by_row(spark):
    clean = "nothing in this sentence is said anywhere else in the table"
    # Made up for the test: one id names a near copy and a clean text, near copies without an id, a full repeat.
    rows = [(7, BASE), (8, BASE + "again"), (8, clean), (None, BASE + "more"), (None, "no id but a text of its own"), (9, "said twice by one id"), (9, "said twice by one id")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, table, "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[2], rows[4], rows[5]])
    unique = table.where("doc_id = 7 OR text LIKE '%again'")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, unique, "").collect()] == [7]


def test_mix_meets_targets(spark, nothing):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", None, "d"][i % 4]) for i in range(800)] + [(900, None, "a"), (901, "", "e")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix_report(table).collect()
    source, taken = {i: s for i, _, s in rows}, Counter()
    assert len(found) == len(rows)
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] += r["taken"]
    for r in found:
        assert abs(taken[source[r["doc_id"]]] - r["target"]) <= 0.01 * r["target"] + 1
    assert sorted(map(str, mixing.mix_report(table.repartition(5)).collect())) == sorted(map(str, found))
    assert mixing.mix_report(nothing).count() == 0
    assert mixing.mixed(table).count() == sum(r["taken"] // r["size"] for r in found if r["size"])


def test_one_long_text_among_short_ones(spark):
    rows = [(0, "w " * 30_000, "a")] + [(i, "w " * 10, "a") for i in range(1, 6000)]
    found = mixing.mix_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert abs(sum(r["taken"] for r in found) - found[0]["target"]) <= 10 and all(r["taken"] <= 2 * r["size"] for r in found)


def test_stages_keep_columns_of_any_name(spark, docs):
    names = ["score", "cuts", "_at", "_size", "_pattern", "used_by", "row"]
    table = docs.select("doc_id", "text", "lang", "source", *(F.col("doc_id").cast("string").alias(n) for n in names)).where("doc_id is not null")
    labels = data_dir("sf0.001")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.mix_sources):
        kept = stage(spark, table, labels)
        assert kept.columns == table.columns and kept.count()
        assert all(r[n] == str(r["doc_id"]) for r in kept.collect() for n in names)


def test_mix_of_overlapping_sources(spark):
    table = spark.createDataFrame([(i, "w " * 10, ["a"] if i % 4 else ["a", "b"]) for i in range(400)], "doc_id bigint, text string, s array<string>")
    sized = mixing.sized(table, table["s"])
    quotas = lambda sizes: [mixing.Quota(s, n, 1500.0) for s, n in sizes.items()]
    used = Counter(s for r in mixing.plan_mix(sized, quotas).select(sized).collect() for s in r["used_by"])
    assert abs(used["a"] - 150) <= 1 and abs(used["b"] - 150) <= 1


def test_targets_by_hand():
    found = {q.source: q.target for q in mixing.shared_targets({"b": 100, "a": 100, None: 100})}
    assert found == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})


def test_byte_bpe_equals_library(spark, docs, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as f:
        table = byte_bpe.parse_ranks(f)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    texts = [t or "" for _, t, _, _ in ROWS] + ["ab" * 900, "don't  stop\n\n now", "日本語 " * 40, "é" * 300, "=-" * 500, "x " * 600_000]
    ids, counts = byte_bpe.ByteBpe(table).encode(texts)
    assert ids.tolist() == [i for t in texts for i in library.encode_ordinary(t)]
    assert counts.tolist() == [len(library.encode_ordinary(t)) for t in texts]
    ranks = byte_bpe.load_ranks(spark, path)
    back = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert Counter((r["doc_id"], bytes(r["decoded"]).decode()) for r in back) == Counter((i, t or "") for i, t, _, _ in ROWS)
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_jobs_cover_whole_tables(spark):
    folder = data_dir("odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.exact_duplicates, jobs.quality_verdicts, jobs.mixed_sources, jobs.near_duplicates, jobs.byte_bpe_tokens, jobs.toxicity_scores, jobs.document_languages, jobs.written_tokens):
        assert job(spark, folder).count() == n, job.__name__


def test_bitmaps_never_differ_in_more_bits_than_their_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**48, n)) for n in (0, 1, 40, 700)]
    sets.append(np.concatenate([sets[3][:600], sets[2]]))
    ends = np.cumsum([len(s) for s in sets])
    marks = near_dup._marks(np.concatenate(sets), ends - [len(s) for s in sets], ends)
    assert not marks[0].any()
    for a, x in zip(sets, marks, strict=True):
        for b, y in zip(sets, marks, strict=True):
            bits = sum(int(w).bit_count() for w in (x ^ y).view(np.uint64))
            assert bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_a_bucket_of_shingles_needs_little_memory():
    n = near_dup.BUCKET_BYTES // 5  # a text of short words has a shingle for every five bytes or so
    rng = np.random.default_rng(4)
    packed = near_dup._row(0, refs=near_dup._pack(rng.integers(0, 2**40, n), 8), hashes=near_dup._pack(rng.integers(0, n, n), 6))
    bucket = pa.Table.from_batches([near_dup._rows([packed])])
    tracemalloc.start()
    found = near_dup._shared(4)(bucket)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 4
    assert peak < 200_000_000
