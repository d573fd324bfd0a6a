"""Learned operators: held-out accuracy, penalties that work, codes that round-trip."""

import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from sitegrid.llm import chat, id_coder, jobs, language, token_files, toxicity, urls
from sitegrid.session import scratch_path


def test_identity_terms_lose_their_weight():
    # Made-up sentences: insults that mostly name one group, and neutral mentions of people.
    toxic = [f"{who} are stupid liars number {i}" for i in range(60) for who in (["women"] if i % 5 else ["people"])]
    clean = [f"{who} went to the market on day {i}" for i in range(60) for who in (["people"] if i % 5 else ["women"])]
    texts, labels = toxic + clean, [1] * len(toxic) + [0] * len(clean)
    plain, fair = (toxicity.fit(texts, labels, penalty=p) for p in (0.0, 10.0))
    neutral = ["women read books", "people read books"]
    assert np.ptp(fair.score(neutral)) < 0.3 * np.ptp(plain.score(neutral))
    assert fair.score(["those men are stupid liars"])[0] > 0.5 > fair.score(["", "day at the market"]).max()


def test_toxicity_without_examples(docs, nothing, spark):
    labels = spark.createDataFrame([(1, None), (None, 1), (99, 1)], "doc_id bigint, toxic int")
    found = toxicity.judge(docs, labels).collect()
    assert len(found) == docs.count() and not any(r["predicted"] for r in found)
    assert toxicity.judge(nothing, labels).count() == 0


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    found = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    wrong = [r for r in found if r["predicted"] > r["toxic"]]
    missed = [r for r in found if r["predicted"] < r["toxic"]]
    assert len(wrong) <= 0.01 * len(found)
    assert len(missed) <= 0.2 * sum(r["toxic"] for r in found)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    total = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        for t, k in enumerate(path):
            total[t, k] += p
    assert np.allclose(language.forward_backward(scores, moves)[0][0], total / total.sum(axis=1, keepdims=True))


def test_whole_texts_are_one_chain():
    rng = np.random.default_rng(3)
    moves = rng.normal(size=(3, 3)) * 2
    sizes = np.array([1, 0, 63, 64, 65, 2, 300, 128, 1])
    scores = rng.normal(size=(sizes.sum(), 3)) * 3
    got = language.text_shares(scores, sizes, moves)
    for end, n in zip(np.cumsum(sizes), sizes, strict=True):
        if n:
            own = scores[None, end - n : end]
            expected = language.forward_backward(own, moves)[0][0] if n > 1 else np.exp(own[0]) / np.exp(own[0]).sum()
            assert np.allclose(got[end - n : end], expected)


def test_only_letters_make_words():
    assert language.words("½ ² Ab½cd 3rd Ünï_x ⅷ") == ["ab", "cd", "rd", "ünï", "x"]


def test_languages_of_held_out_documents(spark, docs, nothing):
    folder = data_dir("sf0.01")
    langs = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(langs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    tagger = language.train(docs)
    by_id = {r["doc_id"]: r for r in language.identify(docs, tagger).collect()}
    assert (by_id[4]["lang_pred"], by_id[5]["lang_pred"], by_id[5]["score"]) == ("und", "und", 0.0)
    assert language.identify(nothing, language.train(nothing)).count() == 0


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    blocks = [np.array([], int), np.array([2**31 - 1]), np.full(4096, 7), rng.integers(0, 2**31 - 1, 300), rng.integers(0, 50, 4096), np.arange(100)]
    coded = id_coder.encode(blocks)
    back = id_coder.decode(coded, np.array([len(b) for b in blocks]))
    assert all(np.array_equal(a, b) for a, b in zip(blocks, back, strict=True))
    assert len(coded[2]) < 100


def test_coder_mixes_frequencies_into_every_id():
    ids = np.minimum(np.random.default_rng(2).zipf(1.3, 4096), 40_000)
    assert len(id_coder.encode([ids])[0]) < 4_000


def test_coding_needs_little_memory():
    blocks = list(np.random.default_rng(3).integers(0, 40_000, (256, 4096)))
    tracemalloc.start()
    id_coder.encode(blocks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * 4 * 256 * 4096  # five numbers of 32 bits an id


def test_words_are_encoded_once_over_all_texts():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    sent = []

    class Counting:
        def encode(self, words, **how):
            sent.extend(words)
            return library.encode(words, **how)

    texts = ["one two\x0btwo", "", " \n", "Two one\u00a0two  <|endoftext|>\tone", "two"] * 50
    known = token_files.WordTokenizer(Counting())
    for _ in range(2):
        ids, sizes = known.encode(pa.array(texts))
        want = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert (ids.tolist(), sizes.tolist()) == (sum(want, []), [len(w) for w in want])
    assert len(sent) == len(set(sent))


def test_case_and_marks_need_no_new_encoding():
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        file = f.read()
    library = tokenizers.Tokenizer.from_str(file)
    library.encode_special_tokens = True
    known = token_files._tokenizer.__wrapped__(file)
    texts = ["Maple, maple. (MAPLE) maple!", "don't dogs'. 'tis x's' A.'s", "H\u0331. \u1e96. a\u2026. \u4e2d. x\x01. \u0130. ''' 's.", "\u00c9t\u00e9, <|endoftext|>. a\u0301.", ""]
    for part in (pa.array(["other", *texts])[1:], pa.array(texts)):
        ids, sizes = known.encode(part)
        want = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert (ids.tolist(), sizes.tolist()) == (sum(want, []), [len(w) for w in want])
    assert [w for w in known.words.to_pylist() if "maple" in w.lower()] == ["maple", "(maple"]


def test_written_tokens_equal_library(spark, docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, shared = tokenizers.Tokenizer.from_file(path), token_files.load_tokenizer(spark, path)
    library.encode_special_tokens = True
    out = scratch_path(spark, "tokens")
    token_files.write(docs, out, shared, end_id=2)
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    place = 0
    for r, (doc_id, text) in zip(token_files.read(spark, out).orderBy("start").collect(), rows, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (doc_id, place, ids)
        place += len(ids)
    with pytest.raises(Exception, match="damaged"):
        broken = scratch_path(spark, "tokens")
        spark.read.parquet(out).withColumn("crc32", token_files.F.col("crc32") + 1).write.parquet(broken)
        token_files.read(spark, broken).collect()
    empty = scratch_path(spark, "tokens")
    token_files.write(nothing, empty, shared, end_id=2)
    assert token_files.read(spark, empty).count() == 0
    assert zlib.crc32(b"") == 0


def test_perspectives(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "?"), (None, 1, "ann", "x"), (2, 0, "system", "alone"), (3, 5000, "ann", "late")]
    talks = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {(r["conv_id"], r["speaker"]): r for r in chat.perspectives(talks).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (3, "ann")}
    ann = found[1, "ann"]
    assert ann["text"] == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\n<|end|>\n<|user name=unknown|>\n?<|end|>\n"
    assert [ann["text"][m["start"] : m["end"]] for m in ann["mask"]] == ["Hi<|end|>\n"]
    assert chat.perspectives(talks.limit(0)).count() == 0


def test_perspectives_of_a_long_conversation(spark):
    # Made up for the test: bob speaks only in the first stretch, eve only in the last.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "bob", "Hi"), (1, 2, "system", "Go on."), (1, 1500, "ann", "Still there?"), (1, 5000, "eve", "No"), (2, 1, "ann", "Short")]
    talks = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {(r["conv_id"], r["segment"], r["speaker"]): r for r in chat.perspectives(talks).collect()}
    assert set(found) == {(1, s, who) for s in (0, 1, 4) for who in ("ann", "bob", "eve")} | {(2, 0, "ann")}
    bob = found[1, 1, "bob"]
    assert bob["text"] == "<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nStill there?<|end|>\n"
    assert (bob["n_turns"], bob["mask"]) == (2, [])
    assert found[1, 0, "eve"]["text"].count("Be kind.") == 1


def test_url_rules_and_models(spark):
    odd = [(1, None), (2, ""), (3, "no scheme"), (4, "http://A.Example.NET/en/x?q#f"), (5, "https://example.net/fr/"), (6, "http://b.org/fr/1"), (7, "http://notexample.com/de/1"), (8, "http://x.example.com/de/"), (8, "http://x.example.com/de/"), (9, "http://x.net?a/b")]
    good = [(100 + i, f"https://garden{i}.example.net/en/roses/{i}") for i in range(60)]
    bad = [(200 + i, f"https://cheap-pills{i}.net/buy/{i}") for i in range(60)]
    asked = [(300, "https://garden.example.com/en/roses/7"), (301, "https://cheap-pills.example.com/buy/7")]
    pages = spark.createDataFrame(odd + good + bad + asked, "page_id bigint, url string")
    found = urls.judge(pages).collect()
    assert len(found) == pages.count()
    by_id = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert by_id[1] == by_id[2] == by_id[3] == ("", "", None, "allow")
    assert by_id[4] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert by_id[5] == ("example.net", "/fr/", "net/", "block")
    assert by_id[6][2:] == ("org/fr/", "allow") and by_id[8][2:] == ("example.com/de/", "block")
    assert by_id[7][2] is None and by_id[9][2] is None
    assert (by_id[300][3], by_id[301][3]) == ("allow", "block")
    assert urls.judge(pages.limit(0)).count() == 0


def test_url_models_read_parameters_and_numbers(spark):
    # Made up for the test: hosts and paths are alike, only what follows them differs.
    good = [(i, f"https://a{i}.example.net/en/x?topic=roses#{i}") for i in range(60)]
    bad = [(100 + i, f"http://a{i}.net/en/x?buy=pills&n=777") for i in range(60)]
    asked = [(300, "https://a.example.com/en/x?topic=roses#1"), (301, "http://a.example.com/en/x?buy=pills&n=777"), (302, "http://a.example.com/en/x?buy=pills&n=123")]
    found = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(good + bad + asked, "page_id bigint, url string")).collect()}
    assert (found[300]["verdict"], found[301]["verdict"]) == ("allow", "block")
    assert found[301]["ratio"] != found[302]["ratio"]


def test_url_ratio_is_that_of_the_smoothed_models(spark):
    seen = [("allow", "http://a.org/fr/1"), ("allow", "http://a.org/fr/1"), ("allow", "http://rose.org/"), ("block", "http://a.net/x"), ("block", "http://pill.net/2")]
    asked = ["http://a.com/1", "ftp://rose.net/22", "", "é"]
    counts = {v: Counter() for v in ("allow", "block")}
    for verdict, url in seen:
        u = "\x02" * urls.ORDER + url + "\x03"
        counts[verdict].update(u[at - n : at + 1] for at in range(urls.ORDER, len(u)) for n in range(urls.ORDER + 1))

    def chance(c, run):
        after = sum(k for r, k in c.items() if len(r) == len(run) and r[:-1] == run[:-1])
        return (c[run] + urls.STRENGTH * (chance(c, run[1:]) if run[1:] else 1 / 256)) / (after + urls.STRENGTH)

    model = urls._model(spark.createDataFrame(seen, "verdict string, url string"))
    found = dict(urls._scores(spark.createDataFrame([(u,) for u in asked], "url string"), model).collect())
    assert set(found) == set(asked)
    for url in asked:
        u = "\x02" * urls.ORDER + url + "\x03"
        ends = [u[at - urls.ORDER : at + 1] for at in range(urls.ORDER, len(u))]
        assert found[url] == pytest.approx(sum(np.log(chance(counts["allow"], e) / chance(counts["block"], e)) for e in ends) / len(ends))


def test_urls_are_allowed_where_none_is_blocked(spark):
    rows = [(i, f"http://a{i}.org/fr/{i}") for i in range(30)] + [(99, "ftp://zzz.example/?q")]
    found = urls.judge(spark.createDataFrame(rows, "page_id bigint, url string")).collect()
    assert {r["verdict"] for r in found} == {"allow"}
