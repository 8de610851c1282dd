"""The text-corpus operators against brute-force versions, round trips and small odd tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from salescope.llm import (language_id, license_scan, nearest_neighbours, ngram_join, packing, page_text,
                           piece_encoding, spot_signatures, toxicity, url_templates)

DOCS = "doc_id long, text string, lang string"
ODD = [(1, None, "en"), (2, "", None), (3, "the cat sat on the mat and saw the dog", "en"), (4, "!!! 123", "en"),
       (5, "the cat sat on the mat and saw the dog", "en"), (6, "der hund und die katze sind im haus " * 3000, "de")]


def _words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randint(0, 40))
            for _ in range(n)]


def test_ngram_join_equals_all_pairs(spark):
    texts = []
    for g in range(8):
        base = _words(60, g)
        for copy in range(6):
            changed = list(base)
            for at in random.Random(100 * g + copy).sample(range(60), copy // 2):
                changed[at] = f"new{g}x{copy}"
            texts.append(" ".join(changed))
    texts += ["", None, "One two", "one  TWO", "three"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for crowded in (2, 32):
        found = {r["doc_id"]: r for r in ngram_join.similar_groups(df, crowded_column=crowded).collect()}
        assert [found[i]["component_id"] for i in range(len(texts))] == group
        assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_extended_copy_is_dropped_from_the_corpus(spark):
    text = _words(1000, 1)
    # 996 of 1,196 runs of five words are shared: 83 %.
    docs = spark.createDataFrame([(1, " ".join(text), "en"), (2, " ".join(text + _words(200, 2)), "en"),
                                  (3, " ".join(_words(1000, 3)), "en")], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]
    assert {r["component_id"] for r in ngram_join.similar_groups(docs).collect()} == {1, 2, 3}


def test_texts_that_share_an_id_are_kept(spark):
    one, other = " ".join(_words(100, 1)), " ".join(_words(100, 2))
    docs = spark.createDataFrame([(1, one, "en"), (1, other, "en"), (1, one, "en"), (2, other, "en"), (None, one, "en")], DOCS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, one), (1, one), (1, other)])


def test_equal_texts_have_equal_fingerprints(spark):
    sets = spark.createDataFrame(ODD, DOCS).select("doc_id", spot_signatures.signatures("text").alias("signatures"))
    prints = {r[0]: r[1] for r in sets.select("doc_id", spot_signatures.fingerprint("signatures")).collect()}
    assert prints[3] == prints[5] != prints[6] and prints[1] == prints[2] != prints[4]
    pairs, members = spot_signatures.similar_fingerprints(sets)
    assert pairs.count() == 0
    assert {r["doc_id"]: r["first"] for r in members.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 3, 6: 6}


def test_similar_fingerprints_equal_all_pairs(spark):
    rng, sets = random.Random(7), []
    for size in (5, 10, 20, 40):
        base = [f"{rng.getrandbits(32):08x}" for _ in range(size)]
        sets += [base, base[::-1], *(base[n:] + [f"{rng.getrandbits(32):08x}"] * (n % 2) for n in range(1, size // 4 + 2))]
    first = [next(i for i, other in enumerate(sets) if set(other) == set(s)) for s in sets]
    expected = {frozenset((i, j)) for i in set(first) for j in set(first) if i < j
                and 5 * len(set(sets[i]) & set(sets[j])) >= 4 * len(set(sets[i]) | set(sets[j]))}
    pairs, members = spot_signatures.similar_fingerprints(
        spark.createDataFrame(list(enumerate(sets)), "doc_id long, signatures array<string>"))
    found = [frozenset((r["a"], r["b"])) for r in pairs.collect()]
    assert expected and len(found) == len(expected) and set(found) == expected
    assert [r["first"] for r in members.orderBy("doc_id").collect()] == first


def test_language_and_toxicity_on_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    model = language_id.fit(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(docs, model).collect()}
    assert found == {1: "und", 2: "und", 3: "en", 4: "und", 5: "en", 6: "de"}
    assert {r["lang_pred"] for r in language_id.predict(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}
    one_class = toxicity.fit(docs, spark.createDataFrame([(3, 0), (5, None)], "doc_id long, toxic int"))
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score(docs, one_class).collect())


def test_toxicity_learns_marked_words(spark):
    rows = [(i, " ".join(_words(40, i) + (["clodpate"] if i % 3 == 0 else [])), "en") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score(docs.where("doc_id >= 300"), toxicity.fit(docs, labels)).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored) >= 95


def test_piece_encoding_equals_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "Hello  world's end\n\t x", "naïve façade 😀 ½", "x" * 300, "a▁b", "the theme thereof"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in piece_encoding.decode_pieces(piece_encoding.encode_texts(df, path), path).collect()}
    library = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert rows[i]["decoded"] == (text or "")
        if "▁" not in (text or ""):
            assert rows[i]["piece_ids"] == library.encode(text or "")


def test_packing_matches_the_tokenizer_and_fits(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "a <|endoftext|> b", "<|endoftext|><|endoftext|>c  ", "a  b\n \nc", "   x", "word " * 5000, *(" ".join(_words(n, n)) for n in range(20, 200, 7))]
    tokens = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                                  added={"<|endoftext|>": 50256})
    rows = packing.pack_pieces(tokens).orderBy("doc_id", "piece").collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*encode(text or "", add_special_tokens=False).ids, 0]
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert o2 == (o + n if s == s2 else 0) and o + n <= 2048


def test_main_text_of_pages():
    page = """<body><div id="cookie-notice">We use cookies, please accept them all.</div><nav><a href=1>Home</a></nav>
      <div class="story"><h1>Title</h1><p>First&nbsp;para &amp; more.<p>Short.<div class="ad">Buy now!</div></div>
      <section id="comments"><p>I liked this a lot, thank you.</p></section><script>x("</p>")</script></body>"""
    assert page_text.main_text(page) == "Title\nFirst para & more.\nShort."
    assert page_text.main_text(None) == page_text.main_text("") == ""


def test_minimum_cut_equals_exhaustive_search():
    rng = random.Random(3)
    for _ in range(30):
        gains = [rng.randint(-5, 5) for _ in range(6)]
        edges = [(i, j, rng.randint(0, 4)) for i in range(6) for j in range(i)]

        def cost(side):
            return sum(max(g, 0) if not s else max(-g, 0) for g, s in zip(gains, side)) \
                + sum(c for i, j, c in edges if side[i] != side[j])
        best = min(cost([bool(k >> i & 1) for i in range(6)]) for k in range(64))
        assert cost(page_text.minimum_cut([float(g) for g in gains], edges)) == best


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x", "http://b.net/x", "https://example.com/de/2",
            "https://cheap-pills.example.com/en/3", "https://clean.example.com/en/4"]
    rows = {r["page_id"]: r for r in url_templates.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i]["rule"] for i in range(7)] == [None, None, "example.net/en/", "net/", "example.com/de/", None, None]
    assert [rows[i]["verdict"] for i in range(7)] == ["allow", "allow", "allow", "block", "block", "block", "allow"]
    assert rows[2]["host"] == "a.example.net" and rows[2]["path"] == "/en/1" and rows[1]["host"] == ""


def test_small_and_deep_sections_are_judged_apart(spark):
    def names(n, start):
        return ["".join(chr(97 + int(d)) for d in str(start + i)) for i in range(n)]

    clean = [f"http://one.com/{s}/{name}" for s in ("news", "sport", "help") for name in names(300, 1000)]
    clean += [f"http://two.com/a/b/c/{s}/{name}" for s in ("news", "sport") for name in names(300, 1000)]
    bad = [f"http://one.com/casino/{name}" for name in names(15, 5000)]
    bad += [f"http://two.com/a/b/c/casino/{name}" for name in names(30, 5000)]
    pages = spark.createDataFrame(list(enumerate(clean + bad)), "page_id long, url string")
    blocked = url_templates.judge_urls(pages, rules=[]).where("verdict = 'block'").collect()
    assert sorted(r["url"] for r in blocked) == sorted(bad)


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 32))
    vectors[700:800] = vectors[700]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    odd = [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [1.0])]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours.nearest_neighbours(df).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = {q: [int(v) for v in np.lexsort((np.arange(1500), -(vectors @ vectors[q]).round(12))) if v != q][:20]
             for q in range(0, 1500, 20)}
    assert found.keys() == exact.keys() and found[700] == exact[700]
    assert np.mean([len(set(found[q]) & set(exact[q])) / 20 for q in exact]) >= 0.9


@pytest.mark.parametrize("text, expected", [
    ("x y. Licensed under the Apache License, Version 2.0. z", [("Apache-2.0", 2)]),
    ("Released under the MIT license", [("MIT", 0)]),
    ("(c) Example. All rights reserved.", [("All rights reserved", 2)]), ("All rights are reserved", []),
    ("# SPDX-License-Identifier: MIT", [("MIT", 0)]), ("x\n// SPDX-License-Identifier: GPL-3.0-only", [("GPL-3.0", 1)]),
    ("released under license", []), (None, []), ("", [])])
def test_license_notices(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [(r["license"], r["first_word"]) for r in license_scan.find_notices(df).collect()] == expected


def test_signatures_ignore_spacing_and_punctuation(spark):
    texts = ["see the quick fox", "see the quick  fox", "see the quick, fox!", "see |the| quick\nfox", "a|b quick fox"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(spot_signatures.signatures("text")).collect()]
    assert found[0] == found[1] == found[2] == found[3] != found[4]


def test_long_text_without_blanks_is_encoded_in_little_memory():
    import tracemalloc
    vocabulary = piece_encoding.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = "▁" + "".join(random.Random(1).choices("abcdefgh漢字", k=100_000))
    tracemalloc.start()
    ids = piece_encoding.segment_words([word], vocabulary)[word]
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert vocabulary.decode(np.frombuffer(ids, "<i4")).decode() == word.replace("▁", " ")


def test_stages_keep_the_columns_they_are_given(spark, tmp_path):
    rows = [(i, " ".join(_words(30, i)), "en", 7.5, f"p{i}", "k", "l", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, _key string, _lower string, `a.b` long")
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= set(rows) and kept.count() > 30


def test_long_pages_are_cut_in_a_few_passes(monkeypatch):
    passes, levels = [], page_text._levels
    monkeypatch.setattr(page_text, "_levels", lambda *args: passes.append(1) or levels(*args))
    parts = [f"<p>A sentence of the article, number {i}.</p>" if i % 700 < 400 else f"<p><a href=x>link {i}</a></p>"
             for i in range(50_000)]
    text = page_text.main_text("<div>".join(parts))
    assert text.count("\n") > 20_000 and "link" not in text and len(passes) < 50


def test_pages_keep_their_other_columns_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "<p>One two three four five six seven eight nine ten.</p>", 5, "a"), (1, None, 6, "b"),
                                   (1, None, 6, "b")], "page_id long, html string, n_chars int, `x.y` string")
    found = page_text.extract_main_text(pages)
    assert found.columns == ["page_id", "x.y", "text", "n_chars"]
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("a", "One two three four five six seven eight nine ten.", 49), ("b", "", 0), ("b", "", 0)]
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_divided_and_split_buckets_keep_every_near_neighbour(spark, monkeypatch):
    rng = np.random.default_rng(8)
    # Half of all vectors lie in one narrow direction, which no rotation divides well.
    vectors = np.concatenate([rng.normal(size=(400, 16)), np.ones((400, 16)) + rng.normal(size=(400, 16)) * 1e-4])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest_neighbours, "BUCKET_COMPONENTS", 16 * 30)
    monkeypatch.setattr(nearest_neighbours, "ROTATIONS", 3)
    known = nearest_neighbours._divide(df.selectExpr("vec_id", "embedding", "false asks"))[16]
    assert all(len(b.divided) > 1 and len(b.split) and b.parts.max() > 3 for b in known)
    found = nearest_neighbours.nearest_neighbours(df, k=5).collect()
    exact = {(q, int(v)) for q in range(0, 800, 20)
             for v in [v for v in np.argsort(-(vectors @ vectors[q]), kind="stable") if v != q][:5]}
    assert len(found) == len(exact) and len(exact & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(exact)


def test_neighbours_of_few_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (7, [2.0, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {tuple(r) for r in nearest_neighbours.nearest_neighbours(df).collect()} == {(0, 1, 7, 2.0)}
    assert nearest_neighbours.nearest_neighbours(df.limit(0)).count() == 0


def test_url_labels_come_from_rules_and_labelled_urls(spark):
    urls = [f"http://a.com/de/{x}/{y}" for x in "pqrs" for y in "tuvwxyz"] + ["http://a.com/fr/q", "http://b.com/x/p", "http://b.com/y/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://b.com/{s}/{x}", s == "x") for s in "xy" for x in "abcdefghijklmnopqrs"] + [(None, True)],
                                     "url string, bad boolean")
    rows = url_templates.judge_urls(pages, rules=[("a.com", "/de/p/", "block")], labelled=labelled).collect()
    assert {r["url"] for r in rows if r["verdict"] == "block"} == {*urls[:7], "http://b.com/x/p"}
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_very_deep_paths_take_no_further_rounds(spark, monkeypatch):
    writes, stored = [], url_templates.stored
    monkeypatch.setattr(url_templates, "stored", lambda df, name: writes.append(name) or stored(df, name))
    deep = "http://a.com/" + "/".join(f"s{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500))
    urls = [f"{deep}/{end}/{x}" for end in ("news", "casino") for x in "abcdefghijkl"]
    pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(urls)], "page_id long, url string, segments string")
    rows = url_templates.judge_urls(pages, rules=[]).collect()
    assert all((r["verdict"] == "block") == ("casino" in r["url"]) and r["segments"] == "own" for r in rows)
    assert len(writes) <= 6
