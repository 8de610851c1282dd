"""Phrase mining against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from salescope.llm import collocations


def _brute(docs, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, le, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), le, r))
        rows += [(lang, i + 1, p.decode(), -a, le, r, totals[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(kept)[:top])]
    return sorted(rows)


def _texts():
    rng = random.Random(2)
    common = ["New York City", "à la carte", "in spite of", "point of view", "x"]
    docs = []
    for i in range(150):
        parts = [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randint(0, 25)}" for _ in range(60)]
        docs.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for p in parts), ["en", "fr", None][i % 3]))
    return docs + [(None, "en"), ("", None), (" . ", "xx"), ("very long " * 20_000, "de"), docs[0], docs[0]]


@pytest.mark.parametrize("top", [7, 2000])
def test_equals_plain_counting(spark, top):
    docs = _texts()
    df = spark.createDataFrame([(*d, i, "mine") for i, d in enumerate(docs)], "text string, lang string, n int, phrase string")
    found = collocations.mine_collocations(df.repartition(4), min_count=5, top=top).collect()
    assert sorted(tuple(r) for r in found) == _brute(docs, 5, top)


def test_words_beyond_the_ids_and_many_small_filters(spark):
    df = spark.createDataFrame(_texts(), "text string, lang string").repartition(4)
    vocabulary = collocations.count_words(df).where("n >= 5").cache()
    whole = {(tuple(r["phrase"]), r["a"]) for r in collocations.count_phrases(df, vocabulary, 5).collect()}
    for settings in ({"max_ids": 9}, {"gathered": 500}, {"max_ids": 0}):
        assert {(tuple(r["phrase"]), r["a"]) for r in collocations.count_phrases(df, vocabulary, 5, **settings).collect()} == whole


@pytest.mark.parametrize("bits, shard_bits", [(1, 0), (16, 3), (18, 8), (25, 0)])
def test_filters_lose_nothing(bits, shard_bits):
    rng = np.random.default_rng(bits)
    packing = collocations.Packing(bits)
    ids = [rng.integers(0, 1 << bits, 5000).astype(np.uint64) for _ in range(4)]
    mixed, high = packing.pack(ids)
    assert all((a == b).all() for a, b in zip(packing.unpack(mixed, high), ids))
    counts = rng.integers(1, 600, 5000)
    entries = collocations.Counters.merge(mixed, high, counts)
    assert entries.counts.sum() == counts.sum() and len(entries.counts) == len(set(zip(*(i.tolist() for i in ids))))
    shard = (entries.mixed >> np.uint64(64 - shard_bits)) if shard_bits else np.zeros(len(entries.mixed), int)
    for s in np.unique(shard):
        part = collocations.Counters(*(column[shard == s] for column in entries))
        again = collocations.read_filter(collocations.write_filter(int(s), part, shard_bits, packing), shard_bits, packing)
        assert all((a == b).all() for a, b in zip(part, again))


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
