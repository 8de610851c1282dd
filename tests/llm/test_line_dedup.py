"""Line removal against a plain count of documents per line.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from salescope.llm import line_dedup


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def test_equals_a_plain_count(spark):
    rng = random.Random(4)
    lines = [f"Line {i}" for i in range(400)] + ["", "  ", " ", "Ä", "ä", "Menu | Home"]
    texts = [None, "", "\n", "one\r\ntwo\r\n"] + ["Menu | Home\nmenu | home \n\tMENU | HOME"] * 12
    for _ in range(300):
        chosen = [rng.choice(lines[: rng.choice((20, 406))]) for _ in range(rng.randint(1, 30))]
        texts.append("\n".join(rng.choice(("", " ", "\t")) + rng.choice((c, c.upper() if c.isascii() else c)) + rng.choice(("", "\r"))
                               for c in chosen))
    texts.append("\n".join(f"Line {i % 500}" for i in range(100_000)))
    holders = Counter(k for t in texts for k in {_key(line) for line in (t or "").split("\n")})
    common = {k for k, n in holders.items() if k and n >= 10}
    assert 20 < len(common) < len(holders)
    docs = spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard string, n_dropped int").repartition(5)
    counts = line_dedup.count_lines(docs)
    # Small shards, two at a time, take several passes over the documents.
    for shard_lines, at_once in ((line_dedup.SHARD_LINES, line_dedup.SHARDS_AT_ONCE), (len(common) // 5, 2)):
        index = line_dedup.build_index(counts, shard_lines=shard_lines)
        found = {r["doc_id"]: r for r in line_dedup.drop_common_lines(docs, index, at_once).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            parts = (text or "").split("\n")
            kept = [p for p in parts if _key(p) not in common]
            assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"], found[i]["shard"]) \
                == ("\n".join(kept), len(parts), len(parts) - len(kept), "mine")


def test_index_knows_its_lines_and_no_others():
    lines = np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, (50_000, 2))
    lines[1::2, 0] = lines[::2, 0]      # equal slot hashes, different fingerprints
    index = line_dedup.LineIndex.build(lines[:40_000], np.arange(1, 40_001))
    assert (index.documents_of(lines[:40_000]) == np.arange(1, 40_001)).all()
    assert not index.documents_of(lines[40_000:]).any()
    assert len(index.documents) == 40_000 and len(index.words) * 8 < 20_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_common_lines(docs, line_dedup.build_index(line_dedup.count_lines(docs))).collect() == []
    one = spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")
    assert line_dedup.drop_common_lines(one, line_dedup.build_index(line_dedup.count_lines(one))).first()["text"] == "a\nb"
