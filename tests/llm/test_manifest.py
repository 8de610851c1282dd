"""The dataset manifest against a plain recursive hash tree.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from salescope.llm import manifest


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_h(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def _way(nodes, at, changed):
    """Siblings on the way up from ``at``, and the root with ``changed`` in its place."""
    siblings = []
    while len(nodes) > 1:
        first = at - at % 16
        run = nodes[first:first + 16]
        siblings += run[:at - first] + run[at - first + 1:]
        run[at - first] = changed
        changed, at = _h(run), at // 16
        nodes = [_h(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return siblings, changed


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "": 1, "b": 300, "é": 16}, {"web": 5000, "a": 257},
                                   {f"s{i}": 2 for i in range(40)}])
def test_equals_a_plain_hash_tree(spark, sizes):
    rows, n = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            n += 1
            text = [None, "", "Über", f"Text {n}"][n % 4]
            rows.append((n * 7919 % 100003, source, text, text if n % 3 else (text or "") + "!"))
    found = {r["doc_id"]: r for r in manifest.verify_rows(
        spark.createDataFrame(rows, "doc_id long, source string, text string, got string"),
        ["doc_id", "source", "text"], received={"text": "got"}).collect()}
    assert len(found) == len(rows)
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [_leaf(*r[:3]) for r in sorted(rows, key=lambda r: r[0]) if r[1] == s] for s in order}
    roots = [_root(leaves[s]) for s in order]
    for at, row in enumerate(rows[:: max(1, len(rows) // 60)]):
        got, leaf = found[row[0]], _leaf(*row[:3])
        own = leaves[row[1]]
        below, folded = _way(own, own.index(leaf), _leaf(row[0], row[1], row[3]))
        above, folded = _way(roots, order.index(row[1]), folded)
        assert (got["leaf"], got["subroot"], got["root"]) == (leaf, _root(own), _root(roots))
        assert got["proof_sha256"] == _h(below + above) and got["folded_root"] == folded
        assert got["verified"] == (row[2] == row[3])


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string, tree string, node int, leaf int"
    odd = [(None, None, None, "x", 1, 2), (1, "a", "t", None, None, None), (1, "a", "t", None, None, None),
           (1, "a", "other", "x", 1, 2), (2, "a", "long " * 200_000, "", 0, 0)]
    columns = ["doc_id", "source", "text", "node"]
    found = manifest.verify_rows(spark.createDataFrame(odd, schema), columns).collect()
    again = manifest.verify_rows(spark.createDataFrame(odd[::-1], schema).repartition(3), columns).collect()
    assert len(found) == 5 and all(r["verified"] for r in found)
    assert {r["root"] for r in found} == {r["root"] for r in again}
    assert manifest.verify_rows(spark.createDataFrame([], schema), columns).collect() == []
