"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves of a hash tree per group (such as the source they came from), and the groups'
roots are leaves of one more tree.  A row is verified against the root with the digests beside
its way up.  Parents keep a copy of their SHA-256 state before every child's slot, so checking a
changed child resumes that state with the new digest and the siblings to its right; what stands
to the left is never hashed again.

Trees are built in blocks of 4096 nodes: a task hashes one block, blocks are nodes of the next,
4096 times smaller, table, and so on.  No task and no table row ever holds a whole level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.llm.tables import stored

ARITY = 16
BLOCK_LEVELS = 3
BLOCK_NODES = ARITY ** BLOCK_LEVELS

_NODE = "tree string, position long, n long, node binary"
_STEPS = "array<struct<left: binary, right: binary>>"
_PATH = f"tree string, position long, path {_STEPS}, subroot binary, root binary"
_ARROW_PATH = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))


def row_digest(*values: Column) -> Column:
    """SHA-256, as lowercase hex, over the values' texts, each after its length in bytes.

    The lengths keep neighbouring values apart; NULL differs from the empty text.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def _levels(n: int) -> int:
    """Levels that a block of a tree with ``n`` nodes on its lowest level has above that level."""
    levels = 0
    while n > 1 and levels < BLOCK_LEVELS:
        n, levels = -(-n // ARITY), levels + 1
    return levels


class _Block:
    """A block's digests level by level, with the hash state before each node's slot."""

    def __init__(self, nodes: list[bytes], levels: int) -> None:
        self.nodes, self.states = [nodes], []
        for _ in range(levels):
            parents, states = [], []
            for at, node in enumerate(self.nodes[-1]):
                if at % ARITY == 0:
                    parents.append(hashlib.sha256())
                states.append(parents[-1].copy())
                parents[-1].update(node)
            self.states.append(states)
            self.nodes.append([parent.hexdigest().encode() for parent in parents])

    def way_up(self, at: int) -> Iterator[tuple[bytes, bytes, "hashlib._Hash"]]:
        """Per level: the siblings to the left and right of the way, and the state at its slot."""
        for nodes, states in zip(self.nodes, self.states):
            first = at - at % ARITY
            yield b"".join(nodes[first:at]), b"".join(nodes[at + 1:first + ARITY]), states[at]
            at //= ARITY


def _block_of(key: tuple, rows: pa.Table) -> tuple[pa.Table, _Block]:
    rows = rows.sort_by("position")
    return rows, _Block(rows["node"].to_pylist(), _levels(rows["n"][0].as_py()))


def _top(key: tuple, rows: pa.Table) -> pa.Table:
    """The block's uppermost digest, as a node of the next table."""
    rows, block = _block_of(key, rows)
    return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()],
                     "n": [-(-rows["n"][0].as_py() // BLOCK_NODES)], "node": block.nodes[-1]},
                    pa.schema([("tree", pa.string()), ("position", pa.int64()), ("n", pa.int64()), ("node", pa.binary())]))


def _extend(key: tuple, rows: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's whole path to the root: its way through the block, then the block's own path."""
    rows, block = _block_of(key, rows)
    rest = above["path"][0].as_py()
    paths = [[{"left": left, "right": right} for left, right, _ in block.way_up(i)] + rest for i in range(len(rows))]
    return pa.table({"tree": rows["tree"], "position": rows["position"], "path": pa.array(paths, _ARROW_PATH),
                     "subroot": pa.array(above["subroot"].to_pylist() * len(rows), pa.binary()),
                     "root": pa.array(above["root"].to_pylist() * len(rows), pa.binary())})


def _verify(key: tuple, rows: pa.Table, above: pa.Table) -> pa.Table:
    """Fold each row's received digest up to the root."""
    rows, block = _block_of(key, rows)
    rest = [(step["left"], step["right"], hashlib.sha256(step["left"])) for step in above["path"][0].as_py()]
    proofs, folded = [], []
    for i, node in enumerate(rows["received"].to_pylist()):
        proof = hashlib.sha256()
        for left, right, state in (*block.way_up(i), *rest):
            proof.update(left + right)
            resumed = state.copy()
            resumed.update(node + right)
            node = resumed.hexdigest().encode()
        proofs.append(proof.hexdigest())
        folded.append(node.decode())
    subroot, root = (above[name][0].as_py().decode() for name in ("subroot", "root"))
    return pa.table({"row_key": rows["row_key"], "leaf": rows["node"].cast(pa.string()),
                     "subroot": [subroot] * len(rows), "root": [root] * len(rows), "proof_sha256": proofs,
                     "folded_root": folded, "verified": [f == root for f in folded]})


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``position`` in its tree (from 0, by ``order``) and the tree's size ``n``.

    Rows are sorted in ranges, so a tree may span any number of tasks; only the counts per
    range and tree are then put in sequence.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_row", F.monotonically_increasing_id()), "leaves") \
        .withColumn("_range", F.shiftright("_row", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranged.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_count")).select(
        "tree", "_range", F.sum("_count").over(whole).alias("n"),
        (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ranged.join(bounded_broadcast(runs), ["tree", "_range"]) \
        .withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("_block", F.floor(F.col("position") / BLOCK_NODES)).groupBy("tree", "_block")


def _up(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, then the tables of block tops above them; the last has one node a tree."""
    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("n")).first()[0] or 0) > 1:
        below = tables[-1].select("tree", "position", "n", "node")
        tables.append(stored(_in_blocks(below).applyInArrow(_top, _NODE), "nodes"))
    return tables


def _down(tables: Sequence[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the given tables' lowest nodes, from those of the highest ones."""
    for table in reversed(tables[:-1]):
        paths = _in_blocks(table.select("tree", "position", "n", "node")) \
            .cogroup(paths.groupBy("tree", "position")).applyInArrow(_extend, _PATH)
    return paths


def verify_rows(rows: DataFrame, columns: Sequence[str], *, group: str = "source", key: str = "doc_id",
                received: Mapping[str, str] | None = None) -> DataFrame:
    """Seal ``columns`` of all rows in a manifest and verify the rows as they were received.

    ``received`` names, for columns whose received values may differ, the column that holds
    these; without it every row is checked against itself.  Returns per row: the key, its
    ``leaf`` digest, its group's ``subroot``, the ``root``, the digest of its proof (all
    siblings on its way up), the ``folded_root`` that the received values lead to and whether
    that equals the root.

    Leaves stand in the order of the key, NULL first; rows that share a key stand in the order of
    their digests, so the root does not depend on the order of the input.  Rows without a group
    form a group of their own, before the others.  No rows give no result rows.
    """
    received = received or {}
    leaves = rows.select(
        # A group's name after a sign, so that no name equals that of the rows without a group.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("row_key"), row_digest(*(F.col(c) for c in columns)).cast("binary").alias("node"),
        row_digest(*(F.col(received.get(c, c)) for c in columns)).cast("binary").alias("received"))
    tables = _up(stored(_numbered(leaves, "row_key", "node", "received"), "leaves"))
    groups = _numbered(tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    forest = _up(groups)
    top = forest[-1].select("tree", "position", F.array().cast(_STEPS).alias("path"), F.lit(None).cast("binary").alias("subroot"),
                            F.col("node").alias("root"))
    paths = groups.select("position", "name", "node").join(_down(forest, top).drop("tree", "subroot"), "position") \
        .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
                F.col("node").alias("subroot"), "root")
    schema = f"row_key {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, " \
             "proof_sha256 string, folded_root string, verified boolean"
    return _in_blocks(tables[0]).cogroup(_down(tables[1:], paths).groupBy("tree", "position")) \
        .applyInArrow(_verify, schema).withColumnRenamed("row_key", key)
