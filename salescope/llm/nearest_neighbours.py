"""Approximate nearest neighbours by cross-polytope hashing.

Fast pseudo-random rotations (sign flips and Hadamard transforms) turn every unit vector
towards its nearest signed axis, which names its bucket.  A bucket with many vectors is
divided by a few axes of a further rotation, so buckets stay small however many rows there
are.  Each table has rotations of its own and holds every vector once.

A query probes all buckets whose axes are nearly as close to it as its own.  How near is
measured: the true neighbours of a sample of queries tell which distance finds enough of
them.  The vectors of the probed buckets are then ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from salescope.llm.tables import read_table, stored

NEIGHBOURS = 20
TABLES = 4
# Buckets with more components than these are divided, by at most so many rotations one after
# the other.  All rotations but the first use a few axes: smaller steps need fewer probes.
BUCKET_COMPONENTS = 1 << 21
ROTATIONS = 8
FURTHER_AXES = 4
# Divided buckets that tasks are told of at most; with more rows, buckets become larger.
MAX_DIVIDED = 1 << 20
# Vectors that a task compares with their queries at most, on average.
TASK_COMPONENTS = 1 << 24
# Part of the sampled queries' true neighbours that the probed buckets must hold.
RECALL = 0.97
SAMPLED_QUERIES = 256
_TIE = 1e-9


class Buckets(NamedTuple):
    """Buckets of one table for vectors of one length.

    The whole table is bucket 0, which is always divided.  ``divided`` lists the divided buckets and ``split`` those
    that no rotation divides any more, with the number of parts of each, both in order.
    """
    table: int
    divided: np.ndarray
    split: np.ndarray
    parts: np.ndarray


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, on a power of two of dimensions."""
    n, dimensions = vectors.shape
    size = 1 << max(0, dimensions - 1).bit_length()
    rng = np.random.default_rng(seed)
    signs = [rng.choice([-1.0, 1.0], size)[:, None] / np.sqrt(size) for _ in range(3)]
    turned = np.zeros((n, size))
    for start in range(0, n, 512):        # a block fits the processor's cache
        block = np.zeros((size, len(vectors[start:start + 512])))
        block[:dimensions] = vectors[start:start + 512].T
        for sign in signs:
            block *= sign
            half = 1
            while half < size:
                pairs = block.reshape(-1, 2, half, block.shape[1])
                difference = pairs[:, 0] - pairs[:, 1]
                pairs[:, 0] += pairs[:, 1]
                pairs[:, 1] = difference
                half *= 2
        turned[start:start + 512] = block.T
    return turned


def _axes(vectors: np.ndarray, table: int, level: int) -> np.ndarray:
    """Signed coordinates of unit vectors: the axes in use, then their opposites."""
    turned = _rotate(vectors, table * ROTATIONS + level)[:, :FURTHER_AXES if level else None]
    return np.concatenate([turned, -turned], axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)      # very long vectors would overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _is_in(nodes: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known, nodes)
    return at < len(known) if not len(known) else known[np.minimum(at, len(known) - 1)] == nodes


def _own_buckets(units: np.ndarray, buckets: Buckets, near: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each vector, and how much farther its axes are than the closest ones from
    the vector in the same row of ``near``."""
    nodes, gaps = np.zeros(len(units), np.int64), np.zeros(len(units))
    rows = np.arange(len(units))
    for level in range(ROTATIONS):
        rows = rows[_is_in(nodes[rows], buckets.divided)]
        if not len(rows):
            break
        axes = _axes(units[rows], buckets.table, level)
        own = axes.argmax(axis=1)
        if near is not None:
            seen = _axes(near[rows], buckets.table, level)
            gaps[rows] += (seen.max(axis=1) - seen[np.arange(len(rows)), own]) ** 2
        nodes[rows] = nodes[rows] * axes.shape[1] + own + 1
    return nodes, gaps


def _probed_buckets(units: np.ndarray, buckets: Buckets, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``units`` and the buckets whose axes are within ``reach`` of them."""
    n = len(units)
    gaps: dict[int, np.ndarray] = {}
    waiting = [(0, np.arange(n), np.zeros(n, np.int64), np.zeros(n))]
    while waiting:
        level, rows, nodes, gap = waiting.pop()
        if len(rows) > 4_096:
            waiting += [(level, rows[i:i + 4_096], nodes[i:i + 4_096], gap[i:i + 4_096]) for i in range(0, len(rows), 4_096)]
            continue
        inner = _is_in(nodes, buckets.divided)
        if not inner.all():
            yield rows[~inner], nodes[~inner]
        if inner.any():
            if level not in gaps:
                axes = _axes(units, buckets.table, level)
                gaps[level] = (axes.max(axis=1, keepdims=True) - axes) ** 2
            rows, nodes = rows[inner], nodes[inner]
            total = gap[inner][:, None] + gaps[level][rows]
            at, axis = np.nonzero(total <= reach)
            waiting.append((level + 1, rows[at], nodes[at] * total.shape[1] + axis + 1, total[at, axis]))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and query marks of a batch, by number of dimensions."""
    ids, is_query, vectors = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False), batch.column(1)
    values, lengths = vectors.flatten().to_numpy(), np.diff(vectors.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], values[starts[rows][:, None] + np.arange(length)], is_query[rows]


def _count_buckets(known: dict[int, list[Buckets]]):
    """Vectors of each bucket; one row per bucket and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors, _ in _by_length(batch):
                units = _unit(vectors)
                for buckets in known.get(vectors.shape[1], []):
                    nodes, n = np.unique(_own_buckets(units, buckets)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "dimensions": np.full(len(n), vectors.shape[1]), "table": np.full(len(n), buckets.table),
                        "node": nodes, "n": n})
    return run


def _divide(kept: DataFrame) -> dict[int, list[Buckets]]:
    """Buckets by length of the vectors; only large buckets come to the driver."""
    lengths = {r[0]: r[1] for r in kept.groupBy(F.size("embedding")).count().collect()}
    least = sum(lengths.values()) * TABLES * ROTATIONS // MAX_DIVIDED
    limits = {d: max(BUCKET_COMPONENTS // d, least) + 1 for d in lengths}
    nothing = np.zeros(0, np.int64)
    known = {d: [Buckets(t, np.zeros(1, np.int64), nothing, nothing) for t in range(TABLES)] for d in lengths}
    for level in range(ROTATIONS):
        # Few vectors can't fill a bucket.
        growing = {d: tables for d, tables in known.items() if lengths[d] > limits[d]}
        limit = F.greatest(F.lit(BUCKET_COMPONENTS) / F.col("dimensions"), F.lit(least)).cast("long") + 1
        large = kept.mapInArrow(_count_buckets(growing), "dimensions long, table long, node long, n long") \
            .groupBy("dimensions", "table", "node").agg(F.sum("n").alias("n")).where(F.col("n") > limit) \
            .orderBy("node").collect() if growing else []
        if not large:
            break
        for d, tables in growing.items():
            for t, buckets in enumerate(tables):
                found = [(r["node"], -(-r["n"] // limits[d])) for r in large if (r["dimensions"], r["table"]) == (d, t)]
                nodes, parts = np.array(found, np.int64).reshape(-1, 2).T
                if level < ROTATIONS - 1:
                    tables[t] = buckets._replace(divided=np.union1d(buckets.divided, nodes))
                else:
                    tables[t] = buckets._replace(split=nodes, parts=parts)
    return known


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Rows of each query and of its ``k`` nearest vectors but itself, with their products."""
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries) if len(vectors) else 0, 256):
        some = slice(start, start + 256)
        products = queries[some] @ vectors.T
        products[query_ids[some][:, None] == ids[None, :]] = -np.inf
        at = min(k, len(vectors)) - 1
        least = -np.partition(-products, at, axis=1)[:, at]
        q, v = np.nonzero((products >= (least - _TIE * np.maximum(1, np.abs(least)))[:, None]) & (products > -np.inf))
        # Summed in one order for every pair, so equal vectors get equal scores.
        score = (queries[some][q] * vectors[v]).sum(axis=1)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[keep] + start, v[keep], score[keep]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _measured_reach(kept: DataFrame, asking: DataFrame, known: dict[int, list[Buckets]], k: int) -> dict[int, float]:
    """By length of the vectors, the reach that finds ``RECALL`` of the true neighbours of
    sampled queries, each of which is compared with every vector."""
    sample: dict[int, dict[int, list[float]]] = {}
    for r in asking.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).collect():
        sample.setdefault(len(r["embedding"]), {})[r["vec_id"]] = r["embedding"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, _ in _by_length(batch):
                own = sample.get(vectors.shape[1], {})
                if own:
                    asked = np.array(list(own))
                    vectors = vectors.astype(np.float64)
                    q, v, score = _best(np.array(list(own.values())), asked, vectors, ids, k)
                    if len(q):
                        yield pa.RecordBatch.from_pydict({
                            "query_id": asked[q], "vec_id": ids[v], "score": score, "vector": list(vectors[v])})

    in_order = Window.partitionBy("query_id", F.size("vector")).orderBy(F.desc("score"), "vec_id")
    pairs = kept.mapInArrow(nearest, "query_id long, vec_id long, score double, vector array<double>") \
        .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).collect()
    reach = {}
    for d, tables in known.items():
        own = [r for r in pairs if len(r["vector"]) == d]
        # Without a query to learn from nothing is known, and every bucket is probed.
        reach[d] = np.inf
        if own:
            queries, vectors = _unit(np.array([sample[d][r["query_id"]] for r in own])), _unit(np.array([r["vector"] for r in own]))
            gaps = np.min([_own_buckets(vectors, buckets, queries)[1] for buckets in tables], axis=0)
            reach[d] = float(np.quantile(gaps, RECALL, method="higher")) * (1 + _TIE) + _TIE
    return reach


def _deal(known: dict[int, list[Buckets]], reach: dict[int, float]):
    """Send each vector to its bucket in every table and each query to those that it probes."""
    def rows_of(units: np.ndarray, is_query: np.ndarray, ids: np.ndarray, buckets: Buckets, reach: float):
        vectors, queries = np.flatnonzero(~is_query), np.flatnonzero(is_query)
        found = [(vectors, _own_buckets(units[vectors], buckets)[0], False)] if len(vectors) else []
        yield from ((row, node, ids[row] // 20 % _parts(node, buckets), asks) for row, node, asks in found)
        for row, node in _probed_buckets(units[queries], buckets, reach) if len(queries) else ():
            parts = _parts(node, buckets)
            first = np.repeat(np.cumsum(parts) - parts, parts)
            yield np.repeat(queries[row], parts), np.repeat(node, parts), np.arange(len(first)) - first, True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1_024):
                for ids, vectors, is_query in _by_length(batch.slice(at, 1_024)):
                    d, units = vectors.shape[1], _unit(vectors)
                    for buckets in known[d]:
                        for row, node, part, asks in rows_of(units, is_query, ids, buckets, reach[d]):
                            for i in range(0, len(row), 4_096):
                                some = row[i:i + 4_096]
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array(np.full(len(some), d)), pa.array(np.full(len(some), buckets.table)),
                                     pa.array(node[i:i + 4_096]), pa.array(part[i:i + 4_096]),
                                     pa.array(np.full(len(some), asks)), pa.array(ids[some]),
                                     pa.ListArray.from_arrays(np.arange(0, len(some) * d + 1, d, dtype=np.int32),
                                                              pa.array(vectors[some].ravel()))],
                                    names=[*CELL, "asks", "id", "vector"])
    return run


def _parts(nodes: np.ndarray, buckets: Buckets) -> np.ndarray:
    parts = np.ones(len(nodes), np.int64)
    large = _is_in(nodes, buckets.split)
    parts[large] = buckets.parts[np.searchsorted(buckets.split, nodes[large])]
    return parts


CELL = ["dimensions", "table", "node", "part"]


def _answer(k: int):
    """Nearest vectors of each query in its cell.  A cell's vectors come first and are kept;
    its queries pass by in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).cast(pa.int64()).to_numpy() for i in range(5)], axis=1)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                *own, asks = keys[start].tolist()
                if own != cell:
                    cell, ids, vectors = own, [], []
                some = batch.slice(start, end - start)
                some_ids = some.column(5).to_numpy()
                some_vectors = some.column(6).flatten().to_numpy().reshape(end - start, own[0]).astype(np.float64)
                if not asks:
                    ids.append(some_ids)
                    vectors.append(some_vectors)
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    q, v, score = _best(some_vectors, some_ids, vectors[0], ids[0], k)
                    yield pa.RecordBatch.from_pydict({"query_id": some_ids[q], "vec_id": ids[0][v], "score": score})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: str = "vec_id % 20 = 0", k: int = NEIGHBOURS) -> DataFrame:
    """For each query row its ``k`` nearest other rows by inner product, nearest first.

    ``vectors`` needs vec_id and embedding; ``is_query`` is a condition on its columns.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold a null or non-finite component take no part, nor
    do rows without an id; vectors of different numbers of dimensions never meet.  Of equal
    vectors only the first k + 1 by id can be among the nearest, so only these are searched.
    Buckets depend on directions alone: vectors of very different lengths are found too, but
    by probing many more buckets.
    """
    number = vectors.schema["embedding"].dataType
    number = "float" if isinstance(number, ArrayType) and isinstance(number.elementType, FloatType) else "double"
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False))) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{number}>"), "asks") \
        .where(F.col("vec_id").isNotNull() & usable)
    copies = Window.partitionBy(F.xxhash64("embedding"), F.hash("embedding")).orderBy("vec_id")
    kept = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                  .select("vec_id", "embedding", F.lit(False).alias("asks")), "vectors")
    asking = rows.where("asks")
    known = _divide(kept)
    reach = _measured_reach(kept, asking, known, k)
    dealt = kept.unionByName(asking).mapInArrow(
        _deal(known, reach), f"dimensions long, table long, node long, part long, asks boolean, id long, vector array<{number}>")
    # Comparing takes far more time than the size of the rows suggests, so tasks are counted here.
    session = kept.sparkSession
    components = kept.agg(F.sum(F.size("embedding"))).first()[0] or 0
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), TABLES * components // TASK_COMPONENTS)
    found = dealt.repartition(tasks, *CELL).sortWithinPartitions(*CELL, "asks") \
        .mapInArrow(_answer(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: the 20 nearest vectors for every twentieth row of the embeddings table."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"))
