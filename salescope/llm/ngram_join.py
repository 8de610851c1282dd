"""Exact Jaccard join of documents on word n-grams.

The join is a sparse product of the document by n-gram matrix with its transpose, of which
only cells that can reach the similarity are computed:

1. Documents with equal n-gram sets become one row of the matrix.
2. Each row enters the product with its rarest n-grams only, as many as every similar row
   must share at least one of.  Which n-grams are common is taken from a sketch of fixed size.
3. Columns are dealt out.  The rows of a column that its sizes and positions leave possible
   partners form a block, and blocks are multiplied in tiles of bounded size.  A first product
   uses small parity bitmaps, whose distance is never more than the number of n-grams that
   two sets differ in, and leaves the rows that may still have a partner.
4. The second product, of these rows only, is over their whole sets.  A tile returns just
   enough links to connect what belongs together, and links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.functions.components import connected_components
from salescope.llm import text_arrays as ta
from salescope.llm.tables import read_table, stored

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Slots of the n-gram frequency sketch; each task reports its fullest ones, and the fullest
# of all are known to every task.
SKETCH_BITS = 22
REPORTED_SLOTS = 32_768
KNOWN_SLOTS = 262_144
# Rows of a column up to which possible partners are told from sizes and positions.
CROWDED_COLUMN = 32
TILE_ROWS = 2_048
TILE_COLUMNS = 2_048
# 64-bit words of bitmaps that are compared at once.
COMPARED_WORDS = 1 << 22
# Rows of tiles that one task compares by bitmaps.
TASK_ROWS = 8_192
# Slots of the filter that picks the documents whose whole sets are needed (a prime number).
FILTER_SLOTS = 8_388_593


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> ta.U64(64 - SKETCH_BITS)).astype(np.int64)


def _document_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    for piece in ta.slices(texts):
        hashes, bounds = ta.grams(ta.words(piece, ~ta.WHITE_SPACE), width)
        for start, end in zip(bounds, bounds[1:]):
            yield np.unique(hashes[start:end])


def _parity(grams: np.ndarray) -> bytes:
    """A bit per slot: whether an odd number of n-grams fall into it.  There are one to two
    slots an n-gram, 64 at least, always a power of two."""
    slots = max(64, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((ta.mix(grams) % ta.U64(slots)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)], dtype=np.int32), pa.array(values.view(np.int64)))


def _common_slots(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            for piece in ta.slices(batch.column(0)):
                slots, n = np.unique(_slot(ta.grams(ta.words(piece, ~ta.WHITE_SPACE), width)[0]), return_counts=True)
                seen[slots] += n.astype(np.int32)
        top = np.argpartition(seen, -REPORTED_SLOTS)[-REPORTED_SLOTS:]
        top = top[seen[top] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(seen[top].astype(np.int64))], names=["slot", "n"])

    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "slot").limit(KNOWN_SLOTS).toPandas()
    return found["slot"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def _with_prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, set hash, parity bitmap and the n-grams that enter the product, rarest first."""
    slots, counts = _common_slots(docs, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(1 << SKETCH_BITS, np.int64)
        common[slots] = counts
        for batch in batches:
            sizes, sums, mixed, parities, prefixes = [], [], [], [], []
            for grams in _document_sets(batch.column(1), width):
                n = len(grams)
                sizes.append(n)
                sums.append(grams.sum(dtype=np.uint64))
                mixed.append(ta.mix(grams ^ ta.U64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                parities.append(_parity(grams))
                order = np.argsort(common[_slot(grams)], kind="stable")
                prefixes.append(grams[order[:n + percent * -n // 100 + 1]] if n else grams)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(mixed, np.uint64).view(np.int64)), pa.array(parities, pa.binary()), _list_array(prefixes)],
                names=["doc_id", "n", "h1", "h2", "parity", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, h1 long, h2 long, parity binary, prefix array<long>")


def _column_blocks(percent: int, crowded_column: int):
    """Reads (gram, n, pos, row) sorted by gram and n; returns the rows of each column that
    may be similar to another of its rows, all under the first of them.

    In a column of up to ``crowded_column`` rows that is decided from sizes and positions; a
    longer one is returned whole, also when it runs over many batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((4, 0), np.int64)
        hub: tuple[int, int] | None = None       # gram and first row of an open crowded column

        def blocks(rows: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, hub
            waiting = rows[:, :0]
            if not rows.shape[1]:
                return
            gram, n, pos, row = rows
            starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
            lengths = np.diff(np.append(starts, len(gram)))
            first = np.repeat(row[starts], lengths)
            crowded = np.repeat(lengths > crowded_column, lengths)
            if hub is not None and gram[0] == hub[0]:
                first[:lengths[0]], crowded[:lengths[0]] = hub[1], True
            hub, done = None, len(gram)
            if not last:
                if crowded[-1]:
                    hub = (gram[-1], first[-1])
                else:
                    done = starts[-1]
                    waiting = rows[:, done:]
            kept = crowded[:done].copy()
            for step in range(1, min(crowded_column, max(lengths))):
                at = np.flatnonzero((gram[step:done] == gram[:max(0, done - step)]) & ~crowded[:max(0, done - step)])
                small, large = n[at], n[at + step]
                most = np.minimum(small - pos[at], large - pos[at + step])
                fits = at[(100 * small >= percent * large) & ((100 + percent) * most >= percent * (small + large))]
                kept[fits] = kept[fits + step] = True
            found = np.flatnonzero(kept)
            _, at, column = np.unique(gram[found], return_index=True, return_inverse=True)
            block = np.where(crowded[found], first[found], row[found][at][column])
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(row[found]), pa.array(n[found])],
                                                 names=["block", "row", "n"])

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            yield from blocks(np.concatenate([waiting, rows], axis=1), last=False)
        yield from blocks(waiting, last=True)
    return run


def _may_link(percent: int):
    """The rows of a tile that may be similar to a row of its other side (or of its only one)."""
    longest = 1 << (-(-100 // percent) - 1).bit_length()

    def run(table: pa.Table) -> pa.Table:
        n, right = table["n"].to_numpy(), table["side"].to_numpy()
        bitmaps = table["parity"].to_pylist()
        slots = np.array([8 * len(bitmap) for bitmap in bitmaps])
        alone = (right == right[0]).all()
        kept = np.zeros(len(n), bool)
        for size in np.unique(slots):
            # A similar set that is larger may have a longer bitmap, which is folded to this length.
            near = np.flatnonzero((slots >= size) & (slots <= size * longest))
            near = near[np.argsort(slots[near], kind="stable")]
            bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(bitmaps[i], "<u8").reshape(-1, size // 64)) for i in near])
            step = max(1, COMPARED_WORDS // max(1, bits.size))
            for at in range(0, int((slots[near] == size).sum()), step):
                some = near[at:at + step]
                distance = np.bitwise_count(bits[at:at + step][:len(some), None] ^ bits[None]).sum(axis=2, dtype=np.int64)
                fits = (100 + percent) * distance <= (100 - percent) * (n[some][:, None] + n[near][None])
                fits &= some[:, None] != near[None] if alone else right[some][:, None] != right[near][None]
                kept[some] |= fits.any(axis=1)
                kept[near] |= fits.any(axis=0)
        return table.select(["block", "row", "n"]).filter(pa.array(kept))
    return run


def _tile_links(percent: int):
    """Links between the two sides of a tile (or within its only side): enough of them to
    connect whatever is connected there."""
    def run(table: pa.Table) -> pa.Table:
        rows = table["row"].to_numpy()
        right = table["side"].to_numpy()
        sets = table["grams"].combine_chunks()
        values, offsets = sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(rows)), offsets)
        if (right == 0).all() or (right == 1).all():
            left_at = right_at = np.arange(len(rows))
        else:
            left_at, right_at = np.flatnonzero(right == 0), np.flatnonzero(right == 1)
        grams, column, seen = np.unique(values, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(seen > 1)
        place = np.full(len(grams), -1)
        place[shared] = np.arange(len(shared))
        column = place[column]
        overlap = np.zeros((len(left_at), len(right_at)), np.float32)
        for start in range(0, len(shared), TILE_COLUMNS):
            own = np.flatnonzero((column >= start) & (column < start + TILE_COLUMNS))
            panel = np.zeros((len(rows), min(TILE_COLUMNS, len(shared) - start)), np.float32)
            panel[owner[own], column[own] - start] = 1
            overlap += panel[left_at] @ panel[right_at].T
        total = offsets[left_at][:, None] + offsets[right_at][None, :]
        linked = (100 + percent) * overlap.astype(np.int64) >= percent * total
        # Every row takes the smallest number among the rows linked to it, until none changes.
        label = np.arange(len(rows))
        while True:
            before = label.copy()
            np.minimum.at(label, left_at, np.where(linked, label[right_at][None, :], len(rows)).min(axis=1))
            np.minimum.at(label, right_at, np.where(linked, label[left_at][:, None], len(rows)).min(axis=0))
            if (label == before).all():
                break
        tied = np.flatnonzero(label != np.arange(len(rows)))
        return pa.table({"a": rows[label[tied]], "b": rows[tied]})
    return run


def _fraction(row: str) -> Column:
    return F.pmod(F.xxhash64(row), F.lit(1 << 20)) / F.lit(1 << 20)


def _tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Deal out the rows of each block in tiles of at most about twice TILE_ROWS rows.

    Blocks are cut into chunks by size, and only chunks whose sizes allow the similarity
    form a tile.
    """
    by_size = rows.groupBy("block", "n").agg(F.count("*").alias("rows"))
    in_order = Window.partitionBy("block").orderBy("n")
    by_size = by_size.withColumn("before", F.sum("rows").over(in_order) - F.col("rows"))
    chunked = rows.join(by_size, ["block", "n"]).withColumn(
        "chunk", F.floor((F.col("before") + _fraction("row") * F.col("rows")) / TILE_ROWS)).drop("rows", "before")
    chunks = chunked.groupBy("block", "chunk").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    left = chunks.select("block", F.col("chunk").alias("i"), "most")
    right = chunks.select("block", F.col("chunk").alias("j"), "least")
    tiles = left.join(right, "block").where((F.col("i") <= F.col("j")) & (100 * F.col("most") >= percent * F.col("least")))
    sides = tiles.select("block", "i", "j", F.explode(F.when(F.col("i") == F.col("j"), F.array(F.lit(0)))
                                                      .otherwise(F.array(F.lit(0), F.lit(1)))).alias("side")) \
        .withColumn("chunk", F.when(F.col("side") == 0, F.col("i")).otherwise(F.col("j")))
    return chunked.join(sides, ["block", "chunk"]).select("block", "i", "j", "side", "row", "n")


def _whole_sets(docs: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """Whole n-gram sets of the documents in some block.

    They are picked where they lie by a filter of fixed size, so that no text is shuffled; it
    may let others through, which do no harm.
    """
    marks = rows.select(F.pmod("row", F.lit(FILTER_SLOTS)).alias("slot")).groupBy(F.expr("slot div 32").alias("at")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 AS int)))").alias("bits")).toPandas()
    wanted = np.zeros(FILTER_SLOTS // 32 + 1, np.uint32)
    wanted[marks["at"]] = marks["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).to_numpy() % FILTER_SLOTS
            picked = batch.filter(pa.array((wanted[slots // 32] >> (slots % 32).astype(np.uint32)) & 1 == 1))
            for at in range(0, len(picked), 1024):
                part = picked.slice(at, 1024)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _list_array(list(_document_sets(part.column(1), width)))], names=["row", "grams"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(run, "row long, grams array<long>")


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                   crowded_column: int = CROWDED_COLUMN) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` % Jaccard similarity.

    ``docs`` needs doc_id and text.  Words are separated by white space, ASCII case is
    ignored; a text with fewer than ``width`` words has one n-gram.  Returns doc_id,
    n_shingles (set size) and component_id (smallest doc_id of the group) for every row.
    Texts that are null or without words have size 0 and form groups of their own.  Rows
    without a doc_id keep a null component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = stored(_with_prefixes(docs, width, percent), "ngram-prefixes")
    kinds = ["n", "h1", "h2"]
    matrix = stored(known.where("n > 0 AND doc_id IS NOT NULL").groupBy(*kinds)
                    .agg(F.min("doc_id").alias("row")), "ngram-rows")
    entries = known.join(matrix.select("row"), F.col("doc_id") == F.col("row")) \
        .select("n", "row", F.posexplode("prefix").alias("pos", "gram")) \
        .select("gram", "n", F.col("pos").cast("long").alias("pos"), "row")
    blocks = entries.repartition("gram").sortWithinPartitions("gram", "n", "row").mapInArrow(
        _column_blocks(percent, crowded_column), "block long, row long, n long")
    tiles = stored(_tiles(stored(blocks.distinct(), "ngram-blocks"), percent), "ngram-tiles")
    # Bitmaps take few bytes but much comparing, so tasks are sized by rows.
    blocks = tiles.join(known.select(F.col("doc_id").alias("row"), "parity"), "row") \
        .repartition(tiles.count() // TASK_ROWS + 1, "block", "i", "j") \
        .groupBy("block", "i", "j").applyInArrow(_may_link(percent), "block long, row long, n long")
    blocks = stored(blocks.distinct(), "ngram-partners")
    sets = _whole_sets(docs, blocks, width)
    links = _tiles(blocks, percent).join(sets, "row").groupBy("block", "i", "j") \
        .applyInArrow(_tile_links(percent), "a long, b long")
    components = connected_components(links)
    return known.select("doc_id", *kinds).join(matrix, kinds, "left") \
        .join(components, F.col("row") == F.col("node"), "left") \
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "row", "doc_id")).alias("component_id"))


def group_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: groups of near-equal documents of the documents table."""
    return similar_groups(read_table(spark, base_dir, "documents"))
