"""Removing lines that many documents share, such as menus, notices and share buttons.

One pass counts the documents that hold each line, as 128-bit hashes that are combined before
they are shuffled.  The lines to remove go into an index: per shard a minimal perfect hash
gives each line a slot in two compact arrays, of fingerprints and of document counts.  A
second pass looks every line of every document up in these arrays, so lines are never joined
with documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import read_table, stored
from salescope.llm.text_arrays import U64, mix

MIN_DOCUMENTS = 10
# Lines in one shard of the index: what one task builds at once.
SHARD_LINES = 1 << 20
# Index shards that a task holds at once, each about 13 bytes a line.  A larger index is applied
# in several passes over the documents.
SHARDS_AT_ONCE = 8

_BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """Each line without white space at its ends and with A-Z in lower case."""
    return [line.strip(_BLANKS).lower() for line in (text or "").encode().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes a key: one finds its slot, the other is its fingerprint."""
    digests = b"".join([hashlib.blake2b(key, digest_size=16).digest() for key in keys])
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def count_lines(docs: DataFrame) -> DataFrame:
    """In how many documents each line stands: slot_hash, fingerprint, documents.

    Empty lines are left out.  Rows that repeat a doc_id count as documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[bytes] = []
            for text in batch.column(0):
                keys += set(line_keys(text.as_py())) - {b""}
            found, counts = np.unique(_hashes(keys), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(counts)],
                                             ["slot_hash", "fingerprint", "documents"])

    return docs.select("text").mapInArrow(run, "slot_hash long, fingerprint long, documents long") \
        .groupBy("slot_hash", "fingerprint").agg(F.sum("documents").alias("documents"))


class LineIndex(NamedTuple):
    """A shard of the index: a minimal perfect hash over its lines and two arrays by slot.

    On each level of the perfect hash every remaining line chooses one bit.  Lines that chose a
    bit alone keep it and the others go on to the next level.  A line's slot is the number of
    set bits before its own.  ``words`` holds the bits of all levels in a row, ``ranks`` the set
    bits before each word and ``ends`` the first bit of each level and the end of the last.
    """
    words: np.ndarray
    ranks: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    documents: np.ndarray

    @staticmethod
    def _choices(lines: np.ndarray, level: int, size: int) -> np.ndarray:
        both = lines.view(U64)
        return (mix(both[:, 0] ^ mix(both[:, 1] + U64(level))) % U64(size)).astype(np.int64)

    @classmethod
    def build(cls, lines: np.ndarray, documents: np.ndarray) -> LineIndex:
        """``lines`` are distinct pairs of hashes, ``documents`` their counts."""
        bits, ends, left = [], [0], lines
        while len(left):
            size = 2 * len(left)
            choices = cls._choices(left, len(bits), size)
            alone = np.bincount(choices, minlength=size) == 1
            bits.append(alone)
            ends.append(ends[-1] + size)
            left = left[~alone[choices]]
        packed = np.packbits(np.concatenate([*bits, np.zeros(-ends[-1] % 64 + 64, bool)]), bitorder="little")
        words = packed.view("<u8")
        ranks = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        index = cls(words, ranks, np.array(ends), np.zeros(len(lines), np.int64), np.zeros(len(lines), np.uint32))
        slots = index._slots(lines)
        index.fingerprints[slots] = lines[:, 1]
        index.documents[slots] = documents
        return index

    def _slots(self, lines: np.ndarray) -> np.ndarray:
        """Slots of the lines it was built from; for other lines any slot or -1."""
        slots, left = np.full(len(lines), -1), np.arange(len(lines))
        for level, (start, end) in enumerate(zip(self.ends, self.ends[1:])):
            at = start + self._choices(lines[left], level, end - start)
            word, bit = self.words[at >> 6], (at & 63).astype(U64)
            hit = (word >> bit) & U64(1) == 1
            below = np.bitwise_count(word & ((U64(1) << bit) - U64(1)))
            slots[left[hit]] = (self.ranks[at >> 6] + below)[hit]
            left = left[~hit]
        return slots

    def documents_of(self, lines: np.ndarray) -> np.ndarray:
        """In how many documents each line stands; 0 for lines that are not in the index."""
        slots = self._slots(lines)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == lines[known, 1]
        return np.where(known, self.documents[slots] if len(self.documents) else 0, 0)


def build_index(counts: DataFrame, min_documents: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES) -> DataFrame:
    """Index of the lines that stand in at least ``min_documents`` documents.

    Returns a row per shard: its number from 0, the number of shards, and the arrays of its
    ``LineIndex``.  A line's slot hash, modulo the number of shards, is its shard.
    """
    common = stored(counts.where(F.col("documents") >= min_documents), "common-lines")
    shards = max(1, -(-common.count() // shard_lines))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lines = np.stack([rows["slot_hash"].to_numpy(), rows["fingerprint"].to_numpy()], axis=1)
        index = LineIndex.build(lines, np.minimum(rows["documents"].to_numpy(), 0xFFFFFFFF))
        return pa.table({"shard": [key[0].as_py()], "shards": [shards]}
                        | {name: [part.tobytes()] for name, part in index._asdict().items()})

    return common.withColumn("shard", F.pmod("slot_hash", F.lit(shards))).groupBy("shard").applyInArrow(
        run, "shard long, shards long, words binary, ranks binary, ends binary, fingerprints binary, documents binary")


def _remove(docs: DataFrame, shards: dict[int, LineIndex], of: int) -> DataFrame:
    """Take the lines that the given shards hold out of the texts and add to n_dropped."""
    names = docs.columns
    held = docs.sparkSession.sparkContext.broadcast({k: index._asdict() for k, index in shards.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {k: LineIndex(**parts) for k, parts in held.value.items()}
        for batch in batches:
            texts = batch.column(names.index("text"))
            keys = [line_keys(text.as_py()) for text in texts]
            lines = _hashes([key for of_text in keys for key in of_text])
            shard = lines[:, 0] % of
            drop = np.zeros(len(lines), bool)
            for k, index in indexes.items():
                mine = np.flatnonzero(shard == k)
                drop[mine] = index.documents_of(lines[mine]) > 0
            ends = np.cumsum([len(of_text) for of_text in keys])
            kept, dropped = [], []
            for text, end, of_text in zip(texts, ends, keys):
                out = drop[end - len(of_text):end]
                dropped.append(int(out.sum()))
                kept.append("\n".join([line for line, gone in zip(text.as_py().split("\n"), out) if not gone])
                            if dropped[-1] else text.as_py() or "")
            columns = dict(zip(names, batch.columns))
            columns["text"] = pa.array(kept, pa.string())
            columns["n_dropped"] = pa.array(np.add(columns["n_dropped"].to_numpy(), dropped), pa.int64())
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return docs.mapInArrow(run, docs.schema)


def drop_common_lines(docs: DataFrame, index: DataFrame, shards_at_once: int = SHARDS_AT_ONCE) -> DataFrame:
    """Take every line that the index holds out of the texts, wherever it stands.

    Adds n_lines (before dropping; a null or empty text is one empty line) and n_dropped;
    columns of these names are replaced and all others stay.  The remaining lines keep their
    order and their white space.  A text that loses all lines, like a null text, becomes empty.
    """
    docs = docs.withColumns({"text": F.coalesce("text", F.lit("")),
                             "n_lines": F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long"),
                             "n_dropped": F.lit(0).cast("long")})
    numbers = [row["shard"] for row in index.select("shard").orderBy("shard").collect()]
    for at in range(0, len(numbers), shards_at_once):
        rows = index.where(F.col("shard").isin(numbers[at:at + shards_at_once])).collect()
        types = {"words": U64, "ranks": np.uint32, "ends": np.int64, "fingerprints": np.int64, "documents": np.uint32}
        shards = {row["shard"]: LineIndex(*(np.frombuffer(row[name], kind) for name, kind in types.items())) for row in rows}
        docs = _remove(docs if at == 0 else stored(docs, "fewer-lines"), shards, rows[0]["shards"])
    return docs


def dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: drop lines that stand in ten or more documents and digest what is left of each text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    index = stored(build_index(count_lines(docs)), "line-index")
    return drop_common_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
