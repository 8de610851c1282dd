"""Mining fixed phrases: runs of two to four words that occur together more than their parts suggest.

Words that are frequent enough get ids, and a phrase is its ids packed into one number.  Phrases
are counted in counting quotient filters: an invertible permutation spreads the packed numbers
evenly, their upper bits (the shard and the quotient) are implied by the place in the filter, and
the remaining bits are stored in full.  So a counter takes a few bytes and no two phrases are ever
confused.  Tasks write a sorted filter per shard, and the filters of a shard are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import read_table, stored
from salescope.llm.text_arrays import U64, Slice, mix, slices, words

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

# Words that get a compact id.  Phrases with other words are counted as plain rows.
MAX_IDS = 1 << 24
# Phrase occurrences that a task gathers before it writes a filter per shard, and about as many
# as the filters of one shard hold together.
GATHERED_PHRASES = 1 << 21

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False


def _word_spans(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last one."""
    inside = np.concatenate([[False], _WORD_BYTES[piece.data], [False]])
    fresh = np.zeros(len(piece.data) + 1, bool)
    fresh[piece.offsets] = True
    starts = inside[1:] & (~inside[:-1] | fresh)
    ends = inside[:-1] & (~inside[1:] | fresh)
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _language_words(batch: pa.RecordBatch) -> Iterator[tuple[Slice, np.ndarray, np.ndarray]]:
    """For slices of a batch (text, lang): the slice, each word's key and its document.

    A key is a hash of the language and the word, so that equal words of two languages differ.
    """
    langs = batch.column(1).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
                      for lang in langs.dictionary.to_pylist()], U64)[langs.indices.to_numpy()]
    for piece in slices(batch.column(0)):
        found = words(piece, _WORD_BYTES)
        yield piece, mix(found.hashes ^ salts[piece.first + found.rows]), found.rows


def _with_language(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word (A-Z in lower case) per language: lang, word, word_key, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, keys, rows in _language_words(batch):
                begin, end = _word_spans(piece)
                found, first, counts = np.unique(keys, return_index=True, return_counts=True)
                data = piece.data.tobytes()
                texts = [data[a:b].lower() for a, b in zip(begin[first].tolist(), end[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(piece.first + rows[first])), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "word", "word_key", "n"])

    return _with_language(docs).mapInArrow(run, "lang string, word string, word_key long, n long") \
        .groupBy("lang", "word", "word_key").agg(F.sum("n").alias("n"))


class Packing(NamedTuple):
    """How ids of up to four words become two numbers: ``bits`` an id, the lowest 64 bits in the
    first number and the others in the second.  Missing words have id 0."""
    bits: int

    def pack(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.zeros(len(ids[0]), U64), np.zeros(len(ids[0]), U64)
        for i, column in enumerate(ids):
            at = i * self.bits
            if at < 64:
                low |= column << U64(at)
            if at >= 64:
                high |= column << U64(at - 64)
            elif at + self.bits > 64:
                high |= column >> U64(64 - at)
        # Permute: the low number takes in the high one, which stays as it is.
        return mix(low ^ mix(high)), high

    def unpack(self, mixed: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        low, ids = _unmix(mixed) ^ mix(high), []
        for i in range(MAX_WORDS):
            at = i * self.bits
            column = low >> U64(at) if at < 64 else high >> U64(at - 64)
            if at < 64 < at + self.bits:
                column = column | high << U64(64 - at)
            ids.append(column & U64((1 << self.bits) - 1))
        return ids

    @property
    def high_bytes(self) -> int:
        return max(0, -(-(MAX_WORDS * self.bits - 64) // 8))


def _unmix(x: np.ndarray) -> np.ndarray:
    """The number that ``mix`` turned into ``x``."""
    x = x ^ (x >> U64(31)) ^ (x >> U64(62))
    x = x * U64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> U64(27)) ^ (x >> U64(54))
    x = x * U64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> U64(30)) ^ (x >> U64(60))


class Counters(NamedTuple):
    """Distinct permuted phrases in ascending order, and their counts."""
    mixed: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    @classmethod
    def merge(cls, mixed: np.ndarray, high: np.ndarray, counts: np.ndarray) -> Counters:
        order = np.argsort(mixed, kind="stable")
        if (np.diff(high[order]).astype(bool) & (np.diff(mixed[order]) == 0)).any():
            order = np.lexsort((high, mixed))
        mixed, high = mixed[order], high[order]
        first = np.flatnonzero(np.concatenate([[True], (mixed[1:] != mixed[:-1]) | (high[1:] != high[:-1])])[:len(mixed)])
        return cls(mixed[first], high[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0])


FILTER_SCHEMA = "shard int, size long, runs binary, remainders binary, high binary, counters binary, large binary"
_FILTER_ARROW = pa.schema([("shard", pa.int32()), ("size", pa.int64()),
                           *((name, pa.binary()) for name in ("runs", "remainders", "high", "counters", "large"))])


def _low_bytes(numbers: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _from_bytes(data: bytes, width: int, n: int) -> np.ndarray:
    whole = np.zeros((n, 8), np.uint8)
    whole[:, :width] = np.frombuffer(data, np.uint8).reshape(n, width)
    return whole.view("<u8").ravel()


def _remainder_bytes(size: int, shard_bits: int) -> int:
    """Whole bytes that a filter of this size keeps of each number, so that it has about a
    quotient an entry."""
    return -(-(64 - shard_bits - max(size, 1).bit_length() + 1) // 8)


def write_filter(shard: int, entries: Counters, shard_bits: int, packing: Packing) -> dict:
    """A shard's counting quotient filter.

    ``runs`` has a set bit for each entry and a clear bit after each quotient's entries.  Counts
    from 255 on are kept in ``large``.
    """
    size = len(entries.mixed)
    width = _remainder_bytes(size, shard_bits)
    quotient_bits = max(0, 64 - shard_bits - 8 * width)
    quotients = (entries.mixed >> U64(8 * width)) & U64((1 << quotient_bits) - 1)
    runs = np.zeros(size + (1 << quotient_bits), bool)
    runs[quotients.astype(np.int64) + np.arange(size)] = True
    return {"shard": shard, "size": size, "runs": np.packbits(runs).tobytes(),
            "remainders": _low_bytes(entries.mixed, width), "high": _low_bytes(entries.high, packing.high_bytes),
            "counters": np.minimum(entries.counts, 255).astype(np.uint8).tobytes(),
            "large": entries.counts[entries.counts >= 255].astype("<i8").tobytes()}


def read_filter(row: dict, shard_bits: int, packing: Packing) -> Counters:
    size = row["size"]
    width = _remainder_bytes(size, shard_bits)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["runs"], np.uint8))) - np.arange(size)
    mixed = _from_bytes(row["remainders"], width, size) | quotients.astype(U64) << U64(8 * width)
    if shard_bits:
        mixed |= U64(row["shard"]) << U64(64 - shard_bits)
    counts = np.frombuffer(row["counters"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["large"], "<i8")
    return Counters(mixed, _from_bytes(row["high"], packing.high_bytes, size), counts)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word keys of slices of a batch, and how many words each piece still has from there on."""
    for piece, keys, rows in _language_words(batch):
        begin, _ = _word_spans(piece)
        # Both grow along the slice, so their sum changes wherever a piece or document ends.
        pieces = np.cumsum(_BREAKS[piece.data])[begin] + rows
        ends = np.flatnonzero(np.diff(pieces, append=-1)) + 1
        yield keys, np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(keys))


def count_phrases(docs: DataFrame, vocabulary: DataFrame, min_count: int = MIN_COUNT, *, max_ids: int = MAX_IDS,
                  gathered: int = GATHERED_PHRASES) -> DataFrame:
    """Phrases of two to four words with at least ``min_count`` occurrences.

    ``vocabulary`` holds the words (word_key, n) that occur at least as often.  A phrase can't
    be more frequent than its rarest word.  Returns phrase (the words' keys) and a (its count).
    """
    spark = docs.sparkSession
    totals = vocabulary.agg(F.count("*"), F.sum("n")).first()
    with_ids = vocabulary if totals[0] <= max_ids else vocabulary.orderBy(F.desc("n"), "word_key").limit(max_ids)
    keys_by_id = np.sort(with_ids.select("word_key").toArrow()["word_key"].to_numpy().view(U64))
    packing = Packing(max(1, len(keys_by_id).bit_length()))
    shard_bits = max(0, ((totals[1] or 0) * (MAX_WORDS - 1) // gathered).bit_length())
    held = spark.sparkContext.broadcast(keys_by_id)

    def known(keys: np.ndarray) -> np.ndarray:
        """Ids from 1; 0 for words without one."""
        if not len(held.value):
            return np.zeros(len(keys), U64)
        at = np.minimum(np.searchsorted(held.value, keys), len(held.value) - 1)
        return np.where(held.value[at] == keys, at + 1, 0).astype(U64)

    def filters(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        mixed, high = (np.concatenate(column) for column in zip(*parts))
        entries = Counters.merge(mixed, high, np.ones(len(mixed), np.int64))
        shard = (entries.mixed >> U64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(entries.mixed), int)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]])
        rows = [write_filter(int(shard[a]), Counters(*(column[a:b] for column in entries)), shard_bits, packing)
                for a, b in zip(bounds, bounds[1:]) if b > a]
        return pa.RecordBatch.from_pylist(rows, _FILTER_ARROW)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for keys, left in _runs(batch):
                ids = known(keys)
                for n in range(2, MAX_WORDS + 1):
                    columns = [ids[i:len(ids) - n + 1 + i] for i in range(n)]
                    if len(ids) >= n:
                        keep = (left[:len(ids) - n + 1] >= n) & np.logical_and.reduce([c > 0 for c in columns])
                        parts.append(packing.pack([c[keep] for c in columns]))
                        size += len(parts[-1][0])
                if size >= gathered:
                    yield filters(parts)
                    parts, size = [], 0
        if parts:
            yield filters(parts)

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        read = [read_filter(row, shard_bits, packing) for batch in rows.to_batches(256) for row in batch.to_pylist()]
        entries = Counters.merge(*(np.concatenate(column) for column in zip(*read)))
        often = entries.counts >= min_count
        ids = np.stack(packing.unpack(entries.mixed[often], entries.high[often]), axis=1)
        present = ids > 0
        keys = held.value[ids[present].astype(np.int64) - 1].view(np.int64)
        ends = np.concatenate([[0], np.cumsum(present.sum(axis=1))])
        return pa.table({"phrase": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys)),
                         "a": entries.counts[often]})

    def write_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, left in _runs(batch):
                plain = known(keys) == 0
                for n in range(2, MAX_WORDS + 1):
                    starts = np.flatnonzero(left >= n)
                    starts = starts[np.logical_or.reduce([plain[starts + i] for i in range(n)])]
                    phrases = np.stack([keys[starts + i] for i in range(n)], axis=1).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                        pa.array(np.arange(0, phrases.size + 1, n), pa.int32()), pa.array(phrases.ravel()))], ["phrase"])

    texts = _with_language(docs)
    counted = texts.mapInArrow(write, FILTER_SCHEMA).groupBy("shard") \
        .applyInArrow(merge, "phrase array<long>, a long")
    if totals[0] > max_ids:
        rest = texts.mapInArrow(write_rest, "phrase array<long>").groupBy("phrase").agg(F.count("*").alias("a"))
        counted = counted.unionByName(rest.where(F.col("a") >= min_count))
    return counted


def score_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Score each phrase by its weakest cut and drop phrases that mostly occur inside longer ones.

    A cut after k words leaves a first part found l times and a rest found r times; its score is
    floor(2,000,000 * a / (l + r)), at most a million.  The lowest score counts, ties to the
    smallest k.  A phrase goes if a longer one that holds it has at least 80 % of its
    occurrences.  Returns lang, phrase, a, l, r and score.
    """
    def exact(value):
        return F.col(value).cast("decimal(20,0)") if isinstance(value, str) else value.cast("decimal(20,0)")

    known = phrases.select("phrase", "a", F.lit(None).cast("string").alias("lang")) \
        .unionByName(vocabulary.select(F.array("word_key").alias("phrase"), F.col("n").alias("a"), "lang"))
    # The first cut starts with a single word, which knows the language.
    first = known.select(F.col("phrase").alias("first"), F.col("a").alias("l"), "lang")
    rest = known.select(F.col("phrase").alias("rest"), F.col("a").alias("r"))
    size = F.size("phrase")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .withColumns({"first": F.slice("phrase", 1, F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, size)}) \
        .join(first, "first").join(rest, "rest") \
        .withColumn("score", F.call_function("div", exact("a") * F.lit(2_000_000).cast("decimal(7,0)"),
                                             exact(F.col("l") + F.col("r"))))
    scored = cuts.groupBy("phrase", "a") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("phrase", at, n))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("phrase").agg(F.max("longer").alias("longer"))
    return scored.join(longer, "phrase", "left") \
        .where(F.col("longer").isNull() | (100 * exact("longer") < 80 * exact("a"))) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n (the language's words), score.

    Words are separated by blanks and tabs; phrases don't span line ends or any of ``.,;:!?``.
    Documents without a language count as language ``und``, repeated rows as often as they
    occur.  Ties go to the more frequent phrase, then to the first in byte order.
    """
    counted = stored(count_words(docs), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= min_count), "vocabulary")
    phrases = stored(count_phrases(docs, vocabulary, min_count), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Phrases that tie for the last places all stay until their words are known.
    leaders = stored(score_phrases(phrases, vocabulary).withColumn("place", F.rank().over(best))
                     .where(F.col("place") <= top), "leading-phrases")
    texts = leaders.select("phrase", F.posexplode("phrase").alias("at", "word_key")) \
        .join(vocabulary.select("word_key", "word"), "word_key").groupBy("phrase") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    return leaders.join(texts, "phrase").drop("phrase").withColumnRenamed("text", "phrase") \
        .withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))) \
        .where(F.col("rank") <= top).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: the 2000 best phrases of each language in the documents table."""
    return mine_collocations(read_table(spark, base_dir, "documents"))
