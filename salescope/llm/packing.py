"""Packing tokenised documents into training sequences of fixed length.

Documents are tokenised once into pieces that each fit a sequence.  Full pieces are
sequences of their own.  The rest is packed in blocks: every block is a bounded, random
share of the pieces, filled by best fit and then improved by local search, which exchanges
pieces between underfull bins (one for one, two for one, or a move) whenever that raises the
sum of squared fills, until bins run empty.
"""

from __future__ import annotations

import base64
import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import read_table, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces packed together; a block leaves at most about one bin half empty.
BLOCK_PIECES = 16_384
# Distinct words whose tokens a task remembers.
REMEMBERED_WORDS = 400_000
# Failed attempts after which the search leaves a bin as it is.
TRIES_PER_BIN = 32

# How a byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE_SPACE = re.compile(r"\s ")


class TokenBytes(dict):
    """Little-endian 32-bit token ids of `` word``, encoded when first asked for.

    A blank after a non-blank always starts a new token, so a text is the sum of its words.
    """

    def __init__(self, ranks_path: str, added: Mapping[str, int] | None = None) -> None:
        """``added`` holds tokens beside the ranks, such as an end-of-text sign, with their ids.
        They are taken out of a text before the rest is encoded."""
        import tiktoken
        self._added = {token: np.array([i], "<u4").tobytes() for token, i in (added or {}).items()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._any_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self.encode(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = found
        return found

    def of_text(self, text: str) -> bytes:
        if self._any_added and self._any_added.search(text):
            return b"".join([self._added.get(part) or self._plain(part) for part in self._any_added.split(text) if part])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if _DOUBLE_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, ranks_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 added: Mapping[str, int] | None = None) -> DataFrame:
    """Tokenise whole texts into pieces of at most ``sequence_tokens`` tokens.

    Returns doc_id, piece (from 0), start (the document's tokens before the piece), length
    and ids (little-endian unsigned 32-bit token ids).  Every document ends with one
    end-of-text token, which is all that a null or empty text has.  Only the first
    piece of a longer document is shorter than a sequence.  Other columns are dropped.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(ranks_path, added)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
                part = batch.slice(at, 512)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = tokens.of_text(text.as_py() or "") + end
                    n = len(ids) // 4
                    bounds = [0, *range(n % sequence_tokens or sequence_tokens, n + 1, sequence_tokens)]
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                        for name, value in zip(rows, (doc_id, piece, start, stop - start, ids[4 * start:4 * stop])):
                            rows[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["piece"], pa.int32()),
                     pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int64()),
                     pa.array(rows["ids"], pa.binary())], names=list(rows))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    spaces: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        at = bisect_left(spaces, (n, -1))
        if at < len(spaces):
            left, k = spaces.pop(at)
        else:
            left, k = room, len(bins)
            bins.append([])
        bins[k].append(int(i))
        if left > n:
            insort(spaces, (left - n, k))
    return bins


def _improve(bins: list[list[int]], lengths: np.ndarray, room: int) -> list[list[int]]:
    """Move tokens from emptier to fuller underfull bins until no exchange helps.

    Every accepted exchange makes the fuller bin fuller, so the sum of squared fills rises
    and the search ends.
    """
    fill = [int(lengths[b].sum()) for b in bins]
    order = sorted((k for k in range(len(bins)) if fill[k] < room), key=lambda k: fill[k])
    for giver in order:
        tries = 0
        for taker in reversed(order):
            if taker == giver or not bins[giver] or fill[taker] < fill[giver] or tries >= TRIES_PER_BIN:
                continue
            space = room - fill[taker]
            if not space:
                continue
            tries += 1
            best, gain = None, 0
            own, other = bins[giver], bins[taker]
            returned = [((), 0), *(((j,), int(lengths[j])) for j in other)]
            offered = [((i,), int(lengths[i])) for i in own]
            offered += [((i, k), int(lengths[i] + lengths[k])) for x, i in enumerate(own[:12]) for k in own[x + 1:12]]
            for out, n in offered:
                for back, m in returned:
                    if gain < n - m <= space:
                        best, gain = (out, back), n - m
            if best:
                out, back = best
                bins[giver] = [i for i in own if i not in out] + list(back)
                bins[taker] = [j for j in other if j not in back] + list(out)
                fill[giver] -= gain
                fill[taker] += gain
                tries = 0
    return [b for b in bins if b]


def pack_lengths(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Bins of piece numbers whose lengths add up to at most ``room``."""
    return _improve(_best_fit(lengths, room), lengths, room)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (tokens before the piece in its sequence).

    ``pieces`` needs doc_id, piece and length; other columns stay.  Repeated rows are
    packed as often as they occur.  A sequence id is the block's number and the bin's
    number within it.
    """
    pieces = pieces.drop("sequence_id", "offset")
    part = F.when(F.col("length") < sequence_tokens, 1).otherwise(0)
    loose = pieces.agg(F.sum(part)).first()[0] or 0
    blocks = max(1, round(loose / BLOCK_PIECES))
    # Full pieces need no company: they get blocks of their own kind, spread alike.
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, members in enumerate(pack_lengths(lengths, sequence_tokens)):
            sequence[members] = 2 * (k * blocks + key[0].as_py())
            offset[members] = np.cumsum([0, *lengths[members[:-1]]])
        return rows.drop_columns(["_block"]).append_column("sequence_id", pa.array(sequence)) \
            .append_column("offset", pa.array(offset))

    packed = pieces.where(F.col("length") < sequence_tokens).withColumn("_block", block) \
        .groupBy("_block").applyInArrow(run, schema)
    full = pieces.where(F.col("length") >= sequence_tokens).withColumns({
        "sequence_id": F.monotonically_increasing_id() * 2 + 1, "offset": F.lit(0).cast("long")})
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents with their place in a sequence, and the CRC-32 of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    pieces = token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), added=added).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "token-pieces")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: pack the documents table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
