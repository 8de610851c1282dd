"""SentencePiece encoding and decoding of whole texts.

A text is marked (every blank becomes the sign ``▁``, one more goes in front) and cut into
words before each run of signs; no piece reaches across such a cut.  The distinct words
of a batch are sorted, which lays them out as a trie in depth-first order: a word keeps the forward
states of the prefix that it shares with the word before it, and only the rest is searched.

For a unigram vocabulary the forward state is the best sum of scores (Viterbi).  In a
merge vocabulary, whose scores are merge ranks, a piece may follow another only if merging
would leave the two apart; exactly one path stays allowed, and it is the merged text.
Results are those of the sentencepiece library for vocabularies without text normalisation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import read_table

MARK = "▁"
# A literal mark in a text is spelled in bytes, so that decoding gives it back.
_LITERAL_MARK = "￿"
_WORD = re.compile(" *[^ ]+| +")
BATCH_TEXTS = 1_024
# Distinct words whose pieces a task remembers.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000
# Characters by whose last ones pieces are looked up.
ENDING = 3


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model file."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        self.ids = {model.id_to_piece(i): i for i in range(n)
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(n) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        # Merge ranks count down from 0 in steps of 1; log-probabilities do not.
        self.merges = all(float(s).is_integer() for s in self.scores.values())
        # What each id spells, as one run of bytes.
        spelled = [b"\xef\xbf\xbd"] * (n + 1)
        for piece, i in self.ids.items():
            spelled[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            spelled[i] = bytes([byte])
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_ends = np.cumsum([len(part) for part in spelled])
        self._spelled_lengths = np.array([len(part) for part in spelled])
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        # Lengths of the pieces with the same last characters, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) >= ENDING:
                lengths.setdefault(piece[-ENDING:], set()).add(len(piece))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        self._edges: dict[str, tuple[list, list]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids spell; ids outside the vocabulary spell a replacement sign."""
        known = np.where((ids >= 0) & (ids < len(self._spelled_ends)), ids, len(self._spelled_ends) - 1)
        lengths = self._spelled_lengths[known]
        # Each byte's place: its distance from the end of its id's bytes, both in the result and in the run.
        shift = self._spelled_ends[known] - np.cumsum(lengths)
        return self._spelled[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()

    def spell(self, character: str) -> bytes:
        """Little-endian ids of the bytes of a character without a piece."""
        raw = character.replace(_LITERAL_MARK, MARK).encode()
        found = [self.bytes.get(b, self.unknown) for b in raw] if self.bytes else [self.unknown]
        return np.array(found, "<i4").tobytes()

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts at the left and right end of a piece while it is merged from its
        characters, each with the score of the merge that takes it up."""
        if piece not in self._edges:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if score == -np.inf:
                    break
                if at == 0:
                    left.append((parts[0], score))
                if -at == len(parts) - 2:
                    right.append((parts[-1], score))
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            self._edges[piece] = [*left, (parts[0], -np.inf)], [*right, (parts[-1], -np.inf)]
        return self._edges[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces never joins parts of both.

        The ends that face each other are joined if that merge comes before the merges that
        take up either of them; of equal merges the leftmost comes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            ends, starts = iter(self.edges(left)[1]), iter(self.edges(right)[0])
            (a, a_taken), (b, b_taken) = next(ends), next(starts)
            while True:
                joined = self.scores.get(a + b, -np.inf)
                if joined > a_taken and joined >= b_taken and joined > -np.inf:
                    known = False
                    break
                if a_taken == b_taken == -np.inf:
                    known = True
                    break
                if a_taken >= b_taken:
                    a, a_taken = next(ends)
                else:
                    b, b_taken = next(starts)
            if len(self._apart) < REMEMBERED_PAIRS:
                self._apart[left, right] = known
        return known


def _best_end(word: str, end: int, totals: list[float], vocabulary: Vocabulary) -> tuple[float, int]:
    """Best sum of scores of the first ``end`` characters, and where its last piece starts."""
    best, at = totals[end - 1] + vocabulary.unknown_score, end - 1
    for start in range(max(0, end - vocabulary.longest), end):
        total = totals[start] + vocabulary.scores.get(word[start:end], -np.inf)
        if total > best:
            best, at = total, start
    return best, at


def _merged_end(word: str, end: int, last: list[str | None], vocabulary: Vocabulary) -> int:
    """Where the last piece of the first ``end`` characters starts once they are merged."""
    scores, stay_apart = vocabulary.scores, vocabulary.stay_apart
    for length in (*vocabulary.lengths.get(word[max(0, end - ENDING):end], ()), *range(ENDING - 1, 1, -1)):
        start = end - length
        if start >= 0:
            piece = word[start:end]
            if piece in scores and (not start or stay_apart(last[start], piece)):
                return start
    return end - 1


def segment_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Piece ids of each marked word; words sharing a prefix share its forward pass."""
    out = {}
    coded, merges = vocabulary.coded, vocabulary.merges
    totals, last = [0.0], [""]      # by prefix length: score and last piece
    before = ""
    for word in sorted(words):
        shared = 0
        for x, y in zip(before, word):
            if x != y:
                break
            shared += 1
        del totals[shared + 1:], last[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            if merges:
                start = _merged_end(word, end, last, vocabulary)
            else:
                total, start = _best_end(word, end, totals, vocabulary)
                totals.append(total)
            last.append(word[start:end])
        # Walk back from the last piece to the first.
        ids, end = [], len(word)
        while end:
            piece = last[end]
            ids.append(coded.get(piece) or vocabulary.spell(piece))
            end -= len(piece)
        out[word] = b"".join(reversed(ids))
        before = word
    return out


def _marked_words(text: str) -> list[str]:
    return _WORD.findall(" " + text) if text else []


def _marked(word: str) -> str:
    return word.replace(MARK, _LITERAL_MARK).replace(" ", MARK)


def _lists(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode_texts(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of int) to every row; a null or empty text has none.

    Whole texts are encoded.  Other columns stay; one named piece_ids is replaced.
    """
    docs = docs.drop("piece_ids")
    at_text = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_path)
        known: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = [_marked_words(t.as_py() or "") for t in part.column(at_text)]
                new = {w for words in texts for w in words if w not in known}
                marked = {w: _marked(w) for w in new}
                found = segment_words(set(marked.values()), vocabulary)
                own = {w: found[m] for w, m in marked.items()}
                if len(known) + len(own) <= REMEMBERED_WORDS:
                    known.update(own)
                rows = [b"".join([known[w] if w in known else own[w] for w in words]) for words in texts]
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(rows)], names=[*part.schema.names, "piece_ids"])

    return docs.mapInArrow(run, docs.withColumn("piece_ids", F.array().cast("array<int>")).schema)


def decode_pieces(pieces: DataFrame, model_path: str, ids_column: str = "piece_ids") -> DataFrame:
    """Add ``decoded``: the text that the piece ids spell (null ids: empty)."""
    pieces = pieces.drop("decoded")
    at_ids = pieces.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model_path)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = [vocabulary.decode(ids.values.to_numpy()).decode("utf-8", "replace")[1:] if ids.is_valid else ""
                         for ids in part.column(at_ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    return pieces.mapInArrow(run, pieces.withColumn("decoded", F.lit("").cast("string")).schema)


def encode_corpus(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Job: piece ids of every document, and whether decoding them gives its text back."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decode_pieces(encode_texts(docs, model_path), model_path)
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
