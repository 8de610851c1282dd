"""Language identification: multinomial naive Bayes over hashed byte n-grams.

Runs of three and four bytes of the lower-cased text, with everything but letters taken
as one blank, are hashed into a fixed number of slots.  Training counts the slots per
language over a bounded sample of labelled rows; prediction adds up the log-probabilities
of all n-grams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import text_arrays as ta
from salescope.llm.tables import held_out, read_table

SLOTS = 1 << 16
# Labelled rows that a model is fitted on at most (about this many, drawn by a hash of the text).
TRAINING_ROWS = 20_000
SMOOTHING = 0.5
# A text is as sure as its first so many n-grams would make it: n-grams overlap, so their
# evidence is not independent and would push every score to 1.
EVIDENCE_GRAMS = 40
UNKNOWN = "und"

_FOLDED = np.full(256, 32, dtype=np.uint64)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """Languages in alphabetical order, and log-probabilities by slot and language."""
    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def _gram_slots(piece: ta.Slice) -> list[np.ndarray]:
    """Slot of the n-gram starting at each byte, for n of 3 and 4; a text's last bytes run
    into the following text of the slice only through the blank put between them."""
    codes = _FOLDED[piece.data]
    keep = (codes != 32) | np.append(codes[1:] != 32, False)
    codes = codes.astype(np.uint32)
    n = len(codes)
    found = []
    for width, factor in ((3, 0x9E3779B1), (4, 0x85EBCA77)):
        total = np.zeros(n, np.uint32)
        for j in range(width):
            total *= np.uint32(257)
            total[:n - j] += codes[j:]
        slots = (total * np.uint32(factor)) >> np.uint32(16)
        slots[~keep] = SLOTS
        for end in range(1, width):
            at = piece.offsets[1:] - end
            slots[at[at >= piece.offsets[:-1]]] = SLOTS
        found.append(slots)
    return found


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for lang in set(langs):
            texts = batch.column(0).filter(pa.array(langs == lang))
            rows[lang] = rows.get(lang, 0) + len(texts)
            total = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
            for piece in ta.slices(texts):
                for slots in _gram_slots(piece):
                    total += np.bincount(slots, minlength=SLOTS + 1)[:SLOTS]
    if counts:
        yield pa.RecordBatch.from_pydict({
            "lang": list(counts), "n_rows": [rows[k] for k in counts],
            "counts": [v.tobytes() for v in counts.values()]})


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang",
        max_rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most about ``max_rows`` rows with a text and a label.

    Equal texts are drawn together.  Without any labelled row the model knows no language
    and predicts ``und`` for every text.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("lang")) \
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = max_rows / max(1, rows.count())
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    counted = drawn.repartition(8).mapInArrow(_count_grams, "lang string, n_rows long, counts binary").collect()
    languages = sorted({r["lang"] for r in counted})
    counts = np.full((SLOTS, len(languages)), SMOOTHING)
    n_rows = np.ones(len(languages))
    for r in counted:
        at = languages.index(r["lang"])
        counts[:, at] += np.frombuffer(r["counts"], np.int64)
        n_rows[at] += r["n_rows"]
    log_probs = np.log(counts / counts.sum(axis=0)) if languages else counts
    return Model(languages, log_probs.astype(np.float32), np.log(n_rows / n_rows.sum()) if languages else n_rows)


def _score_texts(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Best language (index) and its probability for every text; -1 without any letter."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    table = np.vstack([model.log_probs, np.zeros((1, len(model.languages)), np.float32)])
    for piece in ta.slices(texts):
        filled = np.flatnonzero(np.diff(piece.offsets))
        if not len(filled):
            continue
        starts = piece.offsets[:-1][filled]
        sums, grams = np.zeros((len(filled), len(model.languages))), np.zeros(len(filled))
        for slots in _gram_slots(piece):
            for k in range(len(model.languages)):
                sums[:, k] += np.add.reduceat(table[:, k][slots], starts, dtype=np.float64)
            grams += np.add.reduceat((slots < SLOTS).astype(np.int64), starts)
        sums *= np.minimum(1, EVIDENCE_GRAMS / np.maximum(grams, 1))[:, None]
        sums += model.log_priors
        chances = np.exp(sums - sums.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        best[piece.first + filled] = chances.argmax(axis=1)
        score[piece.first + filled] = chances.max(axis=1)
    return best, score


def predict(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; other columns stay.

    A text that is null, empty or has no letter gets ``und`` with score 0.  Columns of
    ``docs`` that are named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    # Letters of any script; Spark's regular expressions know Unicode classes.
    docs = docs.withColumn("_letters", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            best, score = _score_texts(batch.column(names.index(text_column)), model) \
                if model.languages else (np.full(len(batch), -1), np.zeros(len(batch)))
            known = batch.column(names.index("_letters")).to_numpy(zero_copy_only=False) & (best >= 0)
            langs = pc.take(pa.array([*model.languages, UNKNOWN]),
                            pa.array(np.where(known, best, len(model.languages))))
            keep = [i for i, name in enumerate(names) if name != "_letters"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep), langs, pa.array(np.where(known, score, 0.0))],
                names=[*(names[i] for i in keep), "lang_pred", "score"])

    schema = docs.drop("_letters").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: language of every document, learned from the rows that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs.where(~held_out()))
    found = predict(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
