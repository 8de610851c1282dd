"""Toxicity scores from a small convolutional text classifier.

Words are hashed into slots of an embedding table.  Filters of width one, two and three
slide over the whole text, the strongest response of each filter is kept (max pooling), and
a logistic layer turns these responses into a score.  The network is trained in numpy on a
bounded sample of labelled rows, and applied where the texts lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import text_arrays as ta
from salescope.llm.tables import held_out, read_table

SLOTS = 1 << 18
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
# Labelled rows per class that the network is trained on at most (about this many).
ROWS_PER_CLASS = 6_000
EPOCHS = 6
BATCH_ROWS = 64
# Labelled rows of a language needed for a threshold of its own, per class.
CALIBRATION_ROWS = 30


@dataclass
class Model:
    """Weights, and the score from which a text counts as toxic, by language."""
    embeddings: np.ndarray
    filters: list[np.ndarray]          # per width: (width, DIMENSIONS, FILTERS)
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)


def _word_slots(piece: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words of a slice, each document followed by blanks (slot ``SLOTS``) as
    wide as the widest filter allows to overhang, and the start of each document."""
    found = ta.words(piece, ta.LETTERS)
    gap = max(WIDTHS) - 1
    n = len(piece.offsets) - 1
    slots = np.full(len(found.hashes) + n * gap, SLOTS, np.int32)
    slots[np.arange(len(found.hashes)) + found.rows * gap] = found.hashes >> ta.U64(64 - 18)
    return slots, found.bounds[:-1] + np.arange(n) * gap


def _responses(model: Model, slots: np.ndarray) -> np.ndarray:
    """Response of every filter at every word."""
    vectors = model.embeddings[slots]
    out = np.zeros((len(slots), len(WIDTHS) * FILTERS), np.float32)
    for k, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        part = out[:, k * FILTERS:(k + 1) * FILTERS]
        for j in range(width):
            part[:len(slots) - j] += vectors[j:] @ weights[j]
    return out


def _pooled(model: Model, slots: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    responses = _responses(model, slots)
    return responses, np.maximum.reduceat(responses, starts, axis=0)


def _logits(model: Model, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled + model.filter_bias, 0) @ model.output + model.bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _join_rows(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])


def _start_model(rows: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> Model:
    """The first embedding dimension starts as each slot's smoothed log odds between the
    classes, so that training refines evidence instead of finding it by chance."""
    seen = np.full((2, SLOTS + 1), 2.0)
    for slots, label in zip(rows, toxic):
        seen[int(label), np.unique(slots)] += 1
    odds = np.log(seen[1] / (toxic.sum() + 4)) - np.log(seen[0] / ((~toxic).sum() + 4))
    embeddings = rng.normal(0, 0.05, (SLOTS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds
    embeddings[SLOTS] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0] += 1 / len(weights)
    n = len(WIDTHS) * FILTERS
    return Model(embeddings, filters, np.full(n, -0.5, np.float32), np.full(n, 2 / n, np.float32), -1.0)


def _train(rows: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> Model:
    rng = np.random.default_rng(seed)
    model = _start_model(rows, toxic, rng)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(rows)
    moments: dict[str, list[np.ndarray]] = {}
    step = 0

    def adam(name: str, value: np.ndarray, gradient: np.ndarray, rate: float = 0.01) -> None:
        m, v = moments.setdefault(name, [np.zeros_like(value), np.zeros_like(value)])
        m += 0.1 * (gradient - m)
        v += 0.001 * (gradient ** 2 - v)
        value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    bias = np.array([model.bias], np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH_ROWS):
            step += 1
            chosen = order[at:at + BATCH_ROWS]
            slots, starts = _join_rows([rows[i] for i in chosen])
            responses, pooled = _pooled(model, slots, starts)
            active = np.maximum(pooled + model.filter_bias, 0)
            error = (_sigmoid(active @ model.output + bias[0]) - toxic[chosen]) * weight[chosen] / len(chosen)
            back = error[:, None] * model.output * (active > 0)
            # Only the word where a filter responded most strongly passes its gradient on.
            row_of = np.repeat(np.arange(len(chosen)), np.diff([*starts, len(slots)]))
            where, which = np.nonzero(responses == pooled[row_of])
            _, first = np.unique(row_of[where] * responses.shape[1] + which, return_index=True)
            where, which = where[first], which[first]
            passed = back[row_of[where], which].astype(np.float32)
            for k, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
                own = which // FILTERS == k
                column, change = which[own] % FILTERS, np.zeros_like(weights)
                for j in range(width):
                    at_word = np.minimum(where[own] + j, len(slots) - 1)
                    vectors = model.embeddings[slots[at_word]]
                    np.add.at(change[j].T, column, passed[own, None] * vectors)
                    np.add.at(model.embeddings, slots[at_word],
                              -0.05 * passed[own, None] * weights[j][:, column].T)
                adam(f"filter{k}", weights, change + 1e-4 * weights)
            model.embeddings[SLOTS] = 0
            adam("filter_bias", model.filter_bias, back.sum(axis=0).astype(np.float32))
            adam("output", model.output, (error @ active).astype(np.float32) + 1e-4 * model.output)
            adam("bias", bias, np.array([error.sum()], np.float32))
    model.bias = float(bias[0])
    return model


def _best_cut(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the widest gap among cuts with the best F1."""
    order = np.argsort(-logits)
    hits, taken = np.cumsum((toxic * weight)[order]), np.cumsum(weight[order])
    f1 = 2 * hits / (taken + (toxic * weight).sum())
    ranked = np.append(logits[order], logits.min() - 2)
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    best = best[np.argmax(ranked[best] - ranked[best + 1])]
    return float(ranked[best] + ranked[best + 1]) / 2


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for piece in ta.slices(batch.column(0)):
            slots, starts = _word_slots(piece)
            packed += [part.tobytes() for part in np.split(slots, starts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), *batch.columns[1:]],
                                         names=["slots", "toxic", "lang"])


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Train on at most about ``rows_per_class`` rows of each class.

    ``docs`` holds doc_id, text and lang, ``labels`` doc_id and toxic (0 or 1; null rows are
    left out).  lang serves only to set a threshold for each language.  A quarter of the
    sample is kept from training and sets the thresholds.  With fewer than two classes
    the model gives every text a score near 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    shares = {k: int(min(1, rows_per_class / n) * (1 << 20)) for k, n in counts.items()}
    drawn = known.where(F.when(F.col("toxic") == 1, part < shares.get(1, 0)).otherwise(part < shares.get(0, 0)))
    # The sample holds about 2 * rows_per_class short rows, so it can go to every task.
    rows = docs.select("doc_id", F.lower("text").alias("text"), "lang").join(F.broadcast(drawn), "doc_id") \
        .select("text", "toxic", "lang").mapInArrow(_pack_words, "slots binary, toxic int, lang string") \
        .toPandas()
    rows = rows.sample(frac=1, random_state=1).reset_index(drop=True)
    words = [np.frombuffer(b, np.int32) for b in rows.pop("slots")]
    toxic = rows["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        n = len(WIDTHS) * FILTERS
        return Model(np.zeros((SLOTS + 1, DIMENSIONS), np.float32),
                     [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS],
                     np.zeros(n, np.float32), np.zeros(n, np.float32), -5.0)
    kept = np.arange(len(words)) % 4 == 0
    model = _train([w for w, k in zip(words, kept) if not k], toxic[~kept])
    test = [w for w, k in zip(words, kept) if k]
    logits = np.concatenate([_logits(model, _pooled(model, *_join_rows(test[i:i + BATCH_ROWS]))[1])
                             for i in range(0, len(test), BATCH_ROWS)])
    # The sample may hold one class more thinly than the corpus does: weigh it back.
    labels_kept, langs = toxic[kept], rows["lang"][kept].to_numpy()
    weight = np.where(labels_kept, counts[1] / toxic.sum(), counts[0] / (~toxic).sum())
    if labels_kept.any():
        cut = _best_cut(logits, labels_kept, weight)
        model.bias -= cut
        for lang in {x for x in langs if x is not None}:
            own = langs == lang
            if min(labels_kept[own].sum(), (~labels_kept[own]).sum()) >= CALIBRATION_ROWS:
                own_cut = _best_cut(logits[own], labels_kept[own], weight[own]) - cut
                model.thresholds[lang] = float(_sigmoid(np.array(own_cut)))
    return model


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every row; other columns stay.

    The score depends on the text alone.  Null and empty texts are scored like a text
    without words.  A column of ``docs`` named ``score`` is replaced.
    """
    docs = docs.drop("score").withColumn("_lower", F.lower(text_column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for piece in ta.slices(batch.column(batch.num_columns - 1)):
                slots, starts = _word_slots(piece)
                found = _sigmoid(_logits(model, _pooled(model, slots, starts)[1]))
                scores[piece.first:piece.first + len(found)] = found
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)],
                                             names=[*batch.schema.names[:-1], "score"])

    return docs.mapInArrow(run, docs.drop("_lower").withColumn("score", F.lit(0.0)).schema)


def is_toxic(model: Model, lang_column: str = "lang") -> Column:
    """Whether a scored row reaches the threshold of its language (0.5 for others)."""
    limit = F.lit(0.5)
    for lang, value in sorted(model.thresholds.items()):
        limit = F.when(F.col(lang_column) == lang, value).otherwise(limit)
    return F.col("score") >= limit


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: toxicity score of every document, learned from the rows that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    model = fit(docs, labels.where(~held_out()))
    found = score(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
