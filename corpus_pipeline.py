"""Clean a document corpus and pack it for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder of
input tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import language_id, ngram_join, packing, toxicity
from salescope.llm.tables import held_out, read_table, stored

# Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
# Documents are near copies if they share this part of their runs of so many words.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


# Columns that the stages read; all others travel under names that no operator uses.
READ = ("doc_id", "text", "lang")


def _aside(docs: DataFrame) -> DataFrame:
    return docs.toDF(*(name if name in READ else f"given_{i}" for i, name in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose language stays uncertain."""
    own = _aside(docs)
    model = language_id.fit(own.where(~held_out()))
    found = language_id.predict(own, model)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)) \
        .select(*own.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose toxicity reaches the threshold of their language."""
    own = _aside(docs)
    model = toxicity.fit(own, read_table(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.score(own, model).where(~toxicity.is_toxic(model)).select(*own.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Different texts under one doc_id are different documents.  Documents without a doc_id
    can't be told apart and are all kept.
    """
    own = _aside(docs)
    known = own.where("doc_id IS NOT NULL")
    text = F.xxhash64("text")
    reused = known.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most")).where("least <> most")
    known = known.withColumn("_key", F.col("doc_id") if reused.isEmpty() else F.xxhash64("doc_id", "text"))
    groups = ngram_join.similar_groups(known.select(F.col("_key").alias("doc_id"), "text"),
                                       width=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)
    kept = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct() \
        .join(known.select("_key", "doc_id").distinct(), "_key") \
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    return known.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*own.columns) \
        .unionByName(own.where("doc_id IS NULL")).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last) = STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, sf_dir), name)
    return last(spark, docs, sf_dir)
