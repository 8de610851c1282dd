"""Document fingerprints from spot signatures.

A signature is a chain of two content words that follow a common word such as *the* or
*und*; running text is full of them, while lists and menus have few.  A document's
fingerprint is the set of its hashed signatures, and two documents are alike as far as
these sets overlap (Jaccard).  Near copies are found by comparing only fingerprints of
similar length that share one of a few signatures that every similar pair must share.

Only Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import let

# Common words of English, German, French and Spanish that start a chain.
ANCHORS = """a al and are as at auf avec be by con das de del dem den der des die du ein eine el en es est et for
    from für il in is ist it la las le les lo los mit na no not of on or para pas por pour que qui se sich sie sur
    that the this to un una und une von was with y zu""".split()
HASH_DIGITS = 8
MIN_SIMILARITY = 0.8

_LETTER = r"\p{L}"
_ANCHOR_RUN = rf"(?<!{_LETTER})(?:{'|'.join(ANCHORS)})(?!{_LETTER})"
_CHAIN = rf"\|(?=[^{_LETTER}]*+({_LETTER}++[^{_LETTER}]++{_LETTER}++))"


def signatures(text: str | Column) -> Column:
    """Distinct hashes of the text's chains, as an array of strings of eight hex digits.

    Only the words of a chain count, not what stands between them.
    A text without any chain (also an empty one) has a single signature of its whole
    content, so equal texts always have equal fingerprints.
    """
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Bars mark the anchors, so the text's own ones go first.
    marked = F.regexp_replace(F.translate(F.lower(whole), "|", " "), _ANCHOR_RUN, "|")
    words = F.transform(F.regexp_extract_all(marked, F.lit(_CHAIN), F.lit(1)),
                        lambda chain: F.regexp_replace(chain, rf"[^{_LETTER}]+", " "))
    chains = let(F.array_distinct(words), lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(whole)))
    return F.array_distinct(F.transform(chains, lambda c: F.right(F.sha1(c), F.lit(HASH_DIGITS))))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def fingerprint(found: str | Column) -> Column:
    """The signature set as one string: its hashes in order, without separators."""
    return F.array_join(F.array_sort(found), "")


def similar_fingerprints(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b, likeness) of documents whose likeness reaches ``min_similarity``, and the
    members (doc_id, first) of each set of documents with equal fingerprints.

    ``docs`` needs doc_id and signatures.  Of documents with equal fingerprints only the
    first, which has the smallest doc_id, is in the pairs; every document is a member, if
    only of its own set.  Rows without a doc_id are left out.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.array_sort("signatures").alias("signatures"))
    kinds = known.groupBy("signatures").agg(F.min("doc_id").alias("doc_id")).withColumn("n", F.size("signatures"))
    # Sets that are similar enough lie in the same or neighbouring partitions of set length.
    part = F.floor(F.log("n") / F.log(F.lit(1 / min_similarity))).cast("int")
    needed = F.col("n") - F.ceil(F.col("n") * min_similarity).cast("int") + 1
    keys = kinds.select("doc_id", "n", part.alias("part"), F.explode(F.slice("signatures", F.lit(1), needed)).alias("key"))
    left, right = keys.alias("l"), keys.withColumn("part", F.explode(F.array("part", F.col("part") - 1))).alias("r")
    close = (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key")) \
        & ((F.col("l.n") < F.col("r.n")) | (F.col("l.n") == F.col("r.n")) & (F.col("l.doc_id") < F.col("r.doc_id"))) \
        & (F.col("l.n") >= F.col("r.n") * min_similarity)
    pairs = left.join(right, close).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()
    members = known.join(kinds.select("signatures", F.col("doc_id").alias("first")), "signatures").select("doc_id", "first")
    alike = pairs.join(kinds.select(F.col("doc_id").alias("a"), F.col("signatures").alias("x")), "a") \
        .join(kinds.select(F.col("doc_id").alias("b"), F.col("signatures").alias("y")), "b") \
        .select("a", "b", likeness("x", "y").alias("likeness")).where(F.col("likeness") >= min_similarity)
    return alike, members
