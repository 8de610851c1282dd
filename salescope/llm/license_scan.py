"""Find licence notices in documents.

Every run of five words of a document is a window, and so is every run of five words of a
known notice.  A window's band holds the smallest hashes of its words under two hash
functions; windows with equal bands retrieve a notice.  A passage that contains at least
80 % of a notice's five-word shingles contains one of them unchanged, so its band surely
collides.  The passage around each hit is then compared with the notice exactly.

A notice of fewer words is a single window and a single shingle of its own length, and is
looked up among the documents' windows of that length.

Only Spark's own functions run on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.tables import let, read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Licence names and the notices by which texts declare them.
NOTICES = [
    ("All rights reserved", "All rights reserved"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    # Tags for source files.  One also finds longer identifiers that start with it, such as GPL-3.0-only.
    *((name, f"SPDX-License-Identifier: {tag}") for name, tag in [
        ("AGPL-3.0", "AGPL-3.0"), ("Apache-2.0", "Apache-2.0"), ("BSD", "0BSD"), ("BSD", "BSD-2-Clause"),
        ("BSD", "BSD-3-Clause"), ("BSL-1.0", "BSL-1.0"), ("CC-BY-4.0", "CC-BY-4.0"), ("CC-BY-NC-4.0", "CC-BY-NC-4.0"),
        ("CC-BY-SA-4.0", "CC-BY-SA-4.0"), ("CC0-1.0", "CC0-1.0"), ("EPL-2.0", "EPL-2.0"), ("GPL-2.0", "GPL-2.0"),
        ("GPL-3.0", "GPL-3.0"), ("ISC", "ISC"), ("LGPL-2.1", "LGPL-2.1"), ("LGPL-3.0", "LGPL-3.0"), ("MIT", "MIT"),
        ("MPL-2.0", "MPL-2.0"), ("Unlicense", "Unlicense"), ("Zlib", "Zlib")]),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9\u0080-\uffff]+"), "")


def _starts(words: Column, width: Column) -> Column:
    """Positions (from 1) at which a run of ``width`` words starts; none for fewer words."""
    runs = F.greatest(F.size(words) - width + 1, F.lit(0))
    return F.slice(F.sequence(F.lit(1), F.greatest(runs, F.lit(1))), F.lit(1), runs)


def _shingles(words: Column, width: Column) -> Column:
    """Distinct hashes of all runs of ``width`` words."""
    return F.array_distinct(F.transform(_starts(words, width), lambda i: F.xxhash64(F.slice(words, i, width))))


def _first_row(words: Column, start: Column, width: Column) -> Column:
    """Smallest hash in the window that starts at a word, under the first hash function."""
    return F.array_min(F.transform(F.slice(words, start, width), lambda w: F.xxhash64(w)))


def _second_row(words: Column, start: Column, width: Column) -> Column:
    """The same under the second hash function."""
    return F.array_min(F.transform(F.slice(words, start, width), lambda w: F.hash(w)))


def _notice_windows(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """One row per window of each notice: its width, band, position and the notice's shingles."""
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    words, width = F.col("notice_words"), F.col("width")
    return table.select("notice", "license", _words(F.col("text")).alias("notice_words")).where(F.size(words) > 0) \
        .withColumn("width", F.least(F.size(words), F.lit(SHINGLE_WORDS))) \
        .withColumn("at", F.explode(_starts(words, width))).select(
            "notice", "license", "width", "at", F.size(words).alias("length"), _shingles(words, width).alias("shingles"),
            _first_row(words, F.col("at"), width).alias("row1"), _second_row(words, F.col("at"), width).alias("row2"))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                 min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per licence notice found: doc_id, license, first_word (from 0), containment.

    ``docs`` needs doc_id and text; null and empty texts have no notices.  Case and
    punctuation are ignored.  Notices of up to five words are found where they stand unchanged.
    Hits of one notice that overlap are one row, the best match.  Repeated documents are
    reported each.
    """
    notices = notices or NOTICES
    windows = _notice_windows(docs.sparkSession, notices)
    # The list of notices is part of the program: a few hundred windows at most.
    bands = windows.select("width", "row1", "row2").distinct().collect()
    known = sorted({b["row1"] for b in bands})
    longest = windows.agg(F.max("length")).first()[0] or 0
    reach = longest + int(longest * (1 - min_containment)) + 1

    def hits_of_width(words: Column, at: Column, width: int) -> Column:
        """Windows of ``width`` words whose band may be a notice's."""
        first, second = (sorted({b[row] for b in bands if b["width"] == width}) for row in ("row1", "row2"))
        size, last = F.lit(width), F.size(words) - width + 1
        own = F.filter(at, lambda i: F.xxhash64(F.element_at(words, i)).isin(first))
        starts = F.filter(F.array_distinct(F.flatten(F.transform(own, lambda i: F.sequence(i - width + 1, i)))),
                          lambda i: (i >= 1) & (i <= last))
        return F.transform(
            F.filter(starts, lambda i: _first_row(words, i, size).isin(first) & _second_row(words, i, size).isin(second)),
            lambda i: F.struct(
                size.alias("width"), i.alias("start"), _first_row(words, i, size).alias("row1"),
                _second_row(words, i, size).alias("row2"),
                F.slice(words, F.greatest(i - reach, F.lit(1)), F.lit(2 * reach + SHINGLE_WORDS)).alias("around")))

    def hits_of(words: Column) -> Column:
        # Only words that hold a notice's smallest hash can lie in a window with its band.
        at = F.filter(F.transform(words, lambda w, i: F.when(F.xxhash64(w).isin(known), i + 1)), lambda i: i.isNotNull())
        return let(at, lambda at: F.concat(*(hits_of_width(words, at, w) for w in sorted({b["width"] for b in bands}))))

    # An outer explode keeps the planner from computing the hits a second time as a filter.
    hits = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")) \
        .select("doc_id", "row", F.explode_outer(let(_words(F.col("text")), hits_of)).alias("hit")) \
        .where(F.col("hit").isNotNull()).select("doc_id", "row", "hit.*")
    first = F.greatest(F.lit(1), F.col("start") - F.col("at") + 1)
    passage = F.slice("around", F.col("first") - F.greatest(F.col("start") - reach, F.lit(1)) + 1,
                      F.col("length") + F.floor(F.col("length") * (1 - min_containment)).cast("int"))
    found = hits.join(F.broadcast(windows), ["width", "row1", "row2"]).withColumn("first", first) \
        .withColumn("containment", F.size(F.array_intersect("shingles", _shingles(passage, F.col("width")))) / F.size("shingles")) \
        .where(F.col("containment") >= min_containment)
    # Hits of one passage follow each other within the notice's length.
    in_order = Window.partitionBy("row", "notice").orderBy("first", "start")
    starts_passage = F.coalesce(F.col("first") - F.lag("first").over(in_order) >= F.col("length"), F.lit(True))
    return found.withColumn("starts_passage", starts_passage) \
        .withColumn("passage", F.sum(F.col("starts_passage").cast("int")).over(in_order)) \
        .groupBy("doc_id", "row", "license", "notice", "passage", "first") \
        .agg(F.max("containment").alias("containment"), F.count("*").alias("hits")) \
        .groupBy("doc_id", "row", "license", "notice", "passage") \
        .agg(F.max(F.struct("containment", "hits", (-F.col("first")).alias("back"))).alias("best")) \
        .select("doc_id", "license", (-F.col("best.back") - 1).cast("long").alias("first_word"),
                F.col("best.containment").alias("containment"))


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job: licence notices in the documents table."""
    return find_notices(read_table(spark, base_dir, "documents"))
