"""Find license notices in texts by diagonal voting.

Every pair of neighbouring words of a text is joined by its hash to the places
it has in a small table of notices. A notice that stands in the text puts all
its pairs on one diagonal (place in the text less place in the notice), so the
pairs on each diagonal are its votes. A word added or left out moves the rest of
a notice to a neighbouring diagonal, so neighbours are merged into one span. A span
is verified by the words of the notice that stand in it in their order: it counts as
found if they are enough. Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases of which each place is reported: (label, words).
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Wording of common notices, which may be found with a few words changed: (label, words).
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3.0", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
#: What stands between words: ASCII other than digits and small letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Neighbouring diagonals at most this far apart belong to one place.
DRIFT = 2


def notice_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of each phrase and notice; as many as the wordings have words."""
    rows = [(i, label, base, wording) for i, (label, wording, base) in
            enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices])]
    table = spark.createDataFrame(rows, "notice int, label string, base boolean, wording string")
    words = table.withColumn("words", F.split("wording", " ")).withColumn("pairs", F.size("words") - 1)
    placed = words.withColumn("at", F.explode(F.expr("sequence(0, pairs - 1)")))
    placed = placed.withColumn("one", F.expr("words[at]")).withColumn("two", F.expr("words[at + 1]"))
    return placed.select("notice", "label", "base", "pairs", "at", "one", "two", F.xxhash64("one", "two").alias("pair"))


def scan_licenses(docs: DataFrame, coverage: float = 0.8, **wordings) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of each document.

    ``n_base`` counts the places of all PHRASES, of which first_word and
    last_word are the smallest and largest start (NULL without any).
    ``base_labels`` names the phrases found; ``labels`` also the notices of
    which at least ``coverage`` of the words stand close together in order. Both are
    sorted and joined by commas. ``score`` is the largest such share of any
    wording. NULL and empty texts have no words and no labels. Repeated rows get
    equal results. Needs doc_id and text; an empty table gives an empty table.
    """
    pairs = F.broadcast(notice_pairs(docs.sparkSession, **wordings))
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                        F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), GAP), "").alias("words"))
    hashed = F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> struct(xxhash64(a, b) AS pair, a AS first, b AS second))")
    # Each pair takes its own two words along, not the text, so time grows with the text's length only.
    # The outer form spares a filter on the array's size, for which Spark would split each text twice.
    spread = words.select("key", F.posexplode_outer(hashed).alias("place", "w")).select("key", "place", "w.*")
    hits = spread.join(pairs, "pair").where("first = one and second = two")

    diagonals = hits.groupBy("key", "notice", "label", "base", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
    diagonals = diagonals.agg(F.collect_set("at").alias("found"))
    diagonals = diagonals.where("not base or size(found) = pairs")
    along = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.lit(DRIFT), F.lit(True)) | F.col("base")
    places = diagonals.withColumn("span", F.sum(apart.cast("int")).over(along)).groupBy("key", "notice", "label", "base", "pairs", "span")
    places = places.agg(F.flatten(F.collect_list("found")).alias("found"), F.min("diagonal").alias("start"))
    # A pair that stands in order vouches for both its words.
    in_order = F.size(F.array_union("found", F.transform("found", lambda at: at + 1)))
    places = places.withColumn("share", in_order / (F.col("pairs") + 1))

    base, whole = F.col("base"), F.col("share") >= coverage
    named = lambda test: F.concat_ws(",", F.array_sort(F.collect_set(F.when(test, F.col("label")))))
    found = places.groupBy("key").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), named(base).alias("base_labels"),
        named(base | whole).alias("labels"), F.max("share").alias("score"))
    counted = words.select("doc_id", "key", F.size("words").alias("n_words"))
    return counted.join(found, "key", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
