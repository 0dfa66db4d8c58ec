"""License places and notices against plain searches, and the time that long texts take."""

from __future__ import annotations

import random
import re
import time

from pitwall.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(license_scan.UPPER, license_scan.LOWER)


def test_phrases_are_found_wherever_they_stand(spark):
    chance = random.Random(8)
    pool = "cc by general public license all rights reserved the of BY, CC- é ©".split() + ["\n", "4.0"]
    rows = [(i, " ".join(chance.choice(pool) for _ in range(chance.randint(0, 60)))) for i in range(300)] + [(300, None), (300, None), (None, "cc by")]
    wanted = []
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        hits = [(k, label) for label, phrase in license_scan.PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in hits]
        wanted.append((i, len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    key = lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else x for x in r)
    assert sorted((tuple(r) for r in found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()), key=key) == sorted(wanted, key=key)


def test_notices_are_found_with_a_word_changed(spark):
    texts = ["Licensed under the Apache License 2.0", "You may not use this file except in strict compliance with the License.", "the licensed under a river bank",
             "Permission is hereby granted, free of charge, to any person obtaining copies of this software", "not under the license but in compliance"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["labels"] for r in sorted(found, key=lambda r: r.doc_id)] == ["apache-2.0", "apache-2.0", "", "mit", ""]


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(words: int) -> float:
        docs = spark.createDataFrame([(1, "cc by some words " * (words // 4))], "doc_id long, text string")
        start = time.perf_counter()
        assert license_scan.scan_licenses(docs).first().n_base == words // 4
        return time.perf_counter() - start

    seconds(1000)
    short, long = seconds(40_000), seconds(320_000)
    assert long < 20 * max(short, 1.0)
