"""Spelling variants against edits tried on every word."""

from __future__ import annotations

import collections
import random
import re
import zlib

from pitwall.llm import spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def plain_words(rows: list[tuple]) -> dict[str, int]:
    words = collections.Counter()
    for doc_id, text in rows:
        for run in RUN.findall(text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def plain_variants(words: dict[str, int]) -> dict[str, tuple]:
    letters = sorted({c for w in words for c in w})
    forms, near = {}, {}
    for w, n in words.items():
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = [x for x in edits if x in words and x != w]
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * n:
            forms[w] = best
    out = {}
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, n, len(near[w]), words.get(forms.get(w)))
    return out


def test_variants_are_those_of_all_edits(spark, monkeypatch):
    chance = random.Random(3)
    # Made-up words: some frequent ones with many misspellings, chains of variants, anagrams, accents and long runs.
    parts = ["the", "ing", "ar", "ble", "é", "ÿo", "st", "on", "ra", "En"]
    stems = ["".join(chance.choice(parts) for _ in range(chance.randint(3, 5))) for _ in range(150)] + ["abcdefgh", "abcdefhg", "x" * 300, "x" * 301]
    rows = [(None, None), (1, ""), (2, "short words ×÷ only")]
    for i in range(400):
        text = []
        for _ in range(60):
            w = stems[min(int(chance.expovariate(0.03)), len(stems) - 1)]
            if chance.random() < 0.3:
                k = chance.randrange(len(w))
                w = w[:k] + chance.choice(["", w[k] * 2, chance.choice("aeés")]) + w[k + 1 :]
            text.append(w)
        rows.append((i + 3, chance.choice([" ", ", ", "-"]).join(text)))
    rows += [(500, "lantern " * 600), (501, "lantera " * 50), (502, "lanteras " * 4)]
    docs = spark.createDataFrame([(*r, "w") for r in rows], "doc_id long, text string, word string").repartition(4)
    wanted = plain_variants(plain_words(rows[1:]))
    assert sum(v[0] is not None for v in wanted.values()) > 50 and any(v[1] != v[0] for v in wanted.values() if v[0])
    for cell in (20_000, 15):
        monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
        found = spelling_variants.spelling_variants(docs)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == wanted
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
