"""Token alignment against a plain walk over the bytes of each text."""

from __future__ import annotations

import collections
import hashlib
import random

from pitwall.llm import token_alignment

#: Texts made up for these tests: blanks, wide spaces, marks of other scripts, special strings and characters that a tokenizer changes.
TEXTS = [
    None, "", " ", "  \n\t ", "aaa aaaa  aa", "One two,  THREE!", "it's we'll 'tis", "naïve café — “quoted”  ok…", "a　 b   c  d", "12,345.67 v2.0",
    "a<|endoftext|>b <s> <unk> <0x41>", "x" * 6000, "東京 は,日本の 首都 です. \U0001f600!!", "changed ▁ here", "line\n  next\n\n\nlast \n", "ends with blanks   ",
]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    coders = token_alignment.Coders(token_alignment.TokenizerPair.read())
    first_bytes, second_bytes = coders.bytes_of
    read, counts = [], collections.Counter()
    for text in texts:
        spaced = " " + (text or "")
        a = coders.first.encode(spaced, add_special_tokens=False).ids if text else []
        b = coders.second.encode(text) if text else []
        if b"".join(first_bytes[i] for i in a) != spaced.encode() or b"".join(second_bytes[i] for i in b) != spaced.encode():
            a, b = [], []
        owner = [[i for i, t in enumerate(side) for _ in names[t]] for side, names in ((a, first_bytes), (b, second_bytes))]
        links = sorted(set(zip(*owner)))
        groups, ends = [[[], []]], [set(), set()]
        for side, (ids, names) in enumerate(((a, first_bytes), (b, second_bytes))):
            at = 0
            for t in ids:
                at += len(names[t])
                ends[side].add(at)
        common = sorted(ends[0] & ends[1])
        groups = [([], []) for _ in common]
        for side, (ids, names) in enumerate(((a, first_bytes), (b, second_bytes))):
            at = 0
            for t in ids:
                at += len(names[t])
                groups[next(k for k, e in enumerate(common) if e >= at)][side].append(str(t))
        written = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        links = [(a[i], b[j]) for i, j in links]
        counts.update(links)
        read.append((len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(a, b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest) for a, b, groups, links, digest in read]


def test_alignment_is_that_of_a_plain_walk(spark, monkeypatch):
    chance = random.Random(6)
    letters = "ab the ing é, .\n1東"
    texts = TEXTS + ["".join(chance.choice(letters) for _ in range(chance.randint(1, 80))) for _ in range(60)] + TEXTS[4:6]
    rows = [(i, t, "code", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string, place int").repartition(4)
    pair = token_alignment.TokenizerPair.read()
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2000)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, pair).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))
    assert token_alignment.align_tokens(docs.limit(0), pair).count() == 0
