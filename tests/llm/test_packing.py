"""Packing against the tokenizer itself and against the fewest sequences that any packing needs."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pitwall.llm import packing

#: Texts made up for these tests: blanks, marks of other scripts, contractions, strings of special tokens and a long word.
TEXTS = [
    None, "", " \n\t ", "One two, THREE!", "it's we'll 'tis o'clock \"don't\"", "naïve café — “quoted”, ok…", "éléve ≠ äb", "12,345.67 v2.0-beta",
    "a<|endoftext|>b <|startoftext|>", "x" * 9000, "東京 は,日本の 首都 です. \U0001f600!!", "word " * 700, "ΣΑΣ ΟΔΟΣ, İstanbul", "a b c,d\x1ce",
]


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                k = rooms.index(room)
                place(i + 1, rooms[:k] + [room - lengths[i]] + rooms[k + 1 :])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_packings_are_whole_and_need_fewest_sequences():
    chance = random.Random(4)
    for _ in range(150):
        capacity = chance.choice([20, 50, 100])
        lengths = [chance.randint(1, capacity) if chance.random() < 0.5 else chance.randint(capacity // 5, capacity // 2) for _ in range(chance.randint(1, 11))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        for pack in (packing.complete_bins, packing.best_fit):
            found, used = pack(counts), np.zeros(capacity + 1, np.int64)
            for times, filling in found:
                assert sum(x * n for x, n in filling) <= capacity
                for x, n in filling:
                    used[x] += times * n
            assert (used == counts).all()
        best = fewest(lengths, capacity)
        assert packing.least_sequences(counts) <= best == sum(times for times, _ in packing.complete_bins(counts))


def test_many_pieces_come_close_to_the_lower_bound():
    lengths = np.random.default_rng(2).gamma(2.0, 350.0, 300_000).astype(int) % 2048 + 1
    counts = np.bincount(lengths, minlength=2049)
    assert sum(times for times, _ in packing.complete_bins(counts)) <= packing.least_sequences(counts) + 1


def test_documents_are_packed_whole(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int").repartition(3)
    tokenizer, capacity = packing.read_tokenizer(), 512
    coder = Tokenizer.from_str(tokenizer)
    wanted = []
    for i, text, *_ in rows:
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[start : start + capacity], "<u4")
            wanted.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    found = packing.pack_documents(docs, tokenizer, capacity).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(wanted, key=key)
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0
