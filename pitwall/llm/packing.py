"""Pack documents into as few sequences of a fixed length as possible, by bin completion.

Documents become token ids with an end mark; only those longer than a sequence
are cut. How many pieces there are of each length is all that packing needs to
know, and that is a table no longer than a sequence. On it a branch-and-bound
search fills one kind of sequence at a time: around the largest piece left it
tries the fillings that no other one dominates, uses each as often as the pieces
last, and drops a branch when the waste so far rules out fewer sequences than the
best packing known. The best-fit packing is the first one to beat.

Pieces then take the seats planned for their length in the order of their numbers,
which tasks count by themselves, so no group of equal lengths is gathered or sorted.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import textscan as ts
from pitwall.llm.lexicon import Lists, Places
from pitwall.storage import materialize

#: A task forgets the ids of the words it has met when they are so many.
KNOWN_WORDS = 1 << 20
#: Steps of the search after which the best packing so far is taken.
MOST_STEPS = 20_000
#: Fillings looked at around one piece.
MOST_FILLINGS = 48

#: Letters and other ASCII characters never share a token, but an apostrophe may belong to either.
KIND = np.select([ts.byte_set((0x41, 0x5A), (0x61, 0x7A)), ts.byte_set((0x27, 0x27), (0x80, 0xFF))], [1, 0], 2)
SPECIAL = b"<|"
#: What a token ends with that ends a word.
WORD_END = "</w>"
#: Words that stay one word of letters when the tokenizer normalises them.
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

#: Lengths in one sequence, largest first, each with how often it stands there.
Filling = tuple[tuple[int, int], ...]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text; by default of the lower-casing word BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _parts(texts: ts.Texts) -> ts.Spans:
    """Stretches of text that the tokenizer codes each by itself."""
    words = ts.spans(texts, ts.NOT_SPACE)
    if SPECIAL in texts.data.tobytes():
        return words
    kind = np.where(ts.NOT_SPACE, KIND, 0)[texts.data]
    cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
    start, end = (ts.merged(len(texts.data), x, cut) for x in (words.start, words.end))
    return ts.Spans(np.searchsorted(texts.offsets, start, "right") - 1, start, end)


class WordCoder:
    """Token ids of many texts, encoding each different word once."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.coder = Tokenizer.from_str(tokenizer)
        vocabulary = self.coder.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.places, self.ids = Places(), Lists(np.uint32)

    def encode(self, texts: ts.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by id 0, and their number in each text."""
        parts = _parts(texts)
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        place, new = self.places.of(ts.span_hashes(texts, parts, ts.LOWER_ASCII))
        data = texts.data.tobytes()
        words = [data[a:b].decode() for a, b in zip(parts.start[new].tolist(), parts.end[new].tolist())]
        self._learn(words)
        ids, size = self.ids.of(place)
        row = np.repeat(parts.row, size)
        out = np.zeros(len(ids) + len(texts.offsets) - 1, np.uint32)
        out[np.arange(len(ids)) + row] = ids
        return out, np.bincount(row, minlength=len(texts.offsets) - 1) + 1

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        encode = lambda texts: [x.ids for x in self.coder.encode_batch_fast(texts, add_special_tokens=False)]
        plain = np.array([LATIN_WORD(w) is not None for w in words], bool)
        # A word of such letters ends with the first id that ends a word, so many can be encoded at once.
        letters = [w for w, simple in zip(words, plain) if simple]
        joined = np.array([i for ids in encode([" ".join(letters[k : k + 64]) for k in range(0, len(letters), 64)]) for i in ids], np.uint32)
        others = encode([w for w, simple in zip(words, plain) if not simple])
        size = np.zeros(len(words), np.int64)
        size[plain] = np.diff(np.flatnonzero(self.ends[joined]), prepend=-1)
        size[~plain] = [len(ids) for ids in others]
        ids = np.empty(size.sum(), np.uint32)
        ids[np.repeat(plain, size)] = joined
        ids[np.repeat(~plain, size)] = [i for word in others for i in word]
        self.ids.add(ids, size)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of at most ``capacity`` ids, with the task and the number there of each length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, met = WordCoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            first = 0
            for texts in ts.slices(batch.column(1), ts.LARGE_SLICE_BYTES):
                ids, size = coder.encode(texts)
                pieces = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                edge = 4 * ((np.cumsum(size) - size)[doc] + start)
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(edge.tolist(), (edge + 4 * length).tolist())]
                order = np.argsort(length, kind="stable")
                same = length[order]
                number = np.empty(len(length), np.int64)
                number[order] = met[same] + np.arange(len(same)) - np.searchsorted(same, same)
                met += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                     pa.array(np.full(len(doc), task), pa.int32()), pa.array(number)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])
                first += len(size)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long")


def least_sequences(counts: np.ndarray) -> int:
    """No packing has fewer: pieces above half a sequence don't meet, and small ones only fit where these leave room."""
    capacity = len(counts) - 1
    half = capacity // 2
    length = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * length)
    small = np.arange(half + 1)
    # For each limit: pieces above ``capacity - limit`` leave no room for pieces of ``limit`` and more.
    large = number[-1] - number[half]
    free = (number[capacity - small] - number[half]) * capacity - (total[capacity - small] - total[half])
    fill = total[half] - np.concatenate([[0], total[:half]])
    return int(large + np.maximum(0, -(-(fill - free) // capacity)).max())


def best_fit(counts: np.ndarray) -> list[tuple[int, Filling]]:
    """Put pieces, largest first, where they leave least room; (how many sequences, their filling)."""
    capacity = len(counts) - 1
    groups: dict[int, list[tuple[int, Filling]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in groups if r >= length), default=None)
            if room is None:
                room, (times, held) = capacity, (left, ())
            else:
                times, held = groups[room].pop()
            each = min(room // length, left)
            used = min(times, left // each)
            if room < capacity or held:
                if times > used:
                    groups[room].append((times - used, held))
                if not groups[room]:
                    del groups[room]
            groups.setdefault(room - each * length, []).append((used, (*held, (length, each))))
            left -= used * each
    return [group for same in groups.values() for group in same]


def _fillings(counts: np.ndarray) -> Iterator[tuple[int, Filling]]:
    """Undominated ways to fill a sequence around the largest piece, by waste, and how often the pieces allow each."""
    capacity = len(counts) - 1
    largest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[largest] -= 1
    room = capacity - largest
    fits = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(room + 1), 0)).tolist()
    found: list[tuple[int, tuple[int, ...]]] = []

    def extend(room: int, most: int, held: tuple[int, ...]) -> None:
        length, more = fits[min(room, most)], False
        while length and len(found) < MOST_FILLINGS:
            if left[length] > held.count(length):
                more = True
                extend(room - length, length, (*held, length))
                # One piece that fills the room takes the place of any others.
                if length == room:
                    return
            length = fits[length - 1]
        if not more:
            found.append((room, held))

    extend(room, room, ())
    # Pieces that fit together into the room of one other are dominated by it.
    found = [(waste, held) for waste, held in found if len(held) < 2 or room - waste > fits[room]]
    for _, held in sorted(found, key=lambda f: (f[0], len(f[1]), [-x for x in f[1]])):
        filling = tuple((x, (largest, *held).count(x)) for x in sorted({largest, *held}, reverse=True))
        yield min(int(counts[x]) // n for x, n in filling), filling


def complete_bins(counts: np.ndarray, most_steps: int = MOST_STEPS) -> list[tuple[int, Filling]]:
    """The fewest sequences found for ``counts[length]`` pieces of each length, as (how many, their filling).

    ``len(counts) - 1`` is the length of a sequence. The search ends with a
    packing that meets the lower bound, or after ``most_steps``.
    """
    best = best_fit(counts)
    fewest, least = sum(times for times, _ in best), least_sequences(counts)
    if fewest == least:
        return best
    path: list[tuple[int, Filling]] = []
    open_steps = [(counts, 0, _fillings(counts))]
    for _ in range(most_steps):
        left, used, options = open_steps[-1]
        step = next(options, None)
        if step is None:
            open_steps.pop()
            if not open_steps:
                break
            path.pop()
            continue
        left, used = left.copy(), used + step[0]
        for length, n in step[1]:
            left[length] -= n * step[0]
        if used + least_sequences(left) >= fewest:
            continue
        if not left.any():
            best, fewest = [*path, step], used
            if fewest == least:
                break
            continue
        path.append(step)
        open_steps.append((left, used, _fillings(left)))
    return best


class Seats(NamedTuple):
    """Runs of seats for pieces of one length, ordered by ``key``: the length and the number of the first piece."""

    key: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def plan_seats(packing: list[tuple[int, Filling]]) -> Seats:
    rows, taken, sequence = [], {}, 0
    for times, filling in packing:
        offset = 0
        for length, n in filling:
            number = taken.get(length, 0)
            rows.append((length << 44 | number, sequence, n, offset))
            taken[length] = number + n * times
            offset += n * length
        sequence += times
    return Seats(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def _seat(length: Column, number: Column, seats: Seats) -> Column:
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        length, key = length.to_numpy(), length.to_numpy() << 44 | number.to_numpy()
        run = np.searchsorted(seats.key, key, "right") - 1
        turn, inner = np.divmod(key - seats.key[run], seats.each[run])
        return pa.StructArray.from_arrays([pa.array(seats.sequence[run] + turn), pa.array(seats.offset[run] + inner * length)], ["sequence_id", "offset"])

    return F.arrow_udf(find, "sequence_id long, offset long")(length, number)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece of every document.

    A document is its token ids and id 0; NULL and empty texts are that id
    alone. Documents of more than ``capacity`` ids are cut into pieces of that
    length, the last of which may be shorter. The pieces of a sequence follow each
    other without gaps. Repeated rows are packed as often as they occur. An empty table gives an
    empty table. Needs doc_id (whole numbers, NULL allowed) and text.
    """
    pieces = materialize(docs.sparkSession, cut_documents(docs, tokenizer, capacity), "packing_pieces")
    counted = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    seats = plan_seats(complete_bins(counts))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(counted.select("task", "length", before.alias("before")), ["task", "length"])
    seat = _seat(F.col("length"), F.col("before") + F.col("number"), seats)
    return numbered.withColumn("seat", seat).select("doc_id", "piece", "start", "length", "ids_crc32", "seat.*")
