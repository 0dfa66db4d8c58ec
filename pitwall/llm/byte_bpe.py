"""Byte-level BPE encoding of whole text tables, by the distinct words of large blocks.

Texts are cut into words by the tokenizer's split pattern. A block of documents
lists its distinct words once and keeps each document as the places of its
words in that list. All blocks' words meet in a shuffle by word, where a task
remembers the words it met last, so a frequent word is encoded about once and a
rare one once for each block that holds it. The ids go back to the blocks, which
put each document together again by position. Decoding looks ids up in the table of token
bytes, which is as small as the vocabulary.

Lists travel compressed, many numbers or words in one value, because a row for
each word of a large corpus would take several times the room of its text.
"""

from __future__ import annotations

import base64
import bz2
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.textscan import release_memory
from pitwall.storage import materialize

#: How the rank files split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block ends with the document that takes it beyond so many characters.
BLOCK_CHARS = 32_000_000
#: Places of about so many words are compressed together.
PART_WORDS = 500_000
#: A task remembers the ids of so many words it has met.
KNOWN_WORDS = 1 << 17

#: Columns of encoded documents.
CODED = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())})

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Token bytes and their ids from a rank file; by default the 50k one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: first the low seven bits of all, then the next of those that have more."""
    planes = [np.array([len(numbers)], np.int64).tobytes()]
    while len(numbers):
        more = numbers > 127
        planes.append((numbers & 127 | more << 7).astype(np.uint8).tobytes())
        numbers = numbers[more] >> 7
    return zlib.compress(b"".join(planes), 6)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    data = zlib.decompress(packed)
    count = int(np.frombuffer(data, np.int64, 1)[0])
    numbers, left, begin, shift = np.zeros(count, np.int64), np.arange(count), 8, 0
    while len(left):
        plane = np.frombuffer(data, np.uint8, len(left), begin)
        numbers[left] |= (plane & 127).astype(np.int64) << shift
        begin, shift, left = begin + len(left), shift + 7, left[plane > 127]
    return numbers


class _Places(dict):
    """Gives every new word the next place."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


#: Columns of a block's rows. Documents: their ids, how many words each has and
#: all places. Words of one shuffle group: their places, lengths and letters.
BLOCK_ROW = "block long, part int, doc_ids array<long>, places binary, sizes binary, letters binary"


def _row(block: int, part: int, doc_ids: list | None, places: np.ndarray, sizes: np.ndarray, letters: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block], pa.int64()), "part": pa.array([part], pa.int32()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "places": pa.array([pack(places)], pa.binary()), "sizes": pa.array([pack(sizes)], pa.binary()),
        "letters": pa.array([letters], pa.binary())})


def _split(groups: int, block_chars: int):
    """Documents as places in their block's list of words, and these lists by group of words."""

    def word_rows(block: int, words: _Places) -> Iterator[pa.RecordBatch]:
        coded = [word.encode() for word in words]
        group = np.fromiter((zlib.crc32(word) % groups for word in coded), np.int64, len(coded))
        order = np.argsort(group, kind="stable")
        for places in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(places):
                chosen = [coded[i] for i in places]
                steps = np.diff(places, prepend=0)
                yield _row(block, int(group[places[0]]), None, steps, np.array([len(w) for w in chosen]), bz2.compress(b"".join(chosen)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PATTERN).findall
        words, chars, block = _Places(), 0, TaskContext.get().partitionId() << 31
        doc_ids, places, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                doc_ids.append(doc_id)
                places.append(np.fromiter(map(words.__getitem__, find(text)), np.int64))
                waiting += len(places[-1])
                chars += len(text)
                full = chars > block_chars
                if waiting > PART_WORDS or full:
                    yield _row(block, -1, doc_ids, np.concatenate(places), np.array([len(p) for p in places]), None)
                    doc_ids, places, waiting = [], [], 0
                if full:
                    yield from word_rows(block, words)
                    words, chars, block = _Places(), 0, block + 1
        if doc_ids:
            yield _row(block, -1, doc_ids, np.concatenate(places), np.array([len(p) for p in places]), None)
        yield from word_rows(block, words)
        del words, places
        release_memory()

    return split


def _encode_words(ranks: Ranks):
    """Replace the letters of words by their ids; all rows with a word come to one task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are split already: each is merged as a whole.
        coder = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        ids_of = lru_cache(KNOWN_WORDS)(lambda word: coder.encode_ordinary(word.decode()))
        for batch in batches:
            sizes, coded = [], []
            for size, letters in zip(batch.column("sizes").to_pylist(), batch.column("letters").to_pylist()):
                end, letters = np.cumsum(unpack(size)).tolist(), bz2.decompress(letters)
                ids = [ids_of(letters[a:b]) for a, b in zip([0, *end], end)]
                sizes.append(pack(np.array([len(i) for i in ids])))
                coded.append(pack(np.array([i for word in ids for i in word])))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("places"), pa.array(sizes, pa.binary()), pa.array(coded, pa.binary())],
                                             ["block", "places", "sizes", "ids"])
        del coder, ids_of
        release_memory()

    return encode


def _assemble(docs: pa.Table, words: pa.Table) -> pa.Table:
    """Put the documents of one block together from the ids of its words.

    The result has a batch for each row of ``docs``, so that neither this process nor
    the one it goes to ever holds the ids of a whole block in one piece.
    """
    place, length, ids = (
        np.concatenate([np.zeros(0, kind), *[f(unpack(x)).astype(kind) for x in words.column(name).to_pylist()]])
        for name, f, kind in (("places", np.cumsum, np.int64), ("sizes", np.asarray, np.int64), ("ids", np.asarray, np.int32)))
    start, size = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    start[place], size[place] = np.cumsum(length) - length, length
    batches = []
    for row in docs.to_pylist():
        held = unpack(row["places"])
        n = size[held]
        upto = np.concatenate([[0], np.cumsum(n)])
        values = ids[np.arange(upto[-1]) + np.repeat(start[held] - upto[:-1], n)]
        ends = np.concatenate([[0], upto[np.cumsum(unpack(row["sizes"]))]])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
        batches.append(pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], schema=CODED))
    return pa.Table.from_batches(batches, CODED)


def encode(docs: DataFrame, ranks: Ranks, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, as the tokenizer's library gives them.

    Needs doc_id (whole numbers) and text. NULL and empty texts have no ids;
    NULL and repeated doc_ids are fine, as documents keep their own row
    throughout. Special tokens are ordinary text. An empty table gives an empty
    table. Smaller blocks (``block_chars``) need less memory but list more words twice.
    """
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_split(groups, block_chars), BLOCK_ROW)
    split = materialize(spark, split, "bpe_blocks")
    words = split.where("part >= 0").select("block", "part", "places", "sizes", "letters").repartition("part")
    coded = words.mapInArrow(_encode_words(ranks), "block long, places binary, sizes binary, ids binary")
    texts = split.where("part < 0").select("block", "doc_ids", "places", "sizes")
    return texts.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(_assemble, "doc_id long, token_ids array<int>")


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """The bytes that a list of token ids stands for; NULL for NULL."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    def look_up(lists: pa.Array) -> pa.Array:
        tokens, out = pa.array(table, pa.binary()), []
        for first in range(0, len(lists), 256):
            some = lists[first : first + 256]
            found = tokens.take(some.flatten())
            if not len(found):
                out += [None if n is None else b"" for n in pc.list_value_length(some).to_pylist()]
                continue
            # The tokens' bytes lie one after the other, as the texts need them.
            size = np.frombuffer(found.buffers()[1], np.int32)
            data, edge = found.buffers()[2].to_pybytes(), 0
            for n in pc.list_value_length(some).to_pylist():
                out.append(None if n is None else data[size[edge] : size[edge + n]])
                edge += n or 0
        return pa.array(out, pa.binary())

    return F.arrow_udf(look_up, "binary")(token_ids)
