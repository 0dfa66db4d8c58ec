"""Align the tokens of two tokenizers over whole text tables, and count which ids meet.

Both tokenizers cut a text into stretches of bytes. Where two stretches end at the
same byte a group ends; two tokens are linked if their bytes overlap. Most groups
are one token on each side with the same bytes. These need no table of pairs: an
array gives each id of the first tokenizer the id of the second with the same
bytes, and their links are counted under the first id alone, in a vector as long as
the vocabulary. Only the other pairs are counted in a shuffle.

A block of documents encodes each different stretch between two blanks once and
keeps its documents as lists of places in the block's list of pairs. Each block's
pairs learn their counts in the whole table once, and are then summed by document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitwall.llm import textscan as ts
from pitwall.llm.lexicon import Lists, Places
from pitwall.storage import materialize

#: A block ends with the slice of texts that takes it beyond so many bytes.
BLOCK_BYTES = 32_000_000
SPACE = 0x20
#: Characters beyond ASCII that count as white space, in UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def byte_of_letter() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair(NamedTuple):
    """The files of a byte-level tokenizer (first) and of a piece tokenizer that puts a space before each text (second)."""

    first: str
    second: bytes

    @classmethod
    def read(cls, first: str | None = None, second: str | None = None) -> TokenizerPair:
        """By default the byte-level 50k and the 32k piece tokenizer in TOKENIZER_DIR."""
        with open(first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as one:
            with open(second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as two:
                return cls(one.read(), two.read())


class Coders:
    """Both tokenizers, the bytes of their tokens and the map between ids of the same bytes."""

    def __init__(self, pair: TokenizerPair) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first, self.second = Tokenizer.from_str(pair.first), SentencePieceProcessor(model_proto=pair.second)
        self.first.encode_special_tokens = True
        self.blank = self.second.piece_to_id("▁")

    @cached_property
    def bytes_of(self) -> tuple[list[bytes], list[bytes]]:
        letters, vocabulary = byte_of_letter(), self.first.get_vocab()
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(letters[c] for c in token)
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        return first, [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    @cached_property
    def same_bytes(self) -> np.ndarray:
        """For each id of the first tokenizer the id that the second gives the same bytes, or -1."""
        first, second = self.bytes_of
        ids = {token: i for i, token in reversed(list(enumerate(second))) if self.second.is_byte(i)}
        ids |= {token: i for i, token in enumerate(second) if not (self.second.is_byte(i) or self.second.is_control(i) or self.second.is_unknown(i))}
        return np.array([ids.get(token, -1) for token in first], np.int64)

    def encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of stretches that begin with a space."""
        first = [x.ids for x in self.first.encode_batch_fast(stretches, add_special_tokens=False)]
        second = self.second.encode([s[1:] for s in stretches], num_threads=1)
        return first, [ids or [self.blank] for ids in second]


def _stretches(texts: ts.Texts) -> tuple[ts.Texts, ts.Spans]:
    """The texts with a space before each, and their stretches: they end where a space follows another character.

    Neither tokenizer has a token across such a place.
    """
    n = len(texts.offsets) - 1
    offsets = texts.offsets + np.arange(n + 1)
    data = np.full(offsets[-1], SPACE, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(np.arange(n), np.diff(texts.offsets)) + 1] = texts.data
    at = np.flatnonzero((data[1:] == SPACE) & (data[:-1] > SPACE)) + 1
    for wide in WIDE_SPACES:
        size = len(wide)
        ended = at >= size
        for back, byte in enumerate(reversed(wide), 1):
            ended &= data[np.maximum(at - back, 0)] == byte
        at = at[~ended]
    start = ts.merged(len(data), at, offsets[:-1])
    return ts.Texts(data, offsets), ts.Spans(np.searchsorted(offsets, start, "right") - 1, start, np.append(start[1:], len(data)))


class _Block:
    """What a block knows of its different stretches: sizes, linked pairs and groups in writing."""

    def __init__(self, coders: Coders) -> None:
        self.coders = coders
        self.width = tuple(np.array([len(t) for t in tokens], np.int64) for tokens in coders.bytes_of)
        self.places, self.pairs, self.links = Places(), Places(), Lists(np.int64)
        self.counts = np.zeros((0, 4), np.int64)
        self.written: list[str] = []
        self.codes, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, stretches: list[str]) -> None:
        """Align new stretches, all at once as one long text."""
        size = np.array([len(s.encode()) for s in stretches], np.int64)
        coded = self.coders.encode(stretches)
        ids, number, whole = [], [], np.ones(len(stretches), bool)
        for side, width in zip(coded, self.width):
            n = np.array([len(x) for x in side], np.int64)
            flat = np.array([i for x in side for i in x], np.int64)
            whole &= np.bincount(np.repeat(np.arange(len(n)), n), width[flat], len(n)).astype(np.int64) == size
            ids.append(flat)
            number.append(n)
        # A stretch that either tokenizer changes takes no part; its documents have no tokens.
        ids = [flat[np.repeat(whole, n)] for flat, n in zip(ids, number)]
        end = [np.cumsum(width[flat]) for flat, width in zip(ids, self.width)]
        edge = ts.merged(int(size[whole].sum()), *end)
        first, second = (np.searchsorted(e, edge) for e in end)
        groups = edge[(end[0][first] == edge) & (end[1][second] == edge)]
        owner = np.flatnonzero(whole)[np.searchsorted(np.cumsum(size[whole]), edge)] if len(edge) else np.zeros(0, np.int64)
        per = lambda rows: np.bincount(rows, minlength=len(stretches))
        owner_of_group = owner[np.searchsorted(edge, groups)]
        counts = [np.where(whole, number[0], -1), np.where(whole, number[1], -1), per(owner_of_group), per(owner)]
        self.counts = np.concatenate([self.counts, np.column_stack(counts)])
        self.written += self._write(ids, end, groups, per(owner_of_group))

        code = ids[0][first] << 20 | ids[1][second]
        place, new = self.pairs.of(code.view(np.uint64))
        self.codes = np.concatenate([self.codes, code[new]])
        self.times = np.concatenate([self.times, np.zeros(len(new), np.int64)])
        self.links.add(place, per(owner))

    @staticmethod
    def _write(ids: list[np.ndarray], end: list[np.ndarray], groups: np.ndarray, per_stretch: np.ndarray) -> list[str]:
        """Each stretch's groups as ``a1,a2|b1;a3|b2``."""
        sides = []
        for flat, e in zip(ids, end):
            text, upto = list(map(str, flat.tolist())), np.searchsorted(e, groups, "right").tolist()
            sides.append([text[a] if b == a + 1 else ",".join(text[a:b]) for a, b in zip([0, *upto], upto)])
        one = [f"{a}|{b}" for a, b in zip(*sides)]
        upto = np.cumsum(per_stretch).tolist()
        return [";".join(one[a:b]) for a, b in zip([0, *upto], upto)]

    def read(self, texts: ts.Texts) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its four counts and the digest of its groups; and (row, place of pair, times) of its different pairs."""
        n = len(texts.offsets) - 1
        spaced, parts = _stretches(texts)
        place, new = self.places.of(ts.span_hashes(spaced, parts))
        data = spaced.data.tobytes()
        self.add([data[a:b].decode() for a, b in zip(parts.start[new].tolist(), parts.end[new].tolist())])
        changed = np.zeros(n, bool)
        changed[parts.row[self.counts[place, 0] < 0]] = True
        changed |= np.diff(texts.offsets) == 0
        kept = ~changed[parts.row]
        row, place = parts.row[kept], place[kept]
        counts = np.column_stack([np.bincount(row, self.counts[place, i], n) for i in range(4)]).astype(np.int64)
        upto = np.searchsorted(row, np.arange(n), "right").tolist()
        held = [self.written[p] for p in place.tolist()]
        digests = [hashlib.sha256(";".join(held[a:b]).encode()).hexdigest() if b > a else "" for a, b in zip([0, *upto], upto)]
        pairs, size = self.links.of(place)
        key, times = np.unique(np.repeat(row, size) << 32 | pairs, return_counts=True)
        np.add.at(self.times, key & 0xFFFFFFFF, times)
        return counts, digests, key >> 32, key & 0xFFFFFFFF, times


#: Rows of documents, and rows (code set) of the different pairs of a block with their place in its list.
BLOCK_ROW = """block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    places array<int>, times array<int>, code long, place int, n long, same boolean"""
OF_DOCUMENTS = ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times")
OF_PAIRS = ("block", "code", "place", "n", "same")


def _align(pair: TokenizerPair):
    """Rows of all documents of each block, then of its pairs."""
    numbers = pa.list_(pa.int32())
    schema = pa.schema([
        *[(c, pa.int64()) for c in OF_DOCUMENTS[:6]], ("groups_sha256", pa.string()), ("places", numbers), ("times", numbers),
        ("code", pa.int64()), ("place", pa.int32()), ("n", pa.int64()), ("same", pa.bool_())])

    def rows(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def pair_rows(block: int, known: _Block) -> pa.RecordBatch:
        a, b = known.codes >> 20, known.codes & 0xFFFFF
        used = np.flatnonzero(known.times)
        return rows({"block": pa.array(np.full(len(used), block)), "code": pa.array(known.codes[used]), "place": pa.array(used, pa.int32()),
                     "n": pa.array(known.times[used]), "same": pa.array((known.coders.same_bytes[a] == b)[used])}, len(used))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, block, size = Coders(pair), TaskContext.get().partitionId() << 31, 0
        known = _Block(coders)
        for batch in batches:
            doc_ids, first = batch.column(0), 0
            for texts in ts.slices(batch.column(1), ts.LARGE_SLICE_BYTES):
                counts, digests, row, place, times = known.read(texts)
                n = len(digests)
                offsets = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
                yield rows({"block": pa.array(np.full(n, block)), "doc_id": doc_ids.slice(first, n), **{c: pa.array(counts[:, i]) for i, c in enumerate(OF_DOCUMENTS[2:6])},
                            "groups_sha256": pa.array(digests, pa.string()), "places": pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
                            "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))}, n)
                first += n
                size += len(texts.data)
                if size > BLOCK_BYTES:
                    yield pair_rows(block, known)
                    known, block, size = _Block(coders), block + 1, 0
        yield pair_rows(block, known)

    return align


def _sum_counts(of_same: np.ndarray, highest: np.ndarray):
    """Add up the counts of each document's links, and how many are the highest of their second id."""

    def add(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        code, place = pairs.column("code").to_numpy(), pairs.column("place").to_numpy()
        total = np.where(pairs.column("same").to_numpy(), of_same[code >> 20], pairs.column("total").fill_null(0).to_numpy())
        value, best = np.zeros((2, place.max(initial=-1) + 1), np.int64)
        value[place], best[place] = total, total == highest[code & 0xFFFFF]
        places, times = (docs.column(c).combine_chunks() for c in ("places", "times"))
        size, places, times = np.diff(places.offsets.to_numpy()), places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(size)])
        for name, of_pair in (("n_best", best), ("count_sum", value)):
            sums = np.concatenate([[0], np.cumsum(of_pair[places] * times)])
            docs = docs.append_column(name, pa.array(sums[upto[1:]] - sums[upto[:-1]]))
        return docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return add


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How the tokens of both tokenizers meet in every document.

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links, n_best
    (links whose pair is the most frequent of all with its second id, ties
    included), count_sum (the links' pair counts in the whole table, added up) and
    groups_sha256, the digest of the groups written as ``a1,a2|b1;a3|b2`` with the
    ids of both sides.

    Texts are encoded behind a space, and strings of special tokens are plain
    text. NULL and empty texts have no tokens, nor have texts that a tokenizer
    changes; their numbers are 0 and the digest is empty. Repeated rows
    count as often as they occur. An empty table gives an empty table. Needs doc_id (whole numbers, NULL allowed) and text.
    """
    spark = docs.sparkSession
    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_align(pair), BLOCK_ROW)
    aligned = materialize(spark, aligned, "token_pairs")
    pairs = aligned.where("code is not null").select(*OF_PAIRS)

    coders = Coders(pair)
    of_same, highest = np.zeros(len(coders.same_bytes), np.int64), np.zeros(coders.second.get_piece_size(), np.int64)
    # Both results have no more rows than a vocabulary has ids.
    for first, n in pairs.where("same").groupBy(F.shiftright("code", 20).alias("first")).agg(F.sum("n")).collect():
        of_same[first] = n
    np.maximum.at(highest, coders.same_bytes[of_same > 0], of_same[of_same > 0])
    others = materialize(spark, pairs.where("not same").groupBy("code").agg(F.sum("n").alias("total")), "token_pair_counts")
    for second, n in others.groupBy(F.col("code").bitwiseAND(0xFFFFF).alias("second")).agg(F.max("total")).collect():
        highest[second] = max(highest[second], n)

    counted = pairs.where("not same").join(others, "code").select("block", "code", "place", "same", "total")
    counted = counted.unionByName(pairs.where("same").select("block", "code", "place", "same", F.lit(None).cast("long").alias("total")))
    # A new name for the same column, as both sides come from one table.
    documents = aligned.where("code is null").select(F.col("block").alias("block"), *OF_DOCUMENTS[1:])
    return documents.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        _sum_counts(of_same, highest), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
