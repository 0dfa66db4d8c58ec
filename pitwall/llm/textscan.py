"""Words and lines of whole Arrow text columns as numpy arrays.

Counting, hashing and comparing words needs no Python object per word: the
functions here work on the UTF-8 bytes of many texts at once. A text column is
taken in small slices (a longer text is a slice of its own), so memory stays
bounded while nothing is cut short.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
#: For work whose result is smaller the more texts it sees at once, such as counts of different words.
LARGE_SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MODULUS = 1 << 64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_STEP_CODES = np.random.default_rng(31415926).integers(1, 1 << 63, 64, dtype=np.uint64) * 2 + 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags: which byte values lie in any of the inclusive ranges."""
    flags = np.zeros(256, dtype=bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


#: Every byte except the blank and the controls from tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_NEWLINE = ~byte_set((0x0A, 0x0A))
SAME_CASE = np.arange(256, dtype=np.uint8)
#: Maps the bytes of A-Z to a-z and leaves all others.
LOWER_ASCII = np.where(byte_set((0x41, 0x5A)), SAME_CASE + 32, SAME_CASE).astype(np.uint8)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Stretches of bytes (words or lines) with the text each lies in."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def as_texts(column: pa.Array) -> Texts:
    """The bytes of a string array; NULL counts as the empty text."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def release_memory() -> None:
    """Give freed memory back: executors run several Python processes, each of which would keep what earlier work took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """All texts of a column in order, about ``limit`` bytes at a time."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        whole = as_texts(chunk)
        first = 0
        while first < len(chunk):
            last = int(np.searchsorted(whole.offsets, whole.offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(chunk))
            at = whole.offsets[first : last + 1]
            yield Texts(whole.data[at[0] : at[-1]], at - at[0])
            first = last
    release_memory()


def spans(texts: Texts, inside: np.ndarray) -> Spans:
    """Maximal stretches of byte values flagged in ``inside``, never across two texts."""
    return stretches(texts, inside[texts.data])


def stretches(texts: Texts, held: np.ndarray) -> Spans:
    """Maximal stretches of bytes flagged one by one in ``held``, never across two texts."""
    if not held.any():
        none = np.zeros(0, np.int64)
        return Spans(none, none, none)
    begins, ends = held.copy(), held.copy()
    begins[1:] &= ~held[:-1]
    ends[:-1] &= ~held[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(held))]
    begins[edges] = held[edges]
    ends[edges - 1] = held[edges - 1]
    start = np.flatnonzero(begins)
    return Spans(np.searchsorted(texts.offsets, start, "right") - 1, start, np.flatnonzero(ends) + 1)


def merged(size: int, *places: np.ndarray) -> np.ndarray:
    """All different ones of some places from 0 to ``size``, in order; much faster than sorting them."""
    flags = np.zeros(size + 1, bool)
    for some in places:
        flags[some] = True
    return np.flatnonzero(flags)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, LARGE_SLICE_BYTES + 4096)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _MODULUS))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def span_hashes(texts: Texts, where: Spans, fold: np.ndarray = SAME_CASE) -> np.ndarray:
    """A 64-bit hash of each span's bytes after ``fold``; equal bytes, equal hash."""
    up, down = _Powers.upto(len(texts.data) + 1)
    total = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold[texts.data]] * up[: len(texts.data)], out=total[1:])
    return mix((total[where.end] - total[where.start]) * down[where.start])


def window_hashes(row: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``size`` values that lies in one text."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(row[:n] == row[size - 1 :])
    total = np.zeros(len(start), np.uint64)
    for i in range(size):
        total += values[start + i] * _STEP_CODES[i]
    return start, mix(total)


def per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """How many of each text's bytes are flagged."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def word_counts(column: pa.Array) -> pa.Array:
    """Number of words (runs without white space) of each text; NULL has none."""
    counts = [np.bincount(spans(t, NOT_SPACE).row, minlength=len(t.offsets) - 1) for t in slices(column)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())
