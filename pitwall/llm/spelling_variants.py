"""Group spelling variants: words that differ by one letter, found through k-d trees over letter counts.

One edit changes a word's letter counts by two at most: a letter less, a letter
more, or both. A k-d tree splits the space of letter counts into cells of
about equally many words. Each word lives in one cell and visits those that one
edit can lead to, among words of its own length and of one letter more. Inside a
cell smaller trees prune pairs of buckets by their boxes, a 64-bit sketch of the
counts prunes pairs of words, and the order of letters decides about the rest.

Only numbers and the best neighbour leave a cell, never the pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import textscan as ts
from pitwall.storage import materialize

#: Runs of a hash that this divides lose a letter.
SPOILED = 31
#: The cells' tree is fitted on so many words at most, of up to LONGEST letters, chosen by a hash.
SAMPLE, LONGEST = 50_000, 64
#: A cell holds about so many words of one length; one with more is shared by several tasks.
CELL_WORDS = 20_000
BUCKET_WORDS = 192

#: Latin-1 letters by their place in a list of counts: a to z, then U+00C0 to U+00FF.
LETTERS = np.zeros(256, np.int64)
LETTERS[0x61:0x7B] = np.arange(26)
LETTERS[0xC0:] = np.arange(26, 90)
N_LETTERS = 90
#: One of 64 bits for each letter and the how-manieth of its kind it is in a word.
BITS = np.uint64(1) << np.random.default_rng(7).integers(0, 64, (8, N_LETTERS), dtype=np.uint64)


def _runs(texts: ts.Texts) -> tuple[ts.Spans, np.ndarray]:
    """Runs of Latin letters, and the number of letters of each."""
    data = texts.data
    wide = data == 0xC3
    held = ts.byte_set((0x41, 0x5A), (0x61, 0x7A))[data] | wide
    held[1:] |= wide[:-1]
    runs = ts.stretches(texts, held)
    letters = np.concatenate([[0], np.cumsum(~wide, dtype=np.int64)])
    return runs, letters[runs.end] - letters[runs.start]


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """(word, n) of all words of at least ``shortest`` letters; some runs lose one letter, chosen by a hash of document and run."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, first = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0).to_pylist()], 0
            for texts in ts.slices(batch.column(1), ts.LARGE_SLICE_BYTES):
                runs, length = _runs(texts)
                long = length >= shortest
                runs, length = ts.Spans(*(x[long] for x in runs)), length[long]
                data = ts.LOWER_ASCII[texts.data].tobytes()
                chance = np.array([zlib.crc32(data[a:b], seeds[first + row]) for row, a, b in zip(*(x.tolist() for x in runs))], np.int64)
                spoiled = chance % SPOILED == 0
                _, at, n = np.unique(ts.span_hashes(texts, runs, ts.LOWER_ASCII)[~spoiled], return_index=True, return_counts=True)
                at = np.flatnonzero(~spoiled)[at]
                words = [data[a:b].decode() for a, b in zip(runs.start[at].tolist(), runs.end[at].tolist())]
                for i in np.flatnonzero(spoiled & (length > shortest)).tolist():
                    run, lost = data[runs.start[i] : runs.end[i]].decode(), chance[i] % length[i]
                    words.append(run[:lost] + run[lost + 1 :])
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": np.concatenate([n, np.ones(len(words) - len(n), np.int64)])})
                first += len(texts.offsets) - 1

    return docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of letter counts for each Latin-1 word."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.bincount(row * N_LETTERS + LETTERS[np.frombuffer(b"".join(words), np.uint8)], minlength=len(words) * N_LETTERS)
    return flat.reshape(len(words), N_LETTERS).astype(np.int32)


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and the least count of the upper half that part some words most evenly."""
    if len(counts) < 2:
        return None
    letter = np.argsort(-counts.var(axis=0, dtype=np.float32), kind="stable")[:12]
    middle = np.maximum(np.median(counts[:, letter], axis=0).astype(int), 0)
    below = [((counts[:, l] < t).sum(), l, t) for l, m in zip(letter, middle) for t in (m, m + 1)]
    n, letter, least = max(below, key=lambda b: min(b[0], len(counts) - b[0]))
    return (int(letter), int(least)) if 0 < n < len(counts) else None


class Tree(NamedTuple):
    """Inner nodes of a k-d tree; children below zero are cells, -1 being cell 0."""

    letter: np.ndarray
    least: np.ndarray
    below: np.ndarray
    above: np.ndarray


def grow_tree(counts: np.ndarray, depth: int) -> Tree:
    """Split words by letter counts into up to ``2 ** depth`` cells."""
    nodes: list[list[int]] = []
    cells = 0

    def grow(rows: np.ndarray, left: int) -> int:
        nonlocal cells
        split = _split(counts[rows]) if left else None
        if split is None:
            cells += 1
            return -cells
        place = len(nodes)
        nodes.append([*split, 0, 0])
        upper = counts[rows, split[0]] >= split[1]
        nodes[place][2:] = grow(rows[~upper], left - 1), grow(rows[upper], left - 1)
        return place

    grow(np.arange(len(counts)), depth)
    return Tree(*np.array(nodes, np.int64).reshape(-1, 4).T)


def reach(tree: Tree, counts: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell): the cells that words can come to with ``more`` letters added and ``less`` taken away, one at most of each."""
    row = np.arange(len(counts))
    if not len(tree.letter):
        return row, np.zeros(len(row), np.int64)
    # Which letter has been added or taken away on the way, -1 for none as yet and -2 for none allowed.
    state = np.column_stack([row, np.zeros_like(row), np.full_like(row, -1 if more else -2), np.full_like(row, -1 if less else -2)])
    ended = []
    while len(state):
        row, node, added, taken = state.T
        letter, least = tree.letter[node], tree.least[node]
        value = counts[row, letter] + (added == letter) - (taken == letter)
        ways = []
        for up, child in ((True, tree.above[node]), (False, tree.below[node])):
            free = value >= least if up else value < least
            ways.append(np.column_stack([row, child, added, taken])[free])
            # A letter that was added isn't taken away again, nor the reverse.
            near = ~free & ((added == -1) & (taken != letter) & (value + 1 >= least) if up else (taken == -1) & (added != letter) & (value - 1 < least))
            step = np.column_stack([row, child, np.where(up, letter, added), np.where(up, taken, letter)])
            ways.append(step[near])
        state = np.concatenate(ways)
        ended.append(state[state[:, 1] < 0])
        state = state[state[:, 1] >= 0]
    done = np.unique(np.concatenate(ended)[:, :2], axis=0)
    return done[:, 0], -1 - done[:, 1]


def _visit(tree: Tree):
    """Rows for each word's own cell (home) and for all cells where it looks for others, by the length looked for."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 8192):
                some = batch.slice(low, 8192)
                words = [w.encode("latin-1") for w in some.column(0).to_pylist()]
                counts, size = letter_counts(words), np.array([len(w) for w in words], np.int64)
                for home, more, less in ((True, 0, 0), (False, 1, 1), (False, 1, 0)):
                    row, cell = reach(tree, counts, more, less)
                    yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in some.columns), pa.array(size[row] + more - less), pa.array(cell), pa.array(np.full(len(row), home))],
                                                     ["word", "n", "length", "cell", "home"])

    return visit


def _buckets(counts: np.ndarray) -> list[np.ndarray]:
    """Rows in the leaves of a small k-d tree."""
    done, left = [], [np.arange(len(counts))]
    while left:
        rows = left.pop()
        split = _split(counts[rows]) if len(rows) > BUCKET_WORDS else None
        if split is None:
            done += [rows[i : i + 1024] for i in range(0, len(rows), 1024)]
        else:
            upper = counts[rows, split[0]] >= split[1]
            left += [rows[upper], rows[~upper]]
    return done


def _sketch(counts: np.ndarray) -> np.ndarray:
    """64 bits, of which one added letter changes one."""
    out = np.zeros(len(counts), np.uint64)
    for times in range(1, int(counts.max(initial=0)) + 1):
        rows = np.flatnonzero((counts >= times).any(axis=1))
        out[rows] ^= np.bitwise_xor.reduce(np.where(counts[rows] >= times, BITS[times % len(BITS)], np.uint64(0)), axis=1)
    return out


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether two rows of letters differ by one replaced letter or, if their lengths differ, by one letter more."""
    n = short.shape[1]
    if n == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    upto = lambda equal: np.where(equal.all(axis=1), n, equal.argmin(axis=1))
    return upto(short == long[:, :-1]) + upto((short == long[:, 1:])[:, ::-1]) >= n


def near_pairs(words: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of one of ``words`` and one of ``others`` that differ by one edit; each list has words of one length."""
    if not words or not others:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sides = [(letter_counts(w), np.frombuffer(b"".join(w), np.uint8).reshape(len(w), -1)) for w in (words, others)]
    (counts, letters), (other_counts, other_letters) = sides
    more, less = (int(other_letters.shape[1] >= letters.shape[1]), int(other_letters.shape[1] <= letters.shape[1]))
    sketch, other_sketch = _sketch(counts), _sketch(other_counts)
    there = _buckets(other_counts)
    low, high = (np.array([f(other_counts[rows], axis=0) for rows in there]) for f in (np.min, np.max))
    found = []
    for rows in _buckets(counts):
        least, most = counts[rows].min(axis=0), counts[rows].max(axis=0)
        fits = (np.maximum(low - most, 0).sum(axis=1) <= more) & (np.maximum(least - high, 0).sum(axis=1) <= less)
        if not fits.any():
            continue
        near = np.concatenate([there[i] for i in np.flatnonzero(fits)])
        a, b = np.nonzero(np.bitwise_count(sketch[rows][:, None] ^ other_sketch[near]) <= more + less)
        a, b = rows[a], near[b]
        short, long = (letters[a], other_letters[b]) if more else (other_letters[b], letters[a])
        right = _one_edit(short, long)
        found.append((a[right], b[right]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _search_cell(cell: pa.Table) -> pa.Table:
    """Number of near words and the most frequent one, of each visitor of a cell among its own words.

    Words of one letter less visit a cell, not the reverse, so the cell's own words learn about them too.
    """
    # By frequency, then by code point, so that the first near word is the best.
    cell = cell.sort_by([("n", "descending"), ("word", "ascending")])
    home = cell.column("home").to_numpy()
    words = np.array([w.encode("latin-1") for w in cell.column("word").to_pylist()], object)
    size = np.array([len(w) for w in words], np.int64)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    others = np.flatnonzero(home)
    for length in np.unique(size[~home]):
        some = np.flatnonzero(~home & (size == length))
        a, b = near_pairs(words[some].tolist(), words[others].tolist())
        a, b = some[a], others[b]
        for one, other in ((a, b), (b, a)) if len(others) and length < size[others[0]] else ((a, b),):
            near += np.bincount(one, minlength=len(words))
            np.minimum.at(best, one, other)
    found = np.flatnonzero(near)
    column, n = cell.column("word").combine_chunks(), cell.column("n").to_numpy()
    return pa.table({"word": column.take(pa.array(found)), "n_near": near[found], "form": column.take(pa.array(best[found])), "form_n": n[best[found]]})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): follow forms to the last; each step goes at least twice as far."""
    spark = forms.sparkSession
    roots = materialize(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(spark, roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word with at least ``shortest`` letters and ``fewest`` occurrences.

    ``n`` counts occurrences and ``n_near`` the words that differ by one letter
    added, lost or replaced. ``form`` is the most frequent of these, at ties the
    first by code point, if it occurs ``times`` as often as the word or more, else
    NULL; ``form_n`` is its number. ``root`` follows forms to the last, and is the
    word itself without any. NULL and empty texts have no words; repeated rows count
    as often as they occur; an empty table gives an empty table. Needs doc_id and text.
    """
    spark = docs.sparkSession
    words = materialize(spark, count_words(docs, shortest).where(F.col("n") >= fewest), "spelling_words")
    chosen = words.where(F.length("word") <= LONGEST).orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").collect()
    depth = int(np.ceil(np.log2(max(1.0, words.count() / (4 * CELL_WORDS)))))  # a few lengths hold most words
    tree = grow_tree(letter_counts([r.word.encode("latin-1") for r in chosen]), depth)
    visits = words.mapInArrow(_visit(tree), "word string, n long, length long, cell long, home boolean")
    visits = materialize(spark, visits, "spelling_visits")

    share = lambda test, most: F.greatest(F.ceil(F.count_if(test) / most), F.lit(1)).cast("int")
    sizes = visits.groupBy("length", "cell").agg(share(F.col("home"), 2 * CELL_WORDS).alias("homes"), share(~F.col("home"), 8 * CELL_WORDS).alias("guests"))
    shared = visits.join(sizes, ["length", "cell"])
    # Every part of a cell's own words meets every part of its visitors.
    part = lambda count: F.array(F.pmod(F.xxhash64("word"), count).cast("int"))
    every = lambda count: F.sequence(F.lit(0), count - 1)
    shared = shared.withColumn("i", F.explode(F.when(F.col("home"), part(F.col("homes"))).otherwise(every(F.col("homes")))))
    shared = shared.withColumn("j", F.explode(F.when(F.col("home"), every(F.col("guests"))).otherwise(part(F.col("guests")))))
    found = shared.select("length", "cell", "i", "j", "word", "n", "home").groupBy("length", "cell", "i", "j").applyInArrow(
        _search_cell, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = words.join(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
    enough = -F.col("best.order") >= times * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n"))
    near = materialize(spark, near, "spelling_near")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
