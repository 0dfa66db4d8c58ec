"""Toxicity scores from class-conditional Kneser-Ney models.

Words are spelled in an alphabet of 32 symbols (letters without case, the
pieces of other characters, a word edge), and each class of labelled texts has
a model of how likely a symbol follows the four before it. Where a class has
not seen a spelling, its model backs off to shorter contexts, whose counts both
classes share, so a rare expression speaks for neither class by chance.

Whole words and pairs of neighbouring words have models as well, so that ordinary
words can be toxic together, and words of any script by themselves. They back off
to how many texts of either class hold the expression. There are ever more
expressions in more texts, so those that are clearly likelier in toxic texts are a table, and it is
joined to the texts. Before each shuffle, a filter of fixed size leaves out rows that
can't match: texts without a label, and expressions that speak for neither class.

A text's evidence is the difference of the two log-likelihoods of its words,
divided by its length. All labelled texts are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import textscan as ts
from pitwall.llm.membership import Members
from pitwall.storage import materialize

ORDER = 5
SYMBOLS = 32
SPELLINGS = SYMBOLS**ORDER
DISCOUNT = 0.75
#: A word counts as an expression of its class from this log-likelihood difference on.
CLEAR = 2.0
#: What is counted.
SPELLING, WORD, PAIR = range(3)

LETTER = ts.byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: a-z are 1 to 26, bytes of other characters 27 to 30, the edge of a word 0.
SPELLED = np.where(LETTER, np.where(np.arange(256) < 128, np.arange(256) & 31, 27 + (np.arange(256) & 3)), 0).astype(np.int64)


def spellings(texts: ts.Texts) -> tuple[ts.Spans, np.ndarray, np.ndarray]:
    """The words of some texts, the code of each symbol with its four predecessors, and its word.

    Each word is followed by one edge symbol and preceded by edges.
    """
    words = ts.spans(texts, LETTER)
    length = words.end - words.start + 1
    first = np.concatenate([[0], np.cumsum(length)])
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(first[-1]) - first[word]
    symbol = np.zeros(first[-1], np.int64)
    inner = place < length[word] - 1
    symbol[inner] = SPELLED[texts.data[(words.start[word] + place)[inner]]]
    code = symbol.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(symbol)
        earlier[back:] = symbol[:-back]
        earlier[place < back] = 0
        code |= earlier << (5 * back)
    return words, code, word


def _spelling_counts(texts: ts.Texts, toxic: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different spellings, and how often toxic texts and others have each."""
    words, code, word = spellings(texts)
    code = code | toxic[words.row[word]] << 25
    found, n = np.unique(code, return_counts=True)
    code, label = found & (SPELLINGS - 1), found >> 25
    return code, n * label, n * (1 - label), np.zeros_like(n)


def _shared_backoff(seen: np.ndarray) -> np.ndarray:
    """Probability of a symbol after three others, from how many contexts each spelling continues.

    One row per context, one column per symbol; shorter contexts fill in for unseen ones.
    """
    levels, shorter = [], seen
    for order in range(ORDER - 1, 0, -1):
        shorter, n = np.unique(shorter & (SYMBOLS**order - 1), return_counts=True)
        levels.append((shorter, n))
    backoff = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order, (code, n) in enumerate(reversed(levels), 1):
        count = np.zeros(SYMBOLS**order)
        count[code] = n
        likely = _smoothed(count.reshape(-1, SYMBOLS), backoff)
        backoff = np.tile(likely, (SYMBOLS, 1))
    return likely


def _smoothed(count: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probabilities: what each count is discounted by goes to the backoff."""
    total = count.sum(axis=1, keepdims=True)
    spare = DISCOUNT * (count > 0).sum(axis=1, keepdims=True)
    likely = (np.maximum(count - DISCOUNT, 0) + spare * backoff) / np.maximum(total, 1)
    return np.where(total > 0, likely, backoff)


class EvidenceTable(NamedTuple):
    """One row of evidence for each context that either class has seen; row 0 is for all others."""

    place: np.ndarray
    rows: np.ndarray

    def of(self, code: np.ndarray) -> np.ndarray:
        return self.rows[self.place[code // SYMBOLS], code % SYMBOLS]


def evidence_table(toxic: tuple[np.ndarray, np.ndarray], civil: tuple[np.ndarray, np.ndarray]) -> EvidenceTable:
    """For each spelling, the toxic class's log-likelihood of its last symbol less the other's, from (spellings, counts) of both.

    In a context that neither class has seen both back off to the same
    probability, so it is no evidence.
    """
    code = np.unique(np.concatenate([toxic[0], civil[0]]))
    shared = _shared_backoff(code)
    seen = np.unique(code // SYMBOLS)
    place = np.zeros(SPELLINGS // SYMBOLS, np.int32)
    place[seen] = np.arange(1, len(seen) + 1)
    rows = np.zeros((len(seen) + 1, SYMBOLS), np.float16)
    counts = []
    for codes, n in (toxic, civil):
        order = np.argsort(codes)
        counts.append((codes[order], n[order]))
    contexts = SYMBOLS ** (ORDER - 1)
    step = contexts // SYMBOLS
    for low in range(0, contexts, step):
        logs = []
        for codes, times in counts:
            a, b = np.searchsorted(codes, [low * SYMBOLS, (low + step) * SYMBOLS])
            count = np.zeros(step * SYMBOLS)
            count[codes[a:b] - low * SYMBOLS] = times[a:b]
            logs.append(np.log(_smoothed(count.reshape(step, SYMBOLS), shared)))
        a, b = np.searchsorted(seen, [low, low + step])
        rows[1 + a : 1 + b] = (logs[0] - logs[1])[seen[a:b] - low]
    return EvidenceTable(place, rows)


def _expressions(texts: ts.Texts) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The text of each word, and hashes of the word (kind WORD) and of it with the word before (PAIR)."""
    words = ts.spans(texts, LETTER)
    word = ts.span_hashes(texts, words, ts.LOWER_ASCII)
    before = np.zeros_like(word)
    inner = np.flatnonzero(words.row[1:] == words.row[:-1]) + 1
    before[inner] = word[inner - 1]
    return words.row, {WORD: word.view(np.int64), PAIR: ts.mix(ts.mix(before + np.uint64(1)) + word).view(np.int64)}


def _expression_counts(row: np.ndarray, expression: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different expressions, how often toxic texts and others have each, and how many texts do."""
    order = np.lexsort((row, expression))
    row, expression = row[order], expression[order]
    new = np.ones(len(row), bool)
    new[1:] = expression[1:] != expression[:-1]
    other_text = new.copy()
    other_text[1:] |= row[1:] != row[:-1]
    number = np.cumsum(new) - 1
    in_toxic = np.bincount(number, toxic[row], new.sum()).astype(np.int64)
    return expression[new], in_toxic, np.bincount(number, minlength=new.sum()) - in_toxic, np.bincount(number[other_text], minlength=new.sum())


COUNTS = "kind int, code long, toxic long, civil long, texts long"


def _counted(labelled: DataFrame, count) -> DataFrame:
    """Sums of what ``count`` finds in slices of the rows (text, toxic): (kind, codes, toxic, civil, texts)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, first = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), np.int64), 0
            for texts in ts.slices(batch.column(0), ts.LARGE_SLICE_BYTES):
                n = len(texts.offsets) - 1
                for kind, *columns in count(texts, label[first : first + n]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), kind), pa.int32()), *(pa.array(c, pa.int64()) for c in columns)],
                                                     ["kind", "code", "toxic", "civil", "texts"])
                first += n

    found = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(rows, COUNTS)
    return found.groupBy("kind", "code").agg(*[F.sum(c).alias(c) for c in ("toxic", "civil", "texts")])


def repeated_in_toxic(toxic_texts: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """(code) of expressions that toxic texts hold twice or more, and the share of different ones among all, by kind."""

    def count(texts: ts.Texts, toxic: np.ndarray):
        row, found = _expressions(texts)
        for kind, expression in found.items():
            yield kind, *_expression_counts(row, expression, toxic)

    found = materialize(toxic_texts.sparkSession, _counted(toxic_texts, count), "toxic_expressions")
    spare = found.groupBy("kind").agg((F.count("*") / F.sum("toxic")).alias("share")).collect()
    return found.where("toxic > 1").select("code"), {kind: share for kind, share in spare}


def count_classes(labelled: DataFrame, repeated: Members) -> DataFrame:
    """(kind, code, toxic, civil, texts): how often each class has each spelling and each of the ``repeated`` expressions.

    The counts of all expressions of a kind stand under code NULL.
    """

    def count(texts: ts.Texts, toxic: np.ndarray):
        yield SPELLING, *_spelling_counts(texts, toxic)
        row, found = _expressions(texts)
        for kind, expression in found.items():
            able = repeated.may_hold(expression)
            yield kind, *_expression_counts(row[able], expression[able], toxic)
            in_toxic = toxic[row].sum()
            yield kind, pa.nulls(1, pa.int64()), [in_toxic], [len(row) - in_toxic], [0]

    return materialize(labelled.sparkSession, _counted(labelled, count), "toxicity_counts")


def clear_expressions(counts: DataFrame, spare: dict[int, float]) -> DataFrame:
    """(phrase, kind, weight) of expressions whose evidence is beyond CLEAR, less CLEAR.

    Counts are discounted by one, and what this frees goes to the share of texts
    that hold the expression, which both classes have in common.
    """
    totals = {r.kind: r for r in counts.where("code is null").collect()}
    weight = F.lit(None).cast("double")
    for kind, share in spare.items():
        total = totals[kind]
        backoff = share * F.col("texts") / float(total.toxic + total.civil)
        toxic, civil = (F.greatest(F.col(c) - 1, F.lit(0)) / float(max(total[c], 1)) + backoff for c in ("toxic", "civil"))
        weight = F.when(F.col("kind") == kind, F.log(toxic / civil)).otherwise(weight)
    found = counts.where(F.col("code").isNotNull() & (F.col("kind") != SPELLING) & (F.col("toxic") > 1))
    found = found.select(F.col("code").alias("phrase"), "kind", (weight - CLEAR).alias("weight")).where("weight > 0")
    return materialize(counts.sparkSession, found, "toxicity_phrases")


def _list_phrases(clear: Members):
    """Rows (key, copy, text) as one row for each different clear expression, with its number by the text's length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, copy, first = batch.column(0).to_numpy(), batch.column(1).to_numpy(), 0
            for texts in ts.slices(batch.column(2)):
                row, found = _expressions(texts)
                length = np.bincount(row, minlength=len(texts.offsets) - 1)
                for phrase in found.values():
                    able = np.flatnonzero(clear.may_hold(phrase))
                    able = able[np.lexsort((phrase[able], row[able]))]
                    r, p = row[able], phrase[able]
                    new = np.ones(len(r), bool)
                    new[1:] = (r[1:] != r[:-1]) | (p[1:] != p[:-1])
                    begin = np.flatnonzero(new)
                    share = np.diff(begin, append=len(r)) / length[r[begin]]
                    at = first + r[begin]
                    yield pa.RecordBatch.from_pydict({"key": key[at], "copy": copy[at], "phrase": p[begin], "share": share.astype(np.float32)})
                first += len(texts.offsets) - 1

    return rows


OF_SPELLINGS = ("mean", "clear", "share")
OF_PHRASES = {"clear_words": WORD, "clear_pairs": PAIR}
STATISTICS = (*OF_SPELLINGS, *OF_PHRASES)


def evidence(text: Column, table: EvidenceTable) -> Column:
    """Per text, by length: the evidence of all words, that of clearly toxic ones, and their share."""

    def weigh(column: pa.Array) -> pa.Array:
        parts = []
        for texts in ts.slices(column):
            n = len(texts.offsets) - 1
            words, code, word = spellings(texts)
            each = np.bincount(word, table.of(code), len(words.row))
            count = np.maximum(np.bincount(words.row, minlength=n), 1)
            over = np.maximum(each - CLEAR, 0)
            parts.append([np.bincount(words.row, x, n) / count for x in (each, over, (over > 0).astype(float))])
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * len(OF_SPELLINGS)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], list(OF_SPELLINGS))

    return F.arrow_udf(weigh, ", ".join(f"{s} double" for s in OF_SPELLINGS))(text)


def with_evidence(docs: DataFrame, table: EvidenceTable, phrases: DataFrame, clear: Members) -> DataFrame:
    """``docs`` with a column _evidence, the STATISTICS of each text."""
    key = F.xxhash64("doc_id", "text")
    listed = docs.select(key.alias("key"), F.monotonically_increasing_id().alias("copy"), "text")
    listed = listed.mapInArrow(_list_phrases(clear), "key long, copy long, phrase long, share float")
    sums = [F.sum(F.when(F.col("kind") == kind, F.col("weight") * F.col("share")).otherwise(0.0)).alias(name) for name, kind in OF_PHRASES.items()]
    # Repeated rows have one key; each copy is summed by itself, and one is enough.
    found = listed.join(phrases, "phrase").groupBy("key", "copy").agg(*sums).groupBy("key").agg(*[F.max(c).alias(c) for c in OF_PHRASES])
    found = found.select(F.col("key").alias("_key"), F.struct(*OF_PHRASES).alias("_phrases"))
    joined = docs.withColumn("_spelled", evidence(F.col("text"), table)).withColumn("_key", key).join(found, "_key", "left")
    every = [F.col("_spelled")[c].alias(c) for c in OF_SPELLINGS] + [F.coalesce(F.col("_phrases")[c], F.lit(0.0)).alias(c) for c in OF_PHRASES]
    return joined.select(*[docs[c] for c in docs.columns], F.struct(*every).alias("_evidence"))


class ToxicityModel(NamedTuple):
    """Evidence per spelling and per phrase, and the weights that turn a text's evidence into a probability."""

    table: EvidenceTable
    phrases: DataFrame
    clear: Members
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with doc_id and text) and score, the probability that a text is toxic.

        NULL and texts without letters get that of no evidence; repeated rows are scored alike.
        """
        found = with_evidence(docs.drop("score"), self.table, self.phrases, self.clear)
        return found.withColumn("score", F.lit(1.0) / (1.0 + F.exp(-self._logit(F.col("_evidence"))))).drop("_evidence")

    def _logit(self, found: Column) -> Column:
        total = F.lit(float(self.weights[0]))
        for name, weight in zip(STATISTICS, self.weights[1:]):
            total = total + float(weight) * F.sqrt(F.greatest(found[name], F.lit(0.0)))
        return total


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Fit on all ``docs`` that ``labels`` (doc_id, toxic 0 or 1) mark.

    Four in five of them feed the counts; of the others, at most
    ``most_rows`` weigh the evidence, one text for each doc_id, so it is weighed
    on texts the counts don't hold. Without labelled rows every text scores one half.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    fold = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(5))
    texts = docs.select("doc_id", "text")

    def labelled(chosen: DataFrame) -> DataFrame:
        # Labels grow with the documents, so they are never sent whole to every task.
        able = Members.of(chosen.select(F.xxhash64("doc_id")))
        return texts.where(able.passes(F.xxhash64("doc_id"))).join(chosen.hint("shuffle_hash"), "doc_id").select("text", "toxic")

    learned = marked.where(fold > 0)
    repeated, spare = repeated_in_toxic(labelled(learned.where("toxic = 1")))
    counts = count_classes(labelled(learned), Members.of(repeated))
    spelled = counts.where(F.col("kind") == SPELLING).select("code", "toxic", "civil").toPandas()
    seen = [(spelled["code"].to_numpy()[n > 0], n[n > 0]) for n in (spelled["toxic"].to_numpy(), spelled["civil"].to_numpy())]
    table = evidence_table(*seen)
    phrases = clear_expressions(counts, spare)
    clear = Members.of(phrases.select("phrase"))
    chosen = marked.where(fold == 0).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    weighed = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = with_evidence(weighed, table, phrases, clear).select("toxic", "_evidence.*").toPandas()
    rows = rows.sort_values(list(rows.columns))
    x = np.sqrt(np.maximum(rows[list(STATISTICS)].to_numpy(float), 0))
    return ToxicityModel(table, phrases, clear, _logistic(x, rows["toxic"].to_numpy(float)) if len(rows) else np.zeros(len(STATISTICS) + 1))
