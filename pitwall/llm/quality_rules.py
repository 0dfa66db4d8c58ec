"""Learned decision lists over statistics of whole texts.

A few counts per text (words, symbols, repeated lines and phrases ...) are
turned into ratios. From labelled documents, sequential covering learns an
ordered list of rules, each a conjunction of thresholds: a rule is grown
condition by condition on two thirds of the rows, pruned from its end on the
rest, and the rows it covers are set aside before the next one. The list is
emitted as one Spark conditional expression that anyone can read.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import textscan as ts

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_bars", "n_shouts", "n_upper", "n_lines", "n_distinct")
SYMBOLS = b"#*$%&|<>"
CONTINUATION = ts.byte_set((0x80, 0xBF))
UPPER = ts.byte_set((0x41, 0x5A))


def _flags(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


def _counts(texts: ts.Texts) -> list[np.ndarray]:
    n = len(texts.offsets) - 1
    data = texts.data
    words = ts.spans(texts, ts.NOT_SPACE)
    hashes = ts.span_hashes(texts, words)
    per_row = lambda rows: np.bincount(rows, minlength=n)

    # Words that stand in a window of WINDOW words which the text holds twice or more.
    start, window = ts.window_hashes(words.row, hashes, WINDOW)
    keyed = window ^ ts.mix(words.row[start].astype(np.uint64) + np.uint64(1))
    _, inverse, times = np.unique(keyed, return_inverse=True, return_counts=True)
    again = start[times[inverse] > 1]
    edge = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + WINDOW, minlength=len(hashes) + 1)
    repeated = words.row[np.flatnonzero(np.cumsum(edge[: len(hashes)]) > 0)]

    # Lines with a word that equal an earlier line of the same text.
    lines = ts.spans(texts, ts.NOT_NEWLINE)
    solid = np.concatenate([[0], np.cumsum(ts.NOT_SPACE[data], dtype=np.int64)])
    worded = np.flatnonzero(solid[lines.end] > solid[lines.start])
    line_row = lines.row[worded]
    line_key = ts.span_hashes(texts, lines)[worded] ^ ts.mix(line_row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(line_key, return_index=True)

    distinct = np.unique(hashes ^ ts.mix(words.row.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    return [
        per_row(words.row),
        ts.per_text(texts, ts.NOT_SPACE[data] & ~CONTINUATION[data]),
        ts.per_text(texts, _flags(SYMBOLS)[data]),
        per_row(line_row) - per_row(line_row[first]),
        per_row(repeated),
        ts.per_text(texts, data == ord("|")),
        ts.per_text(texts, data == ord("!")),
        ts.per_text(texts, UPPER[data]),
        per_row(line_row),
        per_row(words.row[distinct]),
    ]


def _count_column(text: pa.Array) -> pa.Array:
    parts = [_counts(t) for t in ts.slices(text)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def text_counts(text: Column) -> Column:
    """A struct of the COUNTS of a text; all are 0 for NULL and the empty text."""
    return F.arrow_udf(_count_column, ", ".join(f"{c} long" for c in COUNTS))(text)


def ratios(counts: Column) -> dict[str, Column]:
    """The statistics that rules may ask about, by name."""
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "chars_per_word": counts["word_chars"] / words,
        "symbol_share": counts["n_symbols"] / chars,
        "bars_per_word": counts["n_bars"] / words,
        "shouts_per_word": counts["n_shouts"] / words,
        "upper_share": counts["n_upper"] / chars,
        "repeated_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_word_share": counts["n_repeat_words"] / words,
        "words_per_line": counts["n_words"] / F.greatest(counts["n_lines"], F.lit(1)),
        "distinct_share": counts["n_distinct"] / words,
    }


class Condition(NamedTuple):
    """``statistic >= threshold`` if ``above``, else ``statistic < threshold``."""

    statistic: int
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        column = x[:, self.statistic]
        return column >= self.threshold if self.above else column < self.threshold


Rule = list[Condition]


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    found = np.ones(len(x), bool)
    for condition in rule:
        found &= condition.holds(x)
    return found


def _grow(x: np.ndarray, bad: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition with the greatest gain in information until only bad rows are covered."""
    rule: Rule = []
    inside = np.ones(len(x), bool)
    while len(rule) < most_conditions and (~bad[inside]).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best: tuple[float, Condition | None] = (1e-9, None)
        for column in range(x.shape[1]):
            values = x[inside, column]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 65))):
                above = values >= threshold
                for side, chosen in ((True, above), (False, ~above)):
                    p1 = (bad[inside] & chosen).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / chosen.sum()) - np.log2(p / (p + n)))
                        if gain > best[0]:
                            best = (gain, Condition(column, side, float(threshold)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(x)
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    inside = covers(rule, x)
    p, n = (bad & inside).sum(), (~bad & inside).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.9, most_rules: int = 12,
                most_conditions: int = 4, seed: int = 5) -> list[Rule]:
    """An ordered list of rules for the bad rows of ``x``.

    Learning ends when the next pruned rule is less precise than ``precision``
    on the rows held back for pruning. Without bad rows the list is empty.
    """
    random = np.random.default_rng(seed)
    rules: list[Rule] = []
    while len(rules) < most_rules and bad.sum() >= 3:
        held = random.random(len(x)) < 1 / 3
        rule = _grow(x[~held], bad[~held], most_conditions)
        check = (x[held], bad[held])
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, *check), default=[])
        inside = covers(rule, x) if rule else np.zeros(len(x), bool)
        if not (bad & inside).any() or _worth(rule, *check) < 2 * precision - 1 or bad[inside].mean() < precision:
            break
        rules.append(rule)
        x, bad = x[~inside], bad[~inside]
    return rules


def verdict(rules: list[Rule], statistics: dict[str, Column]) -> Column:
    """The list as one expression: the number of the first rule that rejects the text, else NULL."""
    names = list(statistics)
    out = None
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for c in rule:
            column = statistics[names[c.statistic]]
            test = test & ((column >= c.threshold) if c.above else (column < c.threshold))
        out = F.when(test, number) if out is None else out.when(test, number)
    return F.lit(None).cast("int") if out is None else out


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 20_000, **settings) -> list[Rule]:
    """Learn rules from at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and ``label``, 0 for bad and 1 for good. The chosen
    ids are few by that bound, so they go to the documents, not the reverse;
    only one row of statistics for each of them reaches the driver, however
    often a document or its label is repeated.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("_label"))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(most_rows))
    counted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "_label", text_counts(F.col("text")).alias("c"))
    counted = counted.groupBy("doc_id", "_label").agg(F.min("c").alias("c"))
    rows = counted.select("_label", *[c.alias(n) for n, c in ratios(F.col("c")).items()]).toPandas()
    if rows.empty:
        return []
    rows = rows.sort_values(list(rows.columns))
    return learn_rules(rows.drop(columns="_label").to_numpy(float), rows["_label"].to_numpy() == 0, **settings)


def judge_quality(docs: DataFrame, rules: list[Rule], fewest_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """``docs`` with the counts of each text, base_failed, rule and kept added.

    ``base_failed``: fewer than ``fewest_words`` words, or more than
    ``most_repeated`` percent of them in repeated phrases. ``rule`` is the
    number of the first learned rule that rejects the text, else NULL. Columns
    of ``docs`` by these names are replaced. NULL and empty texts have no words
    and fail; repeated rows are judged alike.
    """
    added = (*COUNTS, "base_failed", "rule", "kept", "_counts")
    counted = docs.drop(*added).withColumn("_counts", text_counts(F.col("text")))
    c = F.col("_counts")
    failed = (c["n_words"] < fewest_words) | (100 * c["n_repeat_words"] > most_repeated * c["n_words"])
    judged = counted.select("*", *[c[n].alias(n) for n in COUNTS], failed.alias("base_failed"), verdict(rules, ratios(c)).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop("_counts")
