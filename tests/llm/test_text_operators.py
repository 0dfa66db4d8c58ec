"""Text operators on small tables with odd rows, against plain computations."""

from __future__ import annotations

import collections
import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import byte_bpe, license_scan, mixing, quality_rules, resampling, toxicity, vector_search

KINDS = "doc_id long, text string, source string, node string, size string, n string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Texts made up for these tests: copies, small changes, repeats, blanks and other scripts.
BASE = " ".join(f"word{i % 37}x{i}" for i in range(120))
TEXTS = [
    None, "", "  \n\t ", "one", "One  TWO three", "one two three", BASE, BASE, BASE.upper(), BASE.replace("word5x5 ", ""),
    BASE.replace("word9x9", "changed"), "again and again " * 30, "été déjà vu — 東京 \U0001f600 it's we'll  end ", "a\n\na\nb\n a\n", "x" * 5000,
    "Licensed under CC BY-NC 4.0. All rights reserved.", "cc by cc by", "the GNU General Public License",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "node", "size", "n") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, KINDS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], KINDS)


def shingles(text, width):
    words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_token_ids_are_those_of_the_library_and_decode_to_the_text(docs):
    ranks = byte_bpe.read_ranks()
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode(docs, ranks).withColumn("bytes", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    assert {r.doc_id: r.token_ids for r in coded} == {i: coder.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.bytes).decode() for r in coded} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_last_stage_decodes_what_it_encodes(spark, docs):
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    total = sum(r.size for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert r.taken == r.copies * r.size and r.copies <= 2
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group)


def test_counts_of_repeats(docs):
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, []).collect()}
    assert (found[11].n_words, found[11].n_repeat_words, found[11].base_failed, found[11].kept) == (90, 90, True, False)
    assert (found[13].n_dup_lines, found[13].n_words) == (1, 4)
    assert found[6].kept and not found[0].kept and found[0].n_words == 0


def test_rules_find_a_planted_conjunction():
    import numpy as np

    x = np.random.default_rng(1).random((3000, 4))
    bad = (x[:, 1] > 0.7) & (x[:, 3] < 0.4)
    rules = quality_rules.learn_rules(x, bad)
    caught = np.any([quality_rules.covers(r, x) for r in rules], axis=0)
    assert (caught == bad).mean() > 0.97


def test_license_places(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (found[15].base_labels, found[15].labels) == ("cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved")
    assert (found[16].n_base, found[16].first_word, found[16].last_word) == (2, 0, 2)
    assert (found[17].n_base, found[17].first_word) == (1, 2)
    assert (found[0].n_words, found[0].labels, found[0].score, found[0].first_word) == (0, "", 0.0, None)


def test_toxic_words_are_learned(spark):
    # Made-up texts: a few insults among plain words.
    plain = "the river runs slowly past the old mill and under a stone bridge"
    rows = [(i, f"{plain} {i} " + ("you stupid worthless clown" if i % 2 else "with a red boat"), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    scored = model.score(table.where("doc_id >= 300")).collect()
    assert len(scored) == 100 and all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    blank = model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert blank.count() == 2 and blank.where("score >= 0.7").count() == 0


def test_ordinary_words_can_be_toxic_together(spark):
    # Made-up texts: both classes have the same words, in another order.
    words = "river mill stone bridge boat water field house".split()
    rows = [(i, " ".join(words[(i + j) % 8] for j in range(8)) + (" get lost now go home" if i % 2 else " now get home go lost"), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    tried = table.where("doc_id >= 300")
    scored = model.score(tried.union(tried.where("doc_id < 310"))).collect()
    assert len(scored) == 110 and all((r.score >= 0.7) == bool(r.toxic) for r in scored)


def test_repeated_documents_are_fitted_once(spark, monkeypatch):
    rows = [(i, f"{BASE} {i} " + "good bad"[i % 2 * 5 :], i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    often = table.select("doc_id", "text", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("col")
    fitted = []
    monkeypatch.setattr(quality_rules, "learn_rules", lambda x, bad: fitted.append(len(x)) or [])
    quality_rules.fit_rules(often, table.select("doc_id", F.col("label").alias("quality")))
    monkeypatch.setattr(toxicity, "_logistic", lambda x, y: fitted.append(len(x)))
    toxicity.fit_toxicity(often, table.select("doc_id", F.col("label").alias("toxic")))
    assert fitted[0] == 40 and 0 < fitted[1] < 40


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rows = [(i, [float((i * 7 + j * j) % 11 - 5) for j in range(6)]) for i in range(150)] + [(200, None), (None, [1.0] * 6), (201, [3.0])]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, v array<double>"), F.col("vec_id") % 50 == 0, k=5)
    known = {i: v + [0.0] * (6 - len(v)) for i, v in rows if i is not None and v is not None}
    wanted = set()
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-int(sum(a * b for a, b in zip(known[q], v))), i) for i, v in known.items() if i != q)[:5]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == wanted
    # Queries and vectors meet without either being sent whole to every task.
    assert "SortMergeJoin [pivot" in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_queries_keep_all_their_neighbours(spark):
    once = [(i, [float((i * 7 + j * j) % 11 - 5) for j in range(6)]) for i in range(60)]
    rows = once + [once[0]] * 9 + [(30, [9.0] * 6), once[7]]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, v array<double>"), F.col("vec_id") % 30 == 0, k=5)
    wanted = []
    for q in (0, 30):
        asked = min(v for i, v in rows if i == q)
        best = sorted((-int(sum(a * b for a, b in zip(asked, v))), i) for i, v in rows if i != q)[:5]
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_resampling_keeps_a_fixed_share(docs):
    kept = resampling.resample(docs, docs.where("doc_id = 6"), 0.5).where("kept").count()
    assert abs(kept - len(TEXTS) / 2) <= 1


def test_encoded_documents_of_a_block_come_in_parts():
    def packed(*numbers):
        return byte_bpe.pack(np.array(numbers, np.int64))

    # Words 0 to 2 have the ids [7], [8, 9] and [5]; places are given as steps.
    words = pa.table({"places": [packed(0, 2), packed(1)], "sizes": [packed(1, 1), packed(2)], "ids": [packed(7, 5), packed(8, 9)]})
    docs = pa.table({"doc_ids": [[1, 2], [None]], "places": [packed(0, 1, 1), packed(2)], "sizes": [packed(3, 0), packed(1)]})
    parts = byte_bpe._assemble(docs, words).to_batches()
    assert [p.to_pylist() for p in parts] == [
        [{"doc_id": 1, "token_ids": [7, 8, 9, 8, 9]}, {"doc_id": 2, "token_ids": []}], [{"doc_id": None, "token_ids": [5]}]]
