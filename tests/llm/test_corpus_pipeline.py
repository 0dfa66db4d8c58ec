"""The stages of the corpus pipeline keep the rows and columns that they are given."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHING = {"size": "big", "copy": 7, "rule": "r0", "score": "s0", "row": "x", "kept": "yes", "n_words": "many"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up texts: every tenth is toxic, every eleventh junk, every thirteenth a copy of the one before.
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = "the river runs slowly past the old mill and under a stone bridge near field"
    rows, labels = [], []
    for i in range(330):
        text = f"{plain} {i} " + " ".join(f"word{i}x{k}" for k in range(30))
        if i % 10 == 0:
            text += " you stupid worthless clown" * 3
        if i % 11 == 0:
            text = "buy now | " * 20
        if i % 13 == 0 and rows:
            text = rows[-1][1]
        rows.append((i, text, f"s{i % 2}", *CLASHING.values()))
        labels.append((i, int(i % 11 != 0), int(i % 10 == 0)))
    rows += [(400, None, None, *CLASHING.values()), (401, "", None, *CLASHING.values()), rows[5]]
    kinds = "doc_id long, text string, source string, size string, copy int, rule string, score string, `row` string, kept string, n_words string"
    spark.createDataFrame(rows, kinds).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_rows_unchanged(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, docs, tables)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert 0 < kept.count() and kept.exceptAll(kept.join(docs, "doc_id", "left_semi")).isEmpty()
    assert kept.distinct().exceptAll(docs.distinct()).isEmpty()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_all_stages_end_in_tokens(spark, tables):
    done = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in done}
    assert not kept & {i for i in range(330) if i % 11 == 0} and not kept & {400, 401}
    assert len(kept) > 200 and all(r.token_ids for r in done)


def test_ids_are_stored_before_they_are_decoded(spark, tables, capsys):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    corpus_pipeline.tokenize(spark, docs, tables).explain()
    plan = capsys.readouterr().out
    # One Python step: decoding. With the encoding in the same plan, each task would run two processes.
    assert plan.count("ArrowEvalPython") == 1 and "InArrow" not in plan
