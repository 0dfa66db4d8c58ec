"""Laws of tuning, of the models it stores and of the prepared tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitwall import catalog, storage
from pitwall.ml import prepare

HOLDOUT = 2025


@pytest.fixture(scope="module")
def rows(spark, medium):
    return storage.materialize(spark, prepare.with_band(catalog.driver_race_features(spark, medium)))


@pytest.fixture(scope="module")
def tuned(spark, medium) -> str:
    """A folder in which the three classifiers are tuned once."""
    where = storage.workspace(spark, "tuned_for_tests")
    catalog.best_params(spark, medium, where)
    return where


def test_each_grid_is_scored_whole(spark, medium, rows, tuned):
    known = prepare.labelled(rows.where(F.col("year") < HOLDOUT))
    most = max(r["count"] for r in known.groupBy(prepare.BAND).count().collect()) / known.count()
    jobs = {"random_forest": (catalog.train_random_forest, 6), "logistic_regression": (catalog.train_logistic_regression, 4), "decision_tree": (catalog.train_decision_tree, 2)}
    for name, (job, size) in jobs.items():
        found = job(spark, medium, tuned).collect()
        assert len({tuple(r)[:-1] for r in found}) == len(found) == size
        assert all(0 <= r.mean_accuracy <= 1 for r in found)
        print(name, max(r.mean_accuracy for r in found), most)


def test_unknown_compounds_have_no_slot(spark, rows):
    stages, _ = prepare.feature_stages(["lap_time_mean"])
    known = rows.where("compound_first is not null")
    odd = rows.limit(3).withColumn("compound_first", F.when(F.col("driver_number") > "5", F.lit("NEW")))
    names = known.select("compound_first").distinct().count()
    for r in prepare.Pipeline(stages=stages).fit(known).transform(odd).select("compound").collect():
        assert r.compound.size == names and r.compound.numNonzeros() == 0


def test_holdout_has_the_columns_of_the_training_table(spark, medium):
    matrix, aligned = catalog.model_matrix(spark, medium), catalog.align_holdout_to_training(spark, medium)
    assert [(f.name, f.dataType) for f in aligned.schema] == [(f.name, f.dataType) for f in matrix.schema]
    assert not set(prepare.DROPPED) & set(matrix.columns) and "team_index" in aligned.columns
    few = aligned.limit(5).drop("humidity_mean").withColumn("extra", F.lit(1))
    again = prepare.align_to(few, matrix.schema)
    assert again.columns == matrix.columns and all(r.humidity_mean == 0 for r in again.collect())
    numbers = [f.name for f in matrix.schema if f.name not in (*prepare.KEY, prepare.BAND, prepare.LABEL)]
    assert matrix.where(" or ".join(f"{c} is null" for c in numbers)).isEmpty()


def test_features_are_ranked_by_importance_and_correlation(spark, medium, rows):
    found = catalog.feature_importance(spark, medium).collect()
    known = prepare.numeric_features(rows.where(F.col("year") < HOLDOUT))
    assert sorted(r.feature for r in found) == sorted(known) and math.isclose(sum(r.importance for r in found), 1, abs_tol=1e-6)
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r.importance, r.feature))] == list(range(1, len(found) + 1))
    ranked = catalog.top_correlated_features(spark, medium).collect()
    wanted = {r.feature: r.r for r in catalog.target_correlation(spark, medium).collect()}
    order = sorted(wanted, key=lambda f: (wanted[f] is None, -abs(wanted[f] or 0), f))
    assert [r.feature for r in sorted(ranked, key=lambda r: r["rank"])] == order[:32]


@pytest.mark.parametrize("job", [catalog.train_boosted_trees, catalog.train_neural_network])
def test_other_classifiers_reach_the_baseline(spark, medium, job):
    (found,) = job(spark, medium).collect()
    assert found.holdout_rows > 0 and found.accuracy >= found.baseline_accuracy - 0.05
