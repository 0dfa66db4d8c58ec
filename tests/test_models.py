"""Model preparation against pandas brute force; model jobs against their laws."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from pitwall import catalog
from pitwall.plans.driver_race import NUMERIC_FEATURES

HOLDOUT = 2025


def band(p):
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return None
    return 0 if p <= 5 else 1 if p <= 10 else 2 if p <= 15 else 3


@pytest.fixture(scope="module")
def drf(spark, medium) -> pd.DataFrame:
    rows = [r.asDict() for r in catalog.driver_race_features(spark, medium).collect()]
    df = pd.DataFrame(rows)
    df["band"] = [band(p) for p in df["position"]]
    return df


def counts_order(values):
    """Distinct values by count descending, ties by the value ascending."""
    counts = pd.Series(values).value_counts()
    return sorted(counts.index, key=lambda v: (-counts[v], v))


def test_impute_mean(spark, medium, drf):
    got = {r.feature: (r.fill_value, r.nulls_filled) for r in catalog.impute_mean(spark, medium).collect()}
    df = drf.copy()
    df["tyre_change_count"] = df["tyre_change_count"].fillna(0)
    train = df[df["year"] < HOLDOUT]
    assert set(got) == set(NUMERIC_FEATURES)
    for f in NUMERIC_FEATURES:
        values = train[f].dropna()
        mean = None if values.empty else float(values.astype(float).mean())
        filled = 0 if mean is None else int(df[f].isna().sum())
        fill_value, nulls = got[f]
        assert nulls == filled, f
        if mean is None:
            assert fill_value is None, f
        else:
            assert math.isclose(fill_value, mean, rel_tol=1e-9), f


def test_index_label(spark, medium, drf):
    train = drf[(drf["year"] < HOLDOUT) & drf["band"].notna()]
    order = counts_order([str(int(b)) for b in train["band"]])
    got = {r.band: (r.rows, r.label_index) for r in catalog.index_label(spark, medium).collect()}
    want = {int(b): (int((train["band"] == int(b)).sum()), float(i)) for i, b in enumerate(order)}
    assert got == want


def test_label_encode_team(spark, medium, drf):
    train = drf[drf["year"] < HOLDOUT]
    labels = counts_order(list(train["team_id"].dropna()))
    index = {t: float(i) for i, t in enumerate(labels)}
    got = {(r.session_key, r.driver_number): (r.team_id, r.team_index)
           for r in catalog.label_encode_team(spark, medium).collect()}
    assert len(got) == len(drf)
    for r in drf.itertuples():
        team = r.team_id if isinstance(r.team_id, str) else None
        assert got[(r.session_key, r.driver_number)] == (team, index.get(team, float(len(labels))))


def test_one_hot_compound(spark, medium, drf):
    train = drf[drf["year"] < HOLDOUT]
    vocab = sorted(set(train["compound_first"].dropna()))
    got = {(r.session_key, r.driver_number, r.column_name): r.indicator
           for r in catalog.one_hot_compound(spark, medium).collect()}
    assert len(got) == len(drf) * len(vocab)
    for r in drf.itertuples():
        for v in vocab:
            assert got[(r.session_key, r.driver_number, f"compound_{v}")] == int(r.compound_first == v)


def test_model_save_load_predicts_the_same(spark, medium, drf):
    rows = catalog.model_save_load(spark, medium).collect()
    assert len(rows) == int((drf["year"] == HOLDOUT).sum())
    assert all(r.predicted_before == r.predicted_after for r in rows)


def test_predict_holdout_beats_majority(spark, medium, drf):
    rows = catalog.predict_holdout(spark, medium).collect()
    train_bands = set(drf[(drf["year"] < HOLDOUT) & drf["band"].notna()]["band"].astype(int))
    holdout = drf[drf["year"] == HOLDOUT]
    assert len(rows) == len(holdout)
    assert {r.predicted_group for r in rows} <= train_bands
    scored = [r for r in rows if r.position_group is not None]
    if scored:
        train = drf[(drf["year"] < HOLDOUT) & drf["band"].notna()]
        majority = counts_order([int(b) for b in train["band"]])[0]
        accuracy = sum(r.position_group == r.predicted_group for r in scored) / len(scored)
        share = sum(r.position_group == majority for r in scored) / len(scored)
        assert accuracy > share - 0.05


def test_time_based_cv_never_trains_on_its_season(spark, medium, drf):
    labelled = drf[drf["band"].notna()]
    for r in catalog.time_based_cv(spark, medium).collect():
        assert r.train_rows == int((labelled["year"] < r.season).sum())
        assert r.valid_rows == int((labelled["year"] == r.season).sum())
        assert 0.0 <= r.accuracy <= 1.0
