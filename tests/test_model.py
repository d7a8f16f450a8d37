"""The boosted-tree trainer: loss laws, exact resumption and model round trip."""

from __future__ import annotations

import dataclasses
import gc
import math
import threading
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.model.scorers import expected_points
from fieldvalue.plans import modeling
from fieldvalue.session import fresh_path, keep_loaded_modules

SMALL = config.BoostParams(num_rounds=6, max_depth=3, checkpoint_every=2)


@pytest.fixture(scope="module")
def uninterrupted(spark, sf001):
    return modeling.fit(spark, sf001, SMALL, path=fresh_path(spark, "test-model"))


def _val_probs(spark, base, model):
    val = modeling.feature_table(spark, base, config.VALIDATION_SEASONS)
    rows = model.score(val).select("game_id", "play_id", "probs").collect()
    return {(r["game_id"], r["play_id"]): tuple(r["probs"]) for r in rows}


def test_history_laws(uninterrupted):
    hist = uninterrupted.history
    assert [h[0] for h in hist] == list(range(1, len(hist) + 1))
    assert len(hist) == SMALL.num_rounds
    assert all(h[1] < math.log(7) and h[2] < math.log(7) for h in hist)
    train = [h[1] for h in hist]
    assert train == sorted(train, reverse=True)


def test_probabilities_sum_to_one(spark, sf001, uninterrupted):
    probs = _val_probs(spark, sf001, uninterrupted.model)
    assert probs
    assert all(abs(sum(p) - 1.0) < 1e-9 and min(p) > 0 for p in probs.values())


def test_resumed_run_equals_uninterrupted(spark, sf001, uninterrupted):
    path = fresh_path(spark, "test-resumed")
    first = modeling.fit(spark, sf001, SMALL, path=path, stop_after=3)
    assert len(first.history) == 3
    resumed = modeling.fit(spark, sf001, SMALL, path=path)
    assert resumed.history == uninterrupted.history
    assert _val_probs(spark, sf001, resumed.model) == _val_probs(spark, sf001, uninterrupted.model)


def test_finished_model_is_reloaded_not_retrained(spark, sf001, uninterrupted):
    path = fresh_path(spark, "test-reload")
    modeling.fit(spark, sf001, SMALL, path=path)
    again = modeling.fit(spark, sf001, SMALL, path=path)
    assert again.history == uninterrupted.history


def test_scoring_matches_local_prediction(spark, sf001, uninterrupted):
    model = uninterrupted.model
    val = modeling.feature_table(spark, sf001, config.VALIDATION_SEASONS)
    rows = expected_points(val, model).select(*config.FEATURES, "probs", "ep_new").limit(50).collect()
    x = np.array([[float(r[f]) for f in config.FEATURES] for r in rows])
    want = model.predict_proba(x)
    got = np.array([r["probs"] for r in rows])
    assert np.allclose(got, want, atol=1e-12)
    ep = got @ np.array(config.CLASS_POINTS, dtype=float)
    assert np.allclose([r["ep_new"] for r in rows], ep, atol=1e-9)


def test_other_parameters_refuse_the_folder(spark, sf001):
    path = fresh_path(spark, "test-params")
    modeling.fit(spark, sf001, SMALL, path=path, stop_after=1)
    with pytest.raises(ValueError):
        modeling.fit(spark, sf001, config.BoostParams(num_rounds=7, max_depth=3), path=path)


def test_feature_importance_shares(spark, uninterrupted):
    imp = modeling.importance_frame(spark, uninterrupted.model)
    rows = imp.collect()
    assert rows
    for col in ("gain", "cover", "frequency"):
        if col in imp.columns:
            assert abs(sum(r[col] for r in rows) - 1.0) < 1e-9
    assert {r["feature"] for r in rows} <= set(config.FEATURES)
    assert imp.where(F.col("feature").isNull()).count() == 0


def test_scored_rows_keep_keys_and_laws(spark, sf001, uninterrupted):
    feats = modeling.feature_table(spark, sf001, config.VALIDATION_SEASONS + config.TEST_SEASONS)
    scored = expected_points(feats, uninterrupted.model).select("game_id", "play_id", "probs", "ep_new")
    rows = scored.collect()
    keys = {(r["game_id"], r["play_id"]) for r in feats.select("game_id", "play_id").collect()}
    assert {(r["game_id"], r["play_id"]) for r in rows} == keys and len(rows) == len(keys)
    points = np.array(config.CLASS_POINTS, dtype=float)
    for r in rows:
        p = np.array(r["probs"])
        assert p.min() >= 0 and p.max() <= 1 and abs(p.sum() - 1) <= 1e-6
        assert abs(r["ep_new"] - p @ points) <= 1e-9 and -7 <= r["ep_new"] <= 7


def test_resume_training_history_matches_and_fills_the_model_folder(spark, sf001, uninterrupted):
    params = SMALL
    history = modeling.resume_training(spark, sf001, stop_after=2, params=params).collect()
    assert [tuple(r) for r in history] == [tuple(h) for h in uninterrupted.history]
    again = modeling.fit(spark, sf001, params)
    assert again.history == uninterrupted.history


def test_workers_do_not_search_loaded_modules_for_garbage(spark):
    kept = spark.sparkContext.parallelize([0], 1).map(lambda _: (keep_loaded_modules(), gc.get_freeze_count())[1]).first()
    assert kept > 10_000


def test_resuming_prepares_the_rows_once(spark, sf001, uninterrupted, monkeypatch):
    made, table = [], modeling.feature_table
    monkeypatch.setattr(modeling, "feature_table", lambda *args: made.append(args) or table(*args))
    history = modeling.resume_training(spark, sf001, stop_after=2, params=SMALL).collect()
    assert [tuple(r) for r in history] == [tuple(h) for h in uninterrupted.history]
    assert len(made) == 1


def test_model_roundtrip_scores_one_reading_of_the_rows(spark, sf001, uninterrupted, monkeypatch):
    def tables_read(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    monkeypatch.setattr(modeling, "trained_model", lambda *args: uninterrupted.model)
    val = modeling.feature_table(spark, sf001, config.VALIDATION_SEASONS)
    both = modeling.model_roundtrip(spark, sf001)
    rows = both.collect()
    assert both.columns == ["game_id", "play_id", "ep_before", "ep_after"]
    assert len(rows) == val.count() > 0 and all(r["ep_before"] == r["ep_after"] for r in rows)
    assert tables_read(both) == tables_read(val) > 0
