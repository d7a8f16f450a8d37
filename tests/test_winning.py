"""Win probability: the fit against plain Newton steps, and the laws its plays keep."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fieldvalue.model import logistic
from fieldvalue.plans import winning


def test_fit_has_no_slope_left(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(500, 2))
    y = draw.choice([0, 0.5, 1], size=500, p=[0.4, 0.1, 0.5])
    y[x[:, 0] > 0.5] = 1
    rows = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    model = logistic.fit_logistic(rows, ("a", "b"), ("1.0", "a", "a * b"), "y", penalty=2.0)
    terms = np.column_stack([np.ones(500), x[:, 0], x[:, 0] * x[:, 1]])
    p = 1 / (1 + np.exp(-terms @ model.weights))
    assert terms.T @ (y - p) == pytest.approx(2 * np.array(model.weights), abs=1e-6)
    assert [r[0] for r in rows.select(model.probability()).collect()] == pytest.approx(p)


def test_model_beats_a_coin_and_is_saved(spark, sf01, tmp_path):
    rows = winning.train_win_probability_model(spark, sf01, str(tmp_path)).toPandas()
    assert rows.wp_new.between(0, 1, inclusive="neither").all() and not rows.duplicated(["game_id", "play_id"]).any()
    train = rows[rows.season <= 2023]
    loss = -(train.outcome * np.log(train.wp_new) + (1 - train.outcome) * np.log(1 - train.wp_new)).mean()
    assert loss < math.log(2) - 0.1
    model = logistic.load_logistic(spark, f"{tmp_path}/model.json")
    assert model.features == winning.FEATURES
    losses = {r.split: r for r in spark.read.parquet(f"{tmp_path}/losses").collect()}
    assert set(losses) == {"train", "validation", "test"} and losses["test"].loss < math.log(2)


def test_no_plays(spark):
    none = winning.win_probability_model(spark.createDataFrame([], "season int, outcome double, " + ", ".join(f"{f} int" for f in winning.FEATURES)))
    assert set(none.weights) == {0.0}
