"""Logistic regression by Newton's method, each step one aggregate over the rows.

A step needs only sums of products of the terms, so Spark moves a fixed number of sums per task,
whatever the number of rows, and every row stays in generated code.
"""

from __future__ import annotations

import itertools
import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvalue.sources import store

#: Newton steps at most, the change of weights that ends them, and the weight penalty that keeps them finite.
STEPS, CONVERGED, PENALTY = 25, 1e-9, 1.0
#: Scores beyond this count as this, so that no outcome is ever taken for certain.
MOST_SCORE = 30.0


@dataclass(frozen=True)
class LogisticModel:
    """Weights of terms, which are SQL expressions over the feature columns."""

    features: tuple[str, ...]
    terms: tuple[str, ...]
    weights: tuple[float, ...]

    def probability(self) -> Column:
        score = sum((F.expr(t) * w for t, w in zip(self.terms, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-F.greatest(F.least(score, F.lit(MOST_SCORE)), F.lit(-MOST_SCORE))))

    def save(self, spark: SparkSession, path: str) -> None:
        store.write_text(spark, path, json.dumps(vars(self)))


def load_logistic(spark: SparkSession, path: str) -> LogisticModel:
    return LogisticModel(**{k: tuple(v) for k, v in json.loads(store.read_text(spark, path)).items()})


def fit_logistic(rows: DataFrame, features: tuple[str, ...], terms: tuple[str, ...], target: str,
                 penalty: float = PENALTY) -> LogisticModel:
    """The weights that make the `target` (0 to 1) likeliest, less `penalty` times half their squares."""
    places = range(len(terms))
    xs = rows.select(F.col(target).cast("double").alias("y"), *[F.expr(t).cast("double").alias(f"x{i}") for i, t in enumerate(terms)])
    pairs = list(itertools.combinations_with_replacement(places, 2))
    weights = np.zeros(len(terms))
    for _ in range(STEPS):
        p = LogisticModel((), tuple(f"x{i}" for i in places), tuple(map(float, weights))).probability()
        sums = xs.withColumn("p", p).withColumn("v", F.col("p") * (1 - F.col("p"))).agg(
            *[F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")) for i in places],
            *[F.sum(F.col("v") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first()
        if sums[0] is None:  # no rows
            break
        slope = np.array(sums[:len(terms)]) - penalty * weights
        curve = np.diag([penalty] * len(terms))
        for (i, j), value in zip(pairs, sums[len(terms):]):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < CONVERGED:
            break
    return LogisticModel(features, terms, tuple(map(float, weights)))
