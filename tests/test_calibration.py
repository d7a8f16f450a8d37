"""Recalibration against the isotonic fit stated as a maximum of minima."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.operators import calibration


def isotonic(points: dict[float, list[int]]) -> tuple[list[float], list[float]]:
    """Fitted value at each probability: the greatest, over starts, of the least mean over ends."""
    xs = sorted(points)
    hits, n = (np.concatenate(([0], np.cumsum([f(points[x]) for x in xs]))) for f in (sum, len))
    mean = [[(hits[b + 1] - hits[a]) / (n[b + 1] - n[a]) if b >= a else np.inf for b in range(len(xs))] for a in range(len(xs))]
    return xs, [max(min(mean[a][i:]) for a in range(i + 1)) for i in range(len(xs))]


def test_pooling_in_parts_gives_the_same_fit():
    draw = random.Random(2)
    rows = [(k, p / 100, p / 100, n := draw.randint(1, 5), draw.randint(0, n)) for k in (0, 1) for p in range(100)]
    whole = list(calibration.pooled(rows))
    parts = [b for start in range(0, 200, 7) for b in calibration.pooled(rows[start:start + 7])]
    assert list(calibration.pooled(parts)) == whole and list(calibration.pooled([])) == []
    shares = [b[4] / b[3] for b in whole if b[0] == 0]
    assert shares == sorted(shares)


def test_nothing_to_learn_from_changes_nothing(spark):
    none = spark.createDataFrame([], "probs array<double>, label int")
    assert calibration.fit_corrections(none) == {}
    row = spark.createDataFrame([([0.25, 0.75],)], "probs array<double>").select(calibration.corrected(F.col("probs"), {})).first()
    assert row[0] == [0.25, 0.75]
