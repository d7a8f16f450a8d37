"""Scorers: anything that adds seven class probabilities (`probs`) to feature rows.

Reports downstream of scoring take a scorer as a parameter, so they run the
same with the trained booster or with the closed-form scorer below, whose
output is known exactly and lets the reports be checked without training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.functions.columns import expected_points_of


class Scorer:
    """Adds `probs` (array of 7 doubles in class order) to a feature table."""

    def score(self, features: DataFrame) -> DataFrame:
        raise NotImplementedError


class FieldPositionScorer(Scorer):
    """Closed-form next-score probabilities from field position, distance and defense.

    With z = yardline_100 + min(ydstogo, 20) and
    b = 16 * is_pass + 32 * (1 if def_sr > 0.5 else 0), the probabilities in
    class order are [16 + 2z, 24 + z, 8, 176 - b, 8, 248 - z, 544 - 2z + b] / 1024.
    Every value is a multiple of 1/1024, so sums are exact in any order.
    """

    def score(self, features: DataFrame) -> DataFrame:
        z = F.col("yardline_100") + F.least(F.col("ydstogo"), F.lit(20))
        b = F.lit(16) * F.col("is_pass") + F.lit(32) * (F.col("def_sr") > 0.5).cast("int")
        nums = [F.lit(16) + 2 * z, F.lit(24) + z, F.lit(8), F.lit(176) - b, F.lit(8),
                F.lit(248) - z, F.lit(544) - 2 * z + b]
        return features.withColumn(
            "probs", F.array(*[n.cast("double") / F.lit(1024.0) for n in nums]))


def expected_points(features: DataFrame, scorer: Scorer) -> DataFrame:
    """Scores the rows and adds `ep_new`: probabilities times the class points."""
    scored = scorer.score(features)
    return scored.withColumn("ep_new", expected_points_of("probs"))
