"""Next-score labels: the target of the expected-points model.

Labels are computed on the unfiltered current plays, so a score on a play the
model later excludes still labels the plays before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.functions.columns import score_change_columns, scoring_team_and_points, signed_label
from fieldvalue.operators.sequence import backfill_next


def with_scoring_events(plays: DataFrame) -> DataFrame:
    """Adds score changes and, where a play scores, `score_team` and `score_pts`."""
    df = plays.withColumns(score_change_columns())
    team, pts = scoring_team_and_points()
    return df.withColumns({"score_team": team, "score_pts": pts})


def scoring_events(plays: DataFrame) -> DataFrame:
    """Plays that count as scoring events, with the scoring club and label points."""
    return with_scoring_events(plays).where(F.col("score_pts").isNotNull()).select(
        "season", "game_id", "play_id", "game_half",
        "posteam_score_change", "defteam_score_change", "score_team", "score_pts",
    )


def with_next_score_labels(plays: DataFrame) -> DataFrame:
    """Adds the next score of the half and the signed `label` to every play.

    The scoring club and points travel together as one struct, so both come
    from the same nearest event at or after the row.
    """
    df = with_scoring_events(plays)
    event = F.when(F.col("score_pts").isNotNull(),
                   F.struct(F.col("score_team").alias("t"), F.col("score_pts").alias("p")))
    df = backfill_next(df, event, ["game_id", "game_half"], "play_id", "_next")
    df = df.withColumns({
        "next_score_team": F.col("_next.t"),
        "next_score_pts": F.col("_next.p"),
    }).drop("_next")
    return df.withColumn("label", signed_label())


def next_score_labels(plays: DataFrame) -> DataFrame:
    return with_next_score_labels(plays).select(
        "season", "game_id", "play_id", "game_half", "posteam", "score_team", "score_pts",
        "next_score_team", "next_score_pts", "label",
    )
