"""What game states and kicks are worth, from what followed them in the same half.

Both jobs order a half's plays once and look ahead in it: to the next score, and to the next play
that the model can value. A half is a small group, so neither needs a join between plays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.functions.columns import all_not_null, distance_band, live_play, yardline_bucket
from fieldvalue.model.scorers import FieldPositionScorer, Scorer
from fieldvalue.model.scorers import expected_points as score_rows
from fieldvalue.operators.features import with_features
from fieldvalue.operators.labels import with_scoring_events
from fieldvalue.operators.selection import competitive
from fieldvalue.operators.sequence import backfill_next
from fieldvalue.plans.analysis import EXPECTED_POINTS_SQL
from fieldvalue.plans.preparation import CURRENT_PLAYS_SQL, SCORING_EVENTS_SQL
from fieldvalue.sources import tables

HALF = ("game_id", "game_half")
STATE = ("down", "distance", "bucket")

# ---------------------------------------------------------------- SQL

KICK_RETURN_EPA_SQL = f"""
WITH c AS ({CURRENT_PLAYS_SQL}), e AS ({EXPECTED_POINTS_SQL}),
k AS (SELECT *, CASE play_type WHEN 'kickoff' THEN posteam ELSE defteam END AS receiving_team
      FROM c WHERE season = 2025 AND play_type IN ('kickoff', 'punt') AND game_seconds_remaining > 300 AND wp BETWEEN 0.05 AND 0.95),
n AS (SELECT k.game_id, k.play_id, min(c.play_id) AS next_id FROM k JOIN c ON c.game_id = k.game_id AND c.game_half = k.game_half
      AND c.play_id > k.play_id AND c.down IS NOT NULL AND c.play_type IN ('pass', 'run', 'punt', 'field_goal')
      AND c.qb_spike = 0 AND c.qb_kneel = 0 GROUP BY 1, 2),
v AS (SELECT k.game_id, k.play_id, k.play_type, k.receiving_team,
        CASE k.play_type WHEN 'kickoff' THEN 0.0 ELSE -own.ep_new END AS ep_before,
        CASE WHEN s.score_pts IS NOT NULL
             THEN CASE WHEN s.score_team IS NOT DISTINCT FROM k.receiving_team THEN s.score_pts ELSE -s.score_pts END
             WHEN after.ep_new IS NULL THEN 0
             WHEN nxt.posteam = k.receiving_team THEN after.ep_new ELSE -after.ep_new END::DOUBLE AS ep_after
      FROM k LEFT JOIN e own ON own.game_id = k.game_id AND own.play_id = k.play_id
      LEFT JOIN ({SCORING_EVENTS_SQL}) s ON s.game_id = k.game_id AND s.play_id = k.play_id
      LEFT JOIN n ON n.game_id = k.game_id AND n.play_id = k.play_id
      LEFT JOIN c nxt ON nxt.game_id = n.game_id AND nxt.play_id = n.next_id
      LEFT JOIN e after ON after.game_id = n.game_id AND after.play_id = n.next_id
      WHERE k.receiving_team IS NOT NULL)
SELECT *, ep_after - ep_before AS epa_return FROM v"""

# ---------------------------------------------------------------- steps


def with_values(plays: DataFrame, scorer: Scorer) -> DataFrame:
    """`plays` (whole seasons) with scoring events, features and the `ep_new` of those in the feature table."""
    scored = score_rows(with_features(with_scoring_events(plays)), scorer)
    return scored.withColumn("ep_new", F.when(F.col("has_row"), F.col("ep_new")))


def next_strictly(value: Column) -> Column:
    """The nearest non-null `value` after each row of its half; linear, like `backfill_next`."""
    later = Window.partitionBy(*HALF).orderBy(F.col("play_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(later)


def kick_returns(valued: DataFrame) -> DataFrame:
    """What each competitive kickoff and punt among `valued` plays added for the club that received it."""
    can_value = F.col("down").isNotNull() & F.col("play_type").isin(*config.MODEL_TYPES) & live_play()
    ahead = valued.withColumn("_next", next_strictly(F.when(can_value, F.struct("posteam", "ep_new"))))
    kickoff = F.col("play_type") == "kickoff"
    kicks = competitive(ahead.where(kickoff | (F.col("play_type") == "punt"))).withColumn(
        "receiving_team", F.when(kickoff, F.col("posteam")).otherwise(F.col("defteam"))).where("receiving_team IS NOT NULL")

    def for_receiver(value: Column, club: Column) -> Column:
        return F.when(club.eqNullSafe(F.col("receiving_team")), value).otherwise(-value)

    after = (F.when(F.col("score_pts").isNotNull(), for_receiver(F.col("score_pts"), F.col("score_team")))
             .otherwise(F.coalesce(for_receiver(F.col("_next.ep_new"), F.col("_next.posteam")), F.lit(0.0))))
    before = F.when(kickoff, F.lit(0.0)).otherwise(-F.col("ep_new"))
    return kicks.select("game_id", "play_id", "play_type", "receiving_team", before.alias("ep_before"), after.cast("double").alias("ep_after"),
                        (after - before).alias("epa_return"))


def state_transitions(valued: DataFrame) -> DataFrame:
    """Per state and what followed its plays: their number `n`, points scored and summed known values.

    A play leads to a score before the next play, to that play's state (with `turn` -1 if possession
    changed), or to nothing when the half ends. The next state is null unless the play leads to one.
    """
    state = all_not_null(["posteam", "down", "ydstogo", "yardline_100"]) & F.col("play_type").isin(*config.MODEL_TYPES)
    rows = valued.withColumns({"distance": distance_band(), "bucket": yardline_bucket()})
    event = F.when(F.col("score_pts").isNotNull(), F.struct("play_id", "score_team", "score_pts"))
    rows = backfill_next(rows, event, HALF, "play_id", "_event").withColumn(
        "_next", next_strictly(F.when(state, F.struct("play_id", "posteam", *STATE)))).where(state)
    scores = F.col("_event").isNotNull() & (F.col("_next").isNull() | (F.col("_event.play_id") < F.col("_next.play_id")))
    own = F.coalesce(F.col("_event.score_team") == F.col("posteam"), F.lit(False))
    points = F.when(scores, F.when(own, F.col("_event.score_pts")).otherwise(-F.col("_event.score_pts"))).otherwise(0)
    following = F.when(~scores & F.col("_next").isNotNull(), F.struct(
        *[F.col(f"_next.{c}").alias(c) for c in STATE],
        F.when(F.col("_next.posteam") == F.col("posteam"), 1).otherwise(-1).alias("turn")))
    return rows.groupBy(*STATE, following.alias("following")).agg(
        F.count("*").alias("n"), F.sum(points).alias("points"), F.sum("ep_new").alias("ep"), F.count("ep_new").alias("n_ep"))


def absorbing_values(transitions: list[tuple]) -> dict[tuple, float]:
    """The value of each state: its mean points plus the mean value of the states that follow.

    `transitions` holds (state, following state or None, turn, n, points). Halves end, so
    every chain of states does, and one set of values fits.
    """
    states = sorted({t[0] for t in transitions})
    place = {s: i for i, s in enumerate(states)}
    leads, points, plays = np.zeros((len(states),) * 2), np.zeros(len(states)), np.zeros(len(states))
    for state, following, turn, n, scored in transitions:
        plays[place[state]] += n
        points[place[state]] += scored
        if following is not None:
            leads[place[state], place[following]] += turn * n
    values = np.linalg.solve(np.diag(plays) - leads, points) if states else points
    return dict(zip(states, map(float, values)))


# ---------------------------------------------------------------- jobs


def kick_return_epa(spark: SparkSession, base: str, scorer: Scorer | None = None, season: int = config.TEST_SEASON) -> DataFrame:
    """Points that each competitive kickoff and punt of a season added for the receiving club."""
    return kick_returns(with_values(tables.scan_seasons(spark, base, [season]), scorer or FieldPositionScorer()))


def state_values(spark: SparkSession, base: str, scorer: Scorer | None = None, seasons=config.TRAIN_SEASONS) -> DataFrame:
    """Values of game states from the transitions seen between them, beside the model's mean value.

    Spark counts the transitions; there are as many states as downs, distance bands and field positions
    allow, whatever the number of plays, so their linear system is solved on the driver.
    """
    valued = with_values(tables.scan_seasons(spark, base, seasons), scorer or FieldPositionScorer())
    seen = state_transitions(valued).collect()
    values = absorbing_values([(tuple(r[c] for c in STATE), r.following and tuple(r.following[c] for c in STATE),
                                r.following and r.following.turn, r.n, r.points) for r in seen])
    rows = []
    for state, value in values.items():
        own = [r for r in seen if tuple(r[c] for c in STATE) == state]
        n_ep = sum(r.n_ep for r in own)
        rows.append((*state, sum(r.n for r in own), value, sum(r.ep or 0.0 for r in own) / n_ep if n_ep else None))
    return spark.createDataFrame(rows, "down int, distance string, bucket string, n long, value double, mean_ep_new double")
