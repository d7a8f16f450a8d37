"""Per-play expected points added (EPA) under the new model.

Each pass or run of a season is credited with the value of the next play of
its half, sign-flipped when possession changes, minus its own value; scoring
plays and half endings override that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.operators.selection import competitive, scrimmage_plays

PLAY_EPA_COLUMNS = (
    "game_id", "play_id", "season", "game_half", "posteam", "play_type", "down", "ydstogo",
    "yardline_100", "score_differential", "game_seconds_remaining", "wp", "epa",
    "ep_new", "next_posteam", "ep_next", "ep_next_adj", "epa_new",
)


def override_rule(safety_points: int = config.SAFETY_OVERRIDE_POINTS):
    """Scoring override as (rule name, points added) columns; first true rule wins.

    Own touchdown 7 - EP, opponent touchdown -7 - EP, made field goal 3 - EP,
    safety `safety_points` - EP (credited to the offense by default).
    """
    td, pos = F.col("td_team"), F.col("posteam")
    own_td = F.coalesce(td == pos, F.lit(False))
    opp_td = td.isNotNull() & ~own_td
    fg = F.coalesce(F.col("field_goal_result") == "made", F.lit(False))
    sf = F.coalesce(F.col("safety") == 1, F.lit(False))
    ep = F.col("ep_new")
    rule = (F.when(own_td, F.lit("own_td")).when(opp_td, F.lit("opp_td"))
            .when(fg, F.lit("fg_made")).when(sf, F.lit("safety")))
    value = (F.when(own_td, F.lit(7.0) - ep).when(opp_td, F.lit(-7.0) - ep)
             .when(fg, F.lit(3.0) - ep).when(sf, F.lit(float(safety_points)) - ep))
    return rule, value


def play_epa(plays: DataFrame, scored: DataFrame, season: int = config.TEST_SEASON,
             safety_points: int = config.SAFETY_OVERRIDE_POINTS,
             score_wins_at_half_end: bool = False) -> DataFrame:
    """New EPA per pass or run of `season`, valued by another table.

    `scored` carries (game_id, play_id, ep_new); plays without a score keep
    their place in the sequence with a null value, so the next-play lookup sees
    them.
    """
    ep = scored.select("game_id", "play_id", "ep_new")
    return credit(scrimmage_plays(plays, season).join(ep, ["game_id", "play_id"], "left"), safety_points, score_wins_at_half_end)


def credit(df: DataFrame, safety_points: int = config.SAFETY_OVERRIDE_POINTS, score_wins_at_half_end: bool = False,
           extra: tuple[str, ...] = ()) -> DataFrame:
    """New EPA of scrimmage plays that carry their `ep_new`, with the `extra` columns.

    The half's last play is credited 0 - EP, which by default overrides a score on it;
    `score_wins_at_half_end` lets the score win instead.
    """
    half = Window.partitionBy("game_id", "game_half").orderBy("play_id")
    df = df.withColumns({
        "next_posteam": F.lead("posteam").over(half),
        "ep_next": F.lead("ep_new").over(half),
        "_next_play": F.lead("play_id").over(half),
    })
    adj = (F.when(F.col("ep_next").isNull(), F.lit(0.0))
           .when(F.coalesce(F.col("next_posteam") != F.col("posteam"), F.lit(False)),
                 -F.col("ep_next"))
           .otherwise(F.col("ep_next")))
    df = df.withColumn("ep_next_adj", adj)
    rule, value = override_rule(safety_points)
    credited = F.when(rule.isNotNull(), value).otherwise(F.col("ep_next_adj") - F.col("ep_new"))
    half_end = F.lit(0.0) - F.col("ep_new")
    last = F.col("_next_play").isNull()
    if score_wins_at_half_end:
        epa_new = F.when(rule.isNotNull(), value).when(last, half_end).otherwise(credited)
    else:
        epa_new = F.when(last, half_end).otherwise(credited)
    df = df.withColumn("epa_new", epa_new)
    return df.select(*PLAY_EPA_COLUMNS, *extra)


def analyze_competitive(epa_plays: DataFrame) -> DataFrame:
    """The competitive plays the season reports are built from; null EPA rows stay."""
    return competitive(epa_plays)


def scoring_play_overrides(plays: DataFrame, scored: DataFrame,
                           safety_points: int = config.SAFETY_OVERRIDE_POINTS) -> DataFrame:
    """Points added on every scoring feature row, kicks included.

    `scored` carries feature rows with `ep_new`; the per-play credit never
    reaches a field goal because its sequence holds passes and runs only.
    """
    extra = plays.select("game_id", "play_id", "td_team", "field_goal_result", "safety",
                         "play_type")
    df = scored.select("game_id", "play_id", "posteam", "ep_new").join(
        extra, ["game_id", "play_id"], "inner")
    rule, value = override_rule(safety_points)
    df = df.withColumns({"rule": rule, "epa_override": value})
    return df.where(F.col("rule").isNotNull()).select(
        "game_id", "play_id", "play_type", "rule", "ep_new", "epa_override")
