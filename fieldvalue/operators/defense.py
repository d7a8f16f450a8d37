"""Defensive success rate: how often a defense let the offense stay on schedule.

A play is a success for the offense when it gains 40% of the needed yards on
first down, 60% on second and all of them on third or fourth. A defense's rate
is the share of successes it allowed, higher meaning a weaker defense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue.functions.columns import is_success
from fieldvalue.operators.selection import defense_plays, is_defense_play
from fieldvalue.operators.sequence import lagged_running_mean


def play_success(plays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each competitive pass or run with its `success` flag."""
    return defense_plays(plays).select(
        "season", "game_id", "play_id", "defteam", *keep, is_success().alias("success")
    )


def defensive_success_rate(plays: DataFrame) -> DataFrame:
    """Rate the defense allowed on all strictly earlier plays of its season.

    Chronology is `game_id` then `play_id`; the rate spans games and halves and
    restarts each season. A play's own outcome never affects its own rate.
    """
    s = play_success(plays).withColumn("_succ", F.col("success").cast("int"))
    rated = lagged_running_mean(s, "_succ", ["season", "defteam"], "game_id", "play_id", "def_sr")
    return rated.select("season", "game_id", "play_id", "defteam", "def_sr")


def with_defensive_success_rate(plays: DataFrame) -> DataFrame:
    """`plays` with `def_sr`, as `defensive_success_rate` gives it; null on plays that do not count."""
    rated = lagged_running_mean(plays.withColumn("_succ", is_success().cast("int")), "_succ", ["season", "defteam"],
                                "game_id", "play_id", "def_sr", among=is_defense_play())
    return rated.drop("_succ")


def weekly_defensive_success_rate(plays: DataFrame) -> DataFrame:
    """Rate each defense allowed in all earlier weeks of the season.

    Plays of a week never affect that week's own rate; null successes are
    ignored. Aggregated to one row per defense-week before the window, so the
    window sees at most a season's weeks per defense.
    """
    s = play_success(plays, keep=("week",))
    weekly = s.groupBy("season", "defteam", "week").agg(
        F.count("success").alias("_n"),
        F.sum(F.col("success").cast("long")).alias("_k"),
    )
    before = Window.partitionBy("season", "defteam").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, -1)
    n_prior = F.coalesce(F.sum("_n").over(before), F.lit(0))
    k_prior = F.coalesce(F.sum("_k").over(before), F.lit(0))
    return weekly.select(
        "season", "defteam", "week",
        n_prior.cast("long").alias("n_prior"),
        F.when(n_prior > 0, k_prior.cast("double") / n_prior.cast("double")).alias("def_sr_week"),
    )


def defense_season_success(plays: DataFrame) -> DataFrame:
    """Season success rate allowed by each defense."""
    s = play_success(plays)
    n_known = F.count("success")
    return s.groupBy("season", "defteam").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count_if(F.col("success")).alias("n_success"),
        F.when(n_known > 0, F.count_if(F.col("success")) / n_known).alias("success_rate"),
    )


def defense_rate_stability(plays: DataFrame, split_week: int = 9,
                           last_regular_week: int = 18) -> DataFrame:
    """How well a defense's early-season success rate predicts its late-season rate.

    Per season and defense, the rate allowed in regular-season weeks up to
    `split_week` and in the weeks after it; per season, the Pearson correlation
    of the two across defenses that played in both halves and their mean
    absolute change. A high correlation means the rate is a trait of the
    defense rather than noise, which is what using it as a model feature
    assumes. Aggregates to one row per defense and half before correlating.
    """
    s = play_success(plays, keep=("week",)).where(F.col("week") <= last_regular_week)
    half = F.when(F.col("week") <= split_week, F.lit("early")).otherwise(F.lit("late"))
    per = s.groupBy("season", "defteam").agg(
        F.avg(F.when(half == "early", F.col("success").cast("double"))).alias("early_rate"),
        F.avg(F.when(half == "late", F.col("success").cast("double"))).alias("late_rate"),
    ).where(F.col("early_rate").isNotNull() & F.col("late_rate").isNotNull())
    return per.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_defenses"),
        F.corr("early_rate", "late_rate").alias("rate_correlation"),
        F.avg(F.abs(F.col("late_rate") - F.col("early_rate"))).alias("mean_abs_change"),
    )
