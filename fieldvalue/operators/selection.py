"""Row selections of the pipeline: which plays each stage works on.

Each filter is a plain predicate over the current play table, so Catalyst
pushes the null and range tests into the Parquet scan.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.functions.columns import all_not_null, in_wp_band, live_play


def is_defense_play() -> Column:
    """Whether a play counts toward a defense's success rate: a competitive pass or run."""
    return (
        all_not_null(["down", "yards_gained", "defteam", "wp"])
        & in_wp_band()
        & F.col("play_type").isin(*config.SCRIMMAGE_TYPES)
        & live_play()
    )


def defense_plays(plays: DataFrame) -> DataFrame:
    """Competitive passes and runs that count toward a defense's success rate."""
    return plays.where(is_defense_play())


def model_play_steps() -> tuple[Column, ...]:
    """The successive conditions a play must meet for the expected-points model to value it."""
    return (
        all_not_null(["down", "score_differential", "posteam", "wp"]),
        in_wp_band(),
        F.col("play_type").isin(*config.MODEL_TYPES),
        live_play(),
    )


def is_model_play() -> Column:
    return functools.reduce(operator.and_, model_play_steps())


def model_plays(plays: DataFrame) -> DataFrame:
    """Competitive plays the expected-points model values: passes, runs, punts, field goals."""
    return plays.where(is_model_play())


def scrimmage_plays(plays: DataFrame, season: int | None = config.TEST_SEASON) -> DataFrame:
    """Passes and runs with a third-party EPA: the sequence new EPA is credited over.

    There is no win-probability filter here; garbage time is removed later.
    """
    cond = (
        all_not_null(["down", "epa"])
        & F.col("play_type").isin(*config.SCRIMMAGE_TYPES)
        & live_play()
    )
    if season is not None:
        cond = (F.col("season") == season) & cond
    return plays.where(cond)


def first_and_ten_plays(plays: DataFrame, season: int | None = config.TEST_SEASON) -> DataFrame:
    """First-and-ten passes and runs with a third-party EP, for comparing EP models."""
    cond = (
        (F.col("down") == 1) & (F.col("ydstogo") == 10) & F.col("ep").isNotNull()
        & F.col("play_type").isin(*config.SCRIMMAGE_TYPES) & live_play()
    )
    if season is not None:
        cond = (F.col("season") == season) & cond
    return plays.where(cond)


def competitive(plays: DataFrame, min_seconds: int = config.GARBAGE_TIME_SECONDS) -> DataFrame:
    """Outside garbage time: more than five minutes left and wp inside the band."""
    return plays.where((F.col("game_seconds_remaining") > min_seconds) & in_wp_band())


def second_and_short(plays: DataFrame, team: str | None = None, down: int = 2,
                     max_togo: int = 3) -> DataFrame:
    """Second down with at most three yards to go and a new EPA; optionally one club."""
    cond = (F.col("down") == down) & (F.col("ydstogo") <= max_togo) & F.col("epa_new").isNotNull()
    if team is not None:
        cond = cond & (F.col("posteam") == F.lit(team))
    return plays.where(cond)
