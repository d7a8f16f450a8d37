"""Declared schemas of the input tables and the feature table.

Inputs are read against these schemas; a missing or mistyped column fails the
read instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()


def _struct(pairs: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


PLAYS = _struct([
    ("game_id", S), ("play_id", L), ("season", I), ("week", I), ("season_type", S),
    ("game_half", S), ("qtr", I), ("posteam", S), ("defteam", S), ("home_team", S),
    ("away_team", S), ("roof", S), ("down", I), ("ydstogo", I), ("yardline_100", I),
    ("yards_gained", I), ("play_type", S), ("qb_spike", I), ("qb_kneel", I), ("wp", D),
    ("half_seconds_remaining", I), ("game_seconds_remaining", I),
    ("posteam_timeouts_remaining", I), ("defteam_timeouts_remaining", I),
    ("score_differential", I), ("posteam_score", I), ("posteam_score_post", I),
    ("defteam_score", I), ("defteam_score_post", I), ("td_team", S),
    ("field_goal_result", S), ("safety", I), ("ep", D), ("epa", D),
    ("opp_td_prob", D), ("opp_fg_prob", D), ("opp_safety_prob", D), ("no_score_prob", D),
    ("safety_prob", D), ("fg_prob", D), ("td_prob", D), ("play_description", S),
    ("loaded_at", T),
])

# Columns the season scan returns, in order: what every batch job reads.
SCAN_COLUMNS: tuple[str, ...] = (
    "season", "game_id", "play_id", "game_half", "posteam", "defteam", "home_team",
    "roof", "down", "ydstogo", "yards_gained", "yardline_100", "play_type",
    "qb_spike", "qb_kneel", "wp", "half_seconds_remaining", "game_seconds_remaining",
    "posteam_timeouts_remaining", "defteam_timeouts_remaining", "score_differential",
    "posteam_score", "posteam_score_post", "defteam_score", "defteam_score_post",
    "td_team", "field_goal_result", "safety", "ep", "epa",
    "opp_td_prob", "opp_fg_prob", "opp_safety_prob", "no_score_prob",
    "safety_prob", "fg_prob", "td_prob",
)

SCAN = StructType([PLAYS[c] for c in SCAN_COLUMNS])

# Current-table column order: the key first, then the delivery columns.
CURRENT_COLUMNS: tuple[str, ...] = ("game_id", "play_id") + tuple(
    f.name for f in PLAYS.fields if f.name not in ("game_id", "play_id")
)

GAMES = _struct([
    ("game_id", S), ("season", I), ("week", I), ("season_type", S), ("kickoff_at", T),
    ("home_team", S), ("away_team", S), ("roof", S), ("surface", S), ("stadium", S),
])

TEAMS = _struct([
    ("team_code", S), ("team_name", S), ("conference", S), ("division", S),
    ("home_roof", S), ("founded", I),
])

PLAY_DRIVES = _struct([("game_id", S), ("play_id", L), ("drive", I)])

GAME_RESULTS = _struct([("game_id", S), ("home_score", I), ("away_score", I)])

SCENARIO_STATES = _struct([
    ("state_id", L), ("note", S), ("season", I), ("half_seconds_remaining", I),
    ("down", I), ("ydstogo", I), ("home", I), ("roof", S),
    ("posteam_timeouts_remaining", I), ("defteam_timeouts_remaining", I),
    ("score_differential", I), ("play_type", S), ("def_sr", D),
    ("yardline_values", ArrayType(I)),
])

TABLE_SCHEMAS: dict[str, StructType] = {
    "plays": PLAYS,
    "games": GAMES,
    "teams": TEAMS,
    "play_drives": PLAY_DRIVES,
    "game_results": GAME_RESULTS,
    "scenario_states": SCENARIO_STATES,
}

# Feature table: identifiers, the 20 features and the label.
FEATURE_TABLE_COLUMNS: tuple[str, ...] = (
    "season", "split", "game_id", "play_id", "game_half", "posteam",
    "half_seconds_remaining", "yardline_100", "home", "retractable", "dome", "outdoors",
    "ydstogo", "down1", "down2", "down3", "down4",
    "posteam_timeouts_remaining", "defteam_timeouts_remaining", "score_differential",
    "seasons_since_2015", "is_pass", "is_run", "is_punt", "is_fg", "def_sr", "label",
)

FEATURE_TABLE = _struct([
    (c, {"split": S, "game_id": S, "game_half": S, "posteam": S, "play_id": L, "def_sr": D}.get(c, I))
    for c in FEATURE_TABLE_COLUMNS
])
