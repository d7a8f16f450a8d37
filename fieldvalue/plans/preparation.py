"""Preparation jobs: from play deliveries to the labeled feature table.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. The SQL constants beside them state the same results
over the raw tables (as views named `plays`, `games`, ...), for testing.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvalue import config, schema
from fieldvalue.operators import defense, features, labels, quality, selection, sequence
from fieldvalue.operators import profiling
from fieldvalue.session import reports_path, state_path
from fieldvalue.sources import splits, store, tables

#: Seasons whose feature tables are built side by side.
SEASONS_AT_ONCE = 4

# ---------------------------------------------------------------- SQL

# Current plays: per game its latest delivery, exact repeats once, NaN wp as null.
CURRENT_PLAYS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(wp) THEN NULL ELSE wp END AS wp)
FROM (
  SELECT DISTINCT ON (p.game_id, p.play_id) p.*
  FROM plays p
  JOIN (SELECT game_id, max(loaded_at) AS loaded_at FROM plays GROUP BY game_id) l
    ON p.game_id = l.game_id AND p.loaded_at = l.loaded_at
)"""

SCAN_SEASONS_SQL = f"""
SELECT season, game_id, play_id, game_half, posteam, defteam, home_team, roof, down, ydstogo,
       yards_gained, yardline_100, play_type, qb_spike, qb_kneel, wp, half_seconds_remaining,
       game_seconds_remaining, posteam_timeouts_remaining, defteam_timeouts_remaining,
       score_differential, posteam_score, posteam_score_post, defteam_score, defteam_score_post,
       td_team, field_goal_result, safety, ep, epa, opp_td_prob, opp_fg_prob, opp_safety_prob,
       no_score_prob, safety_prob, fg_prob, td_prob
FROM ({CURRENT_PLAYS_SQL}) WHERE season BETWEEN 2014 AND 2025"""

SCORED_EVENTS_SQL = f"""
SELECT *,
  CASE WHEN pc = 6 THEN posteam WHEN pc = 3 THEN posteam WHEN pc = 2 THEN posteam
       WHEN dc = 6 THEN defteam WHEN dc = 2 THEN defteam END AS score_team,
  CASE WHEN pc = 6 THEN 7 WHEN pc = 3 THEN 3 WHEN pc = 2 THEN 2
       WHEN dc = 6 THEN 7 WHEN dc = 2 THEN 2 END AS score_pts
FROM (SELECT *, posteam_score_post - posteam_score AS pc,
             defteam_score_post - defteam_score AS dc
      FROM ({CURRENT_PLAYS_SQL}))"""

SCORING_EVENTS_SQL = f"""
SELECT season, game_id, play_id, game_half, pc AS posteam_score_change,
       dc AS defteam_score_change, score_team, score_pts
FROM ({SCORED_EVENTS_SQL}) WHERE score_pts IS NOT NULL"""

LABELED_PLAYS_SQL = f"""
SELECT *,
  CASE WHEN next_score_team IS NULL THEN 0
       WHEN next_score_team = posteam THEN next_score_pts
       ELSE -next_score_pts END AS label
FROM (
  SELECT *, nxt.t AS next_score_team, nxt.p AS next_score_pts
  FROM (
    SELECT *, first_value(CASE WHEN score_pts IS NOT NULL THEN {{'t': score_team, 'p': score_pts}} END
                          IGNORE NULLS)
              OVER (PARTITION BY game_id, game_half ORDER BY play_id
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nxt
    FROM ({SCORED_EVENTS_SQL})))"""

NEXT_SCORE_LABELS_SQL = f"""
SELECT season, game_id, play_id, game_half, posteam, score_team, score_pts,
       next_score_team, next_score_pts, label
FROM ({LABELED_PLAYS_SQL})"""

DEFENSE_PLAYS_SQL = f"""
SELECT season, game_id, play_id, defteam, down, ydstogo, yards_gained, wp, play_type
FROM ({CURRENT_PLAYS_SQL})
WHERE down IS NOT NULL AND yards_gained IS NOT NULL AND defteam IS NOT NULL AND wp IS NOT NULL
  AND wp BETWEEN 0.05 AND 0.95 AND play_type IN ('pass', 'run')
  AND qb_spike = 0 AND qb_kneel = 0"""

PLAY_SUCCESS_ROWS_SQL = f"""
SELECT *, CASE WHEN down = 1 THEN yards_gained >= 0.4 * ydstogo
               WHEN down = 2 THEN yards_gained >= 0.6 * ydstogo
               WHEN down IN (3, 4) THEN yards_gained >= ydstogo
               ELSE false END AS success
FROM ({DEFENSE_PLAYS_SQL})"""

PLAY_SUCCESS_SQL = f"""
SELECT season, game_id, play_id, defteam, success FROM ({PLAY_SUCCESS_ROWS_SQL})"""

DEFENSIVE_SUCCESS_RATE_SQL = f"""
SELECT season, game_id, play_id, defteam,
  CASE WHEN count(*) OVER w = 0 OR count(*) OVER w > count(success) OVER w THEN NULL
       ELSE avg(success::INT) OVER w END AS def_sr
FROM ({PLAY_SUCCESS_ROWS_SQL})
WINDOW w AS (PARTITION BY season, defteam ORDER BY game_id, play_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

WEEKLY_DEFENSIVE_SUCCESS_RATE_SQL = f"""
WITH s AS (
  SELECT r.season, r.defteam, c.week, r.success
  FROM ({PLAY_SUCCESS_ROWS_SQL}) r JOIN ({CURRENT_PLAYS_SQL}) c USING (game_id, play_id)
), w AS (SELECT DISTINCT season, defteam, week FROM s)
SELECT w.season, w.defteam, w.week,
       (SELECT count(s.success) FROM s WHERE s.season = w.season AND s.defteam = w.defteam
          AND s.week < w.week) AS n_prior,
       (SELECT avg(s.success::INT) FROM s WHERE s.season = w.season AND s.defteam = w.defteam
          AND s.week < w.week) AS def_sr_week
FROM w"""

DEFENSE_RATE_STABILITY_SQL = f"""
WITH s AS (
  SELECT r.season, r.defteam, c.week, r.success::INT AS success
  FROM ({PLAY_SUCCESS_ROWS_SQL}) r JOIN ({CURRENT_PLAYS_SQL}) c USING (game_id, play_id)
  WHERE c.week <= 18
), per AS (
  SELECT season, defteam,
         avg(CASE WHEN week <= 9 THEN success END) AS early_rate,
         avg(CASE WHEN week > 9 THEN success END) AS late_rate
  FROM s GROUP BY season, defteam
)
SELECT season, count(*) AS n_defenses, corr(early_rate, late_rate) AS rate_correlation,
       avg(abs(late_rate - early_rate)) AS mean_abs_change
FROM per WHERE early_rate IS NOT NULL AND late_rate IS NOT NULL GROUP BY season"""

DEFENSE_SEASON_SUCCESS_SQL = f"""
SELECT season, defteam, count(*) AS n_plays, count(*) FILTER (WHERE success) AS n_success,
       CASE WHEN count(success) > 0
            THEN (count(*) FILTER (WHERE success)) / count(success) END AS success_rate
FROM ({PLAY_SUCCESS_ROWS_SQL}) GROUP BY season, defteam"""

MODEL_PLAYS_FILTER_SQL = """
down IS NOT NULL AND score_differential IS NOT NULL AND posteam IS NOT NULL AND wp IS NOT NULL
  AND wp BETWEEN 0.05 AND 0.95 AND play_type IN ('pass', 'run', 'punt', 'field_goal')
  AND qb_spike = 0 AND qb_kneel = 0"""

MODEL_PLAYS_SQL = f"""
SELECT season, game_id, play_id, posteam, play_type, down, wp, score_differential
FROM ({CURRENT_PLAYS_SQL}) WHERE {MODEL_PLAYS_FILTER_SQL}"""

ELIGIBLE_FEATURE_ROWS_SQL = f"""
SELECT l.season,
  CASE WHEN l.season BETWEEN 2014 AND 2023 THEN 'train' WHEN l.season = 2024 THEN 'validation'
       WHEN l.season = 2025 THEN 'test' END AS split,
  l.game_id, l.play_id, l.game_half, l.posteam, l.half_seconds_remaining, l.yardline_100,
  CASE WHEN l.posteam = l.home_team THEN 1 ELSE 0 END AS home,
  CASE WHEN l.roof IN ('closed', 'open') THEN 1 ELSE 0 END AS retractable,
  (l.roof = 'dome')::INT AS dome, (l.roof = 'outdoors')::INT AS outdoors, l.ydstogo,
  (l.down = 1)::INT AS down1, (l.down = 2)::INT AS down2, (l.down = 3)::INT AS down3,
  (l.down = 4)::INT AS down4, l.posteam_timeouts_remaining, l.defteam_timeouts_remaining,
  l.score_differential, l.season - 2015 AS seasons_since_2015,
  (l.play_type = 'pass')::INT AS is_pass, (l.play_type = 'run')::INT AS is_run,
  (l.play_type = 'punt')::INT AS is_punt, (l.play_type = 'field_goal')::INT AS is_fg,
  coalesce(r.def_sr, 0.5) AS def_sr, r.def_sr AS raw_def_sr, l.label
FROM (SELECT * FROM ({LABELED_PLAYS_SQL}) WHERE {MODEL_PLAYS_FILTER_SQL}) l
LEFT JOIN ({DEFENSIVE_SUCCESS_RATE_SQL}) r USING (game_id, play_id)"""

REQUIRED_NOT_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in config.REQUIRED_COLUMNS)

PREPARE_FEATURES_SQL = f"""
SELECT * EXCLUDE (raw_def_sr) FROM ({ELIGIBLE_FEATURE_ROWS_SQL})
WHERE split IS NOT NULL AND {REQUIRED_NOT_NULL_SQL}"""

SPLIT_ROUNDTRIP_SQL = f"""
SELECT * FROM ({PREPARE_FEATURES_SQL}) WHERE split = 'validation'"""

DROPPED_INCOMPLETE_ROWS_SQL = f"""
SELECT season, game_id, play_id,
  list_sort(list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in config.REQUIRED_COLUMNS)}],
            lambda x: x IS NOT NULL)) AS null_columns
FROM ({ELIGIBLE_FEATURE_ROWS_SQL})
WHERE NOT ({REQUIRED_NOT_NULL_SQL})"""

CLASS_INDEX_SQL = ("CASE label WHEN -7 THEN 0 WHEN -3 THEN 1 WHEN -2 THEN 2 WHEN 0 THEN 3 "
                   "WHEN 2 THEN 4 WHEN 3 THEN 5 WHEN 7 THEN 6 END")

ENCODE_LABELS_SQL = f"""
SELECT game_id, play_id, split, label, {CLASS_INDEX_SQL} AS class_index
FROM ({PREPARE_FEATURES_SQL})"""

FEATURE_VECTORS_SQL = f"""
SELECT game_id, play_id, split,
       [{", ".join(f"CAST({f} AS DOUBLE)" for f in config.FEATURES)}] AS features,
       {CLASS_INDEX_SQL} AS class_index
FROM ({PREPARE_FEATURES_SQL})"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({PREPARE_FEATURES_SQL}) WHERE split = 'train' GROUP BY label"""

LABEL_DISTRIBUTION_BY_SEASON_SQL = f"""
SELECT season, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM ({PREPARE_FEATURES_SQL}) GROUP BY season, label"""

SPLIT_ROW_COUNTS_SQL = f"""
WITH c AS (
  SELECT CASE WHEN season BETWEEN 2014 AND 2023 THEN 'train' WHEN season = 2024 THEN 'validation'
              WHEN season = 2025 THEN 'test' END AS split, count(*) AS n_current
  FROM ({CURRENT_PLAYS_SQL}) GROUP BY 1),
e AS (SELECT split, count(*) AS n_eligible FROM ({ELIGIBLE_FEATURE_ROWS_SQL}) GROUP BY 1),
f AS (SELECT split, count(*) AS n_features FROM ({PREPARE_FEATURES_SQL}) GROUP BY 1)
SELECT c.split, c.n_current, coalesce(e.n_eligible, 0) AS n_eligible,
       coalesce(f.n_features, 0) AS n_features
FROM c LEFT JOIN e USING (split) LEFT JOIN f USING (split) WHERE c.split IS NOT NULL"""

FILTER_FUNNEL_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_PLAYS_SQL})),
f AS (SELECT season, count(*) AS n_complete FROM ({PREPARE_FEATURES_SQL}) GROUP BY season)
SELECT c.season, count(*) AS n_current,
  count(*) FILTER (WHERE down IS NOT NULL AND score_differential IS NOT NULL
                   AND posteam IS NOT NULL AND wp IS NOT NULL) AS n_not_null,
  count(*) FILTER (WHERE down IS NOT NULL AND score_differential IS NOT NULL
                   AND posteam IS NOT NULL AND wp IS NOT NULL AND wp BETWEEN 0.05 AND 0.95) AS n_band,
  count(*) FILTER (WHERE down IS NOT NULL AND score_differential IS NOT NULL
                   AND posteam IS NOT NULL AND wp IS NOT NULL AND wp BETWEEN 0.05 AND 0.95
                   AND play_type IN ('pass', 'run', 'punt', 'field_goal')) AS n_type,
  count(*) FILTER (WHERE {MODEL_PLAYS_FILTER_SQL}) AS n_live,
  coalesce(any_value(f.n_complete), 0) AS n_complete
FROM c LEFT JOIN f USING (season) GROUP BY c.season"""

SCRIMMAGE_PLAYS_SQL = f"""
SELECT season, game_id, play_id, game_half, posteam, play_type, down, epa
FROM ({CURRENT_PLAYS_SQL})
WHERE season = 2025 AND down IS NOT NULL AND epa IS NOT NULL AND play_type IN ('pass', 'run')
  AND qb_spike = 0 AND qb_kneel = 0"""

FIRST_AND_TEN_PLAYS_SQL = f"""
SELECT season, game_id, play_id, yardline_100, play_type, ep
FROM ({CURRENT_PLAYS_SQL})
WHERE season = 2025 AND down = 1 AND ydstogo = 10 AND ep IS NOT NULL
  AND play_type IN ('pass', 'run') AND qb_spike = 0 AND qb_kneel = 0"""

PLAY_SEQUENCE_SQL = f"""
SELECT season, game_id, play_id, game_half, defteam,
  row_number() OVER (PARTITION BY game_id ORDER BY play_id)::INT AS seq_in_game,
  row_number() OVER (PARTITION BY game_id, game_half ORDER BY play_id)::INT AS seq_in_half,
  CASE WHEN defteam IS NOT NULL THEN
    row_number() OVER (PARTITION BY season, defteam ORDER BY game_id, play_id)::INT END
    AS seq_for_defense
FROM ({CURRENT_PLAYS_SQL})"""

SCORE_CONTINUITY_BREAKS_SQL = f"""
WITH s AS (
  SELECT game_id, play_id,
    CASE WHEN posteam = home_team THEN posteam_score ELSE defteam_score END AS home_pre,
    CASE WHEN posteam = home_team THEN defteam_score ELSE posteam_score END AS away_pre,
    CASE WHEN posteam = home_team THEN posteam_score_post ELSE defteam_score_post END AS home_post,
    CASE WHEN posteam = home_team THEN defteam_score_post ELSE posteam_score_post END AS away_post
  FROM ({CURRENT_PLAYS_SQL})
  WHERE posteam IS NOT NULL AND posteam_score IS NOT NULL AND defteam_score IS NOT NULL
    AND posteam_score_post IS NOT NULL AND defteam_score_post IS NOT NULL
), l AS (
  SELECT *, lag(play_id) OVER w AS prev_play_id, lag(home_post) OVER w AS prev_home_post,
         lag(away_post) OVER w AS prev_away_post
  FROM s WINDOW w AS (PARTITION BY game_id ORDER BY play_id)
)
SELECT game_id, play_id, prev_play_id, prev_home_post, prev_away_post, home_pre, away_pre
FROM l WHERE prev_play_id IS NOT NULL
  AND (home_pre <> prev_home_post OR away_pre <> prev_away_post)"""

# ---------------------------------------------------------------- jobs


def _plays(spark: SparkSession, base: str, seasons: Iterable[int] | None = None,
           rows: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Current plays, of every season unless some are named; `rows` filters before repeats are removed."""
    return tables.scan_seasons(spark, base, seasons, rows)


def _feature_plays(spark: SparkSession, base: str) -> DataFrame:
    """Current plays of the seasons that the splits cover."""
    return tables.scan_seasons(spark, base, config.ALL_SEASONS)


def scan_seasons(spark: SparkSession, base: str,
                 seasons: Iterable[int] = config.ALL_SEASONS) -> DataFrame:
    """Current plays of the listed seasons with the declared schema."""
    return tables.scan_seasons(spark, base, seasons)


def ingest_play_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The current play table: each game's latest delivery replaces earlier ones."""
    return tables.current_plays(spark, base)


def plays_as_of(spark: SparkSession, base: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """The play table as it stood at `as_of` UTC."""
    return tables.plays_as_of(spark, base, as_of)


def scoring_events(spark: SparkSession, base: str) -> DataFrame:
    return labels.scoring_events(_plays(spark, base))


def next_score_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.next_score_labels(_plays(spark, base))


def defense_plays(spark: SparkSession, base: str) -> DataFrame:
    return _plays(spark, base, rows=selection.defense_plays).select(
        "season", "game_id", "play_id", "defteam", "down", "ydstogo", "yards_gained", "wp",
        "play_type")


def play_success(spark: SparkSession, base: str) -> DataFrame:
    return defense.play_success(_plays(spark, base))


def defensive_success_rate(spark: SparkSession, base: str) -> DataFrame:
    return defense.defensive_success_rate(_plays(spark, base))


def weekly_defensive_success_rate(spark: SparkSession, base: str) -> DataFrame:
    return defense.weekly_defensive_success_rate(tables.current_plays(spark, base))


def defense_rate_stability(spark: SparkSession, base: str) -> DataFrame:
    """Per season, how well defenses' early success rates predict their late ones."""
    return defense.defense_rate_stability(tables.current_plays(spark, base))


def defense_season_success(spark: SparkSession, base: str) -> DataFrame:
    return defense.defense_season_success(_plays(spark, base))


def model_plays(spark: SparkSession, base: str) -> DataFrame:
    return _plays(spark, base, rows=selection.model_plays).select(
        "season", "game_id", "play_id", "posteam", "play_type", "down", "wp", "score_differential")


def prepare_features(spark: SparkSession, base: str) -> DataFrame:
    """The labeled 20-feature table of all seasons, with its split."""
    return features.prepare_features(_feature_plays(spark, base))


def build_feature_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Saves the feature table, a table per split, with its reports, and returns what was saved.

    The deliveries are read once, for the current plays of each season. From these, seasons are
    finished one by one, a few at a time, so a stopped run goes on where it was. The default
    folder belongs to the deliveries at hand; with new ones everything is built anew.
    """
    path = path or state_path(spark, "features", hashlib.sha1(tables.data_key(spark, base).encode()).hexdigest()[:16])
    plan = config.SplitPlan()
    todo = [(split, season) for split in splits.SPLIT_NAMES for season in getattr(plan, split)
            if not store.exists(spark, f"{path}/{split}/season={season}/_SUCCESS")]
    current = f"{path}/current_plays"
    if todo and not store.exists(spark, f"{current}/_SUCCESS"):
        tables.scan_seasons(spark, base, plan.seasons()).write.mode("overwrite").partitionBy("season").parquet(current)

    def build(item: tuple[str, int]) -> None:
        split, season = item
        plays = spark.read.schema(schema.SCAN).parquet(current).where(F.col("season") == season)
        splits.write_season(features.prepare_features(plays), path, split, season)

    with ThreadPoolExecutor(SEASONS_AT_ONCE) as pool:
        list(pool.map(build, todo))
    saved = splits.read_seasons(spark, path)
    train = splits.read_seasons(spark, path, ["train"])
    splits.write_reports(reports_path(spark, base, "features"), {
        "label_shares": profiling.label_distribution(train),
        "def_sr_completeness": train.agg((100 * F.count("def_sr") / F.count("*")).alias("pct_known")),
        "row_counts": saved.groupBy("split").count()})
    return saved


def split_roundtrip(spark: SparkSession, base: str, split: str = "validation",
                    path: str | None = None) -> DataFrame:
    """Saves the feature table as three split partitions and reads one back.

    The default folder is fixed per input folder, so a rerun replaces the
    earlier splits instead of adding to them.
    """
    path = path or state_path(spark, "splits", hashlib.sha1(
        os.path.normpath(base).encode()).hexdigest()[:16])
    splits.write_splits(prepare_features(spark, base), path)
    return splits.read_split(spark, path, split)


def dropped_incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    return features.dropped_incomplete_rows(_plays(spark, base))


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    return features.encode_labels(prepare_features(spark, base))


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_vectors(prepare_features(spark, base))


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profiling.label_distribution(prepare_features(spark, base))


def label_distribution_by_season(spark: SparkSession, base: str) -> DataFrame:
    return profiling.label_distribution_by_season(prepare_features(spark, base))


def column_completeness(spark: SparkSession, base: str) -> DataFrame:
    return profiling.column_completeness(features.eligible_feature_rows(_feature_plays(spark, base), impute=False))


def split_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return features.split_row_counts(_feature_plays(spark, base))


def filter_funnel(spark: SparkSession, base: str) -> DataFrame:
    return features.filter_funnel(_plays(spark, base))


def scrimmage_plays(spark: SparkSession, base: str, season: int = config.TEST_SEASON) -> DataFrame:
    return _plays(spark, base, [season], lambda df: selection.scrimmage_plays(df, season)).select(
        "season", "game_id", "play_id", "game_half", "posteam", "play_type", "down", "epa")


def first_and_ten_plays(spark: SparkSession, base: str,
                        season: int = config.TEST_SEASON) -> DataFrame:
    return _plays(spark, base, [season], lambda df: selection.first_and_ten_plays(df, season)).select(
        "season", "game_id", "play_id", "yardline_100", "play_type", "ep")


def play_sequence(spark: SparkSession, base: str) -> DataFrame:
    return sequence.play_sequence(_plays(spark, base))


def score_continuity_breaks(spark: SparkSession, base: str) -> DataFrame:
    return quality.score_continuity_breaks(_plays(spark, base))
