"""Season analysis jobs: score feature rows, credit plays with EPA, build reports.

These jobs take the scorer as a parameter. Called as `(spark, base)` they use
the closed-form field-position scorer, whose values are exact, so every
report here has a SQL statement of the same result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvalue import config, schema
from fieldvalue.model.scorers import FieldPositionScorer, Scorer, expected_points as score_rows
from fieldvalue.operators import attribution, features, reports, selection
from fieldvalue.operators.scenarios import scenario_sweep as sweep
from fieldvalue.plans.preparation import CURRENT_PLAYS_SQL, PREPARE_FEATURES_SQL
from fieldvalue.session import reports_path
from fieldvalue.sources import splits as split_io
from fieldvalue.sources import tables

# ---------------------------------------------------------------- SQL

# Closed-form scorer over the feature table: probabilities and expected points.
EXPECTED_POINTS_SQL = f"""
SELECT game_id, play_id, season, split,
  [(16 + 2 * z) / 1024, (24 + z) / 1024, 8 / 1024, (176 - b) / 1024, 8 / 1024,
   (248 - z) / 1024, (544 - 2 * z + b) / 1024]::DOUBLE[] AS probs,
  (4368 - 34 * z + 7 * b) / 1024 AS ep_new
FROM (SELECT *, yardline_100 + least(ydstogo, 20) AS z,
             16 * is_pass + 32 * (def_sr > 0.5)::INT AS b
      FROM ({PREPARE_FEATURES_SQL}))"""

PLAY_EPA_SQL = f"""
WITH s AS (
  SELECT c.*, e.ep_new
  FROM ({CURRENT_PLAYS_SQL}) c
  LEFT JOIN ({EXPECTED_POINTS_SQL}) e USING (game_id, play_id)
  WHERE c.season = 2025 AND c.down IS NOT NULL AND c.epa IS NOT NULL
    AND c.play_type IN ('pass', 'run') AND c.qb_spike = 0 AND c.qb_kneel = 0
), n AS (
  SELECT *, lead(posteam) OVER w AS next_posteam, lead(ep_new) OVER w AS ep_next,
         lead(play_id) OVER w AS next_play
  FROM s WINDOW w AS (PARTITION BY game_id, game_half ORDER BY play_id)
), a AS (
  SELECT *, CASE WHEN ep_next IS NULL THEN 0
                 WHEN next_posteam <> posteam THEN -ep_next ELSE ep_next END AS ep_next_adj
  FROM n
)
SELECT game_id, play_id, season, game_half, posteam, play_type, down, ydstogo, yardline_100,
       score_differential, game_seconds_remaining, wp, epa, ep_new, next_posteam, ep_next,
       ep_next_adj,
       CASE WHEN next_play IS NULL THEN 0 - ep_new
            WHEN td_team IS NOT NULL AND td_team = posteam THEN 7 - ep_new
            WHEN td_team IS NOT NULL THEN -7 - ep_new
            WHEN field_goal_result = 'made' THEN 3 - ep_new
            WHEN safety = 1 THEN 2 - ep_new
            ELSE ep_next_adj - ep_new END AS epa_new
FROM a"""

ANALYZE_TEST_SEASON_SQL = f"""
SELECT * FROM ({PLAY_EPA_SQL})
WHERE game_seconds_remaining > 300 AND wp BETWEEN 0.05 AND 0.95"""

SECOND_AND_SHORT_PLAYS_SQL = f"""
SELECT game_id, play_id, posteam, play_type, yardline_100, score_differential, epa, epa_new
FROM ({ANALYZE_TEST_SEASON_SQL})
WHERE down = 2 AND ydstogo <= 3 AND epa_new IS NOT NULL"""


def _means(places: int = 4) -> str:
    return (f"count(*) AS n, round_even(avg(epa) * 1e{places}, 0) / 1e{places} + 0.0 AS mean_epa_std, "
            f"round_even(avg(epa_new) * 1e{places}, 0) / 1e{places} + 0.0 AS mean_epa_new")


TEAM_LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mean_epa_new DESC NULLS LAST, posteam ASC NULLS LAST)::INT
           AS position, posteam, n, mean_epa_std, mean_epa_new
  FROM (SELECT posteam, {_means()} FROM ({ANALYZE_TEST_SEASON_SQL})
        WHERE epa_new IS NOT NULL GROUP BY posteam))
WHERE position <= 32"""

RANK_CHANGES_SQL = f"""
WITH m AS (
  SELECT posteam, round_even(avg(epa) * 1e4, 0) / 1e4 + 0.0 AS mean_std,
         round_even(avg(epa_new) * 1e4, 0) / 1e4 + 0.0 AS mean_new
  FROM ({ANALYZE_TEST_SEASON_SQL}) WHERE epa_new IS NOT NULL GROUP BY posteam
), r AS (
  SELECT *,
    (rank() OVER (ORDER BY mean_std DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY mean_std) - 1) / 2.0)::DOUBLE AS rank_std,
    (rank() OVER (ORDER BY mean_new DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY mean_new) - 1) / 2.0)::DOUBLE AS rank_new
  FROM m
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY abs(rank_std - rank_new) DESC, posteam ASC NULLS LAST)::INT
           AS position, posteam, mean_std, mean_new, rank_std, rank_new,
         rank_std - rank_new AS rank_diff
  FROM r)
WHERE position <= 32"""

SECOND_AND_SHORT_BY_PLAY_TYPE_SQL = f"""
SELECT play_type, {_means()} FROM ({SECOND_AND_SHORT_PLAYS_SQL}) GROUP BY play_type"""

SECOND_AND_SHORT_BY_ZONE_SQL = f"""
SELECT row_number() OVER (ORDER BY zone, play_type)::INT AS position, *
FROM (
  SELECT CASE WHEN yardline_100 <= 20 THEN 'Red Zone' WHEN yardline_100 <= 40 THEN 'Scoring Position'
              WHEN yardline_100 <= 60 THEN 'Midfield' ELSE 'Own Territory' END AS zone,
         play_type, {_means()}
  FROM ({SECOND_AND_SHORT_PLAYS_SQL}) GROUP BY 1, 2)"""

SECOND_AND_SHORT_BY_GAME_STATE_SQL = f"""
SELECT row_number() OVER (ORDER BY game_state, play_type)::INT AS position, *
FROM (
  SELECT CASE WHEN score_differential > 7 THEN 'Leading' WHEN score_differential < -7 THEN 'Trailing'
              ELSE 'Close' END AS game_state,
         play_type, {_means()}
  FROM ({SECOND_AND_SHORT_PLAYS_SQL}) GROUP BY 1, 2)"""

TEAM_SECOND_AND_SHORT_SQL = f"""
SELECT play_type, {_means()} FROM ({SECOND_AND_SHORT_PLAYS_SQL})
WHERE posteam = 'HVN' GROUP BY play_type"""

DEFENSE_EPA_ALLOWED_SQL = f"""
SELECT defteam, {_means()}
FROM (SELECT a.*, c.defteam
      FROM ({ANALYZE_TEST_SEASON_SQL}) a JOIN ({CURRENT_PLAYS_SQL}) c USING (game_id, play_id))
WHERE epa_new IS NOT NULL GROUP BY defteam"""

TEAM_WEEKLY_EPA_SQL = f"""
WITH w AS (
  SELECT a.posteam, c.week, count(*) AS n, sum(a.epa_new) AS sum_epa_new
  FROM ({ANALYZE_TEST_SEASON_SQL}) a JOIN ({CURRENT_PLAYS_SQL}) c USING (game_id, play_id)
  WHERE a.epa_new IS NOT NULL GROUP BY a.posteam, c.week
)
SELECT posteam, week, n, sum_epa_new, sum_epa_new / n AS mean_epa_new,
  sum(sum_epa_new) OVER t / sum(n) OVER t AS to_date_mean
FROM w WINDOW t AS (PARTITION BY posteam ORDER BY week
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

HOME_ROAD_EPA_SQL = f"""
SELECT a.posteam,
       CASE WHEN a.posteam = g.home_team THEN 'home' WHEN a.posteam = g.away_team THEN 'road' END AS venue,
       {_means()}
FROM ({ANALYZE_TEST_SEASON_SQL}) a
JOIN (SELECT game_id, play_id, home_team, away_team FROM ({CURRENT_PLAYS_SQL})) g USING (game_id, play_id)
WHERE a.epa_new IS NOT NULL GROUP BY 1, 2"""

SITUATION_GRID_EPA_SQL = f"""
SELECT down, CASE WHEN ydstogo BETWEEN 1 AND 3 THEN 'short' WHEN ydstogo BETWEEN 4 AND 7 THEN 'medium'
                  WHEN ydstogo >= 8 THEN 'long' ELSE 'other' END AS distance,
       play_type, {_means()}
FROM ({ANALYZE_TEST_SEASON_SQL}) WHERE epa_new IS NOT NULL GROUP BY 1, 2, 3"""

SCORING_PLAY_OVERRIDES_SQL = f"""
SELECT * FROM (
  SELECT e.game_id, e.play_id, c.play_type,
    CASE WHEN c.td_team = f.posteam THEN 'own_td' WHEN c.td_team IS NOT NULL THEN 'opp_td'
         WHEN c.field_goal_result = 'made' THEN 'fg_made' WHEN c.safety = 1 THEN 'safety' END AS rule,
    e.ep_new,
    CASE WHEN c.td_team = f.posteam THEN 7 - e.ep_new WHEN c.td_team IS NOT NULL THEN -7 - e.ep_new
         WHEN c.field_goal_result = 'made' THEN 3 - e.ep_new
         WHEN c.safety = 1 THEN 2 - e.ep_new END AS epa_override
  FROM ({EXPECTED_POINTS_SQL}) e
  JOIN ({PREPARE_FEATURES_SQL}) f USING (game_id, play_id)
  JOIN ({CURRENT_PLAYS_SQL}) c USING (game_id, play_id)
  WHERE e.split = 'test')
WHERE rule IS NOT NULL"""

SCENARIO_SWEEP_SQL = """
SELECT state_id, y AS yardline_100,
  (4368 - 34 * (y + least(ydstogo, 20))
   + 7 * (16 * (play_type = 'pass')::INT + 32 * (coalesce(def_sr, 0.5) > 0.5)::INT)) / 1024
   AS ep_new
FROM (SELECT DISTINCT state_id, ydstogo, play_type, def_sr, unnest(yardline_values) AS y
      FROM scenario_states)
WHERE y IS NOT NULL"""

# ---------------------------------------------------------------- jobs

#: The club whose second-and-short plays the season report singles out.
REPORT_TEAM = "HVN"
SCORED_COLUMNS = ("game_id", "play_id", "season", "split", "probs", "ep_new")


def scored_features(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    """Every feature row with its probabilities and expected points."""
    plays = tables.scan_seasons(spark, base)
    feats = features.prepare_features(plays)
    return score_rows(feats, scorer or FieldPositionScorer())


def expected_points(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    return scored_features(spark, base, scorer).select(*SCORED_COLUMNS)


def play_epa_frame(plays: DataFrame, scorer: Scorer, season: int = config.TEST_SEASON, extra: tuple[str, ...] = ()) -> DataFrame:
    """New EPA of every scrimmage play of `season`, with the `extra` columns of `plays`.

    Rates need the whole season, so `plays` holds all of it. Features are computed in place and only
    passes and runs are scored, so nothing is joined back by play.
    """
    rows = selection.scrimmage_plays(features.with_features(plays), season)
    scored = score_rows(rows, scorer)
    return attribution.credit(scored.withColumn("ep_new", F.when(F.col("has_row"), F.col("ep_new"))), extra=extra)


def play_epa(spark: SparkSession, base: str, scorer: Scorer | None = None,
             season: int = config.TEST_SEASON, extra: tuple[str, ...] = ()) -> DataFrame:
    more = tuple(c for c in extra if c not in schema.SCAN_COLUMNS)
    plays = tables.scan_seasons(spark, base, [season], extra=more)
    return play_epa_frame(plays, scorer or FieldPositionScorer(), season, extra)


def competitive_epa(spark: SparkSession, base: str, scorer: Scorer | None = None,
                    season: int = config.TEST_SEASON, extra: tuple[str, ...] = ()) -> DataFrame:
    return attribution.analyze_competitive(play_epa(spark, base, scorer, season, extra))


def analyze_test_season(spark: SparkSession, base: str, scorer: Scorer | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Saves the competitive plays of the test season with their new columns, partitioned by season.

    The season's reports are made from the saved plays: play counts, the leaderboard, second and
    short by play type, zone and game state, for all clubs and for one, and the changes of rank.
    """
    folder = reports_path(spark, base, "season")
    every = play_epa(spark, base, scorer).persist()
    try:
        comp = attribution.analyze_competitive(every)
        path = out_path or f"{folder}/competitive_plays"
        split_io.write_results(comp, path)
        saved = split_io.read_results(spark, path, comp.schema)
        counts = every.agg(F.count("*").alias("n_total")).crossJoin(saved.agg(F.count("*").alias("n_competitive")))
        split_io.write_reports(folder, {"play_counts": counts, **reports.season_reports(saved, REPORT_TEAM)})
    finally:
        every.unpersist()
    return saved


def second_and_short_plays(spark: SparkSession, base: str, team: str | None = None,
                           scorer: Scorer | None = None) -> DataFrame:
    return selection.second_and_short(competitive_epa(spark, base, scorer), team).select(
        "game_id", "play_id", "posteam", "play_type", "yardline_100", "score_differential",
        "epa", "epa_new")


def team_leaderboard(spark: SparkSession, base: str, k: int = 32,
                     scorer: Scorer | None = None) -> DataFrame:
    return reports.team_leaderboard(competitive_epa(spark, base, scorer), k)


def rank_changes(spark: SparkSession, base: str, k: int = 32,
                 scorer: Scorer | None = None) -> DataFrame:
    return reports.rank_changes(competitive_epa(spark, base, scorer), k)


def second_and_short_by_play_type(spark: SparkSession, base: str,
                                  scorer: Scorer | None = None) -> DataFrame:
    return reports.second_and_short_by_play_type(competitive_epa(spark, base, scorer))


def second_and_short_by_zone(spark: SparkSession, base: str,
                             scorer: Scorer | None = None) -> DataFrame:
    return reports.second_and_short_by_zone(competitive_epa(spark, base, scorer))


def second_and_short_by_game_state(spark: SparkSession, base: str,
                                   scorer: Scorer | None = None) -> DataFrame:
    return reports.second_and_short_by_game_state(competitive_epa(spark, base, scorer))


def team_second_and_short(spark: SparkSession, base: str, team: str = REPORT_TEAM,
                          scorer: Scorer | None = None) -> DataFrame:
    return reports.second_and_short_by_play_type(competitive_epa(spark, base, scorer), team)


def defense_epa_allowed(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    return reports.defense_epa_allowed(competitive_epa(spark, base, scorer, extra=("defteam",)))


def team_weekly_epa(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    return reports.team_weekly_epa(competitive_epa(spark, base, scorer, extra=("week",)))


def home_road_epa(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    """Offense EPA per play at home and on the road in the test season.

    Plays name the home club themselves, so games that the schedule lacks count too.
    """
    return reports.home_road_epa(competitive_epa(spark, base, scorer, extra=("home_team", "away_team")))


def situation_grid_epa(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    return reports.situation_grid_epa(competitive_epa(spark, base, scorer))


def scoring_play_overrides(spark: SparkSession, base: str, scorer: Scorer | None = None,
                           season: int = config.TEST_SEASON) -> DataFrame:
    plays = tables.scan_seasons(spark, base, [season])
    scored = score_rows(features.prepare_features(plays), scorer or FieldPositionScorer())
    return attribution.scoring_play_overrides(plays, scored)


def scenario_sweep(spark: SparkSession, base: str, scorer: Scorer | None = None) -> DataFrame:
    states = tables.read_table(spark, base, "scenario_states")
    return sweep(states, scorer or FieldPositionScorer())
