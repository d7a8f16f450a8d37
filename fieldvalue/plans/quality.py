"""Delivery-quality jobs: validation, repeats, missing and late games, corrections,
and approximate profiles of the play table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldvalue import schema
from fieldvalue.operators import features, profiling, quality
from fieldvalue.plans.preparation import CURRENT_PLAYS_SQL
from fieldvalue.session import reports_path
from fieldvalue.sources import tables
from fieldvalue.sources.splits import write_reports

# ---------------------------------------------------------------- SQL

VALIDATE_PLAYS_SQL = """
WITH r AS (SELECT DISTINCT ON (game_id, play_id, loaded_at) * FROM plays),
t AS (SELECT DISTINCT team_code FROM teams),
c AS (
  SELECT r.game_id, r.play_id, r.loaded_at, list_sort(list_filter([
    CASE WHEN down IS NOT NULL AND down NOT BETWEEN 1 AND 4 THEN 'bad_down' END,
    CASE WHEN (qb_spike IS NOT NULL AND qb_spike NOT IN (0, 1))
           OR (qb_kneel IS NOT NULL AND qb_kneel NOT IN (0, 1))
           OR (safety IS NOT NULL AND safety NOT IN (0, 1)) THEN 'bad_flag' END,
    CASE WHEN (posteam_timeouts_remaining IS NOT NULL
               AND posteam_timeouts_remaining NOT BETWEEN 0 AND 3)
           OR (defteam_timeouts_remaining IS NOT NULL
               AND defteam_timeouts_remaining NOT BETWEEN 0 AND 3) THEN 'bad_timeouts' END,
    CASE WHEN isnan(wp) OR (wp IS NOT NULL AND wp NOT BETWEEN 0 AND 1) THEN 'bad_wp' END,
    CASE WHEN yardline_100 IS NOT NULL AND yardline_100 NOT BETWEEN 0 AND 100
         THEN 'bad_yardline' END,
    CASE WHEN r.game_id NOT IN (SELECT game_id FROM games) THEN 'unknown_game' END,
    CASE WHEN (posteam IS NOT NULL AND posteam NOT IN (SELECT team_code FROM t))
           OR (defteam IS NOT NULL AND defteam NOT IN (SELECT team_code FROM t))
           OR (home_team IS NOT NULL AND home_team NOT IN (SELECT team_code FROM t))
           OR (away_team IS NOT NULL AND away_team NOT IN (SELECT team_code FROM t))
         THEN 'unknown_team' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r)
SELECT * FROM c WHERE len(reasons) > 0"""

DUPLICATE_PLAY_KEYS_SQL = """
WITH v AS (
  SELECT game_id, play_id, loaded_at,
         (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM plays q
                                WHERE q.game_id = p.game_id AND q.play_id = p.play_id)) AS nv
  FROM plays p
)
SELECT game_id, play_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_deliveries,
       any_value(nv) AS n_versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM v GROUP BY game_id, play_id HAVING count(*) >= 2"""

MISSING_GAME_DELIVERIES_SQL = """
SELECT game_id, season, week, kickoff_at, home_team, away_team FROM games
WHERE game_id NOT IN (SELECT DISTINCT game_id FROM plays WHERE game_id IS NOT NULL)"""

LATE_DELIVERIES_SQL = """
SELECT g.game_id, g.season, g.week, g.kickoff_at, p.first_loaded_at,
       (epoch_us(p.first_loaded_at) - epoch_us(g.kickoff_at)) / 3.6e9 AS hours_late,
       p.n_deliveries
FROM games g JOIN (SELECT game_id, min(loaded_at) AS first_loaded_at,
                          count(DISTINCT loaded_at) AS n_deliveries
                   FROM plays GROUP BY game_id) p USING (game_id)
WHERE g.kickoff_at IS NOT NULL
  AND (epoch_us(p.first_loaded_at) - epoch_us(g.kickoff_at)) / 3.6e9 > 72"""

PLAYS_AS_OF_SQL = """
SELECT game_id, play_id, season, posteam, play_type, yards_gained, epa, loaded_at
FROM (
  SELECT DISTINCT ON (p.game_id, p.play_id) p.*
  FROM plays p
  JOIN (SELECT game_id, max(loaded_at) AS loaded_at FROM plays
        WHERE loaded_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00' GROUP BY game_id) l
    ON p.game_id = l.game_id AND p.loaded_at = l.loaded_at)"""

INGEST_PLAY_DELIVERIES_SQL = f"""
SELECT game_id, play_id, * EXCLUDE (game_id, play_id) FROM ({CURRENT_PLAYS_SQL})"""

_DIFF_COLUMNS = [c for c in schema.CURRENT_COLUMNS if c not in ("game_id", "play_id", "loaded_at")]

PLAY_CORRECTIONS_DIFF_SQL = f"""
WITH r AS (SELECT DISTINCT ON (game_id, play_id, loaded_at) * FROM plays),
s AS (SELECT game_id, loaded_at,
             row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) AS k
      FROM (SELECT DISTINCT game_id, loaded_at FROM r)),
p AS (SELECT game_id, max(loaded_at) FILTER (WHERE k = 1) AS new_at,
             max(loaded_at) FILTER (WHERE k = 2) AS old_at
      FROM s GROUP BY game_id HAVING count(*) >= 2),
n AS (SELECT r.*, p.old_at, p.new_at FROM r JOIN p ON r.game_id = p.game_id AND r.loaded_at = p.new_at),
o AS (SELECT r.*, p.old_at, p.new_at FROM r JOIN p ON r.game_id = p.game_id AND r.loaded_at = p.old_at),
j AS (
  SELECT coalesce(n.game_id, o.game_id) AS game_id, coalesce(n.play_id, o.play_id) AS play_id,
         n.play_id IS NULL AS removed, o.play_id IS NULL AS added,
         list_sort(list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _DIFF_COLUMNS)}],
                               lambda x: x IS NOT NULL)) AS cols,
         coalesce(n.old_at, o.old_at) AS old_loaded_at, coalesce(n.new_at, o.new_at) AS new_loaded_at
  FROM n FULL OUTER JOIN o ON n.game_id = o.game_id AND n.play_id = o.play_id
)
SELECT game_id, play_id,
       CASE WHEN removed THEN 'removed' WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN removed OR added THEN []::VARCHAR[] ELSE cols END AS changed_columns,
       old_loaded_at, new_loaded_at
FROM j WHERE removed OR added OR len(cols) > 0"""

# ---------------------------------------------------------------- jobs


def validate_plays(spark: SparkSession, base: str) -> DataFrame:
    return quality.validate_plays(tables.read_deliveries(spark, base),
                                  tables.read_table(spark, base, "games"),
                                  tables.read_table(spark, base, "teams"))


def quarantine_plays(spark: SparkSession, base: str) -> DataFrame:
    """Saves failing rows with their reasons, the clean rows apart from them, and counts per reason."""
    folder = reports_path(spark, base, "validation")
    write_reports(folder, {"quarantined": validate_plays(spark, base)})
    bad = spark.read.parquet(f"{folder}/quarantined")
    write_reports(folder, {"clean_plays": quality.clean_deliveries(tables.read_deliveries(spark, base), bad),
                           "reason_counts": quality.reason_counts(bad)})
    return bad


def duplicate_play_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_play_keys(tables.read_deliveries(spark, base))


def missing_game_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_game_deliveries(tables.read_table(spark, base, "games"),
                                           tables.read_deliveries(spark, base))


def late_deliveries(spark: SparkSession, base: str, max_hours: float = 72.0) -> DataFrame:
    return quality.late_deliveries(tables.read_table(spark, base, "games"),
                                   tables.read_deliveries(spark, base), max_hours)


def play_corrections_diff(spark: SparkSession, base: str) -> DataFrame:
    return quality.play_corrections_diff(tables.read_deliveries(spark, base))


def approx_distinct_play_keys(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_distinct_play_keys(tables.read_deliveries(spark, base))


def approx_epa_quantiles_by_team(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_epa_quantiles_by_team(tables.scan_seasons(spark, base, None))


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    plays = tables.scan_seasons(spark, base)
    return profiling.approx_feature_quantiles(
        features.feature_vectors(features.prepare_features(plays)))
