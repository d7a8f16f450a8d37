"""Results worked out by hand, and laws that hold for any plays. The game is made up for these tests."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldvalue import config, schema
from fieldvalue.functions import columns
from fieldvalue.operators import defense, features, profiling, sequence
from fieldvalue.plans import preparation
from fieldvalue.sources import tables

N = None
# play_id, half, posteam, down, ydstogo, gained, type, wp, offense's and defense's score after, td_team, epa, ep_new
GAME = [
    (1, "Half1", N, N, 0, N, N, 0.5, N, N, N, N, N),
    (2, "Half1", "LAC", 1, 10, 4, "run", 0.5, 0, 0, N, 0.5, 1.0),
    (3, "Half1", "LAC", 2, 6, 3, "pass", 0.05, 0, 0, N, 0.25, 1.5),
    (4, "Half1", "LAC", 3, 3, 50, "pass", 0.95, 6, 0, "LAC", 3.0, 2.0),
    (5, "Half1", "LAC", N, 0, 0, "extra_point", 0.5, 1, 0, N, 0.0, N),
    (6, "Half1", "DEN", 2, 2, 1, "run", 0.5, 0, 0, N, -0.5, 3.0),
    (7, "Half1", "DEN", 4, 1, 0, "field_goal", 0.5, 3, 0, N, 0.5, 2.5),
    (8, "Half1", "LAC", 1, 10, -2, "run", 0.5, 0, 2, N, -2.0, -0.5),
    (9, "Half1", "DEN", 1, 10, 5, "pass", 0.5, 0, 0, N, 0.25, 1.25),
    (10, "Half1", "DEN", 2, 5, 0, "run", 0.96, 0, 0, N, -0.5, N),
    (11, "Half1", "DEN", 3, 5, -1, "run", 0.5, 0, 0, N, -1.0, N),
    (12, "Half2", "DEN", 4, 8, 0, "punt", 0.5, 0, 0, N, 0.0, -1.0),
    (13, "Half2", "LAC", 2, 3, 0, "pass", 0.5, 0, 6, "DEN", -6.0, 0.75),
    (14, "Half2", "LAC", 1, 10, 50, "pass", 0.5, 6, 0, "LAC", 6.0, 0.5),
    (15, "Half2", "LAC", N, 0, 2, "run", 0.5, 2, 0, N, 1.0, N),
]
LABELS = dict(zip(range(1, 16), [-7, 7, 7, 7, -3, 3, 3, -2, 0, 0, 0, 7, -7, 7, 2]))
RATES = {2: N, 3: 1, 4: 0.5, 6: N, 8: 2 / 3, 9: 0, 13: 0.5, 14: 0.4}
FEATURE_RATES = {2: 0.5, 3: 1, 4: 0.5, 6: 0.5, 7: 0.5, 8: 2 / 3, 9: 0, 12: 0.5, 13: 0.5, 14: 0.4}
EPA = {2: 0.5, 3: 0.5, 4: 5, 6: -2.5, 8: 2.5, 9: -1.25, 10: N, 13: -7.75, 14: -0.5}


def delivery(season=2025, at=datetime(2025, 9, 9, tzinfo=UTC), game=None, **changes):
    """The game as delivered play rows; `changes` maps a column to a value for all plays."""
    rows = []
    for i, half, pos, down, togo, gained, kind, wp, off, deff, td, epa, _ in GAME:
        row = dict.fromkeys(schema.PLAYS.names)
        row |= {"game_id": game or f"{season}_01_DEN_LAC", "play_id": i, "season": season, "week": 1, "season_type": "REG", "game_half": half,
                "posteam": pos, "defteam": pos and {"LAC": "DEN", "DEN": "LAC"}[pos], "home_team": "LAC", "away_team": "DEN",
                "roof": "dome", "down": down, "ydstogo": togo, "yardline_100": 50, "yards_gained": gained, "play_type": kind,
                "qb_spike": 0, "qb_kneel": int(i == 11), "safety": int(i == 8), "wp": wp, "half_seconds_remaining": 900,
                "game_seconds_remaining": 300 if i > 13 else 1000, "posteam_timeouts_remaining": 3, "defteam_timeouts_remaining": 3,
                "score_differential": 0, "posteam_score": 0, "defteam_score": 0, "posteam_score_post": off, "defteam_score_post": deff,
                "td_team": td, "field_goal_result": "made" if i == 7 else None, "epa": epa, "loaded_at": at} | changes
        rows.append(tuple(row[c] for c in schema.PLAYS.names))
    return rows


@pytest.fixture(scope="module")
def game(spark):
    return spark.createDataFrame(delivery(), schema.PLAYS).select(*schema.SCAN_COLUMNS)


def by_play(df, column):
    return {r["play_id"]: r[column] for r in df.collect()}


def test_a_play_never_changes_its_own_rate(spark, game):
    changed = game.withColumn("yards_gained", F.when(F.col("play_id") == 8, 40).otherwise(F.col("yards_gained")))
    before, after = (by_play(defense.defensive_success_rate(g), "def_sr") for g in (game, changed))
    assert all(before[p] == after[p] for p in before if p <= 8) and before[13] != after[13]


def test_small_cases(spark):
    df = spark.createDataFrame([(x,) for x in (0, 1, 10, 11, 100, 101, None)], "y int")
    assert [r[0] for r in df.select(columns.yardline_bucket("y")).collect()] == ["[0,10]"] * 3 + ["(10,20]", "(90,100]", None, None]
    assert [r[0] for r in spark.createDataFrame([(20,), (21,), (60,), (61,)], "y int").select(columns.field_zone("y")).collect()] == [
        "Red Zone", "Scoring Position", "Midfield", "Own Territory"]
    assert [r[0] for r in spark.createDataFrame([(8,), (7,), (-7,), (-8,)], "d int").select(columns.game_state("d")).collect()] == [
        "Leading", "Close", "Close", "Trailing"]
    ranks = sequence.average_rank_desc(spark.createDataFrame([(0.3,), (0.1,), (0.1,), (-0.2,)], "v double"), "v", "r")
    assert sorted(r["r"] for r in ranks.collect()) == [1, 2.5, 2.5, 4]
    probs = spark.createDataFrame([([0.5], 0), ([0.25], 0), ([0.0], 0)], "p array<double>, c int")
    assert probs.select(F.avg(columns.true_class_log_loss("p", "c"))).first()[0] == pytest.approx(12.206073, abs=1e-6)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Deliveries of 2025 and of 2026, which is after the seasons the splits cover."""
    base = str(tmp_path_factory.mktemp("seasons"))
    spark.createDataFrame(delivery() + delivery(2026), schema.PLAYS).write.parquet(f"{base}/plays.parquet")
    return base


@pytest.mark.parametrize("job", [
    preparation.scoring_events, preparation.next_score_labels, preparation.defense_plays, preparation.play_success,
    preparation.defensive_success_rate, preparation.defense_season_success, preparation.model_plays, preparation.filter_funnel])
def test_later_seasons_are_covered(spark, folder, job):
    assert {r["season"] for r in job(spark, folder).select("season").collect()} == {2025, 2026}


def test_running_totals_read_their_input_once(spark, capsys):
    rows = spark.range(1, 5).selectExpr("id % 2 AS k", "id AS at", "id * 10 AS v")
    totals = sequence.running_totals(rows, ["k"], "at", ["v"])
    assert sorted((r["at"], r["cum_v"], r["all_v"]) for r in totals.collect()) == [(1, 10, 40), (2, 20, 60), (3, 40, 40), (4, 60, 60)]
    totals.explain()
    assert "Range (" not in capsys.readouterr().out


def test_moments_are_read_as_utc(spark, tmp_path):
    base = str(tmp_path)
    early, late = datetime(2025, 11, 30, 23, 30, tzinfo=UTC), datetime(2025, 12, 1, 0, 30, tzinfo=UTC)
    spark.createDataFrame(delivery(at=early) + delivery(at=late, epa=9.0), schema.PLAYS).write.parquet(f"{base}/plays.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert 9.0 not in by_play(tables.plays_as_of(spark, base), "epa").values()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _learning_rows(spark, flipped: bool):
    """Rows whose label follows the down, but for validation rows when `flipped`."""
    rows = []
    for i in range(400):
        split, down1 = "validation" if i % 4 == 0 else "train", i // 4 % 2
        rows.append((f"g{i}", i, split, down1, 7 * (down1 ^ (flipped and split == "validation"))))
    return spark.createDataFrame(rows, "game_id string, play_id long, split string, down1 int, label int")


def test_completeness_before_imputing(spark, game):
    before = features.eligible_feature_rows(game, impute=False)
    rows = {r["column_name"]: r for r in profiling.column_completeness(before).collect()}
    assert (rows["def_sr"]["pct_before"], rows["def_sr"]["pct_after"]) == (60.0, 100.0)


def test_stopped_feature_build_goes_on_from_the_saved_plays(spark, sf001, tmp_path, monkeypatch):
    path, write = str(tmp_path), preparation.splits.write_season

    def stop_at_2020(rows, folder, split, season):
        if season >= 2020:
            raise RuntimeError("stopped")
        write(rows, folder, split, season)

    monkeypatch.setattr(preparation.splits, "write_season", stop_at_2020)
    with pytest.raises(RuntimeError):
        preparation.build_feature_table(spark, sf001, path)
    built = []
    monkeypatch.setattr(preparation.splits, "write_season", lambda *a: (built.append(a[3]), write(*a)))
    monkeypatch.setattr(preparation.tables, "scan_seasons", None)  # the deliveries are not read again
    rows = preparation.build_feature_table(spark, sf001, path)
    assert min(built) >= 2014 and 2014 not in built and {2024, 2025} <= set(built)
    monkeypatch.undo()
    assert rows.count() == preparation.prepare_features(spark, sf001).count()
