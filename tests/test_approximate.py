"""Approximate profiles against exact answers computed by brute force."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from fieldvalue import config
from fieldvalue.plans import preparation, quality


def _rank_ok(sorted_vals: np.ndarray, v: float, q: float, eps: float) -> bool:
    n = len(sorted_vals)
    below = np.searchsorted(sorted_vals, v, side="right")
    above = n - np.searchsorted(sorted_vals, v, side="left")
    return below >= (q - eps) * n - 1e-9 and above >= (1 - q - eps) * n - 1e-9


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_keys_within_two_percent(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r["season"]: r for r in quality.approx_distinct_play_keys(spark, base).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"SELECT season, count(*), count(DISTINCT (game_id, play_id)) "
        f"FROM read_parquet('{base}/plays.parquet') GROUP BY season").fetchall()
    assert set(got) == {s for s, _, _ in exact}
    for season, n_rows, keys in exact:
        assert got[season]["n_rows"] == n_rows
        assert abs(got[season]["approx_keys"] - keys) <= 0.02 * keys


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_epa_quartiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    plays = preparation.scan_seasons(spark, base)
    scrimmage = plays.where("down IS NOT NULL AND epa IS NOT NULL AND play_type IN ('pass', 'run') "
                            "AND qb_spike = 0 AND qb_kneel = 0")
    groups: dict = {}
    for r in scrimmage.select("season", "posteam", "epa").collect():
        groups.setdefault((r["season"], r["posteam"]), []).append(r["epa"])
    got = quality.approx_epa_quantiles_by_team(spark, base).collect()
    assert {(r["season"], r["posteam"]) for r in got} == set(groups)
    for r in got:
        vals = np.sort(np.array(groups[(r["season"], r["posteam"])], dtype=float))
        assert r["n"] == len(vals)
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert _rank_ok(vals, v, q, 0.01), (r, q)


def test_feature_quantiles_within_rank_error(spark, sf01):
    got = quality.approx_feature_quantiles(spark, sf01).collect()
    train = preparation.prepare_features(spark, sf01).where("split = 'train'") \
        .select(*config.FEATURES).toPandas()
    by_feature: dict = {}
    for r in got:
        by_feature.setdefault(r["feature"], []).append((r["q"], r["value"]))
    assert list(by_feature) == list(config.FEATURES) or set(by_feature) == set(config.FEATURES)
    for f, pairs in by_feature.items():
        pairs.sort()
        assert [round(q * 256) for q, _ in pairs] == list(range(1, 256))
        values = [v for _, v in pairs]
        assert values == sorted(values)
        vals = np.sort(train[f].to_numpy(dtype=float))
        for q, v in pairs:
            assert _rank_ok(vals, v, q, 0.001), (f, q, v)


def test_column_completeness_by_brute_force(spark, sf01):
    got = {(r["split"], r["column_name"]): r for r in preparation.column_completeness(spark, sf01).collect()}
    after = preparation.prepare_features(spark, sf01).toPandas()
    cols = list(config.FEATURES) + ["label"]
    assert {c for _, c in got} == set(cols)
    for split, part in after.groupby("split"):
        for c in cols:
            want = round(100.0 * part[c].notna().mean(), 1)
            assert abs(got[(split, c)]["pct_after"] - want) <= 0.05 + 1e-9, (split, c)
            assert got[(split, "def_sr")]["pct_after"] == 100.0
            assert 0.0 <= got[(split, c)]["pct_before"] <= 100.0
