"""State values, rating trends and intervals against plain recomputations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from fieldvalue import config
from fieldvalue.plans import preparation, states
from fieldvalue.sources import tables


def band(togo: int) -> str:
    return "short" if 1 <= togo <= 3 else "medium" if 4 <= togo <= 7 else "long" if togo >= 8 else "other"


def bucket(yardline: int) -> str:
    k = max(-(-yardline // 10), 1)
    return "[0,10]" if k == 1 else f"({10 * k - 10},{10 * k}]"


def test_each_state_is_worth_its_mean_outcome(spark, odd):
    """Replays every half: with the values found, the mean outcome of each state's plays is its value."""
    found = {(r.down, r.distance, r.bucket): r for r in states.state_values(spark, odd).collect()}
    events = {(r.game_id, r.play_id): r for r in preparation.scoring_events(spark, odd).collect()}
    halves, outcomes = defaultdict(list), defaultdict(list)
    for r in tables.scan_seasons(spark, odd, config.TRAIN_SEASONS).collect():
        halves[r.game_id, r.game_half].append(r)
    for half in halves.values():
        half.sort(key=lambda r: r.play_id)
        used = [r for r in half if r.play_type in config.MODEL_TYPES and None not in (r.posteam, r.down, r.ydstogo, r.yardline_100)]
        for play, following in zip(used, [*used[1:], None]):
            scored = [events[r.game_id, r.play_id] for r in half if (r.game_id, r.play_id) in events
                      and play.play_id <= r.play_id and (following is None or r.play_id < following.play_id)]
            if scored:
                outcome = scored[0].score_pts if scored[0].score_team == play.posteam else -scored[0].score_pts
            elif following:
                value = found[following.down, band(following.ydstogo), bucket(following.yardline_100)].value
                outcome = value if following.posteam == play.posteam else -value
            else:
                outcome = 0
            outcomes[play.down, band(play.ydstogo), bucket(play.yardline_100)].append(outcome)
    assert found.keys() == outcomes.keys()
    for state, each in outcomes.items():
        assert found[state].n == len(each) and found[state].value == pytest.approx(np.mean(each), abs=1e-9)
