"""Constants and tunable defaults of the expected-points pipeline.

Every threshold lives here once, so a job can be re-run with other seasons or
bands without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Model features, in the fixed order the model reads them.
FEATURES: tuple[str, ...] = (
    "half_seconds_remaining", "yardline_100",
    "home", "retractable", "dome", "outdoors",
    "ydstogo", "down1", "down2", "down3", "down4",
    "posteam_timeouts_remaining", "defteam_timeouts_remaining",
    "score_differential", "seasons_since_2015",
    "is_pass", "is_run", "is_punt", "is_fg",
    "def_sr",
)

# Features a row must have to be kept (def_sr is imputed instead), plus the label.
REQUIRED_COLUMNS: tuple[str, ...] = FEATURES[:15] + ("label",)

# Next-score classes: point value of each class index 0-6.
CLASS_POINTS: tuple[int, ...] = (-7, -3, -2, 0, 2, 3, 7)

# Third-party next-score probability columns, in the same class order.
BASELINE_PROB_COLUMNS: tuple[str, ...] = (
    "opp_td_prob", "opp_fg_prob", "opp_safety_prob", "no_score_prob",
    "safety_prob", "fg_prob", "td_prob",
)

# Play types a defense's success rate is measured on, and those the model values.
SCRIMMAGE_TYPES: tuple[str, ...] = ("pass", "run")
MODEL_TYPES: tuple[str, ...] = ("pass", "run", "punt", "field_goal")

# Share of the needed yards a gain must reach on downs 1, 2, 3 and 4.
SUCCESS_FRACTION: dict[int, float] = {1: 0.4, 2: 0.6, 3: 1.0, 4: 1.0}

ALL_SEASONS: tuple[int, ...] = tuple(range(2014, 2026))
TRAIN_SEASONS: tuple[int, ...] = tuple(range(2014, 2024))
VALIDATION_SEASONS: tuple[int, ...] = (2024,)
TEST_SEASONS: tuple[int, ...] = (2025,)
TEST_SEASON = 2025
ERA_BASE_SEASON = 2015

WP_LOW = 0.05
WP_HIGH = 0.95
GARBAGE_TIME_SECONDS = 300
DEFAULT_DEF_SR = 0.5
LOG_LOSS_FLOOR = 1e-15

# Scoring override: points credited to the offense on a safety (kept as the
# model credits it, although the defense scores them).
SAFETY_OVERRIDE_POINTS = 2


@dataclass(frozen=True)
class SplitPlan:
    """Chronological split of seasons into train, validation and test."""

    train: tuple[int, ...] = TRAIN_SEASONS
    validation: tuple[int, ...] = VALIDATION_SEASONS
    test: tuple[int, ...] = TEST_SEASONS

    def seasons(self) -> tuple[int, ...]:
        return tuple(sorted(set(self.train) | set(self.validation) | set(self.test)))


@dataclass(frozen=True)
class BoostParams:
    """Softmax boosted-tree parameters; the defaults are the production model's."""

    num_rounds: int = 300
    learning_rate: float = 0.025
    max_depth: int = 5
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: float = 1.0
    gamma: float = 1.0
    reg_lambda: float = 1.0
    early_stopping_rounds: int = 25
    max_bins: int = 256
    seed: int = 42
    checkpoint_every: int = 10
    num_classes: int = len(CLASS_POINTS)
    features: tuple[str, ...] = field(default=FEATURES)
