"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldvalue import config


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to `places` decimals, exact ties to the even digit; clears -0.0.

    `rint(x * 10^d) / 10^d` rounds the scaled double itself, which is what a
    SQL engine's half-even rounding of `x * 10^d` does, so results agree bit
    for bit across engines.
    """
    scale = float(10 ** places)
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so a null test also matches it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def in_wp_band(low: float = config.WP_LOW, high: float = config.WP_HIGH) -> Column:
    """Win probability inside the competitive band, both bounds included."""
    return F.col("wp").between(F.lit(low), F.lit(high))


def live_play() -> Column:
    """Not a spike and not a kneel; a null flag fails."""
    return (F.col("qb_spike") == 0) & (F.col("qb_kneel") == 0)


def is_success() -> Column:
    """A gain of at least the down's share of the needed yards.

    Thresholds compare exactly: 10 * yards >= 4 * ydstogo on first down, so a
    4-yard gain on first and 10 is a success without floating-point doubt.
    Downs other than 1-4 give false; a null gain or distance gives null.
    """
    y, togo, down = F.col("yards_gained"), F.col("ydstogo"), F.col("down")
    chain = None
    for d, frac in config.SUCCESS_FRACTION.items():
        tenths = int(round(frac * 10))
        cond = (F.lit(10) * y) >= (F.lit(tenths) * togo)
        chain = F.when(down == d, cond) if chain is None else chain.when(down == d, cond)
    return chain.otherwise(F.lit(False))


def score_change_columns() -> dict[str, Column]:
    return {
        "posteam_score_change": F.col("posteam_score_post") - F.col("posteam_score"),
        "defteam_score_change": F.col("defteam_score_post") - F.col("defteam_score"),
    }


def scoring_team_and_points() -> tuple[Column, Column]:
    """Scoring club and label points of a play; first true rule wins.

    An offensive change of 6, 3 or 2 scores 7, 3 or 2 for the offense; a
    defensive change of 6 or 2 scores 7 or 2 for the defense. An extra point
    (change 1) is no event. A null change makes its rules false.
    """
    pc, dc = F.col("posteam_score_change"), F.col("defteam_score_change")
    rules = [
        (pc == 6, "posteam", 7),
        (pc == 3, "posteam", 3),
        (pc == 2, "posteam", 2),
        (dc == 6, "defteam", 7),
        (dc == 2, "defteam", 2),
    ]
    team = pts = None
    for cond, who, p in rules:
        cond = F.coalesce(cond, F.lit(False))
        team = F.when(cond, F.col(who)) if team is None else team.when(cond, F.col(who))
        pts = F.when(cond, F.lit(p)) if pts is None else pts.when(cond, F.lit(p))
    return team, pts


def signed_label() -> Column:
    """Next-score points from the possessing club's side; 0 if none remains."""
    nt, npts = F.col("next_score_team"), F.col("next_score_pts")
    return (
        F.when(nt.isNull(), F.lit(0))
        .when(F.coalesce(nt == F.col("posteam"), F.lit(False)), npts)
        .otherwise(-npts)
    )


def indicator(cond: Column) -> Column:
    """0/1 integer of a condition; null stays null."""
    return cond.cast("int")


def feature_columns() -> dict[str, Column]:
    """The derived model features of an eligible play."""
    roof, pt, down = F.col("roof"), F.col("play_type"), F.col("down")
    return {
        "is_pass": indicator(pt == "pass"),
        "is_run": indicator(pt == "run"),
        "is_punt": indicator(pt == "punt"),
        "is_fg": indicator(pt == "field_goal"),
        "home": F.coalesce(indicator(F.col("posteam") == F.col("home_team")), F.lit(0)),
        "retractable": F.coalesce(indicator(roof.isin("closed", "open")), F.lit(0)),
        "dome": indicator(roof == "dome"),
        "outdoors": indicator(roof == "outdoors"),
        "down1": indicator(down == 1),
        "down2": indicator(down == 2),
        "down3": indicator(down == 3),
        "down4": indicator(down == 4),
        "seasons_since_2015": F.col("season") - F.lit(config.ERA_BASE_SEASON),
    }


def class_index(label: Column | str = "label") -> Column:
    """0-based class of a point label; null for any value not a class."""
    label = F.col(label) if isinstance(label, str) else label
    mapping = F.create_map(*[x for i, p in enumerate(config.CLASS_POINTS)
                             for x in (F.lit(p), F.lit(i))])
    return F.try_element_at(mapping, label)


def expected_points_of(probs: Column | str) -> Column:
    """Class probabilities dotted with the class point values, in class order."""
    probs = F.col(probs) if isinstance(probs, str) else probs
    points = F.array(*[F.lit(float(p)) for p in config.CLASS_POINTS])
    return F.aggregate(
        F.zip_with(probs, points, lambda p, v: p * v), F.lit(0.0), lambda acc, x: acc + x
    )


def true_class_log_loss(probs: Column | str, cls: Column | str) -> Column:
    """Per-row multiclass log loss: -ln(max(p_true, 1e-15)); null p stays null."""
    probs = F.col(probs) if isinstance(probs, str) else probs
    cls = F.col(cls) if isinstance(cls, str) else cls
    p = F.try_element_at(probs, cls + F.lit(1))
    return F.when(p.isNotNull(), -F.log(F.greatest(p, F.lit(config.LOG_LOSS_FLOOR))))


def strict_mean(c: Column | str) -> Column:
    """Mean that is null when any input is null, as an unguarded mean is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def yardline_bucket(c: Column | str = "yardline_100") -> Column:
    """Right-closed ten-yard bins: '[0,10]', '(10,20]', ..., '(90,100]'.

    Values outside 0-100 or null give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    idx = F.greatest(F.ceil(c / F.lit(10)), F.lit(1)).cast("int")
    label = F.when(idx == 1, F.lit("[0,10]")).otherwise(
        F.format_string("(%d,%d]", (idx - 1) * 10, idx * 10)
    )
    return F.when(c.between(0, 100), label)


def field_zone(c: Column | str = "yardline_100") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c <= 20, F.lit("Red Zone"))
        .when(c <= 40, F.lit("Scoring Position"))
        .when(c <= 60, F.lit("Midfield"))
        .otherwise(F.lit("Own Territory"))
    )


def game_state(c: Column | str = "score_differential") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c > 7, F.lit("Leading"))
        .when(c < -7, F.lit("Trailing"))
        .otherwise(F.lit("Close"))
    )


def distance_band(c: Column | str = "ydstogo") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.between(1, 3), F.lit("short"))
        .when(c.between(4, 7), F.lit("medium"))
        .when(c >= 8, F.lit("long"))
        .otherwise(F.lit("other"))
    )


def split_of(season: Column | str = "season", plan: config.SplitPlan | None = None) -> Column:
    """Chronological split name of a season; null for unused seasons."""
    plan = plan or config.SplitPlan()
    s = F.col(season) if isinstance(season, str) else season
    return (
        F.when(s.isin(*plan.train), F.lit("train"))
        .when(s.isin(*plan.validation), F.lit("validation"))
        .when(s.isin(*plan.test), F.lit("test"))
    )


def baseline_probs() -> Column:
    """Third-party next-score probabilities as an array in class order."""
    return F.array(*[F.col(c) for c in config.BASELINE_PROB_COLUMNS])


def mean_epa_columns(epa: str = "epa", epa_new: str = "epa_new",
                     std_name: str = "mean_epa_std", new_name: str = "mean_epa_new",
                     places: int = 4) -> list[Column]:
    """The report triple: row count and both EPA means, rounded half-even."""
    return [
        F.count(F.lit(1)).alias("n"),
        round_half_even(F.avg(epa), places).alias(std_name),
        round_half_even(F.avg(epa_new), places).alias(new_name),
    ]


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
