"""Profiles of the feature table and the play table: shares, completeness, counts.

Exact counts use plain aggregates; the approximate profiles use Spark's
mergeable sketches (quantile summaries, HyperLogLog++), whose partial states
combine across tasks, so no group is ever gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.functions.columns import all_not_null, round_half_even
from fieldvalue.operators.selection import scrimmage_plays


def label_distribution(features: DataFrame, split: str | None = "train") -> DataFrame:
    """Share of rows per label (of one split, by default train)."""
    df = features if split is None else features.where(F.col("split") == split)
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def label_distribution_by_season(features: DataFrame) -> DataFrame:
    counts = features.groupBy("season", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("season"))
    return counts.select("season", "label", "n", (F.col("n") / total).alias("share"))


def column_completeness(eligible: DataFrame,
                        columns: tuple[str, ...] = config.FEATURES + ("label",)) -> DataFrame:
    """Percent non-null per (split, column), before and after imputation and dropping.

    `eligible` holds the eligible rows before imputation. One pass counts both states, then
    each split's wide row becomes one row per column.
    """
    kept = all_not_null(config.REQUIRED_COLUMNS)

    def filled(c: str) -> Column:
        return F.lit(True) if c == "def_sr" else F.col(c).isNotNull()  # a missing rate gets the default

    def pct(part: str, whole: str) -> Column:
        return round_half_even(F.try_divide(F.lit(100.0) * F.col(part), F.col(whole)), 1)

    wide = eligible.where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(kept).alias("_kept"),
        *[F.count(c).alias(f"{c}_before") for c in columns],
        *[F.count_if(kept & filled(c)).alias(f"{c}_after") for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), pct(f"{c}_before", "_rows").alias("pct_before"),
                              pct(f"{c}_after", "_kept").alias("pct_after")) for c in columns])
    return wide.select("split", F.inline(rows))


def approx_feature_quantiles(vectors: DataFrame, names: tuple[str, ...] = config.FEATURES,
                             levels: int = 256, rel_error: float = 0.0005) -> DataFrame:
    """Approximate quantiles q = k/levels of each feature on the train rows.

    One `percentile_approx` aggregate per feature over all rows; its summaries
    merge across tasks, so memory per task is bounded by 1/rel_error.
    """
    qs = [k / levels for k in range(1, levels)]
    accuracy = int(round(1.0 / rel_error))
    train = vectors.where(F.col("split") == "train")
    per_feature = F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 F.percentile_approx(F.col("features")[i], qs, accuracy).alias("values"))
        for i, name in enumerate(names)])
    q_arr = F.array(*[F.lit(q) for q in qs])
    out = train.agg(per_feature.alias("f")).select(F.explode("f").alias("f"))
    out = out.select(F.col("f.feature").alias("feature"),
                     F.explode(F.arrays_zip(q_arr.alias("q"), F.col("f.values").alias("value")))
                     .alias("z"))
    return out.select("feature", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_epa_quantiles_by_team(plays: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Approximate EPA quartiles per offense and season over scrimmage plays."""
    accuracy = int(round(1.0 / rel_error))
    df = scrimmage_plays(plays, season=None)
    q = F.percentile_approx("epa", [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy("season", "posteam").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("season", "posteam", "n", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def approx_distinct_play_keys(deliveries: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and an HLL++ estimate of distinct (game_id, play_id) per season."""
    key = F.xxhash64("game_id", "play_id")
    return deliveries.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, rsd).alias("approx_keys"),
    )
