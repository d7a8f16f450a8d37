"""The labeled 20-feature table the expected-points model trains and scores on."""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue import config, schema
from fieldvalue.functions.columns import (
    all_not_null,
    class_index,
    feature_columns,
    split_of,
)
from fieldvalue.operators.defense import with_defensive_success_rate
from fieldvalue.operators.labels import with_next_score_labels
from fieldvalue.operators.selection import is_model_play, model_play_steps, model_plays


def eligible_feature_rows(plays: DataFrame, plan: config.SplitPlan | None = None,
                          impute: bool = True) -> DataFrame:
    """Model plays with label, split, features and the joined defensive rate.

    No row is dropped for missing values yet. With `impute`, a missing rate
    becomes the league-average default; punts and field goals never have a
    rate of their own, so they always take it. Labels and rates are windows
    over the same plays, dealt once by game; nothing is joined back by play.
    """
    rated = with_defensive_success_rate(plays.repartition("game_id"))
    rows = model_plays(with_next_score_labels(rated)).withColumns(feature_columns())
    rows = rows.withColumn("split", split_of("season", plan))
    if impute:
        rows = rows.withColumn("def_sr", F.coalesce(F.col("def_sr"), F.lit(config.DEFAULT_DEF_SR)))
    return rows.select(*schema.FEATURE_TABLE_COLUMNS)


def prepare_features(plays: DataFrame, plan: config.SplitPlan | None = None) -> DataFrame:
    """Rows with every required feature and a label, in the feature-table layout."""
    rows = eligible_feature_rows(plays, plan)
    rows = rows.where(all_not_null(config.REQUIRED_COLUMNS))
    return rows.where(F.col("split").isNotNull())


def dropped_incomplete_rows(plays: DataFrame) -> DataFrame:
    """Eligible plays that preparation drops, naming their missing columns (sorted)."""
    rows = eligible_feature_rows(plays)
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in config.REQUIRED_COLUMNS])
    rows = rows.withColumn("null_columns", F.array_sort(F.array_compact(names)))
    return rows.where(F.size("null_columns") > 0).select(
        "season", "game_id", "play_id", "null_columns")


def encode_labels(features: DataFrame) -> DataFrame:
    return features.select("game_id", "play_id", "split", "label",
                           class_index("label").alias("class_index"))


def feature_vector(cols: tuple[str, ...] = config.FEATURES) -> F.Column:
    """The model features packed as an array of doubles, in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def feature_vectors(features: DataFrame) -> DataFrame:
    return features.select("game_id", "play_id", "split",
                           feature_vector().alias("features"),
                           class_index("label").alias("class_index"))


def has_features() -> F.Column:
    """Whether a play has every feature that is required; a label it always has."""
    derived = feature_columns()
    return functools.reduce(operator.and_, [
        derived.get(c, F.col(c)).isNotNull() for c in config.REQUIRED_COLUMNS if c != "label"])


def with_features(plays: DataFrame) -> DataFrame:
    """Every play with its feature columns, and whether it has a row in the feature table (`has_row`)."""
    rated = with_defensive_success_rate(plays.repartition("game_id")).withColumns(feature_columns())
    has_row = is_model_play() & has_features() & split_of("season").isNotNull()
    return rated.withColumns({"def_sr": F.coalesce(F.col("def_sr"), F.lit(config.DEFAULT_DEF_SR)),
                              "has_row": F.coalesce(has_row, F.lit(False))})


def filter_funnel(plays: DataFrame) -> DataFrame:
    """Per season, plays surviving each successive condition of the model selection."""
    passed = list(itertools.accumulate((*model_play_steps(), has_features()), operator.and_))
    names = ("n_not_null", "n_band", "n_type", "n_live", "n_complete")
    return plays.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_current"), *[F.count_if(c).alias(n) for n, c in zip(names, passed)])


def split_row_counts(plays: DataFrame, plan: config.SplitPlan | None = None) -> DataFrame:
    """Plays per split at each stage of preparation: current, eligible, kept."""
    eligible = is_model_play()
    return plays.withColumn("split", split_of("season", plan)).where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_current"), F.count_if(eligible).alias("n_eligible"),
        F.count_if(eligible & has_features()).alias("n_features"))
