"""Win probability from final results, to choose competitive plays without the third-party figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.functions.columns import all_not_null, in_wp_band, split_of
from fieldvalue.model.logistic import LogisticModel, fit_logistic
from fieldvalue.session import reports_path
from fieldvalue.sources import tables
from fieldvalue.sources.splits import write_reports

FEATURES = ("half_seconds_remaining", "game_seconds_remaining", "score_differential", "yardline_100", "down", "ydstogo",
            "posteam_timeouts_remaining", "defteam_timeouts_remaining", "home")
#: What the model weighs. A lead counts the more the less time is left, field position the less.
TERMS = (
    "1.0", "home - 0.5", "score_differential / 10.0", "score_differential / (2 + sqrt(greatest(game_seconds_remaining, 0)))",
    "score_differential * game_seconds_remaining / 36000.0", "yardline_100 / 50.0 - 1", "down / 2.0 - 1", "least(ydstogo, 20) / 10.0",
    "(posteam_timeouts_remaining - defteam_timeouts_remaining) / 3.0", "(home - 0.5) * game_seconds_remaining / 3600.0",
    "(yardline_100 / 50.0 - 1) * exp(-abs(score_differential) / 7.0)", "half_seconds_remaining / 1800.0 - 0.5",
)


def decided_plays(spark: SparkSession, base: str) -> DataFrame:
    """Plays the model may see, with features, the possessing club's `outcome` and the third-party `wp`."""
    results = tables.read_table(spark, base, "game_results").dropna(subset=["home_score", "away_score"])
    home = F.col("posteam") == F.col("home_team")
    plays = tables.scan_seasons(spark, base, None, extra=("away_team",), rows=lambda df: df.where(
        F.col("play_type").isin(*config.MODEL_TYPES) & (home | (F.col("posteam") == F.col("away_team")))))
    lead = F.when(home, F.col("home_score") - F.col("away_score")).otherwise(F.col("away_score") - F.col("home_score"))
    rows = plays.join(results, "game_id").withColumns({"home": home.cast("int"), "outcome": (F.signum(lead) + 1) / 2})
    return rows.where(all_not_null(FEATURES)).select("game_id", "play_id", "season", "wp", *FEATURES, "outcome")


def outcome_loss(probability: str) -> Column:
    """Log loss of a win probability against the outcome, floored like the other losses."""
    p = F.col(probability)
    won, lost = (F.log(F.greatest(x, F.lit(config.LOG_LOSS_FLOOR))) for x in (p, 1 - p))
    return -(F.col("outcome") * won + (1 - F.col("outcome")) * lost)


def win_probability_model(rows: DataFrame) -> LogisticModel:
    """The model of the training seasons' plays among `rows`."""
    return fit_logistic(rows.where(F.col("season").isin(*config.TRAIN_SEASONS)), FEATURES, TERMS, "outcome")


def train_win_probability_model(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Fits, saves and applies the model: the chance that the possessing club wins, for every play with a result.

    Also reports, per split, its log loss beside the third party's on the same plays, and how many plays
    would enter or leave the competitive band if it chose them.
    """
    folder = path or reports_path(spark, base, "win_probability")
    saved = f"{folder}/plays"
    decided_plays(spark, base).write.mode("overwrite").parquet(saved)  # each step of the fit rereads these few columns
    rows = spark.read.parquet(saved)
    model = win_probability_model(rows)
    model.save(spark, f"{folder}/model.json")
    scored = rows.withColumn("wp_new", model.probability())
    both = scored.where("wp IS NOT NULL").withColumns({"was_in": in_wp_band(), "is_in": F.col("wp_new").between(config.WP_LOW, config.WP_HIGH)})
    write_reports(folder, {"losses": both.groupBy(split_of("season").alias("split")).agg(
        F.count("*").alias("n"), F.avg(outcome_loss("wp_new")).alias("loss"), F.avg(outcome_loss("wp")).alias("third_party_loss"),
        F.count_if(~F.col("was_in") & F.col("is_in")).alias("n_entering"), F.count_if(F.col("was_in") & ~F.col("is_in")).alias("n_leaving"))})
    return scored.select("game_id", "play_id", "season", "outcome", "wp_new")
