"""Model jobs: train the next-score booster, score plays, inspect and reuse the model.

A trained model is stored under the shared state folder, keyed by the input
folder and the training parameters. Jobs that need "the trained model" load it
from there, and training that was stopped resumes from its last finished
round, so a model is trained once and reused by every later job.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.model import booster
from fieldvalue.model.explain import explain
from fieldvalue.model.scorers import expected_points as score_rows
from fieldvalue.operators import attribution, features, reports
from fieldvalue.operators.scenarios import scenario_feature_rows
from fieldvalue.operators.sequence import running_totals
from fieldvalue.plans.preparation import FEATURE_VECTORS_SQL
from fieldvalue.session import fresh_path, reports_path, state_path
from fieldvalue.sources import splits as split_io
from fieldvalue.sources import store
from fieldvalue.sources import tables

NEUTRAL_YARDLINES_AFTER_TRAINING = (5, 25, 50, 75, 95)
NEUTRAL_YARDLINES_IN_EVALUATION = tuple(range(5, 100, 10))

# ---------------------------------------------------------------- SQL

# First boosting round at depth one, all train rows, margins 0 (p = 1/7).
FIRST_BOOSTING_ROUND_SQL_TEMPLATE = """
WITH v AS (
  SELECT class_index AS y, unnest(features) AS value, generate_subscripts(features, 1) - 1 AS fi
  FROM ({vectors}) WHERE split = 'train'
), c AS (
  SELECT fi, value, count(*) AS n, {class_counts} FROM v GROUP BY fi, value
), run AS (
  SELECT fi, value,
    sum(n) OVER w AS cn, {class_cums},
    sum(n) OVER t AS tn, {class_tots}
  FROM c
  WINDOW w AS (PARTITION BY fi ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         t AS (PARTITION BY fi)
), k AS (SELECT unnest(range(7)) AS cls),
s AS (
  SELECT cls, fi, value,
    cn * (1.0 / 7) - list_extract([{cum_list}], cls + 1) AS gl,
    cn * (2 * (1.0 / 7) * (1 - 1.0 / 7)) AS hl,
    tn * (1.0 / 7) - list_extract([{tot_list}], cls + 1) AS g,
    tn * (2 * (1.0 / 7) * (1 - 1.0 / 7)) AS h
  FROM run, k
), gains AS (
  SELECT *, g - gl AS gr, h - hl AS hr,
    0.5 * (gl * gl / (hl + 1) + (g - gl) * (g - gl) / ((h - hl) + 1) - g * g / (h + 1)) AS gain
  FROM s
), best AS (
  SELECT cls, arg_max({{'fi': fi, 'value': value, 'gain': gain, 'gl': gl, 'hl': hl, 'gr': gr, 'hr': hr}},
                      [gain, -fi, -value]) AS b
  FROM gains WHERE hl >= 1 AND hr >= 1 GROUP BY cls
), totals AS (SELECT DISTINCT cls, g, h FROM s)
SELECT t.cls AS class_index,
  CASE WHEN b.b.gain > 1 THEN ({names})[b.b.fi + 1] END AS feature,
  CASE WHEN b.b.gain > 1 THEN b.b.value END AS threshold,
  CASE WHEN b.b.gain > 1 THEN b.b.gain END AS gain,
  CASE WHEN b.b.gain > 1 THEN -0.025 * b.b.gl / (b.b.hl + 1) ELSE -0.025 * t.g / (t.h + 1) END
    AS left_leaf,
  CASE WHEN b.b.gain > 1 THEN -0.025 * b.b.gr / (b.b.hr + 1) END AS right_leaf
FROM totals t LEFT JOIN best b USING (cls)"""


def first_boosting_round_sql(vectors_sql: str) -> str:
    """The first-round SQL over a statement producing (split, features, class_index)."""
    k = range(7)
    return FIRST_BOOSTING_ROUND_SQL_TEMPLATE.format(
        vectors=vectors_sql,
        class_counts=", ".join(f"count(*) FILTER (WHERE y = {c}) AS n{c}" for c in k),
        class_cums=", ".join(f"sum(n{c}) OVER w AS c{c}" for c in k),
        class_tots=", ".join(f"sum(n{c}) OVER t AS t{c}" for c in k),
        cum_list=", ".join(f"c{c}" for c in k),
        tot_list=", ".join(f"t{c}" for c in k),
        names="[" + ", ".join(f"'{f}'" for f in config.FEATURES) + "]",
    )


FIRST_BOOSTING_ROUND_SQL = first_boosting_round_sql(FEATURE_VECTORS_SQL)

# ---------------------------------------------------------------- model store

def model_path(spark: SparkSession, base: str, params: config.BoostParams, data: str | None = None) -> str:
    """Where the model for these deliveries and parameters lives in the shared folder."""
    key = json.dumps({"data": data or tables.data_key(spark, base), "format": booster.MODEL_FORMAT,
                      "params": {k: (list(v) if isinstance(v, tuple) else v)
                                 for k, v in asdict(params).items()}}, sort_keys=True)
    return state_path(spark, "models", hashlib.sha1(key.encode()).hexdigest()[:16])


def feature_table(spark: SparkSession, base: str,
                  seasons=config.ALL_SEASONS) -> DataFrame:
    return features.prepare_features(tables.scan_seasons(spark, base, seasons))


def fit(spark: SparkSession, base: str, params: config.BoostParams = config.BoostParams(),
        path: str | None = None, stop_after: int | None = None) -> booster.TrainResult:
    """Trains (or resumes, or reloads) the model of the train and validation splits."""
    return fit_in_runs(spark, base, params, path, [stop_after])


def fit_in_runs(spark: SparkSession, base: str, params: config.BoostParams, path: str | None,
                stops: list[int | None]) -> booster.TrainResult:
    """Trains in runs that end after the given rounds (None: at the end), each resuming from the saved rounds.

    All runs read the same prepared feature rows.
    """
    data = tables.data_key(spark, base)
    path = path or model_path(spark, base, params, data)
    feats = feature_table(spark, base, config.TRAIN_SEASONS + config.VALIDATION_SEASONS)
    feats = feats.persist()
    try:
        return [booster.train(feats, path, params, stop, data) for stop in stops][-1]
    finally:
        feats.unpersist()


def trained_model(spark: SparkSession, base: str,
                  params: config.BoostParams = config.BoostParams()) -> booster.BoostedModel:
    return fit(spark, base, params).model


# ---------------------------------------------------------------- jobs

def train_ep_model(spark: SparkSession, base: str,
                   params: config.BoostParams = config.BoostParams()) -> DataFrame:
    """Per-round train and validation log loss of the saved model's training run."""
    result = fit(spark, base, params)
    split_io.write_reports(reports_path(spark, base, "training"), {"best_round": training_report(spark, result.model)})
    return booster.history_frame(spark, result.history)


def training_report(spark: SparkSession, model: booster.BoostedModel,
                    yardlines=NEUTRAL_YARDLINES_AFTER_TRAINING) -> DataFrame:
    """Best round, its validation loss and the neutral state's EP at a few yard lines."""
    rows = neutral_state_values(spark, model, yardlines)
    best = model.meta.best_round
    loss = next((v for r, _, v in model.meta.history if r == best), None)
    return rows.withColumns({"best_round": F.lit(best), "val_mlogloss": F.lit(loss).cast("double")})


def neutral_state_values(spark: SparkSession, model: booster.BoostedModel,
                         yardlines) -> DataFrame:
    """EP of first and ten at midfield-era defaults across the given yard lines."""
    base = {f: 0 for f in config.FEATURES}
    base.update(half_seconds_remaining=1800, ydstogo=10, posteam_timeouts_remaining=3,
                defteam_timeouts_remaining=3, seasons_since_2015=8, def_sr=0.5,
                home=1, outdoors=1, down1=1, is_pass=1)
    rows = [tuple(float(y) if f == "yardline_100" else float(base[f]) for f in config.FEATURES)
            for y in yardlines]
    df = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in config.FEATURES))
    return score_rows(df, model).select("yardline_100", "ep_new")


def score_plays(spark: SparkSession, base: str, seasons=config.VALIDATION_SEASONS + config.TEST_SEASONS,
                out_path: str | None = None) -> DataFrame:
    """Scores the feature rows of `seasons` with the saved model and stores them by season."""
    model = trained_model(spark, base)
    feats = feature_table(spark, base, seasons)
    scored = score_rows(feats, model).select("game_id", "play_id", "season", "probs", "ep_new")
    path = out_path or fresh_path(spark, "scored-plays")
    split_io.write_scored(scored, path)
    return split_io.read_results(spark, path, scored.schema)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Scores validation rows before and after a save and load of the model."""
    model = trained_model(spark, base)
    path = fresh_path(spark, "model-copy")
    model.save(spark, path)
    loaded = booster.load_model(spark, path)
    if loaded.class_points != tuple(config.CLASS_POINTS):
        raise ValueError("class points changed in the round trip")
    val = feature_table(spark, base, config.VALIDATION_SEASONS)
    before = score_rows(val, model).withColumnRenamed("ep_new", "ep_before")
    return score_rows(before, loaded).select("game_id", "play_id", "ep_before", F.col("ep_new").alias("ep_after"))


def importance_frame(spark: SparkSession, model: booster.BoostedModel) -> DataFrame:
    """Share of split gain, cover and count per feature over the used rounds."""
    rows = []
    for r in model.used_rounds():
        internal = r.feat >= 0
        for c, n in zip(*internal.nonzero()):
            rows.append((model.features[int(r.feat[c, n])], float(r.gain[c, n]), float(r.cover[c, n])))
    df = spark.createDataFrame(rows, "feature string, gain double, cover double") if rows else \
        spark.createDataFrame([], "feature string, gain double, cover double")
    per = df.groupBy("feature").agg(F.sum("gain").alias("g"), F.sum("cover").alias("c"),
                                    F.count(F.lit(1)).alias("k"))
    total = Window.partitionBy()
    out = per.select(
        "feature",
        (F.col("g") / F.sum("g").over(total)).alias("gain_share"),
        (F.col("c") / F.sum("c").over(total)).alias("cover_share"),
        (F.col("k") / F.sum("k").over(total)).alias("frequency_share"),
    )
    pos = F.row_number().over(Window.orderBy(F.col("gain_share").desc(), "feature")).cast("int")
    return out.select(pos.alias("position"), "feature", "gain_share", "cover_share",
                      "frequency_share")


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return importance_frame(spark, trained_model(spark, base))


def play_explanations(spark: SparkSession, base: str, params: config.BoostParams = config.BoostParams()) -> DataFrame:
    """How much every feature moved the model's margin of each class, for each test-season play."""
    return explain(feature_table(spark, base, config.TEST_SEASONS), trained_model(spark, base, params))


def model_scenario_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Values the states of `scenario_states` across their yard lines with the model."""
    model = trained_model(spark, base)
    rows = scenario_feature_rows(tables.read_table(spark, base, "scenario_states"))
    return score_rows(rows, model).select("state_id", "yardline_100", "ep_new")


def first_boosting_round(spark: SparkSession, base: str,
                         params: config.BoostParams = config.BoostParams()) -> DataFrame:
    """Each class's best depth-one split of the first round, exactly, over all train rows.

    With margins 0 every row has p = 1/7, so gradient sums are class counts:
    one aggregate of (feature, value) class counts, running sums per feature,
    then the gain of every candidate threshold and the best per class.
    """
    vectors = features.feature_vectors(feature_table(spark, base, config.TRAIN_SEASONS))
    return first_round_splits(vectors, params)


def first_round_splits(vectors: DataFrame, params: config.BoostParams) -> DataFrame:
    k = params.num_classes
    p = 1.0 / k
    h = 2 * p * (1 - p)
    lam, lr = params.reg_lambda, params.learning_rate
    long = vectors.where(F.col("split") == "train").select(
        "class_index", F.posexplode("features").alias("fi", "value"))
    counts = long.groupBy("fi", "value").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("class_index") == c).alias(f"n{c}") for c in range(k)])
    df = running_totals(counts, ["fi"], "value", ["n", *(f"n{c}" for c in range(k))]).select(
        "fi", "value", F.col("cum_n").alias("cn"), F.col("all_n").alias("tn"),
        F.array(*[F.col(f"cum_n{c}") for c in range(k)]).alias("cc"),
        F.array(*[F.col(f"all_n{c}") for c in range(k)]).alias("tc"),
    )
    df = df.select("fi", "value", "cn", "tn", "cc", "tc",
                   F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cls"))
    gl = F.col("cn") * F.lit(p) - F.col("cc")[F.col("cls")]
    g = F.col("tn") * F.lit(p) - F.col("tc")[F.col("cls")]
    hl = F.col("cn") * F.lit(h)
    hh = F.col("tn") * F.lit(h)
    df = df.select("cls", "fi", "value", gl.alias("gl"), hl.alias("hl"), g.alias("g"), hh.alias("h"))
    df = df.withColumns({"gr": F.col("g") - F.col("gl"), "hr": F.col("h") - F.col("hl")})

    def score(a, b):
        return a * a / (b + F.lit(lam))

    gain = F.lit(0.5) * (score(F.col("gl"), F.col("hl")) + score(F.col("gr"), F.col("hr"))
                         - score(F.col("g"), F.col("h")))
    df = df.withColumn("gain", gain)
    mcw = params.min_child_weight
    valid = (F.col("hl") >= mcw) & (F.col("hr") >= mcw)
    best = df.groupBy("cls").agg(
        F.max_by(F.struct("fi", "value", "gain", "gl", "hl", "gr", "hr"),
                 F.when(valid, F.struct(F.col("gain"), -F.col("fi"), -F.col("value")))).alias("b"),
        F.first("g").alias("g"), F.first("h").alias("h"))
    names = F.array(*[F.lit(f) for f in params.features])
    kept = F.col("b").isNotNull() & (F.col("b.gain") > params.gamma)
    return best.select(
        F.col("cls").cast("int").alias("class_index"),
        F.when(kept, names[F.col("b.fi")]).alias("feature"),
        F.when(kept, F.col("b.value")).alias("threshold"),
        F.when(kept, F.col("b.gain")).alias("gain"),
        F.when(kept, F.lit(-lr) * F.col("b.gl") / (F.col("b.hl") + F.lit(lam)))
        .otherwise(F.lit(-lr) * F.col("g") / (F.col("h") + F.lit(lam))).alias("left_leaf"),
        F.when(kept, F.lit(-lr) * F.col("b.gr") / (F.col("b.hr") + F.lit(lam))).alias("right_leaf"),
    )


def resume_training(spark: SparkSession, base: str, stop_after: int = 10,
                    params: config.BoostParams = config.BoostParams()) -> DataFrame:
    """Trains, stops after `stop_after` rounds, and resumes to the end.

    A resumed run gives exactly the uninterrupted model, so when no model is
    saved for these inputs yet the run goes to the standard model folder and
    later jobs reuse it; otherwise it trains in a new folder of its own.
    """
    path = model_path(spark, base, params)
    if store.exists(spark, f"{path}/meta.json"):
        path = fresh_path(spark, "resumed-model")
    result = fit_in_runs(spark, base, params, path, [stop_after, None])
    return booster.history_frame(spark, result.history)


def entry_team_leaderboard(spark: SparkSession, base: str, k: int = 32,
                           params: config.BoostParams = config.BoostParams()) -> DataFrame:
    """End to end: prepare, train (or reuse) the model, score 2025 once, credit EPA, rank offenses."""
    model = fit(spark, base, params).model
    plays = tables.scan_seasons(spark, base, config.TEST_SEASONS)
    scored = score_rows(features.prepare_features(plays), model).select("game_id", "play_id", "ep_new")
    epa = attribution.play_epa(plays, scored, config.TEST_SEASON)
    return reports.team_leaderboard(attribution.analyze_competitive(epa), k)
