"""Merging new play deliveries into the stored current play table, as the weekly update does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldvalue import schema
from fieldvalue.plans import quality
from fieldvalue.session import state_path
from fieldvalue.sources import store, tables, versioned
from fieldvalue.sources.splits import write_reports
from fieldvalue.streaming import deliveries

RECORD = "game_id string, loaded_at timestamp, n_plays bigint, n_failed bigint, reasons array<string>"

# The record after all deliveries, whatever the steps in which they were merged.
DELIVERY_RECORD_SQL = f"""
WITH f AS (SELECT game_id, loaded_at, count(*) AS n_failed, list_sort(list_distinct(flatten(list(reasons)))) AS reasons
           FROM ({quality.VALIDATE_PLAYS_SQL}) GROUP BY 1, 2)
SELECT d.game_id, d.loaded_at, d.n_plays, coalesce(f.n_failed, 0) AS n_failed, coalesce(f.reasons, []) AS reasons,
       d.loaded_at = max(d.loaded_at) OVER (PARTITION BY d.game_id) AS is_current
FROM (SELECT game_id, loaded_at, count(DISTINCT play_id) AS n_plays FROM plays GROUP BY 1, 2) d
LEFT JOIN f ON f.game_id = d.game_id AND f.loaded_at = d.loaded_at"""


def _folder(spark: SparkSession, base: str, path: str | None) -> str:
    return path or state_path(spark, "ingest", deliveries.input_key(base))


def recorded(new: DataFrame, failing: DataFrame) -> DataFrame:
    """A row per delivery in `new`: its plays, how many are among the `failing` ones, and for what reasons."""
    failed = failing.groupBy("game_id", "loaded_at").agg(
        F.count("*").alias("n_failed"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"))
    brought = new.groupBy("game_id", "loaded_at").agg(F.count_distinct("play_id").alias("n_plays"))
    return brought.join(failed, ["game_id", "loaded_at"], "left").select(
        "game_id", "loaded_at", "n_plays", F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))


def ingest_play_deliveries(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merges what has not been merged yet and returns the current play table.

    Deliveries are validated first; failing rows are quarantined for review, yet stay in the table,
    as a game without them would be incomplete. The merge replaces whole games. Merged deliveries
    are added to a record, and the seasons they touch are listed for rebuilding. A run that stopped
    before it wrote the record merges the same deliveries again, which changes nothing.
    """
    folder = _folder(spark, base, path)
    failing = quality.quarantine_plays(spark, base)
    sent = tables.read_deliveries(spark, base)
    record = f"{folder}/merged_deliveries"
    known = spark.read.schema(RECORD).parquet(record) if store.exists(spark, record) else spark.createDataFrame([], RECORD)
    new = sent.join(known.select("game_id", "loaded_at"), ["game_id", "loaded_at"], "left_anti").persist()
    try:
        seasons = deliveries.merge_batch(new, f"{folder}/plays", 0)
        if seasons:
            recorded(new, failing).write.mode("append").parquet(record)
        write_reports(folder, {"seasons_to_rebuild": spark.createDataFrame([(s,) for s in seasons], "season int")})
    finally:
        new.unpersist()
    return versioned.read(spark, f"{folder}/plays", schema.PLAYS).select(*schema.CURRENT_COLUMNS)


def delivery_record(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merges what is new and returns the record of all merged deliveries.

    Says of each how many plays it brought, how many of them fail validation and why, and whether no
    later delivery of the game has replaced it.
    """
    ingest_play_deliveries(spark, base, path)
    record = f"{_folder(spark, base, path)}/merged_deliveries"
    rows = spark.read.schema(RECORD).parquet(record) if store.exists(spark, record) else spark.createDataFrame([], RECORD)
    latest = F.max("loaded_at").over(Window.partitionBy("game_id"))
    return rows.withColumn("is_current", F.col("loaded_at") == latest)
