"""Ingest: merging deliveries as they come gives the table that one merge of all gives."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_spark, sort_key
from fieldvalue.plans import ingest, preparation
from fieldvalue.schema import CURRENT_COLUMNS, PLAYS
from fieldvalue.sources import tables


def table_rows(df):
    return sorted(rows_of_spark(df), key=sort_key)


def test_merging_in_steps_equals_one_merge(spark, sf001, tmp_path):
    source, folder = str(tmp_path / "in"), str(tmp_path / "state")
    copy_tables(sf001, source)
    plays = spark.read.parquet(f"{sf001}/plays.parquet")
    stamp = plays.selectExpr("percentile_approx(unix_micros(loaded_at), 0.6)").first()[0]
    plays.where(f"unix_micros(loaded_at) > {stamp}").write.parquet(f"{source}/plays.parquet")
    ingest.ingest_play_deliveries(spark, source, folder)
    plays.where(f"unix_micros(loaded_at) <= {stamp}").write.mode("append").parquet(f"{source}/plays.parquet")
    merged = ingest.ingest_play_deliveries(spark, source, folder)
    assert table_rows(merged) == table_rows(preparation.ingest_play_deliveries(spark, sf001))
    assert spark.read.parquet(f"{folder}/merged_deliveries").count() == plays.select("game_id", "loaded_at").distinct().count()
    assert spark.read.parquet(f"{folder}/seasons_to_rebuild").count() > 0
    ingest.ingest_play_deliveries(spark, source, folder)
    assert spark.read.parquet(f"{folder}/seasons_to_rebuild").count() == 0


def copy_tables(base, source, names=("games", "teams")):
    os.makedirs(source)
    for name in names:
        shutil.copy(f"{base}/{name}.parquet", source)


def test_record_extends_with_each_merge(spark, odd, tmp_path):
    source, folder = str(tmp_path / "in"), str(tmp_path / "state")
    copy_tables(odd, source)
    plays = spark.read.parquet(f"{odd}/plays.parquet")
    early = F.xxhash64("game_id", "loaded_at") % 2 == 0
    plays.where(early).write.parquet(f"{source}/plays.parquet")
    first = ingest.delivery_record(spark, source, folder).collect()
    plays.where(~early).write.mode("append").parquet(f"{source}/plays.parquet")
    record = ingest.delivery_record(spark, source, folder)
    assert_same_rows(record, duck(odd), ingest.DELIVERY_RECORD_SQL)
    saved = spark.read.parquet(f"{folder}/merged_deliveries")
    assert saved.count() == record.count() > len(first)
    rebuilt = {r.season for r in spark.read.parquet(f"{folder}/seasons_to_rebuild").collect()}
    assert rebuilt >= {r.season for r in plays.where(~early).select("season").distinct().collect()}
