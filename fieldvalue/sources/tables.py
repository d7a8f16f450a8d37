"""Reading the input tables and deriving the current play table.

Plays arrive as whole-game deliveries stamped `loaded_at`. A game may be
re-sent (same stamp, rows repeated) or re-loaded with corrections (later
stamp). The current state of a game is its delivery with the greatest stamp;
plays missing from that delivery are gone.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldvalue import config, schema
from fieldvalue.functions.columns import nan_to_null


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in types:
            problems.append(f"missing column {f.name}")
        elif types[f.name] != f.dataType:
            problems.append(f"{f.name} is {types[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table against its declared schema.

    The stored schema comes from the Parquet footers only; the read itself uses
    the declared schema, so columns resolve by name and types are fixed.
    """
    declared = schema.TABLE_SCHEMAS[name]
    path = table_path(base, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_deliveries(spark: SparkSession, base: str,
                    seasons: Iterable[int] | None = None) -> DataFrame:
    """All delivered play rows, optionally only some seasons (pushed to the scan)."""
    df = read_table(spark, base, "plays")
    if seasons is not None:
        df = df.where(F.col("season").isin(*sorted(set(seasons))))
    return df


def data_key(spark: SparkSession, base: str) -> str:
    """Names the play deliveries in `base`; a new or corrected one changes it."""
    stamps = read_deliveries(spark, base).groupBy("game_id").agg(F.max("loaded_at").alias("at"), F.count("*").alias("n"))
    row = stamps.agg(F.sum("n"), F.sum(F.xxhash64("game_id", "at").cast("decimal(38,0)"))).first()
    return f"{posixpath.normpath(base)}:{row[0]}:{row[1]}"


def current_state(deliveries: DataFrame, stamp_filter: Column | None = None,
                  rows: Callable[[DataFrame], DataFrame] | None = None,
                  keep: Callable[[str], Column] = F.max) -> DataFrame:
    """Per game the rows of its latest delivery (`keep` F.min: the first), exact repeats once, NaN wp as null.

    `rows` may filter the rows of the latest deliveries. Repeats are copies, so filtering
    before they are removed gives the same result, and its conditions reach the Parquet scan.

    The per-game latest stamp is a partial aggregate over two columns, so its
    input is pruned to `game_id, loaded_at` and pre-aggregated before the
    shuffle; adaptive execution broadcasts it when its measured size allows and
    shuffles otherwise. Repeats collapse in a second aggregate that also
    combines map-side, so a heavily repeated row never lands in one task.
    """
    if stamp_filter is not None:
        deliveries = deliveries.where(stamp_filter)
    latest = deliveries.groupBy("game_id").agg(keep("loaded_at").alias("loaded_at"))
    current = deliveries.join(latest, ["game_id", "loaded_at"], "left_semi")
    current = current.withColumn("wp", nan_to_null("wp"))
    if rows is not None:
        current = rows(current)
    return current.dropDuplicates(["game_id", "play_id"])


def current_plays(spark: SparkSession, base: str,
                  seasons: Iterable[int] | None = None) -> DataFrame:
    """The current play table with every delivered column, key first."""
    cur = current_state(read_deliveries(spark, base, seasons))
    return cur.select(*schema.CURRENT_COLUMNS)


def scan_seasons(spark: SparkSession, base: str,
                 seasons: Iterable[int] | None = config.ALL_SEASONS,
                 rows: Callable[[DataFrame], DataFrame] | None = None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Current plays of the listed seasons (None: all), in the column set every job reads, and `extra` ones."""
    cur = current_state(read_deliveries(spark, base, seasons), rows=rows)
    return cur.select(*schema.SCAN_COLUMNS, *extra)


def plays_as_of(spark: SparkSession, base: str,
                as_of: datetime | str = "2025-12-01 00:00:00") -> DataFrame:
    """The play table as it stood at `as_of` (UTC unless it says otherwise): later deliveries are ignored."""
    at = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    at = at if at.tzinfo else at.replace(tzinfo=UTC)
    cur = current_state(read_deliveries(spark, base), F.col("loaded_at") <= F.lit(at))
    return cur.select("game_id", "play_id", "season", "posteam", "play_type",
                      "yards_gained", "epa", "loaded_at")
