"""Ordered-window operators over play sequences.

Play-level windows are bounded by one half or one game, so more data means
more groups, not larger ones. The one group that grows with the data, a
defense's season, is handled in two levels (see `lagged_running_mean`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue.session import shared_dir


def backfill_next(df: DataFrame, value: Column, by: Sequence[str], order: str,
                  name: str) -> DataFrame:
    """Nearest non-null `value` at or after each row within its group.

    Written as `last(ignorenulls)` over a descending running frame, which is
    linear, rather than `first(ignorenulls)` to the end of the group, which
    re-scans the rest of the group for every row.
    """
    w = (Window.partitionBy(*by).orderBy(F.col(order).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.last(value, ignorenulls=True).over(w))


def lead_next(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: str,
              prefix: str = "next_") -> DataFrame:
    """The next row's values within the group; nulls are not skipped."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumns({f"{prefix}{c}": F.lead(c).over(w) for c in cols})


def lagged_running_mean(df: DataFrame, value: str, by: Sequence[str], chunk: str,
                        order: str, name: str, among: Column | None = None) -> DataFrame:
    """Mean of `value` over all strictly earlier rows of the group.

    Order is (`chunk`, `order`). Null on a group's first row; a null value
    makes the mean null on every later row of its group. With `among`, only
    rows that meet it count and get a mean; the others stay with a null.

    A group may be very large (one busy club's season), so the running sums
    are built in two levels instead of one window over the whole group:
    sums of earlier rows of the same chunk (one game, bounded) plus a running
    sum over per-chunk totals, which has one row per chunk. Only integer-valued
    sums and counts are carried, so the result does not depend on order of
    addition.
    """
    counted = F.lit(True) if among is None else F.coalesce(among, F.lit(False))
    measures = {
        "_v": F.when(counted, F.col(value).cast("double")),
        "_miss": (counted & F.col(value).isNull()).cast("long"),
        "_one": counted.cast("long"),
    }
    rows = df.withColumns(measures)
    chunk_key = [*by, chunk]
    within = (Window.partitionBy(*chunk_key).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({
        "_in_sum": F.coalesce(F.sum("_v").over(within), F.lit(0.0)),
        "_in_n": F.coalesce(F.sum("_one").over(within), F.lit(0)),
        "_in_miss": F.coalesce(F.sum("_miss").over(within), F.lit(0)),
    })
    totals = df.where(counted).withColumns(measures).groupBy(*chunk_key).agg(
            F.coalesce(F.sum("_v"), F.lit(0.0)).alias("_c_sum"),
            F.sum("_one").alias("_c_n"),
            F.sum("_miss").alias("_c_miss"),
        )
    before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *chunk_key,
        F.coalesce(F.sum("_c_sum").over(before), F.lit(0.0)).alias("_p_sum"),
        F.coalesce(F.sum("_c_n").over(before), F.lit(0)).alias("_p_n"),
        F.coalesce(F.sum("_c_miss").over(before), F.lit(0)).alias("_p_miss"),
    )
    out = rows.join(prior, chunk_key, "left")
    n = F.col("_in_n") + F.coalesce(F.col("_p_n"), F.lit(0))
    miss = F.col("_in_miss") + F.coalesce(F.col("_p_miss"), F.lit(0))
    total = F.col("_in_sum") + F.coalesce(F.col("_p_sum"), F.lit(0.0))
    out = out.withColumn(name, F.when((F.col("_one") == 1) & (n > 0) & (miss == 0), total / n.cast("double")))
    return out.drop("_v", "_miss", "_one", "_in_sum", "_in_n", "_in_miss", "_p_sum", "_p_n", "_p_miss")


def running_totals(df: DataFrame, by: Sequence[str], order: str, columns: Sequence[str],
                   ranges: int = 512) -> DataFrame:
    """Adds `cum_c`, the sum of c up to each row's value of `order`, and `all_c`, the group's sum.

    `order` is a number, different in each row of a group. A group is cut into equal ranges of it,
    so that no task needs a whole group: sums within a range are added to those of earlier ranges.
    The rows are read several times for this, so they are stored once in the shared checkpoint folder.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    span = df.groupBy(*by).agg(F.min(order).alias("_low"), F.max(order).alias("_high"))
    width = F.when(F.col("_high") > F.col("_low"), F.col("_high") - F.col("_low"))
    place = F.floor(F.coalesce((F.col(order) - F.col("_low")) / width, F.lit(0.0)) * (ranges - 1))
    rows = df.join(span, list(by)).withColumn("_range", place).drop("_low", "_high")
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*by, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    totals = totals.select(*by, "_range",
                           *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns],
                           *[F.sum(c).over(whole).alias(f"all_{c}") for c in columns])
    inside = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.join(totals, [*by, "_range"]).withColumns(
        {f"cum_{c}": F.col(f"_before_{c}") + F.sum(c).over(inside) for c in columns})
    return out.drop("_range", *[f"_before_{c}" for c in columns])


def average_rank_desc(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rank largest first; tied values share the mean of their positions.

    Used on small aggregated tables only (one row per club), where a global
    window is cheap.
    """
    w = Window.orderBy(F.col(col).desc_nulls_last())
    ties = Window.partitionBy(col)
    return df.withColumn(
        name,
        F.rank().over(w).cast("double")
        + (F.count(F.lit(1)).over(ties).cast("double") - F.lit(1.0)) / F.lit(2.0),
    )


def play_sequence(plays: DataFrame) -> DataFrame:
    """Play numbers in game order, within halves and within a defense's season.

    The defense number comes from the same two-level scheme as the running
    rate: a play's position within its game plus the plays of earlier games.
    """
    in_game = Window.partitionBy("game_id").orderBy("play_id")
    in_half = Window.partitionBy("game_id", "game_half").orderBy("play_id")
    base = plays.select("season", "game_id", "play_id", "game_half", "defteam").withColumns({
        "seq_in_game": F.row_number().over(in_game),
        "seq_in_half": F.row_number().over(in_half),
    })
    d = base.where(F.col("defteam").isNotNull())
    in_def_game = Window.partitionBy("season", "defteam", "game_id").orderBy("play_id")
    d = d.withColumn("_pos", F.row_number().over(in_def_game))
    per_game = d.groupBy("season", "defteam", "game_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("season", "defteam").orderBy("game_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_game = per_game.select("season", "defteam", "game_id",
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"))
    d = d.join(per_game, ["season", "defteam", "game_id"], "left").select(
        "game_id", "play_id", (F.col("_pos") + F.col("_prior")).cast("int").alias("seq_for_defense"))
    out = base.join(d, ["game_id", "play_id"], "left")
    return out.select("season", "game_id", "play_id", "game_half", "defteam",
                      F.col("seq_in_game").cast("int"), F.col("seq_in_half").cast("int"),
                      "seq_for_defense")
