"""Renders conversations as chat training examples, once from each participant's side.

For every participant, the dialogue is written with that speaker as the assistant and all others
as named users. Only the speaker's own messages are marked to be learned. Offsets are running sums
over a dialogue's messages, so time and output grow with its length, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue.llm.common import table

#: A message is START, its role line, its text and END. Texts can't contain either marker.
START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def _clean(text: Column) -> Column:
    """Text whose markers are broken by a space, so that no message can imitate another."""
    return F.regexp_replace(text, r"<\|", "< |")


def perspectives(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation and participant: conv_id, speaker, text, learned, n_turns.

    `text` is the whole conversation from the speaker's side, and `learned` the character ranges to train
    on, end markers included. System messages stay what they are and have no perspective of their own. A
    null or blank role is called "unknown", white space in names becomes an underscore, and a null text is
    empty. Repeated rows count once; different messages of the same turn follow each other by role and
    text. Turns without a number come last. Messages may be of any length; other columns are ignored,
    whatever their names. An empty table gives an empty result.
    """
    role = F.regexp_replace(F.trim(F.coalesce(F.col(role_col).cast("string"), F.lit(""))), r"\s+", "_")
    rows = conversations.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.when(role == "", "unknown").otherwise(_clean(role)).alias("role"),
        _clean(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text")).distinct()
    speakers = rows.filter(F.col("role") != SYSTEM).select(F.col("conv_id").alias("speaks_in"), F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    head = F.when(own, "assistant").when(F.col("role") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), "role"))
    sides = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("speaks_in"))).withColumn(
        "message", F.concat(F.lit(START), head, F.lit("\n"), "text", F.lit(END)))
    order = Window.partitionBy("conv_id", "speaker").orderBy(F.asc_nulls_last("turn"), "role", "text")
    end = F.sum(F.length("message")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    placed = sides.withColumn("end", end).withColumn("start", F.when(own, F.col("end") - F.length("text") - len(END)))
    told = placed.groupBy("conv_id", "speaker").agg(F.sort_array(F.collect_list(F.struct("end", "start", "message"))).alias("told"))
    learned = F.filter("told", lambda m: m["start"].isNotNull())
    return told.select(F.col("conv_id").alias(id_col), "speaker", F.array_join("told.message", "").alias("text"),
                       F.transform(learned, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias("learned"),
                       F.size("told").alias("n_turns"))


def conversation_perspectives(spark, base: str) -> DataFrame:
    """All conversations as chat training examples, from each participant's side."""
    return perspectives(table(spark, base, "conversations"))
