"""What the corpus operators share: table reading, word rules and lineage cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldvalue.session import shared_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Every run of ASCII white space that is not already a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """`df` stored in the shared checkpoint folder, so that later steps reread it there.

    Survives the loss of any executor, unlike cached or locally checkpointed rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def single_spaced(text: Column) -> Column:
    """`text` with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, UNEVEN_SPACE, " ")


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, or a variant of it that no column of `df` has (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
