"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space has become one
space. The index's directory says which bucket a text belongs to; only texts of one bucket
are compared, and every document finds its entry through the directory again. Copies are
folded per task before any shuffle, so a text that a third of the corpus repeats costs no
more than a rare one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldvalue.llm.common import cut, free_name, single_spaced, table, text_or_empty
from fieldvalue.session import fresh_path

#: Index entries that one bucket may hold before it splits.
BUCKET_ENTRIES = 200_000


def _slot(key, depth: int):
    """The first `depth` bits of a 64-bit key (shifted in two steps: a shift by 64 is none)."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth)


def bucket_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The index's directory (slot, bucket, depth) and its number of address bits.

    The directory doubles until no bucket can be overfull. Slots whose shorter prefix still
    holds few enough entries share that prefix's bucket. An empty `keys` gives no slots.
    """
    bits = max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_entries))) + 2
    counts = keys.groupBy(_slot(F.col("key"), bits).alias("slot")).agg(F.count("*").alias("n"))
    prefixes = counts.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)"))
    fitting = prefixes.groupBy("depth", "bucket").agg(
        F.sum("n").alias("n"), F.collect_list("slot").alias("slots")).filter(
        (F.col("n") <= bucket_entries) | (F.col("depth") == bits))
    directory = fitting.select(F.explode("slots").alias("slot"), "depth", "bucket").groupBy("slot").agg(
        F.min(F.struct("depth", "bucket")).alias("b")).select("slot", "b.bucket", "b.depth")
    return directory, bits


class TextIndex(NamedTuple):
    """Entries of distinct texts, in buckets, and the directory that leads to a key's bucket."""

    entries: DataFrame
    directory: DataFrame
    bits: int

    def with_bucket(self, rows: DataFrame, key: str = "key", bucket: str = "bucket") -> DataFrame:
        """`rows` with the bucket that the directory names for their key.

        The directory has fewer than eight slots for each BUCKET_ENTRIES distinct texts, so it is
        broadcast: a billion texts need 40,000 slots.
        """
        slots = self.directory.select(F.col("slot").alias(f"{key}_slot"), F.col("bucket").alias(bucket))
        return rows.withColumn(f"{key}_slot", _slot(F.col(key), self.bits)).join(F.broadcast(slots), f"{key}_slot").drop(f"{key}_slot")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int = BUCKET_ENTRIES) -> TextIndex:
    """Writes the index of distinct texts to shared files and returns it.

    The directory is laid out from the keys alone. Documents then go to their buckets, where
    equal keys are told apart by comparing whole texts, so a hash collision never merges two of
    them. One entry per distinct text: bucket, key (64-bit hash), chain (place among entries whose
    keys collide), text_sha256, keep_id (smallest id) and group_size.
    """
    text = single_spaced(text_or_empty(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    directory, bits = bucket_directory(cut(rows.select("key").distinct()), bucket_entries)
    index = TextIndex(rows, cut(directory), bits)
    entries = (index.with_bucket(rows).groupBy("bucket", "key", "text")
               .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    owned = cut(entries).repartitionByRange("bucket", "key")  # each task owns a range of keys
    chained = owned.withColumn("chain", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256")))
    path = fresh_path(docs.sparkSession, "exact-index")
    chained.write.parquet(path)
    return index._replace(entries=docs.sparkSession.read.schema(chained.schema).parquet(path))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Null texts count as empty ones; long texts are compared whole. Of equal texts the row with the
    smallest id stays; rows that repeat both id and text are all marked as kept. Where all ids of a
    group are null, keep_id is null. Other columns are ignored; an empty table gives an empty result.
    """
    index = build_index(docs, id_col, text_col)
    text = single_spaced(text_or_empty(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return index.with_bucket(rows).join(index.entries, ["bucket", "key", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, one for each distinct text, with all their columns.

    Rows that repeat both id and text count as copies too, and any one of them stays.
    """
    entries = build_index(docs, id_col, text_col).entries
    key, keep = free_name(docs, "text_key"), free_name(docs, "keep_id")
    kept = entries.select(F.col("keep_id").alias(keep), F.col("text_sha256").alias(key))
    keyed = docs.withColumn(key, F.sha2(single_spaced(text_or_empty(text_col)), 256))
    same = keyed[id_col].eqNullSafe(kept[keep]) & (keyed[key] == kept[key])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, key]).drop(key)


def exact_copies(spark, base: str) -> DataFrame:
    """Marks every document as kept or as a copy of the document that stays."""
    return find_copies(table(spark, base, "documents"))
