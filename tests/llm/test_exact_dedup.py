"""Exact deduplication against a brute-force grouping of whole texts."""

from __future__ import annotations

import hashlib
import re

from fieldvalue.llm import exact_dedup

SCHEMA = "doc_id long, text string, keep_id string, text_key int"

# Made-up rows: copies that differ in white space only, nulls, empties and clashing column names.
ROWS = [(7, "a  b\nc", "x", 1), (3, "a b c", "y", 2), (9, "a b c ", None, 3), (4, None, "z", 4), (5, "", "z", 5),
        (6, " ", "z", 6), (8, "a\x0b\x0cb c", "q", None), (10, "A b c", "q", 1), (11, "é é", "q", 1),
        (12, "x" * 300_000, "q", 1), (2, "x" * 300_000, "q", 1), (10, "A b c", "q", 1)]


def expected(rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    out = []
    for (doc_id, *_), text in zip(rows, norm):
        ids = [r[0] for r, t in zip(rows, norm) if t == text]
        out.append((doc_id, min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out)


def test_marks_copies_as_brute_force_does(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(map(tuple, exact_dedup.find_copies(docs).collect())) == expected(ROWS)


def test_keeps_one_whole_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[0] for r in expected(ROWS) if r[3]})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(docs).collect() == []
    assert exact_dedup.drop_copies(docs).collect() == []


def test_directory_splits_only_overfull_buckets(spark):
    crowded = [(i << 44,) for i in range(40)]  # all share their first bits
    spread = [((i << 60) - (1 << 63),) for i in range(1, 8)]
    directory, bits = exact_dedup.bucket_directory(spark.createDataFrame(crowded + spread, "key long"), 10)
    rows = directory.collect()
    assert len({r.slot for r in rows}) == len(rows)
    assert max(r.depth for r in rows) == bits > min(r.depth for r in rows)


def test_entries_lie_in_the_buckets_that_the_directory_names(spark):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "concat('text ', id % 1000) AS text")
    index = exact_dedup.build_index(docs, bucket_entries=50)
    entries = index.entries.collect()
    assert len(entries) == 1000 and {e.group_size for e in entries} == {3} and {e.chain for e in entries} == {1}
    named = index.with_bucket(index.entries.select("key", "bucket"), bucket="named").collect()
    assert len(named) == 1000 and all(r.named == r.bucket for r in named)
    sizes = [sum(e.bucket == b for e in entries) for b in {e.bucket for e in entries}]
    assert len(sizes) > 10 and max(sizes) <= 50
