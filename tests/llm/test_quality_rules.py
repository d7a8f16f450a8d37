"""Quality verdicts: counts against plain Python, the vote model against votes of known accuracy, labels held out."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fieldvalue.llm import quality_rules

SCHEMA = "id string, text string, kept int, n_words string, doc_id long"
PROSE = "The keeper of the house went to town and came back with bread, for it was late. "

# Made-up texts: nulls, empties, odd white space, repeats that overlap, and a very long one.
TEXTS = [None, "", " \t\n", "one two", PROSE * 4, "a b c d e f g h " * 3, "a a a a a a a a a a", "x\n\nx\n x\nx \n\t\ny", "#tag *** $5 <b>|</b>",
         "é ü ß z\x0bq\x0cr\x1cs", " ".join(map(str, range(60_000))) + " 5 6 7 8 9 10 11 12 13", PROSE * 4,
         "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 0 2 3 4 5 6 7 8 9"]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([("x", t, 1, "y", i) for i, t in enumerate(TEXTS)], SCHEMA)
    rows = quality_rules.judge(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [counts(t) for t in TEXTS]
    assert all(not r.kept for r in rows if r.base_failed)


def test_rows_that_repeat_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, PROSE * 3, 1, "y", i) for i in (5, 5, None)], SCHEMA)
    assert sorted(str(r.doc_id) for r in quality_rules.judge(docs).collect()) == ["5", "5", "None"]
    assert quality_rules.judge(docs.limit(0)).collect() == []


def test_vote_model_recovers_how_often_rules_are_right():
    draw, good, on_good, on_bad = random.Random(3), 0.8, (0.98, 0.95, 0.9, 0.97), (0.2, 0.4, 0.3, 0.5)
    seen = Counter()
    for _ in range(60_000):
        chances = on_good if draw.random() < good else on_bad
        seen[tuple(0 if draw.random() < 0.1 else 1 if draw.random() < p else -1 for p in chances)] += 1
    model = quality_rules.fit_votes(sorted(seen.items()), 4)
    for got, want in zip((model.good, *model.on_good, *model.on_bad), (good, *on_good, *on_bad)):
        assert abs(got - want) < 0.03
    # More votes for a text never make it worse.
    assert all(model.log_odds(v) <= model.log_odds((1, *v[1:])) for v in itertools.product((-1, 1), repeat=4))


def test_verdicts_agree_with_labels_they_never_saw(spark, sf01):
    verdicts = quality_rules.quality_verdicts(spark, sf01).filter("not base_failed")
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    kept = {r.quality: r.kept for r in verdicts.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 0.98 and kept[0] <= 0.25
