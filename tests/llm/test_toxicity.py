"""Toxicity: learns sentence scores from document labels and finds the sentences. All texts are made up."""

from __future__ import annotations

import random

from fieldvalue.llm import toxicity

BAD = ["rotten", "vile", "nasty"]


def corpus(n, seed):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "lo mi ra tu be ka".split() for b in "n st rel mo gan".split()]
    docs = []
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=rng.randrange(3, 12))) for _ in range(rng.randrange(1, 12))]
        toxic = rng.random() < 0.2
        for _ in range(rng.randrange(2, 5) * toxic):
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(BAD)
        docs.append((i, ". ".join(sentences) + ".", int(toxic)))
    return docs


def test_held_out_accuracy_and_sentences(spark):
    rows = spark.createDataFrame(corpus(1500, 1), "doc_id long, text string, toxic int")
    model = toxicity.train(rows.filter("doc_id < 1000").select("doc_id", "text"), rows.filter("doc_id < 1000").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(rows.filter("doc_id >= 1000"), model).collect()
    right = sum((r.toxicity.score >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in held)
    assert right >= 0.97 * len(held)
    for r in held:
        for s in r.toxicity.sentences:
            assert any(w in r.text[s.start:s.end] for w in BAD)
    assert sum(bool(r.toxicity.sentences) for r in held) >= 0.9 * sum(r.toxic for r in held)


def test_odd_tables(spark):
    schema = "doc_id long, text string, toxicity string"
    rows = [(1, None, "kept"), (2, "", "kept"), (None, "vile " * 100_000, None), (3, "vile", "kept"), (3, "vile", "kept")]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(1, 0, 1), (3, 0, 0), (3, 1, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels)
    out = toxicity.drop_toxic(docs, toxicity.SentenceModel(-5.0, {"vile": 9.0}))
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [1, 2]
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
    assert toxicity.train(docs.limit(0), labels).weights == {}
