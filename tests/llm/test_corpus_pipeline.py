"""The whole corpus pipeline on a small made-up corpus whose right outcome is known."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "r", "st", "lm") for c in ("a", "en", "ig", "os")]


def prose(seed: int, n: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_keeps_one_of_each_clean_text_and_nothing_else(spark, tmp_path):
    """Made-up texts: 150 clean and 150 abusive ones with labels, then copies, near copies, a leaked item and odd rows."""
    clean = {i: prose(i) for i in range(150)}
    toxic = {i: f"{prose(i, 60)} you stupid worthless idiot {prose(-i, 60)}" for i in range(150, 300)}
    copies = {300: clean[0].replace(" ", "  "), 301: clean[0], 302: clean[1]}
    near = {310: prose(2, 3000), 311: prose(2, 3000) + " kana"}
    item = prose(999, 40)
    leaks = {320: f"{prose(320, 50)} {item} {prose(321, 50)}"}
    odd = {330: None, 331: "", 332: " \n"}
    texts = clean | toxic | copies | near | leaks | odd
    docs = [(i, t, "en", None if i % 50 == 7 else f"src{i % 3}", len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int, keep_id string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert name == "mixing" or out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["toxicity"].isdisjoint(toxic) and kept["toxicity"] == set(texts) - set(toxic)
    assert kept["toxicity"] - kept["exact_dedup"] == {300, 301, 302, 331}  # null and empty are the same text
    assert len(kept["near_dedup"] & set(near)) == 1 and kept["near_dedup"] >= set(clean)
    assert kept["near_dedup"] - kept["decontamination"] == {320}
    assert kept["mixing"] <= kept["decontamination"]

    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(str, whole.collect())) == sorted(map(str, docs.collect())) != []
