"""Benchmark leaks against scoring every passage with every item, on made-up items and texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fieldvalue.llm import decontamination as dc


def sentence(rng, n):
    return " ".join(rng.choice("a b c d e f g h".split()) if rng.random() < 0.5 else f"w{rng.randrange(400)}" for _ in range(n)) + "."


def make(seed=1):
    rng = random.Random(seed)
    items = [(i, f"{sentence(rng, rng.randrange(4, 60))}\n{sentence(rng, rng.randrange(1, 20))}") for i in range(120)]
    texts, planted = [], set()
    for d in range(300):
        text = [sentence(rng, rng.randrange(1, 30)) for _ in range(rng.randrange(1, 20))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            item = rng.choice(items)
            words = item[1].split(" ")
            if len(words) > 40:
                words[3] = "changed"
            text.insert(rng.randrange(len(text) + 1), " ".join(words).upper())
            planted.add((d, item[0]))
        texts.append(" ".join(text))
    return items, texts, planted


def test_finds_planted_items_only(spark):
    items, texts, planted = make()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dc.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, leak.item_id) for r in found for leak in r.leaks} == planted


@pytest.mark.parametrize("dense", [0, 1 << 25])
def test_block_bounds_lose_nothing(monkeypatch, dense):
    monkeypatch.setattr(dc, "DENSE_BYTES", dense)
    items, texts, _ = make(2)
    index = dc.ItemIndex(items)
    words, _ = dc.words_of(pa.array(texts))
    rng = np.random.default_rng(0)
    terms = [np.unique(rng.integers(0, len(index.words), 40)) for _ in range(50)]
    for e in range(0, len(index.owner), 7):  # passages that hold about six tenths of an entry
        own = np.flatnonzero([e in index.entry[a:b] for a, b in zip(index.entry_at, index.entry_at[1:])])
        terms += [np.unique(np.concatenate([own[rng.random(len(own)) < 0.7], terms[0][:10]])) for _ in range(5)]
    passage = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    got = set(zip(*(x.tolist() for x in index.search(np.concatenate(terms), passage)[:2])))
    want = set()
    for p, own in enumerate(terms):
        score = np.zeros(len(index.owner))
        for t in own:
            rows = slice(index.entry_at[t], index.entry_at[t + 1])
            score[index.entry[rows]] += index.entry_score[rows]
        want |= {(p, int(e)) for e in np.flatnonzero(score >= dc.SCORE_FROM)}
    assert got == want and want


def test_odd_tables_and_split_indexes(spark, monkeypatch):
    monkeypatch.setattr(dc, "INDEX_ITEMS", 40)
    items, texts, planted = make(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(900, None, None), (901, "", "y"), (901, "", "y")],
                                 "doc_id long, text string, leaks string")
    bench = spark.createDataFrame(items + items[:5] + [(500, None), (None, " "), (501, "...")], "item_id long, text string")
    kept = dc.drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*range(300), 900, 901} - {d for d, _ in planted}) + [901]
    assert dc.drop_leaks(docs, bench.limit(0)).count() == docs.count()
    assert dc.drop_leaks(docs.limit(0), bench).count() == 0


def test_splitting_the_index_changes_no_score(spark, monkeypatch):
    items, texts, _ = make(4)
    docs = spark.createDataFrame([*enumerate(texts), (900, " ".join(texts) * 5)], "doc_id long, text string")  # and a very long one
    bench = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return {(r.doc_id, x.item_id): round(x.score, 9) for r in dc.find_leaks(docs, bench).collect() for x in r.leaks}

    whole = found()
    monkeypatch.setattr(dc, "INDEX_ITEMS", 25)
    assert found() == whole and whole
