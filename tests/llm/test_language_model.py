"""Language-model scores: exact base scores, probabilities that add up, and a gain on unseen texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldvalue.llm import language_model as lm


def corpus(n, seed=1):
    """Made-up sentences of two languages, so that the class of a word tells much about the next."""
    rng = random.Random(seed)
    tongues = [[f"{a}{rng.randrange(300)}{end}" for a in "pa to ri".split() for _ in range(200)] for end in ("us", "oń")]
    return [(i, " ".join(rng.choice(t) if rng.random() < 0.7 else t[rng.randrange(20)] for _ in range(rng.randrange(0, 60))).title())
            for i, t in ((i, rng.choice(tongues)) for i in range(n))]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("held", [5, 200_000])
def test_base_scores_are_exact_and_classes_help(spark, monkeypatch, held):
    monkeypatch.setattr(lm, "HELD_WORDS", held)
    monkeypatch.setattr(lm, "HEAD_WORDS", min(held, 50))
    rows = corpus(400) + [(900, None), (901, ""), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, counts = lm.train(docs.filter("doc_id < 300"))
    c = Counter(w for i, t in rows if i < 300 for w in words(t))
    assert (model.train_tokens, model.vocabulary) == (c.total(), len(c))
    got = lm.score(docs, model, counts).collect()
    assert len(got) == len(rows)
    texts, gain = dict(rows), 0.0
    for r in got:
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(c[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (c.total() + len(c) + 1)) for w in own))
        assert r.score < 0
        gain += (r.score - r.base_score) * (r.doc_id >= 300)
    assert gain > 0


def test_chances_add_up_to_one(spark):
    docs = spark.createDataFrame(corpus(100), "doc_id long, text string")
    model, counts = lm.train(docs)
    seen = {r.word: r.n for r in counts.collect()}
    kinds = model.classes[model.types.chain(pa.array(list(seen)), np.array([len(seen)]))[0]]
    for before in range(3):
        total = sum((n + 1) * 10 ** model.steps[before, k] for n, k in zip([*seen.values(), 100], kinds))
        unknown = sum(10 ** model.steps[before, k] for k in range(1, lm.CLASSES))
        assert total < 1 + 1e-9 and total + unknown > 0.99


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(1)
    kind = np.array([0] + [1 + i % 2 for i in range(40)])
    pairs = np.where(kind[:, None] != kind[None, :], rng.poisson(20, (41, 41)), 0)
    classes = lm.exchange_classes(pairs, classes=3)
    assert classes[0] == 0 and len(set(classes[1::2])) == len(set(classes[2::2])) == 1 and classes[1] != classes[2]


def test_words_beyond_the_most_frequent_choose_their_class(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD_WORDS", 40)
    rng = random.Random(3)  # made-up words of one ending; those with a and those with b take turns
    texts = [" ".join(f"{'ab'[i % 2]}{int(100 * rng.random() ** 1.2)}xx" for i in range(100)) for _ in range(300)]
    model, _ = lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    names = [f"{kind}{i}xx" for kind in "ab" for i in range(95)]
    classes = model.classes[model.types.chain(pa.array(names), np.array([len(names)]))[0]]
    assert not set(classes[:95]) & set(classes[95:190])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model, counts = lm.train(docs.limit(0))
    r = lm.score(docs, model, counts).first()
    assert (r.n_tokens, r.n_known, r.base_score) == (3, 0, 0.0) and r.score <= 0
    assert lm.score(docs.limit(0), model, counts).collect() == []
