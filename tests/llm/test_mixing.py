"""Mixing: targets against step-by-step resharing, exact quotas, and takes near the targets."""

from __future__ import annotations

import collections
import random
import re

import pytest

from fieldvalue.llm import mixing


def reshared(sizes: dict, weights, share, cap):
    """Targets by dealing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-9 and open_:
        unit, left = left / sum(w[s] for s in open_), 0.0
        for s in list(open_):
            targets[s] += unit * w[s]
            if targets[s] >= cap * sizes[s]:
                left += targets[s] - cap * sizes[s]
                targets[s] = cap * sizes[s]
                open_.discard(s)
    return targets


def corpus(rng, n, sources):
    return [(i, " ".join(["w"] * min(400, int(rng.paretovariate(1.1) * 5))),
             rng.choice(sources)) for i in range(n)]


@pytest.mark.parametrize("sources", [["a", "b", None], ["b", "b", "b", "é", "Z", "a", None, ""]])
def test_takes_come_near_reshared_targets(spark, sources):
    rows = corpus(random.Random(3), 3000, sources)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.draw(docs, (5, 2, 1), 1.5, 2.0).collect()
    assert len(out) == len(rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in out:
        assert r.mix.size == len(re.findall(r"\S+", r.text)) and len(r.mix.draws) <= 2
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * len(r.mix.draws)
    for s, target in reshared(sizes, (5, 2, 1), 1.5, 2.0).items():
        got = next(r.mix for r in out if r.source == s)
        assert got.source_size == sizes[s] and got.target == pytest.approx(target)
        assert abs(taken[s] - target) <= max(5, target / 1000)


def test_mix_repeats_rows_and_reruns_agree(spark):
    docs = spark.createDataFrame(corpus(random.Random(4), 500, ["a", "b"]), "doc_id long, text string, source string")
    first, again = (mixing.mix(docs.repartition(n), {"a": 1.0, "b": 3.0}, share=1.2).collect() for n in (1, 7))
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert first[0].asDict().keys() == {"doc_id", "text", "source", "mix_shard", "mix_place"}


def test_quotas_add_up_and_follow_the_distribution(spark):
    one = spark.createDataFrame([([3000, 40, 0, 7],)], "quotas array<long>")
    rows = mixing.shard_quotas(one, 13, 1).collect()
    assert sorted(r["first"] for r in rows) == list(range(13))
    assert [sum(c) for c in zip(*(r.quotas for r in rows))] == [3000, 40, 0, 7]
    assert max(sum(r.quotas) for r in rows) - min(sum(r.quotas) for r in rows) <= 4
    many = spark.range(4000).selectExpr("id", "rand(7) u")
    from pyspark.sql import functions as F
    k = mixing.hypergeometric(F.lit(50), F.lit(20), F.lit(10), F.col("u"))
    mean, var, low, high = many.select(k.alias("k")).agg(F.avg("k"), F.variance("k"), F.min("k"), F.max("k")).first()
    assert mean == pytest.approx(4, abs=0.12) and var == pytest.approx(10 * .4 * .6 * 40 / 49, rel=0.1) and 0 <= low < high <= 10


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string, mix_key int, block string"
    assert mixing.draw(spark.createDataFrame([], schema), (5, 2, 1)).collect() == []
    rows = [(1, None, None, 1, "x"), (2, "", None, 1, "x"), (None, "a b", "s", None, None), (2, "a", "s", 1, "x"), (2, "a", "s", 1, "x")]
    out = mixing.draw(spark.createDataFrame(rows, schema), (5, 2, 1), 1.5).collect()
    assert len(out) == 5 and out[0].asDict().keys() == {"doc_id", "text", "source", "mix_key", "block", "mix"}
    assert all(r.mix.size * len(r.mix.draws) <= 2 * r.mix.size for r in out)
    assert mixing.mix(spark.createDataFrame(rows[:2], schema), (5, 2, 1)).count() >= 0


def test_large_shards_lie_in_pieces_that_are_runs_of_places(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    monkeypatch.setattr(mixing, "MAX_SHARDS", 3)
    docs = spark.createDataFrame([(i, "w " * 10, "s") for i in range(1500)] + [(-1, "w " * 100_000, None)], "doc_id long, text string, source string")
    draws = [d for r in mixing.draw(docs, {"s": 1.0}, share=0.1).collect() for d in r.mix.draws]
    pieces = collections.defaultdict(list)
    for d in draws:
        pieces[d.shard, d.piece].append(d.place)
    assert len(draws) >= 1000 and {s for s, _ in pieces} == {0, 1, 2} and max(p for _, p in pieces) >= 5
    runs = sorted((s, min(places), max(places), p) for (s, p), places in pieces.items())
    assert all(a[2] < b[1] and a[3] < b[3] for a, b in zip(runs, runs[1:]) if a[0] == b[0])
    assert max(map(len, pieces.values())) < 5 * len(draws) / len(pieces)
