"""SimHash groups against comparing all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from fieldvalue.llm import simhash
from fieldvalue.llm.graph import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    root = dict(zip(range(len(ids)), range(len(ids))))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[find(i)] = find(j)
    return [min(ids[j] for j in range(len(ids)) if find(j) == find(i)) for i in range(len(ids))]


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one two", "ONE two three four", "é É one\x0btwo"]
    for _ in range(60):
        words = [rng.choice("ab cd ef gh ij kl mn".split()) + str(rng.randrange(60)) for _ in range(rng.choice([5, 80, 400]))]
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", c) for i, p, c in zip(ids, prints, plain_components(ids, prints))}
    assert len({c for _, c in got.values()}) < len(ids) - 20  # some texts do link
    kept = {r.doc_id for r in simhash.drop_near_copies(docs).collect()}
    assert kept == {c for _, c in got.values()}


def test_every_close_pair_shares_a_file():
    rng = np.random.default_rng(1)
    for errors in range(5):
        a = rng.integers(0, 1 << 63, 3000, np.uint64) * np.uint64(2) + rng.integers(0, 2, 3000, np.uint64)
        b = a.copy()
        for row in range(len(a)):
            for bit in rng.choice(64, errors, replace=False):
                b[row] ^= np.uint64(1 << int(bit))
        files = [set(zip(*(x.tolist() for x in simhash.file_keys(p)))) for p in (a, b)]
        assert {i for i, _ in files[0] & files[1]} == set(range(len(a)))


def test_codewords_are_unique_and_close():
    words = np.random.default_rng(3).integers(0, 1 << 23, 5000)
    index, codes = simhash.nearby_codewords(words)
    assert len(set(zip(index.tolist(), codes.tolist()))) == len(index)
    assert np.bitwise_count(words[index] ^ codes).max() == 4 and not simhash._syndrome(codes).any()


def test_odd_tables(spark):
    schema = "doc_id long, text string, fingerprint int, kept_id string"
    assert simhash.near_copies(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, 1, "x"), (1, None, 1, "x"), (None, "a", None, None), (3, "b " * 200_000, 2, "y")]
    docs = spark.createDataFrame(rows, schema)
    assert simhash.near_copies(docs).count() == 4
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(50)) for _ in range(8)]  # made up
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(None, texts[0]), (7, texts[4]), (7, texts[7]), (5, texts[7]), (None, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([*rows[:7], (5, texts[7])], key=str)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(5, i) for i in range(1000, 1500)] + [(5, 5), (7, 8), (8, 7)]
    rng = random.Random(1)
    links = chain + star
    rng.shuffle(links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(101, 401)}, **{i: 5 for i in range(1000, 1500)}, 8: 7}
