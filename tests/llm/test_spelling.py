"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fieldvalue.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in form.items() if counts[b] >= ratio * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}


def found(df) -> dict[str, tuple]:
    rows = df.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def made_up_words(seed: int) -> dict[str, int]:
    """Made-up words of few letters, many of them one letter apart, with runs of equal letters."""
    draw, counts = random.Random(seed), {}
    for _ in range(250):
        word = "".join(draw.choice("aabcé") for _ in range(draw.choice([7, 8, 9])))
        counts[word] = draw.choice([2, 3, 30, 400])
        at = draw.randrange(len(word))
        for other in (word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "ÿ" + word[at + 1:]):
            if len(other) >= 7:
                counts.setdefault(other, draw.choice([2, 4, 40, 4_000]))
    return counts


@pytest.mark.parametrize("index_words", [100_000, 40])
def test_equals_comparing_all_pairs(spark, index_words):
    counts = made_up_words(index_words)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(spelling.variant_forms(words, index_words=index_words)) == expected(counts)


def test_reads_whole_texts(spark):
    huge = "x" * 3_000
    texts = ["Vocabulary vocabulary, VOCABULARY! " * 10, "vocabulry vocabulry 7vocabulry7", None, "", "short short", "once-only",
             f"{huge} {huge}y {huge} {huge}y", "filler " * 50_000 + "Élevage élevage Élevage", "vocabulry"]
    docs = spark.createDataFrame([(1, t, "w", 5) for t in texts], "doc_id int, text string, word string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert found(spelling.spelling_variants(docs)) == expected({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id int, text string")).collect() == []
