"""Groups spelling variants: words one letter apart, each tied to the far commoner form it stands for.

One wrong letter leaves one half of a word whole. So every word is looked up twice in an FM-index of
the vocabulary: read from the left with its first half exact, and read from the right with its
second half exact, while the rest may hold one error. An index narrows a range of suffix ranks letter by letter;
words that match are never compared in pairs. Words that share a start (or an end) share an index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import cut, text_or_empty
from fieldvalue.session import ship_library

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words shorter or rarer than this are left out.
MIN_CHARS, MIN_COUNT = 7, 2
#: How many times as frequent the form must be that a word is taken to stand for.
FORM_RATIO = 10
#: Words that one index holds at most, and words looked up at once.
INDEX_WORDS, QUERIES_AT_ONCE = 100_000, 10_000

Range = tuple[np.ndarray, np.ndarray, np.ndarray]  # looked-up word, first suffix rank, end of ranks


class WordIndex:
    """An FM-index over words, each stored backwards with an end mark, so that searches read them forwards."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(w[::-1] + "\0" for w in words).encode("utf-32-le"), np.uint32)
        ends = text == 0
        self.words, self.size = len(words), len(text)
        self.letters = np.unique(text[~ends])
        letter = np.where(ends, 0, np.searchsorted(self.letters, text) + 1)
        # Every end mark has a rank of its own, so no comparison of suffixes goes beyond its word.
        rank = np.where(ends, np.cumsum(ends) - 1, self.words + letter)
        order, reach, longest = np.argsort(rank, kind="stable"), 1, max(map(len, words)) + 1
        while reach < longest:
            ahead = rank[np.minimum(np.arange(self.size) + reach, self.size - 1)]
            key = rank * (self.size + self.words + len(self.letters) + 1) + ahead
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            reach *= 2
        # The letter before each suffix, with the suffix's rank, in order: counts up to any rank by bisection.
        self.before = np.sort(letter[order - 1] * self.size + np.arange(self.size))
        self.owner = (np.cumsum(ends) - ends)[order]

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """This index's codes of code points; a letter that it lacks gets a code that nothing matches."""
        at = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        return np.where(self.letters[at] == letters, at + 1, len(self.letters) + 1)

    def narrow(self, lo: np.ndarray, hi: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after reading one more letter."""
        return (np.searchsorted(self.before, letter * self.size + lo), np.searchsorted(self.before, letter * self.size + hi))

    def read(self, found: Range, letters: np.ndarray) -> Range:
        """`found` after each looked-up word's next letter, without the ranges that end there."""
        query, lo, hi = found
        lo, hi = self.narrow(lo, hi, letters[query])
        left = hi > lo
        return query[left], lo[left], hi[left]

    def whole(self, found: Range) -> tuple[np.ndarray, np.ndarray]:
        """(looked-up word, word of the index) for the ranges that hold a complete word."""
        query, lo, hi = found
        lo, hi = self.narrow(lo, hi, np.zeros(len(lo), np.int64))
        left = hi > lo
        return query[left], self.owner[self.before[lo[left]]]


def _joined(*ranges: Range) -> Range:
    return tuple(np.concatenate(parts) for parts in zip(*ranges))


def one_error(index: WordIndex, letters: np.ndarray, exact: int, backwards: bool) -> tuple[tuple, tuple]:
    """Finds words that differ from the rows of `letters` in one place after the first `exact` letters.

    Gives two (row, word of the index) pairs: with one letter replaced, and with one left out. Of a
    run of equal letters only the first in writing order is left out, which `backwards` says is read last.
    """
    codes, length = index.codes(letters), letters.shape[1]
    rows = np.arange(len(codes))
    same: Range = (rows, np.zeros(len(rows), np.int64), np.full(len(rows), index.words))
    replaced = missing = (rows[:0],) * 3
    for at in range(exact):
        same = index.read(same, codes[:, at])
    for at in range(exact, length):
        query, lo, hi = same
        others = np.arange(1, len(index.letters) + 1)
        new_lo, new_hi = index.narrow(lo[:, None], hi[:, None], others[None, :])
        row, other = np.nonzero((new_hi > new_lo) & (others != codes[query, at][:, None]))
        swapped = query[row], new_lo[row, other], new_hi[row, other]
        neighbour = at + 1 if backwards else at - 1
        first = codes[query, at] != codes[query, neighbour] if 0 <= neighbour < length else np.ones(len(query), bool)
        replaced = _joined(index.read(replaced, codes[:, at]), swapped)
        missing = _joined(index.read(missing, codes[:, at]), (query[first], lo[first], hi[first]))
        same = index.read(same, codes[:, at])
    return index.whole(replaced), index.whole(missing)


def near_words(entries: list[str], queries: list[str], backwards: bool) -> tuple[np.ndarray, ...]:
    """Pairs (query, entry) that differ in one letter, then pairs where the entry lacks one letter of the query.

    Only errors in the half that is read last count: the second one, or the first if `backwards`.
    """
    turned = [w[::-1] for w in entries] if backwards else entries
    index, sizes = WordIndex(turned), np.array([len(q) for q in queries])
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    for length in np.unique(sizes):
        members = np.flatnonzero(sizes == length)
        for start in range(0, len(members), QUERIES_AT_ONCE):
            part = members[start:start + QUERIES_AT_ONCE]
            letters = np.frombuffer("".join(queries[i] for i in part).encode("utf-32-le"), np.uint32).reshape(len(part), -1)
            half = length // 2
            replaced, missing = one_error(index, letters[:, ::-1] if backwards else letters,
                                          length - half if backwards else half, backwards)
            for kept, (row, entry) in zip((found[:2], found[2:]), (replaced, missing)):
                kept[0].append(part[row])
                kept[1].append(entry)
    return tuple(np.concatenate(f) for f in found)


def _best_near(rows: list[tuple[str, int, bool]], backwards: bool) -> pa.RecordBatch:
    """For the words of one index: how many near words each has there, and the most frequent of them."""
    words = sorted({r[0] for r in rows})
    counts = dict((r[0], r[1]) for r in rows)
    n, place = np.array([counts[w] for w in words]), {w: i for i, w in enumerate(words)}
    entries, queries = ([r[0] for r in rows if r[2] is kind] for kind in (True, False))
    at_entry, at_query = (np.array([place[w] for w in side], np.int64) for side in (entries, queries))
    a, b, longer, shorter = near_words(entries, queries, backwards) if entries and queries else (at_entry[:0],) * 4
    word = np.concatenate((at_query[a], at_query[longer], at_entry[shorter]))
    near = np.concatenate((at_entry[b], at_entry[shorter], at_query[longer]))
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    word, first, many = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    return pa.record_batch([pa.array([words[i] for i in word], pa.string()), pa.array(many, pa.int64()),
                            pa.array([words[i] for i in best], pa.string()), pa.array(n[best], pa.int64())],
                           ["word", "n_near", "form", "form_n"])


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Builds an index for each large group, or for several small ones of the same reading direction."""
    rows, group, entries = [], None, 0
    for batch in batches:
        for backwards, key, split, word, n, entry in zip(*(c.to_pylist() for c in batch.columns)):
            now = (backwards, key if split else None)
            if rows and (now != group or entries >= INDEX_WORDS and key != last):
                yield _best_near(rows, group[0])
                rows, entries = [], 0
            rows.append((word, n, entry))
            group, last, entries = now, key, entries + entry
    if rows:
        yield _best_near(rows, group[0])


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the runs of Latin letters in all texts, A-Z lowered, that are long and frequent enough."""
    text = F.translate(text_or_empty(text_col), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))
    return words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _search_groups(words: DataFrame, min_chars: int, index_words: int) -> DataFrame:
    """Each word as an entry and as a query of its groups: words with the same start, and with the same end.

    A group beyond `index_words` is cut into blocks; every block of queries meets every block of entries.
    """
    head, tail = min_chars // 2, min_chars - min_chars // 2
    sides = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", 1, head).alias("part")),
        F.struct(F.lit(True).alias("backwards"), F.right("word", F.lit(tail)).alias("part")))).alias("s")).select("word", "n", "s.*")
    blocks = sides.groupBy("backwards", "part").agg(F.ceil(F.count("*") / index_words).cast("int").alias("blocks"))
    own = sides.join(blocks, ["backwards", "part"]).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    cells = own.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("cell", F.explode(F.array(
        F.struct(F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("entry")),
        F.struct(F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("entry")))))
    return cells.select("backwards", F.concat_ws(" ", "part", "cell.i", "cell.j").alias("key"),
                        (F.col("blocks") > 1).alias("split"), "word", "n", "cell.entry")


def variant_forms(words: DataFrame, min_chars: int = MIN_CHARS, ratio: int = FORM_RATIO, index_words: int = INDEX_WORDS) -> DataFrame:
    """One row per word of `words` (word, n): n, n_near, form, form_n and root.

    Words are near if one inserted, deleted or replaced letter turns one into the other. The form is the most
    frequent near word (of equals the first in code-point order) if it is at least `ratio` times as frequent;
    the root is the last of the chain of forms. `words` holds each word once, none shorter than `min_chars`.
    """
    ship_library(words.sparkSession)
    words = cut(words.select("word", "n"))
    size, most, least = words.agg(F.count("*"), F.max("n"), F.min("n")).first()
    groups = _search_groups(words, min_chars, index_words)
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, 4 * size // index_words)
    found = groups.repartition(tasks, "backwards", "key").sortWithinPartitions("backwards", "split", "key").mapInArrow(
        _near_batches, "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    form_n = -F.col("best.col1")
    tied = cut(words.join(best, "word", "left").withColumn("sure", form_n >= ratio * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("sure"), F.col("best.form")).alias("form"), F.when(F.col("sure"), form_n).alias("form_n")))
    # Counts grow by `ratio` along a chain, which bounds its length; each join doubles the steps taken.
    steps, reach, ahead = 1, 1, (most or 1) // (least or 1)
    while ratio ** steps <= ahead:
        steps += 1
    roots = tied.filter("form is not null").select("word", F.col("form").alias("root"))
    while reach < steps:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = cut(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")))
        reach *= 2
    return tied.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The vocabulary of `docs` with each word's count, near words, form and root.

    Null and empty texts have no words; repeated rows count each time; texts and words may be of any length.
    Other columns are ignored, whatever their names. An empty table gives an empty result.
    """
    return variant_forms(word_counts(docs, text_col))
