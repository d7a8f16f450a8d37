"""Finds benchmark items that a corpus gives away.

An inverted index of the items, scored by BM25, is searched with every passage of every
document. Scores are divided by what an item scores against itself, so one threshold serves
all. Entries are grouped into blocks that keep, for each word, its largest score in the block.
A block is only scored if these maxima can reach the threshold, so nothing above it is missed.
Hits are then verified: the document must hold most of the item's question and of its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldvalue.llm.common import free_name, table, text_or_empty
from fieldvalue.session import ship_library

#: Words in an index entry at most (longer items get several), and in a passage. Passages start
#: every ENTRY_WORDS words, so each copied entry lies whole in one of them.
ENTRY_WORDS, PASSAGE_WORDS = 32, 64
#: Share of an entry's own score that a passage must reach.
SCORE_FROM = 0.6
#: Shingle length, and the share of an item's shingles that a document must hold.
SHINGLE_WORDS, OVERLAP_FROM = 5, 0.8
BLOCK_ENTRIES, BLOCK_GROUPS = 16, 64
#: Items in one index at most; larger benchmarks are searched index by index in the same pass,
#: with word weights of the whole benchmark, so the split changes no result.
INDEX_ITEMS = 20_000
K1, B = 1.2, 0.75
#: Text bytes that are searched at once, which bounds a task's memory.
BYTES_AT_ONCE = 1_000_000
#: Up to so many bytes, keys are looked up in a dense table instead of sorted.
DENSE_BYTES = 1 << 25
PUNCTUATION = ".,;:!?\"'()[]{}|<>*#%&-"
HIT = "array<struct<item_id:{0},score:double,question_overlap:double,answer_overlap:double>>"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case, without outer punctuation, and the number of words in each text."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = pc.utf8_trim(lists.flatten(), PUNCTUATION)
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(words, "")
    return words.filter(filled), np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))


def question_and_answer(text: str) -> tuple[str, str]:
    """Splits an item before its last line, or else before its last sentence; one part may be all."""
    for pattern in (r"\n(?=[^\n]*\S)", r"(?<=[.?!])\s+(?=\S)"):
        cuts = [m.end() for m in re.finditer(pattern, text.strip())]
        if cuts:
            return text.strip()[:cuts[-1]], text.strip()[cuts[-1]:]
    return text, ""


def _shingles(words: list[str]) -> set[str]:
    """Runs of words without spaces, as copies may be glued to their surroundings; fewer words keep theirs."""
    if len(words) < SHINGLE_WORDS:
        return {f" {' '.join(words)} "} if words else set()
    return {"".join(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges in a flat table: which range, and which position, for each row in them."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which]


def _distinct(keys: np.ndarray, size: int) -> np.ndarray:
    """The sorted different keys, all below `size`."""
    if size > DENSE_BYTES:
        return np.unique(keys)
    seen = np.zeros(size, bool)
    seen[keys] = True
    return np.flatnonzero(seen)


def _sums(keys: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, all below `size`, and the sum of each one's positive values."""
    if 8 * size > DENSE_BYTES:
        different, place = np.unique(keys, return_inverse=True)
        return different, np.bincount(place, values, len(different))
    total = np.bincount(keys, values, size)
    different = np.flatnonzero(total)
    return different, total[different]


def _among(keys: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Which keys, all below `size`, are wanted."""
    if size > DENSE_BYTES:
        return np.isin(keys, wanted)
    marked = np.zeros(size, bool)
    marked[wanted] = True
    return marked[keys]


def item_entries(text: str | None) -> tuple[list[Counter], list[set[str]]]:
    """The word counts of an item's index entries, and the shingles of its question and its answer."""
    split = [words_of(pa.array([part], pa.string()))[0].to_pylist() for part in question_and_answer(text or "")]
    words = split[0] + split[1]  # a short answer is checked together with the words before it
    pieces = max(1, math.ceil(len(words) / ENTRY_WORDS))
    bags = [Counter(words[len(words) * i // pieces:len(words) * (i + 1) // pieces]) for i in range(pieces if words else 0)]
    return bags, [_shingles(split[0]), _shingles(words[-max(SHINGLE_WORDS, len(split[1])):])]


class WordSpread:
    """In how many of a benchmark's entries each word occurs, how many entries there are, and their words."""

    def __init__(self) -> None:
        self.entries, self.words, self.holding = 0, 0, Counter()

    def add(self, items: list[tuple]) -> WordSpread:
        for _, text in items:
            for bag in item_entries(text)[0]:
                self.entries += 1
                self.words += sum(bag.values())
                self.holding.update(bag.keys())
        return self


class ItemIndex:
    """A block-max BM25 index of benchmark items, given as (id, text), which may be a part of those in `spread`."""

    def __init__(self, items: list[tuple], spread: WordSpread | None = None):
        self.ids = [i for i, _ in items]
        spread = spread or WordSpread().add(items)
        entries, self.parts = [], []
        for place, (_, text) in enumerate(items):
            bags, shingles = item_entries(text)
            entries += [(place, bag) for bag in bags]
            self.parts.append(shingles)
        mean = spread.words / max(1, spread.entries)
        scored = []
        for place, bag in entries:
            norm = K1 * (1 - B + B * sum(bag.values()) / mean)
            parts = {w: math.log(1 + (spread.entries - spread.holding[w] + 0.5) / (spread.holding[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                     for w, n in bag.items()}
            total = sum(parts.values())
            scored.append((total, place, {w: v / total for w, v in parts.items()}))
        scored.sort(key=lambda e: e[:2])  # entries of like length share a block, which keeps its maxima low
        self.owner = np.array([place for _, place, _ in scored], np.int64)
        self.blocks = math.ceil(len(scored) / BLOCK_ENTRIES)
        self.words = pa.array(sorted({w for _, bag in entries for w in bag}), pa.string())
        term = {w: i for i, w in enumerate(self.words.to_pylist())}
        postings, maxima = defaultdict(list), defaultdict(dict)
        for e, (_, _, parts) in enumerate(scored):
            for w, v in parts.items():
                postings[term[w]].append((e, v))
                block = maxima[term[w]]
                block[e // BLOCK_ENTRIES] = max(v, block.get(e // BLOCK_ENTRIES, 0.0))
        # Words in many blocks are not listed by block: their maxima over groups of blocks are added up.
        self.group_blocks = math.ceil(self.blocks / BLOCK_GROUPS) or 1
        common = [t for t, block in maxima.items() if len(block) > max(4, self.blocks / 8)]
        self.common = np.full(len(term), -1)
        self.common[common] = np.arange(len(common))
        self.common_score = np.zeros((len(common), BLOCK_GROUPS), np.float32)
        for i, t in enumerate(common):
            for block, v in maxima[t].items():
                self.common_score[i, block // self.group_blocks] = max(v, self.common_score[i, block // self.group_blocks])
        self.entry_at, self.entry, self.entry_score = self._flat(postings, len(term))
        rare = {t: list(block.items()) for t, block in maxima.items() if self.common[t] < 0}
        self.block_at, self.block, self.block_score = self._flat(rare, len(term))

    @staticmethod
    def _flat(rows: dict[int, list], terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.cumsum([0] + [len(rows.get(t, ())) for t in range(terms)])
        flat = [x for t in range(terms) for x in rows.get(t, ())]
        return at, np.array([x[0] for x in flat], np.int64), np.array([x[1] for x in flat], float)

    def search(self, terms: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, entry, score) of all that reach SCORE_FROM; the pairs of term and passage are unique and sorted by passage."""
        count, blocks, entries = int(passage[-1]) + 1 if len(passage) else 0, self.blocks, len(self.owner)
        held = np.zeros((count, len(self.common_score)), np.float32)
        shared = self.common[terms]
        held[passage[shared >= 0], shared[shared >= 0]] = 1
        bound = held @ self.common_score
        which, row = _expand(self.block_at[terms], self.block_at[terms + 1])
        cell, reach = _sums(passage[which] * blocks + self.block[row], self.block_score[row], count * blocks)
        cell = cell[reach + bound[cell // blocks, cell % blocks // self.group_blocks] >= SCORE_FROM - 1e-4]
        everywhere = bound >= SCORE_FROM - 1e-4  # common words alone may suffice there
        wanted = everywhere.any(axis=1)
        wanted[cell // blocks] = True
        keep = wanted[passage]
        terms, passage = terms[keep], passage[keep]
        which, row = _expand(self.entry_at[terms], self.entry_at[terms + 1])
        at, entry = passage[which], self.entry[row]
        block = entry // BLOCK_ENTRIES
        live = everywhere[at, block // self.group_blocks] | _among(at * blocks + block, cell, count * blocks)
        pair, score = _sums((at * entries + entry)[live], self.entry_score[row[live]], count * entries)
        pair, score = pair[score >= SCORE_FROM], score[score >= SCORE_FROM]
        return pair // entries, pair % entries, score

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The verified items of each text."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words, sizes = words_of(texts)
        if not len(words) or not len(self.owner):
            return found
        ids = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        doc = np.repeat(np.arange(len(sizes)), sizes)
        steps = np.maximum(1, -(-(sizes - ENTRY_WORDS) // ENTRY_WORDS))  # passages of each text
        first = np.cumsum(steps) - steps
        step = (np.arange(len(ids)) - starts[doc]) // ENTRY_WORDS
        known = ids >= 0
        pairs = [((first[doc] + step - back) * len(self.words) + ids)[known & (step >= back) & (step - back < steps[doc])]
                 for back in range(PASSAGE_WORDS // ENTRY_WORDS)]
        pairs = _distinct(np.concatenate(pairs), int(steps.sum()) * len(self.words))
        passage, entry, score = self.search(pairs % len(self.words), pairs // len(self.words))
        best: dict[tuple[int, int], float] = {}
        for d, item, s in zip(np.searchsorted(first, passage, "right") - 1, self.owner[entry], score):
            best[int(d), int(item)] = max(float(s), best.get((int(d), int(item)), 0.0))
        held: tuple[int, str] = (-1, "")  # of the document at hand, all words with and without spaces
        for (d, item), s in sorted(best.items()):
            if held[0] != d:
                own = words[int(starts[d]):int(starts[d] + sizes[d])].to_pylist()
                held = d, f" {' '.join(own)} {''.join(own)}"
            share = [sum(x in held[1] for x in part) / len(part) if part else 1.0 for part in self.parts[item]]
            if min(share) >= OVERLAP_FROM:
                found[d].append({"item_id": self.ids[item], "score": s, "question_overlap": share[0], "answer_overlap": share[1]})
        return found


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _searcher(index, id_type: DataType):
    hits = pa.list_(pa.struct([("item_id", to_arrow_type(id_type)), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    @F.arrow_udf(HIT.format(id_type.simpleString()))
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([hit for part in _slices(texts) for hit in index.value.find(part)], hits)

    return leaks.asNondeterministic()  # else a filter on the result would search every text twice


def find_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "item_id",
               item_text_col: str = "text", out_col: str = "leaks") -> DataFrame:
    """`docs` with `out_col`: the items each text gives away, with score and overlaps, by item.

    A column of that name is replaced. Texts of any length are searched whole.

    Items without words, null ones included, match nothing; nor do texts without words. Repeated
    items are reported once. The items are read in parts of about INDEX_ITEMS, each indexed
    and broadcast on its own.
    """
    ship_library(docs.sparkSession)
    distinct = items.select(F.col(id_col).alias("id"), text_or_empty(item_text_col).alias("text")).filter(
        F.trim("text") != "").distinct()
    id_type = distinct.schema["id"].dataType
    parts = max(1, math.ceil(distinct.count() / INDEX_ITEMS))

    def part_items(part: int) -> list[tuple]:
        rows = distinct.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0], r[1]))

    spread = WordSpread()
    for part in range(parts):
        spread.add(part_items(part))
    found = []
    for part in range(parts):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(part_items(part), spread))
        found.append(_searcher(index, id_type)(text_or_empty(text_col)))
    return docs.withColumn(out_col, F.array_sort(F.concat(*found)))


def drop_leaks(docs: DataFrame, items: DataFrame, **columns) -> DataFrame:
    """The rows of `docs` that give no item away."""
    name = free_name(docs, "leaks")
    return find_leaks(docs, items, out_col=name, **columns).filter(F.size(name) == 0).drop(name)


def benchmark_leaks(spark, base: str) -> DataFrame:
    """Each document and benchmark item that it gives away, with the scores behind that."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, base, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
