"""Scores texts with a class-based language model that is trained on the corpus itself.

Words are put into classes by exchange clustering, Brown's criterion: a word moves to the class
where the chance of the corpus, seen as a chain of classes, grows most. The most frequent words
are moved one after the other. From there on every word that is not rare moves by itself, all of
them at once in each sweep; only rare words share the class of their last two letters. A text's
probability follows from the chance of each class after the one before and of each word in its
class, smoothed with plain word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import cut, table, text_or_empty
from fieldvalue.session import ship_library

#: Words and word endings that are clustered first, and the classes they form.
HEAD_WORDS, ENDINGS, CLASSES, SWEEPS = 512, 512, 64, 4
#: Words with this share of all tokens, and seen this often, have a class of their own choice. The share bounds
#: their number, to two million in a corpus of any size.
OWN_SHARE, OWN_COUNT = 5e-7, 20
CORPUS_SWEEPS = 3
#: Most frequent words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 200_000
#: Weight of the class model against plain word frequencies.
CLASS_WEIGHT = 0.95
BYTES_AT_ONCE = 8_000_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """(ids, words, words per text) of about BYTES_AT_ONCE of text at a time; only A-Z are lowered."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                lists = pc.ascii_split_whitespace(pc.ascii_lower(batch.column(1).slice(a, b - a)))
                words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
                filled = pc.not_equal(words, "")
                yield (batch.column(0).slice(a, b - a), words.filter(filled),
                       np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=b - a))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, _ in _slices(batches):
        counts = pc.value_counts(words)
        yield pa.record_batch([counts.field("values"), counts.field("counts")], ["word", "n"])


def _index(values: pa.Array, known: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, known), -1).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Types:
    """What is clustered: the end of a text (0), other endings (1), words, endings."""

    head: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return 2 + len(self.head) + len(self.endings)

    def chain(self, words: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Types of all words with the end of each text after it, and where these ends are."""
        kind = _index(words, self.head) + 2
        rest = np.flatnonzero(kind == 1)
        kind[rest] = _index(pc.utf8_slice_codeunits(words.take(pa.array(rest)), -2), self.endings) + 2 + len(self.head)
        kind[kind == 1 + len(self.head)] = 1
        if not len(self.head):
            kind[:] = np.maximum(kind, 1)
        ends = np.cumsum(sizes + 1) - 1
        chain = np.zeros(len(kind) + len(sizes), np.int64)
        inside = np.ones(len(chain), bool)
        inside[ends] = False
        chain[inside] = kind
        return chain, ends


def _pair_batches(batches: Iterator[pa.RecordBatch], types: Types) -> Iterator[pa.RecordBatch]:
    """How often each type follows each other one in a partition; a text starts after an end."""
    n = len(types)
    pairs = np.zeros(n * n, np.int64)
    for _, words, sizes in _slices(batches):
        chain, _ = types.chain(words, sizes)
        pairs += np.bincount(np.concatenate(([0], chain[:-1])) * n + chain, minlength=n * n)
    seen = np.flatnonzero(pairs)
    yield pa.record_batch([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each type, from counts of types following each other. Type 0 keeps class 0 to itself."""
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    types, pairs = len(pairs), pairs.astype(float)
    order = [t for t in np.argsort(-pairs.sum(0), kind="stable") if t]
    member = np.zeros((types, classes))
    member[0, 0] = 1
    for i, t in enumerate(order):
        member[t, 1 + i % (classes - 1)] = 1
    table_ = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for t in order:
            old = int(member[t].argmax())
            member[t] = 0
            out, into, own = pairs[t] @ member, pairs[:, t] @ member, pairs[t, t]
            table_[old] -= out
            table_[:, old] -= into
            table_[old, old] -= own
            grown = f(table_ + out) - f(table_), f(table_ + into[:, None]) - f(table_)
            both = np.diag(table_)
            gain = (grown[0].sum(1) - np.diag(grown[0]) + grown[1].sum(0) - np.diag(grown[1])
                    + f(both + out + into + own) - f(both))
            for axis, more in ((1, pairs[t].sum()), (0, pairs[:, t].sum())):
                total = table_.sum(axis)
                gain -= f(total + more) - f(total)
            gain[0] = -np.inf
            new = int(gain.argmax())
            new = new if gain[new] > gain[old] + 1e-6 else old
            member[t, new] = 1
            table_[new] += out
            table_[:, new] += into
            table_[new, new] += own
            moved |= new != old
        if not moved:
            break
    return member.argmax(1)


def _class_pair_batches(batches: Iterator[pa.RecordBatch], types: Types, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each class follows each other one in a partition."""
    pairs = np.zeros(CLASSES * CLASSES, np.int64)
    for _, words, sizes in _slices(batches):
        chain = classes[types.chain(words, sizes)[0]]
        pairs += np.bincount(np.concatenate(([0], chain[:-1])) * CLASSES + chain, minlength=len(pairs))
    seen = np.flatnonzero(pairs)
    yield pa.record_batch([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])


def _neighbour_batches(batches: Iterator[pa.RecordBatch], types: Types, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each type has each class after it (slots from 0) and before it (slots from CLASSES).

    A row holds all slots that a type has in a slice of text, a byte each, and their counts, four bytes each.
    """
    for _, words, sizes in _slices(batches):
        chain, _ = types.chain(words, sizes)
        before = np.concatenate(([0], chain[:-1]))
        keys = np.concatenate((before * 2 * CLASSES + classes[chain], (chain * 2 + 1) * CLASSES + classes[before]))
        keys, n = np.unique(keys[keys >= 2 * CLASSES], return_counts=True)
        kinds, starts = np.unique(keys // (2 * CLASSES), return_index=True)
        edges = np.append(starts, len(keys))
        packed = [pa.Array.from_buffers(pa.binary(), len(kinds), [None, pa.py_buffer((edges * width).astype(np.int32)), pa.py_buffer(data)])
                  for width, data in ((1, (keys % (2 * CLASSES)).astype(np.uint8)), (4, n.astype(np.uint32)))]
        yield pa.record_batch([pa.array(kinds), *packed], ["type", "slots", "n"])


def best_classes(neighbours: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The class in which each type's neighbours are likeliest, all other types staying where they are."""
    logs = np.log(follows + 0.1)
    gain = neighbours[:, :CLASSES] @ logs.T + neighbours[:, CLASSES:] @ logs
    gain -= neighbours[:, :CLASSES].sum(1)[:, None] * np.log(follows.sum(1) + 1)
    gain -= neighbours[:, CLASSES:].sum(1)[:, None] * np.log(follows.sum(0) + 1)
    gain[:, 0] = -np.inf
    return gain.argmax(1)


def _move_batches(batches: Iterator[pa.RecordBatch], follows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """New classes of the types in a partition, which holds all neighbours of each."""
    seen, sums = np.zeros(0, np.int64), np.zeros((0, 2 * CLASSES))
    for batch in batches:
        kinds = np.repeat(batch.column(0).to_numpy(), pc.binary_length(batch.column(1)).to_numpy())
        slots, n = (np.frombuffer(b"".join(c.to_pylist()), kind) for c, kind in zip(batch.columns[1:], (np.uint8, np.uint32)))
        new = np.setdiff1d(kinds, seen)
        if len(new):
            order = np.argsort(np.concatenate((seen, new)), kind="stable")
            seen = np.concatenate((seen, new))[order]
            sums = np.concatenate((sums, np.zeros((len(new), 2 * CLASSES))))[order]
        np.add.at(sums, (np.searchsorted(seen, kinds), slots), n)
    if len(seen):
        yield pa.record_batch([pa.array(seen), pa.array(best_classes(sums, follows))], ["type", "class"])


def _class_pairs(texts: DataFrame, types: Types, classes: np.ndarray) -> np.ndarray:
    found = texts.mapInArrow(lambda b: _class_pair_batches(b, types, classes), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def _fit(follows: np.ndarray) -> float:
    """The log chance of the corpus as a chain of classes, short of what no clustering changes."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum()) for sign, x in ((1, follows), (-1, follows.sum(0)), (-1, follows.sum(1))))


def refine_classes(texts: DataFrame, types: Types, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Better classes of all types, and how often these classes follow each other."""
    follows = _class_pairs(texts, types, classes)
    for _ in range(CORPUS_SWEEPS):
        now, table_ = classes, follows
        moves = texts.mapInArrow(lambda b: _neighbour_batches(b, types, now), "type long, slots binary, n binary").repartition("type").mapInArrow(
            lambda b: _move_batches(b, table_), "type long, class long").toArrow()
        moved = classes.copy()
        moved[moves["type"].to_numpy()] = moves["class"].to_numpy()
        after = _class_pairs(texts, types, moved)
        if _fit(after) <= _fit(follows):
            break
        classes, follows = moved, after
    return classes, follows


@dataclass
class ClassModel:
    """What scoring needs: the held words and their counts, word types, classes and their chances."""

    types: Types
    classes: np.ndarray
    steps: np.ndarray  # log10 of a word's chance after a class, short of log10(its count + 1)
    held: pa.Array
    held_counts: np.ndarray
    train_tokens: int
    vocabulary: int
    train_docs: int


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words above a frequency that no more than HELD_WORDS reach, found without sorting them."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    total, lowest = 0, float("inf")
    for r in levels:
        total += r.words
        if total > HELD_WORDS:
            break
        lowest = r.level
    return counts.filter(level >= lowest)


def train(docs: DataFrame, text_col: str = "text") -> tuple[ClassModel, DataFrame]:
    """A model of all texts of `docs`, and the table of word counts (word, n) behind it."""
    ship_library(docs.sparkSession)
    texts = docs.select(F.lit(0).alias("id"), text_or_empty(text_col).alias("text"))
    counts = cut(texts.mapInArrow(_count_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    train_docs = texts.count()
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = _most_frequent(counts).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    held_words = held["word"].combine_chunks().cast(pa.string())
    head = held_words.slice(0, HEAD_WORDS)
    own_from = max(OWN_COUNT, OWN_SHARE * tokens)
    own = counts.filter(F.col("n") >= own_from).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    own = own if len(own) > len(head) else held.slice(0, len(head))
    own_words = own["word"].combine_chunks().cast(pa.string())
    rare = counts.filter(F.col("n") < own_from).join(
        F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in head.to_pylist()], "word string")), "word", "left_anti")
    endings = rare.groupBy(F.right("word", F.lit(2)).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    top = endings.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    first = Types(head, pa.array([r.ending for r in top], pa.string()))

    size = len(first)
    pairs = np.zeros(size * size, np.int64)
    found = texts.mapInArrow(lambda b: _pair_batches(b, first), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    start = exchange_classes(pairs.reshape(size, size))
    # Words that were not clustered yet start in the class of their ending.
    types = Types(own_words, first.endings)
    begun = start[first.chain(own_words, np.array([len(own_words)]))[0][:-1]]
    classes, follows = refine_classes(texts, types, np.concatenate((start[:2], begun, start[2 + len(head):])))

    # Each class spreads its chance over its words, seen once more than counted, and one unknown word.
    mass = np.concatenate(([0, 0], own["n"].to_numpy() + 1, [r.n + r.words for r in top])).astype(float)
    mass[1] = tokens + words - mass.sum()
    by_class = np.bincount(classes, mass, CLASSES) + 1
    by_class[0] = train_docs + 1
    usual = (follows.sum(0) + 1) / (follows.sum() + CLASSES)
    chance = (follows + 10 * usual) / (follows.sum(1, keepdims=True) + 10)
    vocabulary = words + (train_docs > 0)
    plain = 1 / (tokens + train_docs + vocabulary + 1)
    steps = np.log10(CLASS_WEIGHT * chance / by_class + (1 - CLASS_WEIGHT) * plain)
    return ClassModel(types, classes, steps, held_words, held["n"].to_numpy(), tokens + train_docs, vocabulary, train_docs), counts


def _score_batches(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """Per text: its tokens, the model's steps, what the held words add, and the words not held."""
    for ids, words, sizes in _slices(batches):
        chain, ends = model.types.chain(words, sizes)
        classes = model.classes[chain]
        steps = np.add.reduceat(model.steps[np.concatenate(([0], classes[:-1])), classes], np.concatenate(([0], ends[:-1] + 1)))
        held = _index(words, model.held)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        known = held >= 0
        seen = np.bincount(doc[known], minlength=len(sizes))
        logs = np.bincount(doc[known], np.log10(model.held_counts[held[known]] + 1.0), len(sizes))
        others = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes - seen))), pa.int32()),
                                          words.filter(pa.array(~known)))
        yield pa.record_batch([ids, pa.array(sizes + 1), pa.array(steps), pa.array(seen), pa.array(logs, pa.float64()), others],
                              ["id", "tokens", "steps", "seen", "logs", "others"])


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_tokens, n_known, base_score and score.

    Tokens are the words and one end. Both scores are log10 probabilities: base_score from word
    counts alone, score from the class model. Null and empty texts hold just their end. Rows that
    repeat an id each get a row; an empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    local = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(
        lambda batches: _score_batches(batches, model),
        f"id {kind}, tokens long, steps double, seen long, logs double, others array<string>")
    local = cut(local.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "others", F.transform("others", lambda w: F.xxhash64(w))))
    others = local.select("row", F.explode("others").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    rare = counts.select(F.xxhash64("word").alias("key"), "n")
    joined = others.join(rare, "key").groupBy("row").agg(
        F.sum("times").alias("more_seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_logs"))
    ends = int(model.train_docs > 0)
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(model.train_docs + 1))
    total = float(np.log10(model.train_tokens + model.vocabulary + 1))
    return local.drop("others").join(joined, "row", "left").select(
        F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"),
        (F.col("seen") + F.coalesce("more_seen", F.lit(0)) + ends).alias("n_known"),
        (logs - F.col("tokens") * total).alias("base_score"), (logs + F.col("steps")).alias("score"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def language_model_scores(spark, base: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of those not held out (six in seven)."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    model, counts = train(docs.filter(~_held_out()))
    return score(docs, model, counts).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
