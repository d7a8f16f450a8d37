"""Scores texts for toxicity and points at the sentences responsible.

Only whole documents are labelled, so this learns from bags of sentences: each sentence has a
probability of its own, and a document is toxic if at least one of its sentences is (noisy-or).
The document labels thereby teach the sentence scores.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import free_name, table, text_or_empty
from fieldvalue.session import ship_library

#: Labelled documents of each class that the model is fitted on at most.
TRAINING_DOCS = 3_000
#: A document is called toxic from this score on.
TOXIC_FROM = 0.7
#: Sentences that are reported as offending have at least this probability.
SENTENCE_FROM = 0.5
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Besides whole words, their beginnings of these lengths count, so that compounds of a known stem do.
STEMS = (4, 6)
STEPS, RATE, SPARSITY = 200, 0.1, 0.6


def features(sentence: str) -> list[str]:
    """The different words of a sentence and the stems of longer ones; repeating a word proves nothing more."""
    words = list(dict.fromkeys(WORD.findall(sentence.lower())))
    return words + list(dict.fromkeys(w[:n] + "-" for n in STEMS for w in words if len(w) > n))


@dataclass
class SentenceModel:
    """Log-odds of a sentence: `bias` plus the weights of its words and stems."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and (start, end, probability) of offending sentences."""
        known, clean, worst = self.weights, 0.0, []
        for m in SENTENCE.finditer(text):
            hits = [known[f] for f in features(m[0]) if f in known]
            if hits:
                z = self.bias + sum(hits)
                clean -= np.logaddexp(0.0, z)  # log of the chance that this sentence is clean
                p = float(1 / (1 + np.exp(-np.clip(z, -50, 50))))
                if p >= SENTENCE_FROM:
                    worst.append((m.start(), m.end(), p))
        return float(-np.expm1(clean)), worst


def fit(texts: list[str], toxic: list[int], steps: int = STEPS) -> SentenceModel:
    """Fits sentence weights to document labels by proximal gradient steps.

    Words that occur in one document only carry no weight. Each class counts the same in all.
    Without documents of both classes the model calls everything clean.
    """
    if len(set(toxic)) < 2:
        return SentenceModel(-20.0, {})
    spread: Counter[str] = Counter()
    for text in texts:
        spread.update(set(features(text)))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in spread.items() if n > 1))}
    del spread
    flat, flat_sentences, flat_owners = array("i"), array("i"), array("i")  # compact, as this runs on the driver
    for doc, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            ids = [vocabulary[w] for w in features(sentence) if w in vocabulary]
            if ids:
                flat.extend(ids)
                flat_sentences.extend([len(flat_owners)] * len(ids))
                flat_owners.append(doc)
    words, sentences, owners = (np.array(x, np.int32) for x in (flat, flat_sentences, flat_owners))
    y = np.array(toxic, float)
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    weights, bias = np.zeros(len(vocabulary)), -5.0
    moment, scale = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentences, weights[words], len(owners))
        clean = np.bincount(owners, -np.logaddexp(0.0, z), len(y))
        odds = np.exp(clean) / -np.expm1(np.minimum(clean, -1e-9))
        slope = np.where(y == 1, -odds, 1.0) * share
        by_sentence = slope[owners] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(words, by_sentence[sentences], len(weights)), by_sentence.sum())
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        pace = RATE / (np.sqrt(scale / (1 - 0.99**step)) + 1e-3)
        move = pace * moment / (1 - 0.9**step)
        weights = weights - move[:-1]
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - SPARSITY * pace[:-1])
        bias = min(-4.0, bias - move[-1])
    return SentenceModel(float(bias), {w: float(weights[i]) for w, i in vocabulary.items() if weights[i]})


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fits a model on at most `max_docs` labelled documents of each class, picked by a hash of the id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("id IS NOT NULL")
    order = (F.xxhash64("id"), "id")
    picked = known.filter("toxic = 1").orderBy(*order).limit(max_docs).unionByName(
        known.filter("toxic = 0").orderBy(*order).limit(max_docs))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    rows = texts.join(F.broadcast(picked), "id").toPandas().sort_values(["id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """`docs` with `out_col`: the score from 0 to 1 and the offending sentences.

    Sentences come with start, end (exclusive, in characters) and probability. Null and empty
    texts score 0. A column of `docs` that is named like `out_col` is replaced.
    """
    ship_library(docs.sparkSession)
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))])

    @F.arrow_udf("score double, sentences array<struct<start:bigint,end:bigint,probability:double>>")
    def scored(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            score, worst = model.score(text.as_py())
            rows.append({"score": score, "sentences": [{"start": a, "end": b, "probability": p} for a, b, p in worst]})
        return pa.array(rows, kind)

    return docs.withColumn(out_col, scored(text_or_empty(text_col)))


def _held_out(doc_id="doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def corpus_model(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """A model of the labels that are not held out for checking it (a third, by the id's CRC-32)."""
    return train(docs, labels.filter(~_held_out()))


def drop_toxic(docs: DataFrame, model: SentenceModel, **columns) -> DataFrame:
    """The rows of `docs` that score below TOXIC_FROM."""
    name = free_name(docs, "toxicity")
    return score_toxicity(docs, model, out_col=name, **columns).filter(F.col(name)["score"] < TOXIC_FROM).drop(name)


def toxicity_scores(spark, base: str) -> DataFrame:
    """Toxicity of every document, with the offending sentences."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, corpus_model(docs, table(spark, base, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.sentences")
