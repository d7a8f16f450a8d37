"""Judges texts by weak supervision: simple rules vote, and their own agreement says how far to trust each.

Every rule calls a text good or bad, or abstains. Expectation-maximisation over the counts of vote
patterns estimates how often each rule is right on good and on bad texts, without any labels. The
posterior chance that a text is good then decides, so one unreliable rule can't reject a text alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import WORD, cut, free_name, table, text_or_empty

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
#: ASCII white space, as a class for regular expressions.
SPACE = r"[\x20\x09-\x0D]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
#: The commonest words of English, German, French, Spanish, Italian, Portuguese and Dutch prose.
COMMON_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "was",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "den", "von", "mit", "zu",
    "le", "la", "les", "et", "des", "est", "un", "une", "que", "pour", "dans", "du",
    "el", "los", "las", "y", "de", "en", "por", "con", "una", "para", "del", "se",
    "il", "di", "che", "per", "non", "sono", "gli", "o", "os", "um", "uma", "não", "com", "do", "da",
    "het", "een", "van", "niet", "op", "te", "dat", "zijn")
#: Texts shorter than this, or with a larger share of repeated words, fail whatever the rules say.
FEWEST_WORDS, MOST_REPEATED = 20, 0.3
KEEP_FROM = 0.5
ROUNDS = 200


@dataclass(frozen=True)
class Rule:
    """Votes good while `measure` is within `good`, bad outside `fair`, and abstains between and where it is null."""

    name: str
    measure: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (F.when(value.between(*self.good), 1).when(~value.between(*self.fair), -1)
                .otherwise(0).cast("tinyint"))


#: Measures are SQL over the columns that `measured` adds; a null measure abstains.
RULES = (
    Rule("symbols", "n_symbols / n_words", (0, 0.02), (0, 0.1)),
    Rule("letters", "n_letters / word_chars", (0.9, 1), (0.83, 1)),
    Rule("common_words", "if(n_words >= 40, n_common, null)", (3, 1000), (2, 1000)),
    Rule("capitals", "n_capitals / word_chars", (0, 0.15), (0, 0.3)),
    Rule("word_length", "word_chars / n_words", (3, 9), (2, 14)),
    Rule("repeated_words", "if(n_words >= 40, n_repeat_words / n_words, null)", (0, 0.1), (0, 0.25)),
    Rule("repeated_lines", "if(n_lines >= 4, n_dup_lines / n_lines, null)", (0, 0.1), (0, 0.3)),
    Rule("variety", "if(n_words between 40 and 2000, n_distinct / n_words, null)", (0.3, 1), (0.15, 1)),
    Rule("sentences", "if(n_words >= 40, n_stops / n_words, null)", (0.02, 0.25), (0.004, 0.5)),
)


def _without(text: str, characters: str) -> Column:
    """How many characters of `text` are among `characters`."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def window_hashes(words: str) -> Column:
    """A hash of each window of WINDOW_WORDS neighbouring words of the array `words`."""
    return F.expr(f"if(size({words}) < {WINDOW_WORDS}, array(), transform("
                  f"sequence(1, size({words}) - {WINDOW_WORDS - 1}), i -> xxhash64(slice({words}, i, {WINDOW_WORDS}))))")


def repeated_words(hashes: str) -> Column:
    """How many words lie in windows whose hash the array `hashes` holds twice or more.

    Hashes are sorted with their places, so equal ones are neighbours; a text costs n log n.
    """
    def again(entry: Column, i: Column, entries: Column) -> Column:
        return entry["h"].eqNullSafe(F.get(entries, i - 1)["h"]) | entry["h"].eqNullSafe(F.get(entries, i + 1)["h"])

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The sorted array is bound to a name as the only element of an outer array.
    starts = F.flatten(F.transform(F.array(ordered), lambda entries: F.sort_array(F.transform(
        F.filter(entries, lambda entry, i: again(entry, i, entries)), lambda entry: entry["i"]))))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, i: F.struct((done["n"] + i + WINDOW_WORDS - F.greatest(i, done["end"])).alias("n"),
                                 (i + WINDOW_WORDS).alias("end")), lambda done: done["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered).cast("long")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its id (as `id`) and the counts that the rules use."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    split = texts.withColumn("words", F.array_remove(F.split("text", f"{SPACE}+"), "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))).withColumn(
        "hashes", window_hashes("words"))
    return split.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"{SPACE}+", "")).cast("long").alias("word_chars"),
        _without("text", SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("hashes").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(F.regexp_replace("text", r"\P{L}+", "")).alias("n_letters"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, COMMON_WORDS)))).alias("n_common"),
        _without("text", CAPITALS).alias("n_capitals"), _without("text", ".!?").alias("n_stops"))


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and for each rule its chance of voting good on a good and on a bad text."""

    good: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def log_odds(self, votes) -> float:
        odds = math.log(self.good / (1 - self.good))
        for vote, g, b in zip(votes, self.on_good, self.on_bad):
            odds += math.log(g / b) if vote > 0 else math.log((1 - g) / (1 - b)) if vote < 0 else 0.0
        return odds


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rules: int) -> VoteModel:
    """Expectation-maximisation over (votes, count) pairs, until the estimates stand still.

    Starts from rules that seldom speak against a good text and often miss a bad one. Each estimate
    counts one more vote of either kind than seen, so that no chance becomes 0 or 1.
    """
    model = VoteModel(0.8, (0.99,) * rules, (0.7,) * rules)
    for _ in range(ROUNDS):
        good, bad = [1.0, 1.0], [[1.0, 1.0] for _ in range(rules)]
        fine = [[1.0, 1.0] for _ in range(rules)]
        for votes, n in patterns:
            chance = 1 / (1 + math.exp(-model.log_odds(votes)))
            good[0] += n * chance
            good[1] += n * (1 - chance)
            for j, vote in enumerate(votes):
                if vote:
                    fine[j][vote < 0] += n * chance
                    bad[j][vote < 0] += n * (1 - chance)
        after = VoteModel(good[0] / sum(good), tuple(x[0] / sum(x) for x in fine), tuple(x[0] / sum(x) for x in bad))
        moved = max(abs(a - b) for a, b in zip((after.good, *after.on_good, *after.on_bad),
                                               (model.good, *model.on_good, *model.on_bad)))
        model = after
        if moved < 1e-9:
            break
    return model


def good_chance(model: VoteModel, votes: list[str]) -> Column:
    """The posterior chance that a text with the votes in these columns is good."""
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for name, g, b in zip(votes, model.on_good, model.on_bad):
        odds += (F.when(F.col(name) > 0, math.log(g / b)).when(F.col(name) < 0, math.log((1 - g) / (1 - b)))
                 .otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id, counts, base_failed, good_chance, kept and each rule's vote (1, 0, -1).

    Null and empty texts have no words and fail. Texts of any length count whole. Rows that repeat an
    id or a text each get a row and a say in the estimates; an empty table gives an empty result.
    Other columns are ignored, whatever their names.
    """
    names = [f"vote_{rule.name}" for rule in rules]
    counts = cut(measured(docs, id_col, text_col))
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = counts.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        *(F.when(F.col("n_words") > 0, rule.vote()).otherwise(0).alias(name) for rule, name in zip(rules, names)))
    # There are at most three to the power of the rules patterns, however many documents.
    patterns = [(tuple(row[:-1]), row[-1]) for row in voted.groupBy(*names).agg(F.count("*")).collect()]
    model = fit_votes(sorted(patterns), len(rules))
    judged = voted.withColumn("good_chance", good_chance(model, names))
    return judged.select(
        F.col("id").alias(id_col), *judged.columns[1:7], "good_chance",
        (~F.col("base_failed") & (F.col("good_chance") >= KEEP_FROM)).alias("kept"), *names)


def quality_verdicts(spark, base: str) -> DataFrame:
    """Marks every document as good enough to keep or not, with the counts behind the verdict."""
    return judge(table(spark, base, "documents"))
