"""Text quality by weak supervision, in DataFrame expressions throughout.

Each rule looks at one measure of a text and votes good or bad, or abstains. No labels are needed: expectation
maximisation over the counts of vote patterns estimates how often each rule casts each vote on good texts and on
texts with each kind of defect, and Bayes' rule turns a text's votes into the probability that it is good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.sources.store import TableStore

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Rule: a measure and what it is divided by; the vote is good up to the first bound, bad above the second, and
#: between them the rule abstains. Most rules only know a defect when they see one and never vote good.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", None, 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", None, 0.5),
    "repeated_words": ("n_repeat_words", "n_words", None, 0.3),
    "stuttered_words": ("n_stutters", "n_words", None, 0.2),
    "capitals_per_letter": ("n_capitals", "word_chars", None, 0.3),
    "long_words": ("word_chars", "n_words", 9.0, 14.0),
}
VOTES = (-1, 0, 1)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per row. Words are what ASCII white space separates; a NULL text has none.

    ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``. ``n_lines``: lines with
    a word, ``n_dup_lines``: those equal to an earlier one. ``n_repeat_words``: words covered by windows of
    eight words that occur twice or more in the text. ``n_stutters``: words equal to the one before.
    ``n_capitals``: upper-case letters.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    split = docs.select(
        F.col(id_col), text.alias("text"), lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+", -1)).alias("words"))
    counted = split.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split("text", "\\p{Lu}", -1)) - 1).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_stutters"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(WINDOW))))).alias("windows"))
    done = [c for c in counted.columns if c != "windows"]
    # Only texts in which a window repeats have their windows sorted, so that equal ones stand together.
    paired = counted.select(*done, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("pairs"))
    placed = paired.select(*done, F.sort_array(F.transform(
        F.filter("pairs", lambda p, k: (F.get("pairs", k - 1)["h"] == p["h"]) | (F.get("pairs", k + 1)["h"] == p["h"])),
        lambda p: p["i"])).alias("at"))
    covered = F.aggregate(
        F.transform("at", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - x, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return placed.select(*done, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote over the measures: 1 good, -1 bad, 0 where it abstains, as for a text without words."""
    out = {}
    for name, (part, whole, good, bad) in RULES.items():
        share = F.try_divide(part, whole)
        vote = F.when(share > bad, -1)
        out[name] = (vote if good is None else vote.when(share <= good, 1)).otherwise(0)
    return out


@dataclass(frozen=True)
class VoteModel:
    """What texts are like by their rules' votes: good (first), or with the main defect that one rule is about.

    ``share``: the log of each kind's share of all texts. ``accuracy[kind][rule][vote]``: the log of how often the
    rule casts this vote on texts of this kind.
    """

    share: list[float]
    accuracy: list[dict[str, dict[int, float]]]

    def probability(self) -> Column:
        """The probability that a text is good, over its vote columns."""
        likely = []
        for share, accuracy in zip(self.share, self.accuracy):
            total = F.lit(share)
            for rule, log in accuracy.items():
                total = total + F.when(F.col(rule) == 1, log[1]).when(F.col(rule) == -1, log[-1]).otherwise(log[0])
            likely.append(total)
        return 1 / sum((F.exp(x - likely[0]) for x in likely[1:]), F.lit(1.0))


def estimate(voted: DataFrame, rounds: int = 200, smoothing: float = 0.001, trust: float = 0.2) -> VoteModel:
    """Fit the vote model on all rows of ``voted``, from the counts of its vote patterns.

    There are at most 3**6 patterns, whatever the number of rows. The first guess divides a text among the
    defects that rules see in it, and takes one without any for good. ``smoothing`` is added to every count, so
    an empty table gives a model in which votes say nothing. Votes alone can't tell a defect that only one rule
    sees from that rule's mistakes; ``trust`` settles this for the rules, as if each had also found no fault with
    further good texts, this share of all.
    """
    names = list(RULES)
    kinds = range(len(names) + 1)
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    guess = []
    for p, _ in patterns:
        seen = [float(v == -1) for v in p]
        guess.append([0.05, *(0.95 * x / sum(seen) for x in seen)] if any(seen) else [0.999, *(0.001 / len(p) for _ in p)])
    for _ in range(rounds):
        size = [sum(n * g[c] for g, (_, n) in zip(guess, patterns)) for c in kinds]
        share = [math.log((x + smoothing) / (sum(size) + len(kinds) * smoothing)) for x in size]
        accuracy = []
        for c in kinds:
            accuracy.append({})
            for j, name in enumerate(names):
                cast = {v: sum(n * g[c] for g, (p, n) in zip(guess, patterns) if p[j] == v) + smoothing for v in VOTES}
                bad = cast[-1] / (sum(cast.values()) + (0 if c else trust * sum(size)))
                other = (1 - bad) / (cast[0] + cast[1])
                accuracy[c][name] = {-1: math.log(bad), 0: math.log(other * cast[0]), 1: math.log(other * cast[1])}
        again = []
        for p, _ in patterns:
            likely = [share[c] + sum(accuracy[c][name][v] for name, v in zip(names, p)) for c in kinds]
            weight = [math.exp(x - max(likely)) for x in likely]
            again.append([w / sum(weight) for w in weight])
        moved = max((abs(a[0] - b[0]) for a, b in zip(guess, again)), default=0)
        guess = again
        if moved < 1e-6:
            break
    return VoteModel(share, accuracy)


def judge(docs: DataFrame, *, min_words: int = 20, max_repeat_percent: int = 30, threshold: float = 0.5,
          store: TableStore | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, measures, votes, ``quality`` (probability of being good), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them in
    repeated windows. Such texts, empty and NULL ones among them, are never kept; others are if ``quality``
    reaches ``threshold``. Repeated rows are judged alike, NULL ids stay, and other columns are not read.
    """
    store = store or TableStore.for_run(docs.sparkSession)
    voted = store.publish("quality_votes", measures(docs, id_col, text_col).withColumns(votes()))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (voted.withColumn("quality", estimate(voted).probability()).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
