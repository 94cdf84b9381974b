"""Document quality learned from preferences.

A Bradley-Terry model gives each document a strength, linear in its features, and says that the better of two wins with
the logistic probability of the difference. It is fitted to pairs of a good and a bad labelled document. What is kept is
then a matter of rank: the threshold is the quantile of strengths that matches the share of bad documents, over all
labelled ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, stored, table
from binlake.llm.labelled import held_out, known_labels, training_texts
from binlake.llm.quality_ledger import measure

#: Labelled documents that the model is fitted to at most, and good documents that each bad one is compared with.
TRAINING_ROWS = 20_000
RIVALS = 20
#: The score from which a document is kept.
KEEP_SCORE = 0.3
FEATURES = (
    "log_words", "word_length", "symbols", "bars", "exclamations", "upper_case", "digits", "punctuation",
    "repeated_windows", "repeated_neighbours", "distinct_words", "repeated_lines",
)
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def features(text: bytes) -> tuple[float, ...]:
    """The values of ``FEATURES``; shares are square roots, which sets few apart from none. All are 0 without words."""
    n_words, chars, symbols, n_lines, dup_lines, repeated = measure(text)
    if not n_words:
        return (0.0,) * len(FEATURES)
    words = text.split()
    count = lambda characters: len(text) - len(text.translate(None, characters))
    shares = (
        symbols / n_words, count(b"|") / n_words, count(b"!") / n_words, len(UPPER.findall(text.decode())) / chars,
        count(b"0123456789") / chars, count(b".,;:?") / n_words, repeated / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words, len(set(words)) / n_words, dup_lines / max(1, n_lines),
    )
    return (float(np.log1p(n_words)), chars / n_words, *(x ** 0.5 for x in shares))


@dataclass(frozen=True)
class Ranking:
    """Strength: weights times features. ``threshold``: the strength from which documents are kept."""

    weights: tuple[float, ...]
    threshold: float

    def strength(self, values: tuple[float, ...]) -> float:
        return float(np.dot(self.weights, values))

    def score(self, values: tuple[float, ...]) -> float:
        margin = self.strength(values) - self.threshold + np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


#: Without both kinds of labels there is nothing to prefer: every document scores one half.
INDIFFERENT = Ranking((0.0,) * len(FEATURES), float(np.log(KEEP_SCORE / (1 - KEEP_SCORE))))


def fit_ranking(values: np.ndarray, good: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> Ranking:
    """Newton's method on the logistic loss of feature differences, with a small penalty on the weights.

    This finds the weights only; the threshold is 0.
    """
    if good.all() or not good.any():
        return INDIFFERENT
    scale = values.std(axis=0)
    scaled = values / np.where(scale > 0, scale, 1)
    draws = np.random.default_rng(0)
    bad = np.repeat(np.flatnonzero(~good), RIVALS)
    wins = scaled[draws.choice(np.flatnonzero(good), len(bad))] - scaled[bad]
    weights = np.zeros(values.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(wins @ weights, -500, 500)))
        slope = wins.T @ lost / len(wins) - penalty * weights
        curve = (wins * (lost * (1 - lost))[:, None]).T @ wins / len(wins) + penalty * np.eye(len(weights))
        weights += (step := np.linalg.solve(curve, slope))
        if np.abs(step).max() < 1e-6:
            break
    return Ranking(tuple(weights / np.where(scale > 0, scale, 1)), 0.0)


def dividing_strength(judged: DataFrame, accuracy: int = 10_000) -> float:
    """The exact quantile of ``strength`` that matches the share of rows whose ``label`` isn't 1; both kinds must occur.

    Approximate quantiles enclose it, and only the few strengths between them are collected.
    """
    rows, bad = judged.agg(F.count("*"), F.count_if(F.col("label") != 1)).first()
    reach = 2 / accuracy
    while True:
        around = [max(0.0, bad / rows - reach), min(1.0, bad / rows + reach)]
        low, high = judged.agg(F.percentile_approx("strength", around, accuracy)).first()[0]
        below = judged.where(F.col("strength") < low).count()
        near = judged.where(F.col("strength").between(low, high)).groupBy("strength").count().toPandas().sort_values("strength")
        ends = below + near["count"].to_numpy().cumsum()
        if below < bad < ends[-1]:
            last_bad, first_kept = near["strength"].to_numpy()[np.searchsorted(ends, [bad - 1, bad], side="right")]
            return float((last_bad + first_kept) / 2)
        reach *= 10


def learn_ranking(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Ranking:
    """Fit the model to a bounded sample of the labelled documents, and take the threshold from all of them."""
    sample = training_texts(docs, labels, "quality", rows)
    columns = ", ".join(f"{f} double" for f in FEATURES)
    make = lambda: lambda texts: ([features(t)] for t in texts)
    found = map_texts(sample, ["label"], "text", columns, make).toPandas()
    ordered = found.sort_values(list(found.columns), ignore_index=True)  # the same pairs are drawn each time
    ranking = fit_ranking(ordered[list(FEATURES)].to_numpy(float), ordered["label"].to_numpy() == 1)
    if ranking is INDIFFERENT:
        return ranking
    measured = lambda: lambda texts: ([(ranking.strength(features(t)),)] for t in texts)
    strengths = map_texts(docs.select(F.col("doc_id").alias("id"), "text"), ["id"], "text", "strength double", measured)
    judged = strengths.join(known_labels(labels, "quality"), "id").select("strength", "label")
    return replace(ranking, threshold=dividing_strength(stored(docs.sparkSession, judged, "labelled-strengths")))


def scored(docs: DataFrame, keep: list[str], ranking: Ranking, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and its ``quality_score`` from 0 to 1. A null text scores like an empty one."""

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        return lambda texts: ([(ranking.score(features(t)),)] for t in texts)

    return map_texts(docs, keep, text, "quality_score double", make)


def well_ranked(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """The rows of ``docs`` that the ranking keeps, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    return scored(rows, ["row"], ranking).where(F.col("quality_score") >= KEEP_SCORE).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of the held-out fifth."""
    docs = table(spark, folder, "documents")
    ranking = learn_ranking(docs, table(spark, folder, "labels"))
    return scored(docs, ["doc_id"], ranking).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
