"""Quality rules as a ledger: every rule is judged once for every document, and policies choose among the verdicts.

A ledger row holds a document's measurements and ``failures``, one bit for each rule it fails. A policy is a bit mask,
so a new version, or the effect of leaving out a rule, needs no further look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, table

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"

#: What fails a document, in the order of the bits. New rules go to the end; a rule never changes its bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 10 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}

#: The rules that each version of the policy applies. Versions are kept, so that earlier decisions can be repeated.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "2024-03": ("too_few_words", "repeated_windows", "symbols", "repeated_lines", "word_length"),
}
CURRENT = "2024-03"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more in the text, the first included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = codes[:-1] * len(numbers) + codes[1:]
    if len(numbers) > 1 << 20:  # the product of three would overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + codes[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    found = np.isin(windows, again)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : k + len(found)] |= found
    return int(inside.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a UTF-8 text. Words lie between ASCII white space."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words), len(joined.decode()), len(joined) - len(joined.translate(None, b"#*$%&|<>")),
        len(lines), len(lines) - len(set(lines)), repeated_words(words),
    )


def mask(rules: Iterable[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def failure_bits() -> F.Column:
    """Failed rules as bits, from the measurements."""
    return sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0)).cast("bigint")


def ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, its measurements and ``failures``.

    A null text has no words, like an empty one, and fails ``too_few_words``. Repeated rows and rows without an id are
    judged like any other; columns not named in ``keep`` are ignored.
    """

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        return lambda texts: ([measure(t)] for t in texts)

    return map_texts(docs, keep, text, MEASURES, make).withColumn("failures", failure_bits())


def passes(policy: str = CURRENT) -> F.Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(judged: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it keeps out."""
    own = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    by_bits = judged.groupBy(own.alias("bits")).agg(F.count("*").alias("n"))  # at most two to the number of rules
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("bigint").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return by_bits.select("bits", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )


def passing(docs: DataFrame, policy: str = CURRENT, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return ledger(rows, ["row"]).where(passes(policy)).select("row.*")


def document_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, whether it fails the base rules, and whether the current policy keeps it."""
    judged = ledger(table(spark, folder, "documents"), ["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes()).alias("kept"), "failures",
    )
