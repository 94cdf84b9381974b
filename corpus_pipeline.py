"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and works on all that its predecessor kept. Between stages the documents are
written and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binlake.llm import bounded_packing, quality_ledger, quality_ranking, simhash_links
from binlake.llm.common import stored, table, tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass every rule of the current policy."""
    return quality_ledger.passing(docs)


def apply_quality_ranking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that rank above the threshold. The ranking is learned from labelled documents of ``folder``,
    the bad ones among them included, which earlier stages have already removed from ``docs``."""
    ranking = quality_ranking.learn_ranking(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality_ranking.well_ranked(docs, ranking)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash_links.one_of_each_group(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document, in pieces if need be, in training sequences."""
    return bounded_packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality ranking", apply_quality_ranking),
    ("near duplicates", keep_one_near_duplicate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
