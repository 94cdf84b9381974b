"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(id, label), each once, of all rows outside the held-out fifth that have both."""
    known = labels.where(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    return known.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).distinct()


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(id, label, text) of at most ``rows`` labelled documents outside the held-out fifth.

    Those with the smallest hashes of their ids are taken, so the sample depends on the ids alone. Rows without a label
    or an id take no part.
    """
    sample = known_labels(labels, label).orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("text"))
    return texts.join(F.broadcast(sample), "id")  # the sample's size is bounded by ``rows``
