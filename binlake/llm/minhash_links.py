"""Texts whose shingle sets overlap, found through a multi-index join of minimum-hash signatures.

A signature has 32 minimum hashes of 16 bits in eight chunks of four. Signatures that differ in at most 15 hashes differ
in at most one hash of some chunk. Every way to leave out one hash of a chunk gives a key, so such signatures share one of
their 32 keys, wherever the errors lie. Two sets with a similarity of 0.8 share none with a probability of one in a
million, more similar ones even less often.

What shares keys is compared on full sets, in groups that one task can hold: first every text with those that share its
smallest partner, then the keys that this left open. Links inside a group span what is connected; not every pair is
written, and copies count as one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, stored, table
from binlake.llm.components import connected_components
from binlake.llm.shingles import BITS, HASHES, shingle_set, signature, word_hashes
from binlake.session import ship_package

#: Sets are linked if their intersection has at least this percentage of their union.
SIMILAR = 80
CHUNK = 4
#: Texts, and shingles, that are compared in one group; larger groups are divided.
GROUP_TEXTS, GROUP_SHINGLES = 1000, 4_000_000


def chunk_keys(hashes: np.ndarray) -> np.ndarray:
    """For each chunk and each of its hashes: the number of that place and the chunk's other hashes, in one integer."""
    keys = []
    for at in range(0, HASHES, CHUNK):
        for left_out in range(at, at + CHUNK):
            key = left_out
            for k in range(at, at + CHUNK):
                if k != left_out:
                    key = key << BITS | int(hashes[k])
            keys.append(key)
    return np.array(keys, np.int64)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets (by position) that connect all that are connected, at most one for each set."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    mine, left, links = np.zeros(len(numbers), bool), np.ones(len(sets), bool), []
    for first in range(len(sets)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            x = reached.pop()
            size = int(sizes[x])
            low = int(np.searchsorted(sizes, -(-SIMILAR * size // 100)))
            high = int(np.searchsorted(sizes, 100 * size // SIMILAR, "right"))
            if not left[low:high].any():
                continue
            own = numbers[starts[x] : ends[x]]
            mine[own] = True
            both = np.add.reduceat(mine[numbers[starts[low] : ends[high - 1]]], starts[low:high] - starts[low], dtype=np.int64)
            mine[own] = False
            near = left[low:high] & (100 * both >= SIMILAR * (sizes[low:high] + size - both))
            for y in (np.flatnonzero(near) + low).tolist():
                left[y] = False
                reached.append(y)
                links.append((order[x], order[y]))
    return links


def measured(docs: DataFrame, keep: list[str], text: str, shingle_words: int) -> DataFrame:
    """The columns ``keep`` of every row, its number of shingles, a digest of their set and its keys (both null if empty)."""

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        hashes = word_hashes()

        def one(text: bytes) -> tuple:
            found = shingle_set(text, shingle_words, hashes)
            return (len(found), xxhash.xxh3_128_digest(found), chunk_keys(signature(found))) if len(found) else (0, None, None)

        return lambda texts: ([one(t)] for t in texts)

    return map_texts(docs, keep, text, "n_shingles bigint, digest binary, keys array<bigint>", make)


def links_in_groups(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Spanning links (a, b) within the groups of ``members`` (group, part, number), whose ``texts`` have a number."""
    ship_package(members.sparkSession)
    rows = (
        texts.join(members.hint("shuffle_hash"), "number").select("group", "part", "number", F.encode("text", "UTF-8").alias("text"))
        .repartition("group", "part").sortWithinPartitions("group", "part")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, now, sets = word_hashes(), None, {}

        def links() -> pa.RecordBatch:
            numbers = list(sets)
            found = spanning_links(list(sets.values())) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([numbers[x[k]] for x in found], pa.int64()) for k in range(2)], names=["a", "b"])

        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for key, number, text in zip(keys, batch.column(2).to_pylist(), batch.column(3), strict=True):
                if key != now:
                    if len(sets) > 1:
                        yield links()
                    now, sets = key, {}
                if number not in sets:
                    sets[number] = shingle_set(text.as_py(), shingle_words, hashes)
        yield links()

    return rows.mapInArrow(run, "a bigint, b bigint")


def parts_of(texts: F.Column, shingles: F.Column) -> F.Column:
    """Into how many parts a group of so many texts and shingles is divided."""
    return F.ceil(F.greatest(texts / GROUP_TEXTS, shingles / GROUP_SHINGLES)).cast("int")


def linked_sets(spark: SparkSession, distinct: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """(node, root) for every set that is similar to another.

    ``distinct`` has one row for each set: ``number``, ``n_shingles``, ``keys``, and the ``id`` and ``content`` of a text.
    """
    keyed = distinct.select("number", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("number").alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = stored(spark, keyed.join(met.drop("n"), "key"), "shared-keys")
    nearest = shared.groupBy("number").agg(F.min("least").alias("group"))
    near = stored(spark, nearest.join(distinct.drop("keys"), "number"), "near-texts")
    # All texts are read once more for the few that share keys.
    wanted = near.select("number", F.col("id").alias("of"), F.col("content").alias("wanted")).hint("shuffle_hash")
    whole = stored(
        spark, texts.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("wanted"))).select("number", "text"), "whole-texts")
    sizes = near.groupBy("group").agg(parts_of(F.count("*"), F.sum("n_shingles")).alias("parts"))
    placed = stored(
        spark, near.join(sizes, "group").select("number", "n_shingles", "group", F.pmod(F.xxhash64("number"), "parts").cast("string").alias("part")),
        "grouped-texts")
    rooted = connected_components(spark, links_in_groups(placed.drop("n_shingles"), whole, shingle_words), "a", "b")

    # A key is settled if its texts were compared in one group, or are connected already.
    seen = placed.select("number", "n_shingles", F.struct("group", "part").alias("place"))
    known = shared.select("key", "number").join(seen, "number").join(rooted.withColumnRenamed("node", "number"), "number", "left")
    root = F.coalesce("root", "number")
    still_open = (
        known.groupBy("key")
        .agg(parts_of(F.count("*"), F.sum("n_shingles")).alias("parts"), F.sum(F.xxhash64("number").cast("decimal(38,0)")).alias("members"),
             F.min(root) != F.max(root), F.min("place") != F.max("place"))
        .toDF("key", "parts", "members", "apart", "elsewhere").where("apart and elsewhere")
        .groupBy("members", "parts").agg(F.min("key").alias("group"))  # keys with the same texts count once
    )
    # Every two parts of a large group meet in a task.
    part = F.pmod(F.xxhash64("number"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts").cast("bigint") - 1))
    rest = (
        known.join(still_open, F.col("key") == F.col("group")).select("group", "number", part.alias("one"), other.alias("other"))
        .withColumn("part", F.concat_ws("-", F.least("one", "other"), F.greatest("one", "other"))).drop("one", "other")
    )
    more = links_in_groups(rest, whole, shingle_words)
    return connected_components(spark, rooted.toDF("a", "b").union(more), "a", "b")


def similar_texts(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
) -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component_id``: the smallest id that it reaches over links.

    Null texts and texts without words have no shingles and keep their own id. Repeated rows are all returned. Rows
    without an id take part; a group in which no row has one has a null ``component_id``. Other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(content).alias("content"), content.alias("text"))
    rows = stored(spark, measured(texts, ["id", "content"], "text", shingle_words), "shingle-sets")
    distinct = stored(
        spark,
        rows.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("least_id"), F.min(F.struct("id", "content")).alias("one"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
        .select("digest", "least_id", "one.*", "n_shingles", "keys", F.monotonically_increasing_id().alias("number")),
        "distinct-sets",
    )
    roots = linked_sets(spark, distinct.drop("digest", "least_id"), texts, shingle_words)
    rooted = distinct.select("digest", "least_id", "number").join(roots.withColumnRenamed("node", "number"), "number", "left").withColumn(
        "root", F.coalesce("root", "number"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = stored(spark, rooted.join(least, "root").select("digest", "component_id"), "set-components")
    own = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return rows.drop("keys").join(component, "digest", "left").select(F.col("id").alias(doc_id), "n_shingles", own.alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their runs of four words, and which of them to keep."""
    found = similar_texts(spark, table(spark, folder, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
