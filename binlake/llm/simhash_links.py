"""Near-duplicate texts: fingerprints at most three bits apart, found through fuzzy keys from the Golay code.

The perfect binary Golay code has 4096 codewords of 23 bits, and every 23-bit word lies within three bits of exactly one.
Words one bit apart share a codeword among those nearest to either word or to a word one bit away from it, so the
12-bit indices of these codewords (one or six of them) are keys that survive an error.

Three differing bits leave one of four 16-bit blocks equal. They fall on the two halves of the other 48 bits, so one
half has at most one. A key joins the bits of a block with a codeword index of a half: 28 bits, about 46 keys for each
fingerprint. Fingerprints that meet under a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, stored, table
from binlake.llm.components import connected_components
from binlake.llm.simhash import fingerprint

MAX_BITS = 3
#: Fingerprints under one key from which they are divided before they are compared.
MANY_PRINTS = 2000
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011


@lru_cache(maxsize=1)
def _codewords() -> tuple[np.ndarray, np.ndarray]:
    """By the upper 12 bits of a word: its remainder by the generator. By remainder: the nearest codeword's errors."""

    def remainder(word: int) -> int:
        for shift in range(11, -1, -1):
            if word >> (shift + 11) & 1:
                word ^= GENERATOR << shift
        return word

    upper = np.array([remainder(i << 11) for i in range(4096)], np.int64)
    errors = np.zeros(2048, np.int64)
    bits = [1 << i for i in range(23)]
    for i, a in enumerate(bits):
        for j, b in enumerate(bits[i:], i):
            for c in bits[j:]:
                pattern = a | b | c
                errors[remainder(pattern)] = pattern
    errors[0] = 0
    return upper, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    upper, errors = _codewords()
    return (words ^ errors[upper[words >> 11] ^ (words & 2047)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each fingerprint: (row, key)."""
    unsigned = prints.view(np.uint64)
    blocks = [((unsigned >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64) for k in range(4)]
    flips = np.array([0, *(1 << i for i in range(23))], np.int64)
    rows, keys = [], []
    for k in range(4):
        a, b, c = (blocks[i] for i in range(4) if i != k)
        rest = a << 32 | b << 16 | c
        for half in range(2):
            word = rest >> (24 * half) & 0x7FFFFF  # a difference in the 24th bit doesn't matter
            near = np.sort(codeword_index(word[:, None] ^ flips), axis=1)
            new = np.concatenate((np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
            row, column = np.nonzero(new)
            rows.append(row)
            keys.append((2 * k + half) << 28 | blocks[k][row] << 12 | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that hold together what ``MAX_BITS`` connects among these fingerprints, at most one for each."""
    links, rest = [], np.unique(prints)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= MAX_BITS
            if near.any():
                found = rest[near]
                links += [(int(x), y) for y in found.tolist()]
                reached += list(found)
                rest = rest[~near]
    return links


def group_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """As ``spanning_links``, for the fingerprints under one key, of which there may be many.

    A large group is divided by the values of every fourth bit. Three differing bits leave one of the four sets of bits
    equal, so each link is found within a part.
    """
    if len(prints) <= MANY_PRINTS:
        return spanning_links(prints)
    prints, links = np.unique(prints), []
    for bits in range(4):
        part = prints.view(np.uint64) & np.uint64(0x1111111111111111 << bits)
        order = np.argsort(part, kind="stable")
        ends = np.flatnonzero(np.diff(part[order])) + 1
        for some in np.split(prints[order], ends):
            if len(some) > 1:
                links += spanning_links(some)
    return links


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        rows, keys = fuzzy_keys(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], names=["key", "print"])


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key; a key's rows may reach into the next batch."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        found = [x for a, n in zip(starts[sizes > 1], sizes[sizes > 1], strict=True) for x in group_links(prints[a : a + n])]
        return pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.concatenate((keys, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy()))
        whole = int(np.searchsorted(keys, keys[-1]))
        if whole:
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    yield links(keys, prints)


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The columns ``keep`` of every row with the ``print`` of its whole text (null: empty)."""

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        return lambda texts: ([(fingerprint(t, shingle_words),)] for t in texts)

    return map_texts(docs, keep, text, "print bigint", make)


def print_components(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """(print, root) for every fingerprint that is linked to another; ``prints`` holds distinct fingerprints.

    Copies share a fingerprint and are one row here, so their number doesn't matter.
    """
    keyed = prints.select("print").mapInArrow(_emit_keys, "key bigint, print bigint")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_groups, "a bigint, b bigint")
    return connected_components(spark, links, "a", "b").select(F.col("node").alias("print"), "root")


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
) -> DataFrame:
    """For every row its id, ``print`` and ``component_id``: the smallest id it reaches over links of at most three bits.

    Texts without words have the fingerprint zero and are linked like any other. Repeated rows are all returned. Rows
    without an id take part; a group in which no row has one has a null ``component_id``.
    """
    marked = stored(spark, fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), ["id"], "text", shingle_words), "fingerprints")
    firsts = stored(spark, marked.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    rooted = firsts.join(print_components(spark, firsts), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = stored(spark, rooted.join(smallest, "root").select("print", "component_id"), "fingerprint-components")
    return marked.join(component, "print", "left").select(F.col("id").alias(doc_id), "print", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark, table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, rows without an id last.

    Numbers tell repeated rows apart. They are written with the rows, as Spark may number the same files differently when
    it reads them again, for instance after an executor was lost.
    """
    numbered = stored(spark, docs.withColumn("\0row", F.monotonically_increasing_id()), "numbered-documents")
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("\0row").alias("row"))
    rows = stored(spark, fingerprints(numbered.select(order.alias("order"), F.col(text).alias("text")), ["order"]), "fingerprints")
    firsts = stored(spark, rows.groupBy("print").agg(F.min("order").alias("first")), "distinct-fingerprints")
    rooted = firsts.join(print_components(spark, firsts), "print", "left")
    kept = rooted.groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first")).select(F.col("first.row").alias("\0row"))
    return numbered.join(kept, "\0row", "left_semi").drop("\0row")
