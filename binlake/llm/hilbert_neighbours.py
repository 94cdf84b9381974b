"""Nearest neighbours by cosine along shifted Hilbert curves.

Vectors are projected to a few dimensions, and a Hilbert curve through the projection puts near vectors at near places of
one ordering. Several projections, each shifted, give several orderings; Spark range-partitions the vectors along each,
and a query is compared with those in a window around it. The windows' results are merged and reranked.

Vectors without structure in few dimensions have true neighbours outside all windows. So the windows' results serve as
bounds: runs of vectors along the first curve are stored together, and a query skips every run whose vectors all lie at
too wide an angle to beat its fifth neighbour. What remains is compared in full, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binlake.llm.common import stored, table
from binlake.session import ship_package

NEIGHBOURS = 5
CURVES = 4
PROJECTED, BITS = 8, 7
WINDOW = 64
#: Consecutive vectors of a curve that are bounded together, and queries that are sent to the executors at a time.
RUN_ROWS = 1024
QUERY_BLOCK = 8192
#: Room for rounding when scores from a matrix product are compared.
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid coordinates (0 to 2^bits - 1) on the Hilbert curve through the grid.

    Skilling's transformation: undo excess rotations from the top bit down, then Gray-encode, then interleave the bits.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for shift in range(bits - 1, 0, -1):
        q = 1 << shift
        for i in range(n):
            inverted = (x[i] & q) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(inverted, q - 1, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flips ^= np.where(x[n - 1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> shift & 1)
    return keys


def curve_places(unit: np.ndarray, curve: int) -> np.ndarray:
    """Places of unit vectors on one of the shifted curves."""
    draws = np.random.default_rng(curve)
    size = unit.shape[1]
    directions = np.linalg.qr(draws.normal(size=(size, min(PROJECTED, size))))[0]
    spread = 4 / np.sqrt(size)  # projections of unit vectors rarely lie further out
    shifted = (unit @ directions / spread + 1) / 2 + draws.uniform(0, 2.0 ** -3, directions.shape[1])
    return hilbert_keys(np.clip(shifted / 1.125 * 2 ** BITS, 0, 2 ** BITS - 1).astype(np.int64), BITS)


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def normed(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # squares of tiny or huge values stay finite
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def best_pairs(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, units: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best (query row, id, score) of each query among the given vectors, its own id left out."""
    near = queries @ units.T
    near[own[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
    row, column = np.nonzero(near >= np.maximum(least, -2)[:, None] - SLACK)
    score = (queries[row] * units[column]).sum(axis=1)  # the same for equal vectors, wherever they stand
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], ids[column][place < k], score[place < k]


def _pairs(own: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    row, ids, score = found
    return pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])


PAIRS = "query_id bigint, vec_id bigint, score double"


def along_curves(vectors: DataFrame) -> DataFrame:
    """Every vector once for each curve, with its place on it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = normed(rows_of(batch.column(2)))
                for curve in range(CURVES):
                    places = [pa.array(np.full(len(unit), curve, np.int32)), pa.array(curve_places(unit, curve))]
                    yield pa.RecordBatch.from_arrays([*places, *batch.columns], names=["curve", "place", *batch.schema.names])

    ordered = vectors.mapInArrow(run, "curve int, place bigint, vec_id bigint, is_query boolean, vector array<double>")
    return ordered.repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")


def window_pairs(ordered: DataFrame, k: int) -> DataFrame:
    """For each query and curve the best of the vectors up to ``WINDOW`` places before and after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        done = 0  # rows of the held table that have had their windows

        def windows(rows: pa.Table, first: int, end: int) -> Iterator[pa.RecordBatch]:
            part = rows.combine_chunks().to_batches()[0]
            ids, curves, units = part.column("vec_id").to_numpy(), part.column("curve").to_numpy(), normed(rows_of(part.column("vector")))
            asked = np.flatnonzero(part.column("is_query").to_numpy(zero_copy_only=False))
            for i in asked[(asked >= first) & (asked < end)]:
                near = slice(max(0, i - WINDOW), i + WINDOW + 1)
                same = curves[near] == curves[i]
                yield _pairs(ids[i : i + 1], best_pairs(units[i : i + 1], ids[i : i + 1], ids[near][same], units[near][same], k))

        for batch in batches:
            if batch.num_rows:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
                ready = held.num_rows - WINDOW
                if ready > done:
                    yield from windows(held, done, ready)
                    cut = max(0, ready - WINDOW)
                    held, done = held.slice(cut), ready - cut
        if held is not None:
            yield from windows(held, done, held.num_rows)

    return ordered.mapInArrow(run, PAIRS)


def remaining_pairs(runs: DataFrame, ids: np.ndarray, units: np.ndarray, bound: np.ndarray, k: int) -> DataFrame:
    """The best pairs of one block of queries with all vectors, without the runs that cannot hold any."""
    shared = runs.sparkSession.sparkContext.broadcast((ids, units, bound))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries, least = shared.value
        least = least.copy()
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            vectors = normed(rows_of(batch.column(1))) if batch.num_rows else np.empty((0, queries.shape[1]))
            for at in range(0, len(all_ids), RUN_ROWS):
                some, some_ids = vectors[at : at + RUN_ROWS], all_ids[at : at + RUN_ROWS]
                middle = some.sum(axis=0)
                middle = middle / (np.linalg.norm(middle) or 1)
                widest = np.arccos(np.clip((some @ middle).min(), -1, 1))
                closest = np.cos(np.maximum(0, np.arccos(np.clip(queries @ middle, -1, 1)) - widest))
                open_ = np.flatnonzero(closest >= least - SLACK)
                if len(open_):
                    row, found, score = best_pairs(queries[open_], own[open_], some_ids, some, k)
                    row = open_[row]
                    wanted = score >= least[row] - SLACK
                    yield _pairs(own, (row[wanted], found[wanted], score[wanted]))
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    last = place == k - 1  # k vectors at least this near: later ones must match them
                    least[row[last]] = np.maximum(least[row[last]], score[last])

    return runs.mapInArrow(run, PAIRS)


def best_of(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query among pairs that may repeat."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(column: str) -> F.Column:
    """Whether a vector has a direction: not null or empty, all components finite numbers, not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    spark: SparkSession, vectors: DataFrame, is_query: F.Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS,
) -> DataFrame:
    """The ``k`` nearest vectors of every query by cosine: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    All vectors but the query's own are candidates; ties go to the smaller id, and a query with fewer candidates gets
    them all. Vectors without a direction or an id take no part, nor do those whose length isn't the commonest one. Rows
    that repeat an id and its vector count once. An empty table gives an empty result.
    """
    ship_package(spark)
    known = vectors.where(usable(vector) & F.col(vec_id).isNotNull())
    known = known.select(F.col(vec_id).cast("bigint").alias("vec_id"), is_query.alias("is_query"), F.col(vector).cast("array<double>").alias("vector"))
    size = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    # Copies would take the places of other neighbours wherever only the best are kept.
    once = known.where(F.size("vector") == size["size"]).groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query"))
    ordered = stored(spark, along_curves(once.select("vec_id", "is_query", "vector")), "hilbert-curves")
    seeds = stored(spark, best_of(window_pairs(ordered, k), k), "window-neighbours")
    bounds = seeds.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    runs = ordered.where("curve = 0").select("vec_id", "vector")
    asked = stored(spark, ordered.where("curve = 0 and is_query").select("vec_id", "vector").join(bounds, "vec_id", "left"), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    result = seeds.select("query_id", "vec_id", "score")
    for b in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).dropDuplicates(["vec_id"]).toArrow()
        if own.num_rows:
            bound = own["bound"].fill_null(-2.0).to_numpy()
            result = result.union(remaining_pairs(runs, own["vec_id"].to_numpy(), normed(rows_of(own["vector"].combine_chunks())), bound, k))
    best = best_of(result, k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all ``embeddings``."""
    return nearest_neighbours(spark, table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
