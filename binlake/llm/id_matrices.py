"""Packed matrices of token ids, ready to be read by a training loop.

Documents are encoded, cut losslessly where they exceed a row, and packed by best fit in decreasing order: the longest
piece first, each into the row whose free space it fills best. A segment tree over free space finds that row in a
logarithmic number of steps. Every task packs its own documents in blocks of bounded size, so ids never cross the
network and a lost task is simply run again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import table, tokenizer_file
from binlake.llm.encoding import Remembered, spaced_words
from binlake.session import ship_package

ROW_TOKENS = 2048
#: Tokens that a task gathers before it packs them (two bytes each).
BLOCK_TOKENS = 8_000_000
#: How the byte-level tokenizer splits text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "sequence_id bigint, doc_ids array<bigint>, starts array<bigint>, cu_seqlens array<int>, position_resets array<int>, "
    "n_tokens int, input_ids binary"
)


class FreeSpace:
    """Rows by free space. Each tree node holds the largest free space below it; leaves are in ascending order."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, free: int) -> None:
        if free:
            self.rows[free].append(row)
            if len(self.rows[free]) == 1:
                self._set(free, free)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least free space that holds ``length``, and that space."""
        if self.tree[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node *= 2
            if self.tree[node] < length:
                node += 1
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self._set(free, 0)
        return row, free

    def _set(self, free: int, value: int) -> None:
        node = self.leaves + free
        self.tree[node] = value
        while node > 1:
            node //= 2
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """The pieces in each row; ties go to the earlier piece."""
    space, rows = FreeSpace(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = space.take(lengths[piece])
        row, free = found or (len(rows), capacity)
        if not found:
            rows.append([])
        rows[row].append(piece)
        space.put(row, free - lengths[piece])
    return rows


@lru_cache(maxsize=1)
def rank_encoder(ranks: bytes) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its ids as little-endian unsigned 16-bit integers, from a file of token ranks."""
    import tiktoken

    tokens = {base64.b64decode(t): int(rank) for t, rank in (line.split() for line in ranks.splitlines() if line)}
    if max(tokens.values()) >= 1 << 16:
        raise ValueError("the vocabulary doesn't fit 16 bits")
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
    known = Remembered(lambda chunk: array("H", library.encode_ordinary(chunk)).tobytes())
    return lambda text: b"".join(map(known.__getitem__, spaced_words(text)))


def id_matrices(
    docs: DataFrame, ranks: bytes, end_id: int, row_tokens: int = ROW_TOKENS, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row for each row of the packed matrices.

    ``input_ids``: exactly ``row_tokens`` little-endian unsigned 16-bit ids, filled up with ``end_id`` after
    ``n_tokens``. ``cu_seqlens``: cumulative lengths of the segments, from 0. ``position_resets``: where positions start
    again at 0. ``doc_ids`` and ``starts``: each segment's document and the number of its ids before the segment.
    Every document ends with ``end_id``; a null or empty text is that id alone. Repeated rows and rows without an id are
    packed like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def rows_of(pieces: list[tuple], first: int) -> pa.RecordBatch:
        fill, out = end_id.to_bytes(2, "little"), []
        for k, members in enumerate(best_fit_decreasing([len(p[2]) // 2 for p in pieces], row_tokens)):
            ids = b"".join(pieces[i][2] for i in members)
            ends = np.cumsum([0, *(len(pieces[i][2]) // 2 for i in members)]).tolist()
            out.append((
                first + k, [pieces[i][0] for i in members], [pieces[i][1] for i in members], ends, ends[:-1], ends[-1],
                ids + fill * (row_tokens - ends[-1]),
            ))
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
        names = ["sequence_id", "doc_ids", "starts", "cu_seqlens", "position_resets", "n_tokens", "input_ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end, width = rank_encoder(shared.value), end_id.to_bytes(2, "little"), 2 * row_tokens
        sequence, held, pieces = TaskContext.get().partitionId() << 40, 0, []
        for batch in batches:
            for own_id, own_text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(own_text.as_py()) + end
                pieces += [(own_id, at // 2, ids[at : at + width]) for at in range(0, len(ids), width)]
                held += len(ids) // 2
                if held >= BLOCK_TOKENS:
                    yield (packed := rows_of(pieces, sequence))
                    sequence, held, pieces = sequence + packed.num_rows, 0, []
        if pieces:
            yield rows_of(pieces, sequence)

    source = docs.select(F.col(doc_id).cast("bigint"), F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    return source.toDF("id", "text").mapInArrow(run, SCHEMA)


def matrix(rows: list[bytes], row_tokens: int = ROW_TOKENS) -> np.ndarray:
    """Rows of ``input_ids`` as one matrix."""
    return np.frombuffer(b"".join(rows), "<u2").reshape(-1, row_tokens)


def document_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` as packed rows of 2048 ids of the byte-level tokenizer, whose end-of-text id is 50256."""
    return id_matrices(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), 50256)
