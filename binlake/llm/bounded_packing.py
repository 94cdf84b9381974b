"""Packing documents into fixed-length training sequences with a fixed number of open bins.

Online best fit: each piece goes to the open sequence it fills best. Open sequences are found through a bitset with one
bit for each amount of free space, so a placement costs a shift and a lowest-bit test. When all bins are open and none
has room, the fullest closes first.

Pieces arrive in waves with the longest first, so that the short ones fill what the long ones leave.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, stored, table, tokenizer_file
from binlake.llm.encoding import id_encoder, lower_words

SEQUENCE_TOKENS = 2048
OPEN_BINS = 1024
#: Pieces packed by one task. The number of tasks follows the input, and each leaves at most ``OPEN_BINS`` unfilled
#: sequences behind.
PIECES_PER_TASK = 200_000
#: Pieces that are put in order of length together. Unless most are long, they need fewer bins than can be open.
WAVE = 2000


class OpenBins:
    """At most ``limit`` open sequences of ``capacity`` tokens; ``place`` returns (sequence, offset)."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.mask = 0  # bit f is set if a sequence with f free tokens is open
        self.open = 0
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece has {length} tokens; a sequence takes 1 to {self.capacity}")
        fitting = self.mask >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.mask & -self.mask).bit_length() - 1)
            free, sequence = self.capacity, self.sequences
            self.sequences += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.mask |= 1 << left
            self.open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.mask ^= 1 << free
        self.open -= 1
        return sequence


def token_pieces(
    docs: DataFrame, tokenizer_json: bytes, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where they exceed ``capacity``.

    One row for each piece: the id column, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids_crc32``. Null and empty texts give one piece that holds ``end_id`` alone; repeated rows and rows without
    an id are packed like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        encode, end, width = id_encoder(model.value, lower_words), end_id.to_bytes(4, "little"), 4 * capacity

        def cut(ids: bytes) -> list[tuple]:
            return [
                (k, k * capacity, len(own := ids[at : at + width]) // 4, zlib.crc32(own))
                for k, at in enumerate(range(0, len(ids), width))
            ]

        return lambda texts: (cut(encode(t) + end) for t in texts)

    return map_texts(docs, [doc_id], text, "piece int, start bigint, length bigint, ids_crc32 bigint", make)


def pack(pieces: DataFrame, tasks: int, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Give every row of ``pieces`` (lengths in ``length``) a ``sequence_id`` and its ``offset`` in that sequence.

    Rows are dealt to ``tasks`` tasks by a hash of all their columns and packed in waves in the order of that hash, so a
    task that runs again gives the same sequences. Sequence ids are unique, not consecutive.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema.fields)}, sequence_id bigint, offset bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            placed = [(0, 0)] * len(lengths)
            for at in range(0, len(lengths), WAVE):
                for i in (at + np.argsort(-lengths[at : at + WAVE], kind="stable")).tolist():
                    placed[i] = bins.place(int(lengths[i]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    mixed = F.xxhash64(*pieces.columns)
    dealt = pieces.repartition(tasks, mixed).sortWithinPartitions(mixed, *pieces.columns)
    return dealt.mapInArrow(run, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """Pieces of all documents with the sequence and the offset where each lies."""
    pieces = stored(spark, token_pieces(docs, tokenizer_json), "token-pieces")
    return pack(pieces, tasks=-(-max(1, pieces.count()) // PIECES_PER_TASK))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2048 tokens of the lower-case word tokenizer."""
    return pack_documents(spark, table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
