"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Where cuts of both coincide, a group of tokens ends; two tokens are linked if they
share bytes. Most groups are one token on either side with the same bytes. An array made from the two vocabularies gives
their partner, so a vector as long as the vocabulary counts them. Only pairs from other groups are shuffled.

A document's ids are kept as bytes, two for each where both vocabularies allow it: Spark then moves and stores one value a
document instead of an array of numbers. Counting needs no tokenizer, only the lengths of the tokens.

A document's score needs the corpus-wide count of each of its pairs. Same-byte pairs and the most frequent others, a
fixed number, are broadcast; the rest are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.bpe_transducer import MergeList
from binlake.llm.common import stored, table, tokenizer_file
from binlake.llm.id_matrices import PATTERN
from binlake.session import ship_package

#: Characters from which a text is left to the slower library, whose splitting has no depth limit.
LONG_TEXT = 1 << 18
#: Pairs, beside those with the same bytes, whose counts are broadcast (16 bytes each).
FREQUENT_PAIRS = 1 << 18
#: Bytes of text, beyond one document, that are aligned at a time.
BLOCK_BYTES = 1 << 20
#: Different pairs that a task counts before it hands them on.
COUNTED_PAIRS = 1 << 19


@dataclass
class Vocabularies:
    """What counting links needs to know of two vocabularies."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    partner: np.ndarray  #: for every id of A the id of B with the same bytes, or -1

    @property
    def kind(self) -> type:
        """How an id is stored."""
        return np.uint16 if max(len(self.a_lengths), len(self.b_lengths)) <= 1 << 16 else np.uint32


class Alignment:
    """Two vocabularies: a byte-level BPE file (A) and a sentencepiece model that puts a blank before a text (B)."""

    def __init__(self, tokenizer_json: bytes, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.tokenizer_json = tokenizer_json
        merges = MergeList(tokenizer_json)
        ranks = {x: i for i, x in merges.content.items() if i not in merges.special.values()}
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.a_bytes = [merges.content.get(i, b"") for i in range(max(merges.content) + 1)]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in side], np.int32) for side in (self.a_bytes, self.b_bytes))
        same = {x: i for i, x in reversed(list(enumerate(self.b_bytes))) if not self.pieces.is_byte(i)}
        partner = np.array([same.get(x, -1) if x else -1 for x in self.a_bytes], np.int64)
        self.vocabularies = Vocabularies(self.a_lengths, self.b_lengths, partner)
        self.size = max(len(self.a_bytes), len(self.b_bytes))

    @cached_property
    def written(self) -> list[str]:
        """Every id with the mark that may follow it."""
        return [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    @cached_property
    def slow(self):
        """The tokenizer for long texts. Most tasks never need it."""
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.tokenizer_json.decode())
        slow.no_truncation()
        slow.no_padding()
        slow.encode_special_tokens = True  # their strings in a text are ordinary text
        return slow

    def groups(self, a: np.ndarray, b: np.ndarray) -> str:
        """The groups of tokens as text: ids of A, ``|``, ids of B, with ``;`` between groups."""
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        cuts = np.zeros((2, a_ends[-1] + 1), bool)
        cuts[0, a_ends] = cuts[1, b_ends] = True
        a_last, b_last = cuts[1, a_ends], cuts[0, b_ends]
        before_a, before_b = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (a_last, b_last))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[np.cumsum(a_last) - a_last]] = a + a_last * self.size
        order[np.arange(len(b)) + before_a[np.cumsum(b_last) - b_last + 1]] = b + b_last * (2 * self.size)
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]

    def document(self, text: bytes) -> tuple:
        """Numbers of tokens of A and B and of groups, the groups' digest, the tokens' bytes, and the ids of A and B as bytes."""
        plain = text.decode()
        ids = self.fast.encode_ordinary(" " + plain) if len(plain) < LONG_TEXT else self.slow.encode(" " + plain, add_special_tokens=False).ids
        others = self.pieces.encode(plain)
        a, b = np.array(ids, np.int32), np.array(others, np.int32)
        # Byte-level tokens only ever split a text, so their lengths tell enough.
        if not text or self.a_lengths[a].sum() != len(text) + 1 or b"".join(map(self.b_bytes.__getitem__, others)) != b" " + text:
            return 0, 0, 0, "", 0, b"", b""
        groups = self.groups(a, b)
        return len(a), len(b), groups.count(";") + 1, hashlib.sha256(groups.encode()).hexdigest(), len(text) + 1, *(x.astype(self.vocabularies.kind).tobytes() for x in (a, b))


@lru_cache(maxsize=1)
def alignment(tokenizer_json: bytes, model: bytes) -> Alignment:
    return Alignment(tokenizer_json, model)


def encoded(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """The ``id`` of every row, its numbers of tokens and groups, and its ids ``a`` and ``b``, from its whole ``text``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(files)
    names = ["n_a", "n_b", "n_groups", "groups_sha256", "n_bytes", "a", "b"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = alignment(*shared.value)
        for batch in batches:
            first, size, rows = 0, 0, []
            for last, text in enumerate(batch.column(1), 1):
                rows.append(both.document(text.as_py()))
                size += len(text.as_py())
                if size > BLOCK_BYTES or last == len(batch):
                    made = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *made], names=["id", *names])
                    first, size, rows = last, 0, []

    schema = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_bytes bigint, a binary, b binary"
    source = docs.select("id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {schema}")


def ids_of(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Where the ids of every row of a column end, from 0, and the ids."""
    _, ends, ids = column.cast(pa.binary()).buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (ends - ends[0]) // np.dtype(kind).itemsize, np.frombuffer(ids or b"", np.uint8)[ends[0] : ends[-1]].view(kind)


def links_of(batch: pa.RecordBatch, known: Vocabularies) -> Iterator[tuple]:
    """Links of the documents of a batch, whose last columns are ``n_bytes``, ``a`` and ``b``, in blocks.

    Yields the first document of a block, the number of links of each, the ids of A and B of every link, and whether a
    link is a whole group. A link ends where a token of either side ends, and every such end is one link.
    """
    (a_ends, a_ids), (b_ends, b_ids) = (ids_of(batch.column(batch.num_columns - k), known.kind) for k in (2, 1))
    at = np.concatenate(([0], np.cumsum(batch.column(batch.num_columns - 3).to_numpy())))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        mine, other = a_ids[a_ends[first] : a_ends[last]], b_ids[b_ends[first] : b_ends[last]]
        size = int(at[last] - at[first])
        a_cut, b_cut = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        a_cut[np.cumsum(known.a_lengths[mine])] = len(mine) > 0
        b_cut[np.cumsum(known.b_lengths[other])] = len(other) > 0
        ends = np.flatnonzero(a_cut | b_cut)
        cut_a, cut_b = a_cut[ends], b_cut[ends]
        both = cut_a & cut_b
        alone = both & np.concatenate(([True], both[:-1]))
        number = np.diff(np.searchsorted(ends, at[first : last + 1] - at[first], "right"))
        yield first, number, mine[np.cumsum(cut_a) - cut_a].astype(np.int64), other[np.cumsum(cut_b) - cut_b].astype(np.int64), alone
        first = last


def pair_counts(documents: DataFrame, known: Vocabularies) -> DataFrame:
    """How many links of all documents hold each pair (``a``, ``b``), and whether its tokens have the ``same`` bytes."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = shared.value
        width, counts = len(both.b_lengths), np.zeros(len(both.a_lengths), np.int64)
        pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)

        def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            same = pa.array(both.partner[a] == b)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), same, pa.array(n)], names=["a", "b", "same", "n"])

        for batch in batches:
            for _, _, a, b, alone in links_of(batch, both):
                regular = alone & (both.partner[a] == b)
                counts += np.bincount(a[regular], minlength=len(counts))
                found, n = np.unique(a[~regular] * width + b[~regular], return_counts=True)
                pairs, place = np.unique(np.concatenate((pairs, found)), return_inverse=True)
                times = np.bincount(place, np.concatenate((times, n)), len(pairs)).astype(np.int64)
                if len(pairs) > COUNTED_PAIRS:
                    yield rows(pairs // width, pairs % width, times)
                    pairs, times = pairs[:0], times[:0]
        yield rows(pairs // width, pairs % width, times)
        seen = np.flatnonzero(counts)
        yield rows(seen, both.partner[seen], counts[seen])

    parts = documents.select("n_bytes", "a", "b").mapInArrow(run, "a bigint, b bigint, same boolean, n bigint")
    return parts.groupBy("a", "b", "same").agg(F.sum("n").alias("n"))


def frequent_pairs(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs with the same bytes, and those others with at least a count that no more than ``most`` reach."""
    magnitude = F.floor(F.log2("n")).cast("int").alias("magnitude")
    sizes = {r.magnitude: r["count"] for r in pairs.where("not same").groupBy(magnitude).count().collect()}
    least = max(sizes, default=0) + 1
    while least > 0 and sum(n for k, n in sizes.items() if k >= least - 1) <= most:
        least -= 1
    return pairs.where(F.col("same") | (F.floor(F.log2("n")) >= least))


def align_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer_json: bytes, model: bytes, doc_id: str = "doc_id", text: str = "text",
    frequent: int = FREQUENT_PAIRS,
) -> tuple[DataFrame, DataFrame]:
    """Alignment of two tokenizers: a row for every document, and a row for every pair of tokens.

    Documents have their id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent of its B token), ``count_sum`` (the corpus-wide counts of its links' pairs) and ``groups_sha256``. Pairs have
    ``a``, ``b``, ``same`` bytes, their count ``n`` and whether they are the ``best`` of b.

    Null and empty texts, and those that either tokenizer doesn't give back byte for byte, have no tokens. Repeated rows
    count and are returned each time, rows without an id as well. Other columns are ignored.
    """
    files, vocabularies = (tokenizer_json, model), Alignment(tokenizer_json, model).vocabularies
    found = encoded(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), files)
    documents = stored(spark, found.withColumn("row", F.monotonically_increasing_id()).select("row", *found.columns), "token-ids")
    counted = stored(spark, pair_counts(documents, vocabularies), "token-pairs")
    most = counted.groupBy("b").agg(F.max("n").alias("most"))
    pairs = stored(spark, counted.join(most, "b").select("a", "b", "same", "n", (F.col("n") == F.col("most")).alias("best")), "marked-pairs")

    known = frequent_pairs(pairs, frequent).toPandas()
    width = int(known.b.max()) + 1 if len(known) else 1
    known = known.assign(pair=known.a * width + known.b).sort_values("pair")
    shared = spark.sparkContext.broadcast((vocabularies, width, known.pair.to_numpy(), known.n.to_numpy(), known.best.to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, width, codes, counts, best = shared.value
        for batch in batches:
            totals, others, rest = np.zeros((3, len(batch)), np.int64), np.zeros(len(batch) + 1, np.int32), []
            for first, number, a, b, _ in links_of(batch, both):
                code = np.where(b < width, a * width + b, -1)
                place = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
                hit = codes[place] == code if len(codes) else np.zeros(len(code), bool)
                values = np.zeros((3, len(code) + 1), np.int64)
                values[0, 1:] = 1
                if len(codes):
                    values[1, 1:], values[2, 1:] = hit & best[place], np.where(hit, counts[place], 0)
                ends = np.concatenate(([0], np.cumsum(number)))
                totals[:, first : first + len(number)] = np.diff(np.cumsum(values, axis=1)[:, ends], axis=1)
                missed = np.flatnonzero(~hit)
                others[1 + first : 1 + first + len(number)] = np.diff(np.searchsorted(missed, ends))
                rest.append((a[missed], b[missed]))
            found = [np.concatenate(side) for side in zip(*rest, strict=True)] or [np.empty(0, np.int64)] * 2
            unknown = pa.ListArray.from_arrays(pa.array(np.cumsum(others, dtype=np.int32)), pa.StructArray.from_arrays([*map(pa.array, found)], names=["a", "b"]))
            columns = [*batch.columns[:-3], *map(pa.array, totals), unknown]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-3], "n_links", "n_best", "count_sum", "rest"])

    kept = documents.select("row", "id", "n_a", "n_b", "n_groups", "groups_sha256", "n_bytes", "a", "b")
    schema = f"row bigint, id {found.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, " \
        "n_links bigint, n_best bigint, count_sum bigint, rest array<struct<a: bigint, b: bigint>>"
    scored = stored(spark, kept.mapInArrow(run, schema), "aligned-documents")
    others = (
        scored.select("row", F.inline("rest")).join(pairs, ["a", "b"]).groupBy("row")
        .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_count"))
    )
    aligned = scored.join(others, "row", "left").select(
        F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")
    return aligned, pairs


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document fit together."""
    docs = table(spark, folder, "documents")
    return align_tokens(spark, docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))[0]
