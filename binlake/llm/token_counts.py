"""Token counts of whole texts through a cache keyed by content and tokenizer version.

The cache is a Parquet table of (tokenizer digest, content digest, tokens). A run joins the digests of its texts to
it, encodes one copy of each text that is missing, and appends the new counts. One job at a time may write to a cache.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, stored, table, tokenizer_file
from binlake.llm.encoding import Remembered
from binlake.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
TOKEN_LIMIT = 4096
#: The tokenizer writes a blank as U+2581, and none of its pieces holds one behind another character.
PART = re.compile("[ ▁]*[^ ▁]+|[ ▁]+")


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> Callable[[bytes], int]:
    """A function from a UTF-8 text to its number of pieces under a sentencepiece model.

    With an identity normalizer and no piece that crosses into a blank, a text has the pieces of its blank-led parts.
    The library itself adds a blank to what it is given, which stands for the first blank of each part.
    """
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    if any("▁" in library.id_to_piece(i).lstrip("▁") for i in range(library.get_piece_size())):
        raise ValueError("the model has pieces that run across blanks")
    if library.encode("a  ① ", out_type=str)[-1] != "▁":
        raise ValueError("the model's normalizer changes texts")
    known = Remembered(lambda part: len(library.encode(part[1:])) if len(part) > 1 else 1)
    return lambda text: sum(map(known.__getitem__, PART.findall(" " + text.decode()))) if text else 0


def tokenizer_digest(model: bytes) -> str:
    """Digest of the model file and of the library's version, either of which can change a count."""
    import sentencepiece

    return hashlib.sha256(model + sentencepiece.__version__.encode()).hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``, empty if nothing was written there yet."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where):
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    spark: SparkSession, docs: DataFrame, model: bytes, cache: str, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """For every row of ``docs`` its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    A null text counts as empty (0 bytes, 0 tokens). Repeated rows are all returned, and so are rows without an id.
    Other columns are ignored, whatever their names.
    """
    version = tokenizer_digest(model)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    keyed = stored(
        spark, docs.select(F.col(doc_id).alias("id"), F.octet_length(content).cast("bigint").alias("n_bytes"), digest.alias("digest")),
        "text-digests",
    )
    mine = F.col("tokenizer") == version
    # One row stands for all copies. The texts then meet small rows under their own ids, so copies skew nothing.
    missing = (
        keyed.groupBy("digest").agg(F.min("id").alias("first_id"))
        .join(read_cache(spark, cache).where(mine), "digest", "left_anti")
    )
    texts = docs.select(F.col(doc_id).alias("id"), content.alias("text"), digest.alias("digest"))
    fresh = texts.join(
        missing.withColumnRenamed("digest", "missing").hint("shuffle_hash"),
        F.col("id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("missing")), "left_semi",
    )
    shared = spark.sparkContext.broadcast(model)

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        count = piece_counter(shared.value)
        return lambda found: ([(count(t),)] for t in found)

    counted = map_texts(fresh, ["digest"], "text", "n_tokens bigint", make)
    (
        counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
        .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    )
    counts = read_cache(spark, cache).where(mine).select("digest", "n_tokens")
    return keyed.join(counts, "digest", "left").select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = count_tokens(
        spark, table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), new_work_dir(spark, "token-count-cache"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
