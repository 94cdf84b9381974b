"""How far the sources of a language are apart in their words, from bitmaps of terms by count.

A term's share in a source depends only on its count there. So a source is stored as one set of term numbers for each
count, in words of 64 bits. The bits that two sets have in common give how many terms have that count in one source and
this count in the other; the distance of the two shares is computed once and taken as often. Terms that a source lacks
follow by complement: every term starts at the distance of two absent ones, and what occurs changes that.

Shares are whole numbers of billionths with two added to each count, and all arithmetic is exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binlake.llm.common import stored, table
from binlake.session import ship_package

#: Runs of ASCII letters and characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Bytes of text after which a task hands on its counts.
TEXT_BYTES = 64 << 20
SHARE = "cast(1 + (cast({} + 2 as decimal(20,0)) * 1000000000) div greatest(cast({} as decimal(20,0)) + 2 * {}, 1) as bigint)"


def share(count: str, total: str, terms: str) -> F.Column:
    """A term's share in billionths, from its count, the count of all terms and the number of terms."""
    return F.expr(SHARE.format(count, total, terms))


def distance(p: str, q: str) -> F.Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by ``lang`` and ``source``, in parts that are to be summed.

    Every group also has a row with a null term, so that groups without terms are kept.
    """
    ship_package(docs.sparkSession)
    columns = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in found.items():
                n = len(times) + 1
                values = [
                    pa.array([lang] * n), pa.array([source] * n), pa.array([None, *map(bytes.decode, times)], pa.string()),
                    pa.array([0, *times.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, times)], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(values, names=columns)
            found.clear()

        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for group, text in zip(groups, batch.column(2), strict=True):
                whole = text.as_py()
                terms = TERM.findall(whole.lower())
                times, documents = found[group]
                times.update(terms)
                documents.update(set(terms))
                size += len(whole)
                if size > TEXT_BYTES:
                    yield from rows()
                    size = 0
        yield from rows()

    return docs.select("lang", "source", F.encode("text", "UTF-8").alias("text")).mapInArrow(
        run, "lang string, source string, term string, n bigint, docs bigint")


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def common_terms(levels: DataFrame) -> DataFrame:
    """For every two sources (a < b) of a language: what terms that occur in both change, in parts that are to be summed.

    ``levels`` holds ``lang``, ``block``, ``source``, the ``share`` of a count, that of absent terms (``absent``) and the
    ``terms`` of the block with that count, as bits.
    """
    ship_package(levels.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def add(rows: pa.Table) -> None:
            lang, sources = rows["lang"][0].as_py(), rows["source"].to_pylist()
            p, absent, terms = (rows[c].to_numpy() for c in ("share", "absent", "terms"))
            starts = [0, *(i for i in range(1, len(sources)) if sources[i] != sources[i - 1]), len(sources)]
            for start, end in zip(starts, starts[1:]):
                i, j = np.nonzero(terms[start:end, None] & terms[None, end:])
                i, j = i + start, j + end
                both = np.bitwise_count((terms[i] & terms[j]).view(np.uint64)).astype(np.int64)
                change = both * (_apart(p[i], p[j]) - _apart(p[i], absent[j]) - _apart(absent[i], p[j]) + _apart(absent[i], absent[j]))
                sums = np.zeros(len(sources) + 1, np.int64)
                np.add.at(sums, j, change)
                for first, last in zip(starts, starts[1:]):
                    if first >= end:
                        total[lang, sources[start], sources[first]] += int(sums[first:last].sum())

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
            if not len(rows):
                continue
            lang, block = rows["lang"].to_pylist(), rows["block"].to_numpy()
            cuts = [0, *(i for i in range(1, len(lang)) if block[i] != block[i - 1] or lang[i] != lang[i - 1])]
            for start, end in zip(cuts, cuts[1:]):
                add(rows.slice(start, end - start))
            rest = rows.slice(cuts[-1])
        if rest is not None:
            add(rest)
        keys = list(total)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([k[i] for k in keys], pa.string()) for i in range(3)), pa.array([total[k] for k in keys], pa.int64())],
            names=["lang", "a", "b", "value"])

    spread = levels.select("lang", "block", "source", "share", "absent", "terms").repartition("lang", "block")
    return spread.sortWithinPartitions("lang", "block", "source").mapInArrow(run, "lang string, a string, b string, value bigint")


def source_divergence(
    spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 10, top: int = 10,
) -> DataFrame:
    """Every source's distance to each other source of its language, and the terms that set it apart from the language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the item is the other source
    and the value sums the distances of all terms; in part ``term`` it is one of the ``top`` terms that are more frequent
    here than in the whole language. Only terms found in ``least_docs`` documents of the language count. Null texts and
    names count as empty, repeated rows as documents of their own; a language without such terms has distances of zero.
    """
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = stored(spark, term_counts(plain).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    known = (
        counts.where("term is not null").groupBy("lang", "term")
        .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
        .where(F.col("docs") >= least_docs).drop("docs")
    )
    # Terms of like frequency lie together, so that a block has few different counts. Written once, numbers are final.
    ordered = known.repartitionByRange("lang", "in_lang", "term").sortWithinPartitions("lang", "in_lang", "term")
    terms = stored(spark, ordered.withColumn("number", F.monotonically_increasing_id()), "numbered-terms")
    cells = terms.select("lang", "term", "number", "in_lang", F.inline("cells"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        spark,
        counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["n_terms", "lang_total", "total"]).withColumn("absent", share("0", "total", "n_terms")),
        "sources",
    )

    bit = F.expr("shiftleft(1L, cast(number & 63 as int))")
    by_count = cells.groupBy("lang", F.expr("shiftright(number, 6)").alias("block"), "source", "n").agg(F.bit_or(bit).alias("terms"))
    levels = stored(spark, by_count.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "n_terms")), "count-levels")

    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    sizes = levels.groupBy("lang", "source", "share", "absent").agg(F.sum(F.bit_count("terms")).alias("size"))
    one_sided = sizes.join(other, "lang").where("source != other").select(
        "lang", F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b"),
        (F.col("size") * (distance("share", "other_absent") - distance("absent", "other_absent"))).alias("value"))
    absent = groups.join(other, "lang").where("source < other").select(
        "lang", F.col("source").alias("a"), F.col("other").alias("b"), (F.col("n_terms") * distance("absent", "other_absent")).alias("value"))
    pairs = common_terms(levels).union(one_sided).union(absent).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    far = pairs.select("lang", "value", both_ways.alias("x")).select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")

    here = cells.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "n_terms")).withColumn("q", share("in_lang", "lang_total", "n_terms"))
    marked = here.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    return far.withColumn("rank", F.row_number().over(in_order)).union(
        marked.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of ``documents`` and the terms that mark each source."""
    return source_divergence(spark, table(spark, folder, "documents"))
