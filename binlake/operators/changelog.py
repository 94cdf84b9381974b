"""From landed change envelopes to ordered changelog records.

A change is identified by its log position and row identity:
``(file, pos, row, db, table, msg_key)``. The same change can land more than
once (exact duplicate rows, re-deliveries after a restart); every operator that
counts or applies changes works on :func:`distinct_changes`, which keeps one
copy per change, its smallest ``feed_offset`` and its earliest ``arrival_ts``.

Log order is ``(file, pos, row)``; inside one envelope an update gives its
before image (``sub`` 0) ahead of its after image (``sub`` 1).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_OPS = ("r", "c", "u", "d")
LOG_OPS = ("c", "u", "d")
WRITE_OPS = ("r", "c", "u")

#: Columns that identify one change; copies share all of them.
CHANGE_KEY = ("file", "pos", "row", "db", "table", "msg_key")
#: Log order of changes.
LOG_ORDER = ("file", "pos", "row")

INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"


def flatten_source(feed: DataFrame, topic_fallback: bool = False) -> DataFrame:
    """Lift the envelope header to top-level columns.

    ``db``/``table`` come from ``source``. With ``topic_fallback`` a row
    without source (a tombstone) takes them from its topic
    ``<server>.<db>.<table>``.
    """
    topic_parts = F.split(F.col("topic"), r"\.", 3)
    db, table = F.col("source.db"), F.col("source.table")
    if topic_fallback:
        no_source = F.col("source").isNull()
        db = F.when(no_source, F.get(topic_parts, 1)).otherwise(db)
        table = F.when(no_source, F.get(topic_parts, 2)).otherwise(table)
    return feed.select(
        "*",
        db.alias("db"),
        table.alias("table"),
        F.col("source.file").alias("file"),
        F.col("source.pos").alias("pos"),
        F.col("source.row").alias("row"),
        F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("source.gtid").alias("gtid"),
        (F.col("source.snapshot") == F.lit("true")).alias("snapshot"),
    ).drop("source")


def skip_operations(feed: DataFrame, skipped: Iterable[str] = ("d",)) -> DataFrame:
    """Drop envelopes whose op is in ``skipped``; null ops (DDL, tombstones) stay."""
    skipped = tuple(skipped)
    if not skipped:
        return feed
    return feed.where(F.col("op").isNull() | ~F.col("op").isin(*skipped))


def filter_tables(feed: DataFrame, database: str = "shop", patterns: str | None = None) -> DataFrame:
    """Keep rows of ``database`` whose ``db.table`` fully matches one of the patterns.

    ``patterns`` is a comma list of regular expressions (default ``<database>.*``),
    each anchored at both ends. Input must carry ``db`` and ``table``
    (see :func:`flatten_source`).
    """
    pats = [p.strip() for p in (patterns or f"{database}.*").split(",") if p.strip()]
    name = F.concat_ws(".", F.col("db"), F.col("table"))
    match = F.lit(False)
    for p in pats:
        match = match | name.rlike(f"^(?:{p})$")
    return feed.where((F.col("db") == F.lit(database)) & match)


def distinct_changes(feed: DataFrame, ops: Iterable[str] = ROW_OPS, where: Column | None = None,
                     key: Iterable[str] = CHANGE_KEY) -> DataFrame:
    """One row per change: copies collapse to the smallest ``feed_offset``.

    ``feed`` must be flattened (:func:`flatten_source`). Row changes and the
    ``where`` filter (on key columns such as db and table) are selected before
    the shuffle, so they reach the Parquet scan; ``ops`` then selects among the
    collapsed changes by the op of their first copy. The aggregation has a
    map-side partial step; its key contains the log position, so no single
    change key can be hot.
    """
    df = feed.where(F.col("op").isin(*ROW_OPS))
    if where is not None:
        df = df.where(where)
    key = list(key)
    carried = [c for c in ("before", "after", "source_ts_ms", "gtid", "snapshot", "ts_ms", "ddl", "topic")
               if c in df.columns and c not in key]
    # The op travels as a small integer code: with only fixed-width buffers
    # (offset, arrival, op code, times) the aggregation can run as a hash
    # aggregation whenever the images are not needed downstream.
    aggs = [F.min("feed_offset").alias("feed_offset"), F.min("arrival_ts").alias("arrival_ts"),
            F.min_by(_op_code(F.col("op")), "feed_offset").alias("_op")]
    aggs += [F.min_by(c, "feed_offset").alias(c) for c in carried]
    out = df.groupBy(*key).agg(*aggs)
    out = out.withColumn("op", _op_name(F.col("_op"))).drop("_op")
    ops = tuple(ops)
    if set(ops) != set(ROW_OPS):
        out = out.where(F.col("op").isin(*ops))
    return out


def _op_code(op: Column) -> Column:
    return (F.when(op == "r", 0).when(op == "c", 1).when(op == "u", 2).when(op == "d", 3)).cast("tinyint")


def _op_name(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in ROW_OPS]), code.cast("int") + 1)


def to_changelog(changes: DataFrame) -> DataFrame:
    """Turn envelopes into changelog records.

    ``r``/``c`` give ``+I`` (after image), ``d`` gives ``-D`` (before image) and
    ``u`` gives ``-U`` (before, sub 0) and ``+U`` (after, sub 1). Rows with any
    other op (DDL, tombstones) give nothing. Adds ``kind``, ``sub`` and ``json``.
    """
    def rec(kind: str, sub: int, image: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(sub).alias("sub"), F.col(image).alias("json"))

    op = F.col("op")
    records = (F.when(op.isin("r", "c"), F.array(rec(INSERT, 0, "after")))
               .when(op == "d", F.array(rec(DELETE, 0, "before")))
               .when(op == "u", F.array(rec(UPDATE_BEFORE, 0, "before"), rec(UPDATE_AFTER, 1, "after"))))
    return (changes.withColumn("_rec", F.explode(records))
            .select("*", "_rec.kind", "_rec.sub", "_rec.json").drop("_rec"))


def msg_key_id(msg_key: Column) -> Column:
    """The ``id`` of a message key such as ``{"id":123}``, as bigint."""
    return F.from_json(msg_key, "id bigint").getField("id")


def seq_struct(*extra: str) -> Column:
    """Orderable log position (``file``, ``pos``, ``row`` and any ``extra``)."""
    return F.struct(*[F.col(c) for c in (*LOG_ORDER, *extra)])


def epoch_ms_to_ts(col: Column) -> Column:
    return F.timestamp_millis(col)


def ms_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (timestamps), rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000).cast("bigint"))
