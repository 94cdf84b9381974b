"""Per-key ordered scans that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a key
holding a third of the feed would then be processed by a single core. These
helpers split each key's rows by a caller-chosen *bucket* (a coarse, monotone
function of the order, such as a log-position range or a time slice):

1. the neighbour inside the bucket comes from a window over ``(key, bucket)``;
2. each ``(key, bucket)`` is summarised by an aggregate with a map-side partial
   step, so the hot key's summary is one small row per bucket;
3. the value carried in from earlier (or later) buckets comes from a window over
   those summaries, whose size per key is bounded by the number of buckets;
4. the carried value is joined back on ``(key, bucket)``.

The input is checkpointed once, so its upstream runs once; the full data is
shuffled only for the in-bucket window, whose partitioning the join back reuses.

The bucket expression must be non-decreasing in the order. Order columns must
break ties for a deterministic result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binlake.session import checkpoint_root

_BUCKET = "_bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the session's checkpoint folder.

    Use it when one input feeds several ordered scans (pass ``checkpoint=False``
    to them) or other branches, so its upstream runs once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_bucket(df: DataFrame, bucket: Column, keys: Sequence[str], checkpoint: bool = True) -> DataFrame:
    """Add the bucket and checkpoint the input.

    The in-bucket window and the per-bucket summary both read the input; the
    two branches need different columns, so Spark would otherwise compute the
    upstream (scan and de-duplication shuffle) twice. A reliable checkpoint to
    the session's checkpoint folder runs it once and cuts lineage for recovery.
    """
    df = df.withColumn(_BUCKET, bucket)
    return checkpointed(df) if checkpoint else df


def _join_back(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-(key, bucket) carries onto rows; null keys match null keys."""
    names = [*keys, _BUCKET]
    c = carry.select(*[F.col(k).alias(f"_c_{i}") for i, k in enumerate(names)], "_carry")
    cond = [rows[k].eqNullSafe(c[f"_c_{i}"]) for i, k in enumerate(names)]
    return rows.join(c, cond, "left").drop(*[f"_c_{i}" for i in range(len(names))])


def neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: Column,
             name: str, *, direction: str = "prev", where: Column | None = None,
             include_current: bool = False, checkpoint: bool = True) -> DataFrame:
    """Add column ``name``: ``value`` of the nearest row of the same key before
    (``direction="prev"``) or after (``"next"``) the current row in ``order``,
    among rows where ``where`` holds. ``include_current`` lets the current row
    count as its own neighbour. ``checkpoint=False`` when ``df`` is already
    checkpointed (see :func:`checkpointed`)."""
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    cond = where if where is not None else F.lit(True)
    desc = direction == "next"
    v = F.when(cond, value)
    o = F.when(cond, F.struct(*_cols(order)))
    order_cols = [c.desc() if desc else c.asc() for c in _cols(order)]
    bucket_col = F.col(_BUCKET).desc() if desc else F.col(_BUCKET).asc()
    df = _with_bucket(df, bucket, keys, checkpoint)

    end = Window.currentRow if include_current else -1
    w_in = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    inner = df.withColumn("_inner", F.last(v, ignorenulls=True).over(w_in))

    edge = F.min_by(v, o) if desc else F.max_by(v, o)
    summary = df.groupBy(*keys, _BUCKET).agg(edge.alias("_edge"))
    w_b = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, _BUCKET, F.last("_edge", ignorenulls=True).over(w_b).alias("_carry"))

    out = _join_back(inner, carry, keys)
    return out.withColumn(name, F.coalesce(F.col("_inner"), F.col("_carry"))).drop("_inner", "_carry", _BUCKET)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str,
                  where: Column | None = None, checkpoint: bool = True) -> DataFrame:
    """Add ``name``: how many rows of the same key up to and including the
    current one (in ``order``) satisfy ``where``."""
    cond = where if where is not None else F.lit(True)
    df = _with_bucket(df, bucket, keys, checkpoint)
    w_in = (Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("_inner", F.count(F.when(cond, F.lit(1))).over(w_in))
    summary = df.groupBy(*keys, _BUCKET).agg(F.count(F.when(cond, F.lit(1))).alias("_n"))
    w_b = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, _BUCKET, F.sum("_n").over(w_b).alias("_carry"))
    out = _join_back(inner, carry, keys)
    return (out.withColumn(name, (F.col("_inner") + F.coalesce(F.col("_carry"), F.lit(0))).cast("bigint"))
            .drop("_inner", "_carry", _BUCKET))


#: Log-position bucket width: 16 MiB of binlog. A bucket holds at most the
#: events written in that many bytes, which bounds the work of one window group.
LOG_BUCKET_BYTES = 1 << 24


def log_bucket(bytes_per_bucket: int = LOG_BUCKET_BYTES) -> Column:
    """Monotone bucket of ``(file, pos)`` for :func:`neighbor` over log order."""
    return F.struct(F.col("file"), F.floor(F.col("pos") / F.lit(bytes_per_bucket)).cast("bigint").alias("slice"))


def time_bucket(ts: str, seconds: int = 300) -> Column:
    """Monotone bucket of a timestamp column: ``seconds``-wide slices."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")
