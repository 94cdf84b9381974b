"""Key/value line streams: parsing, per-key sessions and their rendering.

Sessions are gap-based: a key's lines belong to one session while each arrives
at most ``gap`` after the previous one. The previous arrival and the session
start are found with :func:`binlake.operators.ordered.neighbor` over time
slices, so a key holding a tenth of all lines is spread over many tasks; the
session contents are then collected with a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binlake.operators.ordered import neighbor, time_bucket

FIRST, SECOND = "first", "second"
GAP_SECONDS = 30
LINE_ORDER = ["arrival_ts", "stream", "value"]


def split_fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def accepted(line: Column) -> Column:
    """At least two fields remain after dropping trailing empty ones."""
    parts = split_fields(line)
    return F.exists(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), lambda x: x != "") & (F.size(parts) >= 2)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``line`` on commas into ``key`` and ``value`` (exactly as written).

    Returns ``(parsed, rejected)``: lines with fewer than two fields after
    removing trailing empty fields are rejected with a reason.
    """
    parts = split_fields(F.col("line"))
    ok = accepted(F.col("line"))
    parsed = lines.where(ok).select("stream", "arrival_ts", F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
    rejected = lines.where(~ok).select("stream", "arrival_ts", "line", F.lit("fewer than two fields").alias("reason"))
    return parsed, rejected


def assign_sessions(parsed: DataFrame, gap_seconds: int = GAP_SECONDS, slice_seconds: int = 300) -> DataFrame:
    """Add ``session_start``: the first arrival of the line's session.

    A line starts a session when the key's previous line arrived more than
    ``gap_seconds`` before it (or there is none); a gap of exactly
    ``gap_seconds`` stays in the session.
    """
    bucket = time_bucket("arrival_ts", slice_seconds)
    df = neighbor(parsed, ["key"], LINE_ORDER, bucket, F.col("arrival_ts"), "_prev")
    starts = (F.col("_prev").isNull()
              | (F.unix_micros("arrival_ts") - F.unix_micros("_prev") > F.lit(gap_seconds * 1_000_000)))
    df = df.withColumn("_starts", starts)
    df = neighbor(df, ["key"], LINE_ORDER, bucket, F.col("arrival_ts"), "session_start",
                  where=F.col("_starts"), include_current=True)
    return df.drop("_prev", "_starts")


def _sorted_values(stream: str) -> Column:
    items = F.collect_list(F.when(F.col("stream") == stream, F.struct("arrival_ts", "value")))
    return F.transform(F.array_sort(items), lambda x: x["value"])


def sessions(lines_with_sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per (key, session) with both sides' values in arrival order
    (ties by value, repeats kept); an empty side is an empty array."""
    return (lines_with_sessions.groupBy("key", "session_start")
            .agg(F.max("arrival_ts").alias("_last"), _sorted_values(FIRST).alias("first_values"),
                 _sorted_values(SECOND).alias("second_values"))
            .select("key", "session_start",
                    (F.col("_last") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                    "first_values", "second_values"))


def render(key: Column, first_values: Column, second_values: Column) -> Column:
    """Two headers and ``key=>value`` items: first-side items end in a newline,
    second-side items have no separator and there is no final newline."""
    first = F.array_join(F.transform(first_values, lambda v: F.concat(key, F.lit("=>"), v, F.lit("\n"))), "")
    second = F.array_join(F.transform(second_values, lambda v: F.concat(key, F.lit("=>"), v)), "")
    return F.concat(F.lit("data stream first:\n"), first, F.lit("data stream second:\n"), second)


def running_sessions(lines_with_sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """For every line: its session's contents so far (lines arrived at or before it).

    The session's sorted contents are built once per session and joined back
    to its lines; each line keeps the prefix up to its arrival. The join is on
    ``(key, session_start)``; AQE splits an oversized session's lines across
    tasks.
    """
    def items(stream):
        return F.array_sort(F.collect_list(F.when(F.col("stream") == stream, F.struct("arrival_ts", "value"))))

    full = (lines_with_sessions.groupBy("key", "session_start")
            .agg(items(FIRST).alias("_f"), items(SECOND).alias("_s")))
    joined = lines_with_sessions.join(full, ["key", "session_start"])

    def upto(col):
        return F.transform(F.filter(col, lambda x: x["arrival_ts"] <= F.col("arrival_ts")), lambda x: x["value"])

    return joined.select("stream", "arrival_ts", "key", "value", "session_start",
                         upto(F.col("_f")).alias("first_values"), upto(F.col("_s")).alias("second_values"))


def whole_sessions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of one session after the other, from frames sorted by session; a session may span several frames."""
    held: list[pd.DataFrame] = []
    last = None
    for frame in frames:
        if frame.empty:
            continue
        keys, starts = frame["key"].to_numpy(), frame["session_start"].astype("int64").to_numpy()
        if held and last != (keys[0], starts[0]):
            yield pd.concat(held)
            held = []
        ends = np.flatnonzero((keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1])) + 1
        begin = 0
        for end in ends:
            yield pd.concat([*held, frame.iloc[begin:end]]) if held else frame.iloc[begin:end]
            held, begin = [], end
        held.append(frame.iloc[begin:])
        last = (keys[-1], starts[-1])
    if held:
        yield pd.concat(held)


def apply_to_sides(lines_with_sessions: DataFrame, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                   rows_at_once: int = 10_000) -> DataFrame:
    """The rows that ``fn`` returns for the two sides of every session, each side in arrival order.

    Sessions are many and mostly short, so Python workers get them in large batches rather than one by one.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, rows = [], 0
        for lines in whole_sessions(frames):
            n = int(np.count_nonzero(lines["stream"].to_numpy() == FIRST))
            out = fn(lines.iloc[:n].reset_index(drop=True), lines.iloc[n:].reset_index(drop=True))
            if len(out):
                made.append(out)
                rows += len(out)
            if rows >= rows_at_once:
                yield pd.concat(made, ignore_index=True)
                made, rows = [], 0
        if made:
            yield pd.concat(made, ignore_index=True)

    session = ["key", "session_start"]
    lines = lines_with_sessions.where(F.col("stream").isin(FIRST, SECOND)).select(*session, "stream", "arrival_ts", "value")
    # By size these lines would go to a few tasks, but it is the calls of ``fn`` that take the time.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(tasks, *session).sortWithinPartitions(*lines.columns).mapInPandas(run, schema)
