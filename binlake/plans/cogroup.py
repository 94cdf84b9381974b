"""Jobs over the two key/value line streams: parsing, session co-grouping,
rendering, running output, user functions, per-key summaries and the
streaming co-group job."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.operators import sessions as se
from binlake.session import new_work_dir, ship_package
from binlake.sources.tables import landing_of, read_table, stream_table
from binlake.streaming.clean_feed import run_available
from binlake.streaming.sessions import emitted, start_sessions


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_lines")


def parse_kv_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Accepted lines as (stream, arrival_ts, key, value); rejected lines go to quarantine."""
    parsed, rejected = se.parse_lines(_lines(spark, folder))
    rejected.write.mode("overwrite").parquet(quarantine or new_work_dir(spark, "kv_quarantine"))
    return parsed


PARSE_KV_LINES_SQL = """
WITH p AS (SELECT stream, arrival_ts::TIMESTAMP AS arrival_ts, line, string_split(line, ',') AS parts FROM kv_lines),
t AS (SELECT *, len(parts) - coalesce(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) - 1,
                                      len(parts)) AS kept FROM p)
SELECT stream, arrival_ts, parts[1] AS key, parts[2] AS value FROM t WHERE kept >= 2
"""


def _sessionized(spark: SparkSession, folder: str, gap_seconds: int) -> DataFrame:
    parsed, _ = se.parse_lines(_lines(spark, folder))
    return se.assign_sessions(parsed, gap_seconds)


def session_cogroup(spark: SparkSession, folder: str, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """Both streams grouped by key into shared sessions with a ``gap_seconds`` gap."""
    return se.sessions(_sessionized(spark, folder, gap_seconds), gap_seconds)


SESSION_COGROUP_SQL = f"""
WITH p AS ({PARSE_KV_LINES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ts, stream, value) AS rn FROM p),
g AS (SELECT *, lag(arrival_ts) OVER (PARTITION BY key ORDER BY rn) AS prev FROM n),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR arrival_ts - prev > INTERVAL 30 SECOND THEN 1 ELSE 0 END)
               OVER (PARTITION BY key ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 30 SECOND AS session_end,
       coalesce(list(value ORDER BY arrival_ts, value) FILTER (WHERE stream = 'first'), []) AS first_values,
       coalesce(list(value ORDER BY arrival_ts, value) FILTER (WHERE stream = 'second'), []) AS second_values
FROM s GROUP BY key, sid
"""


def render_cogroup(spark: SparkSession, folder: str, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """Each co-grouped session folded into one text with two headers."""
    s = session_cogroup(spark, folder, gap_seconds)
    return s.select("key", "session_start",
                    se.render(F.col("key"), F.col("first_values"), F.col("second_values")).alias("text"))


RENDER_COGROUP_SQL = f"""
WITH s AS ({SESSION_COGROUP_SQL})
SELECT key, session_start,
       'data stream first:' || chr(10) || array_to_string(list_transform(first_values, lambda v: key || '=>' || v || chr(10)), '')
       || 'data stream second:' || chr(10) || array_to_string(list_transform(second_values, lambda v: key || '=>' || v), '') AS text
FROM s
"""


def running_cogroup(spark: SparkSession, folder: str, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """For every line, the contents so far of the session it joins."""
    return se.running_sessions(_sessionized(spark, folder, gap_seconds), gap_seconds)


def session_summary(spark: SparkSession, folder: str, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """Per key: sessions, two-sided sessions, largest session and accepted lines."""
    s = session_cogroup(spark, folder, gap_seconds)
    size = F.size("first_values") + F.size("second_values")
    return s.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when((F.size("first_values") > 0) & (F.size("second_values") > 0), 1)).alias("two_sided"),
        F.max(size).cast("int").alias("largest"), F.sum(size).cast("bigint").alias("lines"))


SESSION_SUMMARY_SQL = f"""
WITH s AS ({SESSION_COGROUP_SQL})
SELECT key, count(*) AS sessions, count(*) FILTER (WHERE len(first_values) > 0 AND len(second_values) > 0) AS two_sided,
       max(len(first_values) + len(second_values))::INTEGER AS largest, sum(len(first_values) + len(second_values))::BIGINT AS lines
FROM s GROUP BY key
"""


# ------------------------------------------------------------- user functions

COGROUP_OUTPUT = "key string, session_start timestamp, stream string, lines long, distinct_values long, longest_value int"


def side_profile(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """Example user function: one row per non-empty side of a session."""
    rows = []
    for name, side in (("first", first), ("second", second)):
        if len(side):
            vals = side["value"].tolist()
            rows.append((side["key"].iloc[0], side["session_start"].iloc[0], name, len(side),
                         len(set(vals)), max(map(len, vals))))
    return pd.DataFrame(rows, columns=["key", "session_start", "stream", "lines", "distinct_values", "longest_value"])


def cogroup_apply(spark: SparkSession, folder: str, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame] = side_profile,
                  schema: str = COGROUP_OUTPUT, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """Run a pandas function over both sides of every co-grouped session.

    ``fn`` gets each session's two sides as pandas DataFrames, of which one may
    be empty, and may return any number of rows.
    """
    ship_package(spark)
    return se.apply_to_sides(_sessionized(spark, folder, gap_seconds), fn, schema)


def cogroup_columns(sessions: DataFrame, fn: Callable[[F.Column, F.Column, F.Column], F.Column]) -> DataFrame:
    """Built-in-expression form of the co-group function.

    ``fn(key, first_values, second_values)`` returns an array of structs built
    from Spark expressions; each element becomes one output row. The work stays
    inside the JVM (no Python), one session row at a time.
    """
    rows = fn(F.col("key"), F.col("first_values"), F.col("second_values"))
    return sessions.select("key", "session_start", F.explode(rows).alias("_r")).select("key", "session_start", "_r.*")


def value_pairs_in_order(key: F.Column, first: F.Column, second: F.Column) -> F.Column:
    """Example expression: each side's values with their position in the session's side."""
    def side(name, values):
        return F.transform(values, lambda v, i: F.struct(F.lit(name).alias("stream"), (i + 1).alias("position"),
                                                         v.alias("value")))
    return F.concat(side("first", first), side("second", second))


# -------------------------------------------------------------- streaming job

def tag_streams(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two raw line streams ``(arrival_ts, line)`` tagged ``first`` and ``second``."""
    def tagged(df, name):
        return df.select(F.lit(name).alias("stream"), "arrival_ts", "line")
    return tagged(first, se.FIRST).unionByName(tagged(second, se.SECOND))


def cogroup_lines_job(spark: SparkSession, folder: str, gap_seconds: int = se.GAP_SECONDS,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole co-group job over the folder's landed lines, the two streams read as two file streams.

    ``max_files_per_trigger`` bounds each micro-batch; it does not change the result.
    """
    work = new_work_dir(spark, "cogroup")

    def one(name):
        return (stream_table(spark, landing_of(folder, "kv_lines"), "kv_lines", max_files_per_trigger=max_files_per_trigger)
                .where(F.col("stream") == name))

    lines = tag_streams(one(se.FIRST), one(se.SECOND))
    run_available(start_sessions(lines, f"{work}/sessions", f"{work}/ckpt", gap_seconds))
    return emitted(spark, f"{work}/sessions")


def running_text(spark: SparkSession, folder: str, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """Batch form of the co-group job's output: every line with its rendered session so far."""
    r = running_cogroup(spark, folder, gap_seconds)
    return r.select("stream", "arrival_ts", "key",
                    se.render(F.col("key"), F.col("first_values"), F.col("second_values")).alias("text"))


RUNNING_COGROUP_SQL = f"""
WITH p AS ({PARSE_KV_LINES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ts, stream, value) AS rn FROM p),
g AS (SELECT *, lag(arrival_ts) OVER (PARTITION BY key ORDER BY rn) AS prev FROM n),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR arrival_ts - prev > INTERVAL 30 SECOND THEN 1 ELSE 0 END)
               OVER (PARTITION BY key ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM g),
st AS (SELECT *, min(arrival_ts) OVER (PARTITION BY key, sid) AS session_start FROM s)
SELECT a.stream, a.arrival_ts, a.key, a.value, a.session_start,
       coalesce(list(b.value ORDER BY b.arrival_ts, b.value) FILTER (WHERE b.stream = 'first'), []) AS first_values,
       coalesce(list(b.value ORDER BY b.arrival_ts, b.value) FILTER (WHERE b.stream = 'second'), []) AS second_values
FROM st a JOIN st b ON a.key = b.key AND a.sid = b.sid AND b.arrival_ts <= a.arrival_ts
GROUP BY a.stream, a.arrival_ts, a.key, a.value, a.session_start, a.rn
"""
