"""Session co-grouping as a stream over landed lines, in any order of files.

Each micro-batch looks up the stored sessions that its lines may extend or
join, puts their lines together and runs the batch session operator on them.
A session that ended more than the gap before every new line is never looked
up again, so what a micro-batch reads follows its own lines, not the history.

Folders under ``root``, each with one sub-folder per micro-batch:

* ``sessions``: new versions of the touched sessions, and markers for sessions
  that became part of another one;
* ``emitted``: for each new line, the session's contents so far as text. If a
  file lands late, the session's later lines are emitted again, and a reader
  takes the newest rows per key and instant;
* ``quarantine``: lines with fewer than two fields.

A micro-batch reads only what earlier ones wrote and replaces its own folders,
so repeating it after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.operators import sessions as se
from binlake.operators.ordered import checkpointed
from binlake.sinks.keyed import _fs_exists

STORED = ("key string, session_start timestamp, last_arrival timestamp, live boolean, "
          "lines array<struct<arrival_ts:timestamp,stream:string,value:string>>, batch bigint")
EMITTED = "stream string, arrival_ts timestamp, key string, text string, batch bigint"
SLICE_SECONDS = 3600


def _slice(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(SLICE_SECONDS * 1_000_000))


def stored_sessions(spark: SparkSession, root: str, within: Column | None = None) -> DataFrame:
    """The newest version of each stored session; ``within`` filters the versions that are read.

    Versions of a session only grow, so a filter on overlap with a time span
    that lets an old version pass lets the newest pass too.
    """
    path = f"{root}/sessions"
    log = spark.read.schema(STORED).parquet(path) if _fs_exists(spark, path) else spark.createDataFrame([], STORED)
    if within is not None:
        log = log.where(within)
    newest = F.max_by(F.struct("last_arrival", "live", "lines"), "batch").alias("_v")
    return log.groupBy("key", "session_start").agg(newest).select("key", "session_start", "_v.*").where("live")


def apply_lines(batch: DataFrame, batch_id: int, root: str, gap_seconds: int = se.GAP_SECONDS) -> None:
    """Merge one micro-batch of raw lines into the stored sessions and emit its running contents."""
    spark, gap = batch.sparkSession, F.make_interval(secs=F.lit(gap_seconds))
    parsed, rejected = se.parse_lines(batch)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
    new = checkpointed(parsed)
    first, last = new.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    if first is None:
        return
    near = ((F.col("batch") < batch_id) & (F.col("last_arrival") >= F.lit(first) - gap)
            & (F.col("session_start") <= F.lit(last) + gap))
    stored = stored_sessions(spark, root, near).withColumn("_slice", F.explode(F.sequence(
        _slice(F.col("session_start") - gap), _slice(F.col("last_arrival") + gap))))
    arrivals = new.select(F.col("key").alias("_key"), F.col("arrival_ts").alias("_at")).withColumn("_at_slice", _slice(F.col("_at")))
    touched = checkpointed(stored.join(
        arrivals, (F.col("key") == F.col("_key")) & (F.col("_slice") == F.col("_at_slice"))
        & F.col("_at").between(F.col("session_start") - gap, F.col("last_arrival") + gap), "left_semi")
        .drop("_slice").dropDuplicates(["key", "session_start"]))

    old = touched.select("key", F.explode("lines").alias("_l")).select(
        "_l.stream", "_l.arrival_ts", "key", "_l.value", F.lit(False).alias("is_new"))
    lines = checkpointed(se.assign_sessions(new.withColumn("is_new", F.lit(True)).unionByName(old), gap_seconds))

    changed_from = lines.where("is_new").groupBy("key", "session_start").agg(F.min("arrival_ts").alias("_from"))
    running = se.running_sessions(lines, gap_seconds).join(changed_from, ["key", "session_start"])
    (running.where(F.col("arrival_ts") >= F.col("_from"))
     .select("stream", "arrival_ts", "key", se.render(F.col("key"), F.col("first_values"), F.col("second_values")).alias("text"))
     .write.mode("overwrite").parquet(f"{root}/emitted/batch={batch_id}"))

    sessions = lines.groupBy("key", "session_start").agg(
        F.max("arrival_ts").alias("last_arrival"), F.lit(True).alias("live"),
        F.collect_list(F.struct("arrival_ts", "stream", "value")).alias("lines"))
    absorbed = touched.select("key", "session_start", "last_arrival", F.lit(False).alias("live"),
                              F.lit(None).cast(sessions.schema["lines"].dataType).alias("lines")).join(
        sessions.select("key", "session_start"), ["key", "session_start"], "left_anti")
    sessions.unionByName(absorbed).write.mode("overwrite").parquet(f"{root}/sessions/batch={batch_id}")


def start_sessions(lines: DataFrame, root: str, checkpoint: str, gap_seconds: int = se.GAP_SECONDS,
                   available_now: bool = True):
    """Start the co-group over a stream of raw lines (``stream``, ``arrival_ts``, ``line``)."""
    writer = (lines.writeStream.foreachBatch(lambda df, n: apply_lines(df, n, root, gap_seconds))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def cogrouped(spark: SparkSession, root: str, gap_seconds: int = se.GAP_SECONDS) -> DataFrame:
    """The sessions so far, open ones included, in the shape of the batch co-group."""
    lines = stored_sessions(spark, root).select("key", "session_start", F.explode("lines").alias("_l"))
    return se.sessions(lines.select("key", "session_start", "_l.*"), gap_seconds)


def emitted(spark: SparkSession, root: str) -> DataFrame:
    """For each line its session's contents when it arrived, late files taken into account."""
    path = f"{root}/emitted"
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], EMITTED).drop("batch")
    rows = spark.read.schema(EMITTED).parquet(path)
    newest = rows.groupBy("key", "arrival_ts").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["key", "arrival_ts", "batch"], "left_semi").select("stream", "arrival_ts", "key", "text")
