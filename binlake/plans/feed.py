"""Feed-level jobs: filtering, operation skipping, changelog records, de-duplication,
schema-change separation, raw envelopes, arrival stamping and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.operators import changelog as cl
from binlake.plans.sql_common import DISTINCT_CHANGES_SQL
from binlake.session import new_work_dir
from binlake.sinks.keyed import _fs_exists
from binlake.sources.tables import landing_of, read_feed, read_table, stream_feed
from binlake.streaming.clean_feed import run_available


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return cl.flatten_source(read_feed(spark, folder))


# --------------------------------------------------------------------- filters

def filter_tables(spark: SparkSession, folder: str, database: str = "shop", patterns: str | None = None) -> DataFrame:
    """Rows of one database whose ``db.table`` matches a pattern list (default: all its tables)."""
    flat = cl.flatten_source(read_feed(spark, folder), topic_fallback=True)
    return cl.filter_tables(flat, database, patterns).select("feed_offset", "db", "table")


FILTER_TABLES_SQL = """
WITH t AS (
  SELECT feed_offset,
         CASE WHEN source IS NULL THEN split_part(topic, '.', 2) ELSE source.db END AS db,
         CASE WHEN source IS NULL THEN split_part(topic, '.', 3) ELSE source."table" END AS "table"
  FROM cdc_feed)
SELECT feed_offset, db, "table" FROM t
WHERE db = 'shop' AND regexp_full_match(db || '.' || "table", 'shop.*')
"""


def skip_operations(spark: SparkSession, folder: str, skipped: tuple[str, ...] = ("d",)) -> DataFrame:
    """Feed rows whose op is not skipped (default: deletes); DDL and tombstones stay."""
    return cl.skip_operations(read_feed(spark, folder), skipped).select("feed_offset", "op")


SKIP_OPERATIONS_SQL = """
SELECT feed_offset, op FROM cdc_feed WHERE op IS NULL OR op <> 'd'
"""


# ------------------------------------------------------------------- changelog

def envelope_to_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope as changelog records (no de-duplication): +I, -U/+U or -D."""
    return cl.to_changelog(_feed(spark, folder)).select(
        "db", "table", "msg_key", "kind", "file", "pos", "row", "sub", "json")


ENVELOPE_TO_CHANGELOG_SQL = """
SELECT source.db AS db, source."table" AS "table", msg_key, r.kind, source.file AS file,
       source.pos AS pos, source."row" AS "row", r.sub, r.json
FROM cdc_feed,
     LATERAL (SELECT unnest(CASE
         WHEN op IN ('r', 'c') THEN [{'kind': '+I', 'sub': 0, 'json': after}]
         WHEN op = 'd' THEN [{'kind': '-D', 'sub': 0, 'json': before}]
         WHEN op = 'u' THEN [{'kind': '-U', 'sub': 0, 'json': before}, {'kind': '+U', 'sub': 1, 'json': after}]
         ELSE [] END) AS r) t(r)
"""


def changelog(spark: SparkSession, folder: str, ops=cl.ROW_OPS, where=None) -> DataFrame:
    """Changelog records of distinct changes (copies once), for downstream jobs."""
    return cl.to_changelog(cl.distinct_changes(_feed(spark, folder), ops=ops, where=where))


def route_records(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Tag records of registered tables with their target; records of other tables are dropped.

    Routing matches database and table together against the capture list.
    """
    targets = (tables.where("registered")
               .select(F.col("db"), F.col("table_name").alias("table"), "target").dropDuplicates(["db", "table"]))
    return records.join(targets, ["db", "table"])


def route_by_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split the shared changelog into one output folder per registered target."""
    out = output or new_work_dir(spark, "routed")
    routed = route_records(changelog(spark, folder), read_table(spark, folder, "source_tables")).select(
        "target", "msg_key", "kind", "file", "pos", "row", "sub", "json")
    routed.write.mode("overwrite").partitionBy("target").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select("target", "msg_key", "kind", "file", "pos", "row", "sub")


ROUTE_BY_TABLE_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL}),
rec AS (
  SELECT db, "table", msg_key, file, pos, "row", r.kind, r.sub
  FROM ch, LATERAL (SELECT unnest(CASE
         WHEN op IN ('r', 'c') THEN [{{'kind': '+I', 'sub': 0}}]
         WHEN op = 'd' THEN [{{'kind': '-D', 'sub': 0}}]
         ELSE [{{'kind': '-U', 'sub': 0}}, {{'kind': '+U', 'sub': 1}}] END) AS r) t(r))
SELECT s.target, rec.msg_key, rec.kind, rec.file, rec.pos, rec."row", rec.sub
FROM rec JOIN source_tables s ON s.db = rec.db AND s.table_name = rec."table" AND s.registered
"""


# --------------------------------------------------------------- de-duplication

def dedupe_rows(feed: DataFrame) -> DataFrame:
    """The landed feed with repeated deliveries removed.

    Same ``feed_offset`` means the same row. Row and schema changes are also
    copies when position, table, key and op agree; the smallest offset is kept.
    Tombstones (no source) are kept once per offset. Both halves are single
    aggregations keyed by values that include the log position or the offset,
    so no key is hot.
    """
    key = ["_file", "_pos", "_row", "_db", "_table", "msg_key", "op"]
    flat = feed.select("*", F.col("source.file").alias("_file"), F.col("source.pos").alias("_pos"),
                       F.col("source.row").alias("_row"), F.col("source.db").alias("_db"),
                       F.col("source.table").alias("_table"))
    payload = [c for c in feed.columns if c not in ("feed_offset", "msg_key", "op")]
    changes = (flat.where(F.col("_file").isNotNull() | F.col("ddl").isNotNull())
               .groupBy(*key)
               .agg(F.min("feed_offset").alias("feed_offset"),
                    *[F.min_by(c, "feed_offset").alias(c) for c in payload]))
    tombstones = (feed.where(F.col("source.file").isNull() & F.col("ddl").isNull())
                  .dropDuplicates(["feed_offset"]))
    cols = ["feed_offset", "msg_key", "op", *payload]
    return changes.select(*cols).unionByName(tombstones.select(*cols))


def dedupe_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the de-duplicated feed and return its offsets, topics, ops and arrival times."""
    out = output or new_work_dir(spark, "dedupe_feed")
    dedupe_rows(read_feed(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("feed_offset", "topic", "op", "arrival_ts")


DEDUPE_FEED_SQL = """
WITH one AS (
  SELECT feed_offset, any_value(topic) AS topic, any_value(op) AS op, any_value(arrival_ts)::TIMESTAMP AS arrival_ts,
         any_value(source) AS source, any_value(msg_key) AS msg_key, any_value(ddl) AS ddl
  FROM cdc_feed GROUP BY feed_offset),
kept AS (
  SELECT min(feed_offset) AS feed_offset FROM one
  WHERE source.file IS NOT NULL OR ddl IS NOT NULL
  GROUP BY source.file, source.pos, source."row", source.db, source."table", msg_key, op
  UNION
  SELECT feed_offset FROM one WHERE source.file IS NULL AND ddl IS NULL)
SELECT one.feed_offset, topic, op, arrival_ts FROM one JOIN kept USING (feed_offset)
"""


# --------------------------------------------------------------- schema changes

def schema_changes(feed: DataFrame) -> DataFrame:
    """DDL events (non-null ``ddl``), one per log position, text kept as given."""
    flat = cl.flatten_source(feed).where(F.col("ddl").isNotNull())
    return (flat.groupBy("file", "pos", "row")
            .agg(F.min_by("db", "feed_offset").alias("db"), F.min_by("table", "feed_offset").alias("table"),
                 F.min_by("ddl", "feed_offset").alias("ddl"),
                 F.timestamp_millis(F.min_by("source_ts_ms", "feed_offset")).alias("source_ts"),
                 F.min("arrival_ts").alias("arrival_ts")))


def schema_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The captured database's schema-change events as their own feed."""
    return schema_changes(read_feed(spark, folder)).select(
        "file", "pos", "row", "db", "table", "ddl", "source_ts", "arrival_ts")


SCHEMA_CHANGE_FEED_SQL = """
SELECT source.file AS file, source.pos AS pos, source."row" AS "row",
       arg_min(source.db, feed_offset) AS db, arg_min(source."table", feed_offset) AS "table",
       arg_min(ddl, feed_offset) AS ddl, make_timestamp(arg_min(source.ts_ms, feed_offset) * 1000) AS source_ts,
       min(arrival_ts)::TIMESTAMP AS arrival_ts
FROM cdc_feed WHERE ddl IS NOT NULL
GROUP BY source.file, source.pos, source."row"
"""


# ----------------------------------------------------------------- raw envelopes

def raw_envelopes(feed: DataFrame, database: str = "shop", skipped: tuple[str, ...] = ("d",)) -> DataFrame:
    """Whole envelopes as JSON text with their table name, deletes skipped.

    Row images are embedded as parsed JSON (variant) so the envelope is one
    JSON document; nulls are written explicitly.
    """
    df = cl.skip_operations(feed.where(F.col("source.db") == database), skipped).dropDuplicates(["feed_offset"])
    envelope = F.struct(
        F.try_parse_json("before").alias("before"), F.try_parse_json("after").alias("after"),
        F.col("source"), F.col("op"), F.col("ts_ms"), F.col("ddl"))
    return df.select("feed_offset", F.col("source.db").alias("db"), F.col("source.table").alias("table"), "op",
                     F.to_json(envelope, {"ignoreNullFields": "false"}).alias("envelope"))


RAW_ENVELOPE = "feed_offset bigint, db string, table string, op string, envelope string, batch bigint"


def append_envelopes(batch: DataFrame, batch_id: int, output: str) -> None:
    """Write one micro-batch's envelopes, without those that earlier micro-batches have written."""
    spark = batch.sparkSession
    rows = raw_envelopes(batch)
    first, last = batch.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    if _fs_exists(spark, output) and first is not None:
        seen = spark.read.schema(RAW_ENVELOPE).parquet(output).where(
            (F.col("batch") < batch_id) & F.col("feed_offset").between(first, last))
        rows = rows.join(seen.select("feed_offset"), "feed_offset", "left_anti")
    rows.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")


def start_raw_envelopes(spark: SparkSession, landing: str, output: str, checkpoint: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None):
    """Stream the landed feed into ``output`` as whole envelopes, each feed offset once."""
    feed = stream_feed(spark, landing, glob, max_files_per_trigger)
    return (feed.writeStream.foreachBatch(lambda df, n: append_envelopes(df, n, output))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def raw_envelope_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Captured database's envelopes passed on whole, deletes skipped, as the stream wrote them."""
    work = new_work_dir(spark, "envelopes")
    run_available(start_raw_envelopes(spark, landing_of(folder, "cdc_feed"), f"{work}/out", f"{work}/ckpt"))
    return spark.read.schema(RAW_ENVELOPE).parquet(f"{work}/out").drop("batch")


# -------------------------------------------------------------- arrival stamping

def stamp_arrival(changes: DataFrame, window: str = "10 seconds", arrival: str = "landed") -> DataFrame:
    """Arrival time, its tumbling processing-time window and the capture lag.

    ``arrival`` picks what stands for processing time: ``landed`` (the row's
    ``arrival_ts``, replayable), ``capture`` (the connector's ``ts_ms``) or
    ``now`` (``current_timestamp()``, as a live job would see it).
    """
    if arrival == "capture":
        changes = changes.withColumn("arrival_ts", F.timestamp_millis("ts_ms"))
    elif arrival == "now":
        changes = changes.withColumn("arrival_ts", F.current_timestamp())
    elif arrival != "landed":
        raise ValueError("arrival must be 'landed', 'capture' or 'now'")
    source_ts = F.timestamp_millis("source_ts_ms")
    return changes.select(
        "*", F.window("arrival_ts", window).start.alias("window_start"), source_ts.alias("source_ts"),
        cl.ms_between(F.col("arrival_ts"), source_ts).alias("lag_ms"))


def stamp_arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct change with arrival time, 10-second window start and lag."""
    return stamp_arrival(cl.distinct_changes(_feed(spark, folder))).select(
        "db", "table", "msg_key", "file", "pos", "row", "arrival_ts", "window_start", "source_ts", "lag_ms")


STAMP_ARRIVAL_TIME_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL})
SELECT db, "table", msg_key, file, pos, "row", arrival_ts,
       make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS window_start,
       make_timestamp(ts_ms * 1000) AS source_ts,
       (epoch_us(arrival_ts) - ts_ms * 1000) // 1000 AS lag_ms
FROM ch
"""


# ---------------------------------------------------------------------- archive

def archive_records(feed: DataFrame) -> DataFrame:
    records = cl.to_changelog(cl.distinct_changes(cl.flatten_source(feed)))
    return records.select("db", "table", F.to_date(F.timestamp_millis("source_ts_ms")).alias("change_date"),
                          "msg_key", "kind", "file", "pos", "row", "sub", "json")


def write_archive(records: DataFrame, root: str) -> None:
    """Write records partitioned by db, table and change date.

    Rows are gathered by table and day before writing, and Spark splits a large
    table-day over several writers, so the number of files follows the data.
    Dynamic partition overwrite replaces exactly the partitions present in this
    run, so a rerun over the same input leaves one copy of every record.
    """
    (records.hint("rebalance", "db", "table", "change_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("db", "table", "change_date").parquet(root))


def archive_changelog(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive the full changelog of every captured table and return the archive's content."""
    root = root or new_work_dir(spark, "archive")
    records = archive_records(read_feed(spark, folder))
    write_archive(records, root)
    return spark.read.schema(records.schema).parquet(root).select(
        "db", "table", "change_date", "msg_key", "kind", "file", "pos", "row", "sub", "json")


ARCHIVE_CHANGELOG_SQL = f"""
WITH ch AS ({DISTINCT_CHANGES_SQL})
SELECT db, "table", make_timestamp(ts_ms * 1000)::DATE AS change_date, msg_key, r.kind, file, pos, "row", r.sub, r.json
FROM ch, LATERAL (SELECT unnest(CASE
       WHEN op IN ('r', 'c') THEN [{{'kind': '+I', 'sub': 0, 'json': after}}]
       WHEN op = 'd' THEN [{{'kind': '-D', 'sub': 0, 'json': before}}]
       ELSE [{{'kind': '-U', 'sub': 0, 'json': before}}, {{'kind': '+U', 'sub': 1, 'json': after}}] END) AS r) t(r)
"""
