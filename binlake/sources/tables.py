"""Declared schemas and batch/stream readers for the captured inputs.

Feeds are always read with a declared schema: no inference pass over the data,
and a streaming query fails fast if a landed file does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_STRUCT = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
])

#: One landed change envelope per row (Debezium-style JSON row images).
FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
    T.StructField("source", SOURCE_STRUCT),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("ddl", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SNAP_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("balance", T.DecimalType(38, 10)),
    T.StructField("tags", T.StringType()),
    T.StructField("vip", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SOURCE_TABLES_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("key_columns", T.ArrayType(T.StringType())),
    T.StructField("registered", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("target", T.StringType()),
])

SOURCE_COLUMNS_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_type", T.StringType()),
    T.StructField("is_nullable", T.BooleanType()),
    T.StructField("column_default", T.StringType()),
    T.StructField("column_key", T.StringType()),
])

SCHEMAS = {
    "cdc_feed": FEED_SCHEMA,
    "pay_feed": FEED_SCHEMA,
    "crm_feed": FEED_SCHEMA,
    "kv_lines": LINES_SCHEMA,
    "snap_customer": SNAP_CUSTOMER_SCHEMA,
    "source_tables": SOURCE_TABLES_SCHEMA,
    "source_columns": SOURCE_COLUMNS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _pin_utc(spark: SparkSession) -> None:
    """All times in binlake are UTC: hour, minute and date buckets must not
    depend on where the session runs."""
    if spark.conf.get("spark.sql.session.timeZone", "") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet`` with its declared schema."""
    _pin_utc(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cdc_feed")


def landing_of(folder: str, name: str) -> str:
    """Where a table's files land in a folder that several tables share: files or folders named after the table."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def require_landed_files(spark: SparkSession, landing: str, glob: str) -> None:
    """Raise if no file below ``landing`` (a path or pattern) has a name that matches ``glob``.

    A stream over a misspelt path would otherwise end without an error and without rows.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matcher = hadoop.GlobPattern(glob)
    for root in fs.globStatus(hadoop.Path(landing)) or []:
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            if matcher.matches(files.next().getPath().getName()):
                return
    raise FileNotFoundError(f"no files named {glob} at or below {landing}")


def stream_table(spark: SparkSession, landing: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land at or below ``landing``, at any depth.

    ``landing`` is a file, a folder or a pattern of either, such as
    :func:`landing_of` gives. ``glob`` selects file names. At least one file
    must have landed; more may follow while the stream runs.
    """
    _pin_utc(spark)
    glob = glob or "*.parquet"
    require_landed_files(spark, landing, glob)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def stream_feed(spark: SparkSession, landing: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, landing, "cdc_feed", glob, max_files_per_trigger)


def read_landed(spark: SparkSession, landing: str, glob: str | None = None) -> DataFrame:
    """Batch read of the feed files that :func:`stream_feed` would stream."""
    _pin_utc(spark)
    return (spark.read.schema(FEED_SCHEMA).option("pathGlobFilter", glob or "*.parquet")
            .option("recursiveFileLookup", "true").parquet(landing))


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int,
                       upper_bound: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a source table directly over JDBC, split into ``num_partitions`` range reads.

    Each task reads one range of ``partition_column`` (usually the integer
    primary key), so the snapshot is read in parallel instead of through one
    connection. Feed the result to
    :func:`binlake.plans.encodings.snapshot_changes` or the replication backfill.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})


#: Envelope fields as they appear in JSON text; row images stay variant so no digit is lost.
_JSON_ENVELOPE = T.StructType([
    T.StructField("before", T.VariantType()), T.StructField("after", T.VariantType()),
    T.StructField("source", SOURCE_STRUCT), T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("ddl", T.StringType()),
])


def parse_json_envelopes(lines: DataFrame, value: str = "value", key: str | None = None,
                         topic: str | None = None, offset: str | None = None,
                         arrival: str | None = None) -> DataFrame:
    """Debezium-style JSON envelopes (one per row of ``value``) -> the feed schema.

    Works on a batch or a streaming DataFrame, e.g. ``spark.readStream.text(path)``
    or a Kafka source's ``CAST(value AS STRING)``. Row images are re-encoded
    from variant: every digit is kept, object keys come out sorted. Columns not
    given (key, topic, offset, arrival time) are taken from the envelope where
    possible or left null; the arrival time defaults to the read time.
    """
    env = F.from_json(F.col(value), _JSON_ENVELOPE)
    src = F.col("_e.source")
    default_topic = F.concat_ws(".", src.getField("name"), src.getField("db"), src.getField("table"))
    parsed = lines.withColumn("_e", env)
    return parsed.select(
        (F.col(offset).cast("long") if offset else F.lit(None).cast("long")).alias("feed_offset"),
        (F.col(topic) if topic else default_topic).alias("topic"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("msg_key"),
        F.col("_e.op").alias("op"),
        F.to_json(F.col("_e.before")).alias("before"), F.to_json(F.col("_e.after")).alias("after"),
        src.alias("source"), F.col("_e.ts_ms").alias("ts_ms"), F.col("_e.ddl").alias("ddl"),
        (F.col(arrival).cast("timestamp") if arrival else F.current_timestamp()).alias("arrival_ts"))
