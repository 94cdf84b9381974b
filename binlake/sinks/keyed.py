"""A keyed table kept as an append-only log of per-batch upserts.

Layout under ``<root>/<name>/``:

* ``_schema/`` - an empty Parquet dataset holding the typed columns; its
  presence means the table exists.
* ``_properties/`` - the table properties, one JSON row per key.
* ``changes/batch=<id>/`` - for each written batch, the last change per key in
  that batch (deletes kept as markers), with its log position ``_seq``. Earlier
  ones may stand beside it.
* ``changes-<version>/`` - the same log anew, after it was compacted or the table
  was rebuilt. :mod:`binlake.sinks.versions` tells which one counts, and changes
  it in one step: readers see the old log or the new one.

The current table is the last change per key over all batches, delete markers
dropped last, so an older replayed insert can never revive a deleted row.
Rewriting a batch overwrites only its own folder, which makes a replayed
micro-batch idempotent. Batch ids are strings: stream batches and backfills
use different prefixes and never collide.

The reduction is ``max_by`` per key: an aggregation with a map-side partial
step, so a key changed millions of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.sinks.versions import current_version, new_version, switch

SEQ = "_seq"          # struct: orderable log position of the change
DELETED = "_deleted"  # boolean delete marker
META = "_meta"        # struct: op, file, pos, row, id text of the winning change

#: Folder of the batch that compaction leaves. It holds every key once.
COMPACTED = "batch=compacted"

#: Properties set on newly created replica tables (format version 2, upserts,
#: metadata retention, and the catalog-integration flags of the source setup).
DEFAULT_PROPERTIES = {
    "format-version": "2",
    "write.upsert.enabled": "true",
    "write.metadata.previous-versions-max": "3",
    "write.metadata.delete-after-commit.enabled": "true",
    "engine.hive.enabled": "true",
    "iceberg.mr.catalog": "hive",
    "hive.vectorized.execution.enabled": "false",
}


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def log_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the table's present upsert log."""
    return current_version(spark, _path(root, name)) or f"{_path(root, name)}/changes"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _fs_exists(spark, f"{_path(root, name)}/_schema")


def create_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 properties: dict | None = None) -> bool:
    """Create the table if it does not exist; an existing table is left unchanged.

    Returns True when the table was created by this call.
    """
    if table_exists(spark, root, name):
        return False
    path = _path(root, name)
    props = {**DEFAULT_PROPERTIES, **(properties or {})}
    spark.createDataFrame([(k, v) for k, v in props.items()], "key string, value string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/_properties")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/_schema")
    return True


def add_columns(spark: SparkSession, root: str, name: str, fields: list[T.StructField]) -> list[str]:
    """Add the columns that the table lacks and return their names.

    Only the schema changes: rows already written stay as they are and read as
    null in the new columns.
    """
    known = {f.name for f in table_schema(spark, root, name).fields}
    new = [f for f in fields if f.name not in known]
    if new:
        spark.createDataFrame([], T.StructType(new)).write.mode("append").parquet(f"{_path(root, name)}/_schema")
    return [f.name for f in new]


def table_schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The target's declared schema; raises if the target does not exist."""
    if not table_exists(spark, root, name):
        raise FileNotFoundError(f"target table {name!r} does not exist under {root}")
    schema = spark.read.option("mergeSchema", "true").parquet(f"{_path(root, name)}/_schema").schema
    return T.StructType([T.StructField(f.name, f.dataType, f.name != "id", f.metadata) for f in schema.fields])


def table_properties(spark: SparkSession, root: str, name: str) -> dict:
    rows = spark.read.json(f"{_path(root, name)}/_properties").collect()
    return {r["key"]: r["value"] for r in rows}


def _last_changes(changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in columns], F.col(DELETED), F.col(META), F.col(SEQ))
    return (changes.groupBy(*key).agg(F.max_by(payload, F.col(SEQ)).alias("_w"))
            .select(*[F.col(f"_w.{c}").alias(c) for c in (*columns, DELETED, META, SEQ)]))


def upsert_batch(changes: DataFrame, root: str, name: str, key: list[str], batch_id: str,
                 columns: list[str]) -> None:
    """Write one batch: the last change per key (by ``_seq``) with its delete marker.

    ``changes`` carries the typed ``columns``, ``_seq``, ``_deleted`` and
    ``_meta``. Overwrites ``changes/batch=<batch_id>`` only.
    """
    write_batch(_last_changes(changes, key, columns), root, name, batch_id)


def write_batch(latest: DataFrame, root: str, name: str, batch_id: str) -> None:
    """As :func:`upsert_batch`, for changes that hold nearly every key once: they are written as they are, and readers merge them."""
    latest.write.mode("overwrite").parquet(f"{log_path(latest.sparkSession, root, name)}/batch={batch_id}")


def replace_batches(changes: DataFrame, root: str, name: str, key: list[str], batch_ids: list[str], columns: list[str]) -> None:
    """Write several batches at once, each replacing what it held before.

    As :func:`upsert_batch`, but ``changes`` names the batch of each row in ``batch``. A batch without rows is emptied: a
    marker without a key, which readers never see, stands in each of them.
    """
    spark = changes.sparkSession
    payload = F.struct(*[F.col(c) for c in columns], F.col(DELETED), F.col(META), F.col(SEQ))
    latest = (changes.groupBy("batch", *key).agg(F.max_by(payload, F.col(SEQ)).alias("_w"))
              .select("batch", *[F.col(f"_w.{c}").alias(c) for c in (*columns, DELETED, META, SEQ)]))
    markers = spark.createDataFrame([(b, True) for b in batch_ids], f"batch string, {DELETED} boolean")
    (latest.unionByName(markers, allowMissingColumns=True).repartition("batch").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_path(spark, root, name)))


def current(spark: SparkSession, root: str, name: str, key: list[str] | None = None,
            with_meta: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The table as of now: last change per key across batches, deletes dropped. Only ``columns`` are read, if given."""
    schema = table_schema(spark, root, name)
    columns = [f.name for f in schema.fields if columns is None or f.name in columns]
    key = key or ["id"]
    changes_path = log_path(spark, root, name)
    if not _fs_exists(spark, changes_path):
        empty = spark.createDataFrame([], schema).select(*columns)
        return empty.withColumn(META, F.lit(None).cast(META_TYPE)) if with_meta else empty
    payload = F.struct(*[F.col(c) for c in columns], F.col(DELETED), F.col(META))
    if key == ["id"] and _batch_names(spark, changes_path) == [COMPACTED]:  # holds every id once: nothing to merge
        state = _read_log(spark, f"{changes_path}/{COMPACTED}", schema).select(payload.alias("_w"))
    else:
        state = _read_log(spark, changes_path, schema).groupBy(*key).agg(F.max_by(payload, F.col(SEQ)).alias("_w"))
    state = state.where(~F.col(f"_w.{DELETED}"))
    out = [F.col(f"_w.{c}").cast(schema[c].dataType).alias(c) for c in columns]
    if with_meta:
        out.append(F.col(f"_w.{META}").alias(META))
    return state.select(*out)


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An upsert log with all columns of the table, null where a batch was written before a column was added."""
    log = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(path)
    return log.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in log.columns})


def rewrite(spark: SparkSession, root: str, name: str, changes: DataFrame, key: list[str], batch_id: str) -> None:
    """Replace the table's whole log by one batch, in one step for readers. The old log's files stay."""
    schema, version = table_schema(spark, root, name), new_version(_path(root, name), "changes")
    _last_changes(changes, key, schema.names).write.parquet(f"{version}/batch={batch_id}")
    switch(spark, _path(root, name), version)


def _batch_names(spark: SparkSession, path: str) -> list[str]:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(where) if f.isDirectory()] if fs.exists(where) else []


def batches(spark: SparkSession, root: str, name: str) -> int:
    """Number of batches in the table's log, which is what a reader has to merge."""
    return len(_batch_names(spark, log_path(spark, root, name)))


def has_batch(spark: SparkSession, root: str, name: str, batch_id: str) -> bool:
    """Whether a batch was written in full, be it to the present log or to an earlier one."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_path(root, name)}/changes*/batch={batch_id}/_SUCCESS")
    return bool(where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(where))


def compact_log(spark: SparkSession, root: str, name: str, key: list[str] | None = None) -> None:
    """Merge the table's log into one batch. Delete markers stay, so older changes still cannot revive a deleted row."""
    if batches(spark, root, name):
        log = _read_log(spark, log_path(spark, root, name), table_schema(spark, root, name))
        # A batch holds hardly any key twice, so reducing it before the shuffle would only sort it once more.
        rewrite(spark, root, name, log.repartition(*(key or ["id"])), key or ["id"], "compacted")


def compact(spark: SparkSession, root: str, name: str, new_root: str, key: list[str] | None = None) -> None:
    """Write a compacted version of a table under ``new_root``.

    The new version holds one batch, ``compacted``: the last change per key
    over every batch of the old version, delete markers included, so replays
    of older changes into the new version still cannot revive deleted rows.
    The old version is left as it is.
    """
    schema = table_schema(spark, root, name)
    columns = [f.name for f in schema.fields]
    key = key or ["id"]
    create_table(spark, new_root, name, schema, table_properties(spark, root, name))
    changes_path = log_path(spark, root, name)
    if not _fs_exists(spark, changes_path):
        return
    upsert_batch(_read_log(spark, changes_path, schema), new_root, name, key, "compacted", columns)


META_TYPE = T.StructType([
    T.StructField("op", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("row", T.IntegerType()),
    T.StructField("id", T.StringType()),
])


def describe(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Columns of a target: name, ordinal, type and nullability."""
    schema = table_schema(spark, root, name)
    rows = [(name, f.name, i + 1, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "target string, column_name string, ordinal int, spark_type string, "
                                       "nullable boolean")
