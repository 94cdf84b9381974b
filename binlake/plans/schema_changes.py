"""Replication that follows the source's schema.

The replica keeps every value as the JSON text of its image, one column per
source column. Fields that no column is declared for wait in ``other_fields``.
When a schema change adds a column, only the replica's schema changes: rows
already written take the value from there, or else the column's default. So it
does not matter whether a row or the schema change lands first.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.functions import images as im
from binlake.functions.ddl import added_columns
from binlake.operators import changelog as cl
from binlake.plans import catalog as cat
from binlake.plans.replicas import validate_after_images
from binlake.session import new_work_dir
from binlake.sinks import keyed
from binlake.sources.tables import landing_of, read_table, stream_feed
from binlake.streaming.clean_feed import run_available

OTHER = "other_fields"
DEFAULT = "default"  # column metadata: the JSON text that stands for an absent value


def _columns(names: dict[str, str | None]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True, {DEFAULT: d} if d is not None else {}) for n, d in names.items()]


def create_replica(spark: SparkSession, root: str, spec: cat.TableSpec) -> None:
    """Create the replica with the declared columns, if it does not exist."""
    declared = _columns({c.name: None for c in spec.columns})
    keyed.create_table(spark, root, spec.target, T.StructType([*declared, T.StructField(OTHER, T.MapType(
        T.StringType(), T.StringType()))]))


def apply_batch(batch: DataFrame, batch_id: int, root: str, spec: cat.TableSpec, declared: DataFrame) -> None:
    """Add the columns of the batch's schema changes, then upsert its rows."""
    spark = batch.sparkSession
    statements = batch.where(F.col("ddl").isNotNull()).select("ddl").distinct().collect()  # schema changes are few
    for r in statements:
        keyed.add_columns(spark, root, spec.target, _columns(added_columns(r["ddl"])))
    names = [n for n in keyed.table_schema(spark, root, spec.target).names if n != OTHER]
    good, _ = validate_after_images(cl.distinct_changes(cl.flatten_source(batch), ops=cl.WRITE_OPS), declared)
    values = F.transform_values(im.image_map("after"), lambda _, v: F.coalesce(F.to_json(v), F.lit("null")))
    rows = good.withColumn("_v", values).select(
        *[F.try_element_at("_v", F.lit(n)).alias(n) for n in names],
        F.map_filter("_v", lambda k, _: ~k.isin(*names)).alias(OTHER),
        F.struct("file", "pos", "row", (-F.col("feed_offset")).alias("copy")).alias(keyed.SEQ),
        F.lit(False).alias(keyed.DELETED),
        F.struct("op", "file", "pos", "row", im.id_text("after").alias("id")).alias(keyed.META))
    keyed.upsert_batch(rows, root, spec.target, ["id"], f"s{batch_id:012d}", [*names, OTHER])


def start_following(spark: SparkSession, folder: str, landing: str, root: str, checkpoint: str, spec: cat.TableSpec,
                    glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start the stream that replicates one table, schema changes included."""
    create_replica(spark, root, spec)
    declared = read_table(spark, folder, "source_columns").where(F.col("db") == spec.db)
    feed = stream_feed(spark, landing, glob, max_files_per_trigger).where(
        (F.col("source.db") == spec.db) & (F.col("source.table") == spec.table)
        & (F.col("ddl").isNotNull() | F.col("op").isin(*cl.WRITE_OPS)))
    return (feed.writeStream.foreachBatch(lambda df, n: apply_batch(df, n, root, spec, declared))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def replica_objects(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Replica rows as ``id, file, pos, row, json``, the object holding exactly the replica's columns."""
    fields = [f for f in keyed.table_schema(spark, root, target).fields if f.name != OTHER]
    items = [F.concat(F.lit(json.dumps(f.name) + ":"), F.coalesce(
        F.col(f.name), F.try_element_at(OTHER, F.lit(f.name)), F.lit(f.metadata.get(DEFAULT, "null")))) for f in fields]
    rows = keyed.current(spark, root, target, with_meta=True)
    return rows.select(f"{keyed.META}.id", f"{keyed.META}.file", f"{keyed.META}.pos", f"{keyed.META}.row",
                       F.concat(F.lit("{"), F.concat_ws(",", *items), F.lit("}")).alias("json"))


def follow_schema_changes(spark: SparkSession, folder: str, db: str = "shop", table: str = "data_detail") -> DataFrame:
    """Replica of one table whose columns grow with the source's schema-change events."""
    work = new_work_dir(spark, "schema-replica")
    spec = cat.load_catalog(spark, folder, db)[(db, table)]
    run_available(start_following(spark, folder, landing_of(folder, "cdc_feed"), f"{work}/warehouse", f"{work}/ckpt", spec))
    return replica_objects(spark, f"{work}/warehouse", spec.target)
