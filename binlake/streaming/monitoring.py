"""Capture monitoring as streaming aggregations over the clean change stream.

The counts run in update mode: each micro-batch emits the groups it changed,
and ``foreachBatch`` upserts them by group into a keyed table (the batch id is
the sequence, so the newest count wins and a replayed batch rewrites the same
values). The table therefore always holds the final counts of everything
seen so far, without waiting for a window to close. The state holds one entry
for each group, so a change counts however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.sinks import keyed


def change_volume_counts(clean: DataFrame) -> DataFrame:
    """Changes per table, op and source-time minute, as a streaming aggregation.

    ``clean`` is the clean change stream with its source time
    (``read_clean_stream(..., event_time="source_ts")``).
    """
    return (clean
            .groupBy("db", "table", "op", F.window("source_ts", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("changes"))
            .select("db", "table", "op", F.col("w.start").alias("minute"), "changes"))


def distinct_key_estimates(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct changed keys per table and source-time hour (HyperLogLog++)."""
    return (clean
            .groupBy("db", "table", F.window("source_ts", "1 hour").alias("w"))
            .agg(F.approx_count_distinct("msg_key", rsd).cast("double").alias("approx_keys"))
            .select("db", "table", F.col("w.start").alias("hour"), "approx_keys"))


def start_counts(spark: SparkSession, counts: DataFrame, key: list[str], root: str, name: str, checkpoint: str,
                 available_now: bool = True):
    """Upsert a streaming aggregation's updated groups into keyed table ``name`` under ``root``."""
    value_cols = [c for c in counts.columns if c not in key]
    schema = T.StructType([f for f in counts.schema.fields])
    keyed.create_table(spark, root, name, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*counts.columns, F.struct(F.lit(batch_id).cast("long").alias("b")).alias(keyed.SEQ),
                            F.lit(False).alias(keyed.DELETED),
                            F.struct(F.lit("u").alias("op"), F.lit(None).cast("string").alias("file"),
                                     F.lit(None).cast("long").alias("pos"), F.lit(None).cast("int").alias("row"),
                                     F.lit(None).cast("string").alias("id")).alias(keyed.META))
        keyed.upsert_batch(rows, root, name, key, f"u{batch_id:012d}", [*key, *value_cols])

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()
