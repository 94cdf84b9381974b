"""The keyed upsert target: creation, idempotent batches and delete markers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binlake.sinks import keyed

SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("v", T.StringType())])


def changes(spark, rows):
    df = spark.createDataFrame(rows, "id long, v string, seq long, deleted boolean")
    return df.select("id", "v", F.struct("seq").alias(keyed.SEQ), F.col("deleted").alias(keyed.DELETED),
                     F.struct(F.lit("c").alias("op"), F.lit("f").alias("file"), F.col("seq").alias("pos"),
                              F.lit(0).alias("row"), F.col("id").cast("string").alias("id")).alias(keyed.META))


def state(spark, root):
    return sorted((r.id, r.v) for r in keyed.current(spark, root, "t").collect())


def test_create_is_idempotent_and_absent_target_fails(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        keyed.table_schema(spark, root, "t")
    assert keyed.create_table(spark, root, "t", SCHEMA)
    assert not keyed.create_table(spark, root, "t", SCHEMA)
    assert keyed.table_properties(spark, root, "t")["write.metadata.previous-versions-max"] == "3"
    assert keyed.table_schema(spark, root, "t")["id"].nullable is False


def test_replays_and_delete_markers(spark, tmp_path):
    root = str(tmp_path)
    keyed.create_table(spark, root, "t", SCHEMA)
    b1 = changes(spark, [(1, "a", 1, False), (2, "b", 2, False), (1, "a2", 3, False)])
    keyed.upsert_batch(b1, root, "t", ["id"], "s1", ["id", "v"])
    assert state(spark, root) == [(1, "a2"), (2, "b")]
    b2 = changes(spark, [(2, None, 5, True)])
    keyed.upsert_batch(b2, root, "t", ["id"], "s2", ["id", "v"])
    keyed.upsert_batch(b1, root, "t", ["id"], "s1", ["id", "v"])       # replayed batch
    keyed.upsert_batch(changes(spark, [(2, "old", 2, False)]), root, "t", ["id"], "s3", ["id", "v"])  # older replay
    assert state(spark, root) == [(1, "a2")]


def test_compaction_keeps_rows_and_delete_markers(spark, tmp_path):
    root, new_root = str(tmp_path / "v1"), str(tmp_path / "v2")
    keyed.create_table(spark, root, "t", SCHEMA)
    keyed.upsert_batch(changes(spark, [(1, "a", 1, False), (2, "b", 2, False)]), root, "t", ["id"], "s1", ["id", "v"])
    keyed.upsert_batch(changes(spark, [(2, None, 3, True), (3, "c", 4, False)]), root, "t", ["id"], "s2", ["id", "v"])
    keyed.compact(spark, root, "t", new_root)
    assert state(spark, new_root) == state(spark, root) == [(1, "a"), (3, "c")]
    keyed.upsert_batch(changes(spark, [(2, "old", 2, False)]), new_root, "t", ["id"], "s3", ["id", "v"])
    assert state(spark, new_root) == [(1, "a"), (3, "c")]
