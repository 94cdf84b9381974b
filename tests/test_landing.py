"""Feeds as they land: files, folders and nested folders, in any order, with copies that arrived earlier landing later."""

import datetime as dt

import pytest
from compare import assert_same
from conftest import folder
from pyspark.sql import functions as F

from binlake.plans import contract_totals, feed
from binlake.session import new_work_dir
from binlake.sinks import keyed
from binlake.sources.tables import read_feed, read_table

SMALL = "sf0.001"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def as_folders(spark):
    """The tables with the feed in two nested folders and the lines in one folder of several files."""
    path = new_work_dir(spark, "tables")
    whole = read_feed(spark, folder(SMALL)).withColumn("part", F.col("feed_offset") % 2).repartition(3)
    whole.where("part = 0").drop("part").write.parquet(f"{path}/cdc_feed.parquet/day=1/hour=2")
    whole.where("part = 1").drop("part").write.parquet(f"{path}/cdc_feed.parquet/day=2")
    read_table(spark, folder(SMALL), "kv_lines").repartition(3).write.parquet(f"{path}/kv_lines.parquet")
    for name in ("snap_customer", "snap_data", "source_tables", "source_columns"):
        read_table(spark, folder(SMALL), name).write.parquet(f"{path}/{name}.parquet")
    return path


def test_an_emptied_batch_disappears(spark):
    root = new_work_dir(spark, "batches")
    schema = spark.createDataFrame([], "id bigint, v string").schema
    keyed.create_table(spark, root, "t", schema)
    meta = "named_struct('op', '+I', 'file', 'f', 'pos', 1L, 'row', 0, 'id', string(id)) _meta"
    for given in ([(1, "a", "h1"), (2, "b", "h2")], [(1, "c", "h1")]):
        changes = spark.createDataFrame(given, "id bigint, v string, batch string").selectExpr("*", "struct(1L n) _seq", "false _deleted", meta)
        keyed.replace_batches(changes, root, "t", ["id"], ["h1", "h2"], ["id", "v"])
    assert [tuple(r) for r in keyed.current(spark, root, "t").collect()] == [(1, "c")]
