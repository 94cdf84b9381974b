"""Rebuilds, compaction and exports replace what readers see in one step."""

from compare import assert_same
from conftest import duck, folder
from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_keyed import  state

from binlake.plans import point_in_time, wide_table
from binlake.session import new_work_dir
from binlake.sinks import keyed, versions
from binlake.sources.tables import read_feed, read_table

SMALL = "sf0.001"


def test_the_last_switch_counts(spark):
    root = new_work_dir(spark, "versions")
    assert versions.current_version(spark, root) is None
    for _ in range(11):
        version = versions.new_version(root, "v")
        versions.switch(spark, root, version)
        assert versions.current_version(spark, root) == version


def test_readers_of_the_wide_table_see_the_rebuild(spark):
    work = new_work_dir(spark, "rebuilt")
    root = f"{work}/warehouse"
    wide_table.create_wide_target(spark, root)
    feed = read_feed(spark, folder(SMALL))
    feed.write.parquet(f"{work}/landing/1")
    streamed = wide_table.run_wide_table(spark, f"{work}/landing", root, work).count()
    wide_table.rebuild_wide_table_from_replicas(spark, folder(SMALL), root)
    seen = keyed.current(spark, root, wide_table.TARGET)
    assert_same(seen, duck(folder(SMALL)).sql(wide_table.REBUILD_WIDE_TABLE_FROM_REPLICAS_SQL))
    assert seen.count() != streamed
    feed.limit(50).write.parquet(f"{work}/landing/2")  # copies: the stream goes on and changes nothing
    wide_table.run_wide_table(spark, f"{work}/landing", root, work)
    assert_same(keyed.current(spark, root, wide_table.TARGET), duck(folder(SMALL)).sql(wide_table.REBUILD_WIDE_TABLE_FROM_REPLICAS_SQL))


def test_a_day_that_a_late_change_empties_disappears(spark):
    root, tables = new_work_dir(spark, "deltas"), new_work_dir(spark, "tables")
    read_table(spark, folder(SMALL), "source_tables").write.parquet(f"{tables}/source_tables.parquet")
    feed = read_feed(spark, folder(SMALL)).where("op = 'c' and source.db = 'shop' and source.table = 'data'").orderBy("feed_offset").limit(1)
    feed.write.parquet(f"{tables}/cdc_feed.parquet")
    assert point_in_time.daily_net_changes(spark, tables, root).count() == 1
    # Made up for the test: the row is deleted later on the day it was created.
    gone = feed.withColumns({"op": F.lit("d"), "before": F.col("after"), "feed_offset": F.col("feed_offset") + 1,
                             "source": F.col("source").withField("pos", F.col("source.pos") + 1)}).withColumn("after", F.lit(None).cast("string"))
    gone.write.mode("append").parquet(f"{tables}/cdc_feed.parquet")
    assert point_in_time.daily_net_changes(spark, tables, root).count() == 0
