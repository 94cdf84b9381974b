"""Changelog records, copies and filters on hand-built envelopes."""

import datetime as dt

from pyspark.sql import functions as F

from binlake.operators import changelog as cl
from binlake.sources.tables import FEED_SCHEMA

T0 = dt.datetime(2024, 3, 4)


def env(offset, op, before=None, after=None, table="data", db="shop", pos=100, row=0, arrival=0, ddl=None,
        tombstone=False):
    source = None if tombstone else ("1.9", "mysql", "cdc1", 1709510400000, "false", db, table, 1, "g:1",
                                     "binlog.000001", pos, row)
    return (offset, f"cdc1.{db}.{table}", '{"id":1}', op, before, after, source, 1709510400001, ddl,
            T0 + dt.timedelta(seconds=arrival))


def feed(spark, rows):
    return cl.flatten_source(spark.createDataFrame(rows, FEED_SCHEMA))


def test_records_per_op(spark):
    rows = [env(1, "r", after='{"id":1}', pos=157), env(2, "c", after='{"id":2}', pos=200),
            env(3, "u", '{"id":1}', '{"id":1,"x":1}', pos=300), env(4, "d", '{"id":2}', pos=400),
            env(5, None, ddl="ALTER TABLE data ADD x int", pos=500), env(6, None, tombstone=True)]
    rec = cl.to_changelog(feed(spark, rows)).orderBy("feed_offset", "sub").collect()
    assert [(r.feed_offset, r.kind, r.sub) for r in rec] == [
        (1, "+I", 0), (2, "+I", 0), (3, "-U", 0), (3, "+U", 1), (4, "-D", 0)]
    assert rec[2].json == '{"id":1}' and rec[3].json == '{"id":1,"x":1}'


def test_copies_keep_smallest_offset_and_earliest_arrival(spark):
    rows = [env(10, "u", '{"id":1}', '{"id":1}', pos=300, arrival=50),
            env(10, "u", '{"id":1}', '{"id":1}', pos=300, arrival=50),
            env(7, "u", '{"id":1}', '{"id":1}', pos=300, arrival=90),
            env(8, "u", '{"id":1}', '{"id":1}', pos=300, arrival=20, table="other")]
    out = cl.distinct_changes(feed(spark, rows)).orderBy("table").collect()
    assert len(out) == 2
    assert (out[0].feed_offset, out[0].arrival_ts) == (7, T0 + dt.timedelta(seconds=50))


def test_skip_operations_keeps_null_ops(spark):
    rows = [env(1, "d", '{"id":1}'), env(2, None, ddl="x"), env(3, "u", "{}", "{}"), env(4, None, tombstone=True)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    assert sorted(r.feed_offset for r in cl.skip_operations(df).collect()) == [2, 3, 4]
    assert cl.skip_operations(df, ()).count() == 4


def test_filter_tables_anchors_patterns_and_uses_topic_for_tombstones(spark):
    rows = [env(1, "c", after="{}", table="data"), env(2, "c", after="{}", table="data_detail"),
            env(3, "c", after="{}", db="shop2"), env(4, None, tombstone=True, table="audit")]
    flat = cl.flatten_source(spark.createDataFrame(rows, FEED_SCHEMA), topic_fallback=True)
    assert sorted(r.feed_offset for r in cl.filter_tables(flat).collect()) == [1, 2, 4]
    assert [r.feed_offset for r in cl.filter_tables(flat, "shop", "shop.data").collect()] == [1]
    assert sorted(r.feed_offset for r in cl.filter_tables(flat, "shop", "shop.data.*, shop.aud.*").collect()) == [1, 2, 4]


def test_archive_rerun_replaces_partitions(spark, tmp_path):
    from conftest import folder
    from binlake.plans import feed as jobs
    root = str(tmp_path / "archive")
    first = jobs.archive_changelog(spark, folder("sf0.001"), root=root).count()
    again = jobs.archive_changelog(spark, folder("sf0.001"), root=root)
    assert again.count() == first
    assert again.dropDuplicates(["db", "table", "msg_key", "file", "pos", "row", "sub"]).count() == first


def test_route_by_table_writes_one_folder_per_target(spark, tmp_path):
    import os
    from conftest import folder
    from binlake.plans import feed as jobs
    out = str(tmp_path / "routed")
    jobs.route_by_table(spark, folder("sf0.001"), output=out).count()
    assert sorted(d for d in os.listdir(out) if d.startswith("target=")) == [
        "target=ods_sync_customer", "target=ods_sync_data", "target=ods_sync_data_detail", "target=ods_sync_time_type"]


def test_json_envelope_lines_round_trip(spark):
    import json as js

    from conftest import folder
    from binlake.sources.tables import parse_json_envelopes, read_feed

    feed = read_feed(spark, folder("sf0.001")).where(F.col("source").isNotNull())
    # Envelope text as a connector writes it: images nested as JSON objects.
    text = feed.select("feed_offset", "msg_key", "arrival_ts",
                       F.to_json(F.struct(F.parse_json("before").alias("before"), F.parse_json("after").alias("after"),
                                          "source", "op", "ts_ms", "ddl")).alias("value"))
    back = parse_json_envelopes(text, key="msg_key", offset="feed_offset", arrival="arrival_ts")
    got = {r.feed_offset: r for r in back.collect()}
    for r in feed.collect():
        b = got[r.feed_offset]
        assert (b.op, b.msg_key, b.source, b.ts_ms, b.arrival_ts) == (r.op, r.msg_key, r.source, r.ts_ms, r.arrival_ts)
        for side in ("before", "after"):
            want, have = getattr(r, side), getattr(b, side)
            if want is None:
                assert have is None
            else:
                from decimal import Decimal
                assert js.loads(have, parse_float=Decimal) == js.loads(want, parse_float=Decimal)


def test_stamp_arrival_sources(spark):
    from binlake.plans.feed import stamp_arrival
    rows = [env(1, "c", after='{"id":1}', pos=200, arrival=13)]
    ch = cl.distinct_changes(feed(spark, rows))
    landed = stamp_arrival(ch).first()
    assert landed.window_start == T0 + dt.timedelta(seconds=10)
    capture = stamp_arrival(ch, arrival="capture").first()
    assert capture.arrival_ts == dt.datetime(2024, 3, 4, 0, 0, 0, 1000) and capture.lag_ms == 1
