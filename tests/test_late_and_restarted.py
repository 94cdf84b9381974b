"""Late files, re-deliveries, restarts and absent targets: none may lose, repeat or destroy rows."""

import datetime as dt

import pytest
from compare import assert_same
from conftest import folder
from pyspark.sql import functions as F

from binlake.functions import temporal
from binlake.plans import audit, wide_table
from binlake.session import new_work_dir
from binlake.sinks import keyed
from binlake.sources.tables import read_feed

SMALL = "sf0.001"


def slices(spark, newest_first):
    """The feed in three slices by arrival, and at last the first slice once more, two weeks later."""
    feed = read_feed(spark, folder(SMALL))
    cuts = [F.lit(t).cast("timestamp") for t in ("2024-03-01", "2024-03-06", "2024-03-08", "2024-04-01")]
    parts = [feed.where((F.col("arrival_ts") >= a) & (F.col("arrival_ts") < b)) for a, b in zip(cuts, cuts[1:])]
    again = parts[0].withColumn("arrival_ts", F.col("arrival_ts") + F.expr("INTERVAL 14 DAYS")).withColumn("feed_offset", F.col("feed_offset") + 10**9)
    return (parts[::-1] if newest_first else parts) + [again]


@pytest.mark.parametrize("job", [wide_table.upsert_existing_table, wide_table.maintain_wide_table, wide_table.derived_table_job])
def test_absent_targets_are_not_created(spark, job):
    root = new_work_dir(spark, "absent")
    with pytest.raises(FileNotFoundError):
        job(spark, folder(SMALL), root=root)
    assert not keyed._fs_exists(spark, root)


def test_far_dates_keep_their_day(spark):
    text = temporal.timestamp_text_from_us(F.lit(253402300799999999))
    nanos = temporal.timestamp_text_from_ns(F.lit(-1_500_000))
    assert spark.range(1).select(text, nanos, temporal.time_text_from_ns(F.lit(3_600_001_999_999))).first()[:] == (
        "9999-12-31T23:59:59.999Z", "1969-12-31T23:59:59.999Z", "01:00:00.001Z")


def test_moves_tell_numbers_from_text(spark):
    moves = [(1, "1", "10"), (2, '"1"', "3")]  # made-up moves of the ids 1 and "1"
    rows = [("shop", "t", "f", pos, 0, "u", f'{{"id":{a}}}', f'{{"id":{b}}}') for pos, a, b in moves]
    changes = spark.createDataFrame(rows, "db string, table string, file string, pos long, row int, op string, before string, after string")
    got = {(r.final_id, r.hops) for r in audit.follow_moves(audit.key_moves(changes)).collect()}
    assert got == {("10", 1), ("3", 1)}
