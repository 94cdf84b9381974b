"""Streaming jobs over landed slices equal their batch definitions."""

import pytest
from pyspark.sql import functions as F

from binlake.plans import cogroup, feed, wide_table
from binlake.sources.tables import read_feed, read_table
from binlake.streaming import sessions
from compare import assert_same
from conftest import duck, folder

CUTS = ["2024-03-06 00:00:00", "2024-03-07 12:00:00", "2024-03-09 00:00:00"]


def land_slices(df, landing):
    bounds = [None, *CUTS, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i]:
            part = part.where(F.col("arrival_ts") >= F.lit(bounds[i]).cast("timestamp"))
        if bounds[i + 1]:
            part = part.where(F.col("arrival_ts") < F.lit(bounds[i + 1]).cast("timestamp"))
        part.write.mode("overwrite").parquet(f"{landing}/slice={i}")


def test_repeated_micro_batch_changes_nothing(spark, tmp_path):
    path, work = folder("sf0.001"), str(tmp_path / "work")
    lines = read_table(spark, path, "kv_lines")
    half = F.col("arrival_ts") < F.lit(CUTS[1]).cast("timestamp")
    sessions.apply_lines(lines.where(half), 0, work)
    for _ in range(2):
        sessions.apply_lines(lines.where(~half), 1, work)
    assert_same(sessions.cogrouped(spark, work), cogroup.session_cogroup(spark, path).toPandas())


def test_wide_table_stream_over_slices_equals_batch(spark, tmp_path):
    path = folder("sf0.001")
    landing = str(tmp_path / "landing")
    land_slices(read_feed(spark, path), landing)
    root, work = str(tmp_path / "wh"), str(tmp_path / "work")
    wide_table.create_wide_target(spark, root)
    got = wide_table.run_wide_table(spark, f"{landing}/*", root, work, glob="*.parquet")
    assert_same(got, duck(path).sql(wide_table.MAINTAIN_WIDE_TABLE_SQL))


def test_wide_table_requires_existing_target(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        wide_table.run_wide_table(spark, folder("sf0.001"), str(tmp_path / "none"), str(tmp_path / "w"),
                                  glob="cdc_feed*.parquet")
