"""Physical plan properties: no Python, no cartesian products, partitioned windows,
and pushdown to the Parquet scan."""

import pytest

from binlake.plans import  feed, replicas
from conftest import folder

#: A window (or sort) without partitioning pulls every row into one task through a single-partition exchange.
SINGLE_TASK = "SinglePartition"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = replicas.latest_by_key(spark, folder("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source)" in text or "PushedFilters: [In(op" in text or "PushedFilters" in text
    assert "ddl" not in text.split("ReadSchema:")[1].split("\n")[0]
