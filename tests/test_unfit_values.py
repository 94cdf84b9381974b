"""Values that a declared column cannot hold are set apart and stop nothing; numbers compare to the last digit."""

import json

import pytest
from conftest import folder
from pyspark.sql import functions as F

from binlake.functions import images as im
from binlake.plans import  replicas
from binlake.session import new_work_dir
from binlake.sources.tables import read_feed, read_table

#: Made up for the test: what one contract's image says instead, and the column that cannot hold it.
UNFIT = [
    ({"created_at": 9_200_000_000_000_000_000}, "created_at"), ({"created_at": -70_000_000_000_000}, "created_at"),
    ({"signed_on": 3_000_000}, "signed_on"), ({"signed_on": 2**40}, "signed_on"),
    ({"amount": 12345678901234567890.25}, "amount"), ({"updated_at": "not a time"}, "updated_at"),
]


@pytest.fixture(scope="module")
def tables(spark):
    """The captured tables with one more created contract for each unfit value, and one that is right."""
    path = new_work_dir(spark, "unfit")
    feed = read_feed(spark, folder("sf0.001"))
    model = feed.where("op = 'c' and source.db = 'shop' and source.table = 'data' and after like '%created_at%'").orderBy("feed_offset").first()
    rows = []
    for k, (change, _) in enumerate([*UNFIT, ({}, None)]):
        image = json.loads(model.after) | {"id": 900_000_000 + k, "amount": 1.5} | change
        rows.append((10**9 + k, json.dumps({"id": image["id"]}), json.dumps(image), 10**12 + k))
    made = spark.createDataFrame(rows, "feed_offset bigint, msg_key string, after string, pos bigint")
    like = feed.where(F.col("feed_offset") == model.feed_offset).limit(1).drop("feed_offset", "msg_key", "after")
    more = made.crossJoin(like).withColumn("source", F.col("source").withField("pos", F.col("pos"))).select(*feed.columns)
    feed.unionByName(more).write.parquet(f"{path}/cdc_feed.parquet")
    for name in ("snap_customer", "source_tables", "source_columns"):
        read_table(spark, folder("sf0.001"), name).write.parquet(f"{path}/{name}.parquet")
    return path


def test_unfit_rows_go_to_quarantine(spark, tables):
    apart = new_work_dir(spark, "apart")
    decoded = replicas.decode_rows(spark, tables, quarantine=apart).where("id between 900000000 and 900000999").collect()
    assert [r.id for r in decoded] == [900_000_000 + len(UNFIT)]
    reasons = {r.msg_key: r.reasons for r in spark.read.parquet(apart).where("pos >= 1000000000000").collect()}
    assert reasons == {f'{{"id": {900_000_000 + k}}}': [f"{column}:out_of_range"] for k, (_, column) in enumerate(UNFIT)}


@pytest.mark.parametrize(("x", "y", "same"), [
    ("1", "1.0", True), ("1", "1e0", True), ("1.50", "1.5", True), ("100", "1E2", True), ("0", "-0.0", True), ("10", "1", False),
    ("123456789012345678901234", "123456789012345678901235", False), ("123456789012345678901234", "123456789012345678901234.0", True),
    ("0.12345678901234567890123456789012345678", "0.12345678901234567890123456789012345679", False),
    ("1234567890123456789012345678.0123456789", "1234567890123456789012345678.0123456788", False),
    ("1e25", "10000000000000000000000000", True), ("1e25", "10000000000000000000000001", False), ('"1"', "1", False), ("2.5e-1", "0.25", True),
])
def test_numbers_compare_by_value_to_the_last_digit(spark, x, y, same):
    pair = spark.createDataFrame([(f'{{"v":{x}}}', f'{{"v":{y}}}')], "a string, b string")
    differing = pair.select(im.differing_fields(im.image_map("a"), im.image_map("b"))).first()[0]
    assert differing == ([] if same else ["v"])
