"""Encodings, type maps and image comparisons on small hand-built rows."""

import json

from pyspark.sql import functions as F
from binlake.functions import images as im
from binlake.functions import temporal as tm


def one(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_timestamps_truncate_and_trim(spark):
    df = spark.createDataFrame([(1654718396120999,), (1654718400000000,), (-1500,), (None,)], "us long")
    assert one(df, tm.timestamp_text_from_us(F.col("us"))) == [
        "2022-06-08T19:59:56.12Z", "2022-06-08T20:00:00Z", "1969-12-31T23:59:59.999Z", None]


def test_times_wrap_at_midnight(spark):
    df = spark.createDataFrame([(90000000000,), (-3600000000,), (14396000000,), (1500,), (None,)], "us long")
    assert one(df, tm.time_text(F.col("us"))) == ["01:00:00Z", "23:00:00Z", "03:59:56Z", "00:00:00.001Z", None]


def test_dates_from_epoch_days(spark):
    df = spark.createDataFrame([(19152,), (-1,), (0,)], "d long")
    assert one(df, tm.date_text(F.col("d"))) == ["2022-06-09", "1969-12-31", "1970-01-01"]


def test_differing_fields_compares_values(spark):
    rows = [('{"a":1.50,"b":"x","c":null}', '{"a":1.5,"b":"x ","d":null}'),
            ('{"a":1,"b":{"y":1,"z":2}}', '{"b":{"z":2,"y":1},"a":1}'),
            ('{"big":12345678901234567.123456789}', '{"big":12345678901234567.123456788}')]
    df = spark.createDataFrame(rows, "l string, r string")
    got = one(df, im.differing_fields(im.image_map("l"), im.image_map("r")))
    assert got == [["b", "c", "d"], [], ["big"]]


def test_integer_field_is_strict(spark):
    df = spark.createDataFrame([('{"d":5}',), ('{"d":"5"}',), ('{"d":5.5}',), ('{"e":1}',), ('{"d":null}',),
                                ('{"x":{"d":3}}',)], "j string")
    assert one(df, im.integer_field(F.col("j"), "d")) == [5, None, None, None, None, None]


def parsed(df, col):
    """How often the plan of a column parses JSON."""
    return df.select(col)._jdf.queryExecution().analyzed().toString().count("from_json(")


def test_comparing_images_parses_each_once(spark):
    df = spark.sql("SELECT '{}' AS l, '{}' AS r")
    # Both images, and for each the empty object that stands for a missing one.
    assert parsed(df, im.differing_fields(im.image_map("l"), im.image_map("r"))) == 4
