"""Line parsing, session boundaries and rendering on hand-built lines."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from binlake.operators import sessions as se
from binlake.session import ship_package

T0 = dt.datetime(2024, 1, 1)


def lines(spark, rows):
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=t), line) for s, t, line in rows],
                                 "stream string, arrival_ts timestamp, line string")


def test_parse_keeps_text_and_rejects_short_lines(spark):
    df = lines(spark, [("first", 0, "a,b,c"), ("first", 1, "a"), ("first", 2, "k,"), ("first", 3, ",v"),
                       ("first", 4, ""), ("first", 5, " 1000 , x "), ("first", 6, "a,,b"), ("first", 7, "a,,")])
    parsed, rejected = se.parse_lines(df)
    assert [(r.key, r.value) for r in parsed.orderBy("arrival_ts").collect()] == [
        ("a", "b"), ("", "v"), (" 1000 ", " x "), ("a", "")]
    assert sorted(r.line for r in rejected.collect()) == ["", "a", "a,,", "k,"]


def test_gap_of_exactly_thirty_seconds_stays_in_session(spark):
    df = lines(spark, [("first", 0, "k,a"), ("second", 30, "k,b"), ("first", 61, "k,c"), ("first", 61, "k,c")])
    parsed, _ = se.parse_lines(df)
    s = se.sessions(se.assign_sessions(parsed)).orderBy("session_start").collect()
    assert [(r.first_values, r.second_values) for r in s] == [(["a"], ["b"]), (["c", "c"], [])]
    assert s[0].session_end == T0 + dt.timedelta(seconds=60)


def test_running_output_and_rendering(spark):
    # The co-group sample: five lines over two keys; 2222's first session expires.
    df = lines(spark, [("second", 0, "2222,ixao"), ("first", 5, "1111,xiao"), ("second", 10, "1111,iopi"),
                       ("first", 60, "2222,rere"), ("second", 65, "2222,teee")])
    parsed, _ = se.parse_lines(df)
    run = se.running_sessions(se.assign_sessions(parsed)).orderBy("arrival_ts")
    text = run.select(se.render(F.col("key"), F.col("first_values"), F.col("second_values")).alias("t"))
    got = [r.t for r in text.collect()]
    assert got[0] == "data stream first:\ndata stream second:\n2222=>ixao"
    assert got[2] == "data stream first:\n1111=>xiao\ndata stream second:\n1111=>iopi"
    assert got[3] == "data stream first:\n2222=>rere\ndata stream second:\n"
    assert got[4] == "data stream first:\n2222=>rere\ndata stream second:\n2222=>teee"


def test_cogroup_columns_runs_a_column_function_per_session(spark):
    from binlake.plans.cogroup import cogroup_columns, value_pairs_in_order
    df = lines(spark, [("first", 0, "k,a"), ("second", 5, "k,b"), ("first", 9, "k,c"), ("first", 100, "k,d")])
    parsed, _ = se.parse_lines(df)
    out = cogroup_columns(se.sessions(se.assign_sessions(parsed)), value_pairs_in_order)
    got = sorted((r.session_start.second, r.stream, r.position, r.value) for r in out.collect())
    assert got == [(0, "first", 1, "a"), (0, "first", 2, "c"), (0, "second", 1, "b"), (40, "first", 1, "d")]


def test_a_function_gets_each_session_whole(spark):
    ship_package(spark)
    df = lines(spark, [("first", t, f"k,a{t}") for t in range(5)] + [("second", t, f"k,b{t}") for t in range(4)]
               + [("second", 0, "m,c"), ("first", 100, "k,d"), ("other", 0, "n,e")])
    found = se.assign_sessions(se.parse_lines(df)[0])

    def sides(first, second):
        both = pd.concat([first, second])
        return pd.DataFrame({"key": both["key"].iloc[:1], "first": ["".join(first["value"])], "second": ["".join(second["value"])]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = se.apply_to_sides(found, sides, "key string, first string, second string").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == [("k", "a0a1a2a3a4", "b0b1b2b3"), ("k", "d", ""), ("m", "", "c")]
