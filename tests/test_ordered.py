"""The skew-safe ordered scans agree with a plain per-key scan in Python."""

import random

from pyspark.sql import functions as F

from binlake.operators.ordered import neighbor, running_count


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((key, i, rnd.randint(0, 50), rnd.random() < 0.3))
    return rows


def _brute(rows, prev=True, flag_only=False, include_current=False):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r[1])
        if not prev:
            rs = rs[::-1]
        last = None
        for r in rs:
            if include_current and (r[3] or not flag_only):
                last = r[2]
            out[r[1]] = last
            if not include_current and (r[3] or not flag_only):
                last = r[2]
    return out


def test_neighbor_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v long, flag boolean")
    bucket = F.floor(F.col("o") / 37)  # small buckets so carries cross many of them
    for direction in ("prev", "next"):
        for where, flag_only in ((None, False), (F.col("flag"), True)):
            for inc in (False, True):
                got = neighbor(df, ["k"], ["o"], bucket, F.col("v"), "n", direction=direction, where=where,
                               include_current=inc)
                result = {r["o"]: r["n"] for r in got.collect()}
                assert result == _brute(rows, direction == "prev", flag_only, inc)


def test_running_count_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, o long, v long, flag boolean")
    got = running_count(df, ["k"], ["o"], F.floor(F.col("o") / 29), "n", where=F.col("flag"))
    result = {r["o"]: r["n"] for r in got.collect()}
    expect, counts = {}, {}
    for r in sorted(rows, key=lambda r: r[1]):
        counts[r[0]] = counts.get(r[0], 0) + (1 if r[3] else 0)
        expect[r[1]] = counts[r[0]]
    assert result == expect
