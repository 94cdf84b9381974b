"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import numpy as np
import pandas as pd


def canon(v, float_digits=9):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating, float)):
        if float(v).is_integer():
            return ("n", float(v))
        return ("n", float(f"{float(v):.{float_digits}g}"))
    if isinstance(v, (np.integer, int)) and not isinstance(v, (bool, np.bool_)):
        return ("n", float(f"{float(v):.{float_digits}g}") if abs(int(v)) >= 2 ** 53 else float(int(v)))
    if isinstance(v, decimal.Decimal):
        return ("n", float(f"{float(v):.{float_digits}g}"))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, float_digits) for x in v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, cols, json_cols=()):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        row = []
        for c, v in zip(cols, rec):
            if c in json_cols and isinstance(v, str):
                v = json.dumps(json.loads(v, parse_float=decimal.Decimal), sort_keys=True, default=str)
            row.append(canon(v))
        out.append(tuple(row))
    return Counter(out)


def assert_same(spark_df, duck_rel, json_cols=(), cols=None):
    pdf = spark_df.toPandas()
    ddf = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    cols = list(cols or spark_df.columns)
    assert list(ddf.columns) == cols or set(ddf.columns) >= set(cols), (list(ddf.columns), cols)
    a, b = rows_of(pdf, cols, json_cols), rows_of(ddf, cols, json_cols)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"spark rows {sum(a.values())} vs reference {sum(b.values())}\n"
                             f"only in spark: {only_a}\nonly in reference: {only_b}")
