"""Jobs that follow the change stream: totals, schema changes, readable values and transaction ends."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from compare import assert_same
from conftest import folder
from pyspark.sql import functions as F
from test_late_and_restarted import SMALL

from binlake.functions.defaults import default_json
from binlake.plans import contract_totals, point_in_time, schema_changes
from binlake.sources.tables import read_table


def parsed(text):
    return json.loads(text, parse_float=Decimal)


def test_columns_added_by_a_statement():
    added = schema_changes.added_columns(
        "alter table t add column `a b` varchar(9) default 'it''s, x' comment 'default 3', ADD COLUMN n DECIMAL(5,2) NOT NULL "
        "DEFAULT 1.50, ADD COLUMN at TIMESTAMP DEFAULT CURRENT_TIMESTAMP, ADD COLUMN e INT DEFAULT NULL")
    assert added == {"a b": '"it\'s, x"', "n": "1.50", "at": None, "e": None}
    assert schema_changes.added_columns("ALTER TABLE t ADD PARTITION (PARTITION p1 VALUES LESS THAN (5))") == {}


@pytest.mark.parametrize("declared,default,expected", [
    ("bit(1)", "b'0'", "false"), ("date", "1970-01-03", "2"), ("datetime(3)", "1970-01-01 00:00:01", "1000"),
    ("datetime(6)", "1970-01-01 00:00:01", "1000000"), ("time", "00:00:02", "2000000"), ("int(11)", "007", "7"),
    ("timestamp", "CURRENT_TIMESTAMP", None), ("varchar(3)", None, None), ("int", "seven", None)])
def test_constant_defaults(declared, default, expected):
    assert default_json(declared, default) == expected


def plain_time(ms):
    text = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).isoformat(timespec="milliseconds")
    return text.rstrip("0").rstrip(".") + "Z" if text.endswith(".000") else text.rstrip("0") + "Z"


def plain_readable(image, columns):
    """The readable image, or None if a value cannot be encoded."""
    out = dict(image)
    for c in columns:
        name, declared = c["column_name"], c["column_type"].lower()
        if name not in image:
            continue
        v = image[name]
        if v is None:
            fallback = default_json(declared, c["column_default"])
            if fallback is None and not c["is_nullable"]:
                return None
            v = out[name] = None if fallback is None else parsed(fallback)
        if v is None:
            continue
        base = declared.split("(")[0].split()[0]
        whole = isinstance(v, int) and not isinstance(v, bool)
        if base in ("int", "bigint", "tinyint", "year", "date", "time", "datetime"):
            good = whole
        elif base in ("decimal", "float", "double"):
            good = whole or isinstance(v, Decimal)
        else:
            good = isinstance(v, bool if base == "bit" else str)
        if not good:
            return None
        if base == "date":
            out[name] = str(dt.date(1970, 1, 1) + dt.timedelta(days=v))
        elif base == "time":
            out[name] = plain_time(int(v / 1000) % 86_400_000).split("T")[1]
        elif base == "datetime":
            out[name] = plain_time(v if declared in ("datetime", "datetime(3)") else int(v / 1000))
    return out


def test_balances_add_up_after_any_transaction(spark):
    feed = read_table(spark, folder(SMALL), "pay_feed")
    ids = [r[0] for r in feed.where("op <> 'r'").select("source.gtid").distinct().orderBy("gtid").collect()]
    total = F.sum(F.get_json_object("json", "$.balance").cast("decimal(38,2)"))
    sums = {point_in_time.state_at_transaction(feed, g).where(F.col("table") == "account").agg(total).first()[0]
            for g in (ids[0], ids[len(ids) // 2], ids[-1])}
    assert len(sums) == 1
    with pytest.raises(ValueError):
        point_in_time.state_at_transaction(feed, "no such transaction")
