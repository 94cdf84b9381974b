"""A database followed through its schema changes, and the history of its columns."""

import json
from decimal import Decimal

import pytest
from conftest import folder
from pyspark.sql import functions as F
from binlake.plans import mirror
from binlake.sources.tables import FEED_SCHEMA


CREATED = "CREATE TABLE `t` (id INT UNSIGNED NOT NULL, `a` varchar(9) default 'it''s', b DECIMAL(5, 2) DEFAULT -1.50, PRIMARY KEY (`id`), KEY k (a))"
ID, A, B = ("id", "int unsigned", False, None), ("a", "varchar(9)", True, "it's"), ("b", "decimal(5, 2)", True, "-1.50")


def place(event, led):
    server, number = event["source"]["gtid"].rsplit(":", 1)
    return led[server], server, int(number), event["source"]["row"]


def test_history_of_columns(spark):
    history = mirror.schema_history(spark, folder("sf0.01")).collect()
    label = [(r["gtid"].split(":")[1], r["until_gtid"] and r["until_gtid"].split(":")[1], r["ordinal"], r["column_name"], r["column_type"])
             for r in history if r["table"] == "label"]
    assert sorted(label, key=str) == sorted([
        ("302", "293", 1, "id", "bigint"), ("302", "293", 2, "word", "varchar(40)"), ("302", "293", 3, "color", "char(6)"),
        ("293", None, 1, "id", "bigint"), ("293", None, 2, "word", "varchar(80)")], key=str)
    assert len({(r["table"], r["gtid"], r["column_name"]) for r in history}) == len(history)


def test_empty_feed(spark):
    empty = mirror.events(spark.createDataFrame([], FEED_SCHEMA))
    assert mirror.table_versions(mirror.in_log_order(empty, empty)).count() == 0
