"""JSON and binary encodings parsed back and compared with the rows they encode."""

import base64
import json
from decimal import Decimal

import pandas as pd
import pytest

from binlake.plans import audit, wide_table
from conftest import folder

SCALES = ["sf0.001", "odd"]


def snap(scale):
    return pd.read_parquet(f"{folder(scale)}/snap_customer.parquet").set_index("id")


def iso_ms(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts).tz_convert("UTC") if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts)
    ms = ts.microsecond // 1000
    frac = f".{ms:03d}".rstrip("0") if ms else ""
    return ts.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"


def val(v):
    return None if v is None or (not isinstance(v, (list, str)) and pd.isna(v)) else v


@pytest.mark.parametrize("scale", SCALES)
def test_merge_records_detail_wins(spark, scale):
    feed = pd.read_parquet(f"{folder(scale)}/cdc_feed.parquet")
    images = {}
    for r in feed.itertuples():
        src = r.source
        if src is None:
            continue
        for sub, img in ((0, r.after if r.op in ("r", "c") else r.before), (1, r.after if r.op == "u" else None)):
            if img is not None:
                images[(src["file"], src["pos"], src["row"], src["table"], sub)] = img
    for r in wide_table.merge_records(spark, folder(scale)).collect():
        p = json.loads(images[(r.parent_file, r.parent_pos, r.parent_row, "data", r.parent_sub)], parse_float=Decimal)
        d = json.loads(images[(r.detail_file, r.detail_pos, r.detail_row, "data_detail", r.detail_sub)],
                       parse_float=Decimal)
        assert json.loads(r.merged, parse_float=Decimal) == {**p, **d}


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_handoff_check(spark, scale):
    path = folder(scale)
    s = snap(scale)
    feed = pd.read_parquet(f"{path}/cdc_feed.parquet")
    feed = feed[feed.source.notna() & feed.op.isin(["r", "c", "u", "d"])]
    feed = feed[[src["db"] == "shop" and src["table"] == "customer" for src in feed.source]]
    first = {}
    for r in sorted(feed.itertuples(), key=lambda r: ((r.source["file"], r.source["pos"], r.source["row"]),
                                                       r.feed_offset)):
        key = json.loads(r.msg_key).get("id")
        if isinstance(key, int) and key not in first:
            first[key] = r
    expect = {}
    for key, r in first.items():
        if key not in s.index or r.op != "u":
            continue
        img = json.loads(r.before, parse_float=Decimal)
        row = s.loc[key]
        checks = {
            "name": lambda v: v == val(row["name"]), "phone": lambda v: v == val(row["phone"]),
            "tags": lambda v: v == val(row["tags"]), "vip": lambda v: v == val(row["vip"]),
            "level": lambda v: (v is None and pd.isna(row["level"])) or v == row["level"],
            "balance": lambda v: (v is None and row["balance"] is None) or
                                 (v is not None and row["balance"] is not None and Decimal(v) == row["balance"]),
            "created_at": lambda v: isinstance(v, int) and
                                    pd.Timestamp(v, unit="ms", tz="UTC") == pd.Timestamp(row["created_at"]),
            "updated_at": lambda v: isinstance(v, str) and pd.Timestamp(v) == pd.Timestamp(row["updated_at"]),
        }
        bad = sorted(f for f, ok in checks.items() if f not in img or not ok(img[f]))
        if bad:
            expect[key] = bad
    got = {r.id: list(r.differing_fields) for r in audit.snapshot_handoff_check(spark, path).collect()}
    assert got == expect
