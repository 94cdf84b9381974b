"""More jobs checked against plain-Python versions or round trips."""

import json
from decimal import Decimal

import pandas as pd
import pytest

from binlake.plans import cogroup, feed, replicas, wide_table
from conftest import folder

SCALES = ["sf0.001", "odd"]


def feed_df(scale):
    return pd.read_parquet(f"{folder(scale)}/cdc_feed.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_raw_envelopes_round_trip(spark, scale):
    f = feed_df(scale)
    in_shop = pd.Series([s is not None and s["db"] == "shop" for s in f.source], index=f.index)
    kept = f[in_shop & (f.op.isna() | (f.op != "d"))]
    by_offset = {r.feed_offset: r for r in kept.drop_duplicates("feed_offset").itertuples()}
    got = feed.raw_envelope_stream(spark, folder(scale)).collect()
    assert sorted(r.feed_offset for r in got) == sorted(by_offset)
    for r in got:
        src = by_offset[r.feed_offset]
        env = json.loads(r.envelope, parse_float=Decimal)
        assert list(env) == ["before", "after", "source", "op", "ts_ms", "ddl"]
        for side in ("before", "after"):
            raw = getattr(src, side)
            expect = None if raw is None else json.loads(raw, parse_float=Decimal)
            if isinstance(expect, dict):
                assert env[side] == expect
            elif raw is None:
                assert env[side] is None
        assert env["op"] == src.op and env["ddl"] == src.ddl
        assert env["source"]["pos"] == src.source["pos"] and env["source"]["table"] == src.source["table"]


@pytest.mark.parametrize("scale", SCALES)
def test_derived_table_keeps_last_contract_state(spark, scale):
    got = {r.id: (r.status, r.currency) for r in wide_table.derived_table_job(spark, folder(scale)).collect()}
    f = feed_df(scale)
    rows = []
    for r in f.itertuples():
        s = r.source
        if s is None or s["db"] != "shop" or s["table"] != "data" or r.op not in ("r", "c", "u", "d"):
            continue
        img = r.before if r.op == "d" else r.after
        sub = 1 if r.op == "u" else 0
        rows.append(((s["file"], s["pos"], s["row"], sub), r.feed_offset, img))
    best = {}
    for seq, _, img in sorted(rows, key=lambda t: (t[0], t[1])):
        doc = json.loads(img) if img else None
        if isinstance(doc, dict) and isinstance(doc.get("id"), int) and not isinstance(doc.get("id"), bool):
            best[doc["id"]] = (doc.get("status"), doc.get("currency"))
    assert got == best


def test_cogroup_apply_profiles_each_side(spark):
    path = folder("sf0.001")
    got = {(r.key, r.session_start, r.stream): (r.lines, r.distinct_values, r.longest_value)
           for r in cogroup.cogroup_apply(spark, path).collect()}
    rc = cogroup.running_cogroup(spark, path).toPandas()
    sessions = rc.groupby(["key", "session_start", "stream"])["value"]
    expect = {(k, pd.Timestamp(s).to_pydatetime(), st): (len(v), v.nunique(), int(v.str.len().max()))
              for (k, s, st), v in sessions}
    assert {(k, pd.Timestamp(s).to_pydatetime(), st): v for (k, s, st), v in got.items()} == expect


@pytest.mark.parametrize("scale", SCALES)
def test_decode_rows_types_and_quarantine(spark, scale, tmp_path):
    q = str(tmp_path / "q")
    got = replicas.decode_rows(spark, folder(scale), quarantine=q).toPandas()
    bad = spark.read.parquet(q).toPandas()
    records = replicas.table_changelog(spark, folder(scale), "shop", "data").count()
    assert len(got) + len(bad) == records
    for r in bad.itertuples():
        assert all(x.endswith(":null_key") or x.endswith(":bad_value") for x in r.reasons)
    assert got.id.notna().all()
    sample = got.dropna(subset=["amount"]).head(50)
    for r in sample.itertuples():
        assert isinstance(r.amount, Decimal) and r.amount == r.amount.quantize(Decimal("0.01"))
