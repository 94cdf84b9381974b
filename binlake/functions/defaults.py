"""Declared column defaults as the JSON values that row images would hold."""

from __future__ import annotations

import datetime as dt
import json
import re

EPOCH = dt.datetime(1970, 1, 1)
NUMBER = re.compile(r"[+-]?\d+(\.\d+)?$")
NUMERIC_TYPES = re.compile(r"(tinyint|smallint|mediumint|int|integer|bigint|year|decimal|numeric|float|double|real)\b")


def unquoted(literal: str) -> str:
    """A SQL literal's text: ``'it''s'`` gives ``it's``, other literals stay as they are."""
    if len(literal) > 1 and literal[0] == literal[-1] == "'":
        return re.sub(r"\\(.)|''", lambda m: m.group(1) or "'", literal[1:-1])
    return literal


def default_json(column_type: str, default: str | None) -> str | None:
    """The JSON text of a constant default, or None if the column has none.

    Dates, times and datetimes use the images' epoch encoding. Defaults that
    are computed when a row is written, such as ``CURRENT_TIMESTAMP``, and
    text that is no value of the type are not constant.
    """
    if default is None:
        return None
    declared = column_type.strip().lower()
    if NUMERIC_TYPES.match(declared):
        return str(int(default)) if re.fullmatch(r"[+-]?\d+", default) else default.lstrip("+") if NUMBER.match(default) else None
    if declared.startswith("bit"):
        return {"b'0'": "false", "0": "false", "b'1'": "true", "1": "true"}.get(default)
    if not declared.startswith(("date", "time")):
        return json.dumps(default)
    try:
        if declared.startswith("datetime"):
            micros = (dt.datetime.fromisoformat(default) - EPOCH) // dt.timedelta(microseconds=1)
            precision = int((re.search(r"\((\d+)\)", declared) or [0, 0])[1])
            return str(micros // 1000 if precision <= 3 else micros if precision <= 6 else micros * 1000)
        if declared.startswith("date"):
            return str((dt.datetime.fromisoformat(default) - EPOCH).days)
        if declared.startswith("timestamp"):
            return json.dumps(dt.datetime.fromisoformat(default).isoformat() + "Z")
        at = dt.datetime.combine(EPOCH, dt.time.fromisoformat(default)) - EPOCH
        return str(at // dt.timedelta(microseconds=1))
    except ValueError:
        return None
