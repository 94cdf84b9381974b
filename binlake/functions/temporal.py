"""Temporal encodings of row-image values, as column expressions.

Readable forms truncate toward zero to whole milliseconds and write the
fraction only when it is non-zero, with trailing zeros removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: Days since 1970 of 0001-01-01 and 9999-12-31, the dates that a date column can hold.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def _trunc_div(col: Column, n: int) -> Column:
    """Integer division truncating toward zero (``div`` semantics)."""
    return F.call_function("div", col.cast("bigint"), F.lit(n).cast("bigint"))


def _fraction(ms: Column) -> Column:
    """``.fff`` with trailing zeros removed, or empty when the milliseconds are zero."""
    digits = F.regexp_replace(F.lpad(ms.cast("string"), 3, "0"), "0+$", "")
    return F.when(ms == 0, F.lit("")).otherwise(F.concat(F.lit("."), digits))


def date_of(epoch_days: Column) -> Column:
    """Epoch days -> a date; null beyond the years 1 to 9999."""
    return F.when(epoch_days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(epoch_days.try_cast("int")))


def timestamp_of(epoch: Column, per_second: int = 1000) -> Column:
    """Epoch milliseconds, or microseconds with ``per_second=1_000_000`` -> a timestamp; null beyond the years 1 to 9999."""
    per_day = 86_400 * per_second
    made = F.timestamp_millis(epoch) if per_second == 1000 else F.timestamp_micros(epoch)
    return F.when(epoch.between(FIRST_DAY * per_day, (LAST_DAY + 1) * per_day - 1), made)


def date_text(epoch_days: Column) -> Column:
    """Epoch days -> ``yyyy-MM-dd`` (proleptic Gregorian); null beyond the years 1 to 9999."""
    return F.date_format(date_of(epoch_days), "yyyy-MM-dd")


def timestamp_text_from_ms(epoch_ms: Column) -> Column:
    ts = timestamp_of(epoch_ms)
    ms = F.pmod(epoch_ms, F.lit(1000))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(ms), F.lit("Z"))


def timestamp_text_from_us(epoch_us: Column) -> Column:
    """Epoch microseconds -> ``yyyy-MM-ddTHH:mm:ss[.fff]Z``, truncated toward zero to ms."""
    return timestamp_text_from_ms(_trunc_div(epoch_us, 1000))


def timestamp_text_from_ns(epoch_ns: Column) -> Column:
    """Epoch nanoseconds -> ISO-8601 UTC text, truncated toward zero to ms."""
    return timestamp_text_from_ms(_trunc_div(epoch_ns, 1_000_000))


def time_text_from_ns(nanos: Column) -> Column:
    """Nanoseconds since midnight -> ``HH:mm:ss[.fff]Z``, wrapping at 24 hours."""
    return time_text(_trunc_div(nanos, 1000))


def timestamp_text(ts: Column) -> Column:
    """A timestamp -> ISO-8601 UTC text with trimmed millisecond fraction."""
    return timestamp_text_from_ms(_floor_ms(ts))


def time_text(micros: Column) -> Column:
    """Microseconds since midnight -> ``HH:mm:ss[.fff]Z``, wrapping at 24 hours."""
    ms = F.pmod(_trunc_div(micros, 1000), F.lit(MS_PER_DAY))
    secs = (ms / 1000).cast("bigint")
    hh, mm, ss = (secs / 3600).cast("bigint"), F.pmod((secs / 60).cast("bigint"), F.lit(60)), F.pmod(secs, F.lit(60))
    body = F.format_string("%02d:%02d:%02d", hh, mm, ss)
    return F.concat(body, _fraction(F.pmod(ms, F.lit(1000))), F.lit("Z"))


def _floor_ms(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return _trunc_div(us - F.pmod(us, F.lit(1000)), 1000)


def epoch_days(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts))


def ms_of_day(ts: Column) -> Column:
    return F.pmod(_floor_ms(ts), F.lit(MS_PER_DAY)).cast("int")


def epoch_ms(ts: Column) -> Column:
    return _floor_ms(ts)
