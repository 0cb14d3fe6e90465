"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_date(text: str) -> dt.date:
    """Parse a ``YYYY-MM-DD`` date, rejecting any other form before a job reads data."""
    if not isinstance(text, str) or not _DATE.match(text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return dt.date.fromisoformat(text)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(ts)


def day_after(day: Column | str) -> Column:
    """The following day, the exclusive upper bound of an inclusive date range."""
    return F.date_add(day, 1)


def week_of(ts: Column | str) -> Column:
    """Monday of the week holding the timestamp or date (no time zone involved)."""
    return F.next_day(F.date_sub(F.to_date(ts), 7), "Mon")


def hour_of(ts: Column | str) -> Column:
    """Timestamp truncated to its clock hour, kept without a time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Timestamp truncated to a whole multiple of ``minutes`` within its hour's day."""
    t = _col(ts)
    m = F.floor(F.minute(t) / minutes) * minutes
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), m.cast("int"), F.lit(0))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("long")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: Column | str) -> Column:
    """A missing measure counts as 0, typed as a 64-bit integer."""
    return F.coalesce(_col(c), F.lit(0)).cast("long")


def is_anonymous(user_id: Column | str) -> Column:
    """1 for a row without an actor, else 0."""
    return F.when(_col(user_id).isNull(), 1).otherwise(0)


def net_change(created: Column | str, deleted: Column | str) -> Column:
    """Created minus deleted; may be negative."""
    return (_col(created) - _col(deleted)).cast("long")


def share_pct(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100``, dividing first; 0 when ``total`` is 0."""
    return F.coalesce(F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * 100, F.lit(0.0))


def change_pct(net: Column | str, previous: Column | str) -> Column:
    """``net / previous * 100``, with a zero ``previous`` replaced by 1."""
    prev = _col(previous)
    return (_col(net).cast("double") / F.when(prev == 0, F.lit(1)).otherwise(prev).cast("double")) * 100


def ratio(part: Column | str, total: Column | str) -> Column:
    """``part / total`` as a double, NULL when ``total`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double"))


def seeded_digest(seed: str, key: Column | str) -> Column:
    """Lowercase hex MD5 of ``seed + ':' + key``: a reproducible random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def char_length(text: Column | str) -> Column:
    """Length in Unicode characters."""
    return F.char_length(_col(text))


def utf8_bytes(text: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(text))


def seq_key(ts: Column | str, tie: Column | str) -> Column:
    """A sortable struct of (time, tie-breaker): event order in the log."""
    return F.struct(_col(ts).alias("t"), _col(tie).alias("k"))
