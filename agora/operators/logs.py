"""Reading the event log: one row per event id, labels, and date ranges.

Exports of the log may repeat a row; rows sharing an id are copies, so a
projection followed by ``distinct`` yields one row per event. The distinct
shuffles on every projected column, id included, so no single key can gather a
hot group into one task. Rows are dealt out before copies are looked for: while reading,
a task would have to remember every event of its part of the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import parse_date

SUCCESS = "success"
ERROR = "error"


def unique_events(logs: DataFrame, *columns: str) -> DataFrame:
    """One row per log id, with ``id`` and the requested columns."""
    wanted = ["id", *[c for c in columns if c != "id"]]
    return logs.select(*wanted).repartition(*wanted).distinct()


def with_labels(
    events: DataFrame,
    action_type: DataFrame | None = None,
    status_type: DataFrame | None = None,
    entity_type: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Attach ``action``, ``status`` and ``entity_type`` labels from the lookups.

    Lookups are a handful of rows, so the planner broadcasts them and the join
    adds no shuffle. ``how='inner'`` drops rows whose ids have no lookup row.
    """
    out = events
    if action_type is not None:
        lk = action_type.select(F.col("id").alias("_aid"), F.col("title").alias("action"))
        out = out.join(lk, out["action_id"] == lk["_aid"], how).drop("_aid")
    if status_type is not None:
        lk = status_type.select(F.col("id").alias("_sid"), F.col("name").alias("status"))
        out = out.join(lk, out["status_type_id"] == lk["_sid"], how).drop("_sid")
    if entity_type is not None:
        lk = entity_type.select(F.col("id").alias("_eid"), F.col("name").alias("entity_type"))
        out = out.join(lk, out["entity_type_id"] == lk["_eid"], how).drop("_eid")
    return out


def is_success() -> F.Column:
    return F.coalesce(F.col("status") == F.lit(SUCCESS), F.lit(False))


def is_action(title: str) -> F.Column:
    return F.coalesce(F.col("action") == F.lit(title), F.lit(False))


def succeeded(title: str) -> F.Column:
    """Row is a successful event of the named action."""
    return is_action(title) & is_success()


def in_period(logs: DataFrame, start: str | dt.date, end: str | dt.date, column: str = "time") -> DataFrame:
    """Rows with ``start <= time < end + 1 day``: both dates inclusive.

    Dates are parsed first, so a malformed date fails before any data is read;
    a reversed range keeps nothing. The bounds are typed literals, so they reach
    the Parquet scan as pushed filters, and a ``day`` partition column, when
    present, prunes folders too.
    """
    lo = start if isinstance(start, dt.date) else parse_date(start)
    hi = end if isinstance(end, dt.date) else parse_date(end)
    lo_ts = dt.datetime.combine(lo, dt.time())
    hi_ts = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    cond = (F.col(column) >= ntz_literal(lo_ts)) & (F.col(column) < ntz_literal(hi_ts))
    if "day" in logs.columns:
        cond = cond & F.col("day").between(F.lit(lo), F.lit(hi))
    return logs.where(cond)


def ntz_literal(value: dt.datetime) -> F.Column:
    """A timestamp literal without time zone, independent of the process's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def with_action(
    logs: DataFrame, action_type: DataFrame, status_type: DataFrame, *actions: str, status: str | None = SUCCESS
) -> DataFrame:
    """Rows with one of the named actions and the status, or any status for None.

    An unknown name matches nothing. Filtering before copies are removed keeps the
    rest of the log out of that shuffle.
    """
    acts = action_type.where(F.col("title").isin(*actions)).select(F.col("id").alias("action_id"))
    kept = logs.join(acts, "action_id", "left_semi")
    if status is not None:
        stats = status_type.where(F.col("name") == status).select(F.col("id").alias("status_type_id"))
        kept = kept.join(stats, "status_type_id", "left_semi")
    return kept.select(*logs.columns)
