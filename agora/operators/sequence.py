"""Ordered scans over each key's events, split into time chunks.

Per-account rules ("logged in as of the previous event", running topic counts,
the previous action) are prefix scans over a key's events in ``(time, id)``
order. A plain window partitioned by the key would put a hot key, such as a bot
account, into one task. Here every scan runs in two levels instead:

1. a window partitioned by ``(key, chunk)``, where the chunk is a time bucket,
   computes the scan inside each chunk, and an aggregation reduces each chunk
   to a one-row summary (same partitioning, so no extra shuffle);
2. a window over the summaries, partitioned by the key and ordered by chunk,
   carries each chunk's state into the next; the carried values are joined
   back on ``(key, chunk)``.

A hot key is spread over as many tasks as it has chunks, and the summary window
sees one row per key and chunk. With ``key=None`` the scan is global (one
running value over all events); its summary window holds one row per chunk of
the whole time range, so global scans use short chunks (minutes).

Each scan reads its input twice (rows and summaries), so chained scans would
multiply the plan; every scan therefore starts from a reliable checkpoint of
its input, written to the cluster's checkpoint folder, which keeps the input's
partitioning and bounds the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import floor_minutes, hour_of

CHUNK = "_chunk"


def with_chunk(df: DataFrame, time_col: str = "time", minutes: int = 60) -> DataFrame:
    """Tag rows with their scan chunk: ``time_col`` cut to ``minutes``-long buckets."""
    chunk = hour_of(time_col) if minutes == 60 else floor_minutes(time_col, minutes)
    return df.withColumn(CHUNK, chunk)


def _keys(key: str | None) -> list[str]:
    return [key] if key else []


def _inner(key: str | None, order: list[str]) -> Window:
    return Window.partitionBy(*_keys(key), CHUNK).orderBy(*order)


def _outer(key: str | None) -> Window:
    return Window.partitionBy(*_keys(key)).orderBy(CHUNK)


def _stable(df: DataFrame) -> DataFrame:
    """The scan input, checkpointed so both of its uses read it once."""
    return df.checkpoint(eager=True)


def _ordering(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def exclusive_last(df: DataFrame, key: str | None, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among the key's earlier rows, else NULL.

    ``df`` must carry the chunk column (see :func:`with_chunk`).
    """
    df = _stable(df)
    staged = df.withColumn("_q_v", value)
    before = _inner(key, order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_q_local", F.last("_q_v", ignorenulls=True).over(before))
    summary = staged.groupBy(*_keys(key), CHUNK).agg(
        F.max_by("_q_v", F.when(F.col("_q_v").isNotNull(), _ordering(order))).alias("_q_chunk_last")
    )
    carried = summary.select(
        *_keys(key),
        CHUNK,
        F.last("_q_chunk_last", ignorenulls=True)
        .over(_outer(key).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_q_carried"),
    )
    return (
        staged.join(carried, [*_keys(key), CHUNK], "left")
        .withColumn(out, F.coalesce(F.col("_q_local"), F.col("_q_carried")))
        .drop("_q_v", "_q_local", "_q_carried")
    )


def previous_value(df: DataFrame, key: str | None, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order``, NULL on the first."""
    wrapped = exclusive_last(df, key, order, F.struct(F.col(value).alias("v")), "_q_prev")
    return wrapped.withColumn(out, F.col("_q_prev.v")).drop("_q_prev")


def running_sum_and_min(
    df: DataFrame, key: str | None, order: list[str], value: Column, sum_out: str, min_out: str
) -> DataFrame:
    """Add the inclusive running sum ``S`` of ``value`` and the minimum of ``S``
    over the key's earlier rows (NULL on the first row).

    Within a chunk, ``s`` and the earlier minimum of ``s`` are windows; each
    chunk is summarised by its total and its lowest ``s``. Across chunks the
    carried offset is the sum of earlier totals, and the carried minimum is the
    lowest ``offset + s`` of earlier chunks.
    """
    df = _stable(df)
    window = _inner(key, order)
    staged = df.withColumn("_q_d", F.coalesce(value.cast("long"), F.lit(0)))
    staged = staged.withColumn("_q_s", F.sum("_q_d").over(window.rowsBetween(Window.unboundedPreceding, 0)))
    staged = staged.withColumn("_q_m", F.min("_q_s").over(window.rowsBetween(Window.unboundedPreceding, -1)))
    summary = staged.groupBy(*_keys(key), CHUNK).agg(F.sum("_q_d").alias("_q_total"), F.min("_q_s").alias("_q_low"))
    before = _outer(key).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_q_offset", F.coalesce(F.sum("_q_total").over(before), F.lit(0)))
    summary = summary.withColumn("_q_prevmin", F.min(F.col("_q_offset") + F.col("_q_low")).over(before))
    carried = summary.select(*_keys(key), CHUNK, "_q_offset", "_q_prevmin")
    joined = staged.join(carried, [*_keys(key), CHUNK], "left")
    return joined.withColumn(sum_out, F.col("_q_offset") + F.col("_q_s")).withColumn(
        min_out, F.least(F.col("_q_prevmin"), F.col("_q_offset") + F.col("_q_m"))
    ).drop("_q_d", "_q_s", "_q_m", "_q_offset", "_q_prevmin")


def exclusive_sum(df: DataFrame, key: str | None, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's earlier rows (0 on the first)."""
    df = _stable(df)
    before = _inner(key, order).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("_q_d", F.coalesce(value.cast("long"), F.lit(0)))
    staged = staged.withColumn("_q_local", F.coalesce(F.sum("_q_d").over(before), F.lit(0)))
    summary = staged.groupBy(*_keys(key), CHUNK).agg(F.sum("_q_d").alias("_q_total"))
    carried = summary.select(
        *_keys(key),
        CHUNK,
        F.coalesce(
            F.sum("_q_total").over(_outer(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_q_offset"),
    )
    return (
        staged.join(carried, [*_keys(key), CHUNK], "left")
        .withColumn(out, (F.col("_q_offset") + F.col("_q_local")).cast("long"))
        .drop("_q_d", "_q_local", "_q_offset")
    )


def exclusive_max(df: DataFrame, key: str | None, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's earlier rows, else NULL."""
    df = _stable(df)
    before = _inner(key, order).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("_q_v", value).withColumn("_q_local", F.max("_q_v").over(before))
    summary = staged.groupBy(*_keys(key), CHUNK).agg(F.max("_q_v").alias("_q_high"))
    carried = summary.select(
        *_keys(key),
        CHUNK,
        F.max("_q_high").over(_outer(key).rowsBetween(Window.unboundedPreceding, -1)).alias("_q_carried"),
    )
    joined = staged.join(carried, [*_keys(key), CHUNK], "left")
    both = F.when(F.col("_q_local").isNull(), F.col("_q_carried")).when(
        F.col("_q_carried").isNull(), F.col("_q_local")
    ).otherwise(F.greatest(F.col("_q_local"), F.col("_q_carried")))
    return joined.withColumn(out, both).drop("_q_v", "_q_local", "_q_carried")
