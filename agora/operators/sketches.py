"""Approximate aggregates with bounded error, cheap at any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.columns import char_length, day_of


def approx_distinct_users_daily(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per day (repeated rows change nothing)."""
    return logs.groupBy(day_of("time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def approx_length_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate 50th, 90th and 99th percentiles of text length in characters.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial per task and its rank error is at most ``1/accuracy``.
    """
    qs = F.percentile_approx(char_length("content"), [0.5, 0.9, 0.99], accuracy)
    per_day = messages.where(F.col("created_time").isNotNull()).groupBy(day_of("created_time").alias("day")).agg(
        qs.alias("q")
    )
    return per_day.select(
        "day",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact counts to at most ``k`` counters, each lowered by the same amount."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, in one pass with bounded error.

    Every task keeps a Misra-Gries summary of ``1/error`` counters over its rows
    (vectorised over Arrow batches); the summaries are merged by summing
    counters per value. Each merged counter underestimates its value's count by
    at most ``error * n``, so keeping counters of at least
    ``(min_share - error) * n`` returns every value with share ``min_share`` or
    more and none below ``min_share - error``.
    """
    k = int(math.ceil(1.0 / error))
    schema = T.StructType([T.StructField(column, T.LongType()), T.StructField("_c", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].dropna().astype("int64").value_counts()
            summary = _misra_gries(summary.add(counts, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({column: summary.index.astype("int64"), "_c": summary.values.astype("int64")})

    values = df.select(F.col(column).cast("long").alias(column))
    merged = values.mapInPandas(summarise, schema).groupBy(column).agg(F.sum("_c").alias("approx"))
    total = df.select(F.count(F.lit(1)).alias("n")).scalar()
    return merged.where(F.col("approx") >= F.lit(min_share - error) * total).select(
        F.col(column),
        F.col("approx").cast("double").alias("approx_messages"),
        (F.col("approx") / total).cast("double").alias("share"),
    )


def approx_heavy_hitter_topics(messages: DataFrame) -> DataFrame:
    """Topics drawing at least one percent of all messages."""
    return heavy_hitters(messages, "topic_id")
