"""The daily activity report and its parts.

For an inclusive date range the report has one row per day with any log row:
sign-ups, messages, the anonymous share of messages and topic growth. The log is
read once; every daily measure is a conditional count of one ``groupBy(day)``,
whose partial aggregation leaves only a few numbers per task to shuffle. Topic
totals come from a running sum over one row per calendar day, not from a
correlated count per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.columns import (
    change_pct,
    day_of,
    net_change,
    share_pct,
    week_of,
    zero_fill,
)
from agora.operators.logs import in_period, is_success, succeeded, unique_events, with_labels

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("new_users", T.LongType()),
        T.StructField("total_messages", T.LongType()),
        T.StructField("anonymous_messages", T.LongType()),
        T.StructField("total_topics_today", T.LongType()),
        T.StructField("total_topics_on_yesterday", T.LongType()),
        T.StructField("anonymous_percentage", T.DoubleType()),
        T.StructField("topics_change_percent", T.DoubleType()),
    ]
)


def report_events(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, start, end) -> DataFrame:
    """Distinct log rows of the range, labelled, with their ``day``."""
    rows = in_period(logs, start, end)
    events = unique_events(rows, "user_id", "action_id", "status_type_id", "time")
    return with_labels(events, action_type, status_type).withColumn("day", day_of("time"))


def _count_if(cond: F.Column) -> F.Column:
    return F.count_if(cond).cast("long")


def daily_measures(events: DataFrame, key: str = "day") -> DataFrame:
    """Every daily count of the report in one aggregation over labelled events."""
    return events.groupBy(key).agg(
        _count_if(succeeded("registration") & F.col("user_id").isNotNull()).alias("new_users"),
        _count_if(succeeded("write_message")).alias("total_messages"),
        _count_if(succeeded("write_message") & F.col("user_id").isNull()).alias("anonymous_messages"),
        _count_if(succeeded("create_topic")).alias("topics_created"),
        _count_if(succeeded("delete_topic")).alias("topics_deleted"),
    )


def active_days(events: DataFrame) -> DataFrame:
    """Distinct days with any log row, whatever its action or status."""
    return events.select(day_of("time").alias("day")).distinct()


def daily_action_count(events: DataFrame, action: str, name: str = "topics_count") -> DataFrame:
    """Successful rows of one action per day."""
    return (
        events.where(succeeded(action))
        .groupBy(day_of("time").alias("day"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def daily_messages(events: DataFrame) -> DataFrame:
    """Successful messages per day, in total and without an author."""
    return (
        events.where(succeeded("write_message"))
        .groupBy(day_of("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            _count_if(F.col("user_id").isNull()).alias("anonymous_messages"),
        )
    )


def daily_new_users(events: DataFrame) -> DataFrame:
    """Successful registrations with a user per day (not a distinct count)."""
    return (
        events.where(succeeded("registration"))
        .groupBy(day_of("time").alias("day"))
        .agg(F.count("user_id").alias("new_users"))
    )


def join_daily(days: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left-join daily results onto the active days."""
    out = days
    for metric in metrics:
        out = out.join(metric, "day", "left")
    return out


def with_topics_total(daily: DataFrame, topics: DataFrame, key: str = "day", bucket=day_of) -> DataFrame:
    """Add ``topics_total``: topics created on or before each row's ``key``.

    Topics without a creation time are never counted. Topics are reduced to one
    count per calendar day and stacked under the report rows; a running sum over
    that stack, with each day's topic row ordered before its report row, gives
    the totals. The window sees one row per distinct day, whatever the size of
    ``topics``, and the report's input is read only once.
    """
    per_day = (
        topics.where(F.col("created_time").isNotNull())
        .groupBy(bucket("created_time").alias(key))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_report", F.lit(False))
    )
    tagged = daily.withColumn("_n", F.lit(0).cast("long")).withColumn("_report", F.lit(True))
    merged = tagged.unionByName(per_day, allowMissingColumns=True)
    running = Window.orderBy(key, "_report").rowsBetween(Window.unboundedPreceding, 0)
    return (
        merged.withColumn("topics_total", F.sum("_n").over(running).cast("long"))
        .where(F.col("_report"))
        .drop("_n", "_report")
    )


def topics_as_of(days: DataFrame, topics: DataFrame, key: str = "day") -> DataFrame:
    """For each distinct ``key`` of ``days``, topics created on or before it."""
    return with_topics_total(days.select(key).distinct(), topics, key)


def previous_total(daily: DataFrame, column: str = "topics_total", key: str = "day") -> DataFrame:
    """Value of ``column`` on the previous report row; 0 on the first row.

    The window runs over the report itself: one row per day in the range.
    """
    return daily.withColumn(
        "topics_yesterday",
        F.lag(F.coalesce(F.col(column), F.lit(0)), 1, 0).over(Window.orderBy(key)).cast("long"),
    )


def report_columns(df: DataFrame) -> DataFrame:
    """Name, derive and order the report's eight columns."""
    return df.select(
        F.col("day"),
        zero_fill("new_users").alias("new_users"),
        zero_fill("total_messages").alias("total_messages"),
        zero_fill("anonymous_messages").alias("anonymous_messages"),
        net_change(zero_fill("topics_created"), zero_fill("topics_deleted")).alias("total_topics_today"),
        zero_fill("topics_yesterday").alias("total_topics_on_yesterday"),
        share_pct(zero_fill("anonymous_messages"), zero_fill("total_messages")).alias("anonymous_percentage"),
        change_pct(
            net_change(zero_fill("topics_created"), zero_fill("topics_deleted")),
            zero_fill("topics_yesterday"),
        ).alias("topics_change_percent"),
    )


def order_by_day(df: DataFrame) -> DataFrame:
    return df.orderBy("day")


def daily_activity_report(
    logs: DataFrame,
    topics: DataFrame,
    action_type: DataFrame,
    status_type: DataFrame,
    start,
    end,
) -> DataFrame:
    """One row per active day of ``[start, end]`` with the report's eight columns.

    ``total_topics_today`` is the day's net change; ``total_topics_on_yesterday``
    is the topic total of the previous report row, which may be several days
    earlier, and 0 on the first row.
    """
    events = report_events(logs, action_type, status_type, start, end)
    measures = with_topics_total(daily_measures(events), topics)
    return order_by_day(report_columns(previous_total(measures)))


def weekly_activity_report(
    logs: DataFrame,
    topics: DataFrame,
    action_type: DataFrame,
    status_type: DataFrame,
    start,
    end,
) -> DataFrame:
    """Weekly roll-up (weeks start on Monday) of the daily report's measures.

    ``topics_at_week_end`` counts topics created on or before the week's Sunday.
    """
    events = report_events(logs, action_type, status_type, start, end).withColumn("week", week_of("time"))
    measures = daily_measures(events, key="week").withColumn("sunday", F.date_add("week", 6))
    out = with_topics_total(measures, topics, key="sunday")
    return out.select(
        "week",
        zero_fill("new_users").alias("new_users"),
        zero_fill("total_messages").alias("total_messages"),
        zero_fill("anonymous_messages").alias("anonymous_messages"),
        net_change(zero_fill("topics_created"), zero_fill("topics_deleted")).alias("net_topic_change"),
        zero_fill("topics_total").alias("topics_at_week_end"),
        share_pct("anonymous_messages", "total_messages").alias("anonymous_percentage"),
    ).orderBy("week")


__all__ = [
    "REPORT_SCHEMA",
    "active_days",
    "daily_action_count",
    "daily_activity_report",
    "daily_measures",
    "daily_messages",
    "daily_new_users",
    "in_period",
    "is_success",
    "join_daily",
    "order_by_day",
    "previous_total",
    "report_columns",
    "topics_as_of",
    "weekly_activity_report",
]
