"""How many topics the forum had on each day, those deleted since included.

The stored topics only tell which of them are left. Here each topic gets the days between which it
existed, from its stored row and the log. Totals are a running sum over the changes of each day, so
no topic is ever joined with the days of its life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import day_of
from agora.operators.logs import is_action, unique_events, with_action, with_labels
from agora.operators.report import active_days


def topic_lives(topics: DataFrame, logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Each topic that any table names, with the day it was created (``first_day``) and the day it was deleted (``end_day``).

    A stored creation time counts before that of the earliest successful event. Topics without either always
    existed; without a successful deletion they still do.
    """
    named = with_action(logs, action_type, status_type, "create_topic", "delete_topic").where(F.col("entity_id").isNotNull())
    when = [F.min(F.when(is_action(action), F.col("time"))).alias(name) for action, name in (("create_topic", "created"), ("delete_topic", "deleted"))]
    logged = with_labels(named, action_type).groupBy(F.col("entity_id").alias("id")).agg(*when)
    return topics.select("id", "created_time").join(logged, "id", "full").select(
        "id", day_of(F.coalesce("created_time", "created")).alias("first_day"), day_of("deleted").alias("end_day")
    )


def topics_standing(days: DataFrame, lives: DataFrame) -> DataFrame:
    """For each of the distinct ``days``: topics that existed at its end, and how many of these were never deleted."""
    first, end = F.col("first_day"), F.col("end_day")
    lasting = lives.where(first.isNull() | end.isNull() | (first < end))
    kept = end.isNull().cast("long")
    changes = lasting.select(first.alias("day"), F.lit(1).alias("total"), kept.alias("kept")).unionByName(
        lasting.where(end.isNotNull()).select(end.alias("day"), F.lit(-1).alias("total"), F.lit(0).cast("long").alias("kept"))
    )
    asked = days.select("day", F.lit(0).alias("total"), F.lit(0).cast("long").alias("kept"), F.lit(True).alias("asked"))
    # One row a day; topics that always existed come first, under no day.
    daily = changes.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("day").agg(
        F.sum("total").alias("total"), F.sum("kept").alias("kept"), F.bool_or("asked").alias("asked")
    )
    so_far = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(c).over(so_far).alias(name) for c, name in (("total", "topics_total"), ("kept", "topics_kept"))]
    return daily.select("day", *totals, "asked").where("asked").drop("asked")


def daily_topic_history(
    topics: DataFrame, logs: DataFrame, payloads: DataFrame, action_type: DataFrame, status_type: DataFrame
) -> DataFrame:
    """Per day with any log row: topics at its end, those never deleted, and those somebody posted in that day."""
    lives = topic_lives(topics, logs, action_type, status_type)
    written = unique_events(with_action(logs, action_type, status_type, "write_message"), "time")
    posted = written.join(payloads.select(F.col("log_id").alias("id"), "topic_id"), "id").select(day_of("time").alias("day"), "topic_id").distinct()
    stood = (F.col("first_day").isNull() | (F.col("first_day") <= F.col("day"))) & (F.col("end_day").isNull() | (F.col("end_day") > F.col("day")))
    busy = posted.join(lives.withColumnRenamed("id", "topic_id"), "topic_id").where(stood).groupBy("day").agg(F.count("*").alias("topics_posted_in"))
    standing = topics_standing(active_days(logs), lives).join(busy, "day", "left")
    return standing.select("day", "topics_total", "topics_kept", F.coalesce("topics_posted_in", F.lit(0)).cast("long").alias("topics_posted_in"))
