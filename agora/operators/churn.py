"""How long accounts stay with the forum, and which are about to leave it.

To tell who will leave, the log up to a cutoff is reduced to one row per account and day before the cutoff. An earlier
cutoff turns the same rows into examples whose outcome is already known, from which a
logistic regression learns what the last days of accounts look like that then fell silent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import day_of, week_of
from agora.operators.logs import ntz_literal, succeeded, unique_events, with_labels

FEATURES = ["days_silent", "days_known", "recent_days", "active_days", "share_active", "events", "recent_events", "posts", "logouts"]
RECENT = 7


def days_before(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per account and ``age``, the number of whole days before ``cutoff``: its events, posts and logouts."""
    earlier = logs.where((F.col("time") < ntz_literal(cutoff)) & F.col("user_id").isNotNull())
    events = with_labels(unique_events(earlier, "user_id", "action_id", "status_type_id", "time"), action_type, status_type)
    seconds = F.greatest(F.timestamp_diff("SECOND", F.col("time"), ntz_literal(cutoff)) - 1, F.lit(0))
    return events.groupBy("user_id", F.floor(seconds / 86400).cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(succeeded("write_message") | succeeded("create_topic")).alias("posts"),
        F.count_if(succeeded("logout")).alias("logouts"),
    )


def features(days: DataFrame, *keys: str) -> DataFrame:
    """What the days of an account say about it; rare and frequent users are compared on a log scale."""
    recent = F.col("age") < RECENT
    known = F.max("age") + 1
    return days.groupBy(*keys).agg(
        F.log1p(F.min("age")).alias("days_silent"),
        F.log1p(known).alias("days_known"),
        F.count_if(recent).cast("double").alias("recent_days"),
        F.log1p(F.count(F.lit(1))).alias("active_days"),
        (F.count(F.lit(1)) / known).alias("share_active"),
        F.log1p(F.sum("events")).alias("events"),
        F.log1p(F.coalesce(F.sum(F.when(recent, F.col("events"))), F.lit(0))).alias("recent_events"),
        F.log1p(F.sum("posts")).alias("posts"),
        F.log1p(F.sum("logouts")).alias("logouts"),
    )


def examples(days: DataFrame, horizon: int, cutoffs: int) -> DataFrame:
    """Accounts as they stood at ``cutoffs`` earlier moments a week apart, with ``label`` 1 if the next ``horizon`` days were silent."""
    shifts = F.explode(F.array(*[F.lit(horizon + 7 * i) for i in range(cutoffs)]))
    moved = days.withColumn("shift", shifts).withColumn("age", F.col("age") - F.col("shift"))
    came_back = moved.where((F.col("age") < 0) & (F.col("age") >= -horizon)).select("user_id", "shift").distinct().withColumn("back", F.lit(True))
    known = features(moved.where("age >= 0"), "user_id", "shift")
    return known.join(came_back, ["user_id", "shift"], "left").withColumn("label", F.when(F.col("back"), 0.0).otherwise(1.0))


def churn_risk(days: DataFrame, horizon: int = 14, cutoffs: int = 3) -> DataFrame:
    """``user_id`` and ``risk``, from 0 to 1, for every account of ``days`` (see :func:`days_before`).

    A log too short to hold both outcomes teaches nothing; the risk then is
    the share of the horizon that the account has been silent for.
    """
    days = days.checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = assembler.transform(examples(days, horizon, cutoffs)).select("features", "label")
    now = features(days, "user_id")
    if learned.select("label").distinct().count() < 2:
        silent = F.expm1("days_silent") / horizon
        return now.select("user_id", F.least(silent, F.lit(1.0)).alias("risk"))
    model = LogisticRegression(regParam=0.01).fit(learned)
    return model.transform(assembler.transform(now)).select("user_id", vector_to_array("probability")[1].alias("risk"))


def survival(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, silent_days: int = 14) -> DataFrame:
    """Kaplan-Meier estimate of how long accounts stay, by the week of their first successful registration.

    An account has left if it was last seen more than ``silent_days`` before the log's end; of the others it is
    only known that they stayed so long, so they count as at risk up to then. One row per
    ``cohort_week`` and ``day`` on which someone left. Its windows hold a row per day of a cohort.
    """
    events = with_labels(unique_events(logs, "user_id", "action_id", "status_type_id", "time"), action_type, status_type)
    accounts = events.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.min(F.when(succeeded("registration"), F.col("time"))).alias("joined"), F.max("time").alias("last")
    ).where("joined IS NOT NULL")
    gone = F.col("last") < logs.agg(F.max("time")).scalar() - F.make_dt_interval(F.lit(silent_days))
    days = accounts.groupBy(week_of("joined").alias("cohort_week"), F.date_diff(day_of("last"), day_of("joined")).alias("day")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(gone).alias("departures")
    )
    cohort = Window.partitionBy("cohort_week")
    onwards = cohort.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = cohort.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.withColumn("at_risk", F.sum("accounts").over(onwards)).where("departures > 0")
    stayed = F.product(1 - F.col("departures") / F.col("at_risk")).over(so_far)
    return at_risk.select("cohort_week", "day", "at_risk", "departures", stayed.alias("survival"))
