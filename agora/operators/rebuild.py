"""Rebuild the current accounts, topics and messages from the log.

The log is written before the entity tables, so they can always be rebuilt
from successful events and the values submitted with them (``payloads``).
Every step is an aggregation by entity id or a join on the event id, so no
account or topic gathers in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.logs import ntz_literal, unique_events, with_action


def _successful(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, action: str) -> DataFrame:
    return unique_events(with_action(logs, action_type, status_type, action), "user_id", "entity_id", "time")


def _deleted_topics(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    return (
        _successful(logs, action_type, status_type, "delete_topic")
        .where(F.col("entity_id").isNotNull())
        .select(F.col("entity_id").alias("_gone"))
        .distinct()
    )


def _earliest(df: DataFrame, key: str) -> DataFrame:
    """The earliest row per ``key`` in (time, id) order."""
    fields = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct("time", "id", *[c for c in fields if c not in ("time", "id")])).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in fields])


def materialize_users(logs: DataFrame, payloads: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Accounts with a successful registration, named by the payload of the first one."""
    regs = _successful(logs, action_type, status_type, "registration").where(F.col("user_id").isNotNull())
    first = _earliest(regs.select("user_id", "time", "id"), "user_id")
    names = payloads.select(F.col("log_id").alias("id"), "name")
    return first.join(names, "id", "left").select(F.col("user_id").alias("id"), "name")


def materialize_topics(logs: DataFrame, payloads: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Topics created by successful events and never deleted by one."""
    creates = _successful(logs, action_type, status_type, "create_topic").where(F.col("entity_id").isNotNull())
    first = _earliest(creates.select("entity_id", "time", "id", "user_id"), "entity_id")
    deleted = _deleted_topics(logs, action_type, status_type)
    live = first.join(deleted, first["entity_id"] == deleted["_gone"], "left_anti")
    titles = payloads.select(F.col("log_id").alias("id"), "title")
    return live.join(titles, "id", "left").select(
        F.col("entity_id").alias("id"), "user_id", "title", F.col("time").alias("created_time")
    )


def materialize_messages(logs: DataFrame, payloads: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Messages written by successful events, minus those of deleted topics."""
    writes = _successful(logs, action_type, status_type, "write_message").where(F.col("entity_id").isNotNull())
    pay = payloads.where(F.col("topic_id").isNotNull()).select(F.col("log_id").alias("id"), "topic_id")
    candidates = writes.select("entity_id", "time", "id", "user_id").join(pay, "id")
    first = _earliest(candidates, "entity_id")
    deleted = _deleted_topics(logs, action_type, status_type)
    live = first.join(deleted, first["topic_id"] == deleted["_gone"], "left_anti")
    texts = payloads.select(F.col("log_id").alias("id"), "content")
    return live.join(texts, "id", "left").select(
        F.col("entity_id").alias("id"), "user_id", "topic_id", "content", F.col("time").alias("created_time")
    )


def forum_as_of(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """The topics and messages that existed at ``as_of``, deleted ones included: ``kind``, ``id`` and their values.

    What the current tables no longer hold comes from the earliest successful event that names the item and the
    values submitted with it. A topic exists until its first deletion; a message as long as its topic. Items
    without a creation time always existed.
    """
    logs, lookups, payloads = tables["logs"], (tables["action_type"], tables["status_type"]), tables["payloads"]

    def named(action: str) -> DataFrame:
        return _successful(logs, *lookups, action).where(F.col("entity_id").isNotNull())

    def items(name: str, action: str, values: dict[str, str]) -> DataFrame:
        """Stored rows completed by the first event of each item; ``values`` maps columns to those of the payload."""
        first = _earliest(named(action).select("entity_id", "time", "id", "user_id"), "entity_id")
        submitted = payloads.select(F.col("log_id").alias("id"), *[F.col(source).alias(f"new_{column}") for column, source in values.items()])
        logged = first.join(submitted, "id", "left").withColumnsRenamed({"user_id": "new_user_id", "time": "new_created_time"}).drop("id")
        both = tables[name].join(logged.withColumnRenamed("entity_id", "id"), "id", "full")
        return both.select("id", *[F.coalesce(c, f"new_{c}").alias(c) for c in ("user_id", "created_time", *values)])

    deletions = named("delete_topic").groupBy(F.col("entity_id").alias("id")).agg(F.min("time").alias("deleted"))
    moment = ntz_literal(as_of)
    existed = F.col("created_time").isNull() | (F.col("created_time") <= moment)
    topics = items("topics", "create_topic", {"title": "title"}).join(deletions, "id", "full")
    topics = topics.where(existed & (F.col("deleted").isNull() | (F.col("deleted") > moment)))
    messages = items("messages", "write_message", {"topic_id": "topic_id", "content": "content"}).where(existed)
    messages = messages.join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
    return topics.select(
        F.lit("topic").alias("kind"), "id", "user_id", F.lit(None).cast("long").alias("topic_id"), F.col("title").alias("text"), "created_time"
    ).unionByName(messages.select(F.lit("message").alias("kind"), "id", "user_id", "topic_id", F.col("content").alias("text"), "created_time"))
