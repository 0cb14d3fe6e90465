"""Topic and message analytics over the entity tables and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import char_length, day_of, seeded_digest, utf8_bytes, whole_seconds_between
from agora.operators.logs import succeeded, unique_events, with_action, with_labels
from agora.schema import MAX_TEXT_BYTES


def topic_engagement(topics: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic: messages, distinct and anonymous authors, first and last post,
    and seconds from the topic's creation to its first post.

    Messages are aggregated per topic before the join, so the join sees one row
    per topic on each side.
    """
    per_topic = messages.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("distinct_authors"),
        F.count_if(F.col("user_id").isNull()).cast("long").alias("anonymous_messages"),
        F.min("created_time").alias("first_message_time"),
        F.max("created_time").alias("last_message_time"),
    )
    joined = topics.select(F.col("id").alias("topic_id"), F.col("created_time").alias("_created")).join(
        per_topic, "topic_id", "left"
    )
    return joined.select(
        "topic_id",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("distinct_authors", F.lit(0)).cast("long").alias("distinct_authors"),
        F.coalesce("anonymous_messages", F.lit(0)).cast("long").alias("anonymous_messages"),
        "first_message_time",
        "last_message_time",
        whole_seconds_between("_created", "first_message_time").alias("reply_delay_seconds"),
    )


def hot_topics_daily(messages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` topics with the most new messages per day, ties by smaller id.

    Counts are aggregated per (day, topic) first; the ranking filter lets Spark
    keep only the top rows per day before the final shuffle.
    """
    counts = (
        messages.where(F.col("created_time").isNotNull())
        .groupBy(day_of("created_time").alias("day"), "topic_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("day").orderBy(F.desc("messages"), F.asc("topic_id"))),
    )
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "topic_id", "messages")


def topic_lifetimes(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Creation and deletion of every topic the log names, and how long it lived."""
    changes = with_action(logs, action_type, status_type, "create_topic", "delete_topic")
    events = with_labels(
        unique_events(changes, "user_id", "action_id", "status_type_id", "entity_id", "time"), action_type, status_type
    )
    named = events.where(
        F.col("entity_id").isNotNull() & (succeeded("create_topic") | succeeded("delete_topic"))
    )
    per_topic = named.groupBy(F.col("entity_id").alias("topic_id")).agg(
        F.min(F.when(succeeded("create_topic"), F.struct("time", "id", "user_id"))).alias("_c"),
        F.min(F.when(succeeded("delete_topic"), F.col("time"))).alias("deleted_time"),
    )
    return per_topic.select(
        "topic_id",
        F.col("_c.user_id").alias("user_id"),
        F.col("_c.time").alias("created_time"),
        "deleted_time",
        whole_seconds_between(F.col("_c.time"), F.col("deleted_time")).alias("lifetime_seconds"),
    )


def repeated_posts(messages: DataFrame, min_copies: int = 3) -> DataFrame:
    """Accounts posting the same text ``min_copies`` times or more."""
    return (
        messages.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "content")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("topic_id").alias("topics"))
        .where(F.col("copies") >= min_copies)
    )


def message_length_stats(messages: DataFrame) -> DataFrame:
    """Daily messages, mean and longest text in characters, and texts over the byte limit."""
    return (
        messages.where(F.col("created_time").isNotNull())
        .groupBy(day_of("created_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg(char_length("content")).alias("mean_chars"),
            F.max(char_length("content")).cast("long").alias("max_chars"),
            F.count_if(utf8_bytes("content") > MAX_TEXT_BYTES).cast("long").alias("over_limit"),
        )
    )


def sample_one_per_key(df: DataFrame, key: str = "user_id", item: str = "id", seed: str = "42") -> DataFrame:
    """One reproducible random ``item`` per ``key``: the smallest MD5 of ``seed:item``.

    An aggregation rather than a window, so a key with many items is reduced
    map-side and the choice does not depend on row order or partitioning.
    """
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(seeded_digest(seed, item).alias("d"), F.col(item).alias("i"))).alias("_p"))
    )
    return picked.select(key, F.col("_p.i").alias("topic_id" if item == "id" else item))


def resolve_entities(logs: DataFrame, topics: DataFrame, messages: DataFrame, entity_type: DataFrame) -> DataFrame:
    """Attach the topic title or message text a log row links to, and whether it exists.

    Topics and messages are stacked into one tagged entity table and joined on
    (kind, id); a heavily linked entity is split by adaptive skew handling.
    """
    events = unique_events(logs, "entity_type_id", "entity_id").where(
        F.col("entity_type_id").isNotNull() & F.col("entity_id").isNotNull()
    )
    named = with_labels(events, entity_type=entity_type)
    entities = topics.select(
        F.lit("topic").alias("entity_type"), F.col("id").alias("entity_id"), F.col("title").alias("entity_text")
    ).unionByName(
        messages.select(
            F.lit("message").alias("entity_type"), F.col("id").alias("entity_id"), F.col("content").alias("entity_text")
        )
    ).dropDuplicates(["entity_type", "entity_id"]).withColumn("_hit", F.lit(True))
    joined = named.join(entities, ["entity_type", "entity_id"], "left")
    return joined.select(
        "id",
        "entity_type",
        "entity_id",
        "entity_text",
        F.coalesce("_hit", F.lit(False)).alias("entity_exists"),
    )


def moderation_queue(messages: DataFrame, topics: DataFrame, min_copies: int = 3) -> DataFrame:
    """Messages to review, one row per message and reason.

    Reasons: ``over_limit`` (text beyond the storage limit in UTF-8 bytes),
    ``repeated`` (its author posted the same text ``min_copies`` times or more)
    and ``orphaned`` (its topic no longer exists). Repeats are counted by one
    aggregation per (author, text) and the missing topics by an anti join of
    the distinct topic ids, then both are joined back to the messages.
    """
    repeats = (
        messages.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "content")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") >= min_copies)
        .select("user_id", "content", F.lit(True).alias("_repeated"))
    )
    missing = (
        messages.where(F.col("topic_id").isNotNull())
        .select("topic_id")
        .distinct()
        .join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_anti")
        .withColumn("_orphaned", F.lit(True))
    )
    flagged = messages.join(repeats, ["user_id", "content"], "left").join(missing, "topic_id", "left")
    reasons = F.array(
        F.when(utf8_bytes("content") > MAX_TEXT_BYTES, F.lit("over_limit")),
        F.when(F.col("_repeated"), F.lit("repeated")),
        F.when(F.col("_orphaned"), F.lit("orphaned")),
    )
    return flagged.select(
        F.col("id").alias("message_id"), "user_id", "topic_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )
