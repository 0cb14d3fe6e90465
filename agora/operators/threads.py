"""Topics as readable threads: the topic first, then its messages in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators import sequence as Q

#: Undated messages are numbered, and long threads cut into files, in blocks of about this many.
BLOCK = 1_000_000


def thread_posts(topics: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """One row per post: ``topic_id``, ``position``, ``message_id``, ``author``, ``text``, ``time``.

    Position 0 is the topic with its title. Messages follow by time, undated ones last, ties by id.
    Messages of missing topics are left out; the author is NULL if the post has none or the account is gone.
    """
    opening = topics.select(
        F.col("id").alias("topic_id"), F.lit(0).cast("long").alias("position"), F.lit(None).cast("long").alias("message_id"),
        "user_id", F.col("title").alias("text"), F.col("created_time").alias("time"))
    replies = messages.join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi").select(
        "topic_id", F.col("id").alias("message_id"), "user_id", F.col("content").alias("text"), F.col("created_time").alias("time"))
    undated = F.col("time").isNull()
    hour = F.coalesce(F.date_trunc("hour", "time").cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz"))
    block = F.when(undated, F.floor(F.col("message_id") / BLOCK)).otherwise(F.lit(0).cast("long"))
    replies = replies.withColumn("_undated", undated).withColumn(Q.CHUNK, F.struct(undated.alias("u"), hour.alias("h"), block.alias("b")))
    replies = Q.exclusive_sum(replies, "topic_id", ["_undated", "time", "message_id"], F.lit(1), "_earlier")
    posts = opening.unionByName(replies.withColumn("position", F.col("_earlier") + 1).select(*opening.columns))
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("author"))
    return posts.join(names, "user_id", "left").select("topic_id", "position", "message_id", "author", "text", "time")


def _json(*columns: str | Column) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def thread_documents(posts: DataFrame) -> DataFrame:
    """The lines (``value``) of one JSON document per topic, in order, for :func:`thread_posts` read from a stored table.

    A document takes a line for its topic, one for each message and one for its end, so no thread is ever held
    in memory as a whole. Written as text, documents lie whole in one file, but for threads of more than
    a million posts, which go on in the next.
    """
    head = F.regexp_replace(_json("topic_id", F.col("text").alias("title"), "author", "time"), r"\}$", ',"posts":[')
    reply = F.concat(F.when(F.col("position") > 1, ",").otherwise(""), _json("position", "message_id", "author", "text", "time"))
    lines = posts.select("topic_id", "position", F.when(F.col("position") == 0, head).otherwise(reply).alias("value"))
    ends = posts.groupBy("topic_id").agg((F.max("position") + 1).alias("position")).withColumn("value", F.lit("]}"))
    ordered = lines.unionByName(ends).repartitionByRange("topic_id", F.floor(F.col("position") / BLOCK))
    return ordered.sortWithinPartitions("topic_id", "position").select("value")
