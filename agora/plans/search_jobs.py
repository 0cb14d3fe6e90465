"""Searching the forum's texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import search
from agora.operators.feed import unique_feed
from agora.session import output_path
from agora.sources.tables import read_table


def similar_topics(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each topic that someone opens in the feed, the ``k`` existing topics with the most similar titles."""
    opened = read_table(spark, root, "raw_events").where((F.col("action") == "create_topic") & F.col("title").isNotNull())
    titles = unique_feed(opened, "title").select(F.col("event_seq").alias("id"), F.col("title").alias("text"))
    topics = read_table(spark, root, "topics").select("id", F.col("title").alias("text"))
    found = search.most_similar(titles, topics, k)
    return found.select(F.col("search_id").alias("event_seq"), "rank", F.col("id").alias("topic_id"), "similarity")


def search_messages(spark: SparkSession, root: str, out: str | None = None, busiest: int = 100, k: int = 10) -> DataFrame:
    """Where else the forum discusses the subjects of its ``busiest`` topics: the ``k`` best messages of other topics for each title.

    The search index of all messages is written to ``out``, sorted by word, so that a search reads few of its files.
    """
    messages, out = read_table(spark, root, "messages"), out or output_path(spark, "search_messages")
    search.postings(messages.select("id", "topic_id", F.col("content").alias("text"))).repartitionByRange("word", "id").sortWithinPartitions(
        "word", "id").write.parquet(out)
    sizes = messages.groupBy("topic_id").agg(F.count(F.lit(1)).alias("messages"))
    topics = read_table(spark, root, "topics").join(sizes, F.col("id") == F.col("topic_id"), "left").fillna(0, "messages")
    titles = topics.orderBy(F.col("messages").desc(), "id").limit(busiest).select(F.col("id").alias("search_id"), F.col("title").alias("text"))
    elsewhere = ~F.col("topic_id").eqNullSafe(F.col("search_id"))
    found = search.ranked_matches(titles, spark.read.parquet(out), k, elsewhere)
    return found.select(F.col("search_id").alias("topic_id"), "rank", F.col("id").alias("message_id"), "score")
