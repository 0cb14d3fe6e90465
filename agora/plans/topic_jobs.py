"""Topics for readers: an archive of all threads, and what to read next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import history, recommend, threads
from agora.session import output_path
from agora.sources.tables import read_table


def export_threads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every topic with its posts to ``out``: as a table (``posts``) and as one JSON document each (``threads``).

    Returns the table. The documents of all files, read one after the other, are in order of topic.
    """
    out = out or output_path(spark, "export_threads")
    tables = (read_table(spark, root, name) for name in ("topics", "messages", "users"))
    threads.thread_posts(*tables).write.parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    threads.thread_documents(posts).write.text(f"{out}/threads")
    return posts


def recommend_topics(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each account that has posted, ``k`` topics that it has not posted in, best first."""
    return recommend.recommend(recommend.postings(read_table(spark, root, "messages"), read_table(spark, root, "topics")), k)


def daily_topic_history(spark: SparkSession, root: str) -> DataFrame:
    """How many topics the forum had at the end of each day, those deleted since included, and how many were in use."""
    tables = (read_table(spark, root, name) for name in ("topics", "logs", "payloads", "action_type", "status_type"))
    return history.daily_topic_history(*tables)


DAILY_TOPIC_HISTORY_SQL = """
WITH events AS (
    SELECT DISTINCT l.id, title AS action, entity_id, time FROM logs AS l
    JOIN action_type AS a ON a.id = action_id JOIN status_type AS s ON s.id = status_type_id WHERE name = 'success'
),
logged AS (
    SELECT entity_id AS id, MIN(time) FILTER (action = 'create_topic') AS created, MIN(time) FILTER (action = 'delete_topic') AS deleted
    FROM events WHERE entity_id IS NOT NULL AND action IN ('create_topic', 'delete_topic') GROUP BY entity_id
),
lives AS (
    SELECT id, COALESCE(created_time, created)::DATE AS first_day, deleted::DATE AS end_day FROM topics FULL JOIN logged USING (id)
),
standing AS (
    SELECT day, id, end_day FROM (SELECT DISTINCT time::DATE AS day FROM logs)
    LEFT JOIN lives ON COALESCE(first_day <= day, true) AND COALESCE(end_day > day, true)
),
posted AS (SELECT DISTINCT time::DATE AS day, topic_id AS id FROM events JOIN payloads ON log_id = events.id WHERE action = 'write_message')
SELECT day, COUNT(id) AS topics_total, COUNT(id) FILTER (end_day IS NULL) AS topics_kept,
       COUNT(id) FILTER ((day, id) IN (SELECT (day, id) FROM posted)) AS topics_posted_in
FROM standing GROUP BY day
"""

EXPORT_THREADS_SQL = """
WITH p AS (
    SELECT id AS topic_id, 0 AS position, NULL::BIGINT AS message_id, user_id, title AS text, created_time AS time FROM topics
    UNION ALL
    SELECT topic_id, ROW_NUMBER() OVER (PARTITION BY topic_id ORDER BY created_time NULLS LAST, id), id, user_id, content, created_time
    FROM messages WHERE topic_id IN (SELECT id FROM topics))
SELECT topic_id, position, message_id, name AS author, text, time FROM p LEFT JOIN users ON users.id = p.user_id
"""
