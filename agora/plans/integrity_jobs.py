"""Integrity, cleanup and rebuild jobs over the forum tables under ``root``.

Jobs that change tables never touch ``root``: they write the new tables to a
fresh folder under the shared folder (or ``out`` when given) and return them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import integrity as I
from agora.operators import rebuild as B
from agora.session import output_path
from agora.sources.tables import create_tables as create_into
from agora.sources.tables import read_table, read_tables, table_counts, write_table
from agora.sources.tables import reset_tables as reset_into


def _all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *S.FORUM_TABLES)


def scan_table(spark: SparkSession, root: str, name: str = "logs") -> DataFrame:
    """The stored table with its declared schema, every row kept."""
    return read_table(spark, root, name)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary keys and repeated unique labels of all eight tables."""
    return I.check_unique(_all(spark, root))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns and over-long strings in every table."""
    return I.check_columns(_all(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference has no parent, for all seven references."""
    return I.check_foreign_keys(_all(spark, root))


def integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table and rule."""
    return I.integrity_summary(spark, _all(spark, root))


def late_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows recorded after a row with a later time."""
    return I.late_rows(read_table(spark, root, "logs"))


def reconcile_topics(spark: SparkSession, root: str) -> DataFrame:
    """Disagreements between the stored topics and the topics the log implies."""
    return I.reconcile_topics(*[read_table(spark, root, n) for n in ("topics", "logs", "action_type", "status_type")])


def check_payload_links(spark: SparkSession, root: str) -> DataFrame:
    """Events without their submitted values and payloads without their event."""
    return I.check_payload_links(*[read_table(spark, root, n) for n in ("logs", "payloads", "action_type")])


def dedupe_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the log with one row per id; returns the kept rows with their copy counts.

    Rows sharing an id that differ keep the latest time, then the larger
    status id, then the larger action id.
    """
    logs = read_table(spark, root, "logs")
    keep = F.struct("time", "status_type_id", "action_id", "user_id", "entity_type_id", "entity_id")
    deduped = logs.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(keep).alias("_k"), F.count(F.lit(1)).alias("copies")
    ).select("id", *[F.col(f"_k.{c}").alias(c) for c in ("user_id", "action_id", "entity_type_id", "entity_id", "status_type_id", "time")], "copies")
    target = out or output_path(spark, "dedupe_logs")
    deduped.write.mode("errorifexists").parquet(f"{target}/_deduped_with_copies")
    kept = spark.read.parquet(f"{target}/_deduped_with_copies")
    write_table(kept, target, "logs")
    return kept


def _rebuild(spark: SparkSession, root: str, name: str, build, out: str | None) -> DataFrame:
    tables = [read_table(spark, root, n) for n in ("logs", "payloads", "action_type", "status_type")]
    target = out or output_path(spark, f"materialize_{name}")
    write_table(build(*tables), target, name)
    return read_table(spark, target, name)


def materialize_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild and write the accounts from successful registrations."""
    return _rebuild(spark, root, "users", B.materialize_users, out)


def materialize_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild and write the topics from successful create and delete events."""
    return _rebuild(spark, root, "topics", B.materialize_topics, out)


def materialize_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild and write the messages from successful write events."""
    return _rebuild(spark, root, "messages", B.materialize_messages, out)


def materialize_entities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild all three entity tables into one folder; returns their row counts."""
    target = out or output_path(spark, "materialize_entities")
    for name, build in (("users", B.materialize_users), ("topics", B.materialize_topics), ("messages", B.materialize_messages)):
        _rebuild(spark, root, name, build, target)
    return table_counts(spark, target, ("users", "topics", "messages"))


def delete_topics_cascade(spark: SparkSession, root: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the topics in ``ids`` with their messages and write the new tables.

    Returns one row per remaining topic or message: ``table_name`` and ``id``.
    """
    new = I.delete_topics(read_table(spark, root, "topics"), read_table(spark, root, "messages"), ids)
    target = out or output_path(spark, "delete_topics_cascade")
    for name in ("topics", "messages"):
        write_table(new[name], target, name)
    return read_table(spark, target, "topics").select(F.lit("topics").alias("table_name"), "id").unionByName(
        read_table(spark, target, "messages").select(F.lit("messages").alias("table_name"), "id")
    )


def delete_restrict(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Candidate accounts that topics or messages still refer to."""
    return I.delete_blockers(read_table(spark, root, "topics"), read_table(spark, root, "messages"), ids)


def delete_users_set_null(spark: SparkSession, root: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the accounts in ``ids`` after removing their topics and messages;
    their log rows become anonymous. Fails, writing nothing, if a topic or
    message would still refer to a deleted account."""
    tables = {n: read_table(spark, root, n) for n in ("users", "topics", "messages", "logs")}
    new = I.delete_users(tables, ids)
    blockers = I.delete_blockers(new["topics"], new["messages"], new["_candidates"])
    if blockers.limit(1).count() > 0:
        raise RuntimeError("accounts to delete are still referenced by topics or messages")
    target = out or output_path(spark, "delete_users_set_null")
    for name in ("users", "topics", "messages", "logs"):
        write_table(new[name], target, name)
    return read_table(spark, target, "logs")


def reset_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Empty copies of the fact tables beside unchanged lookups, in a fresh folder.

    Returns the row count of every table read back. New ids start at 1 because
    ids are always assigned above the largest stored id.
    """
    target = out or output_path(spark, "reset_tables")
    reset_into(spark, root, target)
    return table_counts(spark, target, S.FORUM_TABLES)


def create_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create every table in a fresh folder: lookups seeded, fact tables empty."""
    target = out or output_path(spark, "create_tables")
    create_into(spark, target)
    return table_counts(spark, target, S.FORUM_TABLES)


# Labels compared ignoring case and accents: lower(strip_accents(x)) equals the
# Unicode case fold of the decomposed text without marks on Latin and Cyrillic.
CHECK_UNIQUE_SQL = """
WITH k AS (
  SELECT 'logs' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS occurrences FROM logs WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR), COUNT(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'topics', 'id', CAST(id AS VARCHAR), COUNT(*) FROM topics WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'messages', 'id', CAST(id AS VARCHAR), COUNT(*) FROM messages WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'payloads', 'log_id', CAST(log_id AS VARCHAR), COUNT(*) FROM payloads WHERE log_id IS NOT NULL GROUP BY log_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'action_type', 'id', CAST(id AS VARCHAR), COUNT(*) FROM action_type WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'status_type', 'id', CAST(id AS VARCHAR), COUNT(*) FROM status_type WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'entity_type', 'id', CAST(id AS VARCHAR), COUNT(*) FROM entity_type WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
),
l AS (
  SELECT 'users' AS table_name, 'name' AS column_name, arg_min(name, id) AS key_value, COUNT(*) AS occurrences FROM users WHERE name IS NOT NULL GROUP BY lower(strip_accents(name)) HAVING COUNT(*) > 1
  UNION ALL SELECT 'action_type', 'title', arg_min(title, id), COUNT(*) FROM action_type WHERE title IS NOT NULL GROUP BY lower(strip_accents(title)) HAVING COUNT(*) > 1
  UNION ALL SELECT 'status_type', 'name', arg_min(name, id), COUNT(*) FROM status_type WHERE name IS NOT NULL GROUP BY lower(strip_accents(name)) HAVING COUNT(*) > 1
  UNION ALL SELECT 'entity_type', 'name', arg_min(name, id), COUNT(*) FROM entity_type WHERE name IS NOT NULL GROUP BY lower(strip_accents(name)) HAVING COUNT(*) > 1
)
SELECT * FROM k UNION ALL SELECT * FROM l
"""

CHECK_COLUMNS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'logs' AS table_name, id AS row_id, 'id' AS column_name, 'null' AS rule FROM logs WHERE id IS NULL
  UNION ALL SELECT 'logs', id, 'action_id', 'null' FROM logs WHERE action_id IS NULL
  UNION ALL SELECT 'logs', id, 'status_type_id', 'null' FROM logs WHERE status_type_id IS NULL
  UNION ALL SELECT 'logs', id, 'time', 'null' FROM logs WHERE time IS NULL
  UNION ALL SELECT 'users', id, 'id', 'null' FROM users WHERE id IS NULL
  UNION ALL SELECT 'users', id, 'name', 'null' FROM users WHERE name IS NULL
  UNION ALL SELECT 'users', id, 'name', 'too_long' FROM users WHERE length(name) > 255
  UNION ALL SELECT 'topics', id, 'id', 'null' FROM topics WHERE id IS NULL
  UNION ALL SELECT 'topics', id, 'user_id', 'null' FROM topics WHERE user_id IS NULL
  UNION ALL SELECT 'topics', id, 'title', 'null' FROM topics WHERE title IS NULL
  UNION ALL SELECT 'topics', id, 'title', 'too_long' FROM topics WHERE length(title) > 255
  UNION ALL SELECT 'messages', id, 'id', 'null' FROM messages WHERE id IS NULL
  UNION ALL SELECT 'messages', id, 'topic_id', 'null' FROM messages WHERE topic_id IS NULL
  UNION ALL SELECT 'messages', id, 'content', 'null' FROM messages WHERE content IS NULL
  UNION ALL SELECT 'messages', id, 'content', 'too_long' FROM messages WHERE strlen(content) > 65535
  UNION ALL SELECT 'payloads', log_id, 'log_id', 'null' FROM payloads WHERE log_id IS NULL
  UNION ALL SELECT 'action_type', id, 'id', 'null' FROM action_type WHERE id IS NULL
  UNION ALL SELECT 'action_type', id, 'title', 'null' FROM action_type WHERE title IS NULL
  UNION ALL SELECT 'action_type', id, 'title', 'too_long' FROM action_type WHERE length(title) > 255
  UNION ALL SELECT 'status_type', id, 'id', 'null' FROM status_type WHERE id IS NULL
  UNION ALL SELECT 'status_type', id, 'name', 'null' FROM status_type WHERE name IS NULL
  UNION ALL SELECT 'status_type', id, 'name', 'too_long' FROM status_type WHERE length(name) > 255
  UNION ALL SELECT 'entity_type', id, 'id', 'null' FROM entity_type WHERE id IS NULL
  UNION ALL SELECT 'entity_type', id, 'name', 'null' FROM entity_type WHERE name IS NULL
  UNION ALL SELECT 'entity_type', id, 'name', 'too_long' FROM entity_type WHERE length(name) > 255
)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'logs.user_id' AS reference, id AS row_id, user_id AS missing_value FROM logs c
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
  UNION ALL SELECT 'logs.action_id', id, action_id FROM logs c
    WHERE action_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM action_type p WHERE p.id = c.action_id)
  UNION ALL SELECT 'logs.entity_type_id', id, entity_type_id FROM logs c
    WHERE entity_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM entity_type p WHERE p.id = c.entity_type_id)
  UNION ALL SELECT 'logs.status_type_id', id, status_type_id FROM logs c
    WHERE status_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM status_type p WHERE p.id = c.status_type_id)
  UNION ALL SELECT 'messages.user_id', id, user_id FROM messages c
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
  UNION ALL SELECT 'messages.topic_id', id, topic_id FROM messages c
    WHERE topic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM topics p WHERE p.id = c.topic_id)
  UNION ALL SELECT 'topics.user_id', id, user_id FROM topics c
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.id = c.user_id)
)
"""

INTEGRITY_SUMMARY_SQL = f"""
WITH u AS ({CHECK_UNIQUE_SQL.replace("FROM users WHERE name", "FROM (SELECT DISTINCT * FROM users) WHERE name")}),
c AS ({CHECK_COLUMNS_SQL}),
f AS ({CHECK_FOREIGN_KEYS_SQL}),
tagged AS (
  SELECT table_name, CASE WHEN column_name IN ('id', 'log_id') THEN 'duplicate_key' ELSE 'duplicate_label' END AS rule FROM u
  UNION ALL SELECT table_name, CASE rule WHEN 'null' THEN 'null_required' ELSE 'too_long' END FROM c
  UNION ALL SELECT t, 'orphan_reference' FROM (SELECT DISTINCT split_part(reference, '.', 1) AS t, row_id FROM f)
),
grid AS (
  SELECT t.table_name, r.rule FROM
    (VALUES ('logs'), ('users'), ('topics'), ('messages'), ('payloads'), ('action_type'), ('status_type'), ('entity_type')) t(table_name),
    (VALUES ('duplicate_key'), ('duplicate_label'), ('null_required'), ('too_long'), ('orphan_reference')) r(rule)
)
SELECT g.table_name, g.rule, CAST((SELECT COUNT(*) FROM tagged x WHERE x.table_name = g.table_name AND x.rule = g.rule) AS BIGINT) AS violations
FROM grid g
"""

LATE_LOG_ROWS_SQL = """
WITH l AS (SELECT DISTINCT id, time FROM logs),
m AS (SELECT id, time, MAX(time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM l)
SELECT id, time, date_diff('second', time, latest) AS lateness_seconds FROM m WHERE latest > time
"""

RECONCILE_TOPICS_SQL = """
WITH e AS (SELECT DISTINCT l.*, a.title AS action, s.name AS status FROM logs l
           LEFT JOIN action_type a ON a.id = l.action_id LEFT JOIN status_type s ON s.id = l.status_type_id),
c AS (SELECT entity_id AS topic_id, arg_min(user_id, (time, id)) AS log_user, MIN(time) AS log_time FROM e
      WHERE action = 'create_topic' AND status = 'success' AND entity_id IS NOT NULL GROUP BY entity_id),
i AS (SELECT * FROM c WHERE topic_id NOT IN (SELECT entity_id FROM e WHERE action = 'delete_topic'
      AND status = 'success' AND entity_id IS NOT NULL)),
t AS (SELECT * FROM topics WHERE id IS NOT NULL)
SELECT id AS topic_id, 'only_in_table' AS issue FROM t WHERE id NOT IN (SELECT topic_id FROM i)
UNION SELECT topic_id, 'only_in_log' FROM i WHERE topic_id NOT IN (SELECT id FROM t)
UNION SELECT i.topic_id, 'owner_differs' FROM i JOIN t ON t.id = i.topic_id WHERE t.user_id IS DISTINCT FROM i.log_user
UNION SELECT i.topic_id, 'time_differs' FROM i JOIN t ON t.id = i.topic_id WHERE t.created_time IS DISTINCT FROM i.log_time
"""

CHECK_PAYLOAD_LINKS_SQL = """
WITH e AS (SELECT DISTINCT l.id, a.title AS action FROM logs l LEFT JOIN action_type a ON a.id = l.action_id)
SELECT e.id AS log_id, 'missing_payload' AS issue FROM e
  WHERE action IN ('registration', 'create_topic', 'write_message') AND id NOT IN (SELECT log_id FROM payloads)
UNION SELECT log_id, 'orphan_payload' FROM payloads WHERE log_id NOT IN (SELECT id FROM e)
UNION SELECT p.log_id, 'wrong_fields' FROM payloads p JOIN e ON e.id = p.log_id
  WHERE e.action IS NULL OR e.action NOT IN ('registration', 'create_topic', 'write_message')
     OR (e.action = 'registration' AND p.name IS NULL)
     OR (e.action = 'create_topic' AND p.title IS NULL)
     OR (e.action = 'write_message' AND (p.topic_id IS NULL OR p.content IS NULL))
"""

_OK = """
WITH e AS (SELECT DISTINCT l.*, a.title AS action, s.name AS status FROM logs l
           LEFT JOIN action_type a ON a.id = l.action_id LEFT JOIN status_type s ON s.id = l.status_type_id
           ), ok AS (SELECT * FROM e WHERE status = 'success'),
gone AS (SELECT DISTINCT entity_id FROM ok WHERE action = 'delete_topic' AND entity_id IS NOT NULL)
"""

MATERIALIZE_USERS_SQL = _OK + """,
r AS (SELECT user_id, arg_min(id, (time, id)) AS log_id FROM ok WHERE action = 'registration' AND user_id IS NOT NULL GROUP BY 1)
SELECT r.user_id AS id, p.name FROM r LEFT JOIN payloads p ON p.log_id = r.log_id
"""

MATERIALIZE_TOPICS_SQL = _OK + """,
c AS (SELECT entity_id, arg_min(id, (time, id)) AS log_id FROM ok WHERE action = 'create_topic' AND entity_id IS NOT NULL GROUP BY 1)
SELECT c.entity_id AS id, o.user_id, p.title, o.time AS created_time
FROM c JOIN ok o ON o.id = c.log_id LEFT JOIN payloads p ON p.log_id = c.log_id
WHERE c.entity_id NOT IN (SELECT entity_id FROM gone)
"""

MATERIALIZE_MESSAGES_SQL = _OK + """,
w AS (SELECT o.* FROM ok o JOIN payloads p ON p.log_id = o.id
      WHERE o.action = 'write_message' AND o.entity_id IS NOT NULL AND p.topic_id IS NOT NULL),
c AS (SELECT entity_id, arg_min(id, (time, id)) AS log_id FROM w GROUP BY 1)
SELECT c.entity_id AS id, o.user_id, p.topic_id, p.content, o.time AS created_time
FROM c JOIN ok o ON o.id = c.log_id JOIN payloads p ON p.log_id = c.log_id
WHERE p.topic_id NOT IN (SELECT entity_id FROM gone)
"""

DEDUPE_LOGS_SQL = """
SELECT id, arg_max(user_id, (time, status_type_id, action_id, user_id, entity_type_id, entity_id)) AS user_id,
       arg_max(action_id, (time, status_type_id, action_id, user_id, entity_type_id, entity_id)) AS action_id,
       arg_max(entity_type_id, (time, status_type_id, action_id, user_id, entity_type_id, entity_id)) AS entity_type_id,
       arg_max(entity_id, (time, status_type_id, action_id, user_id, entity_type_id, entity_id)) AS entity_id,
       arg_max(status_type_id, (time, status_type_id, action_id, user_id, entity_type_id, entity_id)) AS status_type_id,
       MAX(time) AS time, COUNT(*) AS copies
FROM logs WHERE id IS NOT NULL GROUP BY id
"""

SCAN_TABLE_SQL = "SELECT * FROM logs"

ORACLES = {
    "scan_table": SCAN_TABLE_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_columns": CHECK_COLUMNS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "integrity_summary": INTEGRITY_SUMMARY_SQL,
    "late_log_rows": LATE_LOG_ROWS_SQL,
    "reconcile_topics": RECONCILE_TOPICS_SQL,
    "check_payload_links": CHECK_PAYLOAD_LINKS_SQL,
    "materialize_users": MATERIALIZE_USERS_SQL,
    "materialize_topics": MATERIALIZE_TOPICS_SQL,
    "materialize_messages": MATERIALIZE_MESSAGES_SQL,
    "dedupe_logs": DEDUPE_LOGS_SQL,
}
