"""Keeping the daily report up to date as feeds arrive.

The report is never counted anew from the whole log. Its daily counts are stored once for
the log as it was at first, and every load adds the changes it makes to them: events and new topics
on their days, and deleted topics taken away from the day they were created on. A refresh
counts once its last step, a row in ``refreshes``, is written; one that stopped before is
done again by the next run, and its unfinished changes are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.columns import day_of
from agora.operators import report as R
from agora.operators.integrity import delete_topics
from agora.operators.logs import succeeded, unique_events, with_labels
from agora.plans import load_jobs as L
from agora.session import output_path, path_exists
from agora.sources.csv import read_report_csv, write_report_csv
from agora.sources.tables import read_table, table_path, write_table

CHANGES = "report_changes"
REFRESHES = "refreshes"
REPORT = "daily_report"
REFRESH_SCHEMA = "refresh string, batch string, tables string"
COUNTS = ["new_users", "total_messages", "anonymous_messages", "topics_created", "topics_deleted"]


def _refreshes(spark: SparkSession, target: str) -> DataFrame:
    path = table_path(target, REFRESHES)
    return spark.read.schema(REFRESH_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REFRESH_SCHEMA)


def _stored(spark: SparkSession, root: str, target: str, name: str) -> DataFrame:
    """A table as first given, with the rows that loads have added."""
    table = read_table(spark, root, name)
    if target.rstrip("/") != root.rstrip("/") and path_exists(spark, table_path(target, name)):
        table = table.unionByName(read_table(spark, target, name))
    return table


def daily_changes(events: DataFrame, created: DataFrame, removed: DataFrame) -> DataFrame:
    """What events, and the ``created_time`` of new and removed topics, change in each day's counts.

    ``active`` marks days with an event; ``topics`` is the change in topics created that day that still exist.
    """
    counts = R.daily_measures(events.withColumn("day", day_of("time"))).withColumn("active", F.lit(True))
    moves = [t.select(day_of("created_time").alias("day"), F.lit(n).alias("topics")) for t, n in ((created, 1), (removed, -1))]
    topics = moves[0].unionByName(moves[1]).where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("topics").alias("topics"))
    return counts.join(topics, "day", "full").select("day", F.coalesce("active", F.lit(False)).alias("active"), *COUNTS, "topics")


def report_from_changes(changes: DataFrame) -> DataFrame:
    """The daily report, from the sum of all changes: one row per day with an event."""
    days = changes.groupBy("day").agg(F.bool_or("active").alias("active"), *[F.sum(c).alias(c) for c in (*COUNTS, "topics")])
    # One row a day, so the running total stays small whatever the size of the log.
    total = F.sum("topics").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return R.report_columns(R.previous_total(days.withColumn("topics_total", total).where("active")))


def _first_changes(spark: SparkSession, root: str, ledger: DataFrame) -> DataFrame:
    """The daily counts of everything that no load brought."""
    loaded = ledger.where("reason IS NULL").select("id")
    logs, topics = (read_table(spark, root, name).join(loaded, "id", "left_anti") for name in ("logs", "topics"))
    events = unique_events(logs, "user_id", "action_id", "status_type_id", "time")
    labelled = with_labels(events, read_table(spark, root, "action_type"), read_table(spark, root, "status_type"))
    return daily_changes(labelled, topics, topics.limit(0))


def refresh_daily_report(spark: SparkSession, root: str, target: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Take the feed into the forum's data under ``target`` and bring the daily report up to date.

    Accepted events are appended to the log and rejected ones quarantined with their reason; accounts, topics and
    messages that the feed creates are added. The topics and messages that then exist, without those the feed deletes,
    are written to a new folder, which ``refreshes`` names, because Parquet files can't lose rows. The report is
    written as one CSV file under ``<target>/daily_report``, whose newest version is current. ``target`` is
    a new shared folder if not given; it may be ``root`` if the tables there are folders. Running again with the same feed changes nothing.
    """
    target = target or output_path(spark, "refresh_daily_report")
    L.load_event_batch(spark, root, target, raw)
    ledger, done = L.read_ledger(spark, target), _refreshes(spark, target)
    pending = ledger.join(done, "batch", "left_anti")
    batches = [row.batch for row in pending.select("batch").distinct().collect()]
    started = not done.isEmpty()
    report = f"{target.rstrip('/')}/{REPORT}"
    if batches or not started:
        refresh = uuid.uuid4().hex
        deleted = ledger.where(F.col("reason").isNull() & succeeded("delete_topic")).select("batch", F.col("entity_id").alias("id"))
        topics, messages = (_stored(spark, root, target, name) for name in ("topics", "messages"))
        earlier = deleted.join(done, "batch", "left_semi").select("id")
        gone = deleted.join(done, "batch", "left_anti").select("id").distinct().join(earlier, "id", "left_anti")
        accepted = pending.where("reason IS NULL")
        created = accepted.where(succeeded("create_topic")).select(F.col("time").alias("created_time"))
        changes = daily_changes(accepted, created, topics.join(gone, "id", "left_semi"))
        if not started:
            changes = changes.unionByName(_first_changes(spark, root, ledger))
        changes.withColumn("refresh", F.lit(refresh)).write.mode("append").parquet(table_path(target, CHANGES))

        counted = done.select("refresh").union(spark.createDataFrame([(refresh,)], "refresh string")).distinct()
        write_report_csv(report_from_changes(spark.read.parquet(table_path(target, CHANGES)).join(counted, "refresh", "left_semi")), report)
        tables = f"{target.rstrip('/')}/current/{refresh}"
        for name, rows in delete_topics(topics, messages, deleted.select("id")).items():
            write_table(rows, tables, name)
        rows = [(refresh, batch, tables) for batch in batches or [None]]
        spark.createDataFrame(rows, REFRESH_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(target, REFRESHES))
    return read_report_csv(spark, report, R.REPORT_SCHEMA).orderBy("day")


REFRESH_DAILY_REPORT_SQL = """
WITH accepted AS (
    SELECT DISTINCT event_seq, user_id, action, status, entity_id, event_time FROM raw_events
    WHERE action IN (SELECT title FROM action_type) AND status IN (SELECT name FROM status_type)
      AND (entity IS NULL OR entity IN (SELECT name FROM entity_type))
      AND (user_id IS NULL OR user_id IN (SELECT id FROM users))
),
events AS (
    SELECT time::DATE AS day, user_id, title AS action, name = 'success' AS ok, user_id IS NOT NULL AS joined
    FROM (SELECT DISTINCT * FROM logs) AS l LEFT JOIN action_type AS a ON a.id = action_id LEFT JOIN status_type AS s ON s.id = status_type_id
    UNION ALL
    SELECT event_time::DATE, user_id, action, status = 'success', true FROM accepted
),
forum AS (
    SELECT created_time::DATE AS day FROM topics WHERE created_time IS NOT NULL
       AND id NOT IN (SELECT entity_id FROM accepted WHERE action = 'delete_topic' AND status = 'success' AND entity_id IS NOT NULL)
    UNION ALL
    SELECT event_time::DATE FROM accepted WHERE action = 'create_topic' AND status = 'success'
),
days AS (
    SELECT day, COUNT(*) FILTER (ok AND action = 'registration' AND joined) AS new_users,
           COUNT(*) FILTER (ok AND action = 'write_message') AS total_messages,
           COUNT(*) FILTER (ok AND action = 'write_message' AND user_id IS NULL) AS anonymous_messages,
           COUNT(*) FILTER (ok AND action = 'create_topic') - COUNT(*) FILTER (ok AND action = 'delete_topic') AS total_topics_today
    FROM events GROUP BY day
),
totals AS (
    SELECT *, COALESCE(LAG((SELECT COUNT(*) FROM forum WHERE forum.day <= days.day)) OVER (ORDER BY day), 0) AS total_topics_on_yesterday FROM days
)
SELECT *, CASE WHEN total_messages = 0 THEN 0 ELSE anonymous_messages / total_messages * 100 END AS anonymous_percentage,
       total_topics_today / GREATEST(total_topics_on_yesterday, 1) * 100 AS topics_change_percent
FROM totals
"""
