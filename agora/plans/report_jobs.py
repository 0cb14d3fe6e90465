"""Report jobs: read the tables under ``root``, build the report, write it as CSV.

Each job takes ``(spark, root)`` plus keyword parameters and returns the result
as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.functions.columns import parse_date
from agora.operators import report as R
from agora.operators.logs import in_period, unique_events, with_labels
from agora.session import output_path
from agora.sources.csv import read_report_csv, write_report_csv
from agora.sources.tables import read_log, read_table

# Default reporting windows.
REPORT_START = "2025-03-02"
REPORT_END = "2025-04-28"
WEEKLY_START = "2025-03-03"
WEEKLY_END = "2025-04-27"


def _tables(spark: SparkSession, root: str):
    return (
        read_log(spark, root),
        read_table(spark, root, "topics"),
        read_table(spark, root, "action_type"),
        read_table(spark, root, "status_type"),
    )


def daily_activity_report(
    spark: SparkSession,
    root: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    output: str | None = None,
) -> DataFrame:
    """Daily report for ``[start, end]``, written as one CSV file and returned."""
    parse_date(start)
    parse_date(end)
    logs, topics, actions, statuses = _tables(spark, root)
    df = R.daily_activity_report(logs, topics, actions, statuses, start, end)
    path = output or output_path(spark, "daily_activity_report")
    write_report_csv(df, path)
    return read_report_csv(spark, path, R.REPORT_SCHEMA).orderBy("day")


def weekly_activity_report(
    spark: SparkSession, root: str, start: str = WEEKLY_START, end: str = WEEKLY_END
) -> DataFrame:
    """Weekly roll-up of the daily report for ``[start, end]``."""
    parse_date(start)
    parse_date(end)
    logs, topics, actions, statuses = _tables(spark, root)
    return R.weekly_activity_report(logs, topics, actions, statuses, start, end)


def _range_events(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    logs, _, actions, statuses = _tables(spark, root)
    rows = unique_events(in_period(logs, start, end), "user_id", "action_id", "status_type_id", "time")
    return with_labels(rows, actions, statuses)


def active_days(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Distinct days of the range with any log row."""
    return R.active_days(_range_events(spark, root, start, end)).orderBy("day")


def daily_topics_created(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Successful topic creations per day of the range."""
    return R.daily_action_count(_range_events(spark, root, start, end), "create_topic").orderBy("day")


def daily_topics_deleted(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Successful topic deletions per day of the range."""
    return R.daily_action_count(_range_events(spark, root, start, end), "delete_topic").orderBy("day")


def daily_messages(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Successful messages per day of the range, in total and anonymous."""
    return R.daily_messages(_range_events(spark, root, start, end)).orderBy("day")


def daily_new_users(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Successful registrations with a user per day of the range."""
    return R.daily_new_users(_range_events(spark, root, start, end)).orderBy("day")


def topics_as_of_day(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """For each active day of the range, topics created on or before it."""
    days = R.active_days(_range_events(spark, root, start, end))
    return R.topics_as_of(days, read_table(spark, root, "topics")).orderBy("day")


def join_day_spine(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Active days of the range with the separate daily measures left-joined on."""
    events = _range_events(spark, root, start, end)
    return R.join_daily(
        R.active_days(events),
        R.daily_new_users(events),
        R.daily_messages(events),
        R.daily_action_count(events, "create_topic", "topics_created"),
        R.daily_action_count(events, "delete_topic", "topics_deleted"),
        R.topics_as_of(R.active_days(events), read_table(spark, root, "topics")),
    ).orderBy("day")


def previous_day_total(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Topic total of each report day and of the report row before it."""
    days = R.active_days(_range_events(spark, root, start, end))
    totals = R.topics_as_of(days, read_table(spark, root, "topics"))
    return R.previous_total(totals).orderBy("day")


# Every count of one day in a single pass: copies of a row share an id, so distinct
# ids are counted.
_MEASURES = f"""
WITH measured AS (
    SELECT CAST(logs.time AS DATE) AS day,
           COUNT(DISTINCT logs.id) FILTER (WHERE title = 'registration') AS registrations,
           COUNT(DISTINCT logs.id) FILTER (WHERE title = 'registration' AND user_id IS NOT NULL) AS members,
           COUNT(DISTINCT logs.id) FILTER (WHERE title = 'write_message') AS messages,
           COUNT(DISTINCT logs.id) FILTER (WHERE title = 'write_message' AND user_id IS NULL) AS unsigned_messages,
           COUNT(DISTINCT logs.id) FILTER (WHERE title = 'create_topic') AS opened,
           COUNT(DISTINCT logs.id) FILTER (WHERE title = 'delete_topic') AS closed
    FROM logs
    LEFT JOIN status_type ON status_type.id = logs.status_type_id AND status_type.name = 'success'
    LEFT JOIN action_type ON action_type.id = logs.action_id AND status_type.id IS NOT NULL
    WHERE CAST(logs.time AS DATE) BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}'
    GROUP BY ALL
),
growth AS (
    SELECT CAST(created_time AS DATE) AS created, SUM(COUNT(*)) OVER (ORDER BY CAST(created_time AS DATE)) AS so_far
    FROM topics WHERE created_time IS NOT NULL GROUP BY created
),
report AS (
    SELECT measured.*, CAST(COALESCE(so_far, 0) AS BIGINT) AS topics_then
    FROM measured ASOF LEFT JOIN growth ON growth.created <= measured.day
)
"""

DAILY_ACTIVITY_REPORT_SQL = _MEASURES + """
SELECT day, members AS new_users, messages AS total_messages, unsigned_messages AS anonymous_messages,
       opened - closed AS total_topics_today,
       LAG(topics_then, 1, 0) OVER by_day AS total_topics_on_yesterday,
       COALESCE(100.0::DOUBLE * unsigned_messages / NULLIF(messages, 0), 0) AS anonymous_percentage,
       100.0::DOUBLE * (opened - closed) / GREATEST(LAG(topics_then, 1, 0) OVER by_day, 1) AS topics_change_percent
FROM report WINDOW by_day AS (ORDER BY day)
"""

WEEKLY_ACTIVITY_REPORT_SQL = f"""
WITH l AS (
    SELECT DISTINCT * FROM logs
    WHERE time >= DATE '{WEEKLY_START}' AND time < DATE '{WEEKLY_END}' + INTERVAL 1 DAY
),
e AS (
    SELECT CAST(date_trunc('week', time) AS DATE) AS week, l.user_id, a.title AS action, s.name AS status
    FROM l LEFT JOIN action_type a ON a.id = l.action_id LEFT JOIN status_type s ON s.id = l.status_type_id
),
w AS (
    SELECT week,
      COUNT(*) FILTER (WHERE action = 'registration' AND status = 'success' AND user_id IS NOT NULL) AS new_users,
      COUNT(*) FILTER (WHERE action = 'write_message' AND status = 'success') AS total_messages,
      COUNT(*) FILTER (WHERE action = 'write_message' AND status = 'success' AND user_id IS NULL) AS anonymous_messages,
      COUNT(*) FILTER (WHERE action = 'create_topic' AND status = 'success')
        - COUNT(*) FILTER (WHERE action = 'delete_topic' AND status = 'success') AS net_topic_change
    FROM e GROUP BY week
)
SELECT week, CAST(new_users AS BIGINT) AS new_users, CAST(total_messages AS BIGINT) AS total_messages,
       CAST(anonymous_messages AS BIGINT) AS anonymous_messages, CAST(net_topic_change AS BIGINT) AS net_topic_change,
       CAST((SELECT COUNT(*) FROM topics WHERE created_time IS NOT NULL
              AND CAST(created_time AS DATE) <= week + INTERVAL 6 DAY) AS BIGINT) AS topics_at_week_end,
       CASE WHEN total_messages = 0 THEN 0.0 ELSE CAST(anonymous_messages AS DOUBLE) / total_messages * 100 END
         AS anonymous_percentage
FROM w ORDER BY week
"""

ACTIVE_DAYS_SQL = _MEASURES + "SELECT day FROM measured"

DAILY_TOPICS_CREATED_SQL = _MEASURES + "SELECT day, opened AS topics_count FROM measured WHERE opened > 0"

DAILY_TOPICS_DELETED_SQL = _MEASURES + "SELECT day, closed AS topics_count FROM measured WHERE closed > 0"

DAILY_MESSAGES_SQL = _MEASURES + """
SELECT day, messages AS total_messages, unsigned_messages AS anonymous_messages FROM measured WHERE messages > 0
"""

DAILY_NEW_USERS_SQL = _MEASURES + "SELECT day, members AS new_users FROM measured WHERE registrations > 0"

TOPICS_AS_OF_DAY_SQL = _MEASURES + "SELECT day, topics_then AS topics_total FROM report"

PREVIOUS_DAY_TOTAL_SQL = _MEASURES + """
SELECT day, topics_then AS topics_total, LAG(topics_then, 1, 0) OVER (ORDER BY day) AS topics_yesterday FROM report
"""
