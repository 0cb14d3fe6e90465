"""The report's building blocks and the table I/O, each run over the whole tables.

These jobs expose the steps the report and the loader are made of (range
filters, label filters, scalar column functions, id assignment, table round
trips) so each can be checked on its own and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions import columns as C
from agora.operators import report as R
from agora.operators.feed import assign_ids as _assign_ids
from agora.operators.logs import in_period, unique_events, with_action, with_labels
from agora.plans.load_jobs import load_summary as _load_summary
from agora.plans.report_jobs import REPORT_END, REPORT_START, WEEKLY_END, WEEKLY_START
from agora.session import output_path
from agora.sources.csv import read_report_csv, write_report_csv
from agora.sources.tables import append_rows as _append, lookup_frame, read_table


def seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The stored lookups beside the seeded rows: every id with both labels and whether they agree."""
    frames = []
    for name in S.LOOKUP_TABLES:
        label = S.LOOKUP_LABEL[name]
        stored = read_table(spark, root, name).select("id", F.col(label).alias("stored_label"))
        seeded = lookup_frame(spark, name).select("id", F.col(label).alias("seeded_label"))
        frames.append(
            stored.join(seeded, "id", "full").select(
                F.lit(name).alias("table_name"), "id", "stored_label", "seeded_label",
                F.col("stored_label").eqNullSafe(F.col("seeded_label")).alias("matches"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def append_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the log to a fresh day-partitioned table and read it back unchanged."""
    target = out or output_path(spark, "append_rows")
    _append(read_table(spark, root, "logs"), target, "logs")
    return read_table(spark, target, "logs")


def csv_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the weekly report as one CSV file with a header and read it back typed."""
    from agora.plans.report_jobs import weekly_activity_report

    df = weekly_activity_report(spark, root)
    target = out or output_path(spark, "csv_write")
    write_report_csv(df, target, order_by="week")
    return read_report_csv(spark, target, df.schema).orderBy("week")


def filter_period(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Log rows with ``start <= time < end + 1 day``."""
    return in_period(read_table(spark, root, "logs"), start, end)


def filter_action_status(spark: SparkSession, root: str, action: str = "write_message", status: str = "success") -> DataFrame:
    """Log rows with the named action and status."""
    logs, acts, stats = (read_table(spark, root, n) for n in ("logs", "action_type", "status_type"))
    return with_action(logs, acts, stats, action, status=status)


def _measures(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    logs, acts, stats = (read_table(spark, root, n) for n in ("logs", "action_type", "status_type"))
    events = R.report_events(logs, acts, stats, start, end)
    return R.with_topics_total(R.daily_measures(events), read_table(spark, root, "topics"))


def report_columns(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The report assembled from its separately joined daily parts; equals the report."""
    logs, acts, stats, topics = (read_table(spark, root, n) for n in ("logs", "action_type", "status_type", "topics"))
    rows = unique_events(in_period(logs, start, end), "user_id", "action_id", "status_type_id", "time")
    events = with_labels(rows, acts, stats)
    days = R.active_days(events)
    joined = R.join_daily(
        days,
        R.daily_new_users(events),
        R.daily_messages(events),
        R.daily_action_count(events, "create_topic", "topics_created"),
        R.daily_action_count(events, "delete_topic", "topics_deleted"),
        R.topics_as_of(days, topics),
    )
    return R.order_by_day(R.report_columns(R.previous_total(joined)))


def order_by_day(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """The daily measures of the range, sorted by day."""
    return R.order_by_day(_measures(spark, root, start, end))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and successful registrations of the stored log taken as one loaded batch."""
    logs, acts, stats = (read_table(spark, root, n) for n in ("logs", "action_type", "status_type"))
    return _load_summary(unique_events(logs, "action_id", "status_type_id"), acts, stats)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive new ids from 1 for the distinct log rows in (time, id) order."""
    rows = unique_events(read_table(spark, root, "logs"), "time")
    return _assign_ids(rows, ["time", "id"], F.lit(1), "time", out="new_id").select("new_id", "id", "time")


def to_day(spark: SparkSession, root: str) -> DataFrame:
    """Every log row's id, time and calendar day."""
    return read_table(spark, root, "logs").select("id", "time", C.day_of("time").alias("day"))


def day_after(spark: SparkSession, root: str) -> DataFrame:
    """Each active day of the log with the exclusive upper bound it implies."""
    days = read_table(spark, root, "logs").select(C.day_of("time").alias("day")).distinct()
    return days.select("day", C.day_after("day").alias("next_day"))


def zero_fill(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Daily measures with missing values as 0 and integer types."""
    m = _measures(spark, root, start, end)
    return m.select("day", *[C.zero_fill(c).alias(c) for c in m.columns if c != "day"])


def anonymous_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 for every message without an author, else 0."""
    return read_table(spark, root, "messages").select("id", "user_id", C.is_anonymous("user_id").alias("anonymous"))


def net_topic_change(spark: SparkSession, root: str, start: str = WEEKLY_START, end: str = WEEKLY_END) -> DataFrame:
    """Created minus deleted topics per day of the range."""
    m = _measures(spark, root, start, end)
    return m.select("day", "topics_created", "topics_deleted", C.net_change("topics_created", "topics_deleted").alias("net"))


def anonymous_percentage(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Anonymous share of each day's messages, 0 on a day without messages."""
    m = _measures(spark, root, start, end)
    return m.select("day", "anonymous_messages", "total_messages",
                    C.share_pct("anonymous_messages", "total_messages").alias("anonymous_percentage"))


def topics_change_percent(spark: SparkSession, root: str, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Net topic change over the previous report row's total, dividing by 1 for a zero total."""
    daily = R.previous_total(_measures(spark, root, start, end))
    net = C.net_change("topics_created", "topics_deleted")
    return daily.select("day", net.alias("net"), "topics_yesterday",
                        C.change_pct(net, "topics_yesterday").alias("topics_change_percent"))


FILTER_PERIOD_SQL = f"""
SELECT * FROM logs WHERE time >= DATE '{REPORT_START}' AND time < DATE '{REPORT_END}' + INTERVAL 1 DAY
"""

FILTER_ACTION_STATUS_SQL = """
SELECT * FROM logs
WHERE action_id IN (SELECT id FROM action_type WHERE title = 'write_message')
  AND status_type_id IN (SELECT id FROM status_type WHERE name = 'success')
"""

TO_DAY_SQL = "SELECT id, time, CAST(time AS DATE) AS day FROM logs"

DAY_AFTER_SQL = """
SELECT day, CAST(day + INTERVAL 1 DAY AS DATE) AS next_day FROM (SELECT DISTINCT CAST(time AS DATE) AS day FROM logs)
"""

ANONYMOUS_FLAG_SQL = "SELECT id, user_id, CASE WHEN user_id IS NULL THEN 1 ELSE 0 END AS anonymous FROM messages"

LOAD_SUMMARY_SQL = """
SELECT COUNT(*) AS rows_appended,
       COUNT(*) FILTER (WHERE action_id IN (SELECT id FROM action_type WHERE title = 'registration')
                        AND status_type_id IN (SELECT id FROM status_type WHERE name = 'success')) AS successful_registrations
FROM (SELECT DISTINCT id, action_id, status_type_id FROM logs)
"""

ASSIGN_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY time, id) AS new_id, id, time FROM (SELECT DISTINCT id, time FROM logs)
"""
