"""Jobs about single accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import accounts as AC
from agora.operators import churn, names
from agora.operators.logs import ntz_literal, unique_events
from agora.session import output_path
from agora.sources.tables import read_table, read_tables, write_table


def spam_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that a moderator should look at first, with the signs of spam they show."""
    return AC.spam_candidates(read_table(spark, root, "messages"))


def export_account_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Everything stored about each account, to answer requests for personal data.

    The export is written in order of accounts, so that each one's rows lie together
    and an account with very many rows still spans several files.
    """
    tables = read_tables(spark, root, "users", "logs", "payloads", "topics", "messages", "raw_events")
    target = out or output_path(spark, "export_account_data")
    order = ["user_id", "source", "item_id"]
    AC.account_data(tables).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(target)
    return spark.read.parquet(target)


CHURN_CUTOFF = dt.datetime(2025, 4, 17)


def churn_risk(spark: SparkSession, root: str, cutoff: dt.datetime = CHURN_CUTOFF) -> DataFrame:
    """How likely each account seen before ``cutoff`` was to stop there, and whether it did.

    The risk is learned and worked out from the log before the cutoff only.
    """
    tables = read_tables(spark, root, "logs", "action_type", "status_type")
    risks = churn.churn_risk(churn.days_before(tables["logs"], tables["action_type"], tables["status_type"], cutoff))
    later = tables["logs"].where(F.col("time") >= ntz_literal(cutoff)).select("user_id", F.lit(True).alias("back")).distinct()
    return risks.join(later, "user_id", "left").select("user_id", "risk", F.col("back").isNull().alias("churned"))


def account_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long accounts stay with the forum, by the week they signed up in."""
    tables = read_tables(spark, root, "logs", "action_type", "status_type")
    return churn.survival(tables["logs"], tables["action_type"], tables["status_type"])


def lookalike_names(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose name could be mistaken for that of an older account."""
    return names.lookalikes(read_table(spark, root, "users"))


def merge_duplicate_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge accounts whose names the schema treats as equal, and say what moved from each.

    ``out`` gets the users that are kept, and topics, messages and logs with the kept account in place of
    merged ones; no row is lost, and the tables under ``root`` stay as they are.
    """
    out = out or output_path(spark, "merge_duplicate_accounts")
    tables = read_tables(spark, root, "users", "topics", "messages", "logs")
    merged = names.merged_ids(tables["users"]).checkpoint()
    moves = merged.where("user_id <> kept_id")
    write_table(tables["users"].join(moves, F.col("id") == F.col("user_id"), "left_anti"), out, "users")
    result = merged
    for name, count in (("topics", "topics"), ("messages", "messages"), ("logs", "events")):
        rows = tables[name].join(moves, "user_id", "left").withColumn("user_id", F.coalesce("kept_id", "user_id"))
        write_table(rows, out, name)
        # Copies of a log row move together and count once.
        moved = unique_events(tables[name], "user_id").join(moves, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(count))
        result = result.join(moved, "user_id", "left")
    return result.fillna(0, ["topics", "messages", "events"])


ACCOUNT_SURVIVAL_SQL = """
WITH events AS (SELECT DISTINCT id, user_id, action_id, status_type_id, time FROM logs WHERE user_id IS NOT NULL),
accounts AS (
    SELECT MIN(time) FILTER (action_id IN (SELECT id FROM action_type WHERE title = 'registration')
                             AND status_type_id IN (SELECT id FROM status_type WHERE name = 'success')) AS joined, MAX(time) AS last
    FROM events GROUP BY user_id
),
stays AS (
    SELECT date_trunc('week', joined)::DATE AS cohort_week, date_diff('day', joined::DATE, last::DATE)::INT AS day,
           last < (SELECT MAX(time) FROM logs) - INTERVAL 14 DAY AS gone
    FROM accounts WHERE joined IS NOT NULL
),
days AS (
    SELECT cohort_week, day, (SELECT COUNT(*) FROM stays AS s WHERE s.cohort_week = stays.cohort_week AND s.day >= stays.day) AS at_risk,
           COUNT(*) AS departures
    FROM stays WHERE gone GROUP BY cohort_week, day
)
SELECT *, (SELECT product(1 - d.departures / d.at_risk) FROM days AS d WHERE d.cohort_week = days.cohort_week AND d.day <= days.day) AS survival
FROM days
"""

SPAM_CANDIDATES_SQL = """
WITH posts AS (
    SELECT user_id, octet_length(encode(content)) > 65535 AS is_long,
           COUNT(*) OVER (PARTITION BY user_id, content) >= 3 AS is_repeated,
           created_time IS NOT NULL AND COUNT(created_time) OVER (
               PARTITION BY user_id ORDER BY created_time RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW) >= 5 AS in_burst
    FROM messages WHERE user_id IS NOT NULL
),
counts AS (
    SELECT user_id, COUNT(*) FILTER (WHERE is_repeated) AS repeated_messages,
           COUNT(*) FILTER (WHERE in_burst) AS burst_messages, COUNT(*) FILTER (WHERE is_long) AS long_messages
    FROM posts GROUP BY user_id
),
signed AS (SELECT *, (repeated_messages > 0)::INT + (burst_messages > 0)::INT + (long_messages > 0)::INT AS signs FROM counts)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY signs DESC, repeated_messages + burst_messages + long_messages DESC, user_id) AS INT) AS rank,
       user_id, signs, repeated_messages, burst_messages, long_messages
FROM signed WHERE signs > 0
"""

EXPORT_ACCOUNT_DATA_SQL = """
WITH items AS (
    SELECT id AS user_id, 'account' AS source, id AS item_id, NULL::TIMESTAMP AS time, name, NULL AS title, NULL AS content, NULL AS ip FROM users
    UNION ALL
    SELECT user_id, 'event', id, time, name, title, content, NULL
    FROM (SELECT DISTINCT id, user_id, time FROM logs) AS events LEFT JOIN payloads ON log_id = id
    UNION ALL
    SELECT user_id, 'topic', id, created_time, NULL, title, NULL, NULL FROM topics
    UNION ALL
    SELECT user_id, 'message', id, created_time, NULL, NULL, content, NULL FROM messages
    UNION ALL
    SELECT user_id, 'feed', event_seq, event_time, name, title, content, ip FROM (SELECT DISTINCT * FROM raw_events) AS feed
)
SELECT * FROM items WHERE user_id IN (SELECT id FROM users)
"""
