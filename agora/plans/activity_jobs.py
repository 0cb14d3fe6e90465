"""Activity analytics jobs over the forum tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import activity as A
from agora.operators import content as C
from agora.sources.tables import read_log, read_table

GAP_START = "2025-03-01"
GAP_END = "2025-04-30"
SAMPLE_SEED = "42"


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and posting accounts per day."""
    return A.daily_active_users(*_read(spark, root, "logs", "action_type", "status_type"))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts over the trailing 7 and 30 days of each active day."""
    return A.rolling_active_users(*_read(spark, root, "logs"))


def signup_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of registration cohorts."""
    return A.signup_retention(*_read(spark, root, "logs", "action_type", "status_type"))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-account activity summary."""
    return A.user_activity_profile(*_read(spark, root, "logs", "action_type", "status_type"))


def top_posters(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the most successful messages."""
    return A.top_posters(*_read(spark, root, "logs", "action_type", "status_type"))


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and success share by hour of day and action."""
    return A.hourly_activity_profile(*_read(spark, root, "logs", "action_type", "status_type"))


def error_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily error rate per action."""
    return A.error_rate_daily(*_read(spark, root, "logs", "action_type", "status_type"))


def error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours in which an action mostly failed."""
    return A.error_bursts(*_read(spark, root, "logs", "action_type", "status_type"))


def gap_days(spark: SparkSession, root: str, start: str = GAP_START, end: str = GAP_END) -> DataFrame:
    """Days of the range on which the log recorded nothing."""
    return A.gap_days(read_log(spark, root), start, end)


def first_post_delay(spark: SparkSession, root: str) -> DataFrame:
    """Time from registration to first successful message."""
    return A.first_post_delay(*_read(spark, root, "logs", "action_type", "status_type"))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without log activity in the log's last 30 days."""
    return A.dormant_accounts(*_read(spark, root, "users", "logs"))


def action_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive action pairs per account."""
    return A.action_transitions(*_read(spark, root, "logs", "action_type"))


def account_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Registration, first post, last activity, dormancy and existence of every account."""
    return A.account_lifecycle(*_read(spark, root, "users", "logs", "action_type", "status_type"))


def login_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more consecutive failed logins per account."""
    return A.login_failure_streaks(*_read(spark, root, "logs", "action_type", "status_type"))


def daily_action_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every action on every active day, zeros included, with a low-count flag."""
    return A.daily_action_coverage(*_read(spark, root, "logs", "action_type"))


def topic_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per-topic message and author counts and reply delay."""
    return C.topic_engagement(*_read(spark, root, "topics", "messages"))


def hot_topics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Top three topics by new messages per day."""
    return C.hot_topics_daily(*_read(spark, root, "messages"))


def topic_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Creation, deletion and lifetime of every topic the log names."""
    return C.topic_lifetimes(*_read(spark, root, "logs", "action_type", "status_type"))


def repeated_posts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts posting the same text three or more times."""
    return C.repeated_posts(*_read(spark, root, "messages"))


def message_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily message volume and text length."""
    return C.message_length_stats(*_read(spark, root, "messages"))


def moderation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Messages to review: over the byte limit, repeated by their author, or in a missing topic."""
    return C.moderation_queue(*_read(spark, root, "messages", "topics"))


def sample_one_per_key(spark: SparkSession, root: str, seed: str = SAMPLE_SEED) -> DataFrame:
    """One reproducible random topic per owner."""
    return C.sample_one_per_key(read_table(spark, root, "topics"), "user_id", "id", seed)


def resolve_entities(spark: SparkSession, root: str) -> DataFrame:
    """Log rows with the topic title or message text they link to."""
    return C.resolve_entities(*_read(spark, root, "logs", "topics", "messages", "entity_type"))


_EVENTS = """
WITH l AS (SELECT DISTINCT * FROM logs),
e AS (SELECT l.*, a.title AS action, s.name AS status
      FROM l LEFT JOIN action_type a ON a.id = l.action_id LEFT JOIN status_type s ON s.id = l.status_type_id)
"""

DAILY_ACTIVE_USERS_SQL = _EVENTS + """
SELECT CAST(time AS DATE) AS day,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT user_id) FILTER (WHERE action = 'write_message' AND status = 'success') AS posting_users
FROM e GROUP BY 1
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM logs),
p AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS seen FROM logs WHERE user_id IS NOT NULL)
SELECT d.day,
       (SELECT COUNT(DISTINCT user_id) FROM p WHERE seen BETWEEN d.day - 6 AND d.day) AS users_7d,
       (SELECT COUNT(DISTINCT user_id) FROM p WHERE seen BETWEEN d.day - 29 AND d.day) AS users_30d
FROM d
"""

SIGNUP_RETENTION_SQL = _EVENTS + """,
c AS (SELECT user_id, CAST(date_trunc('week', MIN(time)) AS DATE) AS cohort_week
      FROM e WHERE action = 'registration' AND status = 'success' AND user_id IS NOT NULL GROUP BY 1),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week FROM e WHERE user_id IS NOT NULL),
g AS (SELECT cohort_week, COUNT(*) AS cohort_size, o AS week_offset
      FROM c, range(0, 9) t(o) GROUP BY cohort_week, o)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.cohort_size,
       (SELECT COUNT(*) FROM c JOIN w USING (user_id)
        WHERE c.cohort_week = g.cohort_week AND w.week = g.cohort_week + INTERVAL (7 * g.week_offset) DAY) AS active_users
FROM g
WHERE g.cohort_week + INTERVAL (7 * g.week_offset) DAY <= (SELECT MAX(CAST(time AS DATE)) FROM logs)
"""

USER_ACTIVITY_PROFILE_SQL = _EVENTS + """
SELECT user_id, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE action = 'write_message' AND status = 'success') AS messages,
  COUNT(*) FILTER (WHERE action = 'create_topic' AND status = 'success') AS topics_created,
  COUNT(*) FILTER (WHERE action = 'delete_topic' AND status = 'success') AS topics_deleted,
  COUNT(*) FILTER (WHERE action = 'login' AND status = 'success') AS logins,
  MIN(time) AS first_seen, MAX(time) AS last_seen, COUNT(DISTINCT CAST(time AS DATE)) AS active_days
FROM e WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_POSTERS_SQL = _EVENTS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, user_id) AS INTEGER) AS rank, user_id, COUNT(*) AS messages
FROM e WHERE action = 'write_message' AND status = 'success' AND user_id IS NOT NULL
GROUP BY user_id ORDER BY messages DESC, user_id LIMIT 10
"""

HOURLY_ACTIVITY_PROFILE_SQL = _EVENTS + """
SELECT CAST(hour(time) AS INTEGER) AS hour, action, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE status = 'success') / COUNT(*) AS success_share
FROM e WHERE action IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_DAILY_SQL = _EVENTS + """
SELECT CAST(time AS DATE) AS day, action, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE status = 'error') AS errors,
       COUNT(*) FILTER (WHERE status = 'error') / COUNT(*) AS error_rate
FROM e WHERE action IS NOT NULL GROUP BY 1, 2
"""

ERROR_BURSTS_SQL = _EVENTS + """
SELECT date_trunc('hour', time) AS hour, action, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE status = 'error') AS errors,
       COUNT(*) FILTER (WHERE status = 'error') / COUNT(*) AS error_share
FROM e WHERE action IS NOT NULL GROUP BY 1, 2
HAVING COUNT(*) >= 10 AND COUNT(*) FILTER (WHERE status = 'error') * 2 >= COUNT(*)
"""

GAP_DAYS_SQL = f"""
SELECT CAST(d AS DATE) AS day FROM range(DATE '{GAP_START}', DATE '{GAP_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(time AS DATE) FROM logs)
"""

FIRST_POST_DELAY_SQL = _EVENTS + """,
r AS (SELECT user_id, MIN(time) AS registered_time FROM e
      WHERE action = 'registration' AND status = 'success' AND user_id IS NOT NULL GROUP BY 1),
f AS (SELECT r.user_id, r.registered_time,
             (SELECT MIN(time) FROM e WHERE e.user_id = r.user_id AND action = 'write_message'
                AND status = 'success' AND time >= r.registered_time) AS first_post_time
      FROM r)
SELECT *, date_diff('second', registered_time, first_post_time) AS delay_seconds FROM f
"""

DORMANT_ACCOUNTS_SQL = """
WITH s AS (SELECT user_id, MAX(time) AS last_seen FROM logs WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.id AS user_id, s.last_seen FROM users u LEFT JOIN s ON s.user_id = u.id
WHERE u.id IS NOT NULL AND (s.last_seen IS NULL OR s.last_seen < (SELECT MAX(time) FROM logs) - INTERVAL 30 DAY)
"""

ACTION_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT l.id, l.user_id, l.time, a.title AS action
           FROM logs l JOIN action_type a ON a.id = l.action_id WHERE l.user_id IS NOT NULL),
p AS (SELECT LAG(action) OVER (PARTITION BY user_id ORDER BY time, id) AS from_action, action AS to_action FROM e)
SELECT from_action, to_action, COUNT(*) AS transitions FROM p WHERE from_action IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTION_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT id, action_id, time FROM logs),
d AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM l),
g AS (SELECT d.day, a.title AS action,
             (SELECT COUNT(*) FROM l WHERE CAST(l.time AS DATE) = d.day AND l.action_id = a.id) AS events
      FROM d, action_type a)
SELECT *, (events < 5 AND action <> 'first_visit') AS below_minimum FROM g
"""

TOPIC_ENGAGEMENT_SQL = """
SELECT t.id AS topic_id, COUNT(m.id) AS messages, COUNT(DISTINCT m.user_id) AS distinct_authors,
       COUNT(m.id) FILTER (WHERE m.user_id IS NULL) AS anonymous_messages,
       MIN(m.created_time) AS first_message_time, MAX(m.created_time) AS last_message_time,
       date_diff('second', t.created_time, MIN(m.created_time)) AS reply_delay_seconds
FROM topics t LEFT JOIN messages m ON m.topic_id = t.id
GROUP BY t.id, t.created_time
"""

HOT_TOPICS_DAILY_SQL = """
WITH c AS (SELECT CAST(created_time AS DATE) AS day, topic_id, COUNT(*) AS messages
           FROM messages WHERE created_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY messages DESC, topic_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, topic_id, messages FROM r WHERE rank <= 3
"""

TOPIC_LIFETIMES_SQL = _EVENTS + """,
n AS (SELECT * FROM e WHERE entity_id IS NOT NULL AND status = 'success'
      AND action IN ('create_topic', 'delete_topic'))
SELECT entity_id AS topic_id,
       arg_min(user_id, (time, id)) FILTER (WHERE action = 'create_topic') AS user_id,
       MIN(time) FILTER (WHERE action = 'create_topic') AS created_time,
       MIN(time) FILTER (WHERE action = 'delete_topic') AS deleted_time,
       date_diff('second', created_time, deleted_time) AS lifetime_seconds
FROM n GROUP BY entity_id
"""

REPEATED_POSTS_SQL = """
SELECT user_id, content, COUNT(*) AS copies, COUNT(DISTINCT topic_id) AS topics
FROM messages WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

MESSAGE_LENGTH_STATS_SQL = """
SELECT CAST(created_time AS DATE) AS day, COUNT(*) AS messages, AVG(length(content)) AS mean_chars,
       CAST(MAX(length(content)) AS BIGINT) AS max_chars, COUNT(*) FILTER (WHERE strlen(content) > 65535) AS over_limit
FROM messages WHERE created_time IS NOT NULL GROUP BY 1
"""

SAMPLE_ONE_PER_KEY_SQL = f"""
SELECT user_id, arg_min(id, md5('{SAMPLE_SEED}:' || CAST(id AS VARCHAR))) AS topic_id
FROM topics WHERE user_id IS NOT NULL GROUP BY user_id
"""

RESOLVE_ENTITIES_SQL = """
WITH l AS (SELECT DISTINCT id, entity_type_id, entity_id FROM logs
           WHERE entity_type_id IS NOT NULL AND entity_id IS NOT NULL)
SELECT l.id, et.name AS entity_type, l.entity_id,
       CASE et.name WHEN 'topic' THEN t.title WHEN 'message' THEN m.content END AS entity_text,
       CASE et.name WHEN 'topic' THEN t.id IS NOT NULL WHEN 'message' THEN m.id IS NOT NULL ELSE FALSE END
         AS entity_exists
FROM l LEFT JOIN entity_type et ON et.id = l.entity_type_id
LEFT JOIN topics t ON et.name = 'topic' AND t.id = l.entity_id
LEFT JOIN messages m ON et.name = 'message' AND m.id = l.entity_id
"""

ACCOUNT_LIFECYCLE_SQL = _EVENTS + """,
p AS (SELECT user_id,
             MIN(time) FILTER (WHERE action = 'registration' AND status = 'success') AS registered_time,
             MIN(time) FILTER (WHERE action = 'write_message' AND status = 'success') AS first_post_time,
             MAX(time) AS last_seen, COUNT(*) AS events
      FROM e WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT DISTINCT id AS user_id FROM users WHERE id IS NOT NULL)
SELECT COALESCE(a.user_id, p.user_id) AS user_id, p.registered_time, p.first_post_time, p.last_seen,
       COALESCE(p.events, 0) AS events,
       (p.last_seen IS NULL OR p.last_seen < (SELECT MAX(time) FROM logs) - INTERVAL 30 DAY) AS dormant,
       a.user_id IS NOT NULL AS in_users
FROM a FULL JOIN p ON p.user_id = a.user_id
"""

LOGIN_FAILURE_STREAKS_SQL = _EVENTS + """,
g AS (SELECT user_id, time, status,
             COALESCE(SUM(CASE WHEN status = 'success' THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
      FROM e WHERE user_id IS NOT NULL AND action = 'login')
SELECT user_id, MIN(time) AS streak_start, MAX(time) AS streak_end, COUNT(*) AS failures
FROM g WHERE status IS DISTINCT FROM 'success' GROUP BY user_id, run HAVING COUNT(*) >= 3
"""

MODERATION_QUEUE_SQL = """
WITH r AS (SELECT user_id, content FROM messages WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT id AS message_id, user_id, topic_id, 'over_limit' AS reason FROM messages WHERE strlen(content) > 65535
UNION ALL
SELECT m.id, m.user_id, m.topic_id, 'repeated' FROM messages m JOIN r ON r.user_id = m.user_id AND r.content = m.content
UNION ALL
SELECT id, user_id, topic_id, 'orphaned' FROM messages
WHERE topic_id IS NOT NULL AND topic_id NOT IN (SELECT id FROM topics WHERE id IS NOT NULL)
"""

ORACLES = {
    "moderation_queue": MODERATION_QUEUE_SQL,
    "login_failure_streaks": LOGIN_FAILURE_STREAKS_SQL,
    "account_lifecycle": ACCOUNT_LIFECYCLE_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "rolling_active_users": ROLLING_ACTIVE_USERS_SQL,
    "signup_retention": SIGNUP_RETENTION_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "top_posters": TOP_POSTERS_SQL,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE_SQL,
    "error_rate_daily": ERROR_RATE_DAILY_SQL,
    "error_bursts": ERROR_BURSTS_SQL,
    "gap_days": GAP_DAYS_SQL,
    "first_post_delay": FIRST_POST_DELAY_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "action_transitions": ACTION_TRANSITIONS_SQL,
    "daily_action_coverage": DAILY_ACTION_COVERAGE_SQL,
    "topic_engagement": TOPIC_ENGAGEMENT_SQL,
    "hot_topics_daily": HOT_TOPICS_DAILY_SQL,
    "topic_lifetimes": TOPIC_LIFETIMES_SQL,
    "repeated_posts": REPEATED_POSTS_SQL,
    "message_length_stats": MESSAGE_LENGTH_STATS_SQL,
    "sample_one_per_key": SAMPLE_ONE_PER_KEY_SQL,
    "resolve_entities": RESOLVE_ENTITIES_SQL,
}
