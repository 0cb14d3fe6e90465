"""Jobs over the raw event feed under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import feed as FD
from agora.sources.tables import read_table


def first_visits(spark: SparkSession, root: str) -> DataFrame:
    """One anonymous, successful first visit per visitor address."""
    return FD.first_visits(read_table(spark, root, "raw_events"))


def visitor_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Feed visitors who registered, and who posted after registering."""
    return FD.visitor_funnel(read_table(spark, root, "raw_events"))


def approx_distinct_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitor addresses per feed day."""
    return FD.approx_distinct_visitors_daily(read_table(spark, root, "raw_events"))


def new_unique_names(spark: SparkSession, root: str) -> DataFrame:
    """Requested registration names that no account holds yet."""
    raw = read_table(spark, root, "raw_events")
    return FD.unclaimed_names(FD.registration_names(raw), read_table(spark, root, "users"))


def filter_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Accounts found by each requested name, ignoring case and accents, with their topic counts."""
    raw = read_table(spark, root, "raw_events")
    probes = FD.registration_names(raw).select("name")
    return FD.accounts_by_name(probes, read_table(spark, root, "users"), read_table(spark, root, "topics"))


def anonymous_before_signup(spark: SparkSession, root: str) -> DataFrame:
    """Feed visitors who posted anonymously before registering, and how long before."""
    return FD.anonymous_before_signup(read_table(spark, root, "raw_events"))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Feed events with their labels replaced by lookup ids; fails on an unknown label."""
    raw = read_table(spark, root, "raw_events")
    dims = [read_table(spark, root, n) for n in ("action_type", "status_type", "entity_type")]
    return FD.encode_labels_strict(raw, *dims).select(
        "event_seq", "user_id", "action_id", "status_type_id", "entity_type_id", "entity_id", "event_time"
    )


def attribute_anonymous_events(spark: SparkSession, root: str) -> DataFrame:
    """The likely account behind each anonymous feed event."""
    return FD.attribute_anonymous_events(read_table(spark, root, "raw_events"))


FIRST_VISITS_SQL = """
SELECT ip, MIN(event_time) AS first_time,
       arg_min(event_seq, (event_time IS NULL, event_time, event_seq)) AS event_seq
FROM raw_events WHERE ip IS NOT NULL GROUP BY ip
"""

VISITOR_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_events WHERE ip IS NOT NULL),
g AS (SELECT ip, MIN(event_time) FILTER (WHERE action = 'registration' AND status = 'success') AS reg FROM r GROUP BY ip)
SELECT 'visited' AS stage, COUNT(*) AS visitors FROM g
UNION ALL SELECT 'registered', COUNT(reg) FROM g
UNION ALL SELECT 'posted_after_registering', COUNT(*) FROM g WHERE EXISTS (
  SELECT 1 FROM r WHERE r.ip = g.ip AND r.action = 'write_message' AND r.status = 'success' AND r.event_time >= g.reg)
"""

NEW_UNIQUE_NAMES_SQL = """
WITH c AS (SELECT DISTINCT event_seq, name FROM raw_events WHERE action = 'registration' AND name IS NOT NULL),
f AS (SELECT * FROM c WHERE lower(strip_accents(name)) NOT IN
      (SELECT lower(strip_accents(name)) FROM users WHERE name IS NOT NULL))
SELECT MIN(event_seq) AS event_seq, arg_min(name, event_seq) AS name FROM f GROUP BY lower(strip_accents(name))
"""

FILTER_BY_KEY_SQL = """
WITH p AS (SELECT DISTINCT name AS probe FROM raw_events WHERE action = 'registration' AND name IS NOT NULL)
SELECT p.probe, u.id AS user_id, u.name, (SELECT COUNT(*) FROM topics t WHERE t.user_id = u.id) AS topics
FROM p JOIN users u ON lower(strip_accents(u.name)) = lower(strip_accents(p.probe))
"""

ANONYMOUS_BEFORE_SIGNUP_SQL = """
WITH g AS (
  SELECT ip,
         MIN(event_time) FILTER (WHERE action = 'registration' AND status = 'success') AS registered_time,
         MIN(event_time) FILTER (WHERE action = 'write_message' AND status = 'success' AND user_id IS NULL)
           AS first_anonymous_post
  FROM raw_events WHERE ip IS NOT NULL GROUP BY ip
)
SELECT ip, registered_time, first_anonymous_post,
       CAST((epoch_us(registered_time) - epoch_us(first_anonymous_post)) // 1000000 AS BIGINT) AS lead_seconds
FROM g WHERE first_anonymous_post < registered_time
"""

ATTRIBUTE_ANONYMOUS_EVENTS_SQL = """
WITH feed AS (SELECT DISTINCT event_seq, ip, user_id, event_time FROM raw_events WHERE ip IS NOT NULL),
seen AS (
    SELECT *, COALESCE(
        LAST_VALUE(CASE WHEN user_id IS NOT NULL THEN {'u': user_id, 't': event_time} END IGNORE NULLS)
            OVER (PARTITION BY ip ORDER BY event_time, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        FIRST_VALUE(CASE WHEN user_id IS NOT NULL THEN {'u': user_id, 't': event_time} END IGNORE NULLS)
            OVER (PARTITION BY ip ORDER BY event_time, event_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS sighting
    FROM feed
)
SELECT event_seq, sighting.u AS account_id, sighting.t AS seen_time FROM seen WHERE user_id IS NULL
"""
