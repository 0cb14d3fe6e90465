import os

import pytest

from agora.operators.logs import unique_events
from agora.plans import activity_jobs as J
from agora.sources.tables import read_table
from conftest import assert_same_rows, oracle

JOBS = [
    ("daily_active_users", J.daily_active_users),
    ("rolling_active_users", J.rolling_active_users),
    ("signup_retention", J.signup_retention),
    ("user_activity_profile", J.user_activity_profile),
    ("top_posters", J.top_posters),
    ("hourly_activity_profile", J.hourly_activity_profile),
    ("error_rate_daily", J.error_rate_daily),
    ("error_bursts", J.error_bursts),
    ("gap_days", J.gap_days),
    ("first_post_delay", J.first_post_delay),
    ("dormant_accounts", J.dormant_accounts),
    ("action_transitions", J.action_transitions),
    ("daily_action_coverage", J.daily_action_coverage),
    ("topic_engagement", J.topic_engagement),
    ("hot_topics_daily", J.hot_topics_daily),
    ("topic_lifetimes", J.topic_lifetimes),
    ("repeated_posts", J.repeated_posts),
    ("message_length_stats", J.message_length_stats),
    ("sample_one_per_key", J.sample_one_per_key),
    ("resolve_entities", J.resolve_entities),
    ("account_lifecycle", J.account_lifecycle),
    ("login_failure_streaks", J.login_failure_streaks),
    ("moderation_queue", J.moderation_queue),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, scale, name, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root).toPandas(), oracle(root, J.ORACLES[name]))


def test_gap_days_reversed_range_is_empty(spark, sf001):
    assert J.gap_days(spark, sf001, start="2025-04-30", end="2025-03-01").count() == 0


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    from agora.operators.content import sample_one_per_key
    from agora.sources.tables import read_table
    topics = read_table(spark, sf001, "topics")
    a = sorted(sample_one_per_key(topics).collect())
    b = sorted(sample_one_per_key(topics.repartition(13, "title")).collect())
    assert a == b


def test_copies_are_looked_for_after_events_are_dealt_out(spark, sf001):
    events = unique_events(read_table(spark, sf001, "logs"), "user_id", "time")
    plan = events._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan.split("Exchange", 1)[1]
    assert "Scan parquet" in before_exchange and "Aggregate" not in before_exchange
