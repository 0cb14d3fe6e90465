import os

import pytest

from agora.plans import feed_jobs as J
from conftest import assert_same_rows, oracle

JOBS = [
    ("first_visits", J.first_visits, J.FIRST_VISITS_SQL),
    ("visitor_funnel", J.visitor_funnel, J.VISITOR_FUNNEL_SQL),
    ("new_unique_names", J.new_unique_names, J.NEW_UNIQUE_NAMES_SQL),
    ("filter_by_key", J.filter_by_key, J.FILTER_BY_KEY_SQL),
    ("anonymous_before_signup", J.anonymous_before_signup, J.ANONYMOUS_BEFORE_SIGNUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[n for n, _, _ in JOBS])
def test_matches_sql(spark, scale, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root).toPandas(), oracle(root, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_visitors_within_five_percent(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["day"]: r["approx_visitors"] for r in J.approx_distinct_visitors_daily(spark, root).collect()}
    exact = oracle(root, "SELECT CAST(event_time AS DATE) AS day, COUNT(DISTINCT ip) AS n FROM raw_events "
                         "WHERE event_time IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for day, n in zip(exact["day"], exact["n"]):
        assert abs(got[day.date()] - n) <= 0.05 * n


def test_encode_labels_strict_fails_on_unknown_label(spark):
    from agora.operators.feed import encode_labels_strict
    from agora.sources.tables import dimensions
    dims = dimensions(spark)
    rows = spark.createDataFrame([(1, "login", "success", None), (2, "lgoin", "success", None)],
                                 "event_seq long, action string, status string, entity string")
    with pytest.raises(Exception, match="unknown label"):
        encode_labels_strict(rows, dims["action_type"], dims["status_type"], dims["entity_type"]).collect()
    ok = encode_labels_strict(rows.where("event_seq = 1"), dims["action_type"], dims["status_type"], dims["entity_type"])
    assert [(r["action_id"], r["status_type_id"], r["entity_type_id"]) for r in ok.collect()] == [(3, 1, None)]
