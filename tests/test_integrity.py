import os

import pytest

from agora.plans import integrity_jobs as J
from conftest import assert_same_rows, oracle

JOBS = [
    ("scan_table", J.scan_table),
    ("check_unique", J.check_unique),
    ("check_columns", J.check_columns),
    ("check_foreign_keys", J.check_foreign_keys),
    ("integrity_summary", J.integrity_summary),
    ("late_log_rows", J.late_log_rows),
    ("reconcile_topics", J.reconcile_topics),
    ("check_payload_links", J.check_payload_links),
    ("materialize_users", J.materialize_users),
    ("materialize_topics", J.materialize_topics),
    ("materialize_messages", J.materialize_messages),
    ("dedupe_logs", J.dedupe_logs),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, scale, name, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root).toPandas(), oracle(root, J.ORACLES[name]))
