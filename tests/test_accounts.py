import datetime as dt
import os

import pytest

from agora.operators import accounts as AC
from agora.plans import account_jobs as J
from conftest import assert_same_rows, oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(J.spam_candidates, J.SPAM_CANDIDATES_SQL), (J.export_account_data, J.EXPORT_ACCOUNT_DATA_SQL)])
def test_matches_sql(spark, scale, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root).toPandas(), oracle(root, sql))


def test_bursts_reach_across_slots_and_long_texts_count(spark):
    start = dt.datetime(2025, 1, 1, 0, 8)
    rows = [(i, 1, 1, f"text {i}", start + dt.timedelta(minutes=i)) for i in range(5)]
    rows += [(10 + i, 2, 1, f"text {i}", start + dt.timedelta(minutes=3 * i)) for i in range(5)]
    rows += [(20, 3, 1, "é" * 32_768, None), (21, None, 1, "same", start), (22, None, 1, "same", start), (23, None, 1, "same", start)]
    messages = spark.createDataFrame(rows, "id long, user_id long, topic_id long, content string, created_time timestamp_ntz")
    assert [tuple(r) for r in AC.spam_candidates(messages).orderBy("rank").collect()] == [(1, 1, 1, 0, 1, 0), (2, 3, 1, 0, 0, 1)]
