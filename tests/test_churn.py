import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import churn
from agora.plans.account_jobs import CHURN_CUTOFF, churn_risk
from agora.sources.tables import append_rows, create_tables, read_table


def test_ranks_accounts_that_leave_higher(spark):
    rows = churn_risk(spark, data_dir("sf0.1")).toPandas()
    logs = read_table(spark, data_dir("sf0.1"), "logs").where("user_id IS NOT NULL").toPandas()
    assert set(rows.user_id) == set(logs[logs.time < CHURN_CUTOFF].user_id) and rows.user_id.is_unique
    assert set(rows[~rows.churned].user_id) == set(rows.user_id) & set(logs[logs.time >= CHURN_CUTOFF].user_id)
    assert rows.risk.between(0, 1).all()
    ranks, gone = rows.risk.rank(), rows.churned
    better = (ranks[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / (gone.sum() * (~gone).sum())
    assert len(rows) >= 1000 and better >= 0.6, better


def test_later_rows_change_no_risk(spark, sf001):
    logs, actions, statuses = (read_table(spark, sf001, name) for name in ("logs", "action_type", "status_type"))
    late = logs.where(F.col("time") >= F.lit(CHURN_CUTOFF).cast("timestamp_ntz"))
    changed = logs.exceptAll(late).unionByName(late.limit(50).withColumn("user_id", F.lit(2).cast("long")))
    risks = [{r.user_id: r.risk for r in churn.churn_risk(churn.days_before(rows, actions, statuses, CHURN_CUTOFF)).collect()} for rows in (logs, changed)]
    assert risks[0] == pytest.approx(risks[1], abs=1e-6)


def test_short_logs_teach_nothing(spark, tmp_path):
    root = str(tmp_path)
    create_tables(spark, root)
    assert churn_risk(spark, root).collect() == []
    rows = [(i, i, 3, None, None, 1, CHURN_CUTOFF - dt.timedelta(days=days)) for i, days in ((1, 1), (2, 8))]
    append_rows(spark.createDataFrame(rows, S.SCHEMAS["logs"]), root, "logs")
    risks = {r.user_id: r.risk for r in churn_risk(spark, root).collect()}
    assert 0 <= risks[1] < risks[2] < 1
