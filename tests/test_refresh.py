"""The daily report stays right as feeds arrive, whatever their cut and wherever a run stops."""
import os

import pytest
from conftest import assert_same_rows, oracle
from pyspark.sql import functions as F

from agora.plans import refresh_jobs as J
from agora.sources.tables import read_table, table_path

TABLES = ("logs", "users", "topics", "messages", "payloads", "quarantine", "refreshes", "report_changes")


def sizes(spark, target):
    return {name: spark.read.parquet(table_path(target, name)).count() for name in TABLES}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_equals_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(J.refresh_daily_report(spark, root).toPandas(), oracle(root, J.REFRESH_DAILY_REPORT_SQL))


def test_feeds_in_parts_with_a_stop_and_a_repeat(spark, sf001, tmp_path, monkeypatch):
    target, raw = str(tmp_path / "forum"), read_table(spark, sf001, "raw_events")
    middle = raw.agg(F.percentile("event_seq", 0.5)).first()[0]
    J.refresh_daily_report(spark, sf001, target, raw.where(F.col("event_seq") < middle))

    def stop(*_):
        raise RuntimeError("stopped")

    # The second feed is loaded, but the run stops before the report is written.
    with monkeypatch.context() as patch:
        patch.setattr(J, "write_report_csv", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            J.refresh_daily_report(spark, sf001, target, raw.where(F.col("event_seq") >= middle))
    report = J.refresh_daily_report(spark, sf001, target, raw)
    expected = oracle(sf001, J.REFRESH_DAILY_REPORT_SQL)
    assert_same_rows(report.toPandas(), expected)

    before, versions = sizes(spark, target), os.listdir(f"{target}/daily_report")
    assert_same_rows(J.refresh_daily_report(spark, sf001, target, raw).toPandas(), expected)
    assert sizes(spark, target) == before and os.listdir(f"{target}/daily_report") == versions

    deleted = {r.entity_id for r in J.L.read_ledger(spark, target).where("reason IS NULL AND action = 'delete_topic' AND status = 'success'").collect()}
    version = max(os.listdir(f"{target}/current"), key=lambda name: os.path.getmtime(f"{target}/current/{name}"))
    now = {name: read_table(spark, f"{target}/current/{version}", name) for name in ("topics", "messages")}
    for name, key in (("topics", "id"), ("messages", "topic_id")):
        every = read_table(spark, sf001, name).unionByName(read_table(spark, target, name)).collect()
        assert {r.id for r in now[name].collect()} == {r.id for r in every if r[key] not in deleted}
