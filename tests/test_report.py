import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from agora.operators import report as R
from agora.plans import report_jobs as J
from agora.sources.tables import dimensions
from agora.schema import SCHEMAS
from conftest import assert_same_rows, oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_report_matches_sql(spark, scale, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = J.daily_activity_report(spark, root, output=str(tmp_path / "report"))
    assert_same_rows(out.toPandas(), oracle(root, J.DAILY_ACTIVITY_REPORT_SQL))
    files = list((tmp_path / "report").glob("*/*.csv"))
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0].split(",") == [f.name for f in R.REPORT_SCHEMA.fields]
    days = [line.split(",")[0] for line in lines[1:]]
    assert days == sorted(days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_report_matches_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = J.weekly_activity_report(spark, root)
    assert_same_rows(out.toPandas(), oracle(root, J.WEEKLY_ACTIVITY_REPORT_SQL))


def test_malformed_date_rejected(spark, sf001):
    with pytest.raises(ValueError):
        J.daily_activity_report(spark, sf001, start="2025-3-2")


def test_reversed_range_is_empty(spark, sf001, tmp_path):
    out = J.daily_activity_report(spark, sf001, start="2025-04-02", end="2025-03-01", output=str(tmp_path / "r"))
    assert out.count() == 0
    assert out.schema == R.REPORT_SCHEMA


def _golden_logs(spark):
    """A small log worked out by hand: range bounds, a gap day, an error-only day,
    a day without messages, a negative change and a deleted topic."""
    rows = [
        (1, 1, 2, None, None, 1, "2025-03-01 09:00:00"),
        (2, 1, 5, 1, 1, 1, "2025-03-01 23:59:59"),
        (3, 2, 2, None, None, 1, "2025-03-02 00:00:00"),
        (4, 2, 5, 1, 2, 1, "2025-03-02 10:00:00"),
        (5, 1, 5, 1, 3, 1, "2025-03-02 10:00:00"),
        (6, None, 8, 2, 1, 1, "2025-03-02 11:00:00"),
        (7, 1, 8, 2, 2, 1, "2025-03-02 12:00:00"),
        (8, 2, 8, 2, 3, 1, "2025-03-02 13:00:00"),
        (9, None, 5, None, None, 2, "2025-03-02 14:00:00"),
        (10, 2, 2, None, None, 2, "2025-03-03 08:00:00"),
        (11, 2, 7, 1, 2, 1, "2025-03-05 09:00:00"),
        (12, 2, 4, None, None, 1, "2025-03-05 10:00:00"),
        (13, 2, 8, 2, 4, 1, "2025-03-05 11:00:00"),
        (14, 3, 2, None, None, 1, "2025-03-06 12:00:00"),
        (15, 3, 5, 1, 4, 1, "2025-03-06 23:59:59"),
        (16, None, 1, None, None, 1, "2025-03-07 00:00:00"),
        (8, 2, 8, 2, 3, 1, "2025-03-02 13:00:00"),  # an exported copy
    ]
    df = spark.createDataFrame(rows, "id long, user_id long, action_id int, entity_type_id int, "
                                     "entity_id long, status_type_id int, time string")
    logs = df.withColumn("time", F.col("time").cast("timestamp_ntz"))
    topics = spark.createDataFrame(
        [(1, 1, "a", dt.datetime(2025, 3, 1, 23, 59, 59)), (3, 1, "c", dt.datetime(2025, 3, 2, 10)),
         (4, 3, "d", dt.datetime(2025, 3, 6, 23, 59, 59)), (5, 3, "no time", None)],
        SCHEMAS["topics"],
    )
    return logs, topics


def test_golden_report(spark):
    logs, topics = _golden_logs(spark)
    dims = dimensions(spark)
    out = R.daily_activity_report(logs, topics, dims["action_type"], dims["status_type"], "2025-03-02", "2025-03-06")
    got = [tuple(r) for r in out.collect()]
    assert got == [
        (dt.date(2025, 3, 2), 1, 3, 1, 2, 0, 33.33333333333333, 200.0),
        (dt.date(2025, 3, 3), 0, 0, 0, 0, 2, 0.0, 0.0),
        (dt.date(2025, 3, 5), 0, 1, 0, -1, 2, 0.0, -50.0),
        (dt.date(2025, 3, 6), 1, 0, 0, 1, 2, 0.0, 50.0),
    ]
    empty = R.daily_activity_report(logs, topics, dims["action_type"], dims["status_type"], "2025-03-04", "2025-03-04")
    assert empty.count() == 0


def test_report_plan_reads_log_once_and_pushes_filter(spark, sf001):
    from agora.sources.tables import read_table
    logs = read_table(spark, sf001, "logs")
    df = R.daily_activity_report(
        logs, read_table(spark, sf001, "topics"), read_table(spark, sf001, "action_type"),
        read_table(spark, sf001, "status_type"), "2025-03-02", "2025-04-28",
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("logs.parquet") == 1
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_report_is_saved_over_the_previous_one(spark, sf001, tmp_path):
    output = str(tmp_path / "report")
    J.daily_activity_report(spark, sf001, end="2025-03-10", output=output)
    again = J.daily_activity_report(spark, sf001, end="2025-03-05", output=output)
    assert [r["day"].day for r in again.collect()] == [2, 3, 4, 5]


def test_days_stored_in_folders_are_pruned_and_few_files_are_written(spark, sf001, tmp_path):
    from agora.sources.tables import read_log, read_table, write_table
    root = str(tmp_path / "stored")
    write_table(read_table(spark, sf001, "logs").repartition(16), root, "logs")
    folders = list((tmp_path / "stored" / "logs.parquet").glob("day=*"))
    files = list((tmp_path / "stored" / "logs.parquet").glob("day=*/*.parquet"))
    assert len(folders) <= len(files) <= 2 * len(folders)
    others = [read_table(spark, sf001, n) for n in ("topics", "action_type", "status_type")]
    stored, flat = (R.daily_activity_report(read_log(spark, r), *others, "2025-03-02", "2025-03-09") for r in (root, sf001))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert stored.collect() == flat.collect()
