import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from agora.operators.feed import where_key
from agora.operators.integrity import with_defaults
from agora.plans import building_blocks as B
from agora.plans import report_jobs
from agora.schema import SCHEMAS
from agora.sources.jdbc import insert_violations
from agora.sources.tables import read_table
from conftest import assert_same_rows, oracle


def _root(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_append_rows_round_trip(spark, scale, tmp_path):
    back = B.append_rows(spark, _root(scale), out=str(tmp_path / "t"))
    assert back.schema == SCHEMAS["logs"]
    assert_same_rows(back.toPandas(), oracle(_root(scale), "SELECT * FROM logs"))


def test_csv_write_round_trip(spark, tmp_path):
    back = B.csv_write(spark, _root(), out=str(tmp_path / "w"))
    assert_same_rows(back.toPandas(), oracle(_root(), report_jobs.WEEKLY_ACTIVITY_REPORT_SQL))


def test_filter_period_pushes_bounds(spark):
    df = B.filter_period(spark, _root())
    n = oracle(_root(), "SELECT COUNT(*) AS n FROM logs WHERE time >= DATE '2025-03-02' "
                        "AND time < DATE '2025-04-29'")["n"][0]
    assert df.count() == n
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time" in plan and "LessThan(time" in plan


def test_filter_action_status(spark):
    n = oracle(_root(), "SELECT COUNT(*) AS n FROM logs WHERE action_id = 8 AND status_type_id = 1")["n"][0]
    assert B.filter_action_status(spark, _root()).count() == n
    assert B.filter_action_status(spark, _root(), action="no_such_action").count() == 0


def test_assign_ids_are_consecutive_in_time_order(spark):
    got = B.assign_ids(spark, _root()).toPandas()
    exp = oracle(_root(), "SELECT ROW_NUMBER() OVER (ORDER BY time, id) AS new_id, id, time "
                          "FROM (SELECT DISTINCT id, time FROM logs)")
    assert_same_rows(got, exp)


def test_seed_dimensions_match(spark):
    rows = B.seed_dimensions(spark, _root()).collect()
    assert len(rows) == 12 and all(r["matches"] for r in rows)


def test_insert_violations(spark):
    users = read_table(spark, _root("odd"), "users")
    flagged = insert_violations(users, "users").where(F.col("reason").isNotNull()).select("id").toPandas()
    exp = oracle(_root("odd"), "SELECT id FROM users WHERE id IS NULL OR name IS NULL OR length(name) > 255")
    assert sorted(flagged["id"]) == sorted(exp["id"])


def test_where_key_ignores_case_and_accents(spark):
    # Made-up names for the test.
    users = spark.createDataFrame([(1, "José"), (2, "jose"), (3, "JOSE "), (4, None)], "id long, name string")
    assert sorted(r["id"] for r in where_key(users, "name", "JOSÉ").collect()) == [1, 2]
    assert [r["id"] for r in where_key(users, "id", 3).collect()] == [3]


def test_with_defaults_fills_only_absent_columns(spark):
    now = dt.datetime(2025, 5, 1)
    rows = spark.createDataFrame([(1, 7, "a"), (2, None, "b")], "id long, user_id long, title string")
    out = with_defaults(rows, "topics", now=now).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, 7, "a", now), (2, None, "b", now)]
    kept = spark.createDataFrame([(3, None, "c", None)], SCHEMAS["topics"])
    assert with_defaults(kept, "topics", now=now).first()["created_time"] is None
    partial = spark.createDataFrame([(4, "d")], "id long, title string")
    assert with_defaults(partial, "topics", now=now).first()["user_id"] is None
