"""Integrity checks and deletes on small tables built by the test, with odd rows."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import integrity as I
from agora.sources.tables import dimensions


def _tables(spark):
    # Made-up accounts: names that collide ignoring case and accents, trailing
    # spaces, an over-long name and a NULL name.
    users = spark.createDataFrame(
        [(1, "Zoë"), (2, "zoe"), (3, "ZOE "), (4, "x" * 256), (5, None), (6, "Ёжик"), (7, "ежик"), (8, "Straße")],
        S.SCHEMAS["users"],
    )
    topics = spark.createDataFrame(
        [(10, 1, "t", dt.datetime(2025, 3, 1)), (11, 99, "orphan owner", None), (12, None, "no owner", None),
         (12, None, "no owner", None)],
        S.SCHEMAS["topics"],
    )
    messages = spark.createDataFrame(
        [(100, 1, 10, "hi", None), (101, None, 11, "é" * 40000, None), (102, 2, 55, "gone topic", None)],
        S.SCHEMAS["messages"],
    )
    logs = spark.createDataFrame(
        [(1, 1, 2, None, None, 1, dt.datetime(2025, 3, 1)), (1, 1, 2, None, None, 1, dt.datetime(2025, 3, 1)),
         (2, 42, 9, 3, 7, 1, dt.datetime(2025, 3, 2)), (3, 2, 8, 2, 100, 2, dt.datetime(2025, 3, 2))],
        S.SCHEMAS["logs"],
    )
    payloads = spark.createDataFrame([(1, "Zoë", None, None, None)], S.SCHEMAS["payloads"])
    out = {"users": users, "topics": topics, "messages": messages, "logs": logs, "payloads": payloads}
    out.update(dimensions(spark))
    return out


def test_duplicates_ignore_case_and_accents_but_not_spaces(spark):
    rows = {(r["table_name"], r["column_name"], r["key_value"], r["occurrences"])
            for r in I.check_unique(_tables(spark)).collect()}
    assert ("users", "name", "Zoë", 2) in rows
    assert ("users", "name", "Ёжик", 2) in rows
    assert ("logs", "id", "1", 2) in rows
    assert ("topics", "id", "12", 2) in rows
    assert not any(r[2] == "ZOE " for r in rows)


def test_column_rules(spark):
    rows = {(r["table_name"], r["row_id"], r["column_name"], r["rule"]) for r in I.check_columns(_tables(spark)).collect()}
    assert ("users", 4, "name", "too_long") in rows
    assert ("users", 5, "name", "null") in rows
    assert ("topics", 12, "user_id", "null") in rows
    assert ("messages", 101, "content", "too_long") in rows
    assert len([r for r in rows if r[0] == "topics" and r[1] == 12]) == 1


def test_orphans(spark):
    rows = {(r["reference"], r["row_id"], r["missing_value"]) for r in I.check_foreign_keys(_tables(spark)).collect()}
    assert rows == {("logs.user_id", 2, 42), ("logs.action_id", 2, 9), ("logs.entity_type_id", 2, 3),
                    ("topics.user_id", 11, 99), ("messages.topic_id", 102, 55)}


def test_summary_counts_every_table_and_rule(spark):
    rows = {(r["table_name"], r["rule"]): r["violations"] for r in I.integrity_summary(spark, _tables(spark)).collect()}
    assert len(rows) == 8 * 5
    assert rows[("users", "duplicate_label")] == 2
    assert rows[("logs", "orphan_reference")] == 1
    assert rows[("logs", "duplicate_key")] == 1


def test_delete_users_makes_their_log_rows_anonymous(spark):
    tables = _tables(spark)
    ids = spark.createDataFrame([(1,)], "id long")
    blockers = {(r["parent_id"], r["child_table"], r["child_rows"])
                for r in I.delete_blockers(tables["topics"], tables["messages"], ids).collect()}
    assert blockers == {(1, "topics", 1), (1, "messages", 1)}
    new = I.delete_users(tables, ids)
    assert I.delete_blockers(new["topics"], new["messages"], new["_candidates"]).count() == 0
    assert new["logs"].where(F.col("id") == 1).select("user_id").distinct().collect()[0][0] is None
    assert new["logs"].count() == tables["logs"].count()
    assert sorted(r["id"] for r in new["messages"].collect()) == [101, 102]


@pytest.mark.parametrize("ids,topics_left", [([10], [11, 12, 12]), ([55], [10, 11, 12, 12])])
def test_cascade_keeps_messages_of_topics_already_missing(spark, ids, topics_left):
    tables = _tables(spark)
    new = I.delete_topics(tables["topics"], tables["messages"], spark.createDataFrame([(i,) for i in ids], "id long"))
    assert sorted(r["id"] for r in new["topics"].collect()) == topics_left
    kept = sorted(r["id"] for r in new["messages"].collect())
    assert kept == ([101, 102] if ids == [10] else [100, 101])
