"""Batch load of the feed: reruns and stops never append an event twice."""
import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from agora.plans import load_jobs as L
from agora.sources.tables import read_table, table_path


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _counts(spark, target):
    return {n: read_table(spark, target, n).count() for n in ("logs", "users", "topics", "messages", "payloads")}


def test_rerun_appends_nothing(spark, tmp_path):
    target = str(tmp_path / "t")
    first = L.load_event_batch(spark, _root(), target=target).count()
    before = _counts(spark, target)
    again = L.load_event_batch(spark, _root(), target=target).count()
    assert first == again
    assert _counts(spark, target) == before
    assert before["logs"] == first
    ledger = L.read_ledger(spark, target)
    assert ledger.count() == ledger.select("event_seq").distinct().count()


def test_stop_between_plan_and_commit_is_finished_later(spark, tmp_path):
    root, target = _root(), str(tmp_path / "t")
    tables = {n: read_table(spark, root, n) for n in ("logs", "users", "topics", "messages",
                                                       "action_type", "status_type", "entity_type")}
    raw = read_table(spark, root, "raw_events")
    planned = L.plan_batch(spark, raw, tables, L.read_ledger(spark, target), "b1", ["event_time", "event_seq"])
    L.write_plan(planned, target)
    # The job stops here, before any table is appended; the next run commits the batch.
    out = L.load_event_batch(spark, root, target=target)
    assert read_table(spark, target, "logs").count() == out.count()
    assert spark.read.parquet(table_path(target, L.COMMITS)).count() == 1


def test_ids_start_above_existing_and_rejects_are_quarantined(spark, tmp_path):
    root, target = _root(), str(tmp_path / "t")
    out = L.load_event_batch(spark, root, target=target)
    top = max(read_table(spark, root, n).agg(F.max("id")).first()[0] for n in ("logs", "topics", "messages"))
    ids = sorted(r["id"] for r in out.select("id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    quarantined = spark.read.parquet(table_path(target, L.QUARANTINE))
    raw = read_table(spark, root, "raw_events").select("event_seq").distinct().count()
    assert quarantined.count() + out.count() == raw
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_load_after_reset_starts_ids_at_one(spark, tmp_path):
    from agora.plans.integrity_jobs import reset_tables
    empty = str(tmp_path / "empty")
    counts = {r["table_name"]: r["row_count"] for r in reset_tables(spark, _root(), out=empty).collect()}
    assert counts == {"logs": 0, "users": 0, "topics": 0, "messages": 0, "payloads": 0,
                      "action_type": 8, "status_type": 2, "entity_type": 2}
    raw = read_table(spark, _root(), "raw_events").where(F.col("user_id").isNull())
    out = L.load_event_batch(spark, empty, target=str(tmp_path / "t"), raw=raw)
    assert out.agg(F.min("id")).first()[0] == 1


def test_reset_can_be_repeated_but_loses_no_rows(spark, tmp_path):
    from agora.sources.tables import reset_tables, write_table
    target = str(tmp_path / "t")
    for _ in range(2):
        reset_tables(spark, _root(), target)
        assert read_table(spark, target, "logs").count() == 0
    users = read_table(spark, _root(), "users").limit(3)
    write_table(users, target, "users", mode="append")
    with pytest.raises(ValueError, match="holds rows"):
        reset_tables(spark, _root(), target)
    assert read_table(spark, target, "users").count() == 3


def test_streamed_load_survives_a_restart(spark, tmp_path):
    import shutil

    from conftest import oracle
    from test_streaming import _split_feed

    root = _root()
    staged, live, target = str(tmp_path / "staged"), str(tmp_path / "live"), str(tmp_path / "t")
    paths = _split_feed(root, staged, 4)
    os.makedirs(live)
    for p in paths[:2]:
        shutil.copy2(p, live)
    first = L.incremental_log_load(spark, root, target=target, source=live, max_files_per_trigger=1).count()
    for p in paths[2:]:
        shutil.copy2(p, live)
    out = L.incremental_log_load(spark, root, target=target, source=live, max_files_per_trigger=1)
    exp = oracle(root, """
        WITH r AS (SELECT DISTINCT * FROM raw_events),
        v AS (SELECT r.* FROM r LEFT JOIN action_type a ON a.title = r.action LEFT JOIN status_type s ON s.name = r.status
              LEFT JOIN entity_type e ON e.name = r.entity
              WHERE r.event_time IS NOT NULL AND a.id IS NOT NULL AND s.id IS NOT NULL
                AND (r.entity IS NULL OR e.id IS NOT NULL)
                AND (r.user_id IS NULL OR r.user_id IN (SELECT id FROM users WHERE id IS NOT NULL)))
        SELECT event_seq, (SELECT MAX(id) FROM logs) + ROW_NUMBER() OVER (ORDER BY received_time, event_seq) AS id FROM v
    """)
    got = {r["event_seq"]: r["id"] for r in out.collect()}
    assert 0 < first < len(got)
    assert got == dict(zip(exp["event_seq"], exp["id"]))
    logs = read_table(spark, target, "logs")
    assert logs.count() == logs.select("id").distinct().count() == len(got)


def _feed(spark, rows):
    """Feed rows made up for a test: (event_seq, user_id, action, entity)."""
    raw = read_table(spark, _root(), "raw_events").limit(0)
    start = dt.datetime(2030, 1, 1)
    full = [{"event_seq": seq, "user_id": user, "action": action, "status": "success", "entity": entity, "name": f"new {seq}",
             "event_time": start + dt.timedelta(minutes=seq), "received_time": start + dt.timedelta(minutes=seq)}
            for seq, user, action, entity in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in raw.columns) for r in full], raw.schema)


def test_single_file_target_fails_before_anything_is_written(spark, tmp_path):
    import shutil
    target = tmp_path / "t"
    target.mkdir()
    shutil.copy2(os.path.join(_root(), "logs.parquet"), target)
    for load in (L.load_event_batch, L.incremental_log_load):
        with pytest.raises(ValueError, match="single file"):
            load(spark, _root(), target=str(target))
    assert os.listdir(target) == ["logs.parquet"]


def test_accounts_created_by_the_feed_are_unknown_however_it_is_cut(spark, tmp_path):
    top = read_table(spark, _root(), "users").agg(F.max("id")).first()[0]
    rows = [(1, None, "registration", None), (2, top + 1, "login", None)]
    whole = L.load_event_batch(spark, _root(), target=str(tmp_path / "a"), raw=_feed(spark, rows)).count()
    for part in rows:
        L.load_event_batch(spark, _root(), target=str(tmp_path / "b"), raw=_feed(spark, [part]))
    assert whole == read_table(spark, str(tmp_path / "b"), "logs").count() == 1


def test_batches_report_their_own_rows_and_quarantine_keeps_the_feed_row(spark, tmp_path):
    target = str(tmp_path / "t")
    tables = {n: read_table(spark, _root(), n) for n in ("logs", "users", "topics", "messages", "action_type", "status_type", "entity_type")}
    for batch, rows in (("b1", [(1, None, "registration", None)]), ("b2", [(2, None, "login", None), (3, None, "login", "planet")])):
        planned = L.plan_batch(spark, _feed(spark, rows), tables, L.read_ledger(spark, target), batch, ["event_time", "event_seq"])
        L.write_plan(planned, target)
    L.commit_pending(spark, target)
    reports = spark.read.parquet(table_path(target, L.REPORTS)).collect()
    assert {r["batch"]: (r["rows_appended"], r["successful_registrations"]) for r in reports} == {"b1": (1, 1), "b2": (1, 0)}
    (rejected,) = spark.read.parquet(table_path(target, L.QUARANTINE)).collect()
    assert (rejected["event_seq"], rejected["entity"], rejected["reason"], rejected["name"]) == (3, "planet", "unknown_entity", "new 3")


def test_new_accounts_by_hand(spark, tmp_path):
    """Made-up feed: a registration gets an account above all that any table names, and its log row carries it."""
    from agora import schema as S
    from agora.sources.tables import create_tables, append_rows

    root, noon = str(tmp_path / "forum"), dt.datetime(2025, 5, 1, 12)
    create_tables(spark, root)
    stored = {
        "users": [(3, "Ann")],
        "logs": [(10, 41, 2, None, None, 1, noon)],
        "topics": [(5, 7, "Deleted owner", noon)],
        "messages": [(6, 40, 5, "Deleted author", noon)],
    }
    for name, rows in stored.items():
        append_rows(spark.createDataFrame(rows, S.SCHEMAS[name]), root, name)
    feed = [(1, "registration", "success", None), (2, "registration", "error", None), (3, "registration", "success", 3),
            (4, "registration", "success", None), (5, "login", "success", 41)]
    raw = spark.createDataFrame([
        (seq, "10.0.0.1", user, action, status, None, None, None, f"name {seq}", None, None, noon, noon)
        for seq, action, status, user in feed
    ], S.SCHEMAS["raw_events"])
    got = L.load_event_batch(spark, root, target=str(tmp_path / "t"), raw=raw)
    assert {r.event_seq: (r.id, r.user_id) for r in got.collect()} == {1: (11, 42), 2: (12, None), 3: (13, 3), 4: (14, 43)}
    target = str(tmp_path / "t")
    assert {tuple(r) for r in read_table(spark, target, "users").collect()} == {(42, "name 1"), (43, "name 4")}
    assert {r.id: r.user_id for r in read_table(spark, target, "logs").collect()} == {11: 42, 12: None, 13: 3, 14: 43}


def test_a_load_reads_only_its_own_days_of_the_ledger(spark, tmp_path):
    """Made-up feed, one event a day: later loads read as little as the first ones, and ids go on."""
    target, last = str(tmp_path / "t"), []
    for day in range(1, 6):
        raw = _feed(spark, [(day * 1440, None, "registration", None)])
        last += [r.id for r in L.load_event_batch(spark, _root(), target=target, raw=raw).collect()]
        assert len(L.read_ledger(spark, target, L.event_days(raw)).inputFiles()) == 1
    assert last == list(range(last[0], last[0] + 5))
    assert len(L.read_ledger(spark, target).inputFiles()) == 5
    accounts = [r.id for r in read_table(spark, target, "users").collect()]
    assert sorted(accounts) == list(range(min(accounts), min(accounts) + 5))
    # Delivered again, long after: the same event, not a new one.
    again = L.load_event_batch(spark, _root(), target=target, raw=_feed(spark, [(1440, None, "registration", None)]))
    assert [r.id for r in again.collect()] == last[:1]
    assert read_table(spark, target, "logs").count() == 5


def test_stop_halfway_through_a_commit_appends_nothing_twice(spark, tmp_path):
    target = str(tmp_path / "t")
    tables = {n: read_table(spark, _root(), n) for n in ("logs", "users", "topics", "messages", "action_type", "status_type", "entity_type")}
    raw = _feed(spark, [(1, None, "registration", None), (2, None, "login", None), (3, None, "login", "planet")])
    L.write_plan(L.plan_batch(spark, raw, tables, L.read_ledger(spark, target), "b1", ["event_time", "event_seq"]), target)
    rows = L.read_ledger(spark, target)
    rows.where("event_seq = 1").select(*read_table(spark, _root(), "logs").columns).write.parquet(str(tmp_path / "first"))
    # The job stopped after writing one of two log rows and the quarantine.
    from agora.sources.tables import append_rows
    append_rows(spark.read.parquet(str(tmp_path / "first")), target, "logs")
    rows.where("reason IS NOT NULL").write.parquet(table_path(target, L.QUARANTINE))
    assert L.load_event_batch(spark, _root(), target=target, raw=raw).count() == 2
    assert sorted(r.id for r in read_table(spark, target, "logs").collect()) == sorted(r.id for r in rows.where("id IS NOT NULL").collect())
    assert spark.read.parquet(table_path(target, L.QUARANTINE)).count() == 1
    assert spark.read.parquet(table_path(target, L.COMMITS)).count() == 1


def test_ledger_that_is_not_stored_by_day_is_refused(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([], L.LEDGER_SCHEMA).write.parquet(table_path(target, L.LEDGER))
    for load in (L.load_event_batch, L.incremental_log_load):
        with pytest.raises(ValueError, match="not stored by day"):
            load(spark, _root(), target=target)
    assert os.listdir(target) == [f"{L.LEDGER}.parquet"]
