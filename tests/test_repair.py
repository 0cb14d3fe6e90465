"""Repaired tables obey every rule; the rules are checked against a plain loop."""
import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from agora import schema as S
from agora.plans.repair_jobs import repair_tables, restore_forum_as_of
from agora.sources.tables import read_table, table_path

TABLES = ("users", "topics", "messages", "logs")


def key(name):
    return "".join(c for c in unicodedata.normalize("NFD", name).casefold() if not unicodedata.category(c).startswith("M"))


def by_hand(tables):
    """Outcome of every row, judged one by one in order of id."""
    out, names, users, topics = {}, set(), set(), set()
    for r in sorted(tables["users"], key=lambda r: r.id):
        good = r.name is not None and len(r.name) <= 255 and key(r.name) not in names
        if good:
            names.add(key(r.name))
            users.add(r.id)
        out["users", r.id] = "kept" if good else "rejected"
    for r in tables["topics"]:
        good = len(r.title) <= 255 and r.user_id in users
        topics |= {r.id} if good else set()
        out["topics", r.id] = "kept" if good else "rejected"
    for r in tables["messages"]:
        good = len(r.content.encode()) <= 65535 and r.topic_id in topics and (r.user_id is None or r.user_id in users)
        out["messages", r.id] = "kept" if good else "rejected"
    labels = [{r.id for r in tables[name]} for name in S.LOOKUP_TABLES]
    for r in tables["logs"]:
        good = r.action_id in labels[0] and r.status_type_id in labels[1] and r.entity_type_id in labels[2] | {None}
        out["logs", r.id] = "rejected" if not good else "kept" if r.user_id in users | {None} else "changed"
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_equals_a_plain_loop_and_repairs_once(spark, request, tmp_path, scale):
    root, out = request.getfixturevalue(scale), str(tmp_path / "repaired")
    tables = {name: read_table(spark, root, name).collect() for name in (*TABLES, *S.LOOKUP_TABLES)}
    rows = repair_tables(spark, root, out).collect()
    outcomes = {(r.table_name, r.id): r.outcome for r in rows}
    assert len(outcomes) == len(rows) and outcomes == by_hand(tables)
    assert "rejected" in outcomes.values() and "changed" in outcomes.values()
    for name in TABLES:
        rejected = spark.read.parquet(table_path(out, f"rejected_{name}"))
        assert rejected.where(F.size("broken_rules") == 0).count() == 0
        assert {r.id for r in rejected.collect()} == {i for (t, i), o in outcomes.items() if t == name and o == "rejected"}
    # Repairing the repaired tables keeps every row as it is.
    for name in S.LOOKUP_TABLES:
        read_table(spark, root, name).write.parquet(table_path(out, name))
    again = str(tmp_path / "again")
    assert {r.outcome for r in repair_tables(spark, out, again).collect()} == {"kept"}
    for name in TABLES:
        first, second = read_table(spark, out, name), read_table(spark, again, name)
        assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_every_broken_rule_is_named(spark, tmp_path):
    """Made-up rows that break several rules at once."""
    from agora.sources.tables import append_rows, create_tables

    root, out = str(tmp_path / "forum"), str(tmp_path / "out")
    create_tables(spark, root)
    rows = {
        "users": [(1, "x" * 256), (2, "Ána"), (3, "ana"), (4, None), (5, "ANA")],
        "topics": [(1, None, "y" * 300, None), (2, 3, "ok", None), (3, 2, "ok", None)],
        "messages": [(1, 3, 2, "z" * 65536, None), (2, None, 3, "ok", None)],
    }
    for name, values in rows.items():
        append_rows(spark.createDataFrame(values, S.SCHEMAS[name]), root, name)
    repair_tables(spark, root, out)
    broken = {
        (name, r.id): r.broken_rules for name in rows for r in spark.read.parquet(table_path(out, f"rejected_{name}")).collect()
    }
    assert broken == {
        ("users", 1): ["long_name"], ("users", 3): ["name_taken"], ("users", 4): ["missing_name"], ("users", 5): ["name_taken"],
        ("topics", 1): ["long_title", "missing_owner"], ("topics", 2): ["unknown_owner"],
        ("messages", 1): ["long_content", "unknown_topic", "unknown_author"],
    }


def at_once(tables, as_of):
    """What existed at a moment, item by item."""
    actions, good = {r.title: r.id for r in tables["action_type"]}, {r.id for r in tables["status_type"] if r.name == "success"}
    events = sorted({r for r in tables["logs"] if r.status_type_id in good and r.entity_id is not None}, key=lambda r: (r.time, r.id))
    payloads, out = {r.log_id: r for r in tables["payloads"]}, {}
    first = {a: {} for a in ("create_topic", "delete_topic", "write_message")}
    for r in events:
        for action, found in first.items():
            if r.action_id == actions[action]:
                found.setdefault(r.entity_id, r)
    for kind, name, action, text in (("topic", "topics", "create_topic", "title"), ("message", "messages", "write_message", "content")):
        stored = {r.id: r for r in tables[name]}
        for i in {*stored, *first[action], *(first["delete_topic"] if kind == "topic" else ())}:
            row, event = stored.get(i), first[action].get(i)
            payload = payloads.get(event.id) if event else None
            either = lambda a, b: a if a is not None else b
            created = either(row and row.created_time, event and event.time)
            topic = either(row and row.topic_id, payload and payload.topic_id) if kind == "message" else None
            gone = first["delete_topic"].get(i) if kind == "topic" else None
            if (created is None or created <= as_of) and (gone is None or gone.time > as_of) and (kind == "topic" or ("topic", topic) in out):
                out[kind, i] = (either(row and row.user_id, event and event.user_id), topic, either(row and row[text], payload and payload[text]), created)
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_restored_forum_equals_a_loop(spark, request, tmp_path, scale):
    root, as_of = request.getfixturevalue(scale), dt.datetime(2025, 4, 9, 12)
    tables = {name: read_table(spark, root, name).collect() for name in ("topics", "messages", "logs", "payloads", "action_type", "status_type")}
    rows = restore_forum_as_of(spark, root, as_of, str(tmp_path)).collect()
    found = {(r.kind, r.id): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) and found == at_once(tables, as_of)
    assert {r.id for r in read_table(spark, str(tmp_path), "messages").collect()} == {i for kind, i in found if kind == "message"}
