"""The feed audit against a loop over the events, for any split of the feed."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.plans import audit_jobs
from agora.sources.tables import read_table


def by_hand(tables):
    labels = {r.id: r.title for r in tables["action_type"]}
    good = {r.id for r in tables["status_type"] if r.name == "success"}
    registered, logged_in = {r.id for r in tables["users"]}, {}
    for r in sorted(set(tables["logs"]), key=lambda r: (r.time, r.id)):
        if r.status_type_id in good and labels.get(r.action_id) in ("registration", "login", "logout"):
            logged_in[r.user_id] = labels[r.action_id] != "logout"
    inside = {u for u in registered if logged_in.get(u)}
    owners, more, out = {r.id: r.user_id for r in tables["topics"]}, 0, {}
    for e in sorted({r.event_seq: r for r in tables["raw_events"]}.values(), key=lambda r: (r.event_time, r.event_seq)):
        u, known = e.user_id, e.user_id in registered
        if e.action == "registration":
            ok = not known
            if ok and u is not None:
                registered.add(u)
                inside.add(u)
        elif e.action == "login":
            ok = known and u not in inside
            inside |= {u} if ok else set()
        elif e.action == "delete_topic":
            ok = u in inside and e.entity_id in owners and owners[e.entity_id] == u
            if ok:
                del owners[e.entity_id]
        else:
            ok = {"first_visit": True, "logout": u in inside, "create_topic": u in inside,
                  "view_topic": len(owners) + more > 0, "write_message": e.topic_id in owners}[e.action]
            inside -= {u} if e.action == "logout" else set()
            more += e.action == "create_topic" and ok
        status = "success" if ok else "error"
        out[e.event_seq] = (u, e.action, status, e.status != status)
    return out


def as_dict(rows):
    found = rows.collect()
    out = {r.event_seq: (r.user_id, r.action, r.expected_status, r.mismatch) for r in found}
    assert len(out) == len(found)
    return out


NAMES = ("raw_events", "logs", "users", "topics", "action_type", "status_type")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_equals_a_loop(spark, request, scale):
    root = request.getfixturevalue(scale)
    expected = by_hand({name: read_table(spark, root, name).collect() for name in NAMES})
    assert as_dict(audit_jobs.audit_feed(spark, root)) == expected


def test_any_split_gives_the_same(spark, tmp_path):
    """Made-up events: accounts that register in the feed, rival deletions, and a forum that runs out of topics."""
    start, rows = dt.datetime(2025, 5, 1), []
    feed = [
        (7, "login", None, None), (7, "registration", None, None), (7, "registration", None, None), (7, "create_topic", None, None), (1, "view_topic", None, None),
        (7, "logout", None, None), (7, "logout", None, None), (1, "delete_topic", 10, None), (2, "delete_topic", 10, None), (None, "write_message", None, 10),
        (2, "login", None, None), (2, "delete_topic", 10, None), (2, "delete_topic", 10, None), (None, "write_message", None, 10), (2, "delete_topic", 11, None),
        (None, "registration", None, None), (None, "login", None, None), (7, "create_topic", None, None), (None, "view_topic", None, None), (None, "first_visit", None, None),
    ]
    for i, (user, action, entity, topic) in enumerate(feed):
        rows.append((i, user, action, "success", entity, topic, start + dt.timedelta(minutes=i // 2)))
    events = spark.createDataFrame(rows, "event_seq long, user_id long, action string, status string, entity_id long, topic_id long, event_time timestamp_ntz")
    accounts, topics = spark.createDataFrame([(1, True), (2, False)], "user_id long, logged_in boolean"), spark.createDataFrame([(10, 2), (11, 2)], "id long, user_id long")
    audit_jobs.save_state(audit_jobs.feed_audit.State(accounts, topics), f"{tmp_path}/start")
    wanted = "error success error success success success error error error success success success error error success success error error success success".split()
    for cut in (0, 6, 12):
        before, found = f"{tmp_path}/start", {}
        for part in (F.col("event_seq") < cut, F.col("event_seq") >= cut):
            after = f"{tmp_path}/{cut}-{len(found)}-{before.count('-')}"
            audit_jobs.audit_events(spark, events.where(part), before, after, f"{after}-judged")
            found |= as_dict(spark.read.parquet(f"{after}-judged"))
            before = after
        assert [found[i][2] for i in range(len(feed))] == wanted
