"""Threads as tables and documents, and topic recommendations."""
import datetime as dt
import glob
import json
import random

import pytest

from agora.operators.recommend import recommend
from agora.operators.history import topics_standing
from agora.plans.repair_jobs import restore_forum_as_of
from agora.plans.topic_jobs import (
    DAILY_TOPIC_HISTORY_SQL,
    EXPORT_THREADS_SQL,
    daily_topic_history,
    export_threads,
    recommend_topics,
)
from agora.sources.tables import read_table
from conftest import assert_same_rows, oracle


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_threads(spark, request, tmp_path, scale):
    root, out = request.getfixturevalue(scale), str(tmp_path / "out")
    posts = export_threads(spark, root, out).toPandas()
    assert_same_rows(posts, oracle(root, EXPORT_THREADS_SQL))
    text, found, at = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/threads/part-*"))), [], 0
    while text[at:at + 1]:
        document, at = json.JSONDecoder().raw_decode(text, at)
        found.append(document)
        at += 1
    rows = {(r.topic_id, r.position): (r.text, r.author) for r in posts.itertuples()}
    read = {(d["topic_id"], 0): (d["title"], d["author"]) for d in found}
    read |= {(d["topic_id"], p["position"]): (p["text"], p["author"]) for d in found for p in d["posts"]}
    assert read == rows
    assert all([p["position"] for p in d["posts"]] == list(range(1, len(d["posts"]) + 1)) for d in found)


def test_recommends_what_like_minded_accounts_read(spark):
    """Made-up accounts that write in the topics of their own circle only: so should be what they are offered."""
    draw = random.Random(3)
    rows = {(user, 1000 * (user % 4) + draw.randrange(40)) for user in range(200) for _ in range(12)}
    found = recommend(spark.createDataFrame(sorted(rows), "user_id long, topic_id long"), k=10, groups=4).collect()
    assert len(found) == 2000 and not rows & {(r.user_id, r.topic_id) for r in found}
    assert sum(r.topic_id // 1000 == r.user_id % 4 for r in found) > 1800


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_every_account_gets_new_topics(spark, request, scale):
    root = request.getfixturevalue(scale)
    topics = {r.id: r.user_id for r in read_table(spark, root, "topics").collect()}
    posted = {(user, topic) for topic, user in topics.items()}
    posted |= {(r.user_id, r.topic_id) for r in read_table(spark, root, "messages").collect() if r.topic_id in topics}
    own = {}
    for user, topic in posted:
        own.setdefault(user, set()).add(topic)
    own.pop(None, None)
    offered = {}
    for r in recommend_topics(spark, root).orderBy("user_id", "rank").collect():
        offered.setdefault(r.user_id, []).append((r.rank, r.topic_id))
    for user, seen in own.items():
        size = min(10, len(topics) - len(seen))
        got = offered.get(user, [])
        assert [rank for rank, _ in got] == list(range(1, size + 1))
        assert len({t for _, t in got} - seen) == size


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_topic_history(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    found = daily_topic_history(spark, root).toPandas()
    assert_same_rows(found, oracle(root, DAILY_TOPIC_HISTORY_SQL))
    day = dt.date(2025, 4, 9)
    restored = restore_forum_as_of(spark, root, dt.datetime.combine(day, dt.time.max), str(tmp_path))
    assert list(found[found.day == day].topics_total) == [restored.where("kind = 'topic'").count()]


def test_totals_of_topics_with_odd_lives(spark):
    """Made-up topics: one always there, one gone on its first day, one deleted before it was created, one left."""
    day = lambda n: dt.date(2025, 3, n)
    lives = spark.createDataFrame(
        [(1, None, day(4)), (2, day(2), day(2)), (3, day(5), day(3)), (4, day(3), None), (5, None, None)], "id long, first_day date, end_day date"
    )
    days = spark.createDataFrame([(day(n),) for n in (1, 3, 4, 9)], "day date")
    assert {tuple(r) for r in topics_standing(days, lives).collect()} == {(day(1), 2, 1), (day(3), 3, 2), (day(4), 2, 2), (day(9), 2, 2)}
    assert topics_standing(days.limit(0), lives).count() == 0
    assert [tuple(r) for r in topics_standing(days.limit(1), lives.limit(0)).collect()] == [(day(1), 0, 0)]
