"""Similar texts against a comparison of all pairs."""
import math
import random
import unicodedata

import pytest
import regex

from agora.operators import search
from agora.plans.search_jobs import search_messages, similar_topics
from agora.sources.tables import read_table


def word_list(text):
    folded = unicodedata.normalize("NFD", text or "").casefold()
    return (regex.findall(r"[\p{L}\p{Nd}]+", "".join(c for c in folded if not unicodedata.category(c).startswith("M"))))


def words(text):
    return set(word_list(text))


def all_pairs(searches, texts, k):
    known = [(i, words(text)) for i, text in texts]
    out = {}
    for s, text in searches:
        own = words(text)
        near = sorted((-len(own & other) / len(own | other), i) for i, other in known if own & other)
        out.update({(s, rank): (i, -similarity) for rank, (similarity, i) in enumerate(near[:k], 1)})
    return out


def as_dict(found, key, value):
    return {(r[key], r["rank"]): (r[value], r["similarity"]) for r in found.collect()}


@pytest.mark.parametrize("long_list", [1, 20, 1000])
def test_equals_all_pairs(spark, monkeypatch, long_list):
    for name, value in {"TEXTS": 40, "SEARCHES": 30, "LONG_LIST": long_list}.items():
        monkeypatch.setattr(search, name, value)
    draw = random.Random(long_list)
    # Made-up titles: a few very common words, many rare ones, and repeated titles.
    word = lambda: f"w{int(200 * draw.random() ** 4)}"
    texts = [(i, " ".join(word() for _ in range(draw.randint(0, 7)))) for i in range(300)] + [(300, None), (301, "!?"), (302, "Ärger W0")]
    searches = [(i, text) for i, (_, text) in enumerate(draw.choices(texts, k=80))] + [(80, "ARGER, w0"), (81, "unknown"), (82, None)]
    found = search.most_similar(*[spark.createDataFrame(rows, "id long, text string") for rows in (searches, texts)], 3)
    assert as_dict(found, "search_id", "id") == all_pairs(searches, texts, 3)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_similar_topics(spark, request, scale):
    root = request.getfixturevalue(scale)
    opened = {(r.event_seq, r.title) for r in read_table(spark, root, "raw_events").collect() if r.action == "create_topic" and r.title is not None}
    topics = [(r.id, r.title) for r in read_table(spark, root, "topics").collect()]
    assert as_dict(similar_topics(spark, root), "event_seq", "topic_id") == all_pairs(opened, topics, 3)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_search_messages(spark, request, scale):
    """Every message scored for every title."""
    root = request.getfixturevalue(scale)
    messages = [(r.id, r.topic_id, word_list(r.content)) for r in read_table(spark, root, "messages").collect()]
    sizes, having = {}, {}
    for _, topic, found in messages:
        sizes[topic] = sizes.get(topic, 0) + 1
        for word in set(found):
            having[word] = having.get(word, 0) + 1
    topics = sorted(read_table(spark, root, "topics").collect(), key=lambda r: (-sizes.get(r.id, 0), r.id))[:100]
    mean, expected = sum(len(found) for _, _, found in messages) / len(messages), {}
    for topic in topics:
        scores = []
        for message, other, found in messages:
            shared = words(topic.title).intersection(found) if other != topic.id else ()
            score = sum(math.log(1 + (len(messages) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * found.count(w)
                        / (found.count(w) + 0.3 + 0.9 * len(found) / mean) for w in shared)
            if shared:
                scores.append((-round(score, 6), message))
        expected.update({(topic.id, rank): (message, -score) for rank, (score, message) in enumerate(sorted(scores)[:10], 1)})
    got = {(r.topic_id, r["rank"]): (r.message_id, r.score) for r in search_messages(spark, root).collect()}
    assert got.keys() == expected.keys()
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(v[1] == pytest.approx(expected[k][1], abs=2e-6) for k, v in got.items())
