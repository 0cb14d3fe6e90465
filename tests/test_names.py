"""Similar and equal account names, against a comparison of all pairs."""
import random
import unicodedata

import pytest
from conftest import assert_same_rows, oracle

from agora.operators.names import lookalikes
from agora.plans import account_jobs, feed_jobs
from agora.sources.tables import read_table


def key(name):
    return "".join(c for c in unicodedata.normalize("NFD", name).casefold() if not unicodedata.category(c).startswith("M"))


def one_apart(a, b):
    """Whether two different names are one character apart."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(users):
    known, out = [], {}
    for i, name in sorted((i, key(name)) for i, name in users if name is not None):
        near = [(0 if name == other else 1, j) for j, other in known if name == other or (abs(len(name) - len(other)) < 2 and one_apart(name, other))]
        if near:
            out[i] = min(near)[::-1]
        known.append((i, name))
    return out


def as_dict(found):
    return {r.user_id: (r.original_id, r.distance) for r in found.collect()}


def test_lookalikes_equal_all_pairs(spark):
    draw = random.Random(2)
    # Made-up names of few letters, so that many are alike, with long, empty, accented and missing ones.
    names = ["".join(draw.choices("abcé😀 ", k=draw.randint(0, 6))) for _ in range(700)] + ["x" * 300, "x" * 299 + "y", "x" * 301, None, None, "STRASSE", "straße"]
    users = list(enumerate(draw.sample(names, len(names))))
    assert as_dict(lookalikes(spark.createDataFrame(users, "id long, name string"))) == all_pairs(users)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_jobs_over_stored_accounts(spark, request, scale, tmp_path):
    root, out, again = request.getfixturevalue(scale), str(tmp_path / "merged"), str(tmp_path / "again")
    users = [(r.id, r.name) for r in read_table(spark, root, "users").collect()]
    assert as_dict(account_jobs.lookalike_names(spark, root)) == all_pairs(users)

    first, kept = {}, {}
    for i, name in sorted(users):
        kept[i] = i if name is None else first.setdefault(key(name), i)
    tables = {name: read_table(spark, root, name) for name in ("topics", "messages", "logs")}
    owned = {name: [r.user_id for r in rows.distinct().collect()] for name, rows in tables.items()}
    merged = {r.user_id: tuple(r)[1:] for r in account_jobs.merge_duplicate_accounts(spark, root, out).collect()}
    assert merged == {i: (k, *[owned[name].count(i) if i != k else 0 for name in tables]) for i, k in kept.items()}
    assert {r.id for r in read_table(spark, out, "users").collect()} == set(kept.values())
    for name, rows in tables.items():
        written = read_table(spark, out, name)
        assert written.count() == rows.count()
        assert sorted((r.id, r.user_id or 0) for r in written.collect()) == sorted((r.id, kept.get(r.user_id, r.user_id) or 0) for r in rows.collect())
    assert all(r.user_id == r.kept_id for r in account_jobs.merge_duplicate_accounts(spark, out, again).collect())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_jobs_equal_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    for found, sql in (
        (account_jobs.account_survival(spark, root), account_jobs.ACCOUNT_SURVIVAL_SQL),
        (feed_jobs.attribute_anonymous_events(spark, root), feed_jobs.ATTRIBUTE_ANONYMOUS_EVENTS_SQL),
    ):
        assert_same_rows(found.toPandas(), oracle(root, sql))
