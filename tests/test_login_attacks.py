"""Alerts for addresses that keep failing to log in; the logins below are made up for the tests."""
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from agora.streaming.login_attacks import LOGIN_ATTACKS_SQL, login_attacks
from conftest import assert_same_rows, data_dir, oracle

START = dt.datetime(2025, 5, 1)


def _write(folder, name, logins, like):
    """``logins``: (event_seq, ip, hours after START, received this many hours later, status, user_id)."""
    rows = [{"event_seq": n, "ip": ip, "event_time": START + dt.timedelta(hours=at), "received_time": START + dt.timedelta(hours=at + late),
             "action": "login", "status": status, "user_id": user} for n, ip, at, late, status, user in logins]
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist([{f.name: r.get(f.name) for f in like} for r in rows], schema=like), path)
    moment = 1_700_000_000 + len(os.listdir(folder))
    os.utime(path, (moment, moment))


@pytest.fixture
def like(odd):
    return pq.read_schema(os.path.join(odd, "raw_events.parquet"))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_sql(spark, tmp_path, scale):
    root = data_dir(scale)
    assert_same_rows(login_attacks(spark, root, out=str(tmp_path / "out")).toPandas(), oracle(root, LOGIN_ATTACKS_SQL))


def test_alert_comes_at_the_third_failure_and_once_across_restarts(spark, tmp_path, like):
    feed, out = str(tmp_path / "raw_events"), str(tmp_path / "out")

    def run():
        found = login_attacks(spark, "", out=out, source=feed, max_files=1).orderBy("ip", "first_time").collect()
        return [(r.ip, r.failures, r.accounts, r.entered) for r in found], spark.read.parquet(f"{out}/alerts").count()

    _write(feed, "a.parquet", [(1, "a", 0, 0, "error", 7), (2, "a", 24, 0, "error", None), (2, "a", 24, 1, "error", None)], like)
    assert run() == ([], 0)
    _write(feed, "b.parquet", [(3, "a", 25, 1, "error", 8), (4, "b", 26, 0, "error", 7)], like)
    assert run() == ([("a", 3, 2, False)], 1)
    _write(feed, "c.parquet", [(5, "a", 49, 0, "success", 8), (6, "a", 49, 0, "error", 8), (7, "b", 51, 0, "success", 7)], like)
    assert run() == ([("a", 4, 2, True)], 1)
    assert run() == ([("a", 4, 2, True)], 1)
    _write(feed, "d.parquet", [(n, "a", 90 + n, 0, "error", 9) for n in range(8, 12)], like)
    assert run() == ([("a", 4, 2, True), ("a", 4, 1, False)], 2)


def test_late_failure_joins_attacks(spark, tmp_path, like):
    feed, out = str(tmp_path / "raw_events"), str(tmp_path / "out")
    _write(feed, "a.parquet", [(1, "a", 0, 0, "error", 1), (2, "a", 30, 0, "error", 1)], like)
    _write(feed, "b.parquet", [(3, "a", 12, 20, "error", 1), (4, "a", 13, 25, "error", 1)], like)
    found = login_attacks(spark, "", out=out, source=feed, max_files=1).collect()
    assert [(r.first_time, r.alert_time, r.failures) for r in found] == [(START, START + dt.timedelta(hours=30), 3)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/alerts").collect()] == [("a", START, START + dt.timedelta(hours=30))]
