"""Alerts for visitor addresses that keep failing to log in.

Failed logins from one address belong to one attack while each comes at most a day
after the one before. Two streams read the feed:

* one keeps each address's open attacks as state and raises an alert at the third failed
  login; the file sink writes every alert once, also across restarts. An address's state
  is released by a timer once no further event can reach its attacks;
* the other lands all on-time logins, from which the attacks' full figures are computed
  with time-chunked scans, so that a busy address is spread over many tasks.

If a late event joins two attacks that both raised an alert, both alerts stand, while the
figures show one attack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from agora.operators import sequence as Q
from agora.session import path_exists, progress_path
from agora.streaming.feed_streams import feed_source, on_time_events, read_feed, run_to_file, too_late

ALERT_AT = 3
REACH_HOURS = 24
_REACH = REACH_HOURS * 3_600_000_000

LOGIN_SCHEMA = "ip string, event_time timestamp_ntz, event_seq bigint, user_id bigint, status string"


def _thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each address and hour keep the earliest failures and the last one; others can't change when an alert is due."""
    for rows in batches:
        rows = rows.sort_values(["event_time", "event_seq"]).drop_duplicates("event_seq")
        hours = rows.groupby(["ip", rows["event_time"].dt.floor("h")])
        yield rows[(hours.cumcount() < ALERT_AT) | (hours.cumcount(ascending=False) == 0)]


def join_attacks(attacks: list[list[int]]) -> list[list[int]]:
    """Join attacks within reach of each other; one is ``[alerted, last time, earliest times...]`` in microseconds."""
    joined: list[list[int]] = []
    for attack in sorted(attacks, key=lambda a: a[2]):
        if joined and attack[2] - joined[-1][1] <= _REACH:
            alerted, last, *times = joined[-1]
            joined[-1] = [max(alerted, attack[0]), max(last, attack[1]), *sorted(times + attack[2:])[:ALERT_AT]]
        else:
            joined.append(attack)
    return joined


def _watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    attacks = [list(a) for a in state.get[0]] if state.exists else []
    for rows in batches:
        times = np.sort(rows["micros"].to_numpy())
        runs = np.split(times, np.flatnonzero(np.diff(times) > _REACH) + 1)
        attacks = join_attacks(attacks + [[0, int(r[-1]), *r[:ALERT_AT].tolist()] for r in runs if len(r)])
    due = [a for a in attacks if not a[0] and len(a) == 2 + ALERT_AT]
    for attack in due:
        attack[0] = 1
    over = state.getCurrentWatermarkMs() * 1000 - _REACH
    attacks = [a for a in attacks if a[1] >= over]
    if attacks:
        state.update((attacks,))
        state.setTimeoutTimestamp((max(a[1] for a in attacks) + _REACH) // 1000 + 1)
    elif state.exists:
        state.remove()
    yield pd.DataFrame({"ip": key[0], "first": [a[2] for a in due], "third": [a[-1] for a in due]})


def _failed(status: str = "status") -> F.Column:
    return F.col(status) == "error"


def raise_alerts(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Write an alert (``ip``, ``first_time``, ``alert_time``) to ``out/alerts`` at each attack's third failed login."""
    feed = read_feed(spark, source, max_files).select("ip", "event_seq", "event_time", "received_time", "action", "status")
    failures = feed.where((F.col("action") == "login") & _failed() & F.col("ip").isNotNull() & F.col("event_time").isNotNull() & ~too_late())
    events = on_time_events(failures.mapInPandas(_thin, failures.schema)).select("ip", "ts", F.unix_micros("ts").alias("micros"))
    alerts = events.groupBy("ip").applyInPandasWithState(
        _watch, "ip string, first long, third long", "attacks array<array<long>>", "append", GroupStateTimeout.EventTimeTimeout)
    moments = [F.timestamp_micros(c).cast("timestamp_ntz").alias(name) for c, name in (("first", "first_time"), ("third", "alert_time"))]
    run_to_file(alerts.select("ip", *moments), f"{out}/alerts", f"{out}/alerts_checkpoint")
    return spark.read.schema("ip string, first_time timestamp_ntz, alert_time timestamp_ntz").parquet(f"{out}/alerts")


def attacks_of(logins: DataFrame) -> DataFrame:
    """All attacks among ``logins`` (``ip``, ``event_time``, ``event_seq``, ``user_id``, ``status``), one row per login event."""
    order, near = ["event_time", "event_seq"], F.expr(f"INTERVAL {REACH_HOURS} HOURS")
    rows = Q.with_chunk(logins, "event_time")
    rows = Q.exclusive_last(rows, "ip", order, F.when(_failed(), F.col("event_time")), "_before")
    rows = rows.withColumn("_near", F.coalesce(F.col("event_time") <= F.col("_before") + near, F.lit(False)))
    rows = Q.exclusive_sum(rows, "ip", order, _failed().cast("int"), "_n")
    opens = F.when(_failed() & ~F.col("_near"), F.struct("event_time", "event_seq", "_n"))
    rows = Q.exclusive_last(rows, "ip", order, opens, "_open").withColumn("_open", F.coalesce(opens, "_open"))
    earlier = F.col("_n") - F.col("_open._n")
    attacks = rows.where(F.col("_open").isNotNull()).groupBy("ip", "_open").agg(
        F.min(F.when(_failed() & (earlier == ALERT_AT - 1), F.col("event_time"))).alias("alert_time"),
        F.count_if(_failed()).alias("failures"),
        F.count_distinct(F.when(_failed(), F.col("user_id"))).alias("accounts"),
        F.bool_or(~_failed() & F.col("_near") & (earlier >= ALERT_AT)).alias("entered"),
    )
    return attacks.where(F.col("failures") >= ALERT_AT).select(
        "ip", F.col("_open.event_time").alias("first_time"), "alert_time", "failures", "accounts", "entered")


def login_attacks(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Attacks of three or more failed logins from one address, and whether the address got in afterwards.

    Alerts go to ``out/alerts`` while the feed is read. Left out are rows without an address
    and those received more than a day late.
    """
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_login_attacks", source)
    raise_alerts(spark, source, out, max_files)
    events = on_time_events(read_feed(spark, source, max_files).where(
        (F.col("action") == "login") & F.col("ip").isNotNull() & F.col("status").isin("error", "success")))
    run_to_file(events.select("ip", "event_time", "event_seq", "user_id", "status"), f"{out}/logins", f"{out}/logins_checkpoint")
    if not path_exists(spark, f"{out}/logins"):
        return attacks_of(spark.createDataFrame([], LOGIN_SCHEMA))
    return attacks_of(spark.read.schema(LOGIN_SCHEMA).parquet(f"{out}/logins"))


LOGIN_ATTACKS_SQL = """
WITH l AS (SELECT DISTINCT ip, event_time, event_seq, user_id, status FROM raw_events
           WHERE action = 'login' AND ip IS NOT NULL AND received_time <= event_time + INTERVAL 24 HOUR),
f AS (SELECT *, LAG(event_time) OVER w AS before FROM l WHERE status = 'error' WINDOW w AS (PARTITION BY ip ORDER BY event_time, event_seq)),
g AS (SELECT *, SUM(CASE WHEN event_time <= before + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
                OVER (PARTITION BY ip ORDER BY event_time, event_seq) AS attack FROM f),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ip, attack ORDER BY event_time, event_seq) AS i FROM g),
a AS (SELECT ip, MIN(event_time) AS first_time, MIN(event_time) FILTER (WHERE i = 3) AS alert_time,
             MIN(event_seq) FILTER (WHERE i = 3) AS alert_seq, MAX(event_time) AS last_time,
             COUNT(*) AS failures, COUNT(DISTINCT user_id) AS accounts
      FROM n GROUP BY ip, attack HAVING COUNT(*) >= 3)
SELECT ip, first_time, alert_time, failures, accounts,
       EXISTS (SELECT 1 FROM l WHERE l.ip = a.ip AND l.status = 'success' AND l.event_time <= a.last_time + INTERVAL 24 HOUR
               AND (l.event_time > a.alert_time OR (l.event_time = a.alert_time AND l.event_seq > a.alert_seq))) AS entered
FROM a
"""
