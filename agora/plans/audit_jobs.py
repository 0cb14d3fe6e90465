"""Auditing the incoming feed before it is loaded, a day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.columns import day_of
from agora.operators import feed_audit
from agora.operators.feed import unique_feed
from agora.session import output_path
from agora.sources.tables import read_table, read_tables


def save_state(state: feed_audit.State, folder: str) -> None:
    for name, table in state._asdict().items():
        table.write.parquet(f"{folder}/{name}")


def read_state(spark: SparkSession, folder: str) -> feed_audit.State:
    return feed_audit.State(*[spark.read.parquet(f"{folder}/{name}") for name in feed_audit.State._fields])


def audit_events(spark: SparkSession, events: DataFrame, before: str, after: str, judged: str) -> None:
    """Judge ``events`` from the state saved in ``before``; write the judgements to ``judged`` and the state that follows to ``after``."""
    rows, state = feed_audit.judge(unique_feed(events, *feed_audit.EVENT), read_state(spark, before))
    rows.write.parquet(judged)
    save_state(state, after)


def audit_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The status that every feed event should have by the forum's rules, starting from what the log and the stored tables left.

    Each day of the feed is judged from the state saved after the day before, so ``<out>/state/<day>`` lets a later
    feed be judged with :func:`audit_events` without reading the log again.
    """
    out = out or output_path(spark, "audit_feed")
    feed, before = read_table(spark, root, "raw_events"), f"{out}/state/start"
    save_state(feed_audit.state_of(read_tables(spark, root, "logs", "users", "topics", *S.LOOKUP_TABLES)), before)
    judged = []
    for row in feed.select(day_of("event_time").alias("day")).distinct().orderBy("day").collect():
        after = f"{out}/state/{row.day}"
        judged.append(f"{out}/judged/{row.day}")
        audit_events(spark, feed.where(day_of("event_time").eqNullSafe(F.lit(row.day))), before, after, judged[-1])
        before = after
    schema = "event_seq long, user_id long, action string, expected_status string, mismatch boolean"
    return spark.read.schema(schema).parquet(*judged) if judged else spark.createDataFrame([], schema)
