"""Judge feed events by the forum's rules, from a saved state of the forum.

The state is small beside the log: every registered account with whether it is logged in, and every
live topic with its owner. Judging a day needs that state and the day's events only, and
gives the state after the day.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators import sequence as Q
from agora.operators.logs import SUCCESS, unique_events, with_action, with_labels

ORDER = ["event_time", "event_seq"]
EVENT = ["event_seq", "user_id", "action", "status", "entity_id", "topic_id", "event_time"]


class State(NamedTuple):
    """``accounts`` (``user_id``, ``logged_in``) and live ``topics`` (``id``, ``user_id``).

    Topics that the feed created have no id yet; they count, but nothing can name them.
    """

    accounts: DataFrame
    topics: DataFrame


def state_of(tables: dict[str, DataFrame]) -> State:
    """The state that the log and the stored tables left."""
    changes = with_action(tables["logs"], tables["action_type"], tables["status_type"], "registration", "login", "logout")
    events = with_labels(unique_events(changes, "user_id", "action_id", "time"), tables["action_type"])
    last = events.groupBy("user_id").agg((F.max_by("action", F.struct("time", "id")) != "logout").alias("logged_in"))
    accounts = tables["users"].select(F.col("id").alias("user_id")).distinct().join(last, "user_id", "left")
    return State(accounts.fillna(False, "logged_in"), tables["topics"].select("id", "user_id"))


def _key() -> F.Column:
    return F.struct(*ORDER)


def _with_actors(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add whether each event's actor was registered and logged in just before it, and ``sets``, the login state it leaves.

    An account that is not stored starts with its first registration. From then on logins and
    logouts alone decide: one that fails would have changed nothing.
    """
    joins = events.where("action = 'registration'").groupBy("user_id").agg(F.min(_key()).alias("joined"))
    known = events.join(accounts.withColumn("stored", F.lit(True)), "user_id", "left").join(joins, "user_id", "left")
    known = known.withColumn("registered", F.coalesce(F.col("stored") | (F.col("joined") < _key()), F.lit(False)))
    first = F.col("stored").isNull() & (F.col("joined") == _key())
    sets = F.when(F.col("registered") & (F.col("action") == "login"), True).when(F.col("registered") & (F.col("action") == "logout"), False).when(first, True)
    scanned = Q.exclusive_last(known.withColumn("sets", sets), "user_id", ORDER, F.col("sets"), "changed")
    return scanned.withColumn("inside", F.coalesce("changed", "logged_in", F.lit(False)))


def judge(events: DataFrame, state: State) -> tuple[DataFrame, State]:
    """``event_seq``, ``user_id``, ``action``, ``expected_status`` and ``mismatch`` of every event, and the state after them.

    ``events`` hold each ``event_seq`` once. Whatever status an event records, it takes effect if it should have succeeded.
    """
    chunked = Q.with_chunk(events.select(*EVENT), "event_time")
    actors = _with_actors(chunked.where("user_id IS NOT NULL"), state.accounts)
    anonymous = chunked.where("user_id IS NULL").select("*", F.lit(False).alias("registered"), F.lit(False).alias("inside"))
    columns = [*EVENT, "registered", "inside"]
    known = actors.select(*columns, "sets").unionByName(anonymous.select(*columns), allowMissingColumns=True).checkpoint()

    owned = state.topics.where("id IS NOT NULL").select(F.col("id").alias("named"), F.col("user_id").alias("owner"))
    deletions = known.where("action = 'delete_topic' AND inside").join(owned, (F.col("entity_id") == F.col("named")) & (F.col("user_id") == F.col("owner")))
    # Of all rightful attempts to delete a topic, the first succeeds.
    deleted = deletions.groupBy("named").agg(F.min(_key()).alias("gone")).checkpoint()
    named = F.when(F.col("action") == "delete_topic", F.col("entity_id")).when(F.col("action") == "write_message", F.col("topic_id"))
    topics = owned.select("named", F.lit(True).alias("exists")).join(deleted, "named", "left")
    seen = known.withColumn("named", named).join(topics, "named", "left")
    deletes = F.coalesce((F.col("action") == "delete_topic") & (F.col("gone") == _key()), F.lit(False))
    creates = (F.col("action") == "create_topic") & F.col("inside")
    change = F.when(creates, 1).when(deletes, -1).otherwise(0)
    counted = Q.exclusive_sum(Q.with_chunk(seen.withColumn("deletes", deletes), "event_time", minutes=1), None, ORDER, change, "more")
    live = F.col("more") + state.topics.count() > 0
    expected = (
        F.when(F.col("action") == "first_visit", True)
        .when(F.col("action") == "registration", ~F.col("registered"))
        .when(F.col("action") == "login", F.col("registered") & ~F.col("inside"))
        .when(F.col("action").isin("logout", "create_topic"), F.col("inside"))
        .when(F.col("action") == "delete_topic", F.col("deletes"))
        .when(F.col("action") == "view_topic", live)
        .when(F.col("action") == "write_message", F.col("exists") & (F.col("gone").isNull() | (_key() < F.col("gone"))))
    )
    status = F.when(F.coalesce(expected, F.lit(False)), SUCCESS).otherwise("error")
    judged = counted.select("event_seq", "user_id", "action", status.alias("expected_status"), (~F.col("status").eqNullSafe(status)).alias("mismatch"))

    last = known.where("sets IS NOT NULL").groupBy("user_id").agg(F.max_by("sets", _key()).alias("now"))
    accounts = state.accounts.join(last, "user_id", "full").select("user_id", F.coalesce("now", "logged_in").alias("logged_in"))
    created = known.where(creates).select(F.lit(None).cast("long").alias("id"), "user_id")
    kept = state.topics.join(deleted, state.topics["id"] == deleted["named"], "left_anti").unionByName(created)
    return judged, State(accounts, kept)
