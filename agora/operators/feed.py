"""The raw event feed: visitors, requested names and validation before loading.

Feed rows carry labels instead of ids. A producer may redeliver a row; rows
sharing ``event_seq`` are copies, so ``distinct`` over the projected columns
keeps one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import day_of, whole_seconds_between
from agora.functions.text import fold, fold_key
from agora.operators import sequence as Q
from agora.operators.logs import SUCCESS

REJECT_REASONS = ("missing_event_time", "unknown_action", "unknown_status", "unknown_entity", "unknown_user")


def unique_feed(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_seq`` with the requested columns."""
    return raw.select("event_seq", *[c for c in columns if c != "event_seq"]).distinct()


def first_visits(raw: DataFrame) -> DataFrame:
    """One anonymous, successful first visit per visitor address at its earliest event.

    An aggregation per address: a visitor with many rows is reduced map-side.
    Ties in time go to the smaller ``event_seq``.
    """
    per_ip = raw.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.min(F.struct(F.col("event_time").isNull().alias("n"), "event_time", "event_seq")).alias("_f")
    )
    return per_ip.select("ip", F.col("_f.event_time").alias("first_time"), F.col("_f.event_seq").alias("event_seq"))


def visitor_funnel(raw: DataFrame) -> DataFrame:
    """Visitors who came, registered successfully, and posted after registering.

    One aggregation per address gives its first registration and last post;
    a post at or after the first registration exists exactly when the last post
    is not earlier than it.
    """
    ok = F.col("status") == SUCCESS
    per_ip = raw.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.min(F.when(ok & (F.col("action") == "registration"), F.col("event_time"))).alias("reg"),
        F.max(F.when(ok & (F.col("action") == "write_message"), F.col("event_time"))).alias("post"),
    )
    totals = per_ip.agg(
        F.count(F.lit(1)).alias("visited"),
        F.count("reg").alias("registered"),
        F.count_if(F.col("post") >= F.col("reg")).cast("long").alias("posted_after_registering"),
    )
    return totals.select(
        F.expr(
            "stack(3, 'visited', visited, 'registered', registered, "
            "'posted_after_registering', posted_after_registering) AS (stage, visitors)"
        )
    )


def approx_distinct_visitors_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct visitor addresses per day of the feed."""
    return raw.where(F.col("event_time").isNotNull()).groupBy(day_of("event_time").alias("day")).agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("approx_visitors")
    )


def registration_names(raw: DataFrame) -> DataFrame:
    """Requested names of registration rows, one row per event."""
    return unique_feed(raw.where((F.col("action") == "registration") & F.col("name").isNotNull()), "name")


def unclaimed_names(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Requested names that no account holds yet, one per group of names equal
    ignoring case and accents (the smallest ``event_seq`` wins)."""
    held = users.where(F.col("name").isNotNull()).select(fold_key("name").alias("_k")).distinct()
    keyed = candidates.withColumn("_k", fold_key("name"))
    free = keyed.join(held, "_k", "left_anti")
    first = free.groupBy("_k").agg(F.min(F.struct("event_seq", "name")).alias("_f"))
    return first.select(F.col("_f.event_seq").alias("event_seq"), F.col("_f.name").alias("name"))


def accounts_by_name(probes: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Accounts whose name equals a probe ignoring case and accents, with their topic counts."""
    keyed_probes = probes.select(F.col("name").alias("probe")).distinct().withColumn("_k", fold_key("probe"))
    keyed_users = users.where(F.col("name").isNotNull()).select(
        F.col("id").alias("user_id"), "name", fold_key("name").alias("_k")
    )
    owned = topics.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("topics"))
    matched = keyed_probes.join(keyed_users, "_k").join(owned, "user_id", "left")
    return matched.select("probe", "user_id", "name", F.coalesce("topics", F.lit(0)).cast("long").alias("topics"))


def where_key(df: DataFrame, column: str, value) -> DataFrame:
    """Equality lookup; string values compare ignoring case and accents."""
    if isinstance(value, str):
        return df.where(fold_key(column) == F.lit(fold(value)))
    return df.where(F.col(column) == F.lit(value))


def encode_labels(events: DataFrame, action_type: DataFrame, status_type: DataFrame, entity_type: DataFrame) -> DataFrame:
    """Add ``action_id``, ``status_type_id`` and ``entity_type_id`` for the labels.

    A label without a lookup row gives a NULL id; a NULL entity stays NULL.
    """
    acts = action_type.select(F.col("title").alias("action"), F.col("id").alias("action_id"))
    stats = status_type.select(F.col("name").alias("status"), F.col("id").alias("status_type_id"))
    ents = entity_type.select(F.col("name").alias("entity"), F.col("id").alias("entity_type_id"))
    return events.join(acts, "action", "left").join(stats, "status", "left").join(ents, "entity", "left")


def encode_labels_strict(events: DataFrame, action_type: DataFrame, status_type: DataFrame, entity_type: DataFrame) -> DataFrame:
    """:func:`encode_labels`, failing the job on a label that has no lookup row."""
    out = encode_labels(events, action_type, status_type, entity_type)
    bad = (
        F.col("action_id").isNull()
        | F.col("status_type_id").isNull()
        | (F.col("entity").isNotNull() & F.col("entity_type_id").isNull())
    )
    message = F.concat(F.lit("unknown label in event "), F.col("event_seq").cast("string"))
    return out.where(F.when(bad, F.raise_error(message)).isNull())


def validate(raw: DataFrame, users: DataFrame, action_type: DataFrame, status_type: DataFrame, entity_type: DataFrame) -> DataFrame:
    """Encode labels and add ``reason``: why an event is rejected, NULL when accepted."""
    encoded = encode_labels(raw, action_type, status_type, entity_type)
    known = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct().withColumn("_known", F.lit(True))
    checked = encoded.join(known, "user_id", "left")
    reason = (
        F.when(F.col("event_time").isNull(), F.lit("missing_event_time"))
        .when(F.col("action_id").isNull(), F.lit("unknown_action"))
        .when(F.col("status_type_id").isNull(), F.lit("unknown_status"))
        .when(F.col("entity").isNotNull() & F.col("entity_type_id").isNull(), F.lit("unknown_entity"))
        .when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_user"))
    )
    return checked.withColumn("reason", reason).drop("_known")


def assign_ids(df: DataFrame, order: list[str], start: F.Column, time_col: str, out: str = "id") -> DataFrame:
    """Give rows consecutive ids from ``start`` in ``order``.

    The position of a row is the count of rows before it: a global scan chunked
    by minutes of ``time_col``, so no single task numbers the whole batch.
    """
    tagged = Q.with_chunk(df, time_col, minutes=1).withColumn("_one", F.lit(1))
    counted = Q.exclusive_sum(tagged, None, order, F.col("_one"), "_pos")
    return counted.withColumn(out, (start + F.col("_pos")).cast("long")).drop("_one", "_pos", Q.CHUNK)


def whole_second(ts: str) -> F.Column:
    """Timestamp cut to the whole second, without a time zone."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def anonymous_before_signup(raw: DataFrame) -> DataFrame:
    """Feed visitors who posted anonymously before their first successful registration.

    One aggregation per address: its first successful registration and its
    first successful anonymous message; a visitor is kept when the message came
    first. ``lead_seconds`` is the whole seconds between the two.
    """
    ok = F.col("status") == SUCCESS
    per_ip = unique_feed(raw, "ip", "user_id", "action", "status", "event_time").where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.min(F.when(ok & (F.col("action") == "registration"), F.col("event_time"))).alias("registered_time"),
        F.min(F.when(ok & (F.col("action") == "write_message") & F.col("user_id").isNull(), F.col("event_time"))).alias(
            "first_anonymous_post"
        ),
    )
    return per_ip.where(F.col("first_anonymous_post") < F.col("registered_time")).select(
        "ip",
        "registered_time",
        "first_anonymous_post",
        whole_seconds_between("first_anonymous_post", "registered_time").alias("lead_seconds"),
    )


def attribute_anonymous_events(raw: DataFrame) -> DataFrame:
    """The likely account behind each anonymous event: the one last seen before it at the same address, or else the first one after it.

    Events are ordered by time and ``event_seq``, and each address is scanned in hourly parts, so that a busy one
    is spread over many tasks. ``account_id`` and ``seen_time`` are NULL where no account was ever seen.
    """
    order = ["event_time", "event_seq"]
    events = Q.with_chunk(unique_feed(raw, "ip", "user_id", "event_time").where("ip IS NOT NULL"), "event_time")
    sighting = F.when(F.col("user_id").isNotNull(), F.struct("user_id", "event_time"))
    first = events.where("user_id IS NOT NULL").groupBy("ip").agg(F.min_by(F.struct("user_id", "event_time"), F.struct(*order)).alias("first"))
    scanned = Q.exclusive_last(events, "ip", order, sighting, "last").where("user_id IS NULL").join(first, "ip", "left")
    seen = F.coalesce("last", "first")
    return scanned.select("event_seq", seen["user_id"].alias("account_id"), seen["event_time"].alias("seen_time"))
