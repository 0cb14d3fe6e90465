"""Account and forum activity analytics over the log.

Distinct counts are computed as a distinct of (group, user) pairs followed by a
count, so each step is a plain aggregation whose partial (map-side) phase
collapses a hot account's rows before any shuffle. Counts that need each event
once first reduce the log to one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import day_of, hour_of, parse_date, ratio, week_of, whole_seconds_between
from agora.operators import sequence as Q
from agora.operators.logs import ERROR, in_period, is_success, succeeded, unique_events, with_action, with_labels


def labelled_events(logs: DataFrame, action_type: DataFrame, status_type: DataFrame | None = None, how="left"):
    """One row per log id with its account, action and status labels, and time."""
    events = unique_events(logs, "user_id", "action_id", "status_type_id", "time")
    return with_labels(events, action_type, status_type, how=how)


def daily_active_users(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Distinct accounts with any row, and with a successful message, per day.

    Repeated rows cannot change a distinct count, so no per-id pass is needed.
    """
    rows = with_labels(logs.select("user_id", "action_id", "status_type_id", "time"), action_type, status_type)
    days = rows.select(day_of("time").alias("day")).distinct()
    pairs = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy(day_of("time").alias("day"), "user_id")
        .agg(F.max(succeeded("write_message").cast("int")).alias("posted"))
    )
    counts = pairs.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("posted").cast("long").alias("posting_users")
    )
    return days.join(counts, "day", "left").select(
        "day",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        F.coalesce("posting_users", F.lit(0)).cast("long").alias("posting_users"),
    )


def rolling_active_users(logs: DataFrame, windows: tuple[int, int] = (7, 30)) -> DataFrame:
    """Distinct accounts over the trailing 7 and 30 days of each active day.

    Each account's distinct active days are turned into non-overlapping
    intervals of days whose trailing window contains it (from an active day up
    to the window length, or to the day before its next active day). A count
    of accounts is then +1 where an interval starts and -1 after it ends,
    summed per day and accumulated over the calendar, so the work is one row
    per account-day, whatever the window length. The per-account window sees
    at most one row per calendar day, even for the busiest account.
    """
    short, long_ = windows
    pairs = logs.select("user_id", day_of("time").alias("day")).distinct()
    days = pairs.select("day").distinct()
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = pairs.where(F.col("user_id").isNotNull()).withColumn("_next", nxt)

    def end(width: int) -> F.Column:
        last = F.date_add("day", width - 1)
        return F.date_add(F.least(last, F.coalesce(F.date_sub("_next", 1), last)), 1)

    changes = F.array(
        F.struct(F.col("day").alias("day"), F.lit(1).alias("d7"), F.lit(1).alias("d30")),
        F.struct(end(short).alias("day"), F.lit(-1).alias("d7"), F.lit(0).alias("d30")),
        F.struct(end(long_).alias("day"), F.lit(0).alias("d7"), F.lit(-1).alias("d30")),
    )
    per_day = (
        spans.select(F.explode(changes).alias("c"))
        .groupBy(F.col("c.day").alias("day"))
        .agg(F.sum("c.d7").alias("users_7d"), F.sum("c.d30").alias("users_30d"))
    )
    spine = days.select("day", F.lit(0).alias("users_7d"), F.lit(0).alias("users_30d"))
    filled = per_day.unionByName(spine).groupBy("day").agg(
        F.sum("users_7d").alias("users_7d"), F.sum("users_30d").alias("users_30d")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select(
        "day",
        F.sum("users_7d").over(running).cast("long").alias("users_7d"),
        F.sum("users_30d").over(running).cast("long").alias("users_30d"),
    )
    return totals.join(days, "day", "left_semi")


def signup_retention(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, weeks: int = 8) -> DataFrame:
    """Weekly retention by registration cohort, for offsets 0 to ``weeks``.

    The log is read once and reduced to one row per (account, week); cohorts,
    activity and the log's last day all come from that. Offsets whose week
    starts after the log's last day are left out.
    """
    rows = with_labels(logs.select("user_id", "action_id", "status_type_id", "time"), action_type, status_type)
    weekly = rows.groupBy("user_id", week_of("time").alias("week")).agg(
        F.max(succeeded("registration").cast("int")).alias("_reg"), F.max(day_of("time")).alias("_last")
    )
    last_day = weekly.agg(F.max("_last")).scalar()
    user_weeks = weekly.where(F.col("user_id").isNotNull())
    cohorts = user_weeks.where(F.col("_reg") == 1).groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (
        user_weeks.select("user_id", "week")
        .join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .where(F.col("week_offset").between(0, weeks))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week_offset")
    ).where(F.date_add("cohort_week", F.col("week_offset") * 7) <= last_day)
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        F.col("week_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
    )


def profile_aggregates() -> list[F.Column]:
    """Aggregates of an account's profile over its labelled events."""

    def n(title: str) -> F.Column:
        return F.count_if(succeeded(title)).cast("long")

    return [
        F.count(F.lit(1)).alias("events"),
        n("write_message").alias("messages"),
        n("create_topic").alias("topics_created"),
        n("delete_topic").alias("topics_deleted"),
        n("login").alias("logins"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count_distinct(day_of("time")).alias("active_days"),
    ]


def user_activity_profile(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Per account: events, successful posts, topics and logins, first and last seen, active days."""
    events = labelled_events(logs, action_type, status_type).where(F.col("user_id").isNotNull())
    return events.groupBy("user_id").agg(*profile_aggregates())


def top_posters(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most successful messages, ties by smaller id.

    The top-k is taken per partition before the merge, so only ``k`` rows per
    task reach the final step.
    """
    events = unique_events(with_action(logs, action_type, status_type, "write_message"), "user_id")
    counts = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    top = counts.orderBy(F.desc("messages"), F.asc("user_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("user_id"))).cast("int").alias("rank"),
        "user_id",
        "messages",
    )


def hourly_activity_profile(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Rows and success share per hour of day and action; unknown actions left out."""
    events = labelled_events(logs, action_type, status_type).where(F.col("action").isNotNull())
    return events.groupBy(F.hour("time").alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        ratio(F.count_if(is_success()), F.count(F.lit(1))).alias("success_share"),
    )


def error_rate_daily(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Per day and action: rows, errors and the error rate."""
    events = with_labels(
        unique_events(logs, "user_id", "action_id", "status_type_id", "time"), action_type, how="inner"
    )
    events = with_labels(events, status_type=status_type)
    return events.groupBy(day_of("time").alias("day"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == ERROR).cast("long").alias("errors"),
        ratio(F.count_if(F.col("status") == ERROR), F.count(F.lit(1))).alias("error_rate"),
    )


def error_bursts(
    logs: DataFrame, action_type: DataFrame, status_type: DataFrame, min_events: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Clock hours in which an action failed at least ``min_share`` of ``min_events`` or more rows."""
    events = labelled_events(logs, action_type, status_type).where(F.col("action").isNotNull())
    counts = events.groupBy(hour_of("time").alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == ERROR).cast("long").alias("errors"),
    )
    return counts.where(
        (F.col("events") >= min_events) & (F.col("errors") >= F.col("events") * F.lit(min_share))
    ).withColumn("error_share", ratio("errors", "events"))


def gap_days(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Calendar days of ``[start, end]`` on which the log recorded nothing."""
    lo, hi = parse_date(start), parse_date(end)
    seen = in_period(logs, lo, hi).select(day_of("time").alias("day")).distinct()
    if hi < lo:
        return seen.where(F.lit(False))
    calendar = seen.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")
    )
    return calendar.join(seen, "day", "left_anti")


def first_post_delay(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Time from each account's first successful registration to its first later message.

    Posts are reduced to the earliest per account and hour before they meet the
    registrations; single posts are compared only within the registration's hour.
    """
    rows = logs.where(F.col("user_id").isNotNull()).select("user_id", "action_id", "status_type_id", "time")
    registered = (
        with_action(rows, action_type, status_type, "registration").groupBy("user_id").agg(F.min("time").alias("registered_time"))
    )
    posts = with_action(rows, action_type, status_type, "write_message").select(
        "user_id", F.col("time").alias("post_time"), hour_of("time").alias("hour")
    )
    hourly = posts.groupBy("user_id", "hour").agg(F.min("post_time").alias("post_time"))
    later = hourly.join(registered, "user_id").where(F.col("hour") > hour_of("registered_time"))
    signup = registered.withColumn("hour", hour_of("registered_time"))
    same_hour = posts.join(signup, ["user_id", "hour"]).where(F.col("post_time") >= F.col("registered_time"))
    first = (
        later.select("user_id", "post_time")
        .unionByName(same_hour.select("user_id", "post_time"))
        .groupBy("user_id")
        .agg(F.min("post_time").alias("first_post_time"))
    )
    return registered.join(first, "user_id", "left").select(
        "user_id",
        "registered_time",
        "first_post_time",
        whole_seconds_between("registered_time", "first_post_time").alias("delay_seconds"),
    )


def dormant_accounts(users: DataFrame, logs: DataFrame, days: int = 30) -> DataFrame:
    """Accounts whose latest log row is older than the log's last ``days`` days, or absent."""
    last_time = logs.select(F.max("time")).scalar()
    seen = logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("time").alias("last_seen"))
    accounts = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    joined = accounts.join(seen, "user_id", "left")
    cutoff = last_time - F.expr(f"INTERVAL {int(days)} DAYS")
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select("user_id", "last_seen")


def action_transitions(logs: DataFrame, action_type: DataFrame) -> DataFrame:
    """How often each action follows another in the same account's rows.

    Rows of unknown actions are dropped first, so their neighbours join up.
    The previous action comes from a time-chunked scan, so a hot account is
    spread over many tasks.
    """
    events = with_labels(unique_events(logs, "user_id", "action_id", "time"), action_type, how="inner")
    events = Q.with_chunk(events.where(F.col("user_id").isNotNull()))
    events = Q.previous_value(events, "user_id", ["time", "id"], "action", "from_action")
    return (
        events.where(F.col("from_action").isNotNull())
        .groupBy("from_action", F.col("action").alias("to_action"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def daily_action_coverage(logs: DataFrame, action_type: DataFrame, minimum: int = 5) -> DataFrame:
    """Every action on every active day with its row count, zeros included.

    ``below_minimum`` flags counts under ``minimum``; ``first_visit`` is exempt.
    The lookup is gathered into one array, as a subquery, and expanded per day.
    """
    events = unique_events(logs, "action_id", "time")
    days = events.select(day_of("time").alias("day")).distinct()
    counts = events.groupBy(day_of("time").alias("day"), "action_id").agg(F.count(F.lit(1)).alias("events"))
    catalogue = action_type.agg(F.collect_list(F.struct("id", "title"))).scalar()
    grid = days.select("day", F.explode(catalogue).alias("a")).select(
        "day", F.col("a.id").alias("action_id"), F.col("a.title").alias("action")
    )
    joined = grid.join(counts, ["day", "action_id"], "left")
    events_col = F.coalesce("events", F.lit(0)).cast("long")
    return joined.select(
        "day",
        "action",
        events_col.alias("events"),
        ((events_col < minimum) & (F.col("action") != "first_visit")).alias("below_minimum"),
    )


__all__ = [
    "action_transitions",
    "daily_action_coverage",
    "daily_active_users",
    "dormant_accounts",
    "error_bursts",
    "error_rate_daily",
    "first_post_delay",
    "gap_days",
    "hourly_activity_profile",
    "rolling_active_users",
    "signup_retention",
    "top_posters",
    "user_activity_profile",
]


def account_lifecycle(users: DataFrame, logs: DataFrame, action_type: DataFrame, status_type: DataFrame,
                      dormant_days: int = 30) -> DataFrame:
    """Each account's life in one row: registration, first post, last activity,
    whether it is dormant and whether it still exists.

    Accounts come from the users table and from the log, so deleted accounts
    that still appear in the log are kept (``in_users`` false). One
    aggregation per account over the log, joined to the accounts; the log's
    last time is a scalar subquery.
    """
    events = labelled_events(logs, action_type, status_type).where(F.col("user_id").isNotNull())
    per_user = events.groupBy("user_id").agg(
        F.min(F.when(succeeded("registration"), F.col("time"))).alias("registered_time"),
        F.min(F.when(succeeded("write_message"), F.col("time"))).alias("first_post_time"),
        F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    accounts = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct().withColumn(
        "in_users", F.lit(True)
    )
    cutoff = logs.select(F.max("time")).scalar() - F.expr(f"INTERVAL {int(dormant_days)} DAYS")
    joined = accounts.join(per_user, "user_id", "full")
    return joined.select(
        "user_id",
        "registered_time",
        "first_post_time",
        "last_seen",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        (F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).alias("dormant"),
        F.coalesce("in_users", F.lit(False)).alias("in_users"),
    )


def login_failure_streaks(logs: DataFrame, action_type: DataFrame, status_type: DataFrame, min_failures: int = 3) -> DataFrame:
    """Runs of ``min_failures`` or more consecutive failed logins of one account.

    Among an account's login rows in (time, id) order, a run is cut by every
    successful login. The run number of a row is the count of successful logins
    before it, a time-chunked scan, so a bot hammering the login is spread over
    many tasks.
    """
    logins = with_action(logs, action_type, status_type, "login", status=None).where(F.col("user_id").isNotNull())
    rows = labelled_events(logins, action_type, status_type)
    rows = Q.with_chunk(rows.withColumn("_ok", is_success().cast("int")))
    rows = Q.exclusive_sum(rows, "user_id", ["time", "id"], F.col("_ok"), "_run").drop(Q.CHUNK)
    runs = rows.where(F.col("_ok") == 0).groupBy("user_id", "_run").agg(
        F.min("time").alias("streak_start"), F.max("time").alias("streak_end"), F.count(F.lit(1)).alias("failures")
    )
    return runs.where(F.col("failures") >= min_failures).select("user_id", "streak_start", "streak_end", "failures")
