"""Structured Streaming jobs over the raw event feed.

The feed is read as a file stream. Each job keeps its progress in a checkpoint
under the shared folder, so a restart resumes where it stopped; results land in
sinks that make a replayed micro-batch harmless:

* aggregations run in ``update`` mode; every micro-batch appends its updated
  rows, tagged with the batch id, to a change table, and the current result is
  the latest row per key (a replayed batch writes identical rows);
* events that need whole-history logic (sessions) are first landed, filtered and
  deduplicated, by the exactly-once file sink, and finished in batch.

Rows received more than 24 hours after their event time are too late: they are
left out and written to a side table. Because rows arrive in received-time
order, every on-time row is within 24 hours of the newest event time seen, so a
25-hour watermark never drops one, while state for older days is released.
Redelivered copies are removed with ``dropDuplicatesWithinWatermark``.

Watermarks need zoned timestamps; jobs run with a UTC session, so the cast from
the feed's zone-free times keeps their wall-clock values.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.columns import day_of, hour_of
from agora.operators import sequence as Q
from agora.schema import SCHEMAS
from agora.session import child_folders, is_directory, local_path, path_exists, progress_path
from agora.sources.tables import table_path

LATE_AFTER_HOURS = 24
WATERMARK = "25 hours"
SESSION_GAP_MINUTES = 30
MERGE_AFTER = 50


def feed_source(root: str, name: str = "raw_events", spark: SparkSession | None = None) -> str:
    """Stream source for the feed: its folder, or a glob naming exactly the one file."""
    path = table_path(root, name)
    folder_like = is_directory(spark, path) if spark is not None else os.path.isdir(local_path(path))
    if folder_like:
        return path
    folder, file = path.rsplit("/", 1)
    return f"{folder}/[{file[0]}]{file[1:]}"


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["raw_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def too_late() -> F.Column:
    return F.col("received_time") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")


def on_time_events(stream: DataFrame) -> DataFrame:
    """Deduplicated on-time events with a zoned event-time column ``ts`` and a watermark."""
    timed = stream.where(F.col("event_time").isNotNull() & ~too_late())
    timed = timed.withColumn("ts", F.col("event_time").cast("timestamp")).withWatermark("ts", WATERMARK)
    return timed.dropDuplicatesWithinWatermark(["event_seq"])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_to_file(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Append the rows of the available feed to the Parquet folder ``path``, each exactly once."""
    _run(rows.writeStream.format("parquet").option("path", path), checkpoint)


def run_changes(aggregated: DataFrame, out: str) -> T.StructType:
    """Run an update-mode aggregation to the end of the available feed,
    appending each micro-batch's updated rows to ``out/changes``.

    Returns the schema of the aggregated rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/changes/batch={batch_id}/attempt={uuid.uuid4().hex}")

    _run(aggregated.writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")
    return aggregated.schema


def latest(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current result of a change table: the row of the latest batch per key.

    Once ``MERGE_AFTER`` batches have come since the last time, the result is stored under ``out/merged``; later
    calls read it and the batches after it, so their work does not grow with the age of the stream.
    """
    if not path_exists(spark, f"{out}/changes"):
        return spark.createDataFrame([], schema)
    newest = max(int(f.rsplit("=", 1)[1]) for f in child_folders(spark, f"{out}/changes"))
    merged, stored = _merged(spark, out)
    values, dated = [c for c in schema.names if c not in keys], T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(dated).parquet(f"{out}/changes").where(F.col("batch") > merged).select(*dated.names)
    if stored:
        rows = rows.unionByName(spark.read.schema(schema).parquet(stored).withColumn("batch", F.lit(merged)))
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    current = picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    if newest - merged < MERGE_AFTER:
        return current
    stored = f"{out}/merged/{newest}-{uuid.uuid4().hex}"
    current.write.parquet(stored)
    return spark.read.schema(schema).parquet(stored)


def _merged(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """The last batch in the newest completely stored result, and its folder; -1 and None before the first."""
    folders = child_folders(spark, f"{out}/merged") if path_exists(spark, f"{out}/merged") else []
    whole = [(int(f.rsplit("/", 1)[1].split("-")[0]), f) for f in folders if path_exists(spark, f"{f}/_SUCCESS")]
    return max(whole, default=(-1, None))


def write_late(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> None:
    """Land too-late feed rows in ``out/late`` (exactly once, by the file sink)."""
    late = read_feed(spark, source, max_files).where(F.col("event_time").isNotNull() & too_late())
    _run(late.writeStream.format("parquet").option("path", f"{out}/late"), f"{out}/late_checkpoint")


def daily_action_counts(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Running counts per event day, action and status; too-late rows go to a side table."""
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_daily_action_counts", source)
    events = on_time_events(read_feed(spark, source, max_files))
    counts = events.groupBy(day_of("event_time").alias("day"), "action", "status").agg(
        F.count(F.lit(1)).alias("events")
    )
    schema = run_changes(counts, out)
    write_late(spark, source, out, max_files)
    return latest(spark, out, ["day", "action", "status"], schema).select("day", "action", "status", "events")


def hourly_visitors(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Events and distinct visitor addresses per event hour.

    The stream keeps one count per (hour, address); the hourly totals are then
    a batch aggregation of that bounded state, so no set of addresses is ever
    held per hour.
    """
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_hourly_visitors", source)
    events = on_time_events(read_feed(spark, source, max_files))
    per_ip = events.groupBy(hour_of("event_time").alias("hour"), "ip").agg(F.count(F.lit(1)).alias("events"))
    state = latest(spark, out, ["hour", "ip"], run_changes(per_ip, out))
    return state.groupBy("hour").agg(
        F.sum("events").cast("long").alias("events"), F.count("ip").alias("visitors")
    )


def error_alerts(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                 max_files: int | None = None, min_events: int = 5, min_share: float = 0.5) -> DataFrame:
    """Ten-minute event-time windows in which an action failed at least half the time."""
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_error_alerts", source)
    events = on_time_events(read_feed(spark, source, max_files))
    windows = events.groupBy(F.window("ts", "10 minutes").alias("w"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "error").cast("long").alias("errors"),
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "action", "events", "errors")
    state = latest(spark, out, ["window_start", "action"], run_changes(windows, out))
    return state.where(
        (F.col("events") >= min_events) & (F.col("errors") >= F.col("events") * F.lit(min_share))
    ).withColumn("error_share", F.col("errors") / F.col("events"))


def first_visits(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Each visitor address once, at its first row by (received_time, event_seq)."""
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_first_visits", source)
    rows = read_feed(spark, source, max_files).where(F.col("ip").isNotNull())
    first = rows.groupBy("ip").agg(F.min(F.struct("received_time", "event_seq", "event_time")).alias("f"))
    return latest(spark, out, ["ip"], run_changes(first, out)).select(
        "ip", F.col("f.event_seq").alias("event_seq"), F.col("f.event_time").alias("event_time"),
        F.col("f.received_time").alias("received_time"),
    )


def login_state(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Each account's current logged-in state from recorded account changes."""
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_login_state", source)
    rows = read_feed(spark, source, max_files).where(
        F.col("user_id").isNotNull()
        & (F.col("status") == "success")
        & F.col("action").isin("registration", "login", "logout")
    )
    change = rows.select(
        "user_id", F.struct("event_time", "event_seq", (F.col("action") != "logout").alias("logged_in")).alias("c")
    )
    state = change.groupBy("user_id").agg(F.max("c").alias("c"))
    return latest(spark, out, ["user_id"], run_changes(state, out)).select(
        "user_id", F.col("c.logged_in").alias("logged_in"), F.col("c.event_time").alias("last_change_time")
    )


def land_events(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Land deduplicated on-time feed rows in ``out/events`` and return them."""
    events = on_time_events(read_feed(spark, source, max_files)).drop("ts")
    _run(events.writeStream.format("parquet").option("path", f"{out}/events"), f"{out}/events_checkpoint")
    write_late(spark, source, out, max_files)
    if not path_exists(spark, f"{out}/events"):
        return spark.createDataFrame([], SCHEMAS["raw_events"])
    return spark.read.schema(SCHEMAS["raw_events"]).parquet(f"{out}/events").distinct()


def session_windows(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                    max_files: int | None = None, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each account's events, split by ``gap_minutes`` of silence.

    The stream lands on-time, deduplicated rows; sessions are then cut with a
    time-chunked scan (previous event time per account), so a busy account is
    spread over many tasks.
    """
    source = source or feed_source(root, spark=spark)
    out = out or progress_path(spark, "streaming_session_windows", source)
    landed = land_events(spark, source, out, max_files)
    events = landed.where(F.col("user_id").isNotNull()).select("user_id", "event_seq", "event_time")
    events = Q.with_chunk(events, "event_time")
    order = ["event_time", "event_seq"]
    events = Q.previous_value(events, "user_id", order, "event_time", "_prev")
    starts = (
        F.col("_prev").isNull()
        | (F.col("event_time") >= F.col("_prev") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    ).cast("int")
    events = events.withColumn("_start", starts)
    events = Q.exclusive_sum(events, "user_id", order, F.col("_start"), "_before")
    sessions = events.withColumn("_session", F.col("_before") + F.col("_start"))
    return sessions.groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_session")


_ON_TIME = """
WITH r AS (SELECT DISTINCT * FROM raw_events
           WHERE event_time IS NOT NULL AND received_time <= event_time + INTERVAL 24 HOUR)
"""

DAILY_ACTION_COUNTS_SQL = _ON_TIME + """
SELECT CAST(event_time AS DATE) AS day, action, status, COUNT(*) AS events FROM r GROUP BY 1, 2, 3
"""

HOURLY_VISITORS_SQL = _ON_TIME + """
SELECT date_trunc('hour', event_time) AS hour, COUNT(*) AS events, COUNT(DISTINCT ip) AS visitors FROM r GROUP BY 1
"""

ERROR_ALERTS_SQL = _ON_TIME + """
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, action, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE status = 'error') AS errors,
       COUNT(*) FILTER (WHERE status = 'error') / COUNT(*) AS error_share
FROM r GROUP BY 1, 2 HAVING COUNT(*) >= 5 AND COUNT(*) FILTER (WHERE status = 'error') * 2 >= COUNT(*)
"""

FIRST_VISITS_SQL = """
SELECT ip, arg_min(event_seq, (received_time, event_seq)) AS event_seq,
       arg_min(event_time, (received_time, event_seq)) AS event_time, MIN(received_time) AS received_time
FROM raw_events WHERE ip IS NOT NULL GROUP BY ip
"""

LOGIN_STATE_SQL = """
SELECT user_id, arg_max(action <> 'logout', (event_time, event_seq)) AS logged_in,
       arg_max(event_time, (event_time, event_seq)) AS last_change_time
FROM (SELECT DISTINCT * FROM raw_events) WHERE user_id IS NOT NULL AND status = 'success'
  AND action IN ('registration', 'login', 'logout')
GROUP BY user_id
"""

SESSION_WINDOWS_SQL = _ON_TIME + """,
e AS (SELECT user_id, event_time, event_seq,
             LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_seq) AS prev FROM r WHERE user_id IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR event_time >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY event_time, event_seq) AS k FROM e)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS events
FROM s GROUP BY user_id, k
"""
