"""Loading the raw feed into the forum tables.

A load is two steps, so a rerun after a stop never appends an event twice:

1. **Plan.** Feed events not yet in the load ledger are deduplicated,
   validated, given new log ids and written to the ledger as one batch, in a
   single write (accepted and rejected events alike).
2. **Commit.** Every ledger batch without a commit record is appended to the
   log (partitioned by day), the new accounts, topics, messages and payloads,
   and the quarantine, skipping rows a stopped earlier commit already wrote.
   A commit record then closes the batch.

A stop during step 1 leaves no ledger rows (a failed write job commits no
files); a stop during step 2 is finished by the next run.

What a load reads doesn't grow with the number of loads before it. The ledger is
stored by the day of the event, and since a redelivered event is an exact copy, only
the days that the feed names are looked up. Commit records carry the highest ids given,
and only batches that an earlier run left open are compared with the tables' rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora import schema as S
from agora.operators import feed as FD
from agora.operators.logs import SUCCESS
from agora.session import child_files, is_directory, path_exists
from agora.sources.tables import append_rows, read_table, table_path

log = logging.getLogger(__name__)

LEDGER = "load_ledger"
COMMITS = "load_commits"
QUARANTINE = "quarantine"
REPORTS = "load_reports"

LEDGER_DAY = "event_day"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
COMMIT_SCHEMA = "batch string, last_id long, last_user_id long"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action_id", T.IntegerType()),
        T.StructField("entity_type_id", T.IntegerType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("status_type_id", T.IntegerType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("new_user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("topic_id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_time", T.TimestampNTZType()),
    ]
)

OUTPUT_COLUMNS = ["id", "user_id", "action_id", "entity_type_id", "entity_id", "status_type_id", "time", "event_seq"]


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_ledger(spark: SparkSession, target: str, days: list[str | None] | None = None) -> DataFrame:
    """The events that loads have planned: all of them, or those of some ``days`` (None: events without a time)."""
    path = table_path(target, LEDGER)
    folders = [path] if days is None else [f"{path}/{LEDGER_DAY}={day or NO_DAY}" for day in days]
    stored = [folder for folder in folders if path_exists(spark, folder)]
    if not stored:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).option("basePath", path).parquet(*stored).select(*LEDGER_SCHEMA.fieldNames())


def write_plan(planned: DataFrame, target: str) -> None:
    """Add planned events to the ledger, each under its day."""
    rows = planned.withColumn(LEDGER_DAY, F.to_date("event_time")).hint("rebalance", LEDGER_DAY)
    rows.write.mode("append").partitionBy(LEDGER_DAY).parquet(table_path(target, LEDGER))


def event_days(raw: DataFrame) -> list[str | None]:
    """The calendar days of a feed's events, as the ledger's folders name them."""
    return [row.day for row in raw.select(F.to_date("event_time").cast("string").alias("day")).distinct().collect()]


def last_ids(spark: SparkSession, target: str) -> tuple[int, int]:
    """The highest log id and account id that committed loads have given, 0 if none."""
    commits = _read_or_empty(spark, table_path(target, COMMITS), COMMIT_SCHEMA)
    return tuple(commits.agg(*[F.coalesce(F.max(c), F.lit(0)) for c in ("last_id", "last_user_id")]).first())


def _next_id(frames: list[DataFrame], last: int) -> F.Column:
    """One more than the largest of ``last`` and the values of one-column frames, as a scalar subquery."""
    if not frames:
        return F.lit(last + 1)
    stacked = reduce(lambda a, b: a.unionByName(b), [f.toDF("v") for f in frames])
    return stacked.agg((F.greatest(F.max("v"), F.lit(last)) + 1).cast("long")).scalar()


def plan_batch(
    spark: SparkSession,
    raw: DataFrame,
    tables: dict[str, DataFrame],
    ledger: DataFrame,
    batch: str,
    order: list[str],
    id_tables: tuple[str, ...] = ("logs", "topics", "messages"),
    link_new_entities: bool = True,
    last: tuple[int, int] | None = None,
) -> DataFrame:
    """Ledger rows for feed events not yet planned: ids, encoded labels, reasons.

    ``order`` fixes the numbering of new log ids, for example
    ``["event_time", "event_seq"]``; numbering starts above the largest id of
    ``id_tables`` and of the ledger. ``last`` names the highest log id and account id
    that loads gave, if known; ``ledger`` then only needs the days of ``raw``. With ``link_new_entities`` a successful
    create_topic or write_message links to its own new id, which becomes the
    new topic or message id, and a successful registration without an account gets a
    new one, numbered above every account that any table names, deleted ones
    included. Actors must be stored accounts: accounts that the feed
    itself creates don't count, so the result doesn't depend on how it is cut.
    """
    fresh = raw.distinct().join(ledger.select("event_seq"), "event_seq", "left_anti")
    checked = FD.validate(fresh, tables["users"], tables["action_type"], tables["status_type"], tables["entity_type"])
    given = [ledger.select("id"), ledger.select("new_user_id")] if last is None else []
    last_id, last_user_id = last or (0, 0)
    start = _next_id([tables[t].select("id") for t in id_tables] + given[:1], last_id)
    accepted = FD.assign_ids(checked.where(F.col("reason").isNull()), order, start, order[0])
    rejected = checked.where(F.col("reason").isNotNull()).withColumn("id", F.lit(None).cast("long"))
    rows = accepted.unionByName(rejected)
    ok = F.col("reason").isNull() & (F.col("status") == SUCCESS)
    entity_id = (
        F.when(F.col("action") == "delete_topic", F.col("entity_id"))
        .when(ok & F.col("action").isin("create_topic", "write_message"), F.col("id"))
        .otherwise(F.col("entity_id"))
    )
    rows = rows.withColumn("time", FD.whole_second("event_time")).withColumn("batch", F.lit(batch))
    if link_new_entities:
        registering = ok & (F.col("action") == "registration") & F.col("user_id").isNull()
        accounts = [tables["users"].select("id"), *given[1:]]
        accounts += [tables[name].select("user_id") for name in ("logs", "topics", "messages")]
        newcomers = FD.assign_ids(
            rows.where(registering).select("event_seq", *[c for c in order if c != "event_seq"]),
            order, _next_id(accounts, last_user_id), order[0], out="new_user_id",
        ).select("event_seq", "new_user_id")
        rows = rows.withColumn("entity_id", entity_id).join(newcomers, "event_seq", "left")
        rows = rows.withColumn("user_id", F.coalesce("user_id", "new_user_id"))
    else:
        rows = rows.withColumn("new_user_id", F.lit(None).cast("long"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def _append_missing(spark: SparkSession, target: str, name: str, rows: DataFrame, key: str) -> None:
    """Append those of ``rows`` to table ``name`` at ``target`` whose key it doesn't hold yet."""
    if path_exists(spark, table_path(target, name)):
        low = rows.agg(F.min(key)).scalar()
        rows = rows.join(read_table(spark, target, name).where(F.col(key) >= low).select(key), key, "left_anti")
    append_rows(rows, target, name)


def check_target(spark: SparkSession, target: str, names: tuple[str, ...] = S.FACT_TABLES) -> None:
    """Fail unless every table that ``target`` already has is a folder, to which rows can be appended,
    and its ledger is stored by day: other rows would be overlooked, and their events loaded twice."""
    for name in names:
        path = table_path(target, name)
        if path_exists(spark, path) and not is_directory(spark, path):
            raise ValueError(f"{path} is a single file; load into tables stored as folders")
    ledger = table_path(target, LEDGER)
    if path_exists(spark, ledger) and any(file.endswith(".parquet") for file in child_files(spark, ledger)):
        raise ValueError(f"{ledger} is not stored by day; write its rows to a new ledger with write_plan")


def commit_pending(spark: SparkSession, target: str, names: tuple[str, ...] = S.FACT_TABLES) -> None:
    """Finish what earlier runs left open: append every uncommitted ledger batch to the tables
    ``names``, without the rows that they already hold, and record the commits."""
    commits = _read_or_empty(spark, table_path(target, COMMITS), COMMIT_SCHEMA)
    _commit(spark, target, read_ledger(spark, target).join(commits, "batch", "left_anti"), names, started=True)


def commit_batch(
    spark: SparkSession, target: str, batch: str, days: list[str | None], names: tuple[str, ...] = S.FACT_TABLES
) -> int:
    """Append a batch that this run has just planned, with events of ``days``; returns its number of log rows."""
    return _commit(spark, target, read_ledger(spark, target, days).where(F.col("batch") == batch), names, started=False)


def _commit(spark: SparkSession, target: str, pending: DataFrame, names: tuple[str, ...], started: bool) -> int:
    """Append ``pending`` ledger rows to the tables. If an earlier run may have ``started``
    to, the rows it wrote are skipped. Returns the number of accepted events."""
    pending = pending.cache()
    ok, accepted = F.col("status") == SUCCESS, F.col("reason").isNull()
    created = accepted & ok & (F.col("action") == "create_topic")
    written = accepted & ok & (F.col("action") == "write_message") & F.col("topic_id").isNotNull()
    new_time = F.col("time").alias("created_time")
    # Each table's rows: which events give one, its columns, and the column that tells rows apart.
    parts = {
        "logs": (accepted, S.SCHEMAS["logs"].fieldNames(), "id"),
        "users": (accepted & F.col("new_user_id").isNotNull(), [F.col("new_user_id").alias("id"), "name"], "id"),
        "topics": (created, ["id", "user_id", "title", new_time], "id"),
        "messages": (written, ["id", "user_id", "topic_id", "content", new_time], "id"),
        "payloads": (
            accepted & F.col("action").isin("registration", "create_topic", "write_message"),
            [F.col("id").alias("log_id"), "name", "title", "topic_id", "content"], "log_id",
        ),
    }
    # Every count of each batch in one pass.
    by_batch = pending.groupBy("batch").agg(
        *[F.count_if(rows).alias(name) for name, (rows, _, _) in parts.items()],
        F.count_if(~accepted).alias(QUARANTINE),
        F.count_if(accepted & ok & (F.col("action") == "registration")).alias("registrations"),
        F.max("id").alias("last_id"),
        F.max("new_user_id").alias("last_user_id"),
    ).collect()
    for name in names:
        rows, columns, key = parts[name]
        if any(row[name] for row in by_batch):
            table = pending.where(rows).select(*columns)
            if started:
                _append_missing(spark, target, name, table, key)
            else:
                append_rows(table, target, name)
    if any(row[QUARANTINE] for row in by_batch):
        rejected, path = pending.where(~accepted), table_path(target, QUARANTINE)
        if started and path_exists(spark, path):
            rejected = rejected.join(spark.read.parquet(path).select("event_seq"), "event_seq", "left_anti")
        rejected.write.mode("append").parquet(path)
    if by_batch:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        commits = [(row["batch"], row["last_id"], row["last_user_id"]) for row in by_batch]
        reports = [(row["batch"], now, row["logs"], row["registrations"]) for row in by_batch]
        report_schema = "batch string, committed_at timestamp_ntz, rows_appended long, successful_registrations long"
        for name, rows, schema in ((COMMITS, commits, COMMIT_SCHEMA), (REPORTS, reports, report_schema)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table_path(target, name))
        log.info("load committed %s", [row.asDict() for row in by_batch])
    pending.unpersist()
    return sum(row["logs"] for row in by_batch)


def load_event_batch(
    spark: SparkSession, root: str, target: str | None = None, raw: DataFrame | None = None
) -> DataFrame:
    """Load the raw feed under ``root`` into the tables at ``target`` (default ``root``).

    Returns one row per accepted feed event with its new log id.
    """
    target = target or root
    check_target(spark, target)
    raw = raw if raw is not None else read_table(spark, root, "raw_events")
    tables = {n: read_table(spark, root, n) for n in ("logs", "users", "topics", "messages", *S.LOOKUP_TABLES)}
    commit_pending(spark, target)
    days, batch = event_days(raw), dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    known = read_ledger(spark, target, days)
    write_plan(plan_batch(spark, raw, tables, known, batch, ["event_time", "event_seq"], last=last_ids(spark, target)), target)
    commit_batch(spark, target, batch, days)
    done = read_ledger(spark, target, days).where(F.col("reason").isNull())
    return done.join(raw.select("event_seq").distinct(), "event_seq", "left_semi").select(*OUTPUT_COLUMNS)


def load_summary(logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Rows of a loaded batch and its successful registrations."""
    acts = action_type.where(F.col("title") == "registration").select(F.col("id").alias("action_id"), F.lit(True).alias("_reg"))
    stats = status_type.where(F.col("name") == SUCCESS).select(F.col("id").alias("status_type_id"), F.lit(True).alias("_ok"))
    flagged = logs.join(acts, "action_id", "left").join(stats, "status_type_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_appended"),
        F.count_if(F.coalesce(F.col("_reg") & F.col("_ok"), F.lit(False))).cast("long").alias("successful_registrations"),
    )


def incremental_log_load(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the raw feed into the log at ``target``, exactly once across restarts.

    Each micro-batch is planned into the ledger (ids in order of received time,
    then ``event_seq``; the first delivery of an event counts) and committed.
    The stream checkpoint and the ledger together make a replayed micro-batch
    a no-op. Returns one row per accepted event of the whole feed.
    """
    from agora.streaming.feed_streams import feed_source, read_feed

    target = target or root
    check_target(spark, target, ("logs",))
    tables = {n: read_table(spark, root, n) for n in ("logs", "users", "topics", "messages", *S.LOOKUP_TABLES)}

    commit_pending(spark, target, ("logs",))
    stored = tables["logs"].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    last_id, run = max(stored, last_ids(spark, target)[0]), uuid.uuid4().hex

    def load(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_id
        # A restart may repeat a micro-batch's number, so the run is part of its name.
        days, batch = event_days(batch_df), f"stream-{batch_id:012d}-{run}"
        planned = plan_batch(
            spark, batch_df, tables, read_ledger(spark, target, days), batch, ["received_time", "event_seq"],
            id_tables=(), link_new_entities=False, last=(last_id, 0),
        )
        write_plan(planned, target)
        last_id += commit_batch(spark, target, batch, days, ("logs",))

    stream = read_feed(spark, source or feed_source(root, spark=spark), max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint or f"{target}/_load_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ledger(spark, target).where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)
