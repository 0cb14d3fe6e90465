"""The schema's key, column and reference rules as set-based checks, and deletes
that keep the references intact.

A check returns the offending rows; a delete returns the new tables. Each check
scans a table once; reference checks first reduce the child to its distinct
key values, so a heavily referenced parent (such as a bot account) never
becomes one hot join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora import schema as S
from agora.functions.columns import char_length, utf8_bytes, whole_seconds_between
from agora.functions.text import fold_key
from agora.operators import sequence as Q
from agora.operators.logs import ntz_literal, succeeded, unique_events, with_action, with_labels


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by more than one row; NULLs never match."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
        )
    )


def duplicate_labels(df: DataFrame, table: str, column: str, key: str = "id") -> DataFrame:
    """Groups of labels equal ignoring case and accents held by more than one row.

    ``key_value`` is the stored label of the group's row with the lowest ``key``.
    """
    return (
        df.where(F.col(column).isNotNull())
        .withColumn("_fold", fold_key(column))
        .groupBy("_fold")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(F.struct(F.col(key).alias("k"), F.col(column).alias("v"))).alias("_first"),
        )
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_first.v").alias("key_value"),
            "occurrences",
        )
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys of every table and repeated unique labels."""
    frames = [duplicate_keys(tables[t], t, S.PRIMARY_KEY[t]) for t in S.FORUM_TABLES]
    frames += [duplicate_labels(tables[t], t, c) for t, c in S.UNIQUE_LABELS.items()]
    return _union(frames)


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """NULLs in required columns and over-long strings, one row per broken rule.

    Every rule is an element of one array per row; the failed ones are exploded
    and identical results collapse.
    """
    rules = []
    for column in S.REQUIRED.get(table, []):
        rules.append(F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("c"), F.lit("null").alias("r"))))
    for column in S.CHAR_LIMITS.get(table, []):
        rules.append(
            F.when(char_length(column) > S.MAX_CHARS, F.struct(F.lit(column).alias("c"), F.lit("too_long").alias("r")))
        )
    for column in S.BYTE_LIMITS.get(table, []):
        rules.append(
            F.when(utf8_bytes(column) > S.MAX_TEXT_BYTES, F.struct(F.lit(column).alias("c"), F.lit("too_long").alias("r")))
        )
    key = S.PRIMARY_KEY[table]
    failed = df.select(F.col(key).cast("long").alias("row_id"), F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("_f"))
    return failed.select(
        F.lit(table).alias("table_name"), "row_id", F.col("_f.c").alias("column_name"), F.col("_f.r").alias("rule")
    ).distinct()


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Column rule violations of every table."""
    return _union([column_violations(tables[t], t) for t in S.FORUM_TABLES])


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row.

    The child's distinct values are anti-joined with the parent first; only the
    missing values are then joined back to find the rows.
    """
    key = S.PRIMARY_KEY[child_table]
    values = child.where(F.col(column).isNotNull()).select(column).distinct()
    missing = values.join(
        parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()), column, "left_anti"
    )
    rows = child.join(missing, column, "left_semi")
    return rows.select(
        F.lit(f"{child_table}.{column}").alias("reference"),
        F.col(key).cast("long").alias("row_id"),
        F.col(column).cast("long").alias("missing_value"),
    ).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphaned references for all seven foreign keys of the schema.

    Copies of child rows are removed once per table. The anti-join with the parent
    comes last, so a value that very many rows share can be split over tasks.
    """
    frames = []
    for child in dict.fromkeys(c for c, *_ in S.FOREIGN_KEYS):
        keys = [(col, parent, pc) for c, col, parent, pc, _ in S.FOREIGN_KEYS if c == child]
        rows = tables[child].select(F.col(S.PRIMARY_KEY[child]).cast("long").alias("row_id"), *[col for col, *_ in keys]).distinct()
        for col, parent, parent_column in keys:
            known = tables[parent].select(F.col(parent_column).cast("long").alias("missing_value"))
            values = rows.select(
                F.lit(f"{child}.{col}").alias("reference"), "row_id", F.col(col).cast("long").alias("missing_value")
            ).where(F.col("missing_value").isNotNull())
            frames.append(values.join(known, "missing_value", "left_anti").select("reference", "row_id", "missing_value"))
    return _union(frames)


RULES = ("duplicate_key", "duplicate_label", "null_required", "too_long", "orphan_reference")


def integrity_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule, zeros included, for a health dashboard."""
    key_groups = _union([duplicate_keys(tables[t], t, S.PRIMARY_KEY[t]) for t in S.FORUM_TABLES]).select(
        "table_name", F.lit("duplicate_key").alias("rule")
    )
    label_groups = _union(
        [duplicate_labels(tables[t].distinct(), t, c) for t, c in S.UNIQUE_LABELS.items()]
    ).select("table_name", F.lit("duplicate_label").alias("rule"))
    columns = check_columns(tables).select(
        "table_name", F.when(F.col("rule") == "null", "null_required").otherwise("too_long").alias("rule")
    )
    refs = (
        check_foreign_keys(tables)
        .select(F.split("reference", r"\.").getItem(0).alias("table_name"), "row_id")
        .distinct()
        .select("table_name", F.lit("orphan_reference").alias("rule"))
    )
    found = _union([key_groups, label_groups, columns, refs]).withColumn("n", F.lit(1))
    grid = spark.createDataFrame(
        [(t, r, 0) for t in S.FORUM_TABLES for r in RULES],
        T.StructType(
            [T.StructField("table_name", T.StringType()), T.StructField("rule", T.StringType()), T.StructField("n", T.IntegerType())]
        ),
    )
    return (
        found.unionByName(grid)
        .groupBy("table_name", "rule")
        .agg(F.sum("n").cast("long").alias("violations"))
    )


def delete_topics(topics: DataFrame, messages: DataFrame, ids: DataFrame) -> dict[str, DataFrame]:
    """Delete topics by id with all their messages; the log keeps its rows."""
    gone = ids.select(F.col(ids.columns[0]).alias("_gone")).where(F.col("_gone").isNotNull()).distinct()
    new_topics = topics.join(gone, topics["id"] == gone["_gone"], "left_anti")
    new_messages = messages.join(gone, messages["topic_id"] == gone["_gone"], "left_anti")
    return {"topics": new_topics, "messages": new_messages}


def delete_blockers(topics: DataFrame, messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Candidate accounts that topics or messages still refer to, with the count per child table."""
    cand = ids.select(F.col(ids.columns[0]).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    frames = []
    for name, child in (("topics", topics), ("messages", messages)):
        counts = child.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("child_rows"))
        frames.append(
            counts.join(cand, "user_id", "left_semi").select(
                F.col("user_id").alias("parent_id"), F.lit(name).alias("child_table"), "child_rows"
            )
        )
    return _union(frames)


def delete_users(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """Delete accounts: first their topics (with those topics' messages) and
    their messages, then the accounts; their log rows become anonymous."""
    cand = ids.select(F.col(ids.columns[0]).alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    topics, messages, users, logs = tables["topics"], tables["messages"], tables["users"], tables["logs"]
    owned = topics.join(cand, topics["user_id"] == cand["_uid"], "left_semi").select("id")
    cascaded = delete_topics(topics, messages, owned)
    new_messages = cascaded["messages"].join(cand, F.col("user_id") == cand["_uid"], "left_anti")
    new_users = users.join(cand, users["id"] == cand["_uid"], "left_anti")
    hit = cand.withColumn("_hit", F.lit(True))
    new_logs = logs.join(hit, logs["user_id"] == hit["_uid"], "left").select(
        *[F.when(F.col("_hit"), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "user_id" else F.col(c)
          for c in logs.columns]
    )
    return {"users": new_users, "topics": cascaded["topics"], "messages": new_messages, "logs": new_logs, "_candidates": cand}


def late_rows(logs: DataFrame, id_chunk: int = 1 << 20) -> DataFrame:
    """Log rows whose id is higher than that of a row with a later time.

    The running maximum of time over smaller ids is a global scan in id order,
    chunked by id ranges of ``id_chunk``.
    """
    events = logs.select("id", "time").distinct().withColumn(Q.CHUNK, F.floor(F.col("id") / id_chunk))
    scanned = Q.exclusive_max(events, None, ["id"], F.col("time"), "_latest")
    lateness = whole_seconds_between("time", "_latest")
    return scanned.where(F.col("_latest") > F.col("time")).select(
        "id", "time", lateness.alias("lateness_seconds")
    )


def reconcile_topics(topics: DataFrame, logs: DataFrame, action_type: DataFrame, status_type: DataFrame) -> DataFrame:
    """Every disagreement between the stored topics and the topics the log implies."""
    changes = with_action(logs, action_type, status_type, "create_topic", "delete_topic")
    events = with_labels(
        unique_events(changes, "user_id", "action_id", "status_type_id", "entity_id", "time"), action_type, status_type
    ).where(F.col("entity_id").isNotNull())
    created = (
        events.where(succeeded("create_topic"))
        .groupBy("entity_id")
        .agg(F.min(F.struct("time", "id", "user_id")).alias("_c"))
    )
    deleted = events.where(succeeded("delete_topic")).select("entity_id").distinct()
    implied = created.join(deleted, "entity_id", "left_anti").select(
        F.col("entity_id").alias("topic_id"), F.col("_c.user_id").alias("log_user"), F.col("_c.time").alias("log_time"),
        F.lit(True).alias("_in_log"),
    )
    stored = topics.select(
        F.col("id").alias("topic_id"), F.col("user_id").alias("table_user"), F.col("created_time").alias("table_time"),
        F.lit(True).alias("_in_table"),
    ).where(F.col("topic_id").isNotNull())
    both = stored.join(implied, "topic_id", "full")
    issues = F.array(
        F.when(F.col("_in_table") & F.col("_in_log").isNull(), F.lit("only_in_table")),
        F.when(F.col("_in_log") & F.col("_in_table").isNull(), F.lit("only_in_log")),
        F.when(F.col("_in_log") & F.col("_in_table") & ~F.col("table_user").eqNullSafe(F.col("log_user")), F.lit("owner_differs")),
        F.when(F.col("_in_log") & F.col("_in_table") & ~F.col("table_time").eqNullSafe(F.col("log_time")), F.lit("time_differs")),
    )
    return both.select("topic_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")).distinct()


PAYLOAD_FIELDS = {"registration": ["name"], "create_topic": ["title"], "write_message": ["topic_id", "content"]}


def check_payload_links(logs: DataFrame, payloads: DataFrame, action_type: DataFrame) -> DataFrame:
    """Events lacking their submitted values, payloads without an event, and
    payloads lacking the fields their event needs."""
    events = with_labels(unique_events(logs, "action_id"), action_type).select(
        F.col("id").alias("log_id"), "action", F.lit(True).alias("_logged")
    )
    pay = payloads.withColumn("_paid", F.lit(True))
    both = events.join(pay, "log_id", "full")
    needs = F.col("action").isin(*PAYLOAD_FIELDS)
    lacking = F.lit(False)
    for action, fields in PAYLOAD_FIELDS.items():
        missing_any = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields])
        lacking = lacking | ((F.col("action") == action) & missing_any)
    wrong = F.col("_paid") & F.col("_logged") & (F.coalesce(~needs, F.lit(True)) | lacking)
    issues = F.array(
        F.when(F.col("_logged") & needs & F.col("_paid").isNull(), F.lit("missing_payload")),
        F.when(F.col("_paid") & F.col("_logged").isNull(), F.lit("orphan_payload")),
        F.when(wrong, F.lit("wrong_fields")),
    )
    return both.select("log_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")).distinct()


def with_defaults(df: DataFrame, table: str, now=None) -> DataFrame:
    """Fill columns absent from inserted rows with the schema's defaults.

    An absent creation time becomes ``now`` (the current local time when not
    given); any other absent column is NULL. Present columns keep their values,
    explicit NULLs included.
    """
    out = []
    for field in S.SCHEMAS[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType))
        elif S.CREATION_TIME_COLUMNS.get(table) == field.name:
            value = ntz_literal(now) if now is not None else F.localtimestamp()
            out.append(value.cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)
