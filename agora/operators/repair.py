"""Which rows of a dirty export break the schema's rules.

Every function adds ``broken``, the names of all rules that a row breaks. Tables are
judged parents first, because a reference to a rejected row is broken too: pass the
accounts and topics that were kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.text import fold_key


def _with_broken(rows: DataFrame, rules: dict[str, Column], columns: list[str]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return rows.select(*columns, broken.alias("broken"))


def _marked(rows: DataFrame, column: str, kept: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: true where ``column`` names a kept row, else NULL."""
    known = kept.select(F.col("id").alias(f"{mark}_id"), F.lit(True).alias(mark))
    return rows.join(known, rows[column] == known[f"{mark}_id"], "left").drop(f"{mark}_id")


def judge_users(users: DataFrame) -> DataFrame:
    """Accounts need a name of at most 255 characters that no kept account with a smaller id has, ignoring case and accents.

    Of the accounts that share an otherwise valid name, the one with the smallest id is kept.
    """
    keyed = users.withColumn("_key", fold_key("name"))
    missing, too_long = F.col("name").isNull(), F.coalesce(F.char_length("name") > S.MAX_CHARS, F.lit(False))
    first = keyed.where(~missing & ~too_long).groupBy("_key").agg(F.min("id").alias("_first"))
    rules = {"missing_name": missing, "long_name": too_long, "name_taken": F.col("_first") < F.col("id")}
    return _with_broken(keyed.join(first, "_key", "left"), rules, users.columns)


def judge_topics(topics: DataFrame, users: DataFrame) -> DataFrame:
    """Topics need a title of at most 255 characters and a kept account as owner."""
    rules = {
        "missing_title": F.col("title").isNull(),
        "long_title": F.char_length("title") > S.MAX_CHARS,
        "missing_owner": F.col("user_id").isNull(),
        "unknown_owner": F.col("user_id").isNotNull() & F.col("_owner").isNull(),
    }
    return _with_broken(_marked(topics, "user_id", users, "_owner"), rules, topics.columns)


def judge_messages(messages: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Messages need a text of at most 65,535 bytes, a kept topic and, unless anonymous, a kept author."""
    rules = {
        "missing_content": F.col("content").isNull(),
        "long_content": F.octet_length("content") > S.MAX_TEXT_BYTES,
        "unknown_topic": F.col("_topic").isNull(),
        "unknown_author": F.col("user_id").isNotNull() & F.col("_author").isNull(),
    }
    marked = _marked(_marked(messages, "user_id", users, "_author"), "topic_id", topics, "_topic")
    return _with_broken(marked, rules, messages.columns)


def judge_logs(logs: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Log rows, one per id, need an action, a status and, if they link to anything, an entity kind that the lookups have."""
    rows = logs.distinct()
    for column, name in (("action_id", "action_type"), ("status_type_id", "status_type"), ("entity_type_id", "entity_type")):
        rows = _marked(rows, column, lookups[name], f"_{name}")
    rules = {
        "unknown_action": F.col("_action_type").isNull(),
        "unknown_status": F.col("_status_type").isNull(),
        "unknown_entity_type": F.col("entity_type_id").isNotNull() & F.col("_entity_type").isNull(),
    }
    return _with_broken(rows, rules, logs.columns)


def without_lost_actors(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Make log rows of accounts that were not kept anonymous; ``changed`` says which rows that concerns."""
    lost = F.col("user_id").isNotNull() & F.col("_actor").isNull()
    marked = _marked(logs, "user_id", users, "_actor").withColumn("changed", lost)
    return marked.withColumn("user_id", F.when(~F.col("changed"), F.col("user_id"))).drop("_actor")
