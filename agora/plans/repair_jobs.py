"""Repairing a dirty export of the forum's tables, and restoring them as they once were."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import repair
from agora.operators.rebuild import forum_as_of
from agora.session import output_path
from agora.sources.tables import read_table, read_tables, table_path, write_table

def repair_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write tables that obey every rule of the schema to ``out``, and say what became of each row.

    ``out`` gets the repaired users, topics, messages and logs, and a ``rejected_<table>`` for each with
    the rejected rows and the names of all rules that they break. Returns ``table_name``, ``id``
    and ``outcome``: rejected, changed (the actor was not kept, so the log row became anonymous) or kept.
    The tables under ``root`` stay as they are. Repairing the result changes nothing.
    """
    out = out or output_path(spark, "repair_tables")
    source = {name: read_table(spark, root, name) for name in ("users", "topics", "messages", "logs", *S.LOOKUP_TABLES)}
    sound = F.size("broken") == 0
    outcome = F.when(~sound, "rejected").when(F.col("changed"), "changed").otherwise("kept").alias("outcome")
    outcomes = []

    def settle(name: str, judged: DataFrame) -> DataFrame:
        """Write what is kept and what is rejected of a table; the rows kept, read back."""
        write_table(judged.where(sound), out, name)
        rejected = judged.where(~sound).withColumnRenamed("broken", "broken_rules")
        rejected.select(*source[name].columns, "broken_rules").write.parquet(table_path(out, f"rejected_{name}"))
        outcomes.append(judged.select(F.lit(name).alias("table_name"), "id", outcome))
        return read_table(spark, out, name)

    unchanged = F.lit(False).alias("changed")
    users = settle("users", repair.judge_users(source["users"]).select("*", unchanged))
    topics = settle("topics", repair.judge_topics(source["topics"], users).select("*", unchanged))
    settle("messages", repair.judge_messages(source["messages"], users, topics).select("*", unchanged))
    # A rejected log row is quarantined with its actor, so only sound rows lose theirs.
    judged = repair.judge_logs(source["logs"], source)
    rejected = judged.where(~sound).select("*", unchanged)
    settle("logs", repair.without_lost_actors(judged.where(sound), users).select(*judged.columns, "changed").unionByName(rejected))
    return reduce(DataFrame.unionByName, outcomes)


def restore_forum_as_of(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 4, 9, 12), out: str | None = None) -> DataFrame:
    """The forum's topics and messages as they stood at ``as_of``, also written to ``out`` as tables of their schemas."""
    out = out or output_path(spark, "restore_forum_as_of")
    tables = read_tables(spark, root, "topics", "messages", "logs", "payloads", "action_type", "status_type")
    restored = forum_as_of(tables, as_of).checkpoint()
    for kind, name, text in (("topic", "topics", "title"), ("message", "messages", "content")):
        write_table(restored.where(F.col("kind") == kind).withColumnRenamed("text", text), out, name)
    return restored
