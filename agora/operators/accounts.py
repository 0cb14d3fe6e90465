"""What is known about single accounts: signs of spam, and everything stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.logs import unique_events
from agora.schema import MAX_TEXT_BYTES

# One row per this many account ids is enough to number accounts without gathering them.
_RANK_CHUNK = 100_000


def _burst_messages(posts: DataFrame, minutes: int, least: int) -> DataFrame:
    """Per account, messages with ``least`` or more messages in the ``minutes`` up to them.

    Rows are compared within slots of that length: each row counts in its own slot and
    in the next one, so a busy account is spread over many tasks.
    """
    slot = F.floor(F.unix_seconds(F.col("created_time").cast("timestamp")) / (60 * minutes))
    slots = posts.where(F.col("created_time").isNotNull()).select(
        "user_id", "created_time", F.posexplode(F.array(slot, slot + 1)).alias("carried", "slot")
    )
    before = F.expr(
        "count(*) OVER (PARTITION BY user_id, slot ORDER BY created_time "
        f"RANGE BETWEEN INTERVAL {int(minutes)} MINUTES PRECEDING AND CURRENT ROW)"
    )
    own = slots.withColumn("recent", before).where("carried = 0")
    return own.groupBy("user_id").agg(F.count_if(F.col("recent") >= least).alias("burst_messages"))


def spam_candidates(messages: DataFrame, copies: int = 3, burst: int = 5, minutes: int = 10) -> DataFrame:
    """Accounts ranked by how many signs of spam their messages show.

    The signs are texts posted ``copies`` times or more, ``burst`` or more messages
    within ``minutes``, and texts over the storage limit. Anonymous messages are ignored.
    """
    posts = messages.where(F.col("user_id").isNotNull())
    texts = posts.groupBy("user_id", "content").agg(F.count(F.lit(1)).alias("n"))
    is_long = F.octet_length("content") > MAX_TEXT_BYTES
    by_text = texts.groupBy("user_id").agg(
        F.sum(F.when(F.col("n") >= copies, F.col("n")).otherwise(0)).alias("repeated_messages"),
        F.sum(F.when(is_long, F.col("n")).otherwise(0)).alias("long_messages"),
    )
    counts = ["repeated_messages", "burst_messages", "long_messages"]
    both = by_text.join(_burst_messages(posts, minutes, burst), "user_id", "left").fillna(0, counts)
    signs = sum(((F.col(c) > 0).cast("int") for c in counts), F.lit(0))
    found = both.withColumn("signs", signs).where("signs > 0").withColumn("total", sum((F.col(c) for c in counts), F.lit(0)))
    return _ranked(found).select("rank", "user_id", "signs", *[F.col(c).cast("long").alias(c) for c in counts])


def _ranked(found: DataFrame) -> DataFrame:
    """Number accounts by signs and total, both falling, then id: within chunks first, then across them."""
    order = [F.desc("signs"), F.desc("total"), F.asc("chunk")]
    chunked = found.withColumn("chunk", F.floor(F.col("user_id") / _RANK_CHUNK))
    keys = ["signs", "total", "chunk"]
    sizes = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy("user_id"))
    return chunked.withColumn("place", within).join(starts, keys).withColumn("rank", (F.col("start") + F.col("place")).cast("int"))


def account_data(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored item of every current account, one row each, from all tables."""
    events = unique_events(tables["logs"], "user_id", "time").where(F.col("user_id").isNotNull())
    submitted = tables["payloads"].select(F.col("log_id").alias("id"), "name", "title", "content")
    feed = tables["raw_events"].select("event_seq", "user_id", "event_time", "name", "title", "content", "ip").distinct()
    sources = {
        "account": tables["users"].select(F.col("id").alias("user_id"), F.col("id").alias("item_id"), "name"),
        "event": events.join(submitted, "id", "left").withColumnRenamed("id", "item_id"),
        "topic": tables["topics"].select("user_id", F.col("id").alias("item_id"), F.col("created_time").alias("time"), "title"),
        "message": tables["messages"].select("user_id", F.col("id").alias("item_id"), F.col("created_time").alias("time"), "content"),
        "feed": feed.withColumnsRenamed({"event_seq": "item_id", "event_time": "time"}),
    }
    kinds = {"time": "timestamp_ntz", "name": "string", "title": "string", "content": "string", "ip": "string"}
    accounts = tables["users"].select(F.col("id").alias("user_id"))
    out = None
    for source, rows in sources.items():
        values = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
        part = rows.join(accounts, "user_id", "left_semi").select("user_id", F.lit(source).alias("source"), "item_id", *values)
        out = part if out is None else out.unionByName(part)
    return out
