"""Topics that an account may like, learned from who posts where.

Accounts start from random vectors. Averaging them over topics and back brings accounts
together that post in the same topics, or in topics with the same people. The accounts are then
grouped by k-means, and each is offered what is most popular in its group, then in the whole forum.
No pairs of accounts or of topics are formed, and the work grows with the number of postings.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators import sequence as Q

#: Ranks looked up, and topics ranked, per block.
_BLOCK = 10_000


def postings(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Each account (``user_id``) once with every current topic (``topic_id``) that it opened or wrote in."""
    opened = topics.select("user_id", F.col("id").alias("topic_id"))
    written = messages.select("user_id", "topic_id").join(opened.select("topic_id"), "topic_id", "left_semi")
    return opened.unionByName(written).where(F.col("user_id").isNotNull()).distinct()


def _averages(dims: int, weight: Column) -> list[Column]:
    return [(F.sum(F.col(f"v{i}") * weight) / F.sum(weight)).alias(f"v{i}") for i in range(dims)]


def account_vectors(posted: DataFrame, dims: int = 32, rounds: int = 2) -> DataFrame:
    """A vector of length 1 (``user_id``, ``vector``) for each account; accounts with common topics are near each other."""
    sizes = posted.groupBy("topic_id").agg(F.count(F.lit(1)).alias("authors"))
    signs = [(F.getbit(F.xxhash64("user_id"), F.lit(i)) * 2 - 1).cast("double").alias(f"v{i}") for i in range(dims)]
    accounts = posted.select("user_id").distinct().select("user_id", *signs)
    for _ in range(rounds):
        topics = posted.join(accounts, "user_id").groupBy("topic_id").agg(*_averages(dims, F.lit(1.0)))
        # A topic that everyone writes in says little about an account.
        accounts = posted.join(topics.join(sizes, "topic_id"), "topic_id").groupBy("user_id").agg(
            *_averages(dims, 1 / F.sqrt("authors"))).checkpoint()
    length = F.sqrt(sum(F.col(f"v{i}") * F.col(f"v{i}") for i in range(dims)))
    return accounts.select("user_id", array_to_vector(F.array(*[F.coalesce(F.try_divide(f"v{i}", length), F.lit(0.0)) for i in range(dims)])).alias("vector"))


def _popular(posted: DataFrame) -> DataFrame:
    """Topics of each ``group`` by their number of authors in it, most first, ties by id: ``place`` from 0."""
    counts = posted.groupBy("group", "topic_id").agg((-F.count(F.lit(1))).alias("_fewer"))
    counts = counts.withColumn(Q.CHUNK, F.struct("_fewer", F.floor(F.col("topic_id") / _BLOCK).alias("b")))
    ranked = Q.exclusive_sum(counts, "group", ["_fewer", "topic_id"], F.lit(1), "place")
    return ranked.select("group", "place", "topic_id", (-F.col("_fewer")).alias("authors"))


def recommend(posted: DataFrame, k: int = 10, groups: int = 50, seed: int = 7) -> DataFrame:
    """``k`` topics (``user_id``, ``rank``, ``topic_id``) for every account of :func:`postings` that it has not posted in.

    An account gets fewer only if fewer are left. Of a ranking it needs no more than the first ``k`` topics and as many
    as it has posted in, however long the ranking is.
    """
    posted = posted.checkpoint()
    vectors = account_vectors(posted).checkpoint()
    if vectors.isEmpty():
        return posted.select("user_id", F.lit(0).alias("rank"), "topic_id")
    model = KMeans(featuresCol="vector", predictionCol="group", k=max(2, groups), seed=seed).fit(vectors)
    member = model.transform(vectors).select("user_id", "group")
    everyone = F.lit(-1).alias("group")
    ranking = _popular(posted.join(member, "user_id").unionByName(posted.select("*", everyone)))
    wanted = posted.groupBy("user_id").agg((F.count(F.lit(1)) + k - 1).alias("last"))
    blocks = member.unionByName(member.select("user_id", everyone)).join(wanted, "user_id").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / _BLOCK))).alias("block"))
    start = F.col("block") * _BLOCK
    places = blocks.select("user_id", "group", F.explode(F.sequence(start, F.least("last", start + _BLOCK - 1))).alias("place"))
    fresh = places.join(ranking, ["group", "place"]).join(posted, ["user_id", "topic_id"], "left_anti")
    best = fresh.groupBy("user_id", "topic_id").agg(F.min(F.struct((F.col("group") == -1).alias("general"), "place")).alias("by"))
    order = Window.partitionBy("user_id").orderBy("by")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "topic_id")
