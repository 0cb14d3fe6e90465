"""Graph analytics over who posts where: reply-graph PageRank and co-posting groups.

Both run as iterated DataFrame joins and aggregations over edge lists, never
materialising all pairs of a topic's authors. Iterations cut their lineage
with ``checkpoint()`` into the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def reply_edges(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Weighted edges author -> topic owner: messages by ``u`` in topics owned by ``v``."""
    owners = topics.where(F.col("user_id").isNotNull() & F.col("id").isNotNull()).select(
        F.col("id").alias("topic_id"), F.col("user_id").alias("dst")
    ).distinct()
    posts = messages.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("src"), "topic_id").agg(
        F.count(F.lit(1)).alias("w")
    )
    edges = posts.join(owners.hint("merge"), "topic_id").where(F.col("src") != F.col("dst"))
    return edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w"))


def pagerank(
    spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500
) -> DataFrame:
    """Weighted PageRank with dangling nodes spreading their rank evenly; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum over u->v of r(u) w/out(u) + sum over dangling r/N)``,
    iterated until the total absolute change falls below ``tol``; the distance to
    the fixed point is then below ``tol * d / (1 - d)``. Every iteration writes
    the new ranks, with their change, as a reliable checkpoint, so the plan of
    the next iteration starts from stored data and stays one iteration deep.
    The rank vector has one row per account and stays distributed: its joins are
    merge joins, because a broadcast would send it through the driver in every iteration.
    """
    edges = edges.checkpoint(eager=True)
    ends = edges.select(F.col("src").alias("node"), F.lit(False).alias("sink")).union(edges.select("dst", F.lit(True)))
    nodes = ends.groupBy("node").agg(F.bool_and("sink").alias("sink")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "user_id long, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out")).hint("merge")
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint(eager=True)
    ranks = nodes.withColumn("r", F.lit(1.0 / n))
    dangling = nodes.where("sink").count() / n
    for _ in range(max_iter):
        flow = links.join(ranks.select(F.col("node").alias("src"), "r").hint("merge"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("r") * F.col("p")).alias("in")
        )
        new_r = F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("in", F.lit(0.0)) + F.lit(dangling / n))
        fresh = (
            ranks.withColumnRenamed("r", "old")
            .join(flow.hint("merge"), "node", "left")
            .select("node", "sink", new_r.alias("r"), F.abs(new_r - F.col("old")).alias("delta"))
            .checkpoint(eager=True)
        )
        change, dangling = fresh.agg(F.sum("delta"), F.coalesce(F.sum(F.when(F.col("sink"), F.col("r"))), F.lit(0.0))).first()
        ranks = fresh.select("node", "sink", "r")
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by {change} in all after {max_iter} iterations")
    return ranks.select(F.col("node").alias("user_id"), F.col("r").alias("rank"))


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    bigger = edges.where(F.col("b") > F.col("a")).join(low, "a")
    return _symmetric(bigger.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    moved = smaller.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return _symmetric(moved.union(centre))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Alternating large-star and small-star rounds (Kiveris et al., *Connected
    components in MapReduce and beyond*, 2014) turn each component into a star
    around its smallest vertex in a logarithmic number of rounds; every round
    is one aggregation and one join over the edge list. Rounds go on until one changes
    nothing, which always comes.
    """
    current = _symmetric(edges.select(F.col(edges.columns[0]).alias("a"), F.col(edges.columns[1]).alias("b")))
    current = current.checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        left = nxt.withColumn("_new", F.lit(True))
        right = current.withColumn("_old", F.lit(True))
        differs = left.join(right, ["a", "b"], "full").where(F.col("_new").isNull() | F.col("_old").isNull())
        same = differs.limit(1).count() == 0
        current = nxt
        if same:
            break
    labels = current.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("component"))
    return labels.select(F.col("a").alias("vertex"), "component")


def co_posting_components(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Groups of accounts linked by posting in the same topics.

    Accounts and topics form a bipartite graph (topic vertices are numbered
    above every account id, so each component's smallest vertex is an
    account); its components are the co-posting groups.
    """
    posts = messages.where(F.col("user_id").isNotNull() & F.col("topic_id").isNotNull()).select(
        "user_id", "topic_id"
    ).distinct()
    offset = messages.select(F.coalesce(F.max("user_id"), F.lit(0)) + 1).scalar()
    edges = posts.select(F.col("user_id").alias("a"), (F.col("topic_id") + offset).alias("b"))
    labels = connected_components(spark, edges)
    users = posts.select("user_id").distinct()
    labelled = users.join(labels, users["user_id"] == labels["vertex"], "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component_id").select("user_id", "component_id", "size")
