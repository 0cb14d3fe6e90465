"""Exact deduplication of documents that tolerates huge groups of copies.

Copies are combined in three steps: within each task, within salted slices of a
digest, and finally across the slices. Every step groups by the digest *and* the
full text, so two texts that differ are never merged. Documents learn their
group through the 32-byte digest alone, so member lists are never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slices: int = 32) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` (largest id) and ``group_size``.

    NULL texts count as empty and form one group with empty texts. ``keep_id`` is
    NULL only when no copy has an id. An empty table gives no rows. Should one
    digest ever belong to two different texts, the job fails instead of guessing.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        text.alias("body"),
        _digest(text).alias("digest"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(slices)).alias("slice"),
    )
    sliced = rows.groupBy("digest", "body", "slice").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    texts = sliced.groupBy("digest", "body").agg(F.max("id").alias("id"), F.sum("n").alias("n"))
    return texts.groupBy("digest").agg(
        F.max("id").alias("keep_id"),
        F.when(F.count(F.lit(1)) == 1, F.sum("n"))
        .otherwise(F.raise_error(F.lit("two different texts share one digest")).cast("long"))
        .alias("group_size"),
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slices: int = 32) -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, one row
    per input row. Of equal texts the row with the largest id stays; rows that
    repeat that id with that text are all marked kept. Other columns of ``docs``
    are ignored, so their names cannot clash.
    """
    groups = copy_groups(docs, id_column, text_column, slices)
    members = docs.select(
        F.col(id_column).alias("doc_id"), _digest(F.coalesce(F.col(text_column), F.lit(""))).alias("digest")
    )
    # As an expression, the digest gives the join a shuffle of its own, which adaptive
    # execution can split where one text has very many copies.
    groups = groups.withColumn("digest", F.substring("digest", 1, 32))
    return members.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slices: int = 32) -> DataFrame:
    """``docs`` with one document of each text, all columns unchanged.

    Documents without an id are dropped unless they are the only copies of a text. Ids are expected
    to be unique: rows that repeat the id and text of the document that stays all stay.
    """
    groups = copy_groups(docs, id_column, text_column, slices)
    winners = groups.select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    marked = _digest(F.coalesce(docs[text_column], F.lit("")))
    return docs.join(winners, (marked == winners["_digest"]) & docs[id_column].eqNullSafe(winners["_keep"]), "left_semi")
