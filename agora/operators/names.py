"""Accounts whose names are the same, or nearly so."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import fold_key


def merged_ids(users: DataFrame) -> DataFrame:
    """``user_id`` and ``kept_id``: accounts whose names are equal ignoring case and accents merge into the smallest id."""
    keyed = users.select(F.col("id").alias("user_id"), fold_key("name").alias("key"))
    kept = keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("user_id").alias("kept_id"))
    return keyed.join(kept, "key", "left").select("user_id", F.coalesce("kept_id", "user_id").alias("kept_id"))


def lookalikes(users: DataFrame) -> DataFrame:
    """``user_id``, ``original_id`` and ``distance`` for accounts whose name is at most one character off that of an older one.

    Names are compared ignoring case and accents. Two names are one replaced character apart if both are the same
    without the character at some place, and one added character apart if one is the other without a character.
    So every name is looked up by itself and by what is left without each of its characters, and only the
    smallest id of each such text is needed: no names are compared in pairs, however many are alike.
    """
    keyed = users.where("name IS NOT NULL").select(F.col("id").alias("user_id"), fold_key("name").alias("name"))
    names = keyed.groupBy("name").agg(F.min("user_id").alias("first")).checkpoint()
    place = F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place")
    # Place 0 stands for the whole name. Digests keep the texts of long names small.
    rest = F.when(F.col("place") == 0, F.col("name")).otherwise(
        F.concat(F.substring("name", F.lit(1), F.col("place") - 1), F.expr("substring(name, place + 1)")))
    texts = names.select("name", "first", place).select("name", "first", "place", F.unhex(F.md5(rest.cast("binary"))).alias("rest")).checkpoint()
    whole, shorter = texts.where("place = 0").select("name", "first", "rest"), texts.where("place > 0")

    replaced = shorter.join(shorter.groupBy("place", "rest").agg(F.min("first").alias("other")), ["place", "rest"])
    with_more = whole.join(shorter.groupBy("rest").agg(F.min("first").alias("other")), "rest")
    with_less = shorter.join(whole.select("rest", F.col("first").alias("other")), "rest")
    near = [found.where("other < first").select("name", "other") for found in (replaced, with_more, with_less)]
    nearest = near[0].unionByName(near[1]).unionByName(near[2]).groupBy("name").agg(F.min("other").alias("other"))

    known = keyed.join(names, "name").join(nearest, "name", "left")
    copies = F.col("first") < F.col("user_id")
    return known.where(copies | F.col("other").isNotNull()).select(
        "user_id", F.when(copies, F.col("first")).otherwise(F.col("other")).alias("original_id"), F.when(copies, 0).otherwise(1).alias("distance"))
