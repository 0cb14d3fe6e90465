"""Finding similar texts by their words.

Words are looked up in an inverted index. Rows are dealt into blocks, each of which a
task indexes on its own, so that no task holds all texts of a common word, and no pairs of texts are
passed on but the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import fold_key

#: Indexed texts and searches that meet in one task; these bound its memory.
TEXTS = 1 << 17
SEARCHES = 1 << 14
#: From this many texts on, a word's list is only read if it can still matter.
LONG_LIST = 256


def words_of(text: Column | str) -> Column:
    """All words of a text in order: runs of letters and decimal digits, without case and accents."""
    return F.regexp_extract_all(fold_key(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


class WordIndex:
    """Which texts of a block have which words; every text is a list of distinct words."""

    def __init__(self, ids: np.ndarray, words: pa.ListArray) -> None:
        self.ids = ids
        self.sizes = words.value_lengths().to_numpy()
        encoded = words.flatten().dictionary_encode()
        self.words, codes = encoded.dictionary, encoded.indices.to_numpy()
        self.texts = np.repeat(np.arange(len(ids)), self.sizes)[np.argsort(codes, kind="stable")]
        self.ends = np.cumsum(np.bincount(codes, minlength=len(self.words)))
        self.shared = np.zeros(len(ids), np.int64)

    def codes(self, words: pa.ListArray) -> list[np.ndarray]:
        """Codes of each search's words, without unknown words."""
        found = pc.fill_null(pc.index_in(words.flatten(), value_set=self.words), -1).to_numpy()
        return [part[part >= 0] for part in np.split(found, np.cumsum(words.value_lengths().to_numpy())[:-1])]

    def _having(self, code: int) -> np.ndarray:
        return self.texts[self.ends[code - 1] if code else 0 : self.ends[code]]

    def closest(self, codes: np.ndarray, size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``k`` texts that share the largest part of words with a search of ``size`` words.

        Rare words come first. A text that has none of the words read so far can share only the rest, so once ``k``
        texts are closer than that allows, the long lists of common words add no new ones.
        """
        lists = sorted(map(self._having, codes.tolist()), key=len)
        found, complete = np.empty(0, np.int64), 0
        for texts in lists:
            if len(texts) > LONG_LIST and len(found) >= k:
                shared = self.shared[found]
                if np.partition(shared / (size + self.sizes[found] - shared), -k)[-k] > (len(lists) - complete) / size:
                    break
            found = np.concatenate([found, texts[self.shared[texts] == 0]])
            self.shared[texts] += 1
            complete += 1
        shared = self.shared[found]
        self.shared[found] = 0
        for texts in lists[complete:]:
            place = np.minimum(np.searchsorted(texts, found), len(texts) - 1)
            shared += texts[place] == found
        similarity = shared / (size + self.sizes[found] - shared)
        if len(found) > k:
            near = similarity >= np.partition(similarity, -k)[-k]
            found, similarity = found[near], similarity[near]
        order = np.lexsort((self.ids[found], -similarity))[:k]
        return self.ids[found[order]], similarity[order]


def _blocks(rows: DataFrame, most: int) -> int:
    return max(-(-rows.count() // most), rows.sparkSession.sparkContext.defaultParallelism)


def most_similar(searches: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """``search_id``, ``rank``, ``id`` and ``similarity``: for each search the ``k`` texts with the most similar words.

    Both inputs have ``id``, unique and whole numbers, and ``text``. Similarity is the number of different words
    in both texts over that in either; texts without a common word are left out, and ties go to the smaller id.
    """
    def with_words(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.array_distinct(words_of("text")).alias("words")).where(F.size("words") > 0)

    text_blocks, search_blocks = _blocks(texts, TEXTS), -(-searches.count() // SEARCHES) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int):
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return with_words(rows).select("id", "words", block, every).groupBy("search_block", "text_block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [], [], []
        if len(left) and len(right):
            index = WordIndex(right.column("id").to_numpy(), right.column("words").combine_chunks())
            words = left.column("words").combine_chunks()
            for search_id, codes, size in zip(left.column("id").to_pylist(), index.codes(words), words.value_lengths().to_pylist()):
                ids, similarity = index.closest(codes, size, k)
                for column, values in zip(found, ([search_id] * len(ids), ids, similarity)):
                    column.extend(values)
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], ["search_id", "id", "similarity"])

    left = dealt(searches, "search_block", search_blocks, "text_block", text_blocks)
    right = dealt(texts, "text_block", text_blocks, "search_block", search_blocks)
    found = left.cogroup(right).applyInArrow(search, "search_id long, id long, similarity double")
    order = Window.partitionBy("search_id").orderBy(F.col("similarity").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search_id", "rank", "id", "similarity")


def postings(texts: DataFrame) -> DataFrame:
    """A search index of ``texts`` (``id``, ``text`` and any other columns): a row per word and text.

    ``times`` is how often the text has the word and ``length`` its number of words. Texts without words have one row
    with a NULL word, so that the index knows all texts.
    """
    others = [c for c in texts.columns if c != "text"]
    words = texts.select(*others, words_of("text").alias("words"))
    every = words.select(*others, F.coalesce(F.array_size("words"), F.lit(0)).alias("length"), F.explode_outer("words").alias("word"))
    return every.groupBy("word", *others, "length").agg(F.count(F.lit(1)).alias("times"))


def ranked_matches(searches: DataFrame, index: DataFrame, k: int, allowed: Column | None = None) -> DataFrame:
    """``search_id``, ``rank``, ``id`` and ``score``: the ``k`` best texts of ``index`` (see :func:`postings`) for each search.

    ``searches`` has ``search_id`` and ``text``. Texts are scored by BM25 with k1 = 1.2 and b = 0.75, rounded to six
    decimals; ties go to the smaller id. ``allowed`` is a condition on the columns of the index and ``search_id``.
    """
    texts = index.groupBy("id").agg(F.max("length").alias("length")).agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean")).first()
    wanted = searches.select("search_id", F.explode(F.array_distinct(words_of("text"))).alias("word"))
    found = index.join(wanted.select("word").distinct(), "word", "left_semi")
    known = wanted.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("having")), "word")
    rarity = F.log(1 + (texts.texts - F.col("having") + 0.5) / (F.col("having") + 0.5))
    weight = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / (texts.mean or 1.0))
    matches = found.join(known, "word")
    matches = matches if allowed is None else matches.where(allowed)
    scores = matches.groupBy("search_id", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    order = Window.partitionBy("search_id").orderBy(F.col("score").desc(), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search_id", "rank", "id", "score")
