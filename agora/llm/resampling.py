"""Draw the documents that look most like a target collection.

Words and runs of words are hashed into a fixed number of buckets. A bucket's gain
says how much more often the target uses it than the corpus does; a document's
weight is the sum of its features' gains. Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement in proportion to
their importance, reproducibly.

Most of a text consists of few distinct words. The frequent ones, found in one pass,
travel to the tasks with the state that CRC-32 has after them, and frequent pairs with
their bucket; all other features are hashed where they occur. Both give the same
buckets, so totals and weights are exact whatever counts as frequent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.words import DIGITS, LETTERS, word_lists, word_table

WORDS = word_table(LETTERS + DIGITS)
#: A frequent feature makes up this share of all features, so there are at most 1/SHARE of them.
SHARE = 1e-5
#: Longer features are hashed where they occur; bounds what travels to the tasks.
LONGEST_FREQUENT = 64
#: Features counted at a time while looking for frequent ones; bounds a task's memory.
WINDOW = 1 << 20


class _States(dict):
    """CRC-32 after each frequent word; that of others is worked out when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _PairBuckets(dict):
    """The bucket of each frequent pair of words; others continue from the first word's state."""

    def __init__(self, states: _States, buckets: int) -> None:
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class FeatureHasher:
    """Buckets of a text's words and, with ``longest`` 2, of its pairs of neighbouring words."""

    def __init__(self, longest: int, buckets: int, frequent: list[bytes] = ()) -> None:
        if longest not in (1, 2):
            raise ValueError("features are single words or, at most, pairs")
        self.longest, self.buckets, self.frequent = longest, buckets, frequent

    def load(self) -> None:
        """Hash the frequent features, once a task."""
        self.states = _States((run, crc32(run)) for run in self.frequent if b" " not in run)
        self.pairs = _PairBuckets(self.states, self.buckets)
        for run in self.frequent:
            if b" " in run:
                self.pairs[tuple(run.split(b" "))] = crc32(run) % self.buckets

    def buckets_of(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """Number of words and buckets of all features, for each part of a text."""
        last = []
        for words in word_lists(text, WORDS):
            found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
            if self.longest == 2 and words:
                joined = list(pairwise(last + words))
                found = np.concatenate([found, np.fromiter(map(self.pairs.__getitem__, joined), np.int64, len(joined))])
                last = words[-1:]
            yield len(words), found


def _texts(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.select(F.col(text_column).cast("binary").alias("text"))


def frequent_features(docs: DataFrame, longest: int, text_column: str = "text", share: float = SHARE) -> list[bytes]:
    """Words, and pairs of words, that make up at least ``share`` of all features of ``docs``.

    Tasks pass on what reaches the share among about a million features at a time, which
    every feature that reaches it overall does somewhere; counts are therefore lower bounds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0

        def passed_on() -> pa.RecordBatch:
            kept = {run: n for run, n in seen.items() if n >= share * total and len(run) <= LONGEST_FREQUENT}
            return pa.record_batch({"run": pa.array([None, *kept], pa.binary()), "n": pa.array([total, *kept.values()], pa.int64())})

        for text in chain.from_iterable(batch.column(0) for batch in batches):
            last = []
            for words in word_lists(text.as_py(), WORDS):
                seen.update(words)
                total += len(words)
                if longest == 2 and words:
                    seen.update(map(b" ".join, pairwise(last + words)))
                    total += len(last) + len(words) - 1
                    last = words[-1:]
                if total >= WINDOW:
                    yield passed_on()
                    seen.clear()
                    total = 0
        yield passed_on()

    counts = _texts(docs, text_column).mapInArrow(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.where(F.col("run").isNull()).select("n").first()
    least = share * (total.n if total else 0)
    return [bytes(row.run) for row in counts.where(F.col("run").isNotNull() & (F.col("n") >= least)).collect()]


def bucket_totals(docs: DataFrame, hasher: FeatureHasher, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher.load()
        totals = np.zeros(hasher.buckets, np.int64)
        for text in chain.from_iterable(batch.column(0) for batch in batches):
            for _, found in hasher.buckets_of(text.as_py()):
                totals += np.bincount(found, minlength=hasher.buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": used, "n": totals[used]})

    counted = _texts(docs, text_column).mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(hasher.buckets, np.int64)
    for row in counted.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, with one feature added to every bucket."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * of_corpus / ((s + 1.0) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def _noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variable that ``seed`` and ``key`` fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def importance(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10000,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``n_words``, ``n_features``, ``weight`` and ``score`` of every row of ``docs``, beside its id.

    NULL and empty texts have no features and weight 0. Repeated rows stay, with equal scores.
    ``target`` needs the text column only; an empty one gives every bucket its share by the corpus alone.
    """
    hasher = FeatureHasher(longest, buckets, frequent_features(docs, longest, text_column))
    gains = bucket_gains(bucket_totals(docs, hasher, text_column), bucket_totals(target, hasher, text_column))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher.load()
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column(1)):
                for words, found in hasher.buckets_of(text.as_py()):
                    row += (words, len(found), gains[found].sum())
            yield pa.record_batch([batch.column(0), *map(pa.array, rows.T.copy())], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_features long, weight long"
    weighed = rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + _noise(F.col("id"), seed))
    return weighed.withColumnRenamed("id", id_column)


def resample(
    spark: SparkSession,
    scored: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """``scored`` (see :func:`importance`) with ``rank``: 1, 2, 3... for the documents drawn, NULL for others.

    ``percent`` of the documents with ``min_words`` words or more are drawn, rounded down: the highest
    scores, ties to the smaller id. Scores are sorted in ranges over all tasks, and only the number
    of rows in each range is added up, so no task ranks all documents.
    """
    fits = F.col("n_words") >= min_words
    order = [fits.desc(), F.col("score").desc(), F.col(id_column).asc()]
    # Finding the ranges reads the scores once more, so they are stored first.
    ranges = scored.checkpoint().repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    placed = ranges.sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place")
    ).checkpoint()
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.count_if(fits).alias("fitting")).orderBy("_range").collect()
    drawn, before, starts = percent * sum(row.fitting for row in sizes) // 100, 0, []
    for row in sizes:
        starts.append((row._range, before))
        before += row.n
    ranked = placed.join(F.broadcast(spark.createDataFrame(starts, "_range int, _before long")), "_range")
    rank = F.col("_before") + F.col("_place") + 1
    return ranked.select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))


def keep_drawn(docs: DataFrame, ranked: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id was drawn."""
    return docs.join(ranked.where(F.col("rank").isNotNull()).select(id_column), id_column, "left_semi")
