"""Near-duplicate detection with SimHash fingerprints.

Fingerprints of ``radius`` or fewer differing bits are linked, and linked
documents form components. Comparison is exact: of ``radius + 1`` equal slices of
the bits, two linked fingerprints agree in at least one, so distinct fingerprints
are gathered by (slice number, slice value) and compared there tile by tile with
numpy. Tiles are sorted by population count, and tile pairs whose counts differ
by more than the radius are skipped. Each comparison reports a spanning forest of
its links, never all pairs, so a large group of near copies costs one row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.graph import connected_components

SEED = 42
BITS = 64


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The SimHash of a text: each bit is set if more than half its shingles' hashes set it.

    Words are separated by ASCII white space, A-Z are lower-cased and repeated
    shingles count repeatedly. A text with fewer words than a shingle is one
    shingle; a text without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _forest(values: np.ndarray, radius: int, tile: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the linked fingerprints among ``values``, as index pairs.

    ``values`` must be sorted by population count.
    """
    parent = np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, right = [], []
    counts = np.bitwise_count(values).astype(np.int16)
    for i in range(0, len(values), tile):
        rows = values[i : i + tile]
        for j in range(i, len(values), tile):
            if counts[j] - counts[min(i + tile, len(values)) - 1] > radius:
                break
            near = np.bitwise_count(rows[:, None] ^ values[None, j : j + tile]) <= radius
            for a, b in zip(*np.nonzero(np.triu(near, 1) if i == j else near)):
                x, y = root(i + a), root(j + b)
                if x != y:
                    parent[y] = x
                    left.append(i + a)
                    right.append(j + b)
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def links(marks: DataFrame, radius: int = 3, tile: int = 512, gather: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those within ``radius`` bits.

    ``marks`` holds one ``fingerprint`` per row, each value once. A slice value shared
    by more than ``gather`` fingerprints is cut into parts, and each pair of parts is
    compared in a task of its own.
    """
    parts = radius + 1
    width = -(-BITS // parts)
    slices = [
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1).alias("value"))
        for i in range(parts)
    ]
    keyed = marks.select("fingerprint", F.explode(F.array(*slices)).alias("s")).select("fingerprint", "s.*")
    shared = (
        keyed.groupBy("part", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .withColumn("cuts", F.ceil(F.col("n") / gather).cast("int"))
    )
    cut = keyed.join(shared, ["part", "value"]).withColumn(
        "cut", F.pmod(F.xxhash64("fingerprint"), F.col("cuts").cast("long")).cast("int")
    )
    tasks = cut.select(
        "part", "value", "fingerprint",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda o: F.struct(
            F.least(F.col("cut"), o).alias("low"), F.greatest(F.col("cut"), o).alias("high")))).alias("pair"),
    ).select("part", "value", "pair.low", "pair.high", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            found = []
            for start, end in zip(starts, np.r_[starts[1:], len(values)]):
                if end - start > 1:
                    a, b = _forest(values[start:end], radius, tile)
                    found.append(np.stack([values[start + a], values[start + b]]))
            both = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(both)], ["a", "b"])

        keys, values = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:4], axis=1).astype(np.int64)])
            values = np.concatenate([values, columns[4].astype(np.int64).view(np.uint64)])
            if len(keys) and (keys[0] != keys[-1]).any():
                last = np.flatnonzero((keys != keys[-1]).any(axis=1))[-1] + 1
                yield compare(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        yield compare(keys, values)

    order = ["part", "value", "low", "high"]
    return (
        tasks.repartition(*order)
        .sortWithinPartitions(*order, F.bit_count("fingerprint"), "fingerprint")
        .select(*order, "fingerprint")
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = 3,
    radius: int = 3,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over links.

    Documents with the same fingerprint are linked, NULL and empty texts included.
    Rows without an id keep their component but never name it. An empty table
    gives no rows. Other columns of ``docs`` are ignored.
    """
    marks = fingerprints(docs, id_column, text_column, words_per_shingle).checkpoint()
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(spark, links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; rows without an id stay, and so do all rows that repeat an id that stays."""
    found = near_duplicates(spark, docs, words_per_shingle=words_per_shingle, radius=radius)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_copy"))
    return docs.join(dropped, docs["doc_id"] == dropped["_copy"], "left_anti")
