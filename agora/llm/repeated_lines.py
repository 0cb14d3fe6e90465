"""Remove lines that many documents share, from a corpus that keeps changing.

A table of exact reference counts says in how many documents each line occurs.
Sharded cuckoo filters hold the lines that reach the limit, at five bytes or so
each, and travel to the tasks, so that texts are never shuffled. Documents can be
added and deleted later: counts are adjusted, and lines that cross the limit are
inserted into or deleted from their shard's filter. Wrong hits of a filter are
looked up in the exact table beforehand and stored beside it, so results are exact
for every counted line.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = b" \t\n\v\f\r"
_SLOTS = 4
#: The share of its slots that a filter fills before it is built anew.
_LOAD = 0.8
_EMPTY = b""


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII white space at the ends and the case of A-Z don't count."""
    key = line.strip(BLANKS).lower()
    return xxhash.xxh3_128_digest(key) if key else _EMPTY


class CuckooFilter:
    """A set of 128-bit keys that supports deletion, with 32-bit fingerprints in buckets of four.

    Keys that find no free slot after ``kicks`` moves go to an exact ``stash``;
    ``wrong`` lists keys that hit the filter without being in the set.
    """

    def __init__(self, slots: bytes, stash: bytes = b"", wrong: bytes = b"") -> None:
        self.slots = np.frombuffer(slots, np.uint32).reshape(-1, _SLOTS).copy()
        self.stash = {stash[i : i + 16] for i in range(0, len(stash), 16)}
        self.wrong = {wrong[i : i + 16] for i in range(0, len(wrong), 16)}

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (_LOAD * _SLOTS)))))
        return cls(bytes(4 * _SLOTS * buckets))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low = keys[:, 0]
        marks = np.maximum(low & np.uint64(0xFFFFFFFF), np.uint64(1)).astype(np.uint32)
        first = ((low >> np.uint64(32)) & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        spread = (np.asarray(mark, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        return np.asarray(bucket) ^ (spread & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _put(self, mark: int, bucket: int) -> bool:
        free = np.flatnonzero(self.slots[bucket] == 0)
        if len(free):
            self.slots[bucket, free[0]] = mark
        return bool(len(free))

    def insert(self, keys: list[bytes], kicks: int = 200) -> None:
        for key, mark, first, second in zip(keys, *self._places(_halves(keys))):
            if self._put(mark, first) or self._put(mark, second):
                continue
            moves, bucket = [], int(second)
            for step in range(kicks):
                slot = step % _SLOTS
                moves.append((bucket, slot, self.slots[bucket, slot]))
                mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
                bucket = int(self._other(bucket, mark))
                if self._put(mark, bucket):
                    break
            else:
                for bucket, slot, old in reversed(moves):
                    self.slots[bucket, slot] = old
                self.stash.add(key)

    def delete(self, keys: list[bytes]) -> None:
        """Take out keys that were inserted before."""
        for key, mark, *buckets in zip(keys, *self._places(_halves(keys))):
            if key in self.stash:
                self.stash.remove(key)
                continue
            bucket = next(b for b in buckets if (self.slots[b] == mark).any())
            self.slots[bucket, np.flatnonzero(self.slots[bucket] == mark)[0]] = 0

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        hit = ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)
        for i in np.flatnonzero(hit) if self.wrong else ():
            hit[i] = keys[i].tobytes() not in self.wrong
        for i in np.flatnonzero(~hit) if self.stash else ():
            hit[i] = keys[i].tobytes() in self.stash
        return hit

    def row(self) -> dict[str, bytes]:
        return {"slots": self.slots.tobytes(), "stash": b"".join(sorted(self.stash)), "wrong": b"".join(sorted(self.wrong))}


def _halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys[:, 1] % np.uint64(shards)).astype(np.int64)


FILTER_SCHEMA = "shard int, slots binary, stash binary, wrong binary"


def _filter_table(shard: int, found: CuckooFilter) -> pa.Table:
    columns = {"shard": pa.array([shard], pa.int32())} | {k: pa.array([v], pa.binary()) for k, v in found.row().items()}
    return pa.table(columns)


@dataclass
class LineIndex:
    """``counts`` (``key``, ``shard``, ``n_docs``) and ``filters`` (one row per shard) of a corpus."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int


def _count(docs: DataFrame, text_column: str) -> DataFrame:
    """In how many documents each line key occurs; blank lines have no key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column(0).cast(pa.large_binary()):
                counts.update(set(map(line_key, (text.as_py() or b"").split(b"\n"))))
            counts.pop(_EMPTY, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["key", "n"]
            )

    return docs.select(text_column).mapInArrow(run, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n_docs"))


def _with_shard(counts: DataFrame, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _shards(_halves(batch.column(0).to_pylist()), shards)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int32())], ["key", "n_docs", "shard"])

    return counts.select("key", "n_docs").mapInArrow(run, "key binary, n_docs long, shard int")


def build_index(
    spark: SparkSession, docs: DataFrame, min_docs: int = 10, text_column: str = "text", keys_per_shard: int = 50_000
) -> LineIndex:
    """Count the lines of ``docs`` and build the filters of those in ``min_docs`` documents or more."""
    counts = _count(docs, text_column).checkpoint()
    shards = counts.where(F.col("n_docs") >= min_docs).count() // keys_per_shard + 1
    counts = _with_shard(counts, shards).checkpoint()

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = CuckooFilter.sized(max(len(table), keys_per_shard // 8))
        found.insert(sorted(table["key"].to_pylist()))
        return _filter_table(key[0].as_py(), found)

    filters = counts.where(F.col("n_docs") >= min_docs).groupBy("shard").applyInArrow(build, FILTER_SCHEMA)
    return _checked(spark, LineIndex(counts, filters.checkpoint(), min_docs, shards))


def revise(
    spark: SparkSession, index: LineIndex, added: DataFrame | None = None, deleted: DataFrame | None = None, text_column: str = "text"
) -> LineIndex:
    """The index after documents were added to or deleted from the corpus.

    Deleted documents must have been counted before. Adding documents and then
    deleting them restores all counts and decisions. A filter that runs full is built anew, larger.
    """
    changes = [_count(docs, text_column).withColumn("n_docs", F.col("n_docs") * sign)
               for docs, sign in ((added, 1), (deleted, -1)) if docs is not None]
    if not changes:
        return index
    change = _with_shard(changes[0].unionAll(changes[-1]) if len(changes) > 1 else changes[0], index.shards)
    old = index.counts.select("key", "shard", F.col("n_docs").alias("was"), F.lit(0).cast("long").alias("by"))
    new = change.select("key", "shard", F.lit(0).cast("long").alias("was"), F.col("n_docs").alias("by"))
    merged = old.unionAll(new).groupBy("key", "shard").agg(F.sum("was").alias("was"), F.sum(F.col("was") + F.col("by")).alias("n_docs"))
    merged = merged.checkpoint()
    limit = index.min_docs
    held = merged.where(F.col("n_docs") >= limit)
    room = index.filters.select("shard", (F.length("slots") / 4 * _LOAD).alias("room"))
    full = held.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).join(room, "shard").where("n > room").select("shard").checkpoint()
    crossed = merged.where((F.col("was") >= limit) != (F.col("n_docs") >= limit)).join(full, "shard", "left_anti")
    changed = crossed.unionByName(held.join(full, "shard", "left_semi"))
    kept = index.filters.join(full, "shard", "left_anti")

    def change_filter(key: tuple[pa.Scalar, ...], lines: pa.Table, filters: pa.Table) -> pa.Table:
        own = filters.to_pylist()
        found = CuckooFilter(own[0]["slots"], own[0]["stash"]) if own else CuckooFilter.sized(len(lines))
        rows = sorted(zip(lines["key"].to_pylist(), lines["n_docs"].to_pylist()))
        found.delete([k for k, n in rows if n < limit])
        found.insert([k for k, n in rows if n >= limit])
        return _filter_table(key[0].as_py(), found)

    filters = changed.groupBy("shard").cogroup(kept.groupBy("shard")).applyInArrow(change_filter, FILTER_SCHEMA)
    counts = merged.where("n_docs > 0").select("key", "n_docs", "shard")
    return _checked(spark, replace(index, counts=counts, filters=filters.checkpoint()))


def _blocks(spark: SparkSession, index: LineIndex, block_bytes: int) -> Iterator[dict[int, dict]]:
    """The filters by shard, in blocks of bounded size."""
    block, size = {}, 0
    for row in index.filters.toLocalIterator():
        own = row.asDict()
        if block and size + len(row.slots) > block_bytes:
            yield block
            block, size = {}, 0
        block[own.pop("shard")] = own
        size += len(row.slots)
    if block:
        yield block


def _hits(filters: dict[int, CuckooFilter], keys: list[bytes], shards: int) -> np.ndarray:
    """Which of ``keys`` the filters hold; blank lines' keys never are."""
    out = np.zeros(len(keys), bool)
    full = np.flatnonzero([bool(k) for k in keys])
    halves = _halves([keys[i] for i in full])
    numbers = _shards(halves, shards)
    order = np.argsort(numbers, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1):
        if len(part) and (found := filters.get(int(numbers[part[0]]))):
            out[full[part]] = found.contains(halves[part])
    return out


def _checked(spark: SparkSession, index: LineIndex, block_bytes: int = 1 << 28) -> LineIndex:
    """``index`` with each filter's wrong hits among the counted lines stored beside it."""
    shards, wrong = index.shards, None
    rare = index.counts.where(F.col("n_docs") < index.min_docs).select("key", "shard")
    for block in _blocks(spark, index, block_bytes):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(row["slots"], row["stash"]) for shard, row in shared.value.items()}
            for batch in batches:
                yield batch.filter(pa.array(_hits(filters, batch.column(0).to_pylist(), shards)))

        part = rare.mapInArrow(run, "key binary, shard int")
        wrong = part if wrong is None else wrong.unionAll(part)
    if wrong is None:
        return index
    listed = wrong.groupBy("shard").agg(F.collect_list("key").alias("keys"))
    joined = index.filters.drop("wrong").join(listed, "shard", "left")
    keys = F.unhex(F.array_join(F.transform(F.coalesce("keys", F.array()), F.hex), ""))
    return replace(index, filters=joined.select("shard", "slots", "stash", keys.alias("wrong")).checkpoint())


def drop_lines(
    spark: SparkSession, docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 1 << 28
) -> DataFrame:
    """Every document without the lines that the index holds: ``doc_id``, ``n_lines``, ``n_dropped``, ``text``.

    Texts are cut at ``\\n``; a NULL or empty text is one empty line. Blank lines stay.
    ``n_lines`` counts before dropping. A text that loses all lines is empty.
    Should the filters exceed ``block_bytes``, texts pass block after block in turn and are
    written in between, so that a task holds one block at a time.
    Other columns of ``docs`` are ignored.
    """
    shards = index.shards
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    out = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"),
        text.alias("text"),
    )
    for number, block in enumerate(_blocks(spark, index, block_bytes)):
        if number:
            out = out.checkpoint()
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(**row) for shard, row in shared.value.items()}
            for batch in batches:
                dropped, texts = batch.column(2).to_pylist(), []
                for i, text in enumerate(batch.column(3).cast(pa.large_binary())):
                    lines = text.as_py().split(b"\n")
                    hit = _hits(filters, list(map(line_key, lines)), shards)
                    dropped[i] += int(hit.sum())
                    texts.append(b"\n".join(line for line, gone in zip(lines, hit) if not gone))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_lines", "n_dropped", "text"],
                )

        out = out.mapInArrow(run, f"doc_id {kind}, n_lines long, n_dropped long, text string")
    return out
