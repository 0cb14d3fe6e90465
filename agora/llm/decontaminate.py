"""Find benchmark items inside training documents, however long the documents are.

An item is a short set of word shingles, a document a long one, so the search is
for containment, not for similarity. Items are partitioned by their number of
shingles. Each partition has a sketch size: of an item with ``n`` shingles, of
which ``need`` must occur, the ``n - need + 1`` smallest MinHash values are kept. A
document that holds enough of the item then holds at least one of those shingles,
so no leak is missed. Documents that hit a sketch are verified by comparing the
item's shingles with the document's, word by word.

Sketches go to the tasks in blocks of bounded size; a larger benchmark takes more
passes over the documents, not more memory.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Scripts written without spaces, in which every character counts as a word: those of
# South-East Asia, Han, Kana, Bopomofo and Yi.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x2FDF),
    (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF),
    (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)
_VARIANTS = ((0xFE00, 0xFE0F), (0xE0100, 0xE01EF))


def _kinds() -> np.ndarray:
    """What each code point is: 0 outside words, 1 a part of a word, 2 a word of its own."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for run in re.finditer(r"[^\W_]+", "".join(map(chr, range(len(kinds))))):
        kinds[run.start() : run.end()] = 1
    # Accents and vowel signs belong to their letter's word.
    for code in range(0x300, 0x20000):
        if unicodedata.category(chr(code)) in ("Mn", "Mc"):
            kinds[code] = 1
    for low, high in _VARIANTS:
        kinds[low : high + 1] = 0
    for low, high in _UNSPACED:
        kinds[low : high + 1] *= 2
    return kinds


_KIND = _kinds()
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_TABLE_BITS = 22
_CHUNK_CHARS = 1 << 20


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _bounds(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last position of every word; no word reaches from one text into the next."""
    kinds = _KIND[codes]
    joined = (kinds[:-1] == 1) & (kinds[1:] == 1)
    inner = offsets[(offsets > 0) & (offsets < len(codes))]
    joined[inner - 1] = False
    begins, ends = kinds != 0, kinds != 0
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    return np.flatnonzero(begins), np.flatnonzero(ends)


def words(folded: str) -> list[str]:
    """The words of a case-folded text: runs of letters and digits, single characters in scripts without spaces."""
    begins, ends = _bounds(_codes(folded), np.empty(0, np.int64))
    return [folded[a:b] for a, b in zip(begins.tolist(), (ends + 1).tolist())]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class _Hasher:
    """Hashes all shingles of a run of texts at once."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def words(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word and the number of the text it is in."""
        if len(codes) + 1 > len(self.up):
            self.up, self.down = (_powers(x, max(len(codes) + 1, _CHUNK_CHARS)) for x in (_BASE, _UNBASE))
        begins, ends = _bounds(codes, offsets)
        sums = np.cumsum(codes * self.up[: len(codes)], dtype=np.uint64)
        before = np.where(begins > 0, sums[begins - 1], np.uint64(0))
        return _mix((sums[ends] - before) * self.down[begins]), np.searchsorted(offsets, begins, "right") - 1

    @staticmethod
    def shingles(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        count = max(0, len(hashes) - size + 1)
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + hashes[i : i + count]
        whole = texts[:count] == texts[size - 1 : size - 1 + count]
        return _mix(total[whole]), texts[:count][whole]


def _shingle_set(found: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(found[i:] for i in range(size))))


class Sketches:
    """MinHash sketches of benchmark items, partitioned by shingle length and number of shingles."""

    def __init__(self, items: list[tuple[object, str | None]], shingle: int, least: float) -> None:
        self.sets: list[tuple[object, int, set[tuple[str, ...]], int]] = []
        owners: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        hasher = _Hasher()
        for item_id, text in items:
            found = words((text or "").casefold())
            if not found:
                continue
            size = min(shingle, len(found))
            grams = _shingle_set(found, size)
            need = int(np.ceil(least * len(grams) - 1e-9))
            codes = _codes(" ".join(found))
            hashes, _ = hasher.shingles(*hasher.words(codes, np.array([0, len(codes)])), size)
            for value in np.unique(hashes)[: len(grams) - need + 1]:
                owners[size][int(value)].append(len(self.sets))
            self.sets.append((item_id, size, grams, need))
        self.owners = {size: dict(of) for size, of in owners.items()}

    def tables(self) -> dict[int, np.ndarray]:
        """For each shingle length, which leading bits any sketch value has."""
        out = {}
        for size, of in self.owners.items():
            out[size] = np.zeros(1 << _TABLE_BITS, bool)
            out[size][np.fromiter(of, np.uint64, len(of)) >> np.uint64(64 - _TABLE_BITS)] = True
        return out

    def verify(self, folded: str, candidates: set[int]) -> Iterator[tuple[object, int, int]]:
        """Items of ``candidates`` that a case-folded text holds: id, shingles found and shingles in all."""
        found = words(folded)
        grams: dict[int, set[tuple[str, ...]]] = {}
        for i in sorted(candidates):
            item_id, size, wanted, need = self.sets[i]
            if size not in grams:
                grams[size] = _shingle_set(found, size)
            shared = len(wanted & grams[size])
            if shared >= need:
                yield item_id, shared, len(wanted)


def _chunks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The case-folded texts in runs of about a million characters, each with its first position."""
    texts, size, first = [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        texts.append((text.as_py() or b"").decode("utf-8", "replace").casefold())
        size += len(texts[-1])
        if size >= _CHUNK_CHARS:
            yield first, texts
            texts, size, first = [], 0, i + 1
    if texts:
        yield first, texts


def leaks(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    least: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = 16_000_000,
) -> DataFrame:
    """Benchmark items of which a document holds at least ``least`` of the shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``, one row per document row and item.
    Case is folded by Unicode, so that ``SS`` equals sharp s, and punctuation of any kind ends a
    word. An item with fewer words than a shingle is one shingle of all its words. Items
    without words, and NULL or empty texts, match nothing; rows repeated in either
    table match repeatedly. Other columns of both tables are ignored.
    """
    schema = StructType(
        [StructField("doc_id", docs.schema[id_column].dataType), StructField("item_id", benchmark.schema["item_id"].dataType)]
    ).add("containment", "double")
    total = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // block_chars + 1
    texts = docs.select(id_column, F.col(text_column).cast("string"))
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        part = _search(texts, spark.sparkContext.broadcast(Sketches([tuple(r) for r in rows], shingle, least)), schema)
        found = part if found is None else found.unionAll(part)
    return found


def _search(texts: DataFrame, shared: Broadcast, schema: StructType) -> DataFrame:
    item_type = to_arrow_type(schema["item_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches, hasher = shared.value, _Hasher()
        tables = sketches.tables()
        for batch in batches:
            out: list[tuple[int, object, float]] = []
            for start, folded in _chunks(batch.column(1)):
                offsets = np.cumsum([0, *map(len, folded)])
                hashes, of = hasher.words(_codes("".join(folded)), offsets)
                candidates: dict[int, set[int]] = defaultdict(set)
                for size, table in tables.items():
                    values, at = hasher.shingles(hashes, of, size)
                    maybe = np.flatnonzero(table[values >> np.uint64(64 - _TABLE_BITS)])
                    for value, text in zip(values[maybe].tolist(), at[maybe].tolist()):
                        candidates[text].update(sketches.owners[size].get(value, ()))
                for text, items in sorted(candidates.items()):
                    for item_id, n, m in sketches.verify(folded[text], items):
                        out.append((start + text, item_id, n / m))
            at, items, shares = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(items, item_type), pa.array(shares, pa.float64())], schema.names
            )

    return texts.mapInArrow(run, schema)


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = leaks(spark, docs, benchmark, shingle, least).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, docs["doc_id"] == found["_leak"], "left_anti")
