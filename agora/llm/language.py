"""Language identification with bit-sliced n-gram filters.

One Bloom filter answers for all languages at once: every slot holds a bitmask
with one bit per language, and the AND of an n-gram's slots is the set of
languages that contain it. A text's score for a language is the share of its
n-grams found there, corrected for the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM_BYTES = 5
_CHUNK_BYTES = 1 << 20
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Letters in lower case, bytes beyond ASCII as they are, everything else a space.
_SYMBOL = np.full(256, 32, np.uint8)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(97, 123)
_SYMBOL[128:] = np.arange(128, 256)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-grams of all ``texts``, as integers, and where each text's begin.

    Runs of spaces count as one, and every text is set between spaces, so that a
    text of one letter has n-grams too.
    """
    pad = b" " * (GRAM_BYTES - 2)
    sizes = np.fromiter((len(t) + 2 * len(pad) for t in texts), np.int64, len(texts))
    data = _SYMBOL[np.frombuffer(b"".join(x for t in texts for x in (pad, t, pad)), np.uint8)]
    starts = np.r_[0, np.cumsum(sizes)]
    space = data == 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    for i in range(len(pad)):
        keep[starts[:-1] + i] = keep[starts[1:] - 1 - i] = True
    new_starts = np.r_[0, np.cumsum(keep)][starts]
    data = data[keep].astype(np.uint64)
    count = len(data) - GRAM_BYTES + 1
    grams = np.zeros(count, np.uint64)
    for i in range(GRAM_BYTES):
        grams = (grams << np.uint64(8)) | data[i : i + count]
    inside = np.ones(count, bool)
    for i in range(1, GRAM_BYTES):
        inside[new_starts[1:-1] - i] = False
    return grams[inside], np.r_[0, np.cumsum(inside)][np.minimum(new_starts, count)]


def _batches(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about a megabyte, each with its first position."""
    texts, size, first = [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= _CHUNK_BYTES:
            yield first, texts
            texts, size, first = [], 0, i + 1
    if texts:
        yield first, texts


@dataclass
class LanguageModel:
    """``slots`` holds a bitmask of 64 languages per column; ``false_rate`` is each language's chance hit rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], slot_bits: int = 21) -> LanguageModel:
        """A model from each language's n-grams, the first language winning ties."""
        slots = np.zeros((max(1, -(-len(grams) // 64)), 1 << slot_bits), np.uint64)
        rates = []
        for i, values in enumerate(grams.values()):
            row, bit = slots[i // 64], np.uint64(1 << i % 64)
            for at in cls._slots_of(values, slot_bits):
                row[at] |= bit
            rates.append(float(((row & bit) != 0).mean()) ** len(_MULTIPLIERS))
        if len(grams) <= 8:
            slots = slots.astype(np.uint8)
        return cls(list(grams), slots, np.array(rates))

    @staticmethod
    def _slots_of(grams: np.ndarray, bits: int) -> list[np.ndarray]:
        return [(grams * np.uint64(m)) >> np.uint64(64 - bits) for m in _MULTIPLIERS]

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language, the corrected share of the text's n-grams in that language."""
        grams, starts = _grams(texts)
        first, second = self._slots_of(grams, self.slots.shape[1].bit_length() - 1)
        out = np.zeros((len(texts), len(self.languages)))
        total = np.diff(starts)
        for word, row in enumerate(self.slots):
            masks = row[first] & row[second]
            for i in range(64 * word, min(len(self.languages), 64 * word + 64)):
                hits = np.r_[0, np.cumsum((masks >> row.dtype.type(i % 64)) & row.dtype.type(1), dtype=np.int64)]
                found = (hits[starts[1:]] - hits[starts[:-1]]) / np.maximum(total, 1)
                out[:, i] = (found - self.false_rate[i]) / (1 - self.false_rate[i])
        return np.clip(out, 0, 1)


def train(
    spark: SparkSession,
    docs: DataFrame,
    lang_column: str = "lang",
    text_column: str = "text",
    texts_per_language: int = 2000,
    grams_per_language: int = 100_000,
    least_share: float = 0.1,
) -> LanguageModel:
    """Learn every language's ``grams_per_language`` most frequent n-grams from about ``texts_per_language`` labelled texts each.

    Rows without a language or text are ignored. The texts are those with the lowest
    hashes, so the same table gives the same model, and copies of a text count once. An n-gram belongs to a
    language if at least two of its texts hold it, or one where there are ten or fewer, and its frequency there is at least
    ``least_share`` of that in any language, which keeps out stray foreign words.
    """
    labelled = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text")
    )
    counts = dict(labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if not languages:
        return LanguageModel.build({})
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / counts[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _batches(batch.column(1)):
                langs = np.array(batch.column(0).slice(first, len(texts)).to_pylist(), dtype=object)
                grams, starts = _grams(texts)
                own = [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                for lang in dict.fromkeys(langs):
                    values, n = np.unique(np.concatenate([own[i] for i in np.flatnonzero(langs == lang)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    total = chosen.groupBy("lang").count().withColumnRenamed("count", "texts")
    found = chosen.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rates = found.join(total, "lang").select("gram", "n", F.struct((F.col("n") / F.col("texts")).alias("rate"), "lang", "n", "texts").alias("of"))
    held = rates.groupBy("gram").agg(F.max("of.rate").alias("top"), F.collect_list("of").alias("langs"))
    kept = held.select("gram", "top", F.explode("langs").alias("of")).where(
        (F.col("of.n") >= F.when(F.col("of.texts") > 10, 2).otherwise(1)) & (F.col("of.rate") >= least_share * F.col("top"))
    )
    commonest = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    ranked = kept.select("of.lang", "of.n", "gram").withColumn("rank", F.row_number().over(commonest))
    table = ranked.where(F.col("rank") <= grams_per_language).select("lang", "gram").toArrow()
    langs, grams = np.array(table["lang"].to_pylist(), dtype=object), table["gram"].to_numpy().view(np.uint64)
    # Four slots for every n-gram, within 2 to 128 MB for up to 64 languages.
    bits = min(24, max(21, (4 * len(grams)).bit_length()))
    return LanguageModel.build({lang: grams[langs == lang] for lang in languages}, bits)


def _has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or (not text.isascii() and any(c.isalpha() for c in text.decode("utf-8", "replace")))


def _judge(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    best, score = [names[:0]], [np.empty(0)]
    for _, texts in _batches(column):
        shares = np.c_[model.shares(texts), np.full(len(texts), -1.0)]
        lettered = np.fromiter(map(_has_letter, texts), bool, len(texts))
        top = np.where(lettered, shares.argmax(axis=1), len(names) - 1)
        best.append(names[top])
        score.append(np.maximum(shares[np.arange(len(texts)), top], 0))
    return np.concatenate(best), np.concatenate(score)


def predict(
    spark: SparkSession, docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

    The score is the share of the text's n-grams that the language knows. Texts
    without a letter, NULL and empty ones included, are ``und`` with score 0, and
    so is every text if the model knows no language. Ties go to the language with
    more labelled texts. Other columns of ``docs`` are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _judge(shared.value, batch.column(1))
            columns = [batch.column(0), pa.array(best, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_known(spark: SparkSession, docs: DataFrame, model: LanguageModel, least: float = 0.2, text_column: str = "text") -> DataFrame:
    """``docs`` without texts in no known language: ``und``, or a score below ``least``.

    All columns are returned unchanged, and rows stay where they are.
    """
    shared, place = spark.sparkContext.broadcast(model), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _judge(shared.value, batch.column(place))
            yield batch.filter(pa.array((best != UNKNOWN) & (score >= least), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training, decided by its id: one in ``folds`` is."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0
