"""Compare the sources of a corpus by the words they use, language by language.

Web corpora hold the same text many times, so identical texts of a language are first
collapsed into one, with the number of times that each source has it. Each distinct text is then
cut into words once, and its counts are added as often as each source has it. Sources
are compared on exact whole numbers, and only words that two sources share are looked at
pair by pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.words import LETTERS, word_lists, word_table

TERMS = word_table(LETTERS)
#: Distinct terms and bytes of text that a task adds up before passing the sums on; bounds its memory.
MOST_TERMS = 400_000
MOST_BYTES = 1 << 26
#: A term's share of its source, in billionths.
UNIT = 1_000_000_000
SMOOTHING = 5


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies``, an array of (source, times), one row per different text of a language.

    Texts are shuffled once, after copies within a task are gone; the copies are counted by digest.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    by_source = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("times"))
    copies = by_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "times")).alias("copies"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, found_in, size = {}, {}, 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            documents = found_in[lang, source]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()),
                "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms.keys(), pa.binary()),
                "n": pa.array(terms.values(), pa.int64()),
                "documents": pa.array(map(documents.__getitem__, terms), pa.int64()),
            })

    for batch in batches:
        for lang, text, copies in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data, terms = text.as_py(), Counter()
            for words in word_lists(data, TERMS):
                terms.update(words)
            for copy in copies:
                key = lang, copy["source"]
                times, n, documents = copy["times"], counts.setdefault(key, Counter()), found_in.setdefault(key, Counter())
                n.update(terms if times == 1 else {term: times * count for term, count in terms.items()})
                documents.update(terms.keys() if times == 1 else dict.fromkeys(terms, times))
            size += len(data)
            if size >= MOST_BYTES or sum(map(len, counts.values())) >= MOST_TERMS:
                yield from passed_on()
                counts, found_in, size = {}, {}, 0
    yield from passed_on()


def term_counts(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """``lang``, ``term`` and ``uses``, an array of (source, n), for every term in ``min_docs`` documents of the language."""
    texts = distinct_texts(docs).withColumn("text", F.col("text").cast("binary"))
    # One shuffle serves both sums; tasks have added up their texts, so that even the commonest term has few rows.
    sums = texts.mapInArrow(_sums, "lang string, source string, term binary, n long, documents long").repartition("lang", "term")
    by_source = sums.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("documents").alias("documents")
    )
    return by_term.where(F.col("documents") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "uses")


def _share(n: Column | int, total: str, kept: str) -> Column:
    """1 + floor(UNIT * (n + SMOOTHING) / (total + SMOOTHING * kept)), exact at any size."""
    parts = (F.lit(n) if isinstance(n, int) else n) + SMOOTHING
    whole = F.call_function("div", parts.cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                            (F.col(total) + SMOOTHING * F.col(kept)).cast("decimal(20,0)"))
    return 1 + whole


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source apart.

    One row per ``lang``, ``source``, ``part`` and ``item``. Part ``pair`` holds every other source of
    the language, with the sum over all terms of the difference in their shares; part ``term`` holds
    the ``top`` terms whose share is furthest above that in the whole language. NULL languages, sources
    and texts count as empty ones, and repeated rows as documents of their own.
    """
    terms = term_counts(docs, min_docs).checkpoint()
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    uses = terms.select("lang", "term", F.inline("uses"))
    kept = terms.groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept"), F.sum(F.aggregate("uses", F.lit(0).cast("long"), lambda s, u: s + u["n"])).alias("lang_total")
    )
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
    # A source's share of terms that it never uses; without any kept term there is nothing to share.
    sizes = sizes.withColumn("rest", F.when(F.col("kept") > 0, _share(0, "total", "kept")).otherwise(0)).checkpoint()
    found = _pairs(terms, uses, sizes).unionByName(_terms(terms, sizes, top))
    return found.select("lang", "source", "part", "item", "value", "rank")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order))


def _terms(terms: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The terms with the largest lead of each source over its language."""
    in_lang = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["n"])
    uses = terms.select("lang", "term", in_lang.alias("lang_n"), F.inline("uses")).join(sizes, ["lang", "source"])
    lead = _share(F.col("n"), "total", "kept") - _share(F.col("lang_n"), "lang_total", "kept")
    leads = uses.select("lang", "source", F.col("term").alias("item"), lead.alias("value")).where("value > 0")
    return _ranked(leads, "term").where(F.col("rank") <= top)


def _pairs(terms: DataFrame, uses: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distance of every two sources of a language.

    If two sources used no term, each term would add the difference of their rests. Every
    different count of a source changes that by the same amount for all terms that have it, whatever the
    other source does; only terms that both use need a correction each.
    """
    def side(name: str) -> DataFrame:
        return sizes.select("lang", "kept", *[F.col(c).alias(f"{c}_{name}") for c in ("source", "rest")])

    def apart(a: str | Column, b: str | Column) -> Column:
        return F.abs(F.col(a) - F.col(b) if isinstance(a, str) else a - b)

    both = side("a").join(side("b").drop("kept"), "lang").where("source_a <> source_b")
    rests = apart("rest_a", "rest_b")
    empty = both.select("lang", "source_a", "source_b", (F.col("kept") * rests).alias("value"))

    alike = uses.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("terms"))
    alike = alike.join(sizes, ["lang", "source"]).select(
        "lang", F.col("source").alias("source_a"), "terms", _share(F.col("n"), "total", "kept").alias("share")
    )
    one = alike.join(both, ["lang", "source_a"]).select(
        "lang", "source_a", "source_b", (F.col("terms") * (apart("share", "rest_b") - rests)).alias("value")
    )
    one_sided = one.unionByName(one.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value"))

    shares = uses.join(sizes, ["lang", "source"]).select(
        "lang", "term", F.struct("source", _share(F.col("n"), "total", "kept").alias("share"), "rest").alias("use")
    )
    used_by = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list("use")).alias("uses"))
    firsts = used_by.select("lang", "uses", F.posexplode("uses").alias("place", "a"))
    shared = firsts.select("lang", "a", F.explode(F.slice("uses", F.col("place") + 2, F.size("uses"))).alias("b"))
    correction = (
        apart("a.share", "b.share") - apart("a.share", "b.rest") - apart("b.share", "a.rest") + apart("a.rest", "b.rest")
    )
    half = shared.groupBy("lang", F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")).agg(F.sum(correction).alias("value"))
    corrections = half.unionByName(half.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value"))

    parts = empty.unionByName(one_sided).unionByName(corrections)
    summed = parts.groupBy("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item")).agg(F.sum("value").alias("value"))
    return _ranked(summed, "pair")
