"""Runnable jobs of the corpus operators over a folder of tables.

Every job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` in full and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    byte_pairs,
    decontaminate,
    exact_dedup,
    html_text,
    language,
    neighbours,
    personal_data,
    repeated_lines,
    resampling,
    simhash,
    source_audit,
    token_counts,
    urls,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of documents with the same text."""
    marked = exact_dedup.mark_copies(_table(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by three or fewer differing bits."""
    found = simhash.near_duplicates(spark, _table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's shingles found."""
    return decontaminate.leaks(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, root, "documents")
    model = language.train(spark, docs.where(~language.held_out()))
    return language.predict(spark, docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    docs = _table(spark, root, "documents")
    kept = repeated_lines.drop_lines(spark, docs, repeated_lines.build_index(spark, docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


SHARED_LINES_SQL = """
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM docs
),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (WHERE key IN (FROM shared)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE key NOT IN (FROM shared)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of all documents, and how many characters of each fit into ``limit`` tokens.

    ``tokenizers`` is the folder of vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.prefix_counts(_table(spark, root, "documents"), vocabulary)
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
        token_counts.characters_within("steps", F.lit(limit)).alias("characters_within_limit"),
    )


PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page may enter the corpus, by its address."""
    model = urls.train(urls.example_addresses(spark))
    return urls.judge(_table(spark, root, "pages"), PAGE_RULES, model)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, and secret keys."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    digest = F.sha2(F.col("formal").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans", "n_secret", "n_learned", "n_found")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what its site puts around it."""
    found = html_text.extract(_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as token ids and back as bytes, each as a digest.

    ``tokenizers`` is the folder of vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    codec = byte_pairs.Codec(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = codec.decode(codec.encode(_table(spark, root, "documents")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and the tenth of them drawn by that."""
    scored = resampling.importance(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return resampling.resample(spark, scored).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and what sets each apart."""
    return source_audit.divergence(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """The nearest neighbours, among all vectors, of those whose id is divisible by ``every``."""
    return neighbours.nearest(spark, _table(spark, root, "embeddings"), F.col("vec_id") % every == 0, k)
