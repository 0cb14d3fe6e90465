import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from agora.llm import jobs, resampling

# Invented texts: repeated and empty ones, accents, a word longer than any list of frequent words takes.
TEXTS = [
    "The cat sat on the mat, the CAT sat.", "The cat sat on the mat, the CAT sat.", None, "", "...", "naïve Äpfel and 12 apples\x85here",
    "x" * 300 + " end", "query engine join shuffle " * 8, "join the shuffle " * 3000, "日本語 テキスト",
]
TARGET = ["shuffle join plan", "join order", None]


def by_hand(docs, target, longest, buckets, percent, min_words, seed=2024):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus = {doc: features(text) for doc, text in docs}
    s, t = Counter(b for _, found in corpus.values() for b in found), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for doc, (n_words, found) in corpus.items():
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[doc] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fitting = sorted((-row[3], doc) for doc, row in rows.items() if row[0] >= min_words)
    for rank, (_, doc) in enumerate(fitting[: percent * len(fitting) // 100], 1):
        rows[doc][4] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_a_plain_loop(spark, longest, monkeypatch):
    monkeypatch.setattr(resampling, "WINDOW", 50)
    docs = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("of the source")).repartition(5)
    scored = resampling.importance(frame, spark.createDataFrame([(t,) for t in TARGET], "text string"), longest, buckets=97)
    got = resampling.resample(spark, scored, percent=30, min_words=2)
    assert {row[0]: list(row[1:]) for row in got.collect()} == by_hand(docs, TARGET, longest, 97, 30, 2)
    kept = resampling.keep_drawn(frame, got)
    assert kept.columns == frame.columns and kept.count() == got.where("rank IS NOT NULL").count()


def test_frequent_words_only_save_time(spark):
    frequent = resampling.frequent_features(spark.createDataFrame([(t,) for t in TEXTS], "text string"), 2, share=0.01)
    assert b"join" in frequent and b"the shuffle" in frequent and len(frequent) <= 100
    with_them, without = (resampling.FeatureHasher(2, 1000, known) for known in (frequent, []))
    for text in TEXTS:
        data = None if text is None else text.encode()
        with_them.load(), without.load()
        assert [b.tolist() for _, b in with_them.buckets_of(data)] == [b.tolist() for _, b in without.buckets_of(data)]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(spark, resampling.importance(nothing, nothing)).collect() == []


def test_job_over_all_documents(spark, small):
    got = jobs.resampled_documents(spark, small)
    assert got.dtypes == [("doc_id", "bigint"), ("n_features", "bigint"), ("weight", "bigint"), ("score", "bigint"), ("rank", "bigint"), ("n_words", "bigint")]
    docs = [tuple(row) for row in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    target = [row.text for row in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    expected = by_hand(docs, target, 1, 10000, 10, 20)
    assert {row.doc_id: [row.n_words, row.n_features, row.weight, row.score, row.rank] for row in got.collect()} == expected
