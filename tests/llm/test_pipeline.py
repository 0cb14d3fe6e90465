import hashlib

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    # Documents made up for this test.
    def prose(start):
        return " ".join(f"the word{(start * 7919 + i * i) % 5000} of" for i in range(120))

    item = "benchmark question about seven purple elephants crossing a frozen river at night"
    rows = [
        (1, prose(1), "en", "s", None), (2, prose(1), "en", "s", 0), (3, prose(2), None, "s", 0), (4, prose(2) + " end", "en", None, 0),
        (5, prose(3) + " " + item + ". " + prose(4), "en", "s", 0), (6, None, "en", "s", 0), (7, "123 456 !!", None, "s", 0),
        (8, prose(5), "en", "s", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 5, 8], [2, 3, 4, 5, 8], [2, 3, 5, 8], [2, 3, 8]]
    texts = {r[0]: r[1] for r in rows}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert row.doc_id in kept[-1] and row.n_tokens == len(row.ids)
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
