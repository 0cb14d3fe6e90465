import hashlib

from agora.llm import exact_dedup, jobs
from conftest import assert_same_rows, oracle

SCHEMA = "doc_id long, text string, digest string, keep_id int"


def test_matches_sql(spark, sf001):
    assert_same_rows(jobs.exact_copies(spark, sf001).toPandas(), corpus_sql(sf001, jobs.EXACT_COPIES_SQL))


def corpus_sql(root, sql):
    return oracle(root, sql.replace("FROM documents", f"FROM read_parquet('{root}/documents.parquet')"))


def test_odd_rows(spark):
    long_text = "word " * 100_000
    rows = [(1, None, "x", 1), (2, "", "x", 2), (3, "a", None, None), (4, "a ", "y", 3), (9, "a", "y", 3),
            (5, long_text, "", 0), (6, long_text, "", 0), (7, "A", "", 0), (None, "a", "", 0), (None, "only", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, bytes(r.digest)): (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).digest()

    assert got == {
        (1, sha("")): (2, 2, False), (2, sha("")): (2, 2, True),
        (3, sha("a")): (9, 3, False), (9, sha("a")): (9, 3, True), (None, sha("a")): (9, 3, False),
        (4, sha("a ")): (4, 1, True), (7, sha("A")): (7, 1, True),
        (5, sha(long_text)): (6, 2, False), (6, sha(long_text)): (6, 2, True),
        (None, sha("only")): (None, 1, True),
    }
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "4", "6", "7", "9", "None"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0


def test_hot_group_is_combined_across_slices(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'copy', concat('own ', id)) AS text")
    sizes = exact_dedup.copy_groups(docs).where("group_size > 1").collect()
    assert [(r.keep_id, r.group_size) for r in sizes] == [(4998, 1667)]


def test_columns_with_any_name(spark):
    from agora.llm import decontaminate, simhash

    names = ["_digest", "_keep", "_copy", "_leak", "digest", "body", "component_id"]
    docs = spark.createDataFrame([(i, "same words in every copy", *names) for i in range(3)], ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, "some other benchmark text of seven words")], "item_id long, text string")
    for kept, n in ((exact_dedup.drop_copies(docs), 1), (simhash.drop_near_copies(spark, docs), 1), (decontaminate.drop_leaks(spark, docs, items), 3)):
        assert kept.columns == docs.columns and kept.count() == n
