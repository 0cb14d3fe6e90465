import random

from agora.llm import jobs, repeated_lines
from conftest import assert_same_rows, oracle


def test_matches_sql(spark, sf001):
    sql = jobs.SHARED_LINES_SQL.replace("FROM documents", f"FROM read_parquet('{sf001}/documents.parquet')")
    assert_same_rows(jobs.shared_lines(spark, sf001).toPandas(), oracle(sf001, sql))


def results(spark, docs, index):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in repeated_lines.drop_lines(spark, docs, index).collect()}


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "Notice \n own\n\n notice", 0), (4, "NOTICE\t\n\n", 0), (5, "\rnotice", 0),
            (None, "own words", 0), (7, "É\n" * 50_000, 0), (8, "é", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_docs int")
    got = results(spark, docs, repeated_lines.build_index(spark, docs, min_docs=3))
    assert got == {
        1: (1, 0, ""), 2: (1, 0, ""), 3: (4, 2, " own\n"), 4: (3, 1, "\n"), 5: (1, 1, ""),
        None: (1, 0, "own words"), 7: (50_001, 0, "É\n" * 50_000), 8: (1, 0, "é"),
    }
    none = docs.limit(0)
    assert results(spark, none, repeated_lines.build_index(spark, none)) == {}


def test_adding_and_deleting_documents_is_reversible(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(f"line {int(rng.expovariate(0.05))}" for _ in range(8))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first, rest = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    small = repeated_lines.build_index(spark, first, min_docs=5)
    grown = repeated_lines.revise(spark, small, added=rest)
    assert results(spark, docs, grown) == results(spark, docs, repeated_lines.build_index(spark, docs, min_docs=5))
    back = repeated_lines.revise(spark, grown, deleted=rest)
    assert results(spark, docs, back) == results(spark, docs, small) != results(spark, docs, grown)


def test_filter_keeps_every_key_when_crowded():
    keys = [repeated_lines.line_key(b"%d" % i) for i in range(4000)]
    crowded = repeated_lines.CuckooFilter.sized(1500)
    crowded.insert(keys[:3000])
    assert crowded.stash
    assert crowded.contains(repeated_lines._halves(keys[:3000])).all()
    crowded.delete(keys[:1000])
    held = crowded.contains(repeated_lines._halves(keys))
    assert held.tolist() == [False] * 1000 + [True] * 2000 + [False] * 1000


def test_many_filter_blocks(spark):
    rows = [(i, "\n".join(f"line {(i * 7 + j) % 90}" for j in range(30))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = repeated_lines.build_index(spark, docs, min_docs=20, keys_per_shard=20)
    assert index.shards > 2
    kept = repeated_lines.drop_lines(spark, docs, index, block_bytes=1)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in kept.collect()} == results(spark, docs, index)


def test_full_filters_grow(spark):
    def corpus(start, end):
        return spark.createDataFrame([(i, "\n".join(f"line {j}" for j in range(start, end))) for i in range(3)], "doc_id long, text string")

    index = repeated_lines.build_index(spark, corpus(0, 40), min_docs=2, keys_per_shard=100)
    before = index.filters.first()
    index = repeated_lines.revise(spark, index, added=corpus(40, 2000))
    after = index.filters.first()
    assert len(after.slots) > len(before.slots) and not after.stash
    assert all(n == dropped == 2000 for n, dropped, _ in results(spark, corpus(0, 2000), index).values())
