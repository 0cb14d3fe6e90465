import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import jobs, neighbours


def inner_product(a, b):
    total = 0.0  # the built-in sum would compensate rounding errors
    for x, y in zip(a, b):
        total += x * y
    return total


def by_hand(rows, every, k):
    """All pairs in a plain loop."""
    usable = {}
    for i, vector in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            usable[i] = [float(np.float32(x)) for x in vector]
    found = {}
    for q, a in usable.items():
        if q % every == 0:
            near = sorted((-inner_product(a, b), i) for i, b in usable.items() if i != q and len(a) == len(b))
            found.update({(q, rank): (i, -score) for rank, (score, i) in enumerate(near[:k], 1)})
    return found


def as_dict(found):
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}


@pytest.fixture
def small_tiles(monkeypatch):
    for name, value in {"SIDE_BYTES": 4 * 8 * 40, "QUERIES": 7, "ROWS": 33}.items():
        monkeypatch.setattr(neighbours, name, value)


def test_equals_a_plain_loop(spark, small_tiles):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 8)) * 10.0 ** random.integers(-3, 4, size=(400, 1))
    vectors[50:150] = vectors[0]  # many equal vectors
    vectors[150:200] = vectors[1] + random.normal(size=(50, 8)) * 1e-5  # and nearly equal ones
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (404, []), (408, [0.0] * 8), (412, [math.nan] * 8), (416, [1.0, None] * 4), (420, [math.inf] * 8), (424, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + rows[:60], "vec_id long, embedding array<float>").withColumn("rank", F.lit(1))
    found = neighbours.nearest(spark, frame.repartition(6), F.col("vec_id") % 4 == 0, 5)
    assert as_dict(found) == by_hand(rows, 4, 5)


def test_fewer_rows_than_wanted(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert as_dict(neighbours.nearest(spark, frame, F.col("vec_id") == 0, 20)) == {(0, 1): (2, 0.0), (0, 2): (1, -1.0)}
    assert neighbours.nearest(spark, frame.limit(0), F.col("vec_id") == 0, 20).collect() == []


def test_job_over_all_vectors(spark, small):
    found = jobs.nearest_vectors(spark, small)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    rows = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert as_dict(found) == by_hand(rows, 20, 20)
