"""Results must not depend on partitioning, row order, exported copies or hot accounts."""
import os
import random
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from agora.operators import report as P
from agora.sources.tables import read_table


def _root(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _sorted(df, key="id"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_report_ignores_copies_and_partitioning(spark):
    tables = [read_table(spark, _root(), n) for n in ("logs", "topics", "action_type", "status_type")]
    logs = tables[0]
    noisy = logs.unionByName(logs).repartition(5, F.rand(5))
    a = P.daily_activity_report(*tables, "2025-03-02", "2025-04-28").collect()
    b = P.daily_activity_report(noisy, *tables[1:], "2025-03-02", "2025-04-28").collect()
    assert a == b
