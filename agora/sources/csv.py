"""CSV export of small reports.

A report's folder keeps every version that was written, each in a folder of its
own named by time; the newest is the current report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.session import child_folders


def write_report_csv(df: DataFrame, path: str, order_by: str = "day") -> None:
    """Write a report as one CSV file with a header, as the current version under ``path``.

    Reports hold one row per day or week, so gathering them into one partition
    is bounded by the calendar, not by the size of the log.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H-%M-%S.%f")
    (
        df.coalesce(1)
        .sortWithinPartitions(order_by)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(f"{path.rstrip('/')}/{version}")
    )


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a report with its declared column types."""
    return spark.read.schema(schema).option("header", True).csv(max(child_folders(spark, path)))
