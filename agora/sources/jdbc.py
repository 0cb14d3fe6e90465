"""Relational database I/O through Spark's JDBC source.

Reads are split into parallel ranges of a numeric column; writes are batched
inserts of rows that already satisfy the target table's rules, with the
rejected rows returned instead of failing the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S


def _ddl(name: str) -> str:
    """The declared schema of a table as a JDBC ``customSchema`` string."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in S.SCHEMAS[name].fields)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, read by the database itself."""
    row = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str = "logs",
    partition_column: str = "id",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    Spark's range split sends values below the first stride and NULLs to the
    first range and values above the last to the last range, so no row is lost
    or read twice at range edges. Columns get the declared types of ``name``;
    times are read without a time zone.
    """
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, partition_column, props)
    return (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(num_partitions),
            customSchema=_ddl(name),
            preferTimestampNTZ="true",
            **props,
        )
        .load()
        .select(*[F.col(f.name).cast(f.dataType) for f in S.SCHEMAS[name].fields])
    )


def insert_violations(df: DataFrame, name: str) -> DataFrame:
    """Rows the table's rules forbid, with ``reason``: a required value missing or
    a string longer than its column allows."""
    reasons = []
    for column in S.REQUIRED.get(name, []):
        reasons.append(F.when(F.col(column).isNull(), F.lit(f"{column} is required")))
    for column in S.CHAR_LIMITS.get(name, []):
        reasons.append(F.when(F.char_length(column) > S.MAX_CHARS, F.lit(f"{column} exceeds {S.MAX_CHARS} characters")))
    for column in S.BYTE_LIMITS.get(name, []):
        reasons.append(F.when(F.octet_length(column) > S.MAX_TEXT_BYTES, F.lit(f"{column} exceeds {S.MAX_TEXT_BYTES} bytes")))
    return df.withColumn("reason", F.coalesce(*reasons) if reasons else F.lit(None).cast("string"))


def write_jdbc(
    df: DataFrame, url: str, table: str, name: str = "users", batchsize: int = 1000, properties: dict | None = None
) -> DataFrame:
    """Insert the rows of ``df`` that satisfy the rules of ``name`` into ``table``
    in batches of ``batchsize``; returns the rows not inserted, with their reason."""
    checked = insert_violations(df, name)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    column_types = ", ".join(f"{c} VARCHAR({S.MAX_CHARS})" for c in S.CHAR_LIMITS.get(name, []))
    writer = good.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batchsize), **(properties or {}))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("append").save()
    return checked.where(F.col("reason").isNotNull())
