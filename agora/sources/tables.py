"""Parquet table I/O with the declared schemas.

A table lives at ``<root>/<name>.parquet``. The log may be stored partitioned by
calendar day (``day=YYYY-MM-DD`` folders), so a date filter prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora import schema as S
from agora.session import child_folders, is_directory, path_exists

PARTITION_COLUMN = {"logs": ("day", "time")}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, keep_partition: bool = False) -> DataFrame:
    """Read one table with its declared schema; no type is inferred from the data.

    With ``keep_partition`` a log stored partitioned by day keeps its ``day``
    column, so a date filter on it prunes whole folders.
    """
    declared = S.SCHEMAS[name]
    columns = [F.col(f.name).cast(f.dataType) for f in declared.fields]
    if keep_partition and name in PARTITION_COLUMN:
        part = PARTITION_COLUMN[name][0]
        schema = T.StructType([*declared.fields, T.StructField(part, T.DateType(), True)])
        df = spark.read.schema(schema).parquet(table_path(root, name))
        return df.select(*columns, F.col(part))
    df = spark.read.schema(declared).parquet(table_path(root, name))
    return df.select(*columns)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The log, with its ``day`` column if it is stored in day folders, so that a date range reads only those."""
    path, name = table_path(root, "logs"), PARTITION_COLUMN["logs"][0]
    in_folders = is_directory(spark, path) and any(f"/{name}=" in folder for folder in child_folders(spark, path))
    return read_table(spark, root, "logs", keep_partition=in_folders)


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], S.SCHEMAS[name])


def lookup_frame(spark: SparkSession, name: str) -> DataFrame:
    """The seeded rows of a lookup table."""
    return spark.createDataFrame(S.LOOKUP_ROWS[name], S.SCHEMAS[name])


def dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """The three seeded lookups: eight actions, two statuses, two entity kinds."""
    return {name: lookup_frame(spark, name) for name in S.LOOKUP_TABLES}


def _conform(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.SCHEMAS[name].fields])


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as table ``name``; the log is partitioned by calendar day.

    A new table may not replace an existing one: jobs that change a table write
    the new version to a fresh folder, and only ``append`` adds to a table.
    """
    out = _conform(df, name)
    writer = out
    if name in PARTITION_COLUMN:
        part, source = PARTITION_COLUMN[name]
        # Gathers each day's rows, large days in several parts, so that a day gets few files.
        writer = out.withColumn(part, F.to_date(source)).hint("rebalance", part)
        writer.write.mode(mode).partitionBy(part).parquet(table_path(root, name))
    else:
        writer.write.mode(mode).parquet(table_path(root, name))


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a table, keeping its declared column order and types."""
    write_table(df, root, name, mode="append")


def create_tables(spark: SparkSession, root: str) -> None:
    """Create every forum table under a new ``root``: lookups seeded, fact tables empty."""
    for name in S.LOOKUP_TABLES:
        write_table(lookup_frame(spark, name), root, name)
    for name in S.FACT_TABLES:
        write_table(empty_table(spark, name), root, name)


# Children are emptied before their parents, as a restricting database would need.
RESET_ORDER = ("logs", "payloads", "messages", "topics", "users")


def reset_tables(spark: SparkSession, root: str, target: str) -> None:
    """Write the empty state of ``root`` to the folder ``target``: the log and
    the entity tables empty with their declared schemas, the lookups unchanged.

    New ids are always one above the largest stored id, so the empty tables
    restart numbering at 1. The tables under ``root`` are left as they are. Tables
    that ``target`` already has stay as they are, so a repeated reset changes
    nothing; if one of them holds rows that a reset would lose, it fails first.
    """
    stored = [name for name in (*RESET_ORDER, *S.LOOKUP_TABLES) if path_exists(spark, table_path(target, name))]
    for name in stored:
        if name in RESET_ORDER and not read_table(spark, target, name).isEmpty():
            raise ValueError(f"{table_path(target, name)} holds rows; reset into a folder of its own")
    for name in (*RESET_ORDER, *S.LOOKUP_TABLES):
        if name not in stored:
            table = empty_table(spark, name) if name in RESET_ORDER else read_table(spark, root, name)
            write_table(table, target, name)


def table_counts(spark: SparkSession, root: str, names=S.FORUM_TABLES) -> DataFrame:
    """One row per table with its row count, read back from storage."""
    frames = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
