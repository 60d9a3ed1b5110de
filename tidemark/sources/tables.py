"""Reading input tables and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


class Tables:
    """Lazy access to the input tables of one data folder.

    ``Tables(spark, data_dir).subscription_fact`` reads that table with its
    declared schema; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return read_table(self.spark, self.data_dir, table)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    small: bool = False,
) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return it read back.

    ``partition_by`` lays the table out in one folder per value (months, for
    the monthly tables), so later reads of a month range prune folders.
    ``small`` marks a result that is mostly small (a few rows per month and
    key): it is gathered into as few files as its size allows. A large partitioned table is rebalanced on
    its partition columns first, so each folder gets a few well-sized files
    rather than one file per task. Reading the written table back cuts the
    lineage for later steps.
    """
    writer = df
    if small:
        writer = writer.hint("rebalance")
    elif partition_by:
        # Let adaptive execution size the write tasks: hot folders are split
        # over several tasks and small ones are combined.
        writer = writer.hint("rebalance", *partition_by)
    if sort_within:
        writer = writer.sortWithinPartitions(*sort_within)
    w = writer.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)
