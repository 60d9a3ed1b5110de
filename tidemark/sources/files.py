"""Delimited text files: reading with a declared schema and writing with a
header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a quoted CSV file or folder with a header row and a declared
    schema (no inference pass over the data)."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", DATE_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as a CSV folder with a header row and no row numbers.

    ``path`` must not exist yet. ``single_file`` gathers the (small) result
    into one part file, keeping any sort order of ``df``.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", DATE_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
