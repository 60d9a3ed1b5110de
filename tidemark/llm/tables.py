"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path

#: A run of blanks between words.
BLANKS = r"[\x20\x09-\x0D]+"
#: A word.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's settings while a table is written: the shuffle files of a query go when it ends, and Python gets
#: long texts in batches of so many bytes, as each task holds several copies of a batch outside the heap.
WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
#: What removes the tables kept so far by the work that ``keep_result`` does.
_PASSING: ContextVar[list[Callable[[], None]] | None] = ContextVar("passing", default=None)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table with the schema of its files."""
    return spark.read.parquet(table_path(data_dir, table))


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read: nothing is
    computed twice, and a lost executor costs no earlier step. For the same
    reason nobody needs the shuffle files of ``df`` again, and they go at once.
    """
    return keep_for_now(df, job)[0]


def keep_for_now(df: DataFrame, job: str) -> tuple[DataFrame, Callable[[], None]]:
    """``keep``, and a function that removes the files when nothing will read them any more."""
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name, None) for name in WRITING}
    try:
        for name, value in WRITING.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    if (passing := _PASSING.get()) is not None:
        passing.append(remove)
    return spark.read.schema(df.schema).parquet(path), remove


def keep_result(work: Callable[[], DataFrame], job: str) -> DataFrame:
    """``keep(work(), job)``; the tables that ``work`` keeps on its way are removed when the result is written."""
    passing: list[Callable[[], None]] = []
    outer = _PASSING.set(passing)
    try:
        result, remove = keep_for_now(work(), job)
        passing.remove(remove)
    finally:
        _PASSING.reset(outer)
        for done in passing:
            done()
    if (around := _PASSING.get()) is not None:
        around.append(remove)
    return result


def bucket_of(column: str, out_of: int) -> Column:
    """``crc32(column as text) mod out_of``; a null counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % out_of
