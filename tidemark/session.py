"""Where jobs keep the tables they write.

Jobs that write tables, checkpoints or incremental state put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. Every run gets a
fresh sub-folder, so a job never overwrites or removes files it did not make.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A session that runs in one process (master ``local``) and names none gets a
    temporary folder. Anywhere else that folder would not be visible to other
    executors, so ``ValueError`` is raised.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "tidemark writes its tables and checkpoints there"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"
