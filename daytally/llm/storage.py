"""Cutting a plan with a table in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It is the one in `spark.checkpoint.dir`.  Without that setting, a local
    session gets a temporary folder; a cluster session is refused, since its
    executors don't see each other's disks.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and read from reliable storage from then on."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def tabled(rows: DataFrame, name: str) -> DataFrame:
    """As `stored`, but in a Parquet table: more compact, and of a size that the planner knows."""
    path = f"{shared_folder(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
