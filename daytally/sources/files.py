"""Readers for raw text files: per-metric CSV files and digest documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.sources.xml_export import DEFAULT_SUBJECT_RE

DEFAULT_METRIC_RE = r"([A-Za-z]+)\.csv$"


def read_metric_csv_lines(
    spark: SparkSession, paths, subject_re: str = DEFAULT_SUBJECT_RE, metric_re: str = DEFAULT_METRIC_RE
) -> DataFrame:
    """Per-metric CSV files as the ``metric_csv_lines`` layout: one row per line
    with file_id (stable hash of the path), subject_id and metric (from the
    path), line_no from 1 and the line without its terminator.

    A file is read whole and split into lines inside its row, so line numbers
    are exact without a global ordering; a trailing newline does not create
    an extra line.
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("value"), F.col("_metadata.file_path").alias("path"))
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", subject_re, 1).try_cast("long").alias("subject_id"),
        F.regexp_extract("path", metric_re, 1).alias("metric"),
        F.posexplode(lines).alias("pos", "line"),
    ).select("file_id", "subject_id", "metric", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_documents(spark: SparkSession, paths, subject_re: str = DEFAULT_SUBJECT_RE) -> DataFrame:
    """Whole text files as documents (brief_id from the path, subject_id from the
    path, report_date from a ``YYYYMMDD`` in the file name, text as read).
    Use :func:`daytally.operators.messages.brief_documents` to strip them and
    drop empty ones."""
    files = spark.read.text(paths, wholetext=True).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"))
    day = F.regexp_extract("path", r"([0-9]{8})[^/]*$", 1)
    return files.select(
        F.xxhash64("path").alias("brief_id"),
        F.regexp_extract("path", subject_re, 1).try_cast("long").alias("subject_id"),
        F.to_date(F.nullif(day, F.lit("")), "yyyyMMdd").alias("report_date"),
        "text",
    )
