"""File sinks.

Partitioned outputs are written with dynamic partition overwrite, so a rerun
replaces exactly the partitions (subjects, dates) it produces and leaves the
others alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df``.

    The rows are rebalanced on the partition columns first: adaptive execution
    then coalesces small write tasks and splits a partition value that holds
    a large share of the rows, so each folder gets few, reasonably sized files.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_text_files(
    lines: DataFrame, path: str, key: str, order: str, text: str = "line", file_name: str = "part.csv"
) -> DataFrame:
    """Write one text file per ``key`` value, ``<path>/<key>=<value>/<file_name>``:
    its lines in ``order``, joined by newlines, with no final newline.

    Spark's text writer always ends a file with its line separator, so the
    files are streamed by the tasks themselves through ``pyarrow.fs`` (local,
    HDFS and object-store URIs).  Rows are hash-partitioned on the key and
    sorted within partitions, so each key's lines arrive contiguously in one
    task and are streamed, never gathered.  A file is written under a
    temporary name and moved into place, so a retried task simply replaces
    it, and a rerun replaces the files of the keys it writes.  Returns the
    manifest (key, file, lines) written to ``<path>/_manifest``.
    """
    import pandas as pd

    root = qualified(lines.sparkSession, path).rstrip("/")

    def stream(batches):
        import pyarrow.fs as pafs

        if root.startswith("file:"):
            fs, base = pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
        elif "://" in root:
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        state = {"key": None, "out": None, "tmp": None, "final": None, "n": 0}
        written = []

        def close():
            if state["out"] is not None:
                state["out"].close()
                fs.move(state["tmp"], state["final"])
                written.append((state["key"], state["final"], state["n"]))
            state.update(out=None, n=0)

        for pdf in batches:
            for k, t in zip(pdf[key].tolist(), pdf[text].tolist()):
                if state["out"] is None or k != state["key"]:
                    close()
                    folder = f"{base}/{key}={k}"
                    fs.create_dir(folder, recursive=True)
                    state["key"] = k
                    state["final"] = f"{folder}/{file_name}"
                    state["tmp"] = f"{folder}/.{file_name}.{uuid.uuid4().hex}.tmp"
                    state["out"] = fs.open_output_stream(state["tmp"])
                    state["out"].write((t or "").encode("utf-8"))
                else:
                    state["out"].write(("\n" + (t or "")).encode("utf-8"))
                state["n"] += 1
        close()
        if written:
            yield pd.DataFrame(written, columns=[key, "file", "lines"])

    key_type = dict(lines.dtypes)[key]
    manifest = (
        lines.select(key, order, text)
        .repartition(key)
        .sortWithinPartitions(key, order)
        .mapInPandas(stream, f"{key} {key_type}, file string, lines long")
    )
    manifest.write.mode("overwrite").parquet(f"{root}/_manifest")
    return lines.sparkSession.read.parquet(f"{root}/_manifest")


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that executors write where the session's
    default file system is and not on their own disks."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toString()


def with_bucket(df: DataFrame, key: str, buckets: int = 64) -> DataFrame:
    """Add ``bucket``, a hash of ``key``: a folder column whose number of values does not grow."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))

