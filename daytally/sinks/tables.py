"""Stored tables that change in one step.

Rows are written to a new folder, ``<table>/version=<id>/<column>=<value>/...``,
and count only once a new manifest names them.  A manifest is one small JSON
file that lists, for each partition folder, the versions holding its rows; the
latest manifest is the table.  A write that stops at any point therefore leaves
the table as it was, and running it again is enough.

Folders that no manifest needs any more stay where they are, since a reader may
still be using them; :meth:`StoredTable.unused` lists them for clean-up.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Manifest = dict[str, list[str]]


class StoredTable:
    """A table under ``path`` with the given columns, split into folders by some of them.

    Folder columns must have few values, like a calendar or a fixed number of
    buckets, as the manifest names each folder.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, folders: list[str]):
        self.spark, self.path, self.folders = spark, path.rstrip("/"), folders
        self.schema = spark.createDataFrame([], schema).schema

    def _hadoop(self, path: str):
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(self.spark._jsc.hadoopConfiguration()), location

    def _names(self, pattern: str) -> list[str]:
        """Paths below the table that match a pattern, in order."""
        files, location = self._hadoop(f"{self.path}/{pattern}")
        root = files.makeQualified(self._hadoop(self.path)[1]).toUri().getPath()
        return sorted(found.getPath().toUri().getPath()[len(root) + 1 :] for found in files.globStatus(location) or [])

    def manifest(self) -> tuple[int, Manifest]:
        """The number of the latest manifest (0 for a new table) and the versions of each folder."""
        names = self._names("_manifests/*.json")
        if not names:
            return 0, {}
        files, location = self._hadoop(f"{self.path}/{names[-1]}")
        stream = files.open(location)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1].split("/")[-1].split(".")[0]), json.loads(text)

    def _publish(self, number: int, manifest: Manifest) -> None:
        files, final = self._hadoop(f"{self.path}/_manifests/{number:010d}.json")
        _, draft = self._hadoop(f"{self.path}/_manifests/.{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            files.delete(draft, False)
            raise RuntimeError(f"{self.path} was changed by another run meanwhile; run this one again")

    def folder_names(self, rows: DataFrame) -> set[str]:
        """The folders that ``rows`` belong to."""
        parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for c in self.folders]
        # as many names as folder columns have values
        return {r[0] for r in rows.select(F.concat_ws("/", *parts)).distinct().collect()}

    def read(self, only: set[str] | None = None) -> DataFrame:
        """The table's rows, or those in the named folders."""
        return self._rows({k: v for k, v in self.manifest()[1].items() if only is None or k in only})

    def _rows(self, manifest: Manifest) -> DataFrame:
        paths = [f"{self.path}/version={v}/{name}" for name, versions in manifest.items() for v in versions]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        read = self.spark.read.schema(self.schema).option("basePath", self.path)
        return read.parquet(*paths).select(*self.schema.names)

    def write(self, rows: DataFrame, replaced: set[str]) -> Manifest:
        """Add ``rows`` to the table, in the named folders in place of what these held.

        The rows are rebalanced on the folder columns, so that each folder gets
        few files of a good size, however uneven the folders are.
        """
        number, manifest = self.manifest()
        version = uuid.uuid4().hex
        folder = f"{self.path}/version={version}"
        try:
            rows.select(*self.schema.names).hint("rebalance", *self.folders).write.partitionBy(*self.folders).parquet(folder)
        except BaseException:
            # nothing refers to what this call wrote
            files, location = self._hadoop(folder)
            files.delete(location, True)
            raise
        written = self._names("/".join([f"version={version}", *(f"{c}=*" for c in self.folders)]))
        manifest = {name: versions for name, versions in manifest.items() if name not in replaced}
        for name in (w.split("/", 1)[1] for w in written):
            manifest[name] = [*manifest.get(name, []), version]
        self._publish(number + 1, manifest)
        return manifest

    def replace(self, rows: DataFrame, covered: DataFrame, keys: list[str]) -> DataFrame:
        """Store ``rows`` in place of all earlier ones whose ``keys`` occur in ``covered``.

        ``covered`` has the key and folder columns of everything the run was
        given, so a key that yields no rows any more loses its old ones.  Only
        the folders that it names are read and rewritten.  Returns the rows of
        these folders.
        """
        names = self.folder_names(covered)
        others = covered.select(*[F.col(c).alias(f"_{c}") for c in keys]).distinct()
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        kept = self.read(names).join(others, same, "left_anti")
        manifest = self.write(rows.select(*self.schema.names).unionByName(kept), names)
        return self._rows({k: v for k, v in manifest.items() if k in names})

    def unused(self) -> list[str]:
        """Folders of earlier versions that the table doesn't need any more."""
        used = {f"version={v}/{name}" for name, versions in self.manifest()[1].items() for v in versions}
        found = self._names("/".join(["version=*", *(f"{c}=*" for c in self.folders)]))
        return [f"{self.path}/{name}" for name in found if name not in used]
