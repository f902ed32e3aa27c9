"""Readers for raw health export XML files.

An export is one XML document whose root holds records, workouts, activity
summaries and a few other nodes, each carrying its data as attributes.
Exports come as files (:func:`read_export_nodes`) or as a table with one
document per row (:func:`export_records`).  XML cannot be split, so one task
parses one document; parallelism comes from the number of exports.  Documents
are parsed as a stream, so a task holds a few thousand nodes at a time, and a
document that is not well-formed gives no rows at all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SUBJECT_RE = r"subject(?:_id)?=([0-9]+)"

# Attribute names, in export order, of the three kinds of direct children.
RECORD_ATTRIBUTES = (
    "type", "sourceName", "sourceVersion", "device", "unit", "creationDate", "startDate", "endDate", "value",
)
WORKOUT_ATTRIBUTES = (
    "sourceName", "sourceVersion", "device", "creationDate", "startDate", "endDate", "workoutActivityType",
    "duration", "durationUnit", "totalDistance", "totalDistanceUnit", "totalEnergyBurned", "totalEnergyBurnedUnit",
)
SUMMARY_ATTRIBUTES = (
    "dateComponents", "activeEnergyBurned", "activeEnergyBurnedGoal", "activeEnergyBurnedUnit",
    "appleExerciseTime", "appleExerciseTimeGoal", "appleStandHours", "appleStandHoursGoal",
)
KIND_TABLES = {
    "Record": ("health_records", RECORD_ATTRIBUTES),
    "Workout": ("workouts", WORKOUT_ATTRIBUTES),
    "ActivitySummary": ("activity_summaries", SUMMARY_ATTRIBUTES),
}

CHUNK = 1 << 20


def snake_case(attribute: str) -> str:
    """``sourceVersion`` → ``source_version``: column name of an export attribute."""
    return re.sub(r"(?<!^)([A-Z])", r"_\1", attribute).lower()


def elements(chunks: Iterable[bytes], encoding: str | None = None) -> Iterator[tuple]:
    """Every element below the root of a document, in document order: position
    among all of them, position among the root's children (its own or that of
    the child it lies in), parent tag (``None`` for a child of the root), tag
    and attributes.  ``encoding`` overrides the declared one.  Raises
    ``expat.ExpatError`` where the document is not well-formed."""
    parser = expat.ParserCreate(encoding)
    open_tags, found = [], []
    count, child = 0, -1

    def start(tag, attributes):
        nonlocal count, child
        if open_tags:
            child += len(open_tags) == 1
            found.append((count, child, open_tags[-1] if len(open_tags) > 1 else None, tag, attributes))
            count += 1
        open_tags.append(tag)

    parser.StartElementHandler = start
    parser.EndElementHandler = lambda tag: open_tags.pop()
    for chunk in chunks:
        parser.Parse(chunk, False)
        yield from found
        found.clear()
    parser.Parse(b"", True)
    yield from found


def fault_of(chunks: Iterable[bytes], encoding: str | None = None) -> str | None:
    """Why a document is not complete and well-formed, or ``None`` if it is."""
    parser = expat.ParserCreate(encoding)
    try:
        for chunk in chunks:
            parser.Parse(chunk, False)
        parser.Parse(b"", True)
    except expat.ExpatError as error:
        return str(error)
    return None


def text_chunks(text: str) -> Iterator[bytes]:
    """A decoded document as UTF-8, a piece at a time."""
    return (text[i : i + CHUNK].encode("utf-8") for i in range(0, len(text), CHUNK))


def file_chunks(path: str) -> Iterator[bytes]:
    """A file's bytes, a piece at a time, from a local, HDFS or object-store path."""
    from urllib.parse import unquote

    import pyarrow.fs as pafs

    if path.startswith("file:"):
        fs, name = pafs.LocalFileSystem(), "/" + unquote(path[len("file:"):]).lstrip("/")
    else:
        fs, name = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(name) as stream:
        while chunk := stream.read(CHUNK):
            yield chunk


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 10000):
    """Rows as pandas frames of at most ``size`` rows."""
    from itertools import islice

    import pandas as pd

    while batch := list(islice(rows, size)):
        yield pd.DataFrame(batch, columns=columns, dtype=object)


def _map_rows(df: DataFrame, parse: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """``parse`` applied to each row of ``df``, its columns as arguments; all rows it yields."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        rows = (out for pdf in batches for row in pdf.itertuples(index=False, name=None) for out in parse(*row))
        yield from _frames(rows, columns)

    return df.mapInPandas(run, schema)


def read_export_nodes(spark: SparkSession, paths, subject_re: str = DEFAULT_SUBJECT_RE) -> DataFrame:
    """Every node below the root of each export file: subject_id (first group
    of ``subject_re`` in the path), export_id (a stable hash of the path), seq
    (position in document order), parent_tag (NULL for a direct child of the
    root), tag and attrs (attribute map).  The tasks open the files
    themselves, so their size is not limited."""

    def nodes(path):
        if fault_of(file_chunks(path)) is None:
            for seq, _, parent, tag, attributes in elements(file_chunks(path)):
                yield path, seq, parent, tag, attributes

    files = spark.read.format("binaryFile").load(paths).select("path")
    found = _map_rows(files, nodes, "path string, seq long, parent_tag string, tag string, attrs map<string,string>")
    return found.select(
        F.regexp_extract("path", subject_re, 1).try_cast("long").alias("subject_id"),
        F.xxhash64("path").alias("export_id"),
        "seq",
        "parent_tag",
        "tag",
        "attrs",
    )


def split_export_nodes(nodes: DataFrame) -> dict[str, DataFrame]:
    """Split read nodes into the landed tables: ``health_records``,
    ``workouts``, ``activity_summaries`` (direct children, attributes as
    columns) and ``export_nodes`` (all other nodes, attributes as a map)."""
    keys = ["subject_id", "export_id", "seq"]
    direct = F.col("parent_tag").isNull()
    out = {}
    for tag, (name, attributes) in KIND_TABLES.items():
        out[name] = nodes.where(direct & (F.col("tag") == tag)).select(
            *keys, *[F.col("attrs")[a].alias(snake_case(a)) for a in attributes]
        )
    out["export_nodes"] = nodes.where(~(direct & F.col("tag").isin(list(KIND_TABLES)))).select(
        *keys, "parent_tag", "tag", "attrs"
    )
    return out


def export_records(files: DataFrame) -> DataFrame:
    """The records of exports held in a table (subject_id, export_id, xml), in
    the ``health_records`` layout.

    One row per ``Record`` that is a direct child of the root; ``seq`` is its
    position among all the root's children.  Attributes are as XML defines
    them, a missing one is NULL.  A NULL text has no rows.
    """

    def records(subject_id, export_id, xml):
        if xml is not None and fault_of(text_chunks(xml), "utf-8") is None:
            for _, seq, parent, tag, attributes in elements(text_chunks(xml), "utf-8"):
                if parent is None and tag == "Record":
                    yield subject_id, export_id, seq, *map(attributes.get, RECORD_ATTRIBUTES)

    columns = ", ".join(f"{snake_case(a)} string" for a in RECORD_ATTRIBUTES)
    return _map_rows(
        files.select("subject_id", "export_id", "xml"), records, f"subject_id long, export_id long, seq long, {columns}"
    )


def export_headers(files: DataFrame) -> DataFrame:
    """One row per export held in a table: subject_id, export_id, fault (why it
    is not well-formed, else NULL) and export_date (the text its root's first
    ``ExportDate`` gives, NULL without one)."""

    def header(subject_id, export_id, xml):
        fault = "no text" if xml is None else fault_of(text_chunks(xml), "utf-8")
        date = None
        if fault is None:
            found = elements(text_chunks(xml), "utf-8")
            date = next((a.get("value") for _, _, parent, tag, a in found if parent is None and tag == "ExportDate"), None)
        yield subject_id, export_id, fault, date

    return _map_rows(
        files.select("subject_id", "export_id", "xml"),
        header,
        "subject_id long, export_id long, fault string, export_date string",
    )
