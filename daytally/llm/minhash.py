"""MinHash fingerprints of documents.

Every run of five words is hashed; each of many universal hash functions keeps
its smallest value over the text.  Two texts agree in about as large a share of
these values as their sets of runs overlap (Jaccard similarity).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.components import connected_components
from daytally.llm.storage import stored
from daytally.llm.words import Words, segment_reduce, slices

SHINGLE = 5
VALUES = 128
#: with this many, less than one pair in a million at the least similarity shares no band
BANDS = 32
SIMILARITY = 0.8
_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (VALUES, 2), np.uint64).astype(np.uint32)
_SEEDS[:, 0] |= 1


def signatures(texts: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """The smallest hash values of each text, one row a text; all 0 for a text without words."""
    hashes, first = Words(texts).shingles(size)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(texts), VALUES), np.uint32)
    for k, (factor, shift) in enumerate(_SEEDS):
        out[:, k] = segment_reduce(np.minimum, hashes * factor + shift, first)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal values in each pair of rows: an estimate of their Jaccard similarity."""
    return (a == b).mean(1)


def as_text(rows: np.ndarray) -> list[str]:
    """Fingerprints as hex digits, eight a value."""
    return [row.tobytes().hex() for row in rows.astype(">u4")]


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the following one."""
    part = len(text) // 3
    return text[: len(text) - part] + following[:part]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    In the edited copy the last third of the characters gives way to as many
    from the start of the document with the next smaller doc_id; after the
    smallest comes the largest.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.  Null texts
    count as empty; two texts without words are fully alike.  Rows that share a
    doc_id follow each other in the order of their texts, last first.

    Documents are dealt out in ranges of doc_id.  Each range also gets a copy of
    the first row of the range that follows it, so none needs another's rows.
    Spark sorts a range, and its rows are read in a stream: a task holds one
    batch of texts at a time, however large the range.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    edges = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), F.lit(10 * parts))).first()[0] or []
    edges = np.unique(np.array(edges, np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids).astype(np.int32))

    # one row a range, so this stays as small as the list of edges
    tops = docs.select("doc_id", range_of("doc_id").alias("part")).groupBy("part").agg(F.max("doc_id")).collect()
    tops = sorted((part, top) for part, top in tops)
    guests = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}
    heads = np.array(sorted(guests), np.int64)
    hosts = np.array([guests[h] for h in heads.tolist()], np.int32)

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(edges, ids).astype(np.int32)
        at = np.minimum(np.searchsorted(heads, ids), len(heads) - 1)
        # a copy for another range is marked by a negative number
        return pd.Series([[p, -1 - hosts[k]] if heads[k] == i else [p] for p, k, i in zip(own, at, ids)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            # the last row so far still waits for the one that follows it
            rows = pa.Table.from_batches([batch] if last is None else [last, batch])
            last = batch.slice(len(batch) - 1) if len(batch) else last
            part, place = np.asarray(rows["part"]), np.asarray(rows["place"])
            own = np.flatnonzero((part[:-1] == part[1:]) & (place[:-1] >= 0))
            texts = [t or "" for t in rows["text"].to_pylist()]
            edited = [_edited(texts[k], texts[k + 1]) for k in own]
            plain, changed = pa.array(texts, pa.large_string()), pa.array(edited, pa.large_string())
            none = np.zeros((0, VALUES), np.uint32)
            prints = np.concatenate([none, *(signatures(plain[a:b]) for a, b in slices(plain))])
            other = np.concatenate([none, *(signatures(changed[a:b]) for a, b in slices(changed))])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"].take(pa.array(own)).combine_chunks(),
                    "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array(as_text(prints[own]), pa.string()),
                    "edited_fingerprint": pa.array(as_text(other), pa.string()),
                    "near_edited": likeness(prints[own], other),
                    "near_next": likeness(prints[own], prints[own + 1]),
                }
            )

    placed = docs.select("doc_id", "text", F.explode(places("doc_id")).alias("place"))
    part = F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place"))
    # the rows of a range, then the first of the next one
    in_order = placed.withColumn("part", part).repartition("part").sortWithinPartitions(
        "part", F.desc("place"), F.desc("doc_id"), F.desc("text")
    )
    return in_order.mapInArrow(
        compute,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and component_id for each row: the smallest doc_id that similar texts lead to.

    Signatures are cut into bands.  Texts that agree on a band are candidates;
    a candidate pair is linked if its sets of word runs have the given Jaccard
    similarity.  Texts with equal sets are one node, so copies are never
    compared with each other, and pairs that agree on several bands are
    verified once.  Null and empty texts are alike.  Other columns are ignored.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                texts = batch["text"][a:b]
                hashes, first = Words(texts).shingles(SHINGLE)
                runs = [np.unique(hashes[i:j]).view(np.int64) for i, j in zip(first, first[1:])]
                bands = signatures(texts).reshape(len(texts), BANDS, -1)
                keys = [[f"{k}:{band.tobytes().hex()}" for k, band in enumerate(row)] for row in bands]
                yield pa.record_batch(
                    [batch["doc_id"][a:b], pa.array(runs, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.string()))],
                    names=["doc_id", "runs", "bands"],
                )

    sketches = docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, runs array<long>, bands array<string>")
    sketches = stored(sketches.withColumn("same", F.xxhash64("runs")))
    nodes = stored(sketches.groupBy("same").agg(F.min("doc_id").alias("node"), F.first("runs").alias("runs"), F.first("bands").alias("bands")))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    pairs = banded.alias("x").join(banded.alias("y"), "band").where("x.node < y.node").select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    )
    left = nodes.select(F.col("node").alias("a"), F.col("runs").alias("runs_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("runs").alias("runs_b"))
    both = pairs.distinct().join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    links = both.where(shared >= similarity * (F.size("runs_a") + F.size("runs_b") - shared)).select("a", "b")
    joined = nodes.join(connected_components(links), "node", "left")
    known = joined.select("same", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(known, "same").select("doc_id", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
