"""Drawing the documents that look most like a target set.

Words and short runs of words are features, hashed into buckets by CRC-32.  A
bucket gains weight by how much more common it is in the target than in the
documents, and a document's weight is the sum over its features.  Adding random
noise to the weights and taking the highest draws documents without
replacement, with odds in proportion to their importance.

The CRCs of many features are computed at once: features of equal length form a
matrix of bytes, and each of its columns updates all their CRCs in one step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.storage import tabled
from daytally.llm.words import Words, segment_reduce, slices, span_hashes

LONGEST = 1
BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10

#: small letters for capitals; words are made of ASCII digits, letters and all other characters beyond ASCII
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def _crc_steps() -> np.ndarray:
    """What each value of a CRC-32's last byte adds when the next byte is taken in."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ 0xEDB88320, steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of the bytes from each start to its end."""
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(rows) or not lengths[rows[0]]:
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, lengths[rows[0]])[starts[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def feature_buckets(texts: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, where each text's features start, and each text's number of words.

    Features are the runs of 1 to `longest` words, joined by single spaces, repeats included.
    """
    words = Words(texts, _APART, _LOWER)
    data, starts, ends = words.data, words.starts, words.ends
    if longest > 1:
        # with one space behind each word, every run is a stretch of bytes
        sizes = ends - starts
        at = np.concatenate([[0], np.cumsum(sizes + 1)])
        source = np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes + 1)
        data = np.append(data, np.uint8(32))[np.minimum(source, len(data))]
        starts, ends = at[:-1], at[1:] - 1
        data[ends] = 32
    text = words.text_of_word()
    found, owner = [], []
    for n in range(1, longest + 1):
        first = words.windows(n)
        low, high = starts[first], ends[first + n - 1]
        hashes = span_hashes(data, low, high)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        found.append((span_crcs(data, low[one], high[one]) % np.uint32(buckets))[which])
        owner.append(text[first])
    found, owner = np.concatenate(found), np.concatenate(owner)
    if longest > 1:
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found.astype(np.int64), np.searchsorted(owner, np.arange(len(texts) + 1)), words.per_text


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for a, b in slices(batch["text"]):
                total += np.bincount(feature_buckets(batch["text"][a:b], longest, buckets)[0], minlength=buckets)
        rows = np.flatnonzero(total)
        yield pa.record_batch([pa.array(rows.astype(np.int32)), pa.array(total[rows])], names=["bucket", "n"])

    # as many rows as buckets at most
    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[np.asarray(counts["bucket"], np.int64)] = np.asarray(counts["n"])
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target, rounded down."""
    raw_total, target_total = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    ratios = (float((t + 1) * raw_total) / float((s + 1) * target_total) for s, t in zip(raw.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(key: str, seed: int = SEED) -> int:
    """1000 times a draw from the Gumbel distribution, rounded down; equal keys give equal draws."""
    h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank for each row of `docs`.

    Of the documents with `least_words` or more, `percent` in a hundred are drawn, those with
    the highest scores; they have ranks from 1 on, all others none.  Equal scores are taken in
    the order of doc_id, a null one first.  Null and empty texts have no features and weight 0.
    Repeated rows count and are ranked as documents of their own.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                found, first, n_words = feature_buckets(batch["text"][a:b], longest, buckets)
                weights = segment_reduce(np.add, gains[found], first)
                keys = ["" if k is None else str(k) for k in batch["doc_id"][a:b].to_pylist()]
                scores = weights + np.array([noise(k, seed) for k in keys], np.int64)
                columns = [n_words.astype(np.int64), np.diff(first).astype(np.int64), weights, scores]
                yield pa.record_batch(
                    [batch["doc_id"][a:b], *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight", "score"]
                )

    kind = "doc_id long, n_words long, n_features long, weight long, score long"
    scored = tabled(docs.select("doc_id", "text").mapInArrow(weigh, kind), "weights")
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100

    # ranks without gathering all rows: sorted ranges are numbered apart, each from where the one before ends
    order = [(F.col("n_words") >= least_words).desc(), F.col("score").desc(), F.col("doc_id").asc()]
    ranges = tabled(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    placed = ranges.join(before, "range").withColumn("place", place)
    return placed.select(*scored.columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and which tenth is drawn."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_like_target(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
