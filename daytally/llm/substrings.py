"""Removing passages that occur more than once, found from difference-cover anchors.

Two equal runs of words can start at any two positions.  A difference cover is
a set of residues such that for any two positions some common shift takes both
to positions in the set.  So it is enough to hash short anchor windows at those
positions: any long enough match shares an aligned pair of anchors.  Runs that
hold a repeated anchor are then extended: their full windows are hashed and
compared, and words in a repeated window are removed.

Texts are dealt out to buckets once; anchors and windows travel to the bucket
of their hash and the answers travel back, as arrays.  A hash that occurs
again within a bucket is already known to repeat, so only one of its places is
sent on and no frequent passage gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.words import Words, slices, window_hashes

WINDOW = 35
PERIOD = 21
#: every difference modulo the period is one between two of these
COVER = (0, 1, 4, 14, 16)
#: a window and any shift below the period hold a whole anchor
ANCHOR = WINDOW - PERIOD + 1

_SENT = "bucket int, hashes array<long>, places array<long>, starts array<int>"
_FOUND = "bucket int, places array<long>, starts array<int>"


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))


def _cuts(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted bucket numbers: those that occur, and where each one's entries start and end."""
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else np.zeros(1, int)
    return bucket[cuts[:-1]].astype(np.int32), cuts


def send(hashes: np.ndarray, places: np.ndarray, starts: np.ndarray, buckets: int) -> pa.Table:
    """Rows that take hashes to their buckets; places whose hash occurs twice here need no answer."""
    order = np.argsort(hashes, kind="stable")
    hashes, places, starts = hashes[order], places[order], starts[order]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    twice = again | np.append(again[1:], False) if len(hashes) else again
    parts = []
    for rows, to, keyed in (
        (np.flatnonzero(~again), hashes[~again] % np.uint64(buckets), True),
        (np.flatnonzero(twice), places[twice] >> 32, False),
    ):
        order = np.argsort(to, kind="stable")
        rows = rows[order]
        bucket, cuts = _cuts(to[order])
        hashed = _lists(hashes[rows].view(np.int64), cuts) if keyed else pa.nulls(len(bucket), pa.list_(pa.int64()))
        parts.append(
            pa.table(
                [pa.array(bucket), hashed, _lists(places[rows], cuts), _lists(starts[rows], cuts)],
                names=["bucket", "hashes", "places", "starts"],
            )
        )
    return pa.concat_tables(parts)


def answer(sent: pa.Table) -> pa.Table:
    """Rows that take back the places whose hash occurs twice in this bucket, or was known to."""
    known = sent.filter(pc.is_null(sent["hashes"]))
    asked = sent.filter(pc.is_valid(sent["hashes"]))
    flat = {k: np.asarray(pc.list_flatten(asked[k])) for k in ("hashes", "places", "starts")}
    order = np.argsort(flat["hashes"], kind="stable")
    same = np.diff(flat["hashes"][order]) == 0
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    places = np.concatenate([flat["places"][twice], np.asarray(pc.list_flatten(known["places"]))])
    starts = np.concatenate([flat["starts"][twice], np.asarray(pc.list_flatten(known["starts"]))])
    order = np.lexsort([starts, places])
    places, starts = places[order].astype(np.int64), starts[order].astype(np.int32)
    bucket, cuts = _cuts(places >> 32)
    return pa.table([pa.array(bucket), _lists(places, cuts), _lists(starts, cuts)], names=["bucket", "places", "starts"])


def _ordered(texts: pa.Table) -> pa.Table:
    """A bucket's rows in an order that any rerun gives; equal rows may change places."""
    return texts.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _marks(found: pa.Table, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and start of every answered place, in order, and where each row's begin."""
    places = np.asarray(pc.list_flatten(found["places"])).astype(np.int64) & 0xFFFFFFFF
    starts = np.asarray(pc.list_flatten(found["starts"])).astype(np.int64)
    order = np.lexsort([starts, places])
    return starts[order], np.searchsorted(places[order], np.arange(rows + 1))


def covered(words: Words, starts: np.ndarray, first: np.ndarray, before: int, after: int) -> np.ndarray:
    """For each word, whether it lies from `before` words ahead of a marked start to `after` words behind it."""
    text = np.repeat(np.arange(words.count), np.diff(first))
    low = np.maximum(starts - before, 0) + words.first[text]
    high = np.minimum(starts + after + words.first[text], words.first[text + 1])
    steps = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(steps, low, 1)
    np.subtract.at(steps, high, 1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text (the words kept, joined by single spaces), n_words and n_removed for each row.

    A word is removed if it lies in a run of 35 words that also starts
    anywhere else, in the same document or another.  All are judged on the
    input.  Null and empty texts have no words and give an empty text; texts of
    fewer than 35 words are kept whole.  A repeated row repeats its text.  Other
    columns are ignored.
    """
    # every bucket sends a row to every other, so there are no more than partitions need
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket")
    texts = docs.select(bucket, "doc_id", "text")

    def place(table: pa.Table) -> np.int64:
        return np.int64(table["bucket"][0].as_py()) << 32

    def anchors(table: pa.Table) -> pa.Table:
        column = _ordered(table)["text"].combine_chunks()
        out = []
        for a, b in slices(column):
            words = Words(column[a:b])
            at, text = words.windows(ANCHOR), words.text_of_word()
            start = at - words.first[text[at]]
            chosen = np.isin(start % PERIOD, COVER) & (words.per_text[text[at]] >= WINDOW)
            at, start = at[chosen], start[chosen]
            out.append((window_hashes(words.hashes(), ANCHOR)[at], place(table) + a + text[at], start.astype(np.int32)))
        return send(*map(np.concatenate, zip(*out)), buckets)

    def windows(table: pa.Table, found: pa.Table) -> pa.Table:
        if not len(table):
            return send(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), buckets)
        column = _ordered(table)["text"].combine_chunks()
        starts, first = _marks(found, len(column))
        out = []
        for a, b in slices(column):
            words = Words(column[a:b])
            own = first[a : b + 1]
            # a window holds a repeated anchor if it starts at most PERIOD - 1 words ahead of it
            near = covered(words, starts[own[0] : own[-1]], own - own[0], PERIOD - 1, 1)
            at, text = words.windows(WINDOW), words.text_of_word()
            at = at[near[at]]
            start = (at - words.first[text[at]]).astype(np.int32)
            out.append((window_hashes(words.hashes(), WINDOW)[at], place(table) + a + text[at], start))
        return send(*map(np.concatenate, zip(*out)), buckets)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        rows = _ordered(table)
        column = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
        starts, first = _marks(found, len(column))
        kept, total, removed = [], [], []
        for a, b in slices(column):
            words = Words(column[a:b])
            own = first[a : b + 1]
            gone = covered(words, starts[own[0] : own[-1]], own - own[0], 0, WINDOW)
            raw = words.data.tobytes()
            for k in range(words.count):
                parts = raw[words.bounds[k] : words.bounds[k + 1]].split()
                out = gone[words.first[k] : words.first[k + 1]]
                total.append(len(parts))
                removed.append(int(out.sum()))
                if removed[-1]:
                    parts = [parts[j] for j in np.flatnonzero(~out)]
                kept.append(b" ".join(parts))
        text = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.table(
            [rows["doc_id"], text, pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"],
        )

    by_bucket = texts.groupBy("bucket")
    found = by_bucket.applyInArrow(anchors, _SENT).groupBy("bucket").applyInArrow(answer, _FOUND)
    sent = by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(windows, _SENT)
    found = sent.groupBy("bucket").applyInArrow(answer, _FOUND)
    return by_bucket.cogroup(found.groupBy("bucket")).applyInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeated passages take away, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
