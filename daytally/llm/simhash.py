"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits are found without comparing all pairs.
The 64 bits are cut into four blocks; fingerprints that differ in at most two
bits agree on at least two whole blocks.  So every pair of blocks, with its
values, names a shard, and any two close fingerprints meet in one.  Each shard
holds a BK-tree: a node's children are keyed by their distance to it, and a
search follows only the edges that the radius allows.

A shard of many fingerprints is split in the same way by the bytes of its two
other blocks.  What then shares a shard differs in 16 bits only, so no tree can
outgrow them, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.components import connected_components
from daytally.llm.storage import stored
from daytally.llm.words import slices

SHINGLE = 3
MOST_BITS = 2
BLOCKS = 4
#: shards of more fingerprints than this are split
SHARD = 2000
SEED = 42


def simhash(text: str | None, size: int = SHINGLE) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > size:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    else:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):
        # up to 255 rows, the sums fit in bytes
        rows = np.unpackbits(hashes[k : k + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += np.add.reduce(rows, 0, np.uint8)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) for each row of `docs`."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                found = [simhash(t, size) for t in batch["text"][a:b].to_pylist()]
                yield pa.record_batch(
                    [batch["doc_id"][a:b], pa.array(np.array(found, np.uint64).view(np.int64))],
                    names=["doc_id", "fingerprint"],
                )

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


class BKTree:
    """Fingerprints by Hamming distance; each node is [value, label, children by distance]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def search(self, value: int, radius: int) -> list[int]:
        """Labels of the values at most `radius` bits away."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node = open_nodes.pop()
            d = (node[0] ^ value).bit_count()
            if d <= radius:
                found.append(node[1])
            for k in range(d - radius, d + radius + 1):
                if k in node[2]:
                    open_nodes.append(node[2][k])
        return found

    def add(self, value: int, label: int) -> None:
        if self.root is None:
            self.root = [value, label, {}]
            return
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            if d not in node[2]:
                node[2][d] = [value, label, {}]
                return
            node = node[2][d]


def shard_links(values: list[int], labels: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all labels of a shard which close values connect; one fewer than there are labels at most."""
    tree, parent = BKTree(), list(range(len(values)))

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for k, value in enumerate(values):
        for near in tree.search(value, radius):
            a, b = top(near), top(k)
            if a != b:
                parent[b] = a
                yield labels[near], labels[k]
        tree.add(value, k)


def _agreeing(parts: list[F.Column], width: int) -> list[F.Column]:
    """For each pair of parts, a number that is the same where both parts are."""
    return [
        F.lit(n).cast("long") * (1 << 2 * width) + parts[a] * (1 << width) + parts[b]
        for n, (a, b) in enumerate(combinations(range(len(parts)), 2))
    ]


def close_links(prints: DataFrame, radius: int = MOST_BITS, largest: int = SHARD) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints; prints has fingerprint and node.

    The links connect exactly the fingerprints that chains of pairs within
    `radius` bits connect, without listing every such pair.  The radius may be
    at most two bits less than the number of blocks allows.  Shards of more than
    `largest` fingerprints are split.
    """
    if not 0 <= radius <= BLOCKS - 2:
        raise ValueError(f"the radius must be from 0 to {BLOCKS - 2}")
    width = 64 // BLOCKS
    block = [F.shiftrightunsigned("fingerprint", width * k).bitwiseAND((1 << width) - 1) for k in range(BLOCKS)]
    # the blocks that a shard leaves open, as one number
    others = [[block[k] for k in range(BLOCKS) if k not in pair] for pair in combinations(range(BLOCKS), 2)]
    shards = [
        F.struct(shard.alias("shard"), (high * (1 << width) + low).alias("rest"))
        for shard, (high, low) in zip(_agreeing(block, width), others)
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for values, labels in zip(batch["values"].to_pylist(), batch["labels"].to_pylist()):
                for x, y in shard_links([v & 0xFFFFFFFFFFFFFFFF for v in values], labels, radius):
                    a.append(x)
                    b.append(y)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    dealt = prints.select("fingerprint", "node", F.inline(F.array(*shards)))
    large = dealt.groupBy("shard").count().where(F.col("count") > largest).select("shard", F.lit(True).alias("large"))
    octets = [F.shiftrightunsigned("rest", 8 * k).bitwiseAND(255) for k in range(4)]
    splits = F.when(F.col("large"), F.array(*_agreeing(octets, 8))).otherwise(F.array(F.lit(-1).cast("long")))
    split = dealt.join(large, "shard", "left").select("fingerprint", "node", "shard", F.explode(splits).alias("split"))
    members = split.groupBy("shard", "split").agg(
        F.collect_list("fingerprint").alias("values"), F.collect_list("node").alias("labels")
    )
    return members.where(F.size("values") > 1).select("values", "labels").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, radius: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id for each row of `docs`.

    Documents are linked if their fingerprints differ in at most `radius`
    bits; component_id is the smallest doc_id that links reach, itself
    included.  Null texts, empty texts and texts of white space have
    fingerprint 0 and are linked like any other.  Repeated rows stay; other
    columns are ignored.
    """
    prints = stored(fingerprints(docs, size))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = connected_components(close_links(nodes, radius))
    label = F.coalesce("component", "node").alias("component_id")
    known = nodes.join(joined, "node", "left").select("fingerprint", label)
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
