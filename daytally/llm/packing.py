"""Packing tokenised documents into training sequences of a fixed length.

Harmonic packing puts pieces into classes by how many of them fill a sequence,
and fills each class's sequences with just that many.  A document stays whole
if it nearly fills its place in that class.  Otherwise a piece that does is cut
off first, so there is little padding and documents are cut into few pieces.
What is left of the classes at the end of a partition is packed together,
longest pieces first.  Partitions are packed independently of each other.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from daytally.llm.words import slices

CAPACITY = 2048
END = 1
#: share of a sequence that a class may leave empty before documents are cut for it
SLACK = 0.05
#: a text's copy of this is one id, as by the tokenizer that the vocabulary comes from
SPECIAL = {"<|endoftext|>": 50256}

#: how this vocabulary splits a text before merging bytes
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(ranks: bytes) -> Encoding:
    """The tokenizer whose vocabulary lists a base64 token and its id a line."""
    known = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    return Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=known, special_tokens=SPECIAL)


def piece_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Whole sequences first, then the rest, in one piece if that wastes little of its place."""
    out, rest = [capacity] * (n // capacity), n % capacity
    while rest:
        fit = capacity // rest
        part = rest if capacity - fit * rest <= SLACK * capacity else capacity // (fit + 1)
        out.append(part)
        rest -= part
    return out


class Bins:
    """Places for the pieces of one partition, in order of arrival within each class."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, first_id
        #: pieces with their lengths, by the number that fills a sequence
        self.open: dict[int, list[tuple[int, tuple]]] = {}

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        fit = self.capacity // length
        held = self.open.setdefault(fit, [])
        held.append((length, piece))
        if len(held) == fit:
            yield from self._close(self.open.pop(fit))

    def _close(self, held: list[tuple[int, tuple]]) -> Iterator[tuple]:
        offset = 0
        for length, piece in held:
            yield (*piece, self.next_id, offset)
            offset += length
        self.next_id += 1

    def rest(self) -> Iterator[tuple]:
        """What is left of all classes: each piece goes to the first sequence with room for it."""
        left = sorted((held for of_class in self.open.values() for held in of_class), key=lambda held: -held[0])
        sequences: list[list[tuple[int, tuple]]] = []
        room: list[int] = []
        for length, piece in left:
            at = next((k for k, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                sequences.append([])
                room.append(self.capacity)
            sequences[at].append((length, piece))
            room[at] -= length
        for held in sequences:
            yield from self._close(held)


def pack_documents(docs: DataFrame, ranks_file: str, with_ids: bool = True, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most `capacity` ids.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset and, unless `with_ids` is false,
    ids.  A document's ids end with an id of 1; null and empty texts have only
    that.  `ranks_file` holds a byte-level vocabulary, a base64 token and its id a
    line.  Repeated rows are packed as rows of their own; other columns are ignored.
    """
    with open(ranks_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        *([("ids", pa.list_(pa.int32()))] if with_ids else []),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
    schema = pa.schema(fields)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(fields)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary.value)
        bins = Bins(TaskContext.get().partitionId() << 40, capacity)
        for batch in batches:
            for a, b in slices(batch["text"]):
                rows = []
                for doc, text in zip(batch["doc_id"][a:b].to_pylist(), batch["text"][a:b].to_pylist()):
                    own = np.array([*tokenizer.encode(text or "", allowed_special="all"), END], "<u4")
                    start = 0
                    for n in piece_lengths(len(own), capacity):
                        part = own[start : start + n]
                        extra = (part.astype(np.int32),) if with_ids else ()
                        rows += bins.add(n, (doc, start, n, zlib.crc32(part), len(own), *extra))
                        start += n
                yield table(rows)
        yield table(list(bins.rest()))

    kind = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    kind += "ids array<int>, " * with_ids + "sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, kind)


def sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids: the pieces of each sequence put together."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document lie in the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False)
