"""Turning documents into fill-in-the-middle examples, and back.

A document is cut into prefix, middle and suffix.  Sentinels are inserted at
the cuts of one byte buffer, and whole segments then change places in it: two
neighbours are exchanged by reversing each and then both together.  The same
rotation with the lengths swapped puts them back, so the text is restored
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
#: of 100 documents, how many are cut, and how many of those have the suffix first
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the bytes from `start` to `cut` with those from there to `end`, in place."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 text start: runs of ASCII letters, and any other single character."""
    letter = _LETTER[data]
    inner = (data & 0xC0) == 0x80
    inner[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inner)


def _chars(data: np.ndarray) -> int:
    return int(((data & 0xC0) != 0x80).sum())


def rearrange(text: str | None, key: str, seed: int = SEED) -> tuple[str, int, str, int | None, int | None]:
    """The example, its number of units, its form, and the characters in prefix and middle.

    `key` and `seed` decide on the cuts and the form.  In form psm, prefix, suffix and middle
    follow each other; in spm, suffix, prefix and middle.  An empty text, one that holds a
    sentinel and a share of all others stay as they are, in form plain.
    """
    buffer = bytearray((text or "").encode())
    data = np.frombuffer(bytes(buffer), np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    digest = sha256(f"{seed}:{key}".encode()).digest()
    h = [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]
    if not n or h[2] % 100 >= CUT_SHARE or any(mark in buffer for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text or "", n, "plain", None, None
    bounds = np.append(starts, len(data))
    a, b = sorted(int(bounds[x % (n + 1)]) for x in h[:2])
    # from the last cut to the first, so that earlier cuts keep their places
    for at, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    form = "spm" if h[3] % 100 < SUFFIX_FIRST_SHARE else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return buffer.decode(), n, form, _chars(data[:a]), _chars(data[a:b])


def restore(example: str, form: str) -> str:
    """The text that `rearrange` made the example from."""
    if form == "plain":
        return example
    buffer = bytearray(example.encode())
    end = len(buffer)
    start = 0 if form == "spm" else buffer.index(SUFFIX)
    # where the suffix, which comes first in the rotated part, gives way to what stood before it
    cut = buffer.index(PREFIX if form == "spm" else MIDDLE)
    rotate(buffer, start, cut, end)
    suffix = end - (cut - start)
    for at, mark in ((suffix, SUFFIX), (buffer.index(MIDDLE), MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return buffer.decode()


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, text (the example), n, form, prefix_chars and middle_chars for each row of `docs`.

    See `rearrange`; the doc_id as text is the key.  Null texts count as empty and give an
    empty plain example; a null doc_id counts as an empty key.  Repeated rows are kept and get
    equal examples.  Other columns are ignored.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            for a, b in slices(batch["text"]):
                keys = ["" if k is None else str(k) for k in batch["doc_id"][a:b].to_pylist()]
                rows = [rearrange(t, k, seed) for t, k in zip(batch["text"][a:b].to_pylist(), keys)]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch(
                    [batch["doc_id"][a:b], *columns], names=["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"]
                )

    kind = "doc_id long, text string, n long, form string, prefix_chars long, middle_chars long"
    return docs.select("doc_id", "text").mapInArrow(compute, kind)


def restored(text: str | Column, form: str | Column) -> Column:
    """The original texts of examples, as a column."""

    @F.arrow_udf("string")
    def compute(examples: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(e, f) for e, f in zip(examples.to_pylist(), forms.to_pylist())], pa.string())

    return compute(text, form)


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of its example and of the text restored from that."""
    examples = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored("text", "form"), 256).alias("restored_sha256"),
    )
