"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  These are single bytes in UTF-8, so words are
found and hashed without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
MULTIPLIER = 0x9E3779B97F4A7C15
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) + np.uint64(MULTIPLIER))
    live, at = np.arange(len(starts)), starts
    while len(live):
        part = eight[at] & _KEEP[np.minimum(left, 8)]
        h[live] = mix(h[live] * np.uint64(MULTIPLIER) + part)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return h


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive items, from the items' hashes.

    Runs of doubled lengths are combined, so the work grows with log(size).
    """
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, width = np.zeros(n, np.uint64), 0, h, 1
    while width <= size:
        power = np.uint64(pow(MULTIPLIER, width, 1 << 64))
        if size & width:
            out = out * power + block[done : done + n]
            done += width
        block, width = block[:-width] * power + block[width:], width * 2
    return mix(out)


class Words:
    """The words of an Arrow array of texts; a null text has none.

    `apart` tells of each byte whether it separates words.  `fold` gives the byte to
    read in place of each, such as a small letter for a capital.
    """

    def __init__(self, texts: pa.Array, apart: np.ndarray = SPACE, fold: np.ndarray | None = None):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.count = len(texts)
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.count + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[bounds[0] : bounds[-1]] if fold is None else fold[data[bounds[0] : bounds[-1]]]
        #: byte at which each text starts, and the end of the last
        self.bounds = bounds - bounds[0]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~apart[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        full = self.bounds[:-1][np.diff(self.bounds) > 0]
        starts[full] = inside[full + 1]
        last = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        ends[last] = inside[last + 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        #: index of each text's first word, and the end of the last text's words
        self.first = np.searchsorted(self.starts, self.bounds)
        self.per_text = np.diff(self.first)

        self._hashes: np.ndarray | None = None

    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = span_hashes(self.data, self.starts, self.ends)
        return self._hashes

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), self.per_text)

    def windows(self, size: int) -> np.ndarray:
        """First word of every run of `size` words that lies within one text."""
        ends = np.repeat(self.first[1:], self.per_text)
        return np.flatnonzero(np.arange(len(ends)) + size <= ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words, text after text, and each text's first one.

        A text of fewer words has one shingle, its whole sequence; one without words has none.
        """
        h = self.hashes()
        per_text = np.where(self.per_text >= size, self.per_text - size + 1, self.per_text > 0)
        first = np.concatenate([[0], np.cumsum(per_text)])
        out = np.empty(first[-1], np.uint64)
        at = self.windows(size)
        out[np.repeat(self.per_text >= size, per_text)] = window_hashes(h, size)[at]
        for n in range(1, size):
            short = np.flatnonzero(self.per_text == n)
            if len(short):
                out[first[short]] = window_hashes(h, n)[self.first[short]]
        return out, first


def segment_reduce(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Reduce the values from each `first` to the next; empty segments give 0."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = ufunc.reduceat(values, first[full], axis=0)
    return out


def slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about `max_bytes` of text each, so that arrays made from
    them stay small; a longer text has a range of its own."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    start, held = 0, 0
    for k, n in enumerate(sizes.tolist()):
        if k > start and held + n > max_bytes:
            yield start, k
            start, held = k, 0
        held += n
    if len(sizes) > start:
        yield start, len(sizes)
