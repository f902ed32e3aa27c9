"""Quality rules: counted limits, then a calibrated linear classifier.

The classifier is a logistic regression on hashed n-grams: single words, pairs
of words, and runs of three bytes.  A text's features are shares (each n-gram's
count over the number of its kind), so long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.samples import labelled_texts
from daytally.llm.training import sigmoid, temperature
from daytally.llm.words import Words, segment_reduce, slices, span_hashes, window_hashes

SLOTS = 1 << 18
#: a text is kept if its probability of good quality is at least this
THRESHOLD = 0.5
LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, pairs of words and runs of three bytes: each one's slot, and each text's first."""
    h = words.hashes()
    single = (h % np.uint64(SLOTS)).astype(np.int64)
    at = words.windows(2)
    pair = (window_hashes(h, 2)[at] % np.uint64(SLOTS)).astype(np.int64)
    pairs = np.searchsorted(at, words.first)
    d = words.data.astype(np.int64)
    # runs across two texts belong to none: they are cut off each text's end
    three = (d[:-2] * 65_599 + d[1:-1] * 257 + d[2:]) * 40_503 % SLOTS if len(d) > 2 else d[:0]
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[: len(three)]
    inside = np.flatnonzero(np.arange(len(three)) + 3 <= ends)
    return [(single, words.first), (pair, pairs), (three[inside], np.searchsorted(inside, words.bounds))]


@dataclass
class NgramClassifier:
    weights: np.ndarray
    bias: float
    temperature: float

    def logits(self, words: Words) -> np.ndarray:
        total = np.full(words.count, self.bias, np.float64)
        for table, (slot, first) in zip(self.weights, ngrams(words)):
            total += segment_reduce(np.add, table[slot], first) / np.maximum(np.diff(first), 1)
        return total

    def score(self, words: Words) -> np.ndarray:
        return sigmoid(self.logits(words) / self.temperature)


def train(texts: pa.Array, target: np.ndarray, epochs: int = 12, seed: int = 3) -> NgramClassifier:
    """Fit by Adagrad on four fifths of the texts, calibrate on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held, fit = order[: len(texts) // 5], order[len(texts) // 5 :]
    model = NgramClassifier(np.zeros((3, SLOTS), np.float32), 0.0, 1.0)
    if len(fit):
        share = np.clip(target[fit].mean(), 0.01, 0.99)
        model.bias = float(np.log(share / (1 - share)))
    seen = np.full((3, SLOTS), 1e-8, np.float32)
    batches = []
    for rows in np.array_split(fit, max(1, len(fit) // 32)) if len(fit) else ():
        parts = []
        for k, (slot, first) in enumerate(ngrams(Words(texts.take(pa.array(rows))))):
            n = np.diff(first)
            text = np.repeat(np.arange(len(rows)), n)
            cells, counts = np.unique(text * SLOTS + slot, return_counts=True)
            text, slot = cells // SLOTS, cells % SLOTS
            parts.append((k, text, slot, (counts / n[text]).astype(np.float32)))
        batches.append((target[rows], parts))
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            y, parts = batches[b]
            z = np.full(len(y), model.bias)
            for k, text, slot, value in parts:
                z += np.bincount(text, model.weights[k, slot] * value, len(y))
            error = sigmoid(z) - y
            for k, text, slot, value in parts:
                g = np.bincount(slot, error[text] * value, SLOTS).astype(np.float32)
                live = np.unique(slot)
                seen[k, live] += g[live] ** 2
                model.weights[k, live] -= 0.5 * g[live] / np.sqrt(seen[k, live])
            model.bias -= 0.02 * float(error.mean())
    if len(held):
        model.temperature = temperature(model.logits(Words(texts.take(pa.array(held)))), target[held])
    return model


def fit_quality_rules(docs: DataFrame, labels: DataFrame, most: int = 4000) -> NgramClassifier:
    """Train on at most `most` documents that have a quality label."""
    table = labelled_texts(docs, labels, "quality", most)
    return train(table["text"].combine_chunks(), np.asarray(table["label"], np.float32))


def duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, for each text."""
    breaks = np.flatnonzero(words.data == 10)
    own = words.bounds[:-1]
    starts = np.unique(np.concatenate([own[np.diff(words.bounds) > 0], breaks + 1]))
    starts = starts[starts < len(words.data)]
    text = np.searchsorted(words.bounds, starts, "right") - 1
    stops = np.append(breaks, len(words.data))
    ends = np.minimum(stops[np.searchsorted(breaks, starts)], words.bounds[text + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    keys = np.stack([text.astype(np.uint64), span_hashes(words.data, starts, ends)], 1)
    different = np.unique(keys, axis=0)[:, 0].astype(np.int64)
    return np.bincount(text, minlength=words.count) - np.bincount(different, minlength=words.count)


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words inside a run of `size` words that occurs twice or more in their text, for each text."""
    at = words.windows(size)
    text = words.text_of_word()
    keys = window_hashes(words.hashes(), size)[at] ^ (text[at].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(text) + 1, np.int64)
    steps[at[twice]] += 1
    np.subtract.at(steps, at[twice] + size, 1)
    return segment_reduce(np.add, (np.cumsum(steps[:-1]) > 0).astype(np.int64), words.first)


def apply_quality_rules(docs: DataFrame, model: NgramClassifier) -> DataFrame:
    """Counts and verdict for each row of `docs`, from its whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and score.  A null or empty text has no
    words, so it fails the base rules and is not kept.  Repeated rows are kept
    as rows of their own; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                words = Words(batch["text"][a:b])
                n, repeated = words.per_text, repeated_words(words)
                score = model.score(words)
                failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
                # a character has one byte that doesn't continue another, and white space is no word
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                spaces = np.concatenate([[0], np.cumsum((words.data >= 9) & (words.data <= 13) | (words.data == 32))])
                symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][a:b],
                        "n_words": n,
                        "word_chars": np.diff((points - spaces)[words.bounds]),
                        "n_symbols": np.diff(symbols[words.bounds]),
                        "n_dup_lines": duplicate_lines(words),
                        "n_repeat_words": repeated,
                        "base_failed": failed,
                        "kept": ~failed & (score >= THRESHOLD),
                        "score": score,
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, score double",
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return apply_quality_rules(docs, model)
