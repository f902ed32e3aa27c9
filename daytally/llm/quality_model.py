"""Document quality from pooled word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's context vector adds up those of its neighbours in the
training texts.  An ending (a word's last two bytes) has vectors of its own, so
unknown words still say something.  A document is the mean and the spread of
its words' vectors and the mean product of neighbours; two network layers and a calibrated temperature turn it
into the probability of good quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.samples import labelled_texts
from daytally.llm.training import Adam, sigmoid, temperature
from daytally.llm.words import Words, segment_reduce, slices

SLOTS = 1 << 16
SIZE = 32
REACH = 2
HIDDEN = 32
THRESHOLD = 0.3
#: bytes of text whose word vectors are held at a time
_STEP = 1 << 19


@dataclass
class QualityModel:
    words: np.ndarray
    endings: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    params: dict[str, np.ndarray]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        p = self.params
        return np.maximum((x - self.center) / self.scale @ p["in"] + p["shift"], 0) @ p["out"] + p["bias"]

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(pooled(texts, self.words, self.endings))[:, 0] / self.temperature)


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word in the table of words, and in that of endings."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = words.data[np.maximum(words.ends - 2, 0)].astype(np.int64)
    before[words.ends - words.starts < 2] = 0
    return (words.hashes() % np.uint64(SLOTS)).astype(np.int64), before * 256 + last


def pooled(texts: pa.Array, word_vectors: np.ndarray, ending_vectors: np.ndarray) -> np.ndarray:
    """Each text's features: mean and spread of its word vectors, how alike neighbours are, and its length."""
    words = Words(texts)
    slot, ending = _slots(words)
    vectors = word_vectors[slot] + ending_vectors[ending]
    rows = np.zeros((len(vectors), 3 * SIZE), np.float32)
    rows[:, :SIZE] = vectors
    rows[:, SIZE : 2 * SIZE] = vectors * vectors
    # a text's last word meets the next text's first: take that one out again
    rows[:-1, 2 * SIZE :] = vectors[:-1] * vectors[1:]
    rows[words.first[1:][words.per_text > 0] - 1, 2 * SIZE :] = 0
    sums = segment_reduce(np.add, rows, words.first) / np.maximum(words.per_text, 1)[:, None]
    mean, square, order = np.split(sums, 3, axis=1)
    spread = np.sqrt(np.maximum(square - mean * mean, 0))
    # 1 where a text only repeats a word, near 0 where neighbours have nothing in common
    alike = order.sum(1, keepdims=True) / np.maximum(square.sum(1, keepdims=True), 1e-6)
    return np.concatenate([mean, spread, order, alike, np.log1p(words.per_text)[:, None]], 1).astype(np.float32)


def index_words(texts: pa.Array, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of words and of endings, by random indexing over the texts."""
    rng = np.random.default_rng(seed)
    signs = np.array([-1, 0, 0, 0, 0, 0, 0, 1], np.float32)
    own = [rng.choice(signs, (SLOTS, SIZE)) for _ in range(2)]
    context = [np.zeros((SLOTS, SIZE), np.float32) for _ in range(2)]
    for a, b in slices(texts, _STEP):
        words = Words(texts[a:b])
        both, text = _slots(words), words.text_of_word()
        index = own[0][both[0]] + own[1][both[1]]
        for gap in range(1, REACH + 1):
            near = np.flatnonzero(text[gap:] == text[:-gap])
            for table, slot in zip(context, both):
                np.add.at(table, slot[near], index[near + gap])
                np.add.at(table, slot[near + gap], index[near])
    # unit length, and the index vector itself for words and endings not seen
    return tuple(_unit(c) + _unit(o) for c, o in zip(context, own))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def train(texts: pa.Array, target: np.ndarray, epochs: int = 30, seed: int = 5) -> QualityModel:
    words, endings = index_words(texts, seed)
    parts = [pooled(texts[a:b], words, endings) for a, b in slices(texts, _STEP)]
    x = np.concatenate([np.zeros((0, 3 * SIZE + 2), np.float32), *parts])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5 :]
    center = x[fit].mean(0) if len(fit) else np.zeros(x.shape[1], np.float32)
    scale = x[fit].std(0) + 1e-3 if len(fit) else np.ones(x.shape[1], np.float32)
    params = {
        "in": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)).astype(np.float32),
        "shift": np.zeros(HIDDEN, np.float32),
        "out": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1)).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    model = QualityModel(words, endings, center, scale, params, 1.0)
    adam = Adam(params, 0.003)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)) if len(fit) else ():
            z = (x[rows] - center) / scale
            hidden = np.maximum(z @ params["in"] + params["shift"], 0)
            error = (sigmoid(hidden @ params["out"] + params["bias"]) - target[rows, None]) / len(rows)
            back = (error @ params["out"].T) * (hidden > 0)
            adam.step(
                {
                    "in": z.T @ back + 1e-4 * params["in"],
                    "shift": back.sum(0),
                    "out": hidden.T @ error + 1e-4 * params["out"],
                    "bias": error.sum(0),
                }
            )
    model.temperature = temperature(model.logits(x[held])[:, 0], target[held])
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, learn: Column | None = None, most: int = 4000) -> QualityModel:
    """Train on at most `most` documents with a quality label whose rows meet `learn`."""
    table = labelled_texts(docs, labels, "quality", most, learn)
    return train(table["text"].combine_chunks(), np.asarray(table["label"], np.float32))


def quality_of(text: Column | str, model: QualityModel) -> Column:
    """The probability of good quality of a column of whole texts, 0 to 1.

    Null and empty texts have no words and get the score the model gives to
    that.  Equal texts get equal scores.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts[a:b]) for a, b in slices(texts, _STEP)]
        return pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, labels, learn=~held_out)
    scored = docs.select("doc_id", quality_of("text", model).alias("score"))
    verdict = F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", verdict.cast("int").alias("predicted"))
