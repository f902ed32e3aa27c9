"""Language identification with a convolutional network over bytes.

A text is lower-cased and read in windows of a fixed number of bytes.  Filters
of several widths slide over a window, each keeps its highest response, and a
softmax layer turns these into one probability per language.  A text's
probabilities are the means over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.samples import bounded_rows
from daytally.llm.training import Adam, softmax
from daytally.llm.words import segment_reduce, slices

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 64


@dataclass
class LanguageModel:
    languages: list[str]
    params: dict[str, np.ndarray]

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width, every filter's response at every position of the windows."""
        all_widths = []
        for w in WIDTHS:
            filters = self.params[f"filters{w}"]
            span = windows.shape[1] - w + 1
            out = filters[0][windows[:, :span]]
            for j in range(1, w):
                out += filters[j][windows[:, j : j + span]]
            all_widths.append(out)
        return all_widths

    def pair_filters(self) -> list[list[np.ndarray]]:
        """The filters as tables over pairs of bytes, so that a response takes half as many lookups."""
        tables = []
        for w in WIDTHS:
            filters = self.params[f"filters{w}"]
            pairs = [filters[j][:, None] + filters[j + 1] for j in range(0, w - 1, 2)]
            tables.append([*(x.reshape(-1, FILTERS) for x in pairs), *filters[w - w % 2 :]])
        return tables

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        if not hasattr(self, "_tables"):
            self._tables = self.pair_filters()
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), 16):
            one = windows[k : k + 16].astype(np.intp)
            two = one[:, :-1] * 256 + one[:, 1:]
            best = []
            for w, tables in zip(WIDTHS, self._tables):
                span = one.shape[1] - w + 1
                y = None
                for j, table in enumerate(tables):
                    at = (two if len(table) > 256 else one)[:, 2 * j : 2 * j + span]
                    part = table.take(at, 0, mode="clip")
                    y = part if y is None else np.add(y, part, out=y)
                best.append(highest(y))
            hidden = np.maximum(np.concatenate(best, 1), 0)
            out[k : k + 16] = softmax(hidden @ self.params["out"] + self.params["bias"])
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; `und` and 0 for one without letters."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        letters = np.asarray(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
        if self.languages:
            windows, first = text_windows(texts)
            sums = segment_reduce(np.add, self.probabilities(windows), first)
            means = sums / np.maximum(np.diff(first), 1)[:, None]
            for k in np.flatnonzero(letters):
                best = means[k].argmax()
                names[k], scores[k] = self.languages[best], min(1.0, float(means[k, best]))
        return names, scores


def highest(y: np.ndarray) -> np.ndarray:
    """The maximum over the second axis, by folding it in half again and again."""
    while y.shape[1] > 1:
        half = (y.shape[1] + 1) // 2
        y = np.maximum(y[:, :half], y[:, -half:])
    return y[:, 0]


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with zeros, and each text's first."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.concatenate([np.frombuffer(raw, np.uint8) if raw is not None else [], [0]]).astype(np.uint8)
    per_text = -(-np.diff(bounds) // WINDOW)
    first = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(texts)), per_text)
    starts = bounds[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    at = starts[:, None] + np.arange(WINDOW)
    at[at >= bounds[text + 1][:, None]] = len(data) - 1
    return data[at], first


def train(texts: pa.Array, languages: list[str], steps: int = 700, seed: int = 7) -> LanguageModel:
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    params = {f"filters{w}": rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    params["out"] = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32)
    params["bias"] = np.zeros(len(names), np.float32)
    model = LanguageModel(names, params)
    windows, first = text_windows(texts)
    if not len(windows):
        return LanguageModel([], params)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    target = np.array([names.index(x) for x in languages])[text]
    # every text is as likely to be drawn as any other, however long it is
    chance = 1 / np.diff(first)[text]
    chance /= chance.sum()
    adam = Adam(params, 0.01)
    for _ in range(steps if len(names) > 1 else 0):
        rows = rng.choice(len(windows), BATCH, p=chance)
        x, y = windows[rows], target[rows]
        where = model.responses(x)
        best = np.concatenate([highest(y) for y in where], 1)
        hidden = np.maximum(best, 0)
        error = softmax(hidden @ params["out"] + params["bias"])
        error[np.arange(BATCH), y] -= 1
        error /= BATCH
        grads = {"out": hidden.T @ error, "bias": error.sum(0)}
        back = (error @ params["out"].T) * (best > 0)
        for k, w in enumerate(WIDTHS):
            # only the position that won the maximum receives a gradient
            at = where[k].argmax(1)
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            g = np.zeros_like(params[f"filters{w}"])
            for j in range(w):
                np.add.at(g[j], (x[np.arange(BATCH)[:, None], at + j], np.arange(FILTERS)), part)
            grads[f"filters{w}"] = g
        adam.step(grads)
    return model


def fit_language_model(docs: DataFrame, learn: Column | None = None, most: int = 3000) -> LanguageModel:
    """Train on at most `most` documents that have a language and meet `learn`."""
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if learn is not None:
        known = known.where(learn)
    table = bounded_rows(known, "doc_id", most).orderBy("doc_id", "lang", "text").toArrow()
    return train(table["text"].combine_chunks(), table["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of `docs`, from its whole text.

    Null texts and texts without a letter give `und` and 0, as does a model
    that saw no labelled text.  Equal texts get equal answers; repeated rows
    are kept; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                names, scores = model.predict(batch["text"][a:b])
                yield pa.record_batch(
                    [batch["doc_id"][a:b], pa.array(names, pa.string()), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs, learn=~held_out)
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
