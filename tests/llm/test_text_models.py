import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import language, quality_model, quality_rules
from daytally.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " ", "a", "a\na\n\na b\r\n a\n \na", "x " * 30 + "\n" + "x " * 3, "é\x0bü  b", "word" * 5000]


def test_words_of_odd_texts():
    words = Words(pa.array(ODD))
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    assert found == [w for t in ODD for w in WORD.findall(t or "")]
    assert words.per_text.tolist() == [len(WORD.findall(t or "")) for t in ODD]


def test_repeats_match_brute_force():
    words = Words(pa.array(ODD))
    for text, repeated, lines in zip(ODD, quality_rules.repeated_words(words), quality_rules.duplicate_lines(words)):
        own = WORD.findall(text or "")
        runs = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        seen = Counter(runs)
        assert repeated == len({j for k, run in enumerate(runs) if seen[run] > 1 for j in range(k, k + 8)})
        filled = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert lines == len(filled) - len(set(filled))


def test_language_of_held_out_texts(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.95


def test_language_of_texts_without_letters(spark):
    model = language.train(pa.array(["the and of to", "der und die das"] * 20), ["en", "de"] * 20, steps=50)
    docs = spark.createDataFrame([(1, None, "x"), (2, "12 +", "x"), (3, "the of", "x"), (3, "the of", "x")], "doc_id long, text string, score string")
    rows = language.identify_languages(docs, model).collect()
    assert [r.lang_pred == "und" for r in sorted(rows)] == [True, True, False, False]
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("job", [quality_model.document_quality, quality_rules.document_quality_rules])
def test_quality_agrees_with_labels(spark, data_dir, job):
    found = job(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").toPandas()
    if "held_out" in found:
        found = found[found.held_out]
    verdict = found.predicted == 1 if "predicted" in found else found.kept | found.base_failed
    assert verdict[found.quality == 1].mean() > 0.98
    assert verdict[(found.quality == 0)].mean() < (0.2 if "predicted" in found else 0.7)


def test_quality_model_without_labels():
    model = quality_model.train(pa.array([], pa.string()), np.zeros(0, np.float32))
    assert np.isfinite(model.score(pa.array(ODD))).all()
