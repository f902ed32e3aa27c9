import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import contamination, fill_in_middle, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
KIND = "doc_id long, text string, n_words string, term int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def odd_texts(seed, count=60):
    """Texts made up from few words, so that passages recur."""
    draw = random.Random(seed)
    vocabulary = ["a", "B", "été", "日本", "x1", "THE", "of", "word" * 40]
    texts = [" ,-\n"[draw.randrange(4)].join(draw.choices(vocabulary, k=draw.randrange(40))) for _ in range(count)]
    return [None, "", "...", "A", *texts, texts[0], "a b " * 3000]


def test_overlap_matches_brute_force(spark):
    docs = list(enumerate(odd_texts(1))) + [(5, "a b"), (5, "a b"), (None, "of the of the")]
    rare = " ".join(f"w{k}" for k in range(30))
    docs += [(900, f"x {rare} y"), (901, rare[8:60].upper())]
    items = [(1, "B été"), (2, rare), (2, "the"), (3, None), (None, "x1 x1"), (10, docs[8][1]), (11, docs[9][1] or ""), (12, "absent the")]
    got = contamination.benchmark_overlap(
        spark.createDataFrame([(*d, "x", 1) for d in docs], KIND), spark.createDataFrame(items, "item_id long, text string"), size=4
    )
    expected = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            n = min(4, len(theirs))
            for run in {tuple(theirs[k : k + n]) for k in range(len(theirs) - n + 1)} if n else ():
                for at in range(len(own) - n + 1):
                    if tuple(own[at : at + n]) == run:
                        hit |= set(range(at, at + n))
                        found |= {str(item)} if item is not None else set()
        expected.append((doc, len(own), len(hit), sorted(found)))
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)
    assert got.limit(0).count() == 0
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_overlap(spark.createDataFrame([(1, "a b", "", 0)], KIND), nothing).collect()[0][:3] == (1, 2, 0)
    assert contamination.benchmark_overlap(spark.createDataFrame([], KIND), nothing).count() == 0


def test_phrases_nearby(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one or two, three"), (3, "three two one"), (4, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    phrases = contamination.windows_of(items).selectExpr("item_id phrase", "terms")
    index = contamination.build_index(docs)
    for slack, expected in ((0, {1}), (1, {1, 2}), (2, {1, 2}), (4, {1, 2, 3})):
        found = contamination.find_phrases(index, phrases, slack).join(index, "doc").select("doc_id").distinct().collect()
        assert {r.doc_id for r in found} == expected


def test_examples_match_their_definition(spark):
    texts = [*odd_texts(2, 300), "a <P> b", "<<S", "x<M", "ab🙂́é\r\n"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], KIND)
    found = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored("text", "form")).collect()
    assert Counter(r.form for r in found).keys() == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r.doc_id] or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(sha256(f"1:{r.doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
        plain = not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        out = {"plain": text, "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert (r.text, r.n, r.form, r.prefix_chars, r.middle_chars, r.back) == (out, len(units), form, *lengths, text)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_crcs():
    texts = [t.encode() for t in ["", "a", "b", "été", "x" * 3000, "1234"]]
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert importance.span_crcs(data, ends - [len(t) for t in texts], ends).tolist() == [zlib.crc32(t) for t in texts]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_brute_force(spark, longest):
    docs = [*enumerate(odd_texts(3, 200)), (7, "a b"), (7, "a b"), (None, "of " * 30)]
    target = ["The x1 of été", None, "the the"]
    buckets = 50
    got = importance.draw_like_target(
        spark.createDataFrame([(*d, "x", 1) for d in docs], KIND), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, longest=longest, buckets=buckets,
    ).collect()

    def features(text):
        own = words(text)
        runs = (" ".join(own[k : k + n]) for n in range(1, longest + 1) for k in range(len(own) - n + 1))
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    raw, aim = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t in docs], target))
    gains = {
        b: math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (aim.total() + buckets)))) for b in range(buckets)
    }
    rows = []
    for doc, text in docs:
        h = int(sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in features(text))
        rows.append((doc, len(words(text)), len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = long[: 30 * len(long) // 100]
    key = lambda r: (r[0] is None, r[:5])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(rows, key=key)
    assert [tuple(r)[:5] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], KIND)
    assert importance.draw_like_target(empty, empty).count() == 0


def test_postings_of_other_documents_are_left_out_before_the_lookup(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("doc"), "id")
    kept = contamination.probably_among(rows, rows.where("id % 100 = 0"))
    assert kept.where("id % 100 = 0").count() == 1000
    assert kept.count() < 1100
