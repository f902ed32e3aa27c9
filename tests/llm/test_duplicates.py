import random
import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

from daytally.llm import line_templates, minhash, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_fingerprints_link_as_brute_force_does(spark):
    texts = [_text(k, 200) for k in range(6)] + [_text(0, 200) + " end", _text(1, 200), None, "", " \n", "one", "One"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.simhash(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    assert got == dict(enumerate(label))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shards_hold_every_close_pair(spark):
    rng = np.random.default_rng(2)
    base = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    near = [v ^ (1 << int(i)) ^ (1 << int(j)) for v in base for i, j in [rng.integers(0, 63, 2)]]
    rows = spark.createDataFrame([(v, k) for k, v in enumerate(base + near)], "fingerprint long, node long")
    links = {tuple(sorted(r)) for r in simhash.close_links(rows).collect()}
    assert links == {(k, k + 40) for k in range(40)}


def test_large_shards_are_split_without_losing_links(spark):
    rng = np.random.default_rng(4)
    # all agree on 32 bits, and many are near each other
    values = sorted({int(x) << 32 | 77 for x in rng.integers(0, 1 << 9, 150)} | {int(x) << 40 | 77 for x in rng.integers(0, 1 << 9, 150)})
    rows = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "fingerprint long, node long")

    def groups(links):
        label = list(range(len(values)))
        for _ in values:
            before = list(label)
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
            if before == label:
                return label

    near = [(a, b) for b, y in enumerate(values) for a, x in enumerate(values[:b]) if (x ^ y).bit_count() <= 2]
    for largest in (10, 1000):
        links = {tuple(r) for r in simhash.close_links(rows, largest=largest).collect()}
        assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
        assert groups(links) == groups(near)


def test_fingerprint_bits_are_majorities():
    text = "The cat\tsat on  THE mat, the cat sat On it \u0130"
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64(" ".join(words[k : k + 3]), seed=42).intdigest() for k in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == expected


def _without_repeats(texts, size=35):
    own = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k : k + size]) for w in own for k in range(len(w) - size + 1))
    for w in own:
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        yield len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_passages_match_brute_force(spark):
    passage, just, short = _text(50, 80), _text(51, 35), _text(52, 34)
    texts = [None, "", "a", passage, f"{_text(1, 7)} {passage}\n{_text(2, 90)}", f"x {just} y", f"{_text(3, 12)}  {just}",
             f"{short} p", f"{short} q", "same " * 60, _text(4, 300), _text(4, 300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(docs).collect()}
    assert got == dict(enumerate(_without_repeats(texts)))
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_edits_take_the_next_document(spark):
    texts = {9: "é" * 10, 7: None, 5: "ab", 2: _text(1, 60), -4: _text(2, 90)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in minhash.fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, other = texts[doc] or "", texts[after] or ""
        part = len(text) // 3
        edited = text[: len(text) - part] + other[:part]
        assert rows[doc].n_chars == len(text)
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[2].near_edited > 0.3 > rows[2].near_next
    assert minhash.fingerprint_edits(docs.limit(0)).count() == 0


def test_edits_do_not_depend_on_batches(spark):
    texts = {k: f"{_text(k, 30)} é" for k in range(40)} | {40: None, 41: ""}
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole = sorted(minhash.fingerprint_edits(docs).collect())
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        single = sorted(minhash.fingerprint_edits(docs).collect())
    finally:
        spark.conf.set(setting, before)
    assert len(whole) == 43 and single == whole


def test_minhash_groups_similar_texts(spark):
    long = _text(8, 400)
    texts = [long, long + " more", long, _text(9, 400), None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}


def test_minhash_misses_no_pair_near_the_limit(spark):
    texts = []
    for k in range(200):
        words = _text(1000 + k, 400).split(" ")
        # eight changed words leave a Jaccard similarity of 0.816
        texts += [" ".join(words), " ".join("new" if i % 48 == 20 and i < 384 else w for i, w in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(400)}


def test_template_lines_keep_their_first(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    line = "Posted by user {} on day {} in the public forum section"
    texts = [line.format(k, 3 * k) + f"\n{_text(k, 20).translate(letters)}" for k in range(4)]
    texts += [None, "", "one\none", *["1 2 3 4 5 6 7 8"] * 4]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, lines int")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    # of equal rows of figures, the first stays too
    assert got == {k: t.split("\n")[1] if k in (1, 2, 3) else "" if k > 7 else t for k, t in enumerate(texts)}
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def _without_templates(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_templates_are_measured_in_words(spark):
    # made-up log lines: one field behind four constant words, and three fields scattered over a long line
    login = [f"Logged in as user {name}" for name in ("alice", "bob", "carol")]
    long = "the order of {} was sent from our {} store on the same day and should reach you by {} at the latest if all goes well"
    orders = [long.format(*f) for f in (("tea", "north", "rail"), ("milk", "south", "road"), ("rice", "west", "ship"))]
    assert _without_templates(spark, *login) == [login[0], "", ""]
    assert _without_templates(spark, *orders) == [orders[0], "", ""]


def test_templates_with_a_common_word_stay_apart(spark):
    # sentences made up for this test
    bread = ["The price of bread in north shops fell again today"] * 3 + ["The price of bread at our small stall rose sharply"] * 3
    assert _without_templates(spark, *bread) == [bread[0], "", "", bread[3], "", ""]
    trips = [f"I went to {place}" for place in ("Paris", "London", "Rome")]
    assert _without_templates(spark, *trips) == trips


def test_line_templates_match_brute_force(spark):
    draw = random.Random(8)
    texts = ["\n".join(" ".join(draw.choices("ab7c", k=draw.randrange(1, 7))) for _ in range(draw.randrange(5))) for _ in range(40)]
    found = {}
    for doc, text in enumerate(texts):
        for at, line in enumerate(text.split("\n")):
            words = line.split()
            if words and set(words) == {"7"}:
                words = ["_".join(words)]
            elif words:
                words = [w.replace("7", "<*>") for w in words]
            if words:
                found[doc, at] = (len(words), *words[:3]), [*enumerate(words)][3:]
    docs_with = {}
    for (doc, _), (leaf, behind) in found.items():
        for place in [None, *behind]:
            docs_with.setdefault((leaf, place), set()).add(doc)
    kept, gone = {}, set()
    for where, (leaf, behind) in sorted(found.items()):
        constant = tuple(p for p in behind if len(docs_with[leaf, p]) >= 3)
        enough = leaf[0] - len(behind) + len(constant) >= 0.7 * leaf[0]
        if len(docs_with[leaf, None]) >= 3 and enough and (constant or leaf[0] <= 3) and kept.setdefault((leaf, constant), where) != where:
            gone.add(where)
    expected = ["\n".join(line for at, line in enumerate(t.split("\n")) if (doc, at) not in gone) for doc, t in enumerate(texts)]
    assert gone and _without_templates(spark, *texts) == expected


def test_short_lines_recur_as_a_whole(spark):
    notice = "All rights reserved."
    texts = [f"{notice}\n\none", f"two\n\n{notice}", f"{notice}\n\nthree", "Thank you\nThank you\nThank you", "All rights sold."]
    assert _without_templates(spark, *texts) == [texts[0], "two\n", "\nthree", *texts[3:]]


def test_lines_with_dates_follow_templates(spark):
    # made-up bylines
    lines = [f"Updated 2024-05-0{k} 12:30:4{k} by admin" for k in range(3)]
    assert _without_templates(spark, *lines) == [lines[0], "", ""]
    # rows of a table have no words, so only exact copies recur
    rows = [f"| {k} | {k * k} | {k + 7} |" for k in range(4)]
    assert _without_templates(spark, *rows, rows[0], rows[0]) == [*rows, "", ""]


def test_templates_recur_across_documents(spark):
    prices = "\n".join(f"The price of {x} in the north market is low" for x in ("apples", "pears", "plums"))
    other = "The price of bread at our own small shop was high"
    assert _without_templates(spark, prices, other, other.replace("bread", "salt")) == [prices, other, other.replace("bread", "salt")]
