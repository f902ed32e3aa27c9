import os
import random

from tokenizers import Tokenizer

from daytally.llm import html_text, mixing, packing

ODD = [None, "", "a  b", " it's 'tis\n\n x　y é\u0085", "<|endoftext|> a", "日本 語 😀", "long text " * 900]


def test_packed_sequences_give_back_all_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(ODD)], "doc_id long, text string, offset int").coalesce(1)
    pieces = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).cache()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == doc]
        assert [x for r in own for x in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sizes = [len(r.ids) for r in packing.sequences(pieces).collect()]
    assert sum(sizes) == sum(r.length for r in rows)
    assert max(sizes) <= 2048


def test_packing_cuts_little_and_pads_little(spark):
    lengths = [1, 2, 30, 400, 700, 1100, 1500, 1990, 2048, 2049, 5000, 9000]
    draw = random.Random(3)
    texts = [" a" * (draw.choice(lengths) + draw.randrange(60)) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False).toPandas()
    full = rows.groupby("sequence_id").length.sum()
    assert full.max() <= 2048 and full.mean() > 0.95 * 2048
    for _, own in rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    pieces = rows.groupby("doc_id").length.agg(["size", "sum"])
    assert (pieces["size"] <= pieces["sum"] // 2048 + 4).all()
    # pieces are long: a document's shortest rest is no smaller than it needs to be
    assert len(rows) < 2.5 * len(texts)


def test_mix_meets_its_targets(spark):
    rows = [(100 * s + k, "w " * (k % 7 + 1), f"s{s}" if s else None) for s in range(4) for k in range(100)]
    docs = spark.createDataFrame([*rows, (999, None, "s1"), (998, "", "s9")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_words=50).toPandas()
    assert len(mixed) == 402 and (mixed.taken <= 2 * mixed["size"]).all()
    for (size, target), own in mixed.groupby(["source_size", "target"]):
        taken = own.drop_duplicates("doc_id").taken.sum()
        n = round(own["size"].sum() / size) if size else 1
        assert abs(taken - n * target) <= 7 * max(n, 1)
    total = mixed["size"].sum()
    assert abs(mixed.taken.sum() - 1.5 * total) < 30
    assert mixing.take_mix(docs, block_words=50).count() == mixed.shards.map(len).sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_share_out_every_block(spark):
    quotas = spark.createDataFrame([("a", 500), ("b", 37), (None, 1)], "source string, blocks long")
    shards = mixing.shard_quotas(quotas, 8).toPandas()
    assert (shards.end - shards.start).groupby(shards.source.fillna("")).sum().to_dict() == {"": 1, "a": 500, "b": 37}
    sizes = (shards.end - shards.start).groupby(shards.shard).sum()
    assert sizes.max() - sizes.min() <= 1


def test_main_text(spark):
    # a page made up for this test
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav>Menu</nav>
    <div class="cookie-notice">Accept</div><article><h1>A &amp; B</h1><p>One <b>two<br>three<p>Four&nbsp;five
    <aside>Aside</aside></article><section id="comments"><article>Reader</article></section><footer>F</footer>"""
    assert html_text.main_text(page) == "A & B\nOne two three\nFour five"
    boxed = "<body><div>Our site since {}</div><p>Text {}</p></body>"
    rows = [(k, "http://h.example/x", boxed.format(1999, k)) for k in range(6)] + [(9, None, None), (10, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got == {**{k: f"Text {k}" for k in range(6)}, 9: "", 10: ""}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_templates_of_a_few_pages_of_a_large_site(spark):
    # pages made up for this test: five of eighty have the same box
    box = "<div>Spring offer</div>"
    rows = [(k, f"http://h.example/{k}", f"<body>{box if k < 5 else ''}<p>Text {k}</p></body>") for k in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()} == {k: f"Text {k}" for k in range(80)}


def test_pages_of_any_depth_and_odd_attributes():
    # markup made up for this test
    assert html_text.main_text("<div>" * 100_000 + "deep" + "</div>" * 100_000) == "deep"
    assert len(html_text.mark_subtrees(html_text.parse("<div>" * 50_000 + "deep"))) == 50_000
    assert html_text.main_text("<p data-x=it's>Hello</p><p>World isn't it</p><p title='a > b'>End</p>") == "Hello\nWorld isn't it\nEnd"
    named = '<p class="share">A</p><div class="share-price">B</div><div class="share-box">C</div><div class=site-footer>D</div>'
    assert html_text.main_text(named) == "A\nB"
