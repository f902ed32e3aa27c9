"""Finding benchmark passages in documents with a positional inverted index.

The index lists every place of a term in the documents.  A phrase is looked up
from its rarest terms: their lists, each shifted by the term's place in the
phrase, are intersected first, and only the few places left are held against
the lists of the other terms.  Places may be exact or only near (proximity
search).  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.storage import tabled

WINDOW = 10
#: terms whose lists are intersected first
RAREST = 2
#: binary logarithm of the number of marks, a bit each, that `probably_among` broadcasts
MARKS = 24

_APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: stands behind the last word of a text, so that its place tells the number of words
_END = ""


def _terms(text: str) -> Column:
    """The words of a text between two empty strings; they hold ASCII letters and digits and all other characters.

    Capitals from A to Z count as small letters.
    """
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.concat(F.lit(" "), small, F.lit(" ")), _APART)


def _hashed(term: str | Column) -> Column:
    return F.xxhash64(term)


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings (term, doc, doc_id, pos) for every place of a word in `docs`, from 1 on, stored as a table.

    A term is a 64-bit hash of its word and doc one of the row's doc_id and text, so rows that
    share a doc_id don't mix.  The term of an empty word stands behind each text's last word.
    With `terms`, a table of one column, the index holds only those and the ends.
    """
    key = F.xxhash64("doc_id", "text").alias("doc")
    postings = docs.select("doc_id", key, F.posexplode(_terms("text")).alias("pos", "word")).where(F.col("pos") > 0)
    postings = postings.select(_hashed("word").alias("term"), "doc", "doc_id", "pos")
    if terms is not None:
        ends = terms.sparkSession.range(1).select(_hashed(F.lit(_END)).alias("term"))
        postings = postings.join(tabled(terms.toDF("term").union(ends).distinct(), "terms"), "term", "left_semi")
    return tabled(postings, "postings")


def windows_of(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """item_id and terms (their hashes, in order) of every run of `size` words; fewer words are one run, none give no row."""
    words = F.transform(F.filter(_terms("text"), lambda w: w != ""), lambda w: _hashed(w))
    n = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))
    runs = F.transform(starts, lambda k: F.slice("words", k, size))
    return items.select("item_id", words.alias("words")).where(n > 0).select("item_id", F.explode(runs).alias("terms"))


def probably_among(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows whose doc is in `docs`, and few others.

    Each doc of `docs` sets one of 2^`MARKS` marks.  They are broadcast as 64-bit words, a few MB
    however many documents there are, so that rows can be left out before a shuffle.  The more
    docs there are, the more other rows stay.
    """
    mark = F.shiftrightunsigned("doc", 64 - MARKS)
    word, bit = F.shiftright(mark, 6), mark.bitwiseAND(63).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = docs.groupBy(word.alias("word")).agg(F.bit_or(set_bit).alias("marks"))
    return rows.withColumn("word", word).join(F.broadcast(words), "word").where(F.getbit("marks", bit) == 1).drop("word", "marks")


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """doc, phrase and start: where each phrase occurs in the documents, once each.

    `phrases` has phrase (a long) and terms (an array of up to 63 hashes).  With `slack`, a term
    may stand up to that many places from where the phrase would have it, counted from the
    phrase's rarest term; start is then where the phrase would start.
    """
    places = phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    # a phrase with a term that no document has finds nothing
    common = index.groupBy("term").agg(F.count("*").alias("uses"))
    listed = places.join(common, "term").groupBy("phrase", "length").agg(
        F.array_sort(F.collect_list(F.struct("uses", "offset", "term"))).alias("terms")
    )
    listed = tabled(listed.where(F.size("terms") == F.col("length")), "phrases")

    def needed(rows: DataFrame, terms: Column) -> DataFrame:
        return rows.withColumn("wanted", F.explode(terms)).select("*", "wanted.term", "wanted.offset").drop("wanted", "terms")

    def whole(found: DataFrame, terms: Column | int) -> DataFrame:
        # a bit for each term that is there, so that repeated postings count once
        bits = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset"))))
        return found.groupBy("doc", "phrase", "start", "length").agg(bits.alias("terms")).where(F.col("terms") == terms).drop("terms")

    # a table of its own, so that the planner sees how small it is and the index needs no shuffle
    rarest = tabled(needed(listed, F.slice("terms", 1, RAREST if slack == 0 else 1)), "rarest")
    first = index.join(rarest, "term").select("doc", "phrase", "length", "offset", (F.col("pos") - F.col("offset")).alias("start"))
    first = whole(first, F.least(F.col("length"), F.lit(RAREST)) if slack == 0 else F.lit(1))
    first = tabled(first, "candidates")

    # the rest is looked up by place, so that common terms don't gather anywhere
    left = first.join(listed.select("phrase", "terms"), "phrase")
    left = needed(left, F.col("terms")).withColumn("at", F.col("start") + F.col("offset"))
    width = 2 * slack + 1
    near = F.sequence(F.floor((F.col("at") - slack) / width), F.floor((F.col("at") + slack) / width))
    left = left.withColumn("cell", F.explode(near))
    within = probably_among(index, first).withColumn("cell", F.floor(F.col("pos") / width))
    found = left.join(within.select("doc", "term", "cell", "pos"), ["doc", "term", "cell"])
    return whole(found.where(F.abs(F.col("pos") - F.col("at")) <= slack), F.col("length")).select("doc", "phrase", "start", "length")


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit and item_ids for each row of `docs`.

    n_hit is the number of words inside any occurrence of a run of `size` words of a benchmark
    item; an item of fewer words is one run.  item_ids lists the items with such runs, sorted as
    text.  Null and empty texts have no words.  Items without words are never found; one
    without an item_id is found, but not listed.  Repeated rows are kept and judged alike.
    Other columns are ignored.
    """
    if not 1 <= size <= 63:
        raise ValueError("the size must be from 1 to 63")
    windows = windows_of(items, size).withColumn("phrase", F.xxhash64("terms"))
    windows = tabled(windows.select("item_id", "phrase", "terms").distinct(), "windows")
    index = build_index(docs, windows.select(F.explode("terms")))
    found = tabled(find_phrases(index, windows.select("phrase", "terms").dropDuplicates(["phrase"])), "found")

    inside = found.select("doc", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("pos"))
    hits = inside.distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = found.select("doc", "phrase").distinct().join(windows.select("phrase", F.col("item_id").cast("string")), "phrase")
    named = named.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    ends = index.where(F.col("term") == _hashed(F.lit(_END))).select("doc", "doc_id", (F.col("pos") - 1).cast("long").alias("n_words"))
    return ends.join(hits.join(named, "doc"), "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
