"""Line deduplication with a tree of log templates.

A line's place in the tree is fixed by its number of words and its leading
words; words that hold digits are variable fields.  A word that several
documents have at the same place of a leaf is constant, any other is a variable
field too.  Lines that are mostly constant follow a template that recurs across
documents: all are dropped but the first, so that no text is lost for good.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.storage import stored

DEPTH = 3
LEAST_DOCUMENTS = 3
LEAST_CONSTANT = 0.7
FIELD = "<*>"


def _masked(line: Column) -> Column:
    """The line with a wildcard for each word that holds digits.

    A line without any other word, such as a table's row, becomes one word, so
    that only exact copies of it recur.
    """
    lettered = line.rlike(r"(?:^| )[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?: |$)")
    fields = F.regexp_replace(line, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD)
    return F.when(~line.rlike("[0-9]"), line).when(lettered, fields).otherwise(F.translate(line, " ", "_"))


def recurring_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_constant: float = LEAST_CONSTANT, depth: int = DEPTH
) -> DataFrame:
    """doc_id and the numbers (from 0) of its lines to drop, for each document with any.

    A line of no more than `depth` words recurs if several documents have all of
    it.  Longer ones need a constant word behind those too, as the leading words
    alone don't make a template.  Blank lines stay.  Rows that share a doc_id
    count as one document and must have one text.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(r"\S"))
    lines = lines.select("doc_id", "line", _masked(F.col("text")).alias("text"))
    length = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    lines = lines.withColumn("leaf", F.xxhash64(length, F.substring_index("text", " ", depth)))

    # most lines have a leaf to themselves and need no further look
    leaves = stored(lines.select("doc_id", "line", "leaf"))
    busy = leaves.select("doc_id", "leaf").distinct().groupBy("leaf").count()
    busy = stored(busy.where(F.col("count") >= least_documents).select("leaf"))
    # read from a table, so that Spark can broadcast it if small or else split a hot leaf in the join
    shared = leaves.join(busy, "leaf", "left_semi")
    # texts are dealt out by line and not by leaf, so that a hot leaf's are spread
    words = F.split("text", " ")
    behind = F.transform(F.slice(words, depth + 1, F.size(words)), lambda word, k: F.xxhash64("leaf", k, word))
    lines = lines.join(shared, ["doc_id", "line", "leaf"], "left_semi")
    lines = lines.select("doc_id", "line", "leaf", F.size(words).alias("length"), behind.alias("words"))
    lines = stored(lines.withColumn("kind", F.xxhash64("leaf", "words")))

    having = lines.select("doc_id", F.explode("words").alias("word")).distinct().groupBy("word").agg(F.count("*").alias("having"))
    constant = having.where(F.col("having") >= least_documents)
    # equal lines become one row, so that a common line is judged once
    kinds = lines.groupBy("leaf", "kind", "length").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("words").alias("words"))
    placed = stored(kinds).select("leaf", "kind", "length", "first", F.explode_outer("words").alias("word"))

    # a template is named by all its constant words, whose hashes tell their places
    constants = F.bit_xor(F.when(F.col("having").isNotNull(), F.col("word")))
    judged = placed.join(constant, "word", "left").groupBy("leaf", "kind", "length").agg(
        (F.count("word") - F.count("having")).alias("variable"),
        F.count("having").alias("behind"),
        constants.alias("constants"),
        F.first("first").alias("first"),
    )
    mostly = F.col("length") - F.col("variable") >= least_constant * F.col("length")
    templates = judged.where(mostly & ((F.col("behind") > 0) | (F.col("length") <= depth)))
    templates = stored(templates.select("kind", "first", F.xxhash64("leaf", "constants").alias("template")))
    earliest = templates.groupBy("template").agg(F.min("first").alias("kept"))
    dropped = templates.join(earliest, "template").select("kind", "kept")
    found = lines.select("doc_id", "line", "kind").join(dropped, "kind").where(F.struct("doc_id", "line") != F.col("kept"))
    return found.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, **options: float) -> DataFrame:
    """`docs` with its recurring lines taken out of `text`; all rows and other columns stay.

    A null text stays null, and a text all of whose lines recur becomes empty.
    """
    found = recurring_lines(docs, **options)
    joined = docs.join(found, docs["doc_id"] == found["doc_id"], "left")
    lines = F.split(docs["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found["lines"])
    text = F.when(found["lines"].isNull(), docs["text"]).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    )
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_recurring_lines(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
