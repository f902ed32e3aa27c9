"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept; `run` writes every
stage's result as Parquet in the shared checkpoint folder and reads it again,
so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.line_templates import drop_recurring_lines
from daytally.llm.mixing import take_mix
from daytally.llm.packing import pack_documents
from daytally.llm.quality_model import THRESHOLD, fit_quality_model, quality_of
from daytally.llm.simhash import near_duplicates
from daytally.llm.storage import shared_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_of("text", model) >= THRESHOLD)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them; `n_chars` follows the text."""
    left = drop_recurring_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once."""
    groups = near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes; one that it takes twice has two rows."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their ids and their places in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_template_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
