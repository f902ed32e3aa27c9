"""Message jobs: prepare documents and turn them into an addressed outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import messages as M
from daytally.session import run_dir
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.brief_documents(read_table(spark, tables_dir, "briefs"))


def brief_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped, non-empty documents with their length in code points; the
    empty ones are listed in a table of their own."""
    M.empty_briefs(read_table(spark, tables_dir, "briefs")).write.parquet(f"{run_dir(spark, 'briefs')}/rejected")
    return _docs(spark, tables_dir).select("brief_id", "subject_id", "report_date", "text", "n_chars")


def strip_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with heading marks removed."""
    return M.strip_headings(_docs(spark, tables_dir)).select("brief_id", "text")


def chunk_briefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message-sized chunks of every prepared document."""
    return M.chunk_documents(M.strip_headings(_docs(spark, tables_dir).select("brief_id", "text"))).select(
        "brief_id", "chunk_no", "n_chunks", "n_chars", "text"
    )


def message_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outgoing message per chunk and active recipient, stored by report date."""
    briefs, recipients = read_table(spark, tables_dir, "briefs"), read_table(spark, tables_dir, "recipients")
    return write_outbox(briefs, recipients, run_dir(spark, "outbox"))


def write_outbox(briefs: DataFrame, recipients: DataFrame, path: str) -> DataFrame:
    """Address the documents and store the messages partitioned by report date.

    All earlier messages of the dates in ``briefs`` are replaced, also when
    nobody receives any now.  Returns the stored messages of these briefs.
    """
    docs = M.brief_documents(briefs).select("brief_id", "subject_id", "report_date", "text")
    outbox = M.message_outbox(M.chunk_documents(M.strip_headings(docs)), recipients)
    dates = ["report_date"]
    outbox = outbox.select(*M.OUTBOX_COLUMNS, *dates)
    stored = StoredTable(briefs.sparkSession, path, outbox.schema, dates).replace(outbox, briefs, dates)
    return stored.join(briefs.select("brief_id").distinct(), "brief_id", "left_semi").select(*M.OUTBOX_COLUMNS)


def run_message_job(spark: SparkSession, briefs: DataFrame, recipients: DataFrame, out_dir: str) -> DataFrame:
    """The whole message job: read documents, report the empty ones to
    ``out_dir/rejected``, strip, remove headings, chunk, address, and write the
    outbox to ``out_dir/outbox`` (see :func:`write_outbox`)."""
    M.empty_briefs(briefs).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return write_outbox(briefs, recipients, f"{out_dir}/outbox")


def digest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in, outbox out, with the rejected empty documents reported."""
    return run_message_job(
        spark, read_table(spark, tables_dir, "briefs"), read_table(spark, tables_dir, "recipients"), run_dir(spark, "messages")
    )
