"""Documents to messages: strip, remove heading marks, cut into chunks, address.

All steps are narrow per document except the recipient join.  Chunking is one
regular expression per document, so a document never leaves its row and the
whole text is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.text import WHITESPACE_CLASS, strip_ws

MAX_MESSAGE_CHARS = 4096

# Parse-mode values that mean plain text.
PLAIN_TEXT_MODES = ("none", "no", "off", "false")

# One to six '#' at a line start (LF only) followed by white space, which is
# removed with it, newlines included.
HEADING_MARK_RE = f"(?md)^#{{1,6}}{WHITESPACE_CLASS}+"


def brief_documents(briefs: DataFrame) -> DataFrame:
    """Documents stripped of surrounding white space; empty ones are dropped."""
    return (
        briefs.withColumn("text", strip_ws("text"))
        .where(F.col("text") != "")
        .withColumn("n_chars", F.length("text").cast("int"))
    )


def empty_briefs(briefs: DataFrame) -> DataFrame:
    """Documents that are empty after stripping: rejected before sending."""
    return briefs.where(F.coalesce(strip_ws("text"), F.lit("")) == "").select(
        "brief_id", "subject_id", "report_date", F.lit("empty").alias("reason")
    )


def strip_headings(docs: DataFrame) -> DataFrame:
    """Remove Markdown heading marks (and the white space after them) at line starts."""
    return docs.withColumn("text", F.regexp_replace("text", HEADING_MARK_RE, ""))


def chunk_pattern(max_len: int) -> str:
    """Regex whose successive matches are the chunks: the whole rest when it
    fits, else the longest prefix of at most ``max_len`` characters that ends
    before a LF (the last LF at index 1..max_len), else a hard cut; the LFs
    after a cut are consumed."""
    if max_len < 1:
        raise ValueError("max_len must be at least 1")
    n = max_len
    return f"(?s)\\G(.{{1,{n}}}\\z|.{{1,{n}}}(?=\\n)|.{{{n}}})\\n*"


def chunk_documents(docs: DataFrame, max_len: int = MAX_MESSAGE_CHARS, key: str = "brief_id") -> DataFrame:
    """One row per chunk: chunk_no from 1, n_chunks, n_chars and text, plus the
    document's other columns except ``text`` and ``n_chars``."""
    chunks = F.regexp_extract_all(F.col("text"), F.lit(chunk_pattern(max_len)), 1)
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    return (
        docs.select(*others, chunks.alias("_chunks"))
        .select(*others, F.size("_chunks").cast("int").alias("n_chunks"), F.posexplode("_chunks").alias("_p", "text"))
        .select(
            *others,
            (F.col("_p") + 1).cast("int").alias("chunk_no"),
            "n_chunks",
            F.length("text").cast("int").alias("n_chars"),
            "text",
        )
    )


def normalize_parse_mode(c) -> F.Column:
    """Recipient parse mode, stripped; NULL for empty or plain-text values."""
    s = strip_ws(c)
    return F.when((F.coalesce(s, F.lit("")) == "") | F.lower(s).isin(list(PLAIN_TEXT_MODES)), F.lit(None)).otherwise(s)


def message_outbox(chunks: DataFrame, recipients: DataFrame) -> DataFrame:
    """One message per chunk and active recipient of the document's subject.

    The join is left to the planner: a recipient table under the broadcast
    threshold is broadcast, a larger one is shuffled.
    """
    r = recipients.where(F.col("active")).select(
        "subject_id", "recipient_id", "chat_id", normalize_parse_mode("parse_mode").alias("parse_mode")
    )
    out = chunks.join(r, "subject_id", "inner").withColumn("disable_web_page_preview", F.lit(True))
    payload = F.to_json(
        F.struct(
            F.col("chat_id").cast("string").alias("chat_id"),
            "text",
            "disable_web_page_preview",
            "parse_mode",
        )
    )
    return out.withColumn("payload", payload)


OUTBOX_COLUMNS = [
    "brief_id", "recipient_id", "chat_id", "chunk_no", "n_chunks", "n_chars", "text", "parse_mode",
    "disable_web_page_preview", "payload",
]
