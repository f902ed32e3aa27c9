"""Digest jobs: payload triage, each section, whole digests, archive and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.operators import activity as A
from daytally.operators import digest as D
from daytally.operators import feeds as FD
from daytally.operators import messages as M
from daytally.operators import sections as S
from daytally.operators.health import daily_rollup
from daytally.session import run_dir
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import read_table


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_usable_by_feed(FD.classify_payloads(_payloads(spark, tables_dir)))


def run_payload_triage(spark: SparkSession, payloads: DataFrame, out_dir: str) -> DataFrame:
    """Classify every payload; write the status table and a quarantine of the
    set-aside payloads (with their reason and body) under ``out_dir``."""
    classified = FD.classify_payloads(payloads)
    quarantine = classified.where(~F.col("usable")).drop("doc").distinct()
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    FD.usable_payloads(payloads).write.mode("overwrite").parquet(f"{out_dir}/status")
    return spark.read.parquet(f"{out_dir}/status")


def usable_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usability and reason per landed payload; set-aside payloads are quarantined."""
    return run_payload_triage(spark, _payloads(spark, tables_dir), run_dir(spark, "payload-triage"))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each subject's feeds were down, and why: digests leave a failing feed out silently."""
    return FD.feed_outages(FD.usable_payloads(_payloads(spark, tables_dir)))


def calendar_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.calendar_header(FD.report_keys(_payloads(spark, tables_dir)))


def weather_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.weather_line(_latest(spark, tables_dir))


def price_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.price_line(_latest(spark, tables_dir))


def poem_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.poem_line(_latest(spark, tables_dir))


def quote_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.quote_line(_latest(spark, tables_dir))


def coding_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.coding_line(_latest(spark, tables_dir))


def running_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.running_line(_latest(spark, tables_dir))


def task_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.task_items(FD.classify_payloads(_payloads(spark, tables_dir)))


def task_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payloads(spark, tables_dir)
    return S.task_section(FD.report_keys(p), FD.classify_payloads(p))


def trending_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.trending_links(_latest(spark, tables_dir))


def trending_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, places and longest streak of each repository over all trending pages."""
    return S.trending_history(_latest(spark, tables_dir))


def raw_response_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed responses decoded into the payload layout."""
    return FD.decode_responses(read_table(spark, tables_dir, "raw_responses"))


def trending_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.trending_section(_latest(spark, tables_dir))


def bookmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bookmark_items(_latest(spark, tables_dir))


def top_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = FD.classify_payloads(_payloads(spark, tables_dir))
    return S.top_stories(classified, S.latest_usable_by_feed(classified))


def story_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _payloads(spark, tables_dir)
    classified = FD.classify_payloads(p)
    return S.story_section(FD.report_keys(p), S.top_stories(classified, S.latest_usable_by_feed(classified)))


def bookmarks_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bookmarks_yesterday(read_table(spark, tables_dir, "bookmarks"))


def coding_time_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.coding_time_share(read_table(spark, tables_dir, "coding_sessions"))


def coding_line_from_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.coding_line_from_shares(A.coding_time_share(read_table(spark, tables_dir, "coding_sessions")))


def running_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = FD.report_keys(_payloads(spark, tables_dir))
    return A.running_period_totals(read_table(spark, tables_dir, "runs"), keys)


def weekly_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps, weight, running, coding time and bookmarks per subject and week, from the raw tables."""
    daily = daily_rollup(read_table(spark, tables_dir, "health_records"))
    return A.weekly_review(daily, *[read_table(spark, tables_dir, t) for t in ("runs", "coding_sessions", "bookmarks")])


# The archive's columns; giving them on read keeps the zero-padded month
# folder ("02") a string instead of letting partition discovery infer 2.
ARCHIVE_SCHEMA = (
    StructType()
    .add("subject_id", "long")
    .add("report_date", "date")
    .add("text", "string")
    .add("n_chars", "integer")
    .add("year", "integer")
    .add("month", "string")
)


def _with_months(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("report_date"), "month": F.format_string("%02d", F.month("report_date"))})


def digest_table(spark: SparkSession, path: str) -> StoredTable:
    """The digest archive at ``path``."""
    return StoredTable(spark, path, ARCHIVE_SCHEMA, ["year", "month", "report_date"])


def run_daily_digest(spark: SparkSession, payloads: DataFrame, archive_dir: str) -> DataFrame:
    """Build the digests of every subject and report date in ``payloads`` and
    archive them by year, month and date, in place of earlier ones of the same
    subjects and dates.  Returns the archived documents of those keys only."""
    keys = ["subject_id", "report_date"]
    built = payloads.select(*keys).distinct()
    digests = _with_months(D.build_digests(payloads)).select(*ARCHIVE_SCHEMA.names)
    return digest_table(spark, archive_dir).replace(digests, _with_months(built), keys).join(built, keys, "left_semi")


def daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Markdown digest per subject and report date, archived by date."""
    return run_daily_digest(spark, _payloads(spark, tables_dir), run_dir(spark, "digests")).select(
        "subject_id", "report_date", "text", "n_chars"
    )


def digest_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest archive, partitioned by year, month and date."""
    return run_daily_digest(spark, _payloads(spark, tables_dir), run_dir(spark, "digest-archive")).select(
        "subject_id", "report_date", "text", "n_chars", "year", "month"
    )


def run_backfill(spark: SparkSession, payloads: DataFrame, recipients: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild digests and their outgoing messages for every subject and report
    date in ``payloads``.  Earlier ones of the same subjects and dates are
    replaced, so a backfill can be repeated; all others stay."""
    archive = run_daily_digest(spark, payloads, f"{out_dir}/archive")
    docs = M.brief_documents(
        archive.select(
            F.xxhash64("subject_id", "report_date").alias("brief_id"), "subject_id", "report_date", "text"
        )
    )
    chunks = M.chunk_documents(M.strip_headings(docs))
    outbox = M.message_outbox(chunks, recipients.where(F.col("active")))
    keys = ["subject_id", "report_date"]
    built = payloads.select(*keys).distinct()
    outbox = outbox.select(*M.OUTBOX_COLUMNS, *keys)
    stored = StoredTable(spark, f"{out_dir}/outbox", outbox.schema, ["report_date"]).replace(outbox, built, keys)
    return stored.join(built, keys, "left_semi")


def digest_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and messages for all subjects and past report dates in one run."""
    return run_backfill(
        spark, _payloads(spark, tables_dir), read_table(spark, tables_dir, "recipients"), run_dir(spark, "backfill")
    )
