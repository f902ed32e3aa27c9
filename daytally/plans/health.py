"""Health export jobs: daily rollups, their long form, rejects and CSV output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.timestamps import parse_health_ts
from daytally.operators import health as H
from daytally.operators import health_reports as R
from daytally.session import run_dir, scratch_table, shared_dir
from daytally.sinks.files import with_bucket, write_text_files
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import SCHEMAS, read_table
from daytally.sources.xml_export import export_headers, export_records


def daily_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """The daily table that :func:`run_daily_rollup` keeps in ``out_dir``."""
    columns = H.daily_rollup(spark.createDataFrame([], SCHEMAS["health_records"])).schema
    return StoredTable(spark, f"{out_dir}/daily", columns.add("bucket", "integer"), ["bucket"])


def quarantine_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """The rejected catalogue records that :func:`run_daily_rollup` keeps in ``out_dir``."""
    columns = "export_id long, seq long, subject_id long, type string, value string, reason string, bucket int"
    return StoredTable(spark, f"{out_dir}/quarantine", columns, ["bucket"])


def run_daily_rollup(
    spark: SparkSession, records: DataFrame, out_dir: str, subjects: DataFrame | None = None
) -> DataFrame:
    """The full rollup job over ``records``.

    Writes the rejected catalogue records with their reasons to
    ``out_dir/quarantine``, the daily table to ``out_dir/daily`` (both stored
    tables, bucketed by subject; the rows of every subject in ``records``
    replace that subject's earlier rows) and one CSV file per subject, ordered
    by date with no final newline, to ``out_dir/csv/subject_id=<id>``.
    Rerunning a subject therefore replaces its output, also when none of its
    records is accepted any more (its file then holds the header alone), and
    subjects not in ``records`` keep theirs untouched.  Returns the stored daily rows of the
    subjects in ``records``.  ``subjects`` names them where some may have no record at all.

    The records are parsed once, into a table that rejects and samples are
    both taken from.
    """
    names = [m.name for m in H.DEFAULT_CATALOGUE]
    shared_dir(spark)
    given = (records if subjects is None else subjects).select("subject_id").distinct()
    given = with_bucket(given, "subject_id").checkpoint()
    with scratch_table(H.checked_records(records)) as checked:
        rejects = checked.where(F.col("reason").isNotNull()).select(*H.REJECT_COLUMNS).distinct()
        quarantine_table(spark, out_dir).replace(with_bucket(rejects, "subject_id"), given, ["subject_id"])
        daily = with_bucket(H.pivot_daily(H.reduce_daily(H.samples_of(checked))), "subject_id")
        stored = daily_table(spark, out_dir).replace(daily, given, ["subject_id"])
    daily = stored.join(given, ["subject_id", "bucket"], "left_semi").select("subject_id", "Date", *names)
    write_text_files(H.daily_csv_lines(daily, subjects=given), f"{out_dir}/csv", "subject_id", "line_no")
    return daily


def health_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup of ``health_records`` with quarantine and per-subject CSV files."""
    records = read_table(spark, tables_dir, "health_records")
    return run_daily_rollup(spark, records, run_dir(spark, "health-daily"))


def health_daily_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded value, sample count and covered seconds per subject, day and metric."""
    return H.daily_long(read_table(spark, tables_dir, "health_records"))


def health_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected health record with its reason."""
    return H.record_rejects(read_table(spark, tables_dir, "health_records"))


def health_daily_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines of each subject's daily rollup (header, then days in order),
    also written as one file per subject.

    The rollup and its lines are stored as soon as they are made, since headers,
    files and the caller each read them."""
    stored = run_dir(spark, "health-csv-lines")
    with scratch_table(H.daily_rollup(read_table(spark, tables_dir, "health_records"))) as daily:
        lines = H.daily_csv_lines(daily)
        lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    write_text_files(lines, run_dir(spark, "health-csv"), "subject_id", "line_no")
    return lines


def health_observed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject days with accepted catalogue data and the number of metrics seen."""
    return H.observed_days(read_table(spark, tables_dir, "health_records"))


def land_headers(files: DataFrame, landing: str, faults_path: str) -> DataFrame:
    """subject_id, export_id and version of the well-formed exports in ``files``.

    The greatest version is the newest: it orders exports by the instant of
    their export date, those without a valid one first, then by export_id.
    Headers are landed under ``landing``, and faulty exports listed in
    ``faults_path`` with the reason.
    """
    spark = files.sparkSession
    export_headers(files).write.parquet(f"{landing}/headers")
    headers = spark.read.parquet(f"{landing}/headers")
    headers.where(F.col("fault").isNotNull()).drop("export_date").write.mode("overwrite").parquet(faults_path)
    date = parse_health_ts("export_date")
    version = F.struct(date["instant_s"], date["tod_ns"] % 1000000000, F.col("export_id").alias("export_id"))
    return headers.where(F.col("fault").isNull()).select("subject_id", "export_id", version.alias("version"))


def run_newest_exports(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """The rollup job over raw exports, of which each subject's newest counts.

    An export holds a subject's full history, so the latest well-formed one
    (by its export date, then export_id) replaces what older ones gave.  Lists
    faulty exports in ``out_dir/faults``, lands the chosen exports' records in
    a new folder under ``out_dir/records`` and hands them to
    :func:`run_daily_rollup`.
    """
    landing = f"{out_dir}/records/{uuid.uuid4().hex}"
    headers = land_headers(files, landing, f"{out_dir}/faults")
    newest = headers.groupBy("subject_id").agg(F.max("version").alias("newest")).select("subject_id", "newest.export_id")
    export_records(files.join(newest, ["subject_id", "export_id"], "left_semi")).write.parquet(f"{landing}/rows")
    records = spark.read.schema(SCHEMAS["health_records"]).parquet(f"{landing}/rows")
    return run_daily_rollup(spark, records, out_dir, newest)


def export_xml_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup of each subject's newest raw export, with quarantine and CSV files."""
    return run_newest_exports(spark, read_table(spark, tables_dir, "export_files"), run_dir(spark, "export-daily"))


def run_export_changes(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Records that each export kept, lost and gained against the subject's one before it.

    Lists exports that are not well-formed in ``out_dir/faults``; they are left
    out of the order.  Only exports that take part in a comparison are read.
    """
    headers = land_headers(files, f"{out_dir}/headers-{uuid.uuid4().hex}", f"{out_dir}/faults")
    pairs = R.export_pairs(headers).checkpoint()
    compared = pairs.select(F.explode(F.array("export_id", "previous_export_id")).alias("export_id")).distinct()
    return R.export_changes(export_records(files.join(compared, "export_id", "left_semi")), pairs)


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each raw export lost and gained per record type, to see before it replaces the older one."""
    return run_export_changes(spark, read_table(spark, tables_dir, "export_files"), run_dir(spark, "export-changes"))


def health_daily_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity totals in which time that several sources recorded counts once."""
    return R.deduplicated_totals(read_table(spark, tables_dir, "health_records"))


def health_source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where daily totals count activity that several sources recorded at the same time."""
    return R.source_overlap(read_table(spark, tables_dir, "health_records"))


def health_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity, heart rate and weight per subject and month."""
    return R.monthly_report(H.daily_rollup(read_table(spark, tables_dir, "health_records")))
