"""Export profiling and typed-table jobs, and the per-metric CSV merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.numbers import float_text
from daytally.operators import census as C
from daytally.operators import series as S
from daytally.operators import typed as T
from daytally.session import run_dir
from daytally.sinks.files import with_bucket, write_text_files
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import SCHEMAS, read_table
from daytally.sources.xml_export import export_headers, export_records


def _children(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.direct_children(
        read_table(spark, tables_dir, "health_records"),
        read_table(spark, tables_dir, "workouts"),
        read_table(spark, tables_dir, "activity_summaries"),
        read_table(spark, tables_dir, "export_nodes"),
    )


def export_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct child nodes per export and tag."""
    return C.tag_counts(_children(spark, tables_dir))


def export_attribute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct child nodes per export carrying each attribute name."""
    return C.attribute_counts(_children(spark, tables_dir))


def record_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per export and catalogue metric."""
    return C.record_type_counts(read_table(spark, tables_dir, "health_records"))


def unexpected_export_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct children with a tag an export is not expected to hold."""
    return C.unexpected_nodes(read_table(spark, tables_dir, "export_nodes"))


def export_other_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workout and ActivitySummary nodes per export."""
    return C.other_type_counts(read_table(spark, tables_dir, "workouts"), read_table(spark, tables_dir, "activity_summaries"))


def export_census_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-export census text: tags, fields and record types."""
    children = _children(spark, tables_dir)
    types = C.record_type_counts(read_table(spark, tables_dir, "health_records"))
    return C.census_report(C.tag_counts(children), C.attribute_counts(children), types)


def workouts_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed workout table."""
    return T.workouts_typed(read_table(spark, tables_dir, "workouts"))


def activity_summaries_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily activity table."""
    return T.activity_summaries_typed(read_table(spark, tables_dir, "activity_summaries"))


def record_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record timestamps normalised to the dates as written."""
    return T.record_dates(read_table(spark, tables_dir, "health_records"))


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-metric CSV lines read as last-wins key-value series."""
    return S.metric_series(read_table(spark, tables_dir, "metric_csv_lines"))


def run_weight_merge(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge weight and BMI series and write one CSV per subject with header
    ``startDate,weight,bmi``, ordered by date.  The merged table is stored in
    ``out_dir/weight``, bucketed by subject; subjects in ``lines`` replace their
    earlier rows there.  Returns the rows of the subjects in ``lines``."""
    given = with_bucket(lines.select("subject_id").distinct(), "subject_id")
    merged = with_bucket(S.merge_weight_bmi(S.metric_series(lines)), "subject_id")
    stored = StoredTable(spark, f"{out_dir}/weight", merged.schema, ["bucket"]).replace(merged, given, ["subject_id"])
    table = stored.join(given, ["subject_id", "bucket"], "left_semi").drop("bucket")
    body = table.select(
        "subject_id",
        F.lit(1).alias("part"),
        "startDate",
        F.concat_ws(",", "startDate", F.coalesce(float_text("weight"), F.lit("")), F.coalesce(float_text("bmi"), F.lit(""))).alias("line"),
    )
    head = table.select("subject_id").distinct().select(
        "subject_id", F.lit(0).alias("part"), F.lit("").alias("startDate"), F.lit("startDate,weight,bmi").alias("line")
    )
    numbered = head.unionByName(body).withColumn("ord", F.struct("part", "startDate"))
    write_text_files(numbered, f"{out_dir}/weight_csv", "subject_id", "ord")
    return table


def weight_bmi_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight readings with the BMI of the same date, imputed when missing;
    also written as per-subject CSV files."""
    return run_weight_merge(spark, read_table(spark, tables_dir, "metric_csv_lines"), run_dir(spark, "weight"))


def typed_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight rows rendered as typed CSV text."""
    return S.typed_csv_lines(S.merge_weight_bmi(S.metric_series(read_table(spark, tables_dir, "metric_csv_lines"))))


def activity_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each subject's activity CSV, also written as one file per subject."""
    lines = S.activity_csv_lines(S.metric_series(read_table(spark, tables_dir, "metric_csv_lines")))
    write_text_files(lines, run_dir(spark, "activity-csv"), "subject_id", "line_no")
    return lines


def run_record_landing(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Land the records of raw exports in ``out_dir/records`` and list the
    exports that are not well-formed, with the reason, in ``out_dir/faults``."""
    faults = export_headers(files).where(F.col("fault").isNotNull()).drop("export_date")
    faults.write.mode("overwrite").parquet(f"{out_dir}/faults")
    export_records(files).write.mode("overwrite").parquet(f"{out_dir}/records")
    return spark.read.schema(SCHEMAS["health_records"]).parquet(f"{out_dir}/records")


def export_xml_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all raw exports in the ``health_records`` layout; faulty exports are listed apart."""
    return run_record_landing(spark, read_table(spark, tables_dir, "export_files"), run_dir(spark, "export-records"))


def activity_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step days with calories and distance from the per-metric CSV series."""
    return S.merge_activity(S.metric_series(read_table(spark, tables_dir, "metric_csv_lines")))
