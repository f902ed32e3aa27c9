"""Explicit schemas and a reader for the landed Parquet tables.

Every read names its schema so that nothing is inferred and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "health_records": (
        "subject_id long, export_id long, seq long, type string, source_name string, "
        "source_version string, device string, unit string, creation_date string, "
        "start_date string, end_date string, value string"
    ),
    "workouts": (
        "subject_id long, export_id long, seq long, source_name string, source_version string, "
        "device string, creation_date string, start_date string, end_date string, "
        "workout_activity_type string, duration string, duration_unit string, total_distance string, "
        "total_distance_unit string, total_energy_burned string, total_energy_burned_unit string"
    ),
    "activity_summaries": (
        "subject_id long, export_id long, seq long, date_components string, active_energy_burned string, "
        "active_energy_burned_goal string, active_energy_burned_unit string, apple_exercise_time string, "
        "apple_exercise_time_goal string, apple_stand_hours string, apple_stand_hours_goal string"
    ),
    "export_nodes": (
        "subject_id long, export_id long, seq long, parent_tag string, tag string, attrs map<string,string>"
    ),
    "metric_csv_lines": "file_id long, subject_id long, metric string, line_no int, line string",
    "runs": (
        "run_id long, subject_id long, started_at timestamp, utc_offset_min int, distance_km double, "
        "moving_s long"
    ),
    "coding_sessions": (
        "session_id long, subject_id long, started_at timestamp, editor string, language string, seconds double"
    ),
    "bookmarks": (
        "bookmark_id long, subject_id long, added_at timestamp, url string, title string, "
        "website_title string, is_archived boolean, tag_names array<string>"
    ),
    "feed_payloads": (
        "payload_id long, subject_id long, report_date date, feed string, request_key string, status int, "
        "body string, error string, fetched_at timestamp"
    ),
    "raw_responses": (
        "response_id long, subject_id long, report_date date, feed string, request_key string, status int, "
        "body binary, error string, fetched_at timestamp"
    ),
    "export_files": "export_id long, subject_id long, file_name string, xml string",
    "briefs": "brief_id long, subject_id long, report_date date, text string",
    "recipients": "recipient_id long, subject_id long, chat_id string, parse_mode string, active boolean",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
