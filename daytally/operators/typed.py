"""Typed views of landed export nodes: workouts, activity summaries and record dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.numbers import to_double
from daytally.functions.timestamps import parse_health_ts, written_date


def _wall_clock(c: str, parsed_col: str) -> F.Column:
    """First 19 characters read as a wall-clock ``timestamp_ntz`` when valid."""
    return F.when(F.col(f"{parsed_col}.valid"), F.to_timestamp_ntz(F.substring(c, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")))


def workouts_typed(workouts: DataFrame) -> DataFrame:
    """One typed row per distinct ``(export_id, seq)`` of landed workouts.

    Wall-clock start and end, elapsed seconds between the two instants
    (offsets applied), and numbers parsed when they are finite decimals.
    Units are kept as written; nothing is converted.
    """
    p = workouts.withColumns({"_s": parse_health_ts("start_date"), "_e": parse_health_ts("end_date")})
    return p.select(
        "subject_id",
        "export_id",
        "seq",
        "workout_activity_type",
        "source_name",
        _wall_clock("start_date", "_s").alias("start_local"),
        _wall_clock("end_date", "_e").alias("end_local"),
        (F.col("_e.instant_s") - F.col("_s.instant_s")).alias("elapsed_s"),
        to_double("duration").alias("duration"),
        "duration_unit",
        to_double("total_distance").alias("total_distance"),
        "total_distance_unit",
        to_double("total_energy_burned").alias("total_energy_burned"),
        "total_energy_burned_unit",
    ).distinct()


def activity_summaries_typed(summaries: DataFrame) -> DataFrame:
    """One typed row per distinct ``(export_id, seq)`` of activity summaries.

    Several rows may share a subject and date (different exports); all are kept.
    """
    dc = F.col("date_components")
    day = F.when(dc.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dc.try_cast("date"))
    return summaries.select(
        "subject_id",
        "export_id",
        "seq",
        day.alias("date_components"),
        to_double("active_energy_burned").alias("active_energy_burned"),
        to_double("active_energy_burned_goal").alias("active_energy_burned_goal"),
        "active_energy_burned_unit",
        "apple_exercise_time",
        "apple_exercise_time_goal",
        to_double("apple_stand_hours").alias("apple_stand_hours"),
        to_double("apple_stand_hours_goal").alias("apple_stand_hours_goal"),
    ).distinct()


def record_dates(records: DataFrame) -> DataFrame:
    """Start, end and creation dates as written, per distinct ``(export_id, seq)``;
    ``valid`` when all three parse."""
    return (
        records.select(
            "export_id",
            "seq",
            written_date("start_date").alias("start_day"),
            written_date("end_date").alias("end_day"),
            written_date("creation_date").alias("creation_day"),
        )
        .withColumn(
            "valid",
            F.col("start_day").isNotNull() & F.col("end_day").isNotNull() & F.col("creation_day").isNotNull(),
        )
        .distinct()
    )
