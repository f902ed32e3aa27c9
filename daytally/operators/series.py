"""Per-metric CSV series and the weight and activity merges built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.numbers import float_text, round_binary, to_double

HEIGHT_CM = 160


def metric_series(lines: DataFrame) -> DataFrame:
    """Key-value series from CSV lines: header and empty lines skipped, key and
    value are the first two comma-separated fields ('' when absent), and the
    last line for a key wins (greatest line_no within a file, greatest file_id
    across files of one subject and metric)."""
    parts = F.split(F.col("line"), ",", -1)
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "subject_id",
        "metric",
        F.get(parts, 0).alias("key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"),
        "file_id",
        "line_no",
    )
    return body.groupBy("subject_id", "metric", "key").agg(
        F.max_by("value", F.struct("file_id", "line_no")).alias("value")
    )


def merge_weight_bmi(series: DataFrame, height_cm: float = HEIGHT_CM) -> DataFrame:
    """Weight readings joined to the BMI of the same exact key.

    Weight keys drive (BMI-only keys are dropped); a weight that is not a
    finite number drops its row.  A missing or non-numeric BMI is imputed as
    weight × 10000 / height², rounded to one decimal on the binary value;
    a measured BMI is kept as is.
    """
    weights = series.where(F.col("metric") == "BodyMass").select(
        "subject_id", F.col("key").alias("startDate"), to_double("value").alias("weight")
    ).where(F.col("weight").isNotNull())
    bmis = series.where(F.col("metric") == "BodyMassIndex").select(
        "subject_id", F.col("key").alias("startDate"), to_double("value").alias("bmi_measured")
    )
    imputed = round_binary(F.col("weight") * 10000 / F.lit(float(height_cm * height_cm)), 1)
    return weights.join(bmis, ["subject_id", "startDate"], "left").select(
        "subject_id", "startDate", "weight", F.coalesce("bmi_measured", imputed).alias("bmi")
    )


def merge_activity(series: DataFrame) -> DataFrame:
    """Step days joined to calories (one decimal) and distance (two decimals).

    Step keys drive; calories and distance of other days are dropped and a
    missing one stays NULL.  Non-numeric values count as missing.
    """
    def one(metric: str, name: str, digits: int | None):
        v = to_double("value")
        if digits is not None:
            v = round_binary(v, digits)
        return series.where(F.col("metric") == metric).select(
            "subject_id", F.col("key").alias("Date"), v.alias(name)
        )

    steps = one("StepCount", "Steps", None)
    return (
        steps.join(one("ActiveEnergyBurned", "Calories", 1), ["subject_id", "Date"], "left")
        .join(one("DistanceWalkingRunning", "Distance(km)", 2), ["subject_id", "Date"], "left")
    )


def csv_string_cell(c) -> Column:
    """Quoted string cell with backslash and double quote escaped by a backslash."""
    c = F.col(c) if isinstance(c, str) else c
    esc = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.when(c.isNotNull(), F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(F.lit(""))


def csv_number_cell(c) -> Column:
    """Bare number cell: shortest round-trip text with a decimal digit; empty for NULL."""
    return F.coalesce(float_text(c), F.lit(""))


def typed_csv_lines(merged: DataFrame) -> DataFrame:
    """One CSV line per weight row: string date quoted, numbers bare, NULL empty."""
    return merged.select(
        "subject_id",
        "startDate",
        F.concat_ws(",", csv_string_cell("startDate"), csv_number_cell("weight"), csv_number_cell("bmi")).alias(
            "line"
        ),
    )


def activity_csv_lines(series: DataFrame) -> DataFrame:
    """Each subject's activity CSV as numbered lines: the header
    ``Date,Steps,Calories,Distance(km)``, then one line per step key in order.

    Key and steps are shown as written; calories (one decimal) and distance
    (two decimals) of the same key are empty when missing or not a number.
    The three metrics are laid side by side by one aggregation.  Numbering
    sorts a subject's lines in one task, one per day with steps.
    """

    def value_of(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    def cell(name: str, digits: int) -> Column:
        return csv_number_cell(round_binary(to_double(name), digits))

    days = (
        series.where(F.col("metric").isin("StepCount", "ActiveEnergyBurned", "DistanceWalkingRunning"))
        .groupBy("subject_id", "key")
        .agg(
            value_of("StepCount").alias("steps"),
            value_of("ActiveEnergyBurned").alias("calories"),
            value_of("DistanceWalkingRunning").alias("distance"),
        )
        .where(F.col("steps").isNotNull())
    )
    place = F.row_number().over(Window.partitionBy("subject_id").orderBy("key"))
    line = F.concat_ws(",", "key", "steps", cell("calories", 1), cell("distance", 2))
    numbered = days.select("subject_id", place.alias("place"), line.alias("line"))
    # the first day's row also brings the header
    header = F.struct(F.lit(1).alias("line_no"), F.lit("Date,Steps,Calories,Distance(km)").alias("line"))
    own = F.struct((F.col("place") + 1).alias("line_no"), F.col("line"))
    lines = F.when(F.col("place") == 1, F.array(header, own)).otherwise(F.array(own))
    return numbered.select("subject_id", F.inline(lines))
