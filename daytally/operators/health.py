"""Daily health rollups from landed export records.

A record is one sample: a metric type, a start and end written as wall clock
plus offset, and a value written as text.  The rollup keeps seven catalogue
metrics, reduces each per person and local day by sum, mean or last reading,
and rounds once after aggregation.

Plan shape: parse and validate row by row (narrow), then place the accepted
samples by subject and day, once.  Dropping repeated ``(export_id, seq)``
copies, reducing per metric and pivoting to one row per day all work on that
placement, so the rollup has a single exchange.  Its number of tasks follows
the number of records, since all these steps hold a task's samples in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.numbers import PARTS, exact_parts, round_binary, to_double, total_of, whole_mean, whole_total
from daytally.functions.text import strip_ws
from daytally.functions.timestamps import health_ts_fields, health_ts_valid


@dataclass(frozen=True)
class Metric:
    """One catalogue entry: how a metric is reduced per day and shown.

    ``reducer`` is ``sum``, ``mean`` or ``last``; ``digits`` is ``None`` for an
    unrounded double, ``0`` for a whole number (half to even) and ``n > 0`` for
    ``n`` decimals rounded on the double's binary value.
    """

    name: str
    reducer: str
    digits: int | None


# The seven daily metrics in output column order, with their reducers and precision.
DEFAULT_CATALOGUE: tuple[Metric, ...] = (
    Metric("BodyMass", "last", None),
    Metric("BodyMassIndex", "last", None),
    Metric("DistanceWalkingRunning", "sum", 1),
    Metric("StepCount", "sum", 0),
    Metric("FlightsClimbed", "sum", 0),
    Metric("ActiveEnergyBurned", "sum", 1),
    Metric("HeartRate", "mean", 0),
)

# Type names carry a long prefix such as HKQuantityTypeIdentifier; the match
# is greedy, so everything up to the last "TypeIdentifier" goes.
TYPE_PREFIX_RE = r"(?d)^HK.*TypeIdentifier(.+)$"

# About how many records a task is given when samples are placed by subject and day.
RECORDS_PER_TASK = 100_000

# Tags an export root is expected to hold as direct children.
EXPECTED_TAGS = ("Record", "ActivitySummary", "Workout", "Export", "ExportDate", "Me")


def shorten_type(c: Column | str, enabled: bool = True) -> Column:
    """Drop a leading ``HK…TypeIdentifier`` prefix; other names pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    if not enabled:
        return c
    # the captured name is never empty, so an empty extract means no match
    return F.coalesce(F.nullif(F.regexp_extract(c, TYPE_PREFIX_RE, 1), F.lit("")), c)


def with_validation(records: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Add ``metric``, ``start``/``end`` timestamp fields and a rejection ``reason``.

    The first failing check wins: ``bad_start``, ``bad_end``, ``missing_value``,
    then ``bad_value`` for catalogue metrics whose value is not a finite
    number.  Other types pass with any non-null value.  ``reason`` is NULL for
    accepted rows.  The ``start``/``end`` fields are meaningful only on
    accepted rows: the rejection filter runs first and the fields are then
    read without a validity guard, which keeps the fused per-row code small.
    """
    names = [m.name for m in catalogue]
    df = records.withColumns(
        {
            "metric": shorten_type("type"),
            "start_ok": health_ts_valid("start_date"),
            "end_ok": health_ts_valid("end_date"),
            "start": health_ts_fields("start_date"),
            "end": health_ts_fields("end_date"),
            "value_text": strip_ws("value"),
            "number": to_double("value"),
        }
    )
    reason = (
        F.when(~F.col("start_ok"), F.lit("bad_start"))
        .when(~F.col("end_ok"), F.lit("bad_end"))
        .when(F.col("value").isNull(), F.lit("missing_value"))
        .when(F.col("metric").isin(names) & F.col("number").isNull(), F.lit("bad_value"))
    )
    return df.withColumn("reason", reason)


REJECT_COLUMNS = ("export_id", "seq", "subject_id", "type", "value", "reason")


def record_rejects(records: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Every rejected record, once per ``(export_id, seq)``, with its reason.

    Rows are filtered before the dedup so that only the (rare) rejects are
    shuffled; copies share their reason because copies are identical rows.
    """
    return with_validation(records, catalogue).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).distinct()


def checked_records(records: DataFrame, catalogue=DEFAULT_CATALOGUE, *more: Column) -> DataFrame:
    """Records of catalogue metrics, accepted or not, with what a rollup needs of them.

    Columns: those of a reject (``reason`` is NULL for accepted records),
    metric, day (local date as written), tod_ns (wall-clock time of day, for
    last-value ordering), duration_s (end instant minus start instant, sign
    kept), then ``more``.  Copies are not yet removed.
    """
    return (
        with_validation(records, catalogue)
        .where(F.col("metric").isin([m.name for m in catalogue]))
        .select(
            *REJECT_COLUMNS,
            "metric",
            F.col("start.day").alias("day"),
            F.col("start.tod_ns").alias("tod_ns"),
            (F.col("end.instant_s") - F.col("start.instant_s")).alias("duration_s"),
            *more,
        )
    )


def samples_of(checked: DataFrame, n_records: int | None = None) -> DataFrame:
    """The accepted samples among :func:`checked_records`, one row per distinct
    ``(export_id, seq)``, placed by subject and day.

    The value is in the column number as a double and in those of
    :data:`~daytally.functions.numbers.PARTS` for exact sums.

    Samples are spread over one task for every ``RECORDS_PER_TASK`` of
    ``n_records``, so that a task's memory doesn't grow with the table.  Without
    that number the rows of ``checked`` are counted, which is cheap for a stored table.
    """
    n_tasks = -(-(checked.count() if n_records is None else n_records) // RECORDS_PER_TASK)
    accepted = checked.where(F.col("reason").isNull()).drop("type", "reason")
    placed = accepted.repartition(max(n_tasks, 1), "subject_id", "day").distinct()
    # a column of its own, so that the text is stripped and read once for all that is made from it
    placed = placed.withColumn("value", strip_ws("value"))
    others = [c for c in placed.columns if c != "value"]
    return placed.select(*others, F.col("value").try_cast("double").alias("number"), *exact_parts("value"))


def accepted_samples(records: DataFrame, catalogue=DEFAULT_CATALOGUE, *more: Column) -> DataFrame:
    """Accepted catalogue samples of ``records``, which are counted first; see :func:`samples_of`."""
    return samples_of(checked_records(records, catalogue, *more).where(F.col("reason").isNull()), records.count())


def reduce_daily(samples: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Reduce accepted samples per ``(subject_id, day, metric)`` in one aggregation.

    Sums and means are exact in decimal; last-value metrics take the value
    with the latest wall-clock start, ties to the greater ``(export_id, seq)``.
    The struct ordering key makes this a sort-based aggregate.  Splitting by
    reducer would avoid that, but read the samples twice.

    Columns: subject_id, day, metric, value (double), rounded (the value of a
    sum or mean as a whole number), n_samples, duration_s.
    """
    lasts = [m.name for m in catalogue if m.reducer == "last"]
    means = [m.name for m in catalogue if m.reducer == "mean"]
    g = samples.groupBy("subject_id", "day", "metric").agg(
        *[F.sum(c).alias(c) for c in PARTS],
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("duration_s").alias("duration_sum"),
        F.max_by(F.struct("number", "duration_s"), F.struct("tod_ns", "export_id", "seq")).alias("pick"),
    )
    g = g.withColumn("total", total_of(*PARTS))
    is_last = F.col("metric").isin(lasts)
    is_mean = F.col("metric").isin(means)
    return g.select(
        "subject_id",
        "day",
        "metric",
        F.when(is_last, F.col("pick.number")).otherwise(F.col("total") / F.when(is_mean, F.col("n_samples")).otherwise(1)).alias("value"),
        F.when(is_mean, whole_mean(*PARTS, "n_samples", "total")).when(~is_last, whole_total(*PARTS)).alias("rounded"),
        "n_samples",
        F.when(is_last, F.col("pick.duration_s")).otherwise(F.col("duration_sum")).alias("duration_s"),
    )


def daily_long(records: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Per subject, local day and catalogue metric: unrounded value, sample
    count and covered seconds."""
    return reduce_daily(accepted_samples(records, catalogue), catalogue).select(
        "subject_id", "day", "metric", "value", "n_samples", "duration_s"
    )


def pivot_daily(reduced: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Pivot the reduced long table to one row per subject and day, applying
    each metric's precision once.  A metric absent that day stays NULL, as does
    a whole number beyond 64 bits."""
    cols = []
    for m in catalogue:
        is_m = F.col("metric") == m.name
        if m.digits is None:
            v = F.col("value")
        elif m.digits == 0:
            v = F.coalesce("rounded", F.rint("value").try_cast("long"))
        else:
            v = round_binary("value", m.digits)
        cols.append(F.max(F.when(is_m, v)).alias(m.name))
    return reduced.groupBy("subject_id", F.col("day").alias("Date")).agg(*cols)


def daily_rollup(records: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """One row per subject and local day with any accepted catalogue record,
    one column per catalogue metric (the flagship rollup)."""
    return pivot_daily(reduce_daily(accepted_samples(records, catalogue), catalogue), catalogue)


def observed_days(records: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Distinct subject days with at least one accepted catalogue record and
    the number of distinct metrics seen.

    Repeated copies cannot change a distinct count, so no ``(export_id, seq)``
    dedup is needed: the distinct (subject, day, metric) triples are reduced
    map-side before the shuffle.
    """
    names = [m.name for m in catalogue]
    return (
        with_validation(records, catalogue)
        .where(F.col("reason").isNull() & F.col("metric").isin(names))
        .select("subject_id", F.col("start.day").alias("day"), "metric")
        .distinct()
        .groupBy("subject_id", "day")
        .agg(F.count(F.lit(1)).cast("int").alias("n_metrics"))
    )


def daily_csv_lines(daily: DataFrame, catalogue=DEFAULT_CATALOGUE, subjects: DataFrame | None = None) -> DataFrame:
    """Render a daily table as CSV lines per subject: ``line_no`` 1 is the
    header, then one line per day in date order.

    ``subjects`` names those who get a header, also without any day; by default
    they are the subjects of ``daily``.

    Null is an empty cell, whole-number metrics have no decimal point, n-decimal
    metrics show exactly n decimals, and unrounded metrics show the shortest
    text that reads back as the same double.  The per-subject numbering window
    holds one row per day, so its size is bounded by the calendar.
    """
    from pyspark.sql import Window

    from daytally.functions.numbers import fixed, float_text

    cells = [F.date_format("Date", "yyyy-MM-dd")]
    for m in catalogue:
        c = F.col(m.name)
        if m.digits is None:
            txt = float_text(c)
        elif m.digits == 0:
            txt = c.cast("string")
        else:
            txt = fixed(c, m.digits)
        cells.append(F.coalesce(txt, F.lit("")))
    w = Window.partitionBy("subject_id").orderBy("Date")
    body = daily.select(
        "subject_id",
        (F.row_number().over(w) + 1).cast("int").alias("line_no"),
        F.concat_ws(",", *cells).alias("line"),
    )
    return csv_headers(daily if subjects is None else subjects, catalogue).unionByName(body)


def csv_headers(subjects: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """The first CSV line of every subject."""
    header = ",".join(["Date"] + [m.name for m in catalogue])
    return subjects.select("subject_id").distinct().select(
        "subject_id", F.lit(1).alias("line_no"), F.lit(header).alias("line")
    )
