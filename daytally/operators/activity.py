"""Digest inputs and weekly reviews computed from raw activity tables instead of a remote service.

Coding time per editor, running distances per period and yesterday's
bookmarks are what the digest's feeds report; here they are derived from the
sessions, runs and bookmarks themselves.  "Yesterday" is the local day before
the report date, with local days taken at the subject's offset (runs) or at
UTC+8 (sessions and bookmarks).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.numbers import PARTS, exact_parts, total_of
from daytally.functions.text import strip_ws
from daytally.functions.timestamps import local_day_of_instant
from daytally.operators.sections import KEYS, bookmark_title, running_text

REPORT_OFFSET_MINUTES = 8 * 60


def coding_time_share(sessions: DataFrame, offset_minutes: int = REPORT_OFFSET_MINUTES) -> DataFrame:
    """Per subject, report date and editor: seconds, the day's total, the share
    in percent and the editor's place (seconds descending, then name).

    Seconds are summed exactly, so that the result does not depend on
    partitioning; sessions with an infinite length don't count.  The per-day
    window runs on the already aggregated rows (one per editor and day).
    """
    per_editor = (
        sessions.where((F.col("seconds") > 0) & (F.col("seconds") < float("inf")))
        .select(
            "subject_id",
            F.date_add(local_day_of_instant("started_at", offset_minutes), 1).alias("report_date"),
            F.coalesce(F.col("editor"), F.lit("")).alias("editor"),
            *exact_parts("seconds"),
        )
        .groupBy(*KEYS, "editor")
        .agg(*[F.sum(c).alias(c) for c in PARTS])
        .withColumn("seconds", total_of(*PARTS))
    )
    day = Window.partitionBy(*KEYS)
    rank = Window.partitionBy(*KEYS).orderBy(F.col("seconds").desc(), F.col("editor").asc())
    return per_editor.select(
        *KEYS,
        "editor",
        "seconds",
        total_of(*[F.sum(c).over(day) for c in PARTS]).alias("total"),
        F.row_number().over(rank).cast("int").alias("pos"),
    ).withColumn("percent", F.col("seconds") / F.col("total") * 100).select(
        *KEYS, "editor", "seconds", "total", "percent", "pos"
    )


def coding_line_from_shares(shares: DataFrame) -> DataFrame:
    """``花了 H 小时 M 分钟`` (seconds only under a minute) and the first three
    named editors with their truncated shares."""
    # every day has a first editor, so keeping places 1 to 3 loses no day and
    # bounds the collected list at three entries
    tops = F.array_sort(F.collect_list(F.struct("pos", "editor", "percent")))
    per_day = shares.where(F.col("pos") <= 3).groupBy(*KEYS).agg(F.first("total").alias("total"), tops.alias("tops"))
    total = F.col("total")
    h = F.floor(total / 3600)
    m = F.floor((total - h * 3600) / 60)
    s = F.floor(total - h * 3600 - m * 60)
    time_text = F.concat_ws(
        " ",
        F.when(h > 0, F.concat(h.cast("string"), F.lit(" 小时"))),
        F.when(m > 0, F.concat(m.cast("string"), F.lit(" 分钟"))),
        F.when(total < 60, F.concat(s.cast("string"), F.lit(" 秒"))),
    )
    named = F.filter("tops", lambda e: e["editor"] != "")
    parts = F.transform(named, lambda e: F.concat(e["editor"], F.lit(" "), e["percent"].try_cast("long").cast("string"), F.lit("%")))
    line = F.concat(F.lit("花了 "), time_text)
    line = F.when(F.size(parts) > 0, F.concat(line, F.lit("。"), F.array_join(parts, "，"))).otherwise(line)
    return per_day.select(*KEYS, line.alias("text"))


def counted_runs(runs: DataFrame) -> DataFrame:
    """subject_id, day and distance_km of runs with a finite positive distance,
    once per (subject, start, distance); the day is local to the run's own offset."""
    uniq = (
        runs.where((F.col("distance_km") > 0) & (F.col("distance_km") < float("inf")))
        .groupBy("subject_id", "started_at", "distance_km")
        .agg(F.min("utc_offset_min").alias("utc_offset_min"))
    )
    return uniq.select("subject_id", local_day_of_instant("started_at", F.col("utc_offset_min")).alias("day"), "distance_km")


def running_period_totals(runs: DataFrame, keys: DataFrame) -> DataFrame:
    """Yesterday, month-to-date and year-to-date distance for each key.

    Runs count once per (subject, start, distance) and only with a finite
    positive distance; a run's local day uses its own offset.  Each run is laid
    on the two days of a timeline that it matters to: its own, and the next,
    whose yesterday it is.  The keys lie on the same timeline, one row per
    subject and day, and running sums over a subject's year give the rest.
    ``keys`` may hold repeats; the windows hold one row per calendar day.
    """
    day = F.col("day")
    both = F.array(F.struct(day, F.lit(True).alias("own")), F.struct(F.date_add(day, 1).alias("day"), F.lit(False).alias("own")))
    placed = counted_runs(runs).select("subject_id", F.inline(both), "distance_km").select("*", *exact_parts("distance_km"))
    asked = keys.select("subject_id", F.col("report_date").alias("day"), F.lit(True).alias("is_key"))
    timeline = (
        placed.unionByName(asked, allowMissingColumns=True)
        .groupBy("subject_id", F.year("day").alias("yr"), F.month("day").alias("mo"), "day")
        .agg(
            *[F.sum(F.when(F.col("own"), F.col(c))).alias(c) for c in PARTS],
            *[F.sum(F.when(~F.col("own"), F.col(c))).alias(f"last_{c}") for c in PARTS],
            F.max("is_key").alias("is_key"),
        )
    )
    year = Window.partitionBy("subject_id", "yr").orderBy("day")
    month = Window.partitionBy("subject_id", "yr", "mo").orderBy("day")
    out = timeline.select(
        "subject_id",
        F.col("day").alias("report_date"),
        "is_key",
        total_of(*[f"last_{c}" for c in PARTS]).alias("yesterday_km"),
        total_of(*[F.sum(c).over(month) for c in PARTS]).alias("month_km"),
        total_of(*[F.sum(c).over(year) for c in PARTS]).alias("year_km"),
    ).where("is_key")
    return out.drop("is_key").withColumn("text", running_text(F.col("yesterday_km"), F.col("month_km"), F.col("year_km")))


def bookmarks_yesterday(bookmarks: DataFrame, k: int = 100, offset_minutes: int = REPORT_OFFSET_MINUTES) -> DataFrame:
    """Each subject's bookmarks of the day before each report date, in the order
    they were added: the first ``k`` (archived ones included), then entries
    with a blank URL are dropped.  Spark pushes the ``k`` limit into a
    map-side group limit, so a day with a burst of bookmarks sends at most
    ``k`` rows per task."""
    w = Window.partitionBy(*KEYS).orderBy("added_at", "bookmark_id")
    first_k = (
        bookmarks.select(
            "subject_id",
            F.date_add(local_day_of_instant("added_at", offset_minutes), 1).alias("report_date"),
            "added_at",
            "bookmark_id",
            "url",
            "title",
            "website_title",
        )
        .withColumn("pos", F.row_number().over(w).cast("int"))
        .where(F.col("pos") <= k)
    )
    url = strip_ws(F.coalesce(F.col("url"), F.lit("")))
    return (
        first_k.withColumn("url", url)
        .where(F.col("url") != "")
        .select(*KEYS, "pos", "bookmark_id", bookmark_title(F.col("url"), F.col("title"), F.col("website_title")).alias("title"), "url")
    )


def weekly_review(
    daily: DataFrame, runs: DataFrame, sessions: DataFrame, bookmarks: DataFrame, offset_minutes: int = REPORT_OFFSET_MINUTES
) -> DataFrame:
    """Per subject and week (its Monday): steps, last weight, runs, coding time and bookmarks.

    ``daily`` is a daily health table; a week without steps or weight has NULL
    there, while the other columns are 0 when nothing happened.  Every source
    is laid out as rows of the same columns, so that one aggregation with
    partial sums before its shuffle brings them together, however many rows a
    subject has.
    """
    counted = sessions.where((F.col("seconds") > 0) & (F.col("seconds") < float("inf")))
    km, seconds = [f"km_{c}" for c in PARTS], [f"seconds_{c}" for c in PARTS]
    rows = [
        daily.select("subject_id", F.col("Date").alias("day"), F.col("StepCount").alias("steps"), F.col("BodyMass").alias("weight")),
        counted_runs(runs).select(
            "subject_id", "day", F.lit(1).alias("run"), *[c.alias(n) for c, n in zip(exact_parts("distance_km"), km)]
        ),
        counted.select(
            "subject_id",
            local_day_of_instant("started_at", offset_minutes).alias("day"),
            *[c.alias(n) for c, n in zip(exact_parts("seconds"), seconds)],
        ),
        bookmarks.select("subject_id", local_day_of_instant("added_at", offset_minutes).alias("day"), F.lit(1).alias("bookmark")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    weeks = stacked.groupBy("subject_id", F.trunc("day", "week").alias("week")).agg(
        F.try_sum("steps").alias("steps"),
        F.max(F.when(F.col("weight").isNotNull(), F.struct("day", "weight"))).alias("weighed"),
        F.count("run").alias("n_runs"),
        F.count("bookmark").alias("n_bookmarks"),
        *[F.sum(c).alias(c) for c in km + seconds],
    )
    return weeks.select(
        "subject_id",
        "week",
        "steps",
        F.col("weighed.weight").alias("weight"),
        "n_runs",
        total_of(*km).alias("run_km"),
        total_of(*seconds).alias("coding_s"),
        "n_bookmarks",
    )
