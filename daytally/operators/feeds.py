"""Landed feed responses: classification and choice of the payload a section reads.

A payload is one landed HTTP response for a subject, report date and
request.  Bodies are JSON except for the trending feed, which is HTML.  A
body is parsed once into a VARIANT; sections read fields from it with
``try_variant_get``, so one malformed or oddly shaped response only affects
its own line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Feeds whose body is HTML rather than JSON.
HTML_FEEDS = ("trending",)


def jget(doc: Column | str, path: str, dtype: str = "string") -> Column:
    """``try_variant_get``: NULL when the path is missing or does not cast."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(doc, path, dtype)


def json_type(doc: Column | str) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, VOID, BIGINT, ..."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.regexp_extract(F.schema_of_variant(doc), r"^([A-Z]+)", 1)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Raw responses in the ``feed_payloads`` layout, bodies read as UTF-8.

    Bytes that are not valid never fail a row: each ill-formed run that could
    have begun one character becomes one U+FFFD.  A byte-order mark stays.
    """
    return responses.select(
        F.col("response_id").alias("payload_id"),
        "subject_id",
        "report_date",
        "feed",
        "request_key",
        "status",
        F.make_valid_utf8(F.col("body").cast("string")).alias("body"),
        "error",
        "fetched_at",
    )


_END = "end of body"


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT when it is exactly one complete JSON value, else NULL.

    The body is wrapped as ``[body,"end of body"]``: a parser that stops after
    the first complete value would accept trailing text, but in the wrapper
    such text breaks the array or moves the closing mark.
    """
    body = F.col(body) if isinstance(body, str) else body
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    two = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2
    ok = two & (F.try_variant_get(wrapped, "$[1]", "string") == _END)
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``reason`` and ``usable``.

    reason, first that applies: ``error`` (error text or no status),
    ``http_<N>`` (status other than 200), ``parse`` (a JSON feed whose body is
    not one complete JSON value); NULL when usable.

    An object that repeats a key is valid JSON and keeps the last value; Spark
    accepts it by a session setting, which this function turns on.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = payloads.withColumn(
        "doc", F.when(~F.col("feed").isin(list(HTML_FEEDS)), parse_body("body"))
    )
    reason = (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(~F.col("feed").isin(list(HTML_FEEDS)) & F.col("doc").isNull(), F.lit("parse"))
    )
    return df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload with its usability and reason.

    Copies of a payload are identical rows, so the classification is narrow
    and the dedup runs on the small result columns only.
    """
    return (
        classify_payloads(payloads)
        .select("payload_id", "subject_id", "report_date", "feed", "request_key", "usable", "reason")
        .distinct()
    )


def pick_latest(df: DataFrame, keys: list[str], order: str = "payload_id") -> DataFrame:
    """The row with the greatest ``order`` per ``keys`` (copies are identical, so
    any one of them).  Spark inserts a map-side group limit before the shuffle,
    so a key with many rows sends at most one row per task."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_usable(classified: DataFrame, feed: str) -> DataFrame:
    """Per (subject_id, report_date): the usable payload of ``feed`` with the
    greatest payload_id."""
    return pick_latest(
        classified.where((F.col("feed") == feed) & F.col("usable")), ["subject_id", "report_date"]
    )


def latest_any(classified: DataFrame, feed: str) -> DataFrame:
    """Per (subject_id, report_date): the payload of ``feed`` with the greatest
    payload_id, usable or not."""
    return pick_latest(classified.where(F.col("feed") == feed), ["subject_id", "report_date"])


def report_keys(payloads: DataFrame) -> DataFrame:
    """Distinct (subject_id, report_date): the digests to build."""
    return payloads.select("subject_id", "report_date").distinct()


def feed_outages(status: DataFrame) -> DataFrame:
    """Unbroken series of a subject's report dates on which a feed gave nothing usable.

    ``status`` has one row per payload (see :func:`usable_payloads`).  A feed
    counts from the first report date it has a payload on; later dates without
    any payload count as down.  Columns: subject_id, feed, first_day, last_day,
    n_days, n_failed (payloads on those days), reason (of the greatest
    payload_id among them) and ongoing (the subject has no later report date).

    Payloads are first reduced to one row per subject, feed and day, which
    bounds the windows by the calendar.  Days on which nothing landed have no
    row: the subject's report dates are numbered, and each row knows the dates
    before and after its own, so an outage is what lies between two good days.
    """
    failed = ~F.col("usable")
    daily = status.groupBy("subject_id", "report_date", "feed").agg(
        F.max("usable").alias("up"),
        F.count_if(failed).alias("n_failed"),
        F.max(F.when(failed, F.struct("payload_id", "reason"))).alias("latest"),
    )
    subject = Window.partitionBy("subject_id")
    dates = subject.orderBy("report_date")
    numbered = daily.withColumns({"no": F.dense_rank().over(dates), "last_date": F.max("report_date").over(subject)})
    by_number = subject.orderBy("no")
    feed = Window.partitionBy("subject_id", "feed").orderBy("report_date")
    known = numbered.select(
        "*",
        F.max("no").over(subject).alias("last_no"),
        F.max("report_date").over(by_number.rangeBetween(-1, -1)).alias("date_before"),
        F.max("report_date").over(by_number.rangeBetween(1, 1)).alias("date_after"),
        F.count_if("up").over(feed).alias("n_up"),
    )
    # a good day and the bad ones behind it; before the first good day, bad ones alone
    down = ~F.col("up")
    series = known.groupBy("subject_id", "feed", "n_up").agg(
        F.min(F.struct("no", "report_date", "up", "date_before", "date_after")).alias("head"),
        F.sum(F.when(down, F.col("n_failed"))).alias("n_failed"),
        F.max(F.when(down, F.col("latest"))).alias("latest"),
        F.first("last_no").alias("last_no"),
        F.first("last_date").alias("last_date"),
    )
    following = F.lead("head").over(Window.partitionBy("subject_id", "feed").orderBy("n_up"))
    ends = series.withColumn("following", following)
    first_no = F.col("head.no") + F.col("head.up").cast("int")
    return ends.select(
        "subject_id",
        "feed",
        F.when(F.col("head.up"), F.col("head.date_after")).otherwise(F.col("head.report_date")).alias("first_day"),
        F.coalesce("following.date_before", "last_date").alias("last_day"),
        (F.coalesce(F.col("following.no"), F.col("last_no") + 1) - first_no).alias("n_days"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        F.col("latest.reason").alias("reason"),
        F.col("following").isNull().alias("ongoing"),
    ).where(F.col("n_days") > 0)
