"""Reports on health data: activity counted by several devices, months, and changes between exports."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from daytally.functions.numbers import PARTS, exact_parts, total_of
from daytally.functions.text import strip_ws
from daytally.operators.health import DEFAULT_CATALOGUE, accepted_samples

DAY = ["subject_id", "day", "metric"]

# what makes two records of different exports the same one
RECORD_TEXTS = ("source_name", "unit", "creation_date", "start_date", "end_date", "value")


def _summed_samples(records: DataFrame) -> DataFrame:
    """Accepted samples of the summed metrics with their source and start instant (at)."""
    return accepted_samples(
        records,
        [m for m in DEFAULT_CATALOGUE if m.reducer == "sum"],
        F.coalesce(strip_ws("source_name"), F.lit("")).alias("source"),
        F.col("start.instant_s").alias("at"),
    )


def source_overlap(records: DataFrame) -> DataFrame:
    """Per subject, day and summed metric: how much of the total several
    sources may have counted at the same time.

    n_sources, total, best_source_total (largest total of one source),
    covered_s (seconds that any source covers) and overlap_s (seconds that two
    or more cover).  A record covers its start up to its end, whole seconds,
    and belongs to the day it starts on.

    Each record becomes a mark where it starts and one where it ends.  Marks of
    one source and second are added up, so what the windows sort is bounded by
    a day's seconds however many records it has.  Running sums over the
    marks tell when a source is active, then how many are.
    """
    samples = _summed_samples(records)
    no_value = [F.lit(None).cast(samples.schema[c].dataType).alias(c) for c in PARTS]
    lasts = F.col("duration_s") > 0
    start = F.struct("at", F.when(lasts, 1).otherwise(0).alias("step"), *PARTS)
    end = F.struct((F.col("at") + F.col("duration_s")).alias("at"), F.lit(-1).alias("step"), *no_value)
    marks = (
        samples.select(*DAY, "source", F.inline(F.when(lasts, F.array(start, end)).otherwise(F.array(start))))
        .groupBy(*DAY, "source", "at")
        .agg(F.sum("step").alias("step"), *[F.sum(c).alias(c) for c in PARTS])
    )

    source = Window.partitionBy(*DAY, "source")
    in_time = source.orderBy("at")
    active = marks.select(
        *DAY,
        "at",
        *PARTS,
        (F.sum("step").over(in_time) > 0).cast("int").alias("active"),
        (F.row_number().over(in_time) == 1).cast("int").alias("new_source"),
        total_of(*[F.sum(c).over(source) for c in PARTS]).alias("source_total"),
        F.col("source"),
    ).withColumn("change", F.col("active") - F.lag("active", 1, 0).over(in_time))
    moments = active.groupBy(*DAY, "at").agg(
        F.sum("change").alias("change"),
        F.sum("new_source").alias("new_sources"),
        F.max("source_total").alias("source_total"),
        *[F.sum(c).alias(c) for c in PARTS],
    )
    day = Window.partitionBy(*DAY).orderBy("at")
    spans = moments.withColumns(
        {"n_active": F.sum("change").over(day), "seconds": F.lead("at").over(day) - F.col("at")}
    )

    def seconds_with(n: int):
        return F.coalesce(F.sum(F.when(F.col("n_active") >= n, F.col("seconds"))), F.lit(0))

    return spans.groupBy(*DAY).agg(
        F.sum("new_sources").cast("int").alias("n_sources"),
        total_of(*map(F.sum, PARTS)).alias("total"),
        F.max("source_total").alias("best_source_total"),
        seconds_with(1).alias("covered_s"),
        seconds_with(2).alias("overlap_s"),
    )


# what happens at one moment, in order: a covered time excludes its end and includes its start
_END, _START, _POINT = 0, 1, 2


def own_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to every end and point its share: how much of its time no better-ranked source covers.

    The marks come in the order of their day, moment and kind.  Each second
    belongs to the best source active in it, so a record keeps the seconds that
    its source came to own between its start and its end.  Only the running
    day's starts are held in memory.
    """
    day, last = None, 0
    active: dict[int, int] = {}
    owned: dict[int, int] = {}
    owned_at: dict[tuple[int, int], int] = {}
    best: list[int] = []
    for batch in batches:
        shares = []
        marks = zip(*(batch[c].to_pylist() for c in ("subject_id", "day", "metric", "moment", "kind", "rank", "at")))
        for subject, date, metric, moment, kind, rank, start in marks:
            if day != (subject, date, metric):
                day, last = (subject, date, metric), moment
                active, owned, owned_at, best = {}, {}, {}, []
            while best and not active[best[0]]:
                heappop(best)
            if best:
                owned[best[0]] = owned.get(best[0], 0) + moment - last
            last = moment
            share = None
            if kind == _START:
                owned_at[rank, moment] = owned.get(rank, 0)
                if not active.get(rank):
                    heappush(best, rank)
                active[rank] = active.get(rank, 0) + 1
            elif kind == _END:
                active[rank] -= 1
                share = (owned.get(rank, 0) - owned_at[rank, start]) / (moment - start)
            else:
                share = 0.0 if best and best[0] < rank else 1.0
            shares.append(share)
        out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(shares, pa.float64())], names=[*batch.schema.names, "share"])
        yield out.filter(out["share"].is_valid())


def deduplicated_totals(records: DataFrame) -> DataFrame:
    """Per subject, day and summed metric: the total without what better sources recorded too.

    Sources rank by their own total, greatest first, then by name.  A record
    counts for the share of its time that no better source covers; one that
    covers no time counts unless a better source covers its start.

    Samples are already placed by subject and day.  Records of one source and
    time are added up, ranked and sorted there, and the sorted marks are read
    once, in a stream; only partial totals are shuffled again.
    """
    samples = _summed_samples(records)
    until = F.col("at") + F.greatest("duration_s", F.lit(0))
    pooled = samples.groupBy(*DAY, "source", "at", until.alias("until")).agg(*[F.sum(c).alias(c) for c in PARTS])
    source = Window.partitionBy(*DAY, "source")
    whole, part, huge = [F.sum(c).over(source) for c in PARTS]
    # the double decides unless two totals are too close for it
    total = F.struct(total_of(whole, part, huge), F.try_add(whole, F.floor(part)), F.pmod(part, F.lit(1)))
    ranked = pooled.withColumn("source_total", total).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*DAY).orderBy(F.desc("source_total"), "source"))
    )
    lasts = F.col("until") > F.col("at")
    start = F.struct(F.col("at").alias("moment"), F.when(lasts, _START).otherwise(_POINT).alias("kind"))
    end = F.struct(F.col("until").alias("moment"), F.lit(_END).alias("kind"))
    marks = ranked.select(*DAY, "source", "rank", "at", *PARTS, F.inline(F.when(lasts, F.array(start, end)).otherwise(F.array(start))))
    in_time = marks.sortWithinPartitions(*DAY, "moment", "kind")
    counted = in_time.mapInArrow(own_shares, StructType([*in_time.schema, StructField("share", DoubleType())]))
    reduced = exact_parts(total_of(*PARTS) * F.col("share"))
    kept = [F.when(F.col("share") == 1, F.col(c)).otherwise(r) for c, r in zip(PARTS, reduced)]
    return (
        counted.select(*DAY, "source", "rank", *[k.alias(c) for k, c in zip(kept, PARTS)])
        .groupBy(*DAY)
        .agg(total_of(*map(F.sum, PARTS)).alias("total"), F.min_by("source", "rank").alias("best_source"))
    )


def export_pairs(versions: DataFrame) -> DataFrame:
    """subject_id, export_id and previous_export_id of each export that has one before it.

    ``versions`` has one row per export; its column version orders a subject's exports."""
    before = F.lag("export_id").over(Window.partitionBy("subject_id").orderBy("version"))
    return versions.select("subject_id", "export_id", before.alias("previous_export_id")).where("previous_export_id IS NOT NULL")


def export_changes(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per compared export and record type: how many records it kept, lost and gained.

    Records are equal if their type and ``RECORD_TEXTS`` are, a missing text
    counting as an empty one; repeats count.  Each record is counted for the
    comparison with the export before and for the one with the export after it,
    under a digest of its texts, so that little is shuffled and one aggregation
    matches them.  XML texts hold no NUL character, which separates the texts.
    """
    sides = F.array(
        F.struct(F.col("export_id").alias("side"), F.lit(0).alias("before"), F.lit(1).alias("now")),
        F.struct(F.col("previous_export_id").alias("side"), F.lit(1).alias("before"), F.lit(0).alias("now")),
    )
    compared = pairs.select("subject_id", "export_id", "previous_export_id", F.inline(sides))
    keys = ["subject_id", "export_id", "previous_export_id", "type"]
    texts = F.concat_ws("\0", *[F.coalesce(c, F.lit("")) for c in RECORD_TEXTS])
    same = records.select(F.col("export_id").alias("side"), F.coalesce("type", F.lit("")).alias("type"), F.unhex(F.md5(texts)).alias("digest"))
    matched = same.join(compared, "side").groupBy(*keys, "digest").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    kept = F.least("before", "now")
    return matched.groupBy(*keys).agg(
        F.sum(kept).alias("n_kept"), F.sum(F.col("before") - kept).alias("n_lost"), F.sum(F.col("now") - kept).alias("n_gained")
    )


def monthly_report(daily: DataFrame) -> DataFrame:
    """Months of a daily table: days, mean steps and heart rate, total distance
    and energy, the last weight and its change since the last month weighed.

    Days without a metric don't count for it.  The window over a subject's
    months holds one row per month.
    """
    weighed = F.when(F.col("BodyMass").isNotNull(), F.col("Date"))
    months = daily.groupBy("subject_id", F.trunc("Date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg("StepCount").alias("steps_per_day"),
        F.avg("HeartRate").alias("heart_rate"),
        F.sum("DistanceWalkingRunning").alias("distance"),
        F.sum("ActiveEnergyBurned").alias("energy"),
        F.max_by("BodyMass", weighed).alias("weight"),
    )
    earlier = Window.partitionBy("subject_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("weight_change", F.col("weight") - F.last("weight", ignorenulls=True).over(earlier))
