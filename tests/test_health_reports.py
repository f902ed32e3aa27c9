import datetime as dt
import random
from collections import defaultdict

import pytest

from daytally.operators import health as H
from daytally.operators import health_reports as R
from daytally.sources.tables import read_table
from tests.test_health import SCHEMA


def _rec(seq, kind, start, end, value, source="Phone"):
    return 1, 10, seq, kind, source, None, None, None, start, start, end, value


def test_source_overlap_counts_each_second_once(spark):
    steps = "HKQuantityTypeIdentifierStepCount"

    def at(clock, zone="+0000"):
        return f"2024-03-01 {clock} {zone}"

    rows = [
        _rec(1, steps, at("08:00:00"), at("08:10:00"), "100", source="Phone"),
        # same source again: covered, but no overlap
        _rec(2, steps, at("08:05:00"), at("08:15:00"), "50", source=" Phone "),
        # the same instants as 08:12 to 08:20 in another zone
        _rec(3, steps, at("09:12:00.5", "+0100"), at("09:20:00", "+0100"), "70", source="Watch"),
        # no duration, and an end before the start: value counts, time doesn't
        _rec(4, steps, at("10:00:00"), at("10:00:00"), "1", source="Watch"),
        _rec(5, steps, at("11:00:00"), at("10:00:00"), "2", source="Ring"),
    ]
    rows.append(rows[0])
    got = R.source_overlap(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [
        (1, dt.date(2024, 3, 1), "StepCount", 3, 223.0, 150.0, 20 * 60, 3 * 60)
    ]


def test_overlap_tasks_follow_the_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(H, "RECORDS_PER_TASK", 10)
    times = [f"2024-03-{1 + i % 28:02d} 08:00:{i % 50:02d} +0000" for i in range(205)]
    records = spark.createDataFrame([_rec(i, "StepCount", t, t, "1") for i, t in enumerate(times)], SCHEMA)
    assert R.source_overlap(records).rdd.getNumPartitions() == 21


def test_totals_keep_very_large_and_very_small_values(spark):
    steps, km = "HKQuantityTypeIdentifierStepCount", "HKQuantityTypeIdentifierDistanceWalkingRunning"
    day = "2024-03-01 08:00:00 +0000"
    rows = [
        _rec(1, steps, day, day, "1e17"), _rec(2, steps, day, day, "5"),
        _rec(3, km, day, day, "0.00000000000000004"), _rec(4, km, day, day, "0.00000000000000004"),
        _rec(5, "BodyMass", day, day, "1e400"),
    ]
    records = spark.createDataFrame(rows, SCHEMA)
    got = {r.metric: r.value for r in H.daily_long(records).collect()}
    assert got == {"StepCount": 1e17, "DistanceWalkingRunning": 8e-17}
    assert [r.reason for r in H.record_rejects(records).collect()] == ["bad_value"]


def _second_by_second(samples):
    """Totals by looking at every covered second; samples are (start, duration, value, source)."""
    totals, seconds = defaultdict(int), defaultdict(set)
    for start, duration, value, source in samples:
        totals[source] += value
        seconds[source].update(range(start, start + duration))
    order = sorted(totals, key=lambda s: (-totals[s], s))
    total, better = 0.0, set()
    for source in order:
        for start, duration, value, own in samples:
            if own == source and duration > 0:
                total += value * len(set(range(start, start + duration)) - better) / duration
            elif own == source:
                total += value * (start not in better)
        better |= seconds[source]
    return total, order[0]


def test_deduplicated_totals_equal_a_count_by_seconds(spark):
    random.seed(5)
    rows, days = [], {}
    for k in range(60):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(k)
        # few values and times, so that sources tie and records meet end to end
        days[day.date()] = [
            (random.randrange(30), random.choice([-4, 0, 1, 5, 10, 20]), random.randrange(4), random.choice("abcd"))
            for _ in range(random.randrange(1, 12))
        ]
        for start, duration, value, source in days[day.date()]:
            times = [f"{day + dt.timedelta(hours=8, seconds=s)} +0000" for s in (start, start + duration)]
            rows.append(_rec(len(rows), "StepCount", *times, str(value), source))
    got = R.deduplicated_totals(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()
    assert len(got) == 60
    for r in got:
        total, best = _second_by_second(days[r.day])
        assert (r.total, r.best_source) == (pytest.approx(total), best)


def test_sources_are_ranked_by_exact_totals(spark):
    at, end = "2024-03-01 08:00:00 +0000", "2024-03-01 08:10:00 +0000"
    rows = [_rec(1, "StepCount", at, end, "9007199254740992", "a"), _rec(2, "StepCount", at, end, "9007199254740993", "b")]
    (got,) = R.deduplicated_totals(spark.createDataFrame(rows, SCHEMA)).collect()
    assert got.best_source == "b"


def test_deduplicated_totals_agree_with_the_overlap_report(spark, data_dir):
    records = read_table(spark, f"{data_dir}/sf0.01", "health_records")
    plain = {(r.subject_id, r.day, r.metric): r for r in R.source_overlap(records).collect()}
    got = R.deduplicated_totals(records).collect()
    assert len(got) == len(plain) > 0
    for r in got:
        other = plain[r.subject_id, r.day, r.metric]
        if other.overlap_s == 0 and other.n_sources == 1:
            assert r.total == other.total
        assert other.best_source_total - 1e-6 <= r.total <= other.total + 1e-6
