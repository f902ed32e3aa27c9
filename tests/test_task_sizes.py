"""Jobs on health records spread their samples over tasks by the number of records."""

import re

import pytest

from daytally.operators import activity as A
from daytally.operators import health as H
from daytally.operators import health_reports as R
from daytally.plans import health
from daytally.plans.health import run_daily_rollup
from daytally.sources.tables import SCHEMAS
from daytally.streaming.daily_store import DailyStore, start_daily_stream
from tests.test_health import _records


@pytest.fixture
def records(spark, monkeypatch):
    """205 records made up for the test, at ten for each task."""
    monkeypatch.setattr(H, "RECORDS_PER_TASK", 10)
    days = [f"2024-{1 + i % 12:02d}-{1 + i % 28:02d} 08:00:00" for i in range(205)]
    return _records(spark, [(i, "StepCount", day, "1") for i, day in enumerate(days)])


@pytest.fixture
def placed(monkeypatch):
    """The number of tasks each time that samples were placed."""
    seen, samples_of = [], H.samples_of

    def counted(*args):
        samples = samples_of(*args)
        seen.append(samples.rdd.getNumPartitions())
        return samples

    monkeypatch.setattr(H, "samples_of", counted)
    return seen


def tasks(job, capsys):
    """The number of tasks over which a planned job spreads subjects' days."""
    capsys.readouterr()
    job.explain()
    return {int(n) for n in re.findall(r"hashpartitioning\(subject_id#\w+, day#\w+, (\d+)\), REPARTITION", capsys.readouterr().out)}


def test_deduplicated_totals(records, capsys):
    assert tasks(R.deduplicated_totals(records), capsys) == {21}


def test_weekly_review(spark, records, capsys):
    others = [spark.createDataFrame([], SCHEMAS[name]) for name in ("runs", "coding_sessions", "bookmarks")]
    assert tasks(A.weekly_review(H.daily_rollup(records), *others), capsys) == {21}


def test_csv_lines(records, capsys):
    assert tasks(H.daily_csv_lines(H.daily_rollup(records)), capsys) == {21}


def test_stored_rollup(spark, records, placed, tmp_path):
    run_daily_rollup(spark, records, str(tmp_path))
    assert max(placed) == 21


def test_csv_files_of_stored_rollup_read_the_days_once(spark, records, monkeypatch, capsys, tmp_path):
    """Finding out who gets a header must not bring all days' subjects together."""
    lines = []
    monkeypatch.setattr(health, "write_text_files", lambda df, *_: lines.append(df))
    run_daily_rollup(spark, records, str(tmp_path))
    capsys.readouterr()
    lines[0].explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_stream(spark, records, placed, tmp_path):
    records.write.parquet(f"{tmp_path}/landed")
    landed = spark.readStream.schema(records.schema).parquet(f"{tmp_path}/landed")
    start_daily_stream(DailyStore(spark, f"{tmp_path}/store"), landed, f"{tmp_path}/checkpoint").awaitTermination()
    assert placed[-1] == 21


def test_merge(spark, records, placed, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    store.merge(records.where("seq < 100"), "earlier")
    store.merge(records.where("seq >= 100"), "later")
    # the days of the later batch are made from the samples of both
    assert placed[-2:] == [10, 21]


def test_monthly_report(records, capsys):
    assert tasks(R.monthly_report(H.daily_rollup(records)), capsys) == {21}


def test_daily_long(records, capsys):
    assert tasks(H.daily_long(records), capsys) == {21}
