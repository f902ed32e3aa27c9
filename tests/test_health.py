import pytest
from pyspark.sql import functions as F

from daytally.operators import health as H
from daytally.plans import health
from daytally.plans.sql import load_sql
from tests.conftest import duck_rows, same_rows

SCHEMA = (
    "subject_id long, export_id long, seq long, type string, source_name string, source_version string, "
    "device string, unit string, creation_date string, start_date string, end_date string, value string"
)

P = "HKQuantityTypeIdentifier"


def _records(spark, rows):
    """Rows of (seq, type, start wall clock, value) for one subject and export,
    each ending ten minutes after it starts, all at +0800 (made up for the test)."""
    from datetime import datetime, timedelta

    out = []
    for seq, typ, start, value in rows:
        s = datetime.strptime(start, "%Y-%m-%d %H:%M:%S")
        e = s + timedelta(minutes=10)
        out.append(
            (1, 10, seq, typ, "src", None, None, None, start + " +0800", start + " +0800",
             e.strftime("%Y-%m-%d %H:%M:%S") + " +0800", value)
        )
    return spark.createDataFrame(out, SCHEMA)


ROLLUP_CASE = [
    (0, P + "StepCount", "2024-03-01 08:00:00", "1000"),
    (1, P + "StepCount", "2024-03-01 23:55:00", "200.5"),
    (2, P + "StepCount", "2024-03-02 00:30:00", "50"),
    (3, P + "HeartRate", "2024-03-01 09:00:00", "72"),
    (4, P + "HeartRate", "2024-03-01 10:00:00", "73"),
    (5, P + "BodyMass", "2024-03-01 21:00:00", "60.5"),
    (6, P + "BodyMass", "2024-03-01 21:00:00", "60.25"),
    (7, P + "BodyMass", "2024-03-01 07:00:00", "61"),
    (8, P + "DistanceWalkingRunning", "2024-03-01 08:00:00", "0.35"),
    (9, P + "ActiveEnergyBurned", "2024-03-02 08:00:00", "0.04"),
    (10, P + "FlightsClimbed", "2024-03-02 08:00:00", "3.5"),
    (11, P + "BodyMassIndex", "2024-03-04 08:00:00", "22.5"),
    (12, "HKCategoryTypeIdentifierSleepAnalysis", "2024-03-03 01:00:00", "Asleep"),
]


def test_daily_rollup_case(spark):
    records = _records(spark, ROLLUP_CASE)
    records = records.unionByName(records.where("seq = 0"))  # a re-landed copy counts once
    daily = H.daily_rollup(records)
    lines = H.daily_csv_lines(daily).orderBy("line_no").collect()
    assert [r.line for r in lines] == [
        "Date,BodyMass,BodyMassIndex,DistanceWalkingRunning,StepCount,FlightsClimbed,ActiveEnergyBurned,HeartRate",
        "2024-03-01,60.25,,0.3,1200,,,72",
        "2024-03-02,,,,50,4,0.0,",
        "2024-03-04,,22.5,,,,,",
    ]


def test_daily_long_durations(spark):
    long = {(str(r.day), r.metric): r for r in H.daily_long(_records(spark, ROLLUP_CASE)).collect()}
    assert long[("2024-03-01", "StepCount")].duration_s == 1200
    assert long[("2024-03-01", "StepCount")].n_samples == 2
    assert long[("2024-03-01", "BodyMass")].value == 60.25
    assert long[("2024-03-01", "BodyMass")].n_samples == 3


def test_text_of_a_sample_is_stripped_once(spark, tmp_path, capsys):
    H.checked_records(_records(spark, ROLLUP_CASE)).write.parquet(f"{tmp_path}/checked")
    H.samples_of(spark.read.parquet(f"{tmp_path}/checked")).explain("formatted")
    assert capsys.readouterr().out.count("regexp_replace(value") == 1


def test_odd_values_and_copies(spark):
    values = [" 1e3\n", "\u00a0.5", "1e400", None, ""]  # made up for the test
    records = _records(spark, [(i, P + "HeartRate", "2024-03-01 08:00:00", v) for i, v in enumerate(values)])
    records = records.unionByName(records).unionByName(records.withColumn("subject_id", F.lit(None).cast("long")))
    long = {r.subject_id: (r.value, r.n_samples, r.duration_s) for r in H.daily_long(records).collect()}
    assert long == {1: (500.25, 2, 1200), None: (500.25, 2, 1200)}
    assert {r.subject_id: r.HeartRate for r in H.daily_rollup(records).collect()} == {1: 500, None: 500}
    assert H.daily_long(records.limit(0)).collect() == []


def test_csv_job_reads_no_record_twice(spark, tmp_path, monkeypatch, capsys):
    """Files and result both come from stored lines, not from another rollup."""
    records = _records(spark, ROLLUP_CASE)
    records = records.unionByName(records).unionByName(records.withColumn("subject_id", F.lit(None).cast("long")))
    records.write.parquet(f"{tmp_path}/some/health_records.parquet")
    records.limit(0).write.parquet(f"{tmp_path}/none/health_records.parquet")
    written = []
    monkeypatch.setattr(health, "write_text_files", lambda lines, *_: written.append(lines))
    result = health.health_daily_csv(spark, f"{tmp_path}/some")
    for lines in (*written, result):
        capsys.readouterr()
        lines.explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan parquet") == 1 and "Aggregate" not in plan
        assert same_rows(lines.collect(), H.daily_csv_lines(H.daily_rollup(records)).collect())
    assert len(written) == 1 and result.count() == 8
    assert health.health_daily_csv(spark, f"{tmp_path}/none").collect() == []


def test_last_value_uses_wall_clock(spark):
    rows = [
        (1, 10, 0, P + "BodyMass", "s", None, None, None, "x", "2024-03-01 21:00:00 +0800", "2024-03-01 21:00:00 +0800", "60"),
        (1, 10, 1, P + "BodyMass", "s", None, None, None, "x", "2024-03-01 20:00:00 +0000", "2024-03-01 20:00:00 +0000", "61"),
    ]
    daily = H.daily_rollup(spark.createDataFrame(rows, SCHEMA)).collect()
    assert daily[0].BodyMass == 60.0


def test_rejects_reasons(spark):
    rows = [
        (1, 10, 0, P + "StepCount", "s", None, None, None, "x", "bad", "2024-03-01 08:00:00 +0800", "5"),
        (1, 10, 1, P + "StepCount", "s", None, None, None, "x", "2024-03-01 08:00:00 +0800", "2024-02-30 08:00:00 +0800", "5"),
        (1, 10, 2, P + "StepCount", "s", None, None, None, "x", "2024-03-01 08:00:00 +0800", "2024-03-01 08:10:00 +0800", None),
        (1, 10, 3, P + "StepCount", "s", None, None, None, "x", "2024-03-01 08:00:00 +0800", "2024-03-01 08:10:00 +0800", "1,5"),
        (1, 10, 4, "SleepAnalysis", "s", None, None, None, "x", "2024-03-01 08:00:00 +0800", "2024-03-01 08:10:00 +0800", "Asleep"),
        (1, 10, 5, P + "HeartRate", "s", None, None, None, "x", "2024-03-01 08:00:00 +0800", "2024-03-01 08:10:00 +0800", " 72 "),
    ]
    got = {r.seq: r.reason for r in H.record_rejects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: "bad_start", 1: "bad_end", 2: "missing_value", 3: "bad_value"}


def test_shorten_type(spark):
    names = ["HKQuantityTypeIdentifierStepCount", "StepCount", "HKfooTypeIdentifierBarTypeIdentifierX", "HKTypeIdentifier"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "t string").select(H.shorten_type("t")).collect()]
    assert got == ["StepCount", "StepCount", "X", "HKTypeIdentifier"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, build",
    [
        ("health_daily_rollup", lambda r: H.daily_rollup(r)),
        ("health_daily_long", lambda r: H.daily_long(r)),
        ("health_observed_days", lambda r: H.observed_days(r)),
    ],
)
def test_rollups_match_sql(spark, data_dir, scale, name, build):
    from daytally.sources.tables import read_table

    tables = f"{data_dir}/{scale}"
    got = build(read_table(spark, tables, "health_records")).collect()
    assert same_rows(got, duck_rows(tables, load_sql(name)))


def test_rollup_independent_of_partitioning(spark, data_dir):
    from daytally.sources.tables import read_table

    r = read_table(spark, f"{data_dir}/odd", "health_records")
    a = H.daily_rollup(r).collect()
    b = H.daily_rollup(r.repartition(13, F.rand(3))).collect()
    assert same_rows(a, b)


def test_rollup_job_replaces_only_the_subjects_it_is_given(spark, tmp_path):
    import os

    from daytally.plans.health import run_daily_rollup

    one = _records(spark, [(1, P + "StepCount", "2024-03-01 08:00:00", "100")])
    two = one.withColumn("subject_id", F.lit(2).cast("long")).withColumn("value", F.lit("7"))
    out = str(tmp_path / "health")
    run_daily_rollup(spark, one, out)
    got = run_daily_rollup(spark, two, out).collect()
    assert [(r.subject_id, r.StepCount) for r in got] == [(2, 7)]
    # subject 1 keeps its file; rerunning it with a new value replaces its file
    run_daily_rollup(spark, one.withColumn("value", F.lit("5")), out)
    with open(os.path.join(out, "csv", "subject_id=1", "part.csv")) as f:
        assert f.read().split("\n")[1] == "2024-03-01,,,,5,,,"
    with open(os.path.join(out, "csv", "subject_id=2", "part.csv")) as f:
        assert f.read().split("\n")[1] == "2024-03-01,,,,7,,,"


def test_rollup_job_clears_a_subject_without_accepted_records(spark, tmp_path):
    from daytally.plans.health import quarantine_table, run_daily_rollup

    one = _records(spark, [(1, P + "StepCount", "2024-03-01 08:00:00", "100")])
    two = one.withColumn("subject_id", F.lit(2).cast("long"))
    out = tmp_path / "health"
    assert run_daily_rollup(spark, one.withColumn("value", F.lit("x")), str(out)).count() == 0
    run_daily_rollup(spark, one.unionByName(two), str(out))
    assert run_daily_rollup(spark, one.withColumn("value", F.lit("x")), str(out)).count() == 0
    assert (out / "csv" / "subject_id=1" / "part.csv").read_text().count("\n") == 0
    # the other subject's run leaves the first one's rejects alone
    assert [r.StepCount for r in run_daily_rollup(spark, two, str(out)).collect()] == [100]
    rejects = quarantine_table(spark, str(out)).read().collect()
    assert [(r.subject_id, r.reason) for r in rejects] == [(1, "bad_value")]


@pytest.mark.parametrize("job", [H.accepted_samples, H.daily_long, H.daily_rollup])
def test_tasks_follow_the_number_of_records(spark, monkeypatch, job):
    monkeypatch.setattr(H, "RECORDS_PER_TASK", 10)
    days = [f"2024-{1 + i % 12:02d}-{1 + i % 28:02d} 08:00:00" for i in range(205)]
    records = _records(spark, [(i, P + "StepCount", day, "1") for i, day in enumerate(days)])
    assert job(records).rdd.getNumPartitions() == 21
