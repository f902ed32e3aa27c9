import os
import tempfile

from daytally.operators import messages as M
from daytally.operators import series as S
from daytally.sources import files as SF


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_metric_csv_files(spark):
    # made-up per-metric CSV files for the test
    root = tempfile.mkdtemp(prefix="daytally-csv-")
    _write(root, "subject=3/a/BodyMass.csv", "startDate,value\n2024-03-01,60\n2024-03-02,bad\n2024-03-01,61\n")
    _write(root, "subject=3/a/BodyMassIndex.csv", "date,bmi,extra\n2024-03-02,22.5,x\n\n")
    lines = SF.read_metric_csv_lines(spark, root + "/*/*/*.csv")
    rows = sorted((r.metric, r.line_no, r.line) for r in lines.collect())
    assert rows == [
        ("BodyMass", 1, "startDate,value"), ("BodyMass", 2, "2024-03-01,60"), ("BodyMass", 3, "2024-03-02,bad"),
        ("BodyMass", 4, "2024-03-01,61"), ("BodyMassIndex", 1, "date,bmi,extra"), ("BodyMassIndex", 2, "2024-03-02,22.5,x"),
        ("BodyMassIndex", 3, ""),
    ]
    series = {(r.metric, r.key): r.value for r in S.metric_series(lines).collect()}
    assert series == {("BodyMass", "2024-03-01"): "61", ("BodyMass", "2024-03-02"): "bad", ("BodyMassIndex", "2024-03-02"): "22.5"}
    merged = sorted(tuple(r) for r in S.merge_weight_bmi(S.metric_series(lines)).collect())
    assert merged == [(3, "2024-03-01", 61.0, 23.8)]


def test_weight_bmi_case(spark):
    rows = [(1, "BodyMass", "d1", "60"), (1, "BodyMass", "d2", "61"), (1, "BodyMassIndex", "d2", "22.5"), (1, "BodyMassIndex", "d3", "23")]
    series = spark.createDataFrame(rows, "subject_id long, metric string, key string, value string")
    got = sorted(tuple(r) for r in S.merge_weight_bmi(series).collect())
    assert got == [(1, "d1", 60.0, 23.4), (1, "d2", 61.0, 22.5)]
    lines = sorted(r.line for r in S.typed_csv_lines(S.merge_weight_bmi(series)).collect())
    assert lines == ['"d1",60.0,23.4', '"d2",61.0,22.5']


def test_typed_csv_escaping(spark):
    df = spark.createDataFrame([(1, 'a"b\\c', 1.5, None)], "subject_id long, startDate string, weight double, bmi double")
    assert S.typed_csv_lines(df).first().line == '"a\\"b\\\\c",1.5,'


def test_activity_merge_case(spark):
    rows = [
        (1, "StepCount", "d1", "100"), (1, "StepCount", "d2", "200"), (1, "ActiveEnergyBurned", "d1", "10.26"),
        (1, "ActiveEnergyBurned", "d3", "5"), (1, "DistanceWalkingRunning", "d1", "1.005"),
    ]
    series = spark.createDataFrame(rows, "subject_id long, metric string, key string, value string")
    got = sorted(tuple(r) for r in S.merge_activity(series).collect())
    assert got == [(1, "d1", 100.0, 10.3, 1.0), (1, "d2", 200.0, None, None)]


def test_activity_csv_shows_steps_as_written(spark):
    rows = [
        (1, "StepCount", "d2", " 7x"), (1, "StepCount", "d1", "0100"), (1, "StepCount", "d3", ""),
        (1, "ActiveEnergyBurned", "d1", "10.26"), (1, "ActiveEnergyBurned", "d2", "nan"), (1, "ActiveEnergyBurned", "d4", "5"),
        (1, "DistanceWalkingRunning", "d1", " 1.005 "), (1, "DistanceWalkingRunning", "d3", "1.255"),
        (2, "ActiveEnergyBurned", "d1", "1"),
    ]
    series = spark.createDataFrame(rows, "subject_id long, metric string, key string, value string")
    lines = S.activity_csv_lines(series).orderBy("line_no").collect()
    assert [tuple(r) for r in lines] == [
        (1, 1, "Date,Steps,Calories,Distance(km)"), (1, 2, "d1,0100,10.3,1.0"), (1, 3, "d2, 7x,,"), (1, 4, "d3,,,1.25"),
    ]


def test_documents(spark):
    # made-up digest files for the test
    root = tempfile.mkdtemp(prefix="daytally-docs-")
    _write(root, "subject=5/daily_20240301.md", "\n# Title\n\nbody\n")
    _write(root, "subject=5/daily_20240302.md", " \n\t")
    docs = SF.read_documents(spark, root + "/*/*.md")
    kept = M.brief_documents(docs).collect()
    assert [(r.subject_id, str(r.report_date), r.text) for r in kept] == [(5, "2024-03-01", "# Title\n\nbody")]
    assert [str(r.report_date) for r in M.empty_briefs(docs).collect()] == ["2024-03-02"]
