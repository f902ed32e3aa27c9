import os
import tempfile

from daytally.operators import census as C
from daytally.operators import health as H
from daytally.plans import health
from daytally.sources import xml_export as X

# A made-up export file for the test.
EXPORT = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE HealthData [
<!ELEMENT HealthData (ExportDate,Me,(Record|Correlation|Workout|ActivitySummary)*)>
]>
<HealthData locale="en_US">
 <ExportDate value="2024-03-05 10:00:00 +0800"/>
 <Me HKCharacteristicTypeIdentifierDateOfBirth=""/>
 <Record type="HKQuantityTypeIdentifierStepCount" sourceName="Phone" unit="count" creationDate="2024-03-01 08:20:00 +0800" startDate="2024-03-01 08:00:00 +0800" endDate="2024-03-01 08:10:00 +0800" value="1000">
  <MetadataEntry key="k" value="v"/>
 </Record>
 <Correlation type="HKCorrelationTypeIdentifierBloodPressure" startDate="2024-03-01 09:00:00 +0800" endDate="2024-03-01 09:00:00 +0800">
  <Record type="HKQuantityTypeIdentifierBloodPressureSystolic" startDate="2024-03-01 09:00:00 +0800" endDate="2024-03-01 09:00:00 +0800" value="120"/>
 </Correlation>
 <Record type="HKQuantityTypeIdentifierStepCount" sourceName="Phone" unit="count" creationDate="2024-03-01 23:59:00 +0800" startDate="2024-03-01 23:55:00 +0800" endDate="2024-03-02 00:05:00 +0800" value="200.5"/>
 <Workout workoutActivityType="HKWorkoutActivityTypeRunning" duration="30" durationUnit="min" sourceName="Watch" creationDate="2024-03-01 07:40:00 +0800" startDate="2024-03-01 07:00:00 +0800" endDate="2024-03-01 07:30:00 +0800"/>
 <ActivitySummary dateComponents="2024-03-01" activeEnergyBurned="400" activeEnergyBurnedGoal="500" activeEnergyBurnedUnit="kcal" appleExerciseTime="30" appleStandHours="10" appleStandHoursGoal="12"/>
</HealthData>
"""


def _write_export():
    root = tempfile.mkdtemp(prefix="daytally-xml-")
    folder = os.path.join(root, "subject_id=7")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.xml"), "w", encoding="utf-8") as f:
        f.write(EXPORT)
    return root


def test_nodes_split_into_tables(spark):
    root = _write_export()
    tables = X.split_export_nodes(X.read_export_nodes(spark, root + "/*/export.xml"))
    recs = tables["health_records"].orderBy("seq").collect()
    assert [r.value for r in recs] == ["1000", "200.5"] and {r.subject_id for r in recs} == {7}
    nodes = {(r.parent_tag, r.tag) for r in tables["export_nodes"].collect()}
    assert nodes == {(None, "ExportDate"), (None, "Me"), ("Record", "MetadataEntry"), (None, "Correlation"), ("Correlation", "Record")}
    children = C.direct_children(tables["health_records"], tables["workouts"], tables["activity_summaries"], tables["export_nodes"])
    assert {r.tag: r.n for r in C.tag_counts(children).collect()} == {
        "ExportDate": 1, "Me": 1, "Record": 2, "Correlation": 1, "Workout": 1, "ActivitySummary": 1,
    }
    daily = H.daily_rollup(tables["health_records"]).collect()
    assert [(str(r.Date), r.StepCount) for r in daily] == [("2024-03-01", 1200)]


# Made-up documents: nested and commented records, escapes and white space in
# attributes, a declared encoding that the decoded text no longer has.
ODD_EXPORT = """<?xml version="1.0" encoding="UTF-16"?>
<HealthData><Me/><!-- <Record value="0"/> --><Record value="a&#10;b
c	d" unit="" type="é&amp;"/>
<Correlation><Record value="1"/></Correlation><record value="2"/><Record><Record value="3"/></Record></HealthData>"""


def _files(spark, rows):
    return spark.createDataFrame(rows, "subject_id long, export_id long, xml string")


def test_records_of_export_texts(spark):
    files = _files(spark, [(1, 10, ODD_EXPORT), (1, 11, ODD_EXPORT[:-5]), (2, 12, ODD_EXPORT + "<x/>"), (2, 13, ""), (2, 14, None)])
    rows = X.export_records(files).orderBy("seq").collect()
    assert [(r.export_id, r.seq, r.type, r.unit, r.value) for r in rows] == [
        (10, 1, "é&", "", "a\nb c d"),
        (10, 4, None, None, None),
    ]
    faults = {r.export_id: r.fault for r in X.export_headers(files).collect()}
    assert faults[10] is None and all(faults[i] for i in (11, 12, 13, 14))


def _export(date, *steps):
    """A small made-up export: its date and steps per day."""
    records = "".join(
        f'<Record type="HKQuantityTypeIdentifierStepCount" sourceName="Phone" startDate="{day} 08:00:00 +0000" '
        f'endDate="{day} 08:10:00 +0000" value="{n}"/>'
        for day, n in steps
    )
    return f'<HealthData><ExportDate value="{date}"/>{records}</HealthData>'


def test_newest_export_replaces_older_ones(spark, tmp_path):
    old = _export("2024-01-03 01:00:00 +0800", ("2024-01-01", 5), ("2024-01-02", 6))
    new = _export("2024-01-02 20:00:00 +0000", ("2024-01-02", 7))
    undated = _export("yesterday", ("2024-01-01", 8))

    def run(*rows):
        daily = health.run_newest_exports(spark, _files(spark, rows), str(tmp_path))
        return sorted((r.subject_id, str(r.Date), r.StepCount) for r in daily.collect())

    assert run((1, 1, new), (1, 2, old), (1, 3, undated), (1, 4, new[:-3]), (2, 5, old)) == [
        (1, "2024-01-02", 7), (2, "2024-01-01", 5), (2, "2024-01-02", 6),
    ]
    assert [r.export_id for r in spark.read.parquet(f"{tmp_path}/faults").collect()] == [4]
    # a newer export without records leaves its subject no rows and other subjects alone
    assert run((1, 6, _export("2024-02-01 00:00:00 +0000"))) == []
    assert {r.subject_id for r in health.daily_table(spark, str(tmp_path)).read().collect()} == {2}


def test_changes_between_exports(spark, tmp_path):
    first = _export("2024-01-02 00:00:00 +0000", ("2024-01-01", 5), ("2024-01-01", 5), ("2024-01-01", 5), ("2024-01-01", 6))
    second = _export("2024-01-03 00:00:00 +0000", ("2024-01-01", 5), ("2024-01-01", 5), ("2024-01-02", 7))
    other = second.replace("StepCount", "HeartRate").replace("01-03", "01-04").replace("<Record ", '<Record device="new" ')
    # the undated export comes first, whatever its id; subject 2 has nothing to compare
    rows = [(1, 9, _export("?", ("2024-01-01", 5))), (1, 5, first), (1, 4, second), (1, 6, other), (1, 7, first[:-3]), (2, 8, first)]
    got = health.run_export_changes(spark, _files(spark, rows), str(tmp_path)).collect()
    steps, rate = "HKQuantityTypeIdentifierStepCount", "HKQuantityTypeIdentifierHeartRate"
    assert sorted(tuple(r) for r in got) == [
        (1, 4, 5, steps, 2, 2, 1), (1, 5, 9, steps, 1, 0, 3), (1, 6, 4, rate, 0, 0, 3), (1, 6, 4, steps, 0, 3, 0),
    ]
    assert [r.export_id for r in spark.read.parquet(f"{tmp_path}/faults").collect()] == [7]


def test_snake_case():
    assert X.snake_case("sourceVersion") == "source_version"
    assert X.snake_case("totalEnergyBurnedUnit") == "total_energy_burned_unit"
