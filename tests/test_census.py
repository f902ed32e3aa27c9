from daytally.operators import census as C
from daytally.sources.tables import SCHEMAS


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_census_counts_and_report(spark):
    # a made-up export: two records (one landed twice), a workout, nested and unexpected nodes
    rec = spark.createDataFrame(
        [
            (1, 10, 0, "HKQuantityTypeIdentifierStepCount", "s", None, None, "", "c", "a", "b", "5"),
            (1, 10, 0, "HKQuantityTypeIdentifierStepCount", "s", None, None, "", "c", "a", "b", "5"),
            (1, 10, 1, "HeartRate", "s", "1", None, None, "c", "a", "b", "70"),
        ],
        SCHEMAS["health_records"],
    )
    wk = spark.createDataFrame(
        [(1, 10, 2, "s", None, None, "c", "a", "b", "run", "1", "min", None, "km", None, "kcal")], SCHEMAS["workouts"]
    )
    nodes = spark.createDataFrame(
        [
            (1, 10, 3, None, "ExportDate", {"value": "x"}),
            (1, 10, 4, None, "Correlation", {"type": "bp"}),
            (1, 10, 5, "Correlation", "Record", {"type": "x"}),
        ],
        SCHEMAS["export_nodes"],
    )
    children = C.direct_children(rec, wk, _empty(spark, "activity_summaries"), nodes)
    tags = {r.tag: r.n for r in C.tag_counts(children).collect()}
    assert tags == {"Record": 2, "Workout": 1, "ExportDate": 1, "Correlation": 1}
    attrs = {r.attribute: r.n for r in C.attribute_counts(children).collect()}
    assert attrs["type"] == 3 and attrs["unit"] == 1 and attrs["sourceVersion"] == 1 and attrs["value"] == 3
    assert "device" not in attrs and attrs["totalEnergyBurnedUnit"] == 1
    types = {r.metric: r.n for r in C.record_type_counts(rec).collect()}
    assert types == {"StepCount": 1, "HeartRate": 1}
    assert [r.tag for r in C.unexpected_nodes(nodes).collect()] == ["Correlation"]
    report = {r.section: r.text for r in C.census_report(C.tag_counts(children), C.attribute_counts(children), C.record_type_counts(rec)).collect()}
    assert report["tags"] == "Correlation: 1\nExportDate: 1\nRecord: 2\nWorkout: 1"
    assert report["types"] == "HeartRate: 1\nStepCount: 1"
    other = C.other_type_counts(wk, _empty(spark, "activity_summaries")).collect()
    assert [(r.export_id, r.workouts, r.activity_summaries) for r in other] == [(10, 1, 0)]


def test_camel_case():
    assert C.camel_case("source_version") == "sourceVersion"
    assert C.camel_case("date_components") == "dateComponents"
    assert C.camel_case("type") == "type"
