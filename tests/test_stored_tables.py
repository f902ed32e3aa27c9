import pytest
from pyspark.sql import functions as F

from daytally.operators import health as H
from daytally.plans.health import daily_table, run_daily_rollup
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import read_table
from daytally.streaming.daily_store import DailyStore
from tests.conftest import same_rows

SCHEMA = "who long, value string, part int"


class Stop(Exception):
    pass


def _rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _stop(*args, **kwargs):
    raise Stop


@pytest.mark.parametrize("step", ["folder_names", "read", "_names", "_publish"])
def test_a_stopped_write_loses_nothing(spark, tmp_path, monkeypatch, step):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    table.replace(_rows(spark, (1, "a", 0), (2, "b", 0), (3, "c", 1)), _rows(spark, (1, "", 0), (2, "", 0), (3, "", 1)), ["who"])
    new = _rows(spark, (1, "new", 0))
    with monkeypatch.context() as stopped:
        stopped.setattr(StoredTable, step, _stop)
        with pytest.raises(Stop):
            table.replace(new, new, ["who"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]
    assert sorted(map(tuple, table.replace(new, new, ["who"]).collect())) == [(1, "new", 0), (2, "b", 0)]
    assert sorted(map(tuple, table.read().collect())) == [(1, "new", 0), (2, "b", 0), (3, "c", 1)]


def test_a_failed_write_removes_what_it_wrote(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    bad = _rows(spark, (1, "x", 0), (2, "y", 1)).withColumn("value", F.when(F.col("who") == 2, F.raise_error(F.lit("made up"))).otherwise("a"))
    with pytest.raises(Exception, match="made up"):
        table.write(bad, set())
    assert not list((tmp_path / "table").glob("version=*")) and table.read().count() == 0


def test_keys_without_rows_and_emptied_folders(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    both = _rows(spark, (1, "a", 0), (2, "b", 5))
    table.replace(both, both, ["who"])
    assert table.replace(both.limit(0), _rows(spark, (2, "", 5)), ["who"]).count() == 0
    assert [r.who for r in table.read().collect()] == [1]
    assert len(table.unused()) == 1 and table.unused()[0].endswith("/part=5")


def test_two_runs_at_once(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    row = _rows(spark, (1, "a", 0))
    table.write(row, set())
    before = table.manifest()
    table.write(row, set())
    monkeypatch.setattr(StoredTable, "manifest", lambda self: before)
    with pytest.raises(RuntimeError, match="another run"):
        table.write(row, set())


def test_a_stopped_rollup_keeps_other_subjects(spark, data_dir, tmp_path, monkeypatch):
    records = read_table(spark, f"{data_dir}/odd", "health_records")
    out = str(tmp_path / "health")
    run_daily_rollup(spark, records, out)
    whole = daily_table(spark, out).read().collect()
    one = records.where(F.col("subject_id") == records.agg(F.min("subject_id")).first()[0])
    with monkeypatch.context() as stopped:
        stopped.setattr(StoredTable, "_publish", _stop)
        with pytest.raises(Stop):
            run_daily_rollup(spark, one, out)
    assert same_rows(daily_table(spark, out).read().collect(), whole)
    run_daily_rollup(spark, one, out)
    assert same_rows(daily_table(spark, out).read().collect(), whole)


def test_sample_folders_stay_few(spark, data_dir, tmp_path):
    records = read_table(spark, f"{data_dir}/odd", "health_records").where("start_date like '2024-03%'")
    store = DailyStore(spark, str(tmp_path / "store"), buckets=1, most_parts=3)
    for k in range(7):
        store.merge(records.where(F.pmod(F.xxhash64("export_id", "seq"), F.lit(7)) == k), k)
        assert max(map(len, store.samples.manifest()[1].values()), default=0) <= 3
    assert same_rows(store.daily().collect(), H.daily_rollup(records).collect())
