import tempfile

from pyspark.sql import functions as F

from daytally.operators import health as H
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import read_table
from daytally.streaming.daily_store import DailyStore
from tests.conftest import same_rows
from tests.test_health import _records


def test_merges_equal_batch_rollup(spark, data_dir):
    records = read_table(spark, f"{data_dir}/odd", "health_records")
    expected = H.daily_rollup(records).collect()
    store = DailyStore(spark, tempfile.mkdtemp(prefix="daytally-test-"), buckets=4)
    # three arrivals in random order; copies of a record may arrive in different batches
    shaped = records.withColumn("_b", F.pmod(F.xxhash64("export_id", "seq"), F.lit(3)))
    for b in (2, 0, 1):
        store.merge(shaped.where(F.col("_b") == b).drop("_b"), f"b{b}")
    assert same_rows(store.daily().collect(), expected)
    store.merge(shaped.where(F.col("_b") == 0).drop("_b"), "b0")
    assert same_rows(store.daily().collect(), expected)


def test_merging_again_restores_a_daily_table_that_was_lost(spark, data_dir, tmp_path):
    records = read_table(spark, f"{data_dir}/odd", "health_records")
    store = DailyStore(spark, str(tmp_path / "store"), buckets=2)
    store.merge(records.limit(0), "none")
    assert store.daily().count() == 0
    store.merge(records, "all")
    (tmp_path / "store" / "daily").rename(tmp_path / "lost")  # made up: a table lost between two merges
    store.merge(records, "all")
    assert same_rows(store.daily().collect(), H.daily_rollup(records).collect())


def test_batch_is_looked_through_only_when_folders_are_full(spark, tmp_path, monkeypatch):
    looked, folder_names = [], StoredTable.folder_names
    monkeypatch.setattr(StoredTable, "folder_names", lambda table, rows: looked.append(rows) or folder_names(table, rows))
    store = DailyStore(spark, str(tmp_path), buckets=1, most_parts=2)
    days = ["2024-03-01", "2024-04-01", "2024-03-01", "2024-03-01"]
    records = _records(spark, [(i, "StepCount", f"{day} 08:00:00", str(i + 1)) for i, day in enumerate(days)])
    records = records.unionByName(records).unionByName(records.withColumn("subject_id", F.lit(None).cast("long")))
    for upto, times in ((0, 0), (1, 0), (2, 0), (3, 0), (4, 1)):
        april = store.table.manifest()[1].get("month=2024-04/bucket=0")
        store.merge(records.where(F.col("seq") == upto - 1), upto)
        assert len(looked) == times
        assert same_rows(store.daily().collect(), H.daily_rollup(records.where(F.col("seq") < upto)).collect())
        assert upto < 3 or store.table.manifest()[1]["month=2024-04/bucket=0"] == april
