"""A daily health table kept current as exports land, in batches or as a stream.

Layout under ``state_dir`` (a folder in the cluster's shared storage), where a
bucket is a hash of the subject and a month is that of the local day:

- ``samples``: the accepted samples of all batches, by month and bucket.
- ``daily``: the daily table, by month and bucket.
- ``quarantine/batch=<id>``: rejected catalogue records with their reason.

The first two are stored tables, which change in one step.  A merge rebuilds the
daily folders that the batch touches, each from all its stored samples (copies
of an ``(export_id, seq)`` across batches count once, late rows land in their own
day, and the last-value tie rule uses ``(export_id, seq)``, never arrival order).
Other months are neither read nor written.  Nothing is taken over from the
earlier daily table, so a merge that stopped half-way is mended by merging its
batch again.

Each batch adds its samples to a folder as a version of their own.  Once a folder
has ``most_parts`` of them, the next merge that touches it, and so reads it
anyway, writes them back as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import health as H
from daytally.session import scratch_table
from daytally.sinks.files import with_bucket, write_partitioned
from daytally.sinks.tables import StoredTable
from daytally.sources.tables import SCHEMAS

FOLDERS = ["month", "bucket"]


class DailyStore:
    """The stored daily table and the samples it is computed from."""

    def __init__(
        self, spark: SparkSession, state_dir: str, buckets: int = 64, catalogue=H.DEFAULT_CATALOGUE, most_parts: int = 16
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.buckets = buckets
        self.catalogue = catalogue
        self.most_parts = most_parts
        none = spark.createDataFrame([], SCHEMAS["health_records"])

        def table(name: str, rows: DataFrame, day: str) -> StoredTable:
            return StoredTable(spark, f"{self.state_dir}/{name}", self._with_folders(rows, day).schema, FOLDERS)

        self.samples = table("samples", H.checked_records(none, catalogue), "day")
        self.table = table("daily", H.daily_rollup(none, catalogue), "Date")

    def merge(self, records: DataFrame, batch_id: str | int) -> None:
        """Merge landed health records (any subset, any order) into the table."""
        with scratch_table(self._with_folders(H.checked_records(records, self.catalogue), "day")) as checked:
            rejects = checked.where(F.col("reason").isNotNull()).select(*H.REJECT_COLUMNS).distinct()
            write_partitioned(rejects.withColumn("batch", F.lit(str(batch_id))), f"{self.state_dir}/quarantine", ["batch"])

            new = checked.where(F.col("reason").isNull())
            parts = self.samples.manifest()[1]
            full = {name for name, versions in parts.items() if len(versions) >= self.most_parts}
            # the batch is looked through for its folders only when one may have to be written back as one
            crowded = full & self.samples.folder_names(new) if full else full
            merged = new.unionByName(self.samples.read(crowded)).distinct() if crowded else new
            written = self.samples.write(merged, replaced=crowded)
            touched = {name for name, versions in written.items() if versions != parts.get(name)}
        reduced = H.reduce_daily(H.samples_of(self.samples.read(touched).drop(*FOLDERS)), self.catalogue)
        self.table.write(self._with_folders(H.pivot_daily(reduced, self.catalogue), "Date"), replaced=touched)

    def _with_folders(self, df: DataFrame, day: str) -> DataFrame:
        return with_bucket(df, "subject_id", self.buckets).withColumn("month", F.date_format(day, "yyyy-MM"))

    def daily(self) -> DataFrame:
        """The current daily table (same columns as the batch rollup)."""
        return self.table.read().drop(*FOLDERS)


def start_daily_stream(store: DailyStore, records_stream: DataFrame, checkpoint_dir: str, available_now: bool = True):
    """Run a streaming source of health records into ``store``.

    Each micro-batch is merged with its batch id; the checkpoint makes a
    restarted query resume after the last committed batch, and a batch that
    is replayed after a failure rewrites its own partitions, so nothing is
    lost or counted twice.
    """
    writer = records_stream.writeStream.foreachBatch(lambda df, bid: store.merge(df, bid)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
