"""What the plans of the large jobs must look like."""

import re

from daytally.operators import activity as A
from daytally.operators import census as C
from daytally.operators import digest as D
from daytally.operators import health as H
from daytally.operators.feeds import report_keys
from daytally.plans import exports
from daytally.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan(df)))


def scans(df):
    return re.findall(r"FileScan parquet .*?ReadSchema: struct<([^>]*)", plan(df))


def test_rollup_places_samples_once(spark, data_dir):
    records = read_table(spark, f"{data_dir}/odd", "health_records")
    assert exchanges(H.daily_rollup(records)) == 1 and exchanges(H.daily_long(records)) == 1
    assert len(scans(H.daily_rollup(records))) == 1


def test_digests_read_payloads_once(spark, data_dir):
    digests = D.build_digests(read_table(spark, f"{data_dir}/odd", "feed_payloads"))
    assert exchanges(digests) == 1 and len(scans(digests)) == 1


def test_tag_counts_read_keys_only(spark, data_dir):
    read = scans(exports.export_tag_counts(spark, f"{data_dir}/odd"))
    assert len(read) == 4
    assert {c.split(":")[0] for columns in read for c in columns.split(",")} <= {*C.NODE_KEYS, "tag", "parent_tag"}


def test_running_totals_read_runs_once(spark, data_dir):
    runs, payloads = (read_table(spark, f"{data_dir}/odd", name) for name in ("runs", "feed_payloads"))
    totals = A.running_period_totals(runs, report_keys(payloads))
    assert sum("distance_km" in columns for columns in scans(totals)) == 1
    assert exchanges(totals) <= 4
