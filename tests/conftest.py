import glob
import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .appName("daytally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9)
        elif hasattr(v, "isoformat") and not isinstance(v, str):
            v = v.isoformat()
        out.append(v)
    return tuple(out)


def duck_rows(tables_dir, sql):
    import duckdb

    con = duckdb.connect()
    for p in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def same_rows(spark_rows, other_rows):
    a = sorted((norm(tuple(r)) for r in spark_rows), key=repr)
    b = sorted((norm(tuple(r)) for r in other_rows), key=repr)
    return a == b
