import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from aurum.session import JOB_SETTINGS
from aurum.sources.tables import INPUT_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aurum-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("aurum-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="aurum-test-run-")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_rows_match(actual, expected, rel=1e-9):
    """Compare two bags of row tuples, doubles within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    a = sorted(actual, key=lambda r: _key([_norm(x) for x in r]))
    e = sorted(expected, key=lambda r: _key([_norm(x) for x in r]))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            x, y = _norm(x), _norm(y)
            assert close(x, y, rel), f"{ra} != {re_}"


def assert_matches_sql(df, sql, folder, rel=1e-9):
    """The DataFrame equals the DuckDB statement over the same folder."""
    expected = duck_for(folder).execute(sql).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(actual, expected, rel)
    return actual
