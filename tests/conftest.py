import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabprep-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabprep-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}')")
    return con


def assert_frames_match(got, expected, rtol=1e-9, atol=1e-9):
    """Compare two pandas frames as unordered multisets of rows, floats approximately."""
    import numpy as np

    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    cols = list(got.columns)
    lists = [c for c in cols if len(got) and hasattr(got[c].iloc[0], "__len__") and not isinstance(got[c].iloc[0], str)]
    got, expected = (df.assign(**{c: df[c].map(tuple) for c in lists}) for df in (got, expected))
    a = got.sort_values(cols, na_position="first").reset_index(drop=True)
    b = expected.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            xo = x.astype(object).where(x.notna(), None)
            yo = y.astype(object).where(y.notna(), None)
            ok = (xo == yo) | (x.isna() & y.isna())
        assert bool(np.all(ok)), f"column {c} differs:\n{a[c][~ok].head()}\n{b[c][~ok].head()}"
