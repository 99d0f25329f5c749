"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from jobmarket.schemas import SOURCES
from jobmarket.session import get_session


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    if not os.environ.get("SPARK_CHECKPOINT_SET"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="jobmarket-test-ckpt-")
    session = get_session("jobmarket-tests", master="local[4]", conf=conf)
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def canonical(rows) -> list[tuple]:
    """Rows as a sorted list of tuples with floats rounded, for bag comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rows, columns=None):
    if columns is not None:
        assert spark_df.columns == columns
    got = canonical([tuple(r) for r in spark_df.collect()])
    want = canonical(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
