"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from flowsight.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["packets", "captures", "flows", "flow_labels", "flow_keys"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("flowsight-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows) -> Counter:
    """How often each row occurs, with floats rounded."""
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def assert_same_rows(got, expected) -> None:
    g, e = normalized(got), normalized(expected)
    assert g == e, f"missing {list((e - g).items())[:3]}; extra {list((g - e).items())[:3]}"
