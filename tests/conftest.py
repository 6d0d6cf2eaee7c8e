"""Shared fixtures: one local Spark session and access to the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from fieldcast.session import build_session
from fieldcast.sources.tables import allow_repeated_keys

RAW_TABLES = ["weather_sites", "api_responses", "hourly_weather", "forecast_5days", "weather_snapshots",
              "service_replies", "catchup_history", "archive_replies"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="fieldcast-test-"),
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="fieldcast-wh-"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    allow_repeated_keys(session)
    yield session
    session.stop()


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the raw tables of ``tables_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected):
    """Multiset equality of two row lists, doubles compared to 1e-6."""
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
