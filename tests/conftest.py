"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from ordergrain.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ordergrain-test-")
    session = build_session("local[8]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


def canon(v):
    """A comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows, ordered=False):
    out = [tuple(canon(x) for x in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    return out


def duck_rows(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bronze_orders", "bronze_customers", "bronze_products", "landing_files"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
