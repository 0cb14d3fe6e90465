import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from agora.session import build_session, ensure_checkpoint_dir

FORUM_TABLES = (
    "logs", "users", "topics", "messages", "payloads",
    "action_type", "status_type", "entity_type", "raw_events",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="agora-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="agora-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FORUM_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, (dt.date, pd.Timestamp)):
        return pd.Timestamp(value)
    return value


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    """Same multiset of rows, floats compared with a relative tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(ve, float) and va is not None:
                assert math.isclose(float(va), ve, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
