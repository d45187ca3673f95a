import datetime as dt
import math
import os

import pytest

from procurelake.session import build_session


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    yield session


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def normalise(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duck_rows(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, duck, columns=None):
    got = normalise(spark_df.collect())
    want = normalise(duck)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
