import datetime
import os
from decimal import Decimal

import pytest

from quotaflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="quotaflow-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.000001"))
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(base, sql, cols):
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(norm(d[c]) for c in cols))
    return sorted(out, key=repr)
