import math
import os
import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from spokewise.schemas import TABLE_NAMES
from spokewise.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", 4, "spokewise-tests", extra={
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def copied_tables(source, target):
    """The files of a folder in a new one, writable even where the source is read-only."""
    for path in Path(source).rglob("*.parquet"):
        if path.is_file():
            copy = target / path.relative_to(source)
            copy.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(path, copy)
    return target


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in (*TABLE_NAMES, "brand_lead_times"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same(a, b, tol=1e-9):
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_rows_equal(spark_rows, duck_rows, ordered=False, tol=1e-9):
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        key = lambda t: tuple((x is None, str(norm(x))) for x in t)
        left, right = sorted(left, key=key), sorted(right, key=key)
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y)
        for a, b in zip(x, y):
            assert same(a, b, tol), (i, x, y)


def compare_with_sql(spark_df, sql, data_dir, ordered=False, tol=1e-9):
    got = spark_df.collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_rows_equal(got, want, ordered, tol)
    return got
