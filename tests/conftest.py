"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

import os
import tempfile
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from erario.session import DEFAULT_CONF

TABLES = ("certificado", "certificado_fase", "certificado_secuencia", "certificado_meta",
          "expediente", "expediente_fase", "expediente_secuencia", "expediente_meta",
          "area", "fuente", "clasificador", "vw_certificacion", "vw_pim",
          "meta_institucional", "meta_institucional_siaf")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[4]").appName("erario-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", scratch + "/checkpoints"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.000001"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(left, right):
    """Multiset equality of two row lists, with a readable difference."""
    a, b = Counter(left), Counter(right)
    if a != b:
        only_left = list((a - b).elements())[:10]
        only_right = list((b - a).elements())[:10]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in first: {only_left}; only in second: {only_right}")
