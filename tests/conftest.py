"""Shared fixtures: one local Spark session, the test tables and a DuckDB checker.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, time

import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "tickers", "lexicon", "news_responses", "headline_pages", "rss_documents", "tweet_responses",
    "forum_posts", "topic_messages", "entity_spans", "seen_keys",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tickerflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={work}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    """A DuckDB connection with every landed table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime.combine(v, time())
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Spark and DuckDB return the same multiset of rows over the same columns."""
    cols = spark_df.columns
    got = normalise([tuple(r) for r in spark_df.collect()])
    ref_df = con.execute(sql).df()[cols]
    want = normalise(ref_df.itertuples(index=False, name=None))
    if Counter(got) != Counter(want):
        only_got = list((Counter(got) - Counter(want)).elements())[:3]
        only_want = list((Counter(want) - Counter(got)).elements())[:3]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nonly Spark: {only_got}\nonly SQL: {only_want}"
        )
    return len(got)
