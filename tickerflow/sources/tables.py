"""Landed tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import ensure_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; filters and projections reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
