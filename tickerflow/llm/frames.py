"""Cutting lineage, and choosing joins by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import new_work_dir

#: Rows of at most a few dozen bytes that one executor can surely hold: about 50 MB.
BROADCAST_ROWS = 500_000
#: Rows handed to a Python worker at once; texts can be long.
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later jobs start from the files, so neither a lost executor nor a second
    use computes it again.
    """
    return stored_at(df, new_work_dir(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, which must not exist yet, and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def removed(spark: SparkSession, path: str) -> None:
    """Remove what this run wrote to ``path`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def hinted(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast only if it has at most ``rows`` of them.

    Beyond that the join shuffles, and adaptive execution splits hot keys.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def modest_batches(df: DataFrame, rows: int = 1000) -> None:
    """Keep what a Python worker receives at once in proportion to long texts."""
    conf = df.sparkSession.conf
    if int(conf.get(ARROW_ROWS)) > rows:
        conf.set(ARROW_ROWS, str(rows))
