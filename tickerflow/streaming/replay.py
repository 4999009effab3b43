"""Replaying landed tables as streams, and idempotent micro-batch sinks.

A landed table is cut into consecutive slices by a time column and the
slices are appended, oldest first, to a file-source folder.  After each
slice the streaming query is started with an ``availableNow`` trigger and
runs until it has consumed what is there, so every slice is also a stop and
a restart from the same checkpoint.  Slice bounds come from approximate
quantiles computed by Spark; rows with equal times always share a slice.

Idempotent sinks write each micro-batch under its own ``batch_id=N``
folder, replacing only that folder when a batch is replayed after a
failure, so readers see every batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.session import new_work_dir


def slice_bounds(df: DataFrame, time_col: str, slices: int) -> list[int]:
    """Interior slice bounds (epoch microseconds) splitting ``df`` into ``slices`` parts."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    q = df.select(F.unix_micros(F.col(time_col).cast("timestamp")).alias("t")).approxQuantile("t", probs, 0.001)
    return sorted({int(v) for v in q})


def slice_of(df: DataFrame, time_col: str, bounds: list[int], i: int) -> DataFrame:
    """Rows of slice ``i`` for the given bounds: [bounds[i-1], bounds[i])."""
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    cond = F.lit(True)
    if i > 0:
        cond = cond & (t >= F.lit(bounds[i - 1]))
    if i < len(bounds):
        cond = cond & (t < F.lit(bounds[i]))
    return df.where(cond)


class Replay:
    """Landed tables fed to streaming queries slice by slice.

    ``sources`` maps a name to ``(table, time column)``.  All sources share
    the bounds of the first one, so a slice holds the same time span of each.
    """

    def __init__(self, spark: SparkSession, name: str, sources: dict[str, tuple[DataFrame, str]], slices: int = 4):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.sources = sources
        first_df, first_col = next(iter(sources.values()))
        self.bounds = slice_bounds(first_df, first_col, slices)
        self.slices = len(self.bounds) + 1

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def stream(self, name: str) -> DataFrame:
        """The source ``name`` as a streaming DataFrame over its staging folder."""
        df, _ = self.sources[name]
        return self.spark.readStream.schema(df.schema).parquet(self.path("in", name))

    def stage(self, i: int) -> None:
        """Append slice ``i`` of each source to its staging folder.

        A landed file often holds one stretch of time, so a slice may come from a single
        file.  Its rows are dealt over as many files as there are cores: a stream reads a
        small file in one task, and would leave the other cores idle.
        """
        cores = self.spark.sparkContext.defaultParallelism
        for name, (df, col) in self.sources.items():
            slice_of(df, col, self.bounds, i).repartition(cores).write.mode("append").parquet(self.path("in", name))

    def run(self, starts: list[Callable[["Replay"], StreamingQuery]],
            after_slice: Callable[[int], None] | None = None) -> None:
        """Stage each slice, then run every query (in order) until it has caught up."""
        for i in range(self.slices):
            self.stage(i)
            for start in starts:
                q = start(self)
                q.awaitTermination()
                if q.exception() is not None:
                    raise RuntimeError(str(q.exception()))
            if after_slice is not None:
                after_slice(i)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch under ``folder/batch_id=N``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All batches written by ``write_batch``, with their ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(folder)


def committed_before(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when there are none yet)."""
    try:
        df = read_batches(spark, folder, schema)
    except Exception:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return df.where(F.col("batch_id") < batch_id)
