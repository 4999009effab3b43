"""An archive of topic messages, in files by topic and day, that outlives the topics.

An archive folder holds::

    files/part=.../topic=.../day=...  messages that one batch wrote, or one merge of earlier parts
    log                               one row per finished part, naming the parts that it replaces
    checkpoints/<stream>              progress of each stream that feeds the archive

Readers look only at parts that the log lists and no later part replaces.  The row is written last and by one task,
so a batch or merge that stops half way leaves files that nobody reads.  Replaced parts stay until somebody deletes
them, so that running readers keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.operators.records import RECORD_KEY
from tickerflow.plans.common import messages
from tickerflow.session import path_exists
from tickerflow.streaming.replay import Replay

ARCHIVE = "partition int, offset bigint, key binary, value binary, broker_time timestamp, part string, topic string, day date"
LOG = "part string, stream string, batch bigint, replaces array<string>"
COLUMNS = ["topic", "partition", "offset", "day", "key", "value", "broker_time"]
#: Consecutive offsets of a topic that share a merged file.
OFFSETS_PER_FILE = 1_000_000


class Archive:
    """The archive in a folder.  One merge at a time; streams may write meanwhile."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def log(self) -> list:
        """The finished parts: one row per batch and merge, not per message."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return []
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log").collect()

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Every archived message once, or those of some parts."""
        if parts is None:
            log = self.log()
            replaced = {old for row in log for old in row["replaces"]}
            parts = [row["part"] for row in log if row["part"] not in replaced]
        if not parts:
            return self.spark.createDataFrame([], ARCHIVE).select(COLUMNS)
        files = self.spark.read.schema(ARCHIVE).option("basePath", f"{self.path}/files")
        return files.parquet(*[f"{self.path}/files/part={p}" for p in parts]).select(COLUMNS)

    def add(self, rows: DataFrame, stream: str, batch: int | None, replaces: list[str]) -> None:
        """Write ``rows`` as a new part and make it readable instead of those it replaces."""
        part = uuid.uuid4().hex
        rows.write.partitionBy("topic", "day").parquet(f"{self.path}/files/part={part}")
        self.commit(part, stream, batch, replaces)

    def commit(self, part: str, stream: str, batch: int | None, replaces: list[str]) -> None:
        row = self.spark.createDataFrame([(part, stream, batch, replaces)], LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def add_batch(self, rows: DataFrame, stream: str, batch: int) -> None:
        """Archive the messages of a micro-batch that are not there yet; a batch done again changes nothing.

        Copies of a message share its broker time, so only the days of this batch are searched for them.
        """
        if any(row["stream"] == stream and row["batch"] == batch for row in self.log()):
            return
        dated = rows.withColumn("day", F.to_date("broker_time")).select(COLUMNS)
        days = [row["day"] for row in dated.select("day").distinct().collect()]
        known = self.read().where(F.col("day").isin(days)).select(RECORD_KEY)
        self.add(dated.dropDuplicates(RECORD_KEY).join(known, RECORD_KEY, "left_anti"), stream, batch, [])

    def merge(self) -> None:
        """Gather the small files of all batches since the last merge into few files per topic and day."""
        log = self.log()
        merged = {old for row in log for old in row["replaces"]}
        small = [row["part"] for row in log if row["batch"] is not None and row["part"] not in merged]
        if small:
            share = F.floor(F.col("offset") / OFFSETS_PER_FILE)
            self.add(self.read(small).repartition("topic", "day", share), "merge", None, small)

    def follow(self, source: DataFrame, stream: str) -> StreamingQuery:
        """Archive what the streaming ``source`` holds and stop; ``stream`` names its progress across restarts."""
        return (
            source.writeStream.foreachBatch(lambda rows, batch: self.add_batch(rows, stream, batch))
            .option("checkpointLocation", f"{self.path}/checkpoints/{stream}")
            .trigger(availableNow=True)
            .start()
        )


def archive_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of all topics once, archived by a stream that is restarted after each slice, then merged."""
    replay = Replay(spark, "archive", {"messages": (messages(spark, folder), "broker_time")})
    archive = Archive(spark, replay.path("archive"))
    replay.run([lambda r: archive.follow(r.stream("messages"), "topics")])
    archive.merge()
    return archive.read()


# The archive's rows in plain SQL (DuckDB, UTC).
ARCHIVE_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST(broker_time AS DATE) AS day, key, value, broker_time
FROM topic_messages
"""
