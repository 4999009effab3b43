"""Streaming jobs, replayed slice by slice with a restart after each slice,
end with the same rows as their batch counterparts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise
from tickerflow.operators.records import unify_records
from tickerflow.plans import ingest
from tickerflow.plans.common import ticker_dictionary
from tickerflow.sources.tables import read_table
from tickerflow.streaming import jobs
from tickerflow.streaming.replay import Replay


def rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def test_incremental_ingest_any_batch_split(spark, sf_small):
    want = rows(ingest.news_ingest(spark, sf_small), ingest.NEWS_COLUMNS)
    for slices in (1, 3):
        got = jobs.incremental_news_ingest(spark, sf_small, slices=slices)
        assert rows(got, ingest.NEWS_COLUMNS) == want
        assert got.groupBy("url").count().where(F.col("count") > 1).isEmpty()


def test_messages_of_a_lagging_partition_pass_once(spark, sf_small, tmp_path):
    messages = read_table(spark, sf_small, "topic_messages").where("topic = 'news'")
    middle = messages.agg(F.percentile_approx("broker_time", 0.5)).first()[0]
    new, old = messages.where(F.col("broker_time") > middle), messages.where(F.col("broker_time") <= middle)
    folder = str(tmp_path / "messages")
    for part in (new, old.union(new)):
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(messages.schema).parquet(folder)
        query = (
            jobs.cleaned_records(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
            .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    want = unify_records(messages, distinct=False).select(*jobs.RECORD_KEY).distinct()
    assert rows(spark.read.parquet(str(tmp_path / "out")), jobs.RECORD_KEY) == rows(want, jobs.RECORD_KEY)


def test_enrichment_parses_no_message_to_drop_untagged_rows(spark, sf_small):
    messages = read_table(spark, sf_small, "topic_messages")
    enriched = jobs.enrich(messages, ticker_dictionary(spark, sf_small))
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters
    assert not [line for line in filters if "from_json" in line]
    assert enriched.where(F.size("detected_symbols") == 0).isEmpty()


def test_slice_of_one_file_is_staged_for_every_core(spark, sf_small):
    messages = read_table(spark, sf_small, "topic_messages").coalesce(1)
    replay = Replay(spark, "one-file", {"messages": (messages, "broker_time")}, slices=1)
    replay.stage(0)
    staged = spark.read.parquet(replay.path("in", "messages"))
    assert len(staged.inputFiles()) == spark.sparkContext.defaultParallelism > 1
    assert staged.count() == messages.count()
