"""The daily run: reruns and stops between two writes neither double nor lose anything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, normalise
from tickerflow.functions.times import parse_event_time
from tickerflow.operators.records import is_json_object, unify_records
from tickerflow.plans import daily, forum, ingest
from tickerflow.sources.tables import read_table


def rows(df):
    return normalise(df.collect())


def test_stop_and_rerun(spark, sf_small, tmp_path, monkeypatch):
    store = str(tmp_path / "store")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(daily.Store, "commit", stop)
        with pytest.raises(InterruptedError):
            daily.run_daily(spark, sf_small, store)
    assert daily.dashboard(spark, store).count() == 0
    daily.run_daily(spark, sf_small, store)
    once, state = rows(daily.dashboard(spark, store)), daily.Store(spark, store)
    sent = state.read("messages", daily.MESSAGES).groupBy("topic").count()
    assert {r["topic"]: r["count"] for r in sent.collect()} == {
        "news": ingest.news_ingest(spark, sf_small).count(),
        "finance-news": ingest.headline_ingest(spark, sf_small).count(),
        "yahoo_news": ingest.ticker_news_ingest(spark, sf_small).count(),
        "tweets": ingest.tweet_ingest(spark, sf_small).count(),
        "reddit": forum.forum_ingest(spark, sf_small, daily.ALL_POSTS).count(),
    }
    messages = state.read("messages", daily.MESSAGES).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value"
    )
    messages.write.parquet(str(tmp_path / "topic_messages"))
    con = duck(sf_small)
    con.execute(f"CREATE OR REPLACE VIEW topic_messages AS SELECT * FROM read_parquet('{tmp_path}/topic_messages/*.parquet')")
    assert_same_rows(daily.dashboard(spark, store), con, daily.DASHBOARD_SQL)
    daily.run_daily(spark, sf_small, store)
    again = daily.Store(spark, store)
    assert len(again.runs) == 2 and again.cursor == state.cursor
    assert again.read("messages", daily.MESSAGES).count() == messages.count()
    assert rows(daily.dashboard(spark, store)) == once


def test_only_one_whole_json_object_passes(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,"x"]}}\n', "{}", '{"a":"é ] } x"}']
    bad = ['{"a":1} x', '{"a":1}{"b":2}', "{'a':1}", '{"a":"\t"}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":', "[1]", "1", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_long_fractions_are_cut(spark):
    got = spark.range(1).select(parse_event_time(F.lit("2026-03-02T01:02:03.1234567Z")).cast("string")).first()[0]
    assert got == "2026-03-02 01:02:03.123456"


def test_time_filter_parses_no_message_again(spark, sf_small):
    def parsed_in_filters(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        return sum(line.count("from_json") for line in plan if line.lstrip(" :+-").startswith("Filter"))

    records = unify_records(read_table(spark, sf_small, "topic_messages"), distinct=False)
    assert parsed_in_filters(records.where(F.col("event_time").isNotNull())) == parsed_in_filters(records)
