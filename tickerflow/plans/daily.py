"""The daily run: ingest what has landed, publish it, and keep the dashboard's sentiment table.

A store folder holds everything that a run leaves behind::

    runs/<id>/messages   topic messages (topic, key, value)
    runs/<id>/ledger     keys of what was sent (topic, key)
    runs/<id>/daily      what the run adds to the dashboard table
    commits              one row per finished run, with the post search cursor

Readers look only at runs that ``commits`` lists.  That row is written last and
by one task, so messages, ledger, cursor and dashboard change together: a run
that stops anywhere before it has changed nothing, and the next one sends the
same messages again.  One run at a time may write to a store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.text import content_hash
from tickerflow.operators.dedup import exclude_seen
from tickerflow.operators.mentions import mentions
from tickerflow.operators.records import unify_records
from tickerflow.plans import forum, ingest
from tickerflow.plans.analytics import SCORED_MENTIONS_SQL
from tickerflow.plans.common import lexicon, ticker_dictionary
from tickerflow.session import new_work_dir, path_exists
from tickerflow.sinks import as_topic_messages, write_topic
from tickerflow.sources.tables import read_table

MESSAGES = "topic string, key binary, value binary"
LEDGER = "topic string, key string"
DAILY = (
    "topic string, symbol string, day date, mentions bigint, polarity double, "
    "positive bigint, neutral bigint, negative bigint"
)
COMMITS = "run string, cursor bigint"
#: Before any post, so that every followed post counts as live.
ALL_POSTS = "1970-01-01 00:00:00"


@dataclass
class Store:
    """The finished runs in a store folder."""

    spark: SparkSession
    path: str

    def __post_init__(self):
        self.path = self.path.rstrip("/")
        found = []
        if path_exists(self.spark, f"{self.path}/commits"):
            found = self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits").collect()
        self.runs = [r["run"] for r in found]
        self.cursor = max((r["cursor"] for r in found if r["cursor"] is not None), default=None)

    def read(self, part: str, schema: str) -> DataFrame:
        """One part of all finished runs."""
        if not self.runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/runs/{run}/{part}" for run in self.runs])

    def sent(self, topic: str) -> DataFrame:
        return self.read("ledger", LEDGER).where(F.col("topic") == topic).select("key")

    def commit(self, run: str, cursor: int | None) -> None:
        row = self.spark.range(1).select(F.lit(run).alias("run"), F.lit(cursor).cast("bigint").alias("cursor"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def _unsent(rows: DataFrame, key: Column, sent: DataFrame) -> DataFrame:
    return exclude_seen(rows.withColumn("_key", key), sent, ["_key"]).drop("_key")


def new_messages(spark: SparkSession, folder: str, store: Store) -> dict[str, tuple[DataFrame, list[Column]]]:
    """For each topic, the messages not sent by a finished run, and the keys to remember them by.

    Posts are remembered by the largest id alone, the search cursor.
    """
    seen = read_table(spark, folder, "seen_keys").select("key").unionByName(store.sent("news"))
    articles = ingest.select_new_articles(ingest.news_candidates(read_table(spark, folder, "news_responses")), seen)
    headline, link, post = F.to_json(F.array("source", "url")), F.col("link"), F.col("id")
    return {
        "news": (ingest.shape_articles(articles, spark, folder), [F.col("url"), content_hash("title", "text")]),
        "finance-news": (_unsent(ingest.headline_ingest(spark, folder), headline, store.sent("finance-news")), [headline]),
        "yahoo_news": (_unsent(ingest.ticker_news_ingest(spark, folder), link, store.sent("yahoo_news")), [link]),
        "tweets": (ingest.tweet_ingest(spark, folder, store.cursor), []),
        "reddit": (_unsent(forum.forum_ingest(spark, folder, ALL_POSTS), post, store.sent("reddit")), [post]),
    }


def daily_sentiment(messages: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, mentioned ticker and UTC day of distinct messages: mentions, summed polarity and label counts."""
    placed = messages.withColumns({"partition": F.lit(0), "offset": F.lit(0).cast("bigint")})
    scored = mentions(unify_records(placed, distinct=False), ticker_dictionary(spark, folder), lexicon(spark, folder))
    day = F.to_date("event_time").alias("day")
    return scored.where(F.col("event_time").isNotNull()).groupBy("topic", "symbol", day).agg(
        F.count("*").alias("mentions"),
        F.sum("polarity").alias("polarity"),
        *[F.count_if(F.col("sentiment") == s).alias(s) for s in ("positive", "neutral", "negative")],
    )


def run_daily(spark: SparkSession, folder: str, path: str, servers: str | None = None) -> None:
    """Ingest the landed tables in ``folder`` once and add the result to the store at ``path``.

    With ``servers`` the messages also go to Kafka, after the commit: a stop in
    between leaves them in the store, from where they can be sent again.
    """
    store, run = Store(spark, path), uuid.uuid4().hex
    here = f"{store.path}/runs/{run}"
    cursor = store.cursor
    for topic, (rows, keys) in new_messages(spark, folder, store).items():
        rows.write.parquet(f"{here}/rows/{topic}")
        rows = spark.read.schema(rows.schema).parquet(f"{here}/rows/{topic}")
        write_topic(as_topic_messages(rows, topic, rows.columns), f"{here}/messages")
        known = rows.select(F.explode(F.array(*keys) if keys else F.array().cast("array<string>")).alias("key"))
        known.select(F.lit(topic).alias("topic"), "key").write.mode("append").parquet(f"{here}/ledger")
        if topic == "tweets":
            cursor = ingest.next_cursor(rows, cursor)
    messages = spark.read.schema(MESSAGES).parquet(f"{here}/messages")
    daily_sentiment(messages, spark, folder).write.parquet(f"{here}/daily")
    store.commit(run, cursor)
    if servers:
        write_topic(messages, "", servers)


def dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The daily ticker sentiment table over all finished runs."""
    added = Store(spark, path).read("daily", DAILY)
    counts = [F.sum(c).alias(c) for c in ("positive", "neutral", "negative")]
    return added.groupBy("topic", "symbol", "day").agg(
        F.sum("mentions").alias("mentions"), (F.sum("polarity") / F.sum("mentions")).alias("avg_polarity"), *counts
    )


def landed_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard table after one daily run over the landed tables, into a new store."""
    path = new_work_dir(spark, "daily")
    run_daily(spark, folder, path)
    return dashboard(spark, path)


# The dashboard table in plain SQL (DuckDB, UTC), with the published messages as topic_messages.
DASHBOARD_SQL = SCORED_MENTIONS_SQL + """
SELECT topic, symbol, CAST(event_time AS DATE) AS day, count(*) AS mentions, avg(polarity) AS avg_polarity,
       count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM mentions WHERE event_time IS NOT NULL GROUP BY ALL
"""
