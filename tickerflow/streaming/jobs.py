"""Structured Streaming jobs over the message topics and landed polls.

Every job is a function of streaming DataFrames plus a sink; the ``run_*``
functions replay the landed tables through it (see ``replay``) and return
what the sinks hold afterwards, so a stream can be compared with its batch
counterpart.  Row-local work (parsing, tagging, scoring) is the same column
expressions the batch jobs use.

Stateful rules use Spark state where Spark's semantics match:
``dropDuplicates`` on the message key for redelivered messages,
``dropDuplicatesWithinWatermark`` for horizon dedup, windowed aggregation
with a watermark for sentiment windows.  Rules that need "the first row in
an order" across the whole stream run in ``foreachBatch`` against a ledger
of keys written by earlier batches, reading only batches with a smaller id
so that a replayed batch gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.sentiment import label_from_units, polarity, polarity_units, with_sentiment
from tickerflow.functions.tagging import TickerDictionary
from tickerflow.functions.text import clean_text, combine_text, scoring_text
from tickerflow.operators import mentions as M
from tickerflow.operators.dedup import first_per_key
from tickerflow.operators.records import article_view, decode_text, social_view, unify_records
from tickerflow.plans import ingest
from tickerflow.plans.common import lexicon, ticker_dictionary
from tickerflow.plans.forum import FOLLOWED_FORUMS, POST_FIELDS
from tickerflow.sinks import as_topic_messages
from tickerflow.sources import feeds
from tickerflow.sources.tables import read_table
from tickerflow.streaming.replay import Replay, committed_before, read_batches, write_batch

ENRICH_TOPICS = ("news", "finance-news", "reddit", "yahoo_news")
ENRICHED_FIELDS = ["source", "timestamp", "title", "text", "url", "detected_symbols"]
TS_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
RECORD_KEY = ["topic", "partition", "offset"]

# Record kept on the intermediate topic between unification and scoring.
CLEANED_RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, source string, event_time timestamp, doc string, scored string"
)
MENTION_SCHEMA = (
    "topic string, partition int, offset bigint, source string, event_time timestamp, symbol string, "
    "polarity double, sentiment string"
)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _file_sink(df: DataFrame, replay: Replay, name: str, fmt: str = "parquet"):
    return (
        df.writeStream.format(fmt)
        .option("path", replay.path("out", name))
        .option("checkpointLocation", replay.path("chk", name))
        .trigger(availableNow=True)
        .start()
    )


def _batch_sink(df: DataFrame, replay: Replay, name: str, handler, mode: str = "append"):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", replay.path("chk", name))
        .trigger(availableNow=True)
        .start()
    )


def _echo(df: DataFrame, batch_id: int, truncate: bool) -> None:
    print(f"-- batch {batch_id}")
    df.show(20, truncate=truncate)


# -- enrichment, projection, cleaning, labelling ---------------------------

def enrich(messages: DataFrame, tickers: TickerDictionary) -> DataFrame:
    """Article fields of enrichable messages tagged in substring mode; untagged rows dropped.

    Rows without tags are dropped by exploding an empty array.  Spark would push
    a filter on the tags below the projections that stage the text, and then parse
    the message again for every entry of the company list.
    """
    m = messages.where(F.col("topic").isin(*ENRICH_TOPICS))
    a = article_view(m)
    tagged = tickers.with_tags(a, combine_text("title", "text"), "__tags", "substring")
    found = F.filter(F.array("__tags"), lambda tags: F.size(tags) > 0)
    return tagged.select("source", "timestamp", "title", "text", "url", F.explode(found).alias("detected_symbols"))


def _read_enriched(spark: SparkSession, replay: Replay) -> DataFrame:
    schema = "source string, timestamp string, title string, text string, url string, detected_symbols array<string>"
    v = F.from_json(decode_text("value"), schema)
    return spark.read.parquet(replay.path("out", "news-enriched")).select(*[v[c].alias(c) for c in ENRICHED_FIELDS])


def run_stream_enrich(spark: SparkSession, folder: str, slices: int = 4) -> DataFrame:
    """Enrichment as a stream; rows published as JSON to the news-enriched topic."""
    tickers = ticker_dictionary(spark, folder)
    replay = Replay(spark, "stream-enrich", {"messages": (_messages(spark, folder), "broker_time")}, slices)

    def start(r: Replay):
        out = as_topic_messages(enrich(r.stream("messages"), tickers), "news-enriched", ENRICHED_FIELDS)
        return _file_sink(out, r, "news-enriched")

    replay.run([start])
    return _read_enriched(spark, replay)


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol enrichment run as a stream over the message table."""
    return run_stream_enrich(spark, folder, slices=4)


def stream_resume_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment stopped and restarted from its checkpoint after each of eight slices."""
    return run_stream_enrich(spark, folder, slices=8)


def stream_social(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """id, content and title of every record-topic message, printed per micro-batch."""
    replay = Replay(spark, "stream-social", {"messages": (_messages(spark, folder), "broker_time")}, 4)

    def handle(df: DataFrame, batch_id: int) -> None:
        if echo:
            _echo(df, batch_id, truncate=True)
        write_batch(df, replay.path("out", "social"), batch_id)

    def start(r: Replay):
        return _batch_sink(social_view(r.stream("messages").where(F.col("topic").isin(*ENRICH_TOPICS))), r,
                           "social", handle)

    replay.run([start])
    return read_batches(spark, replay.path("out", "social"), "id string, content string, title string").drop("batch_id")


def clean(messages: DataFrame) -> DataFrame:
    """Raw text messages with their cleaned text."""
    t = decode_text("value")
    return messages.where(F.col("topic") == "raw_texts").select(t.alias("text"), clean_text(t).alias("cleaned_text"))


def run_stream_clean(spark: SparkSession, folder: str, slices: int = 4) -> DataFrame:
    """Cleaning as a stream into a Parquet folder whose sink log keeps each row once."""
    replay = Replay(spark, "stream-clean", {"messages": (_messages(spark, folder), "broker_time")}, slices)
    replay.run([lambda r: _file_sink(clean(r.stream("messages")), r, "cleaned")])
    return spark.read.parquet(replay.path("out", "cleaned"))


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned raw text messages, written by a streaming query to Parquet."""
    return run_stream_clean(spark, folder, slices=4)


def stream_resume_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning stopped and restarted from its checkpoint after each of eight slices."""
    return run_stream_clean(spark, folder, slices=8)


def stream_sentiment(spark: SparkSession, folder: str, echo: bool = True) -> DataFrame:
    """Sentiment labels of cleaned text messages, printed untruncated per micro-batch."""
    lex = lexicon(spark, folder)
    replay = Replay(spark, "stream-sentiment", {"messages": (_messages(spark, folder), "broker_time")}, 4)

    def handle(df: DataFrame, batch_id: int) -> None:
        if echo:
            _echo(df, batch_id, truncate=False)
        write_batch(df, replay.path("out", "labelled"), batch_id)

    def start(r: Replay):
        m = r.stream("messages").where(F.col("topic") == "cleaned_texts")
        t = decode_text("value")
        rows = m.select(t.alias("cleaned_text"), label_from_units(polarity_units(t, lex)).alias("sentiment"))
        return _batch_sink(rows, r, "labelled", handle)

    replay.run([start])
    return read_batches(spark, replay.path("out", "labelled"), "cleaned_text string, sentiment string").drop("batch_id")


# -- the connected mention chain ---------------------------------------------

def cleaned_records(messages: DataFrame) -> DataFrame:
    """Unified records, one per message (redeliveries dropped), with the text
    to tag and the text to score (URLs and emoji removed).

    The keys of all messages stay in the query's checkpointed state: a
    watermark would bound them, but also drop what a lagging partition delivers late.
    """
    r = unify_records(messages, distinct=False).dropDuplicates(RECORD_KEY)
    doc = combine_text("title", "text")
    return r.select(*RECORD_KEY, "source", "event_time", doc.alias("doc"), scoring_text(doc).alias("scored"))


def score_mentions(records: DataFrame, tickers: TickerDictionary, lex) -> DataFrame:
    """One row per cleaned record and ticker it names in word mode, with polarity and label."""
    tagged = tickers.with_tags(records, F.col("doc"), "__m", "word")
    scored = with_sentiment(tagged, F.when(F.size("__m") > 0, F.col("scored")), lex)
    return scored.select(*RECORD_KEY, "source", "event_time", F.explode("__m").alias("symbol"), "polarity", "sentiment")


class MentionChain:
    """Messages → cleaned-record topic → scored mentions, each stage its own
    checkpointed query; later stages read the previous stage's output."""

    def __init__(self, spark: SparkSession, folder: str, name: str, slices: int = 4):
        self.spark = spark
        self.tickers = ticker_dictionary(spark, folder)
        self.lex = lexicon(spark, folder)
        self.replay = Replay(spark, name, {"messages": (_messages(spark, folder), "broker_time")}, slices)

    def start_clean(self, r: Replay):
        rec = cleaned_records(r.stream("messages"))
        fields = ["topic", "partition", "offset", "source", "event_time", "doc", "scored"]
        out = rec.select(F.lit("cleaned_records").alias("topic_name"), F.to_json(F.struct(*fields), TS_OPTIONS).alias("v"))
        out = out.select(F.col("topic_name").alias("topic"), F.lit(None).cast("binary").alias("key"),
                         F.encode("v", "UTF-8").alias("value"))
        return _file_sink(out, r, "cleaned_records")

    def records_stream(self) -> DataFrame:
        src = self.spark.readStream.schema("topic string, key binary, value binary").parquet(
            self.replay.path("out", "cleaned_records"))
        v = F.from_json(decode_text("value"), CLEANED_RECORD_SCHEMA, TS_OPTIONS)
        return src.select(v.alias("r")).select("r.*")

    def start_score(self, r: Replay):
        return _file_sink(score_mentions(self.records_stream(), self.tickers, self.lex), r, "mentions")

    def mentions_stream(self) -> DataFrame:
        return self.spark.readStream.schema(MENTION_SCHEMA).parquet(self.replay.path("out", "mentions"))

    def mentions(self) -> DataFrame:
        return self.spark.read.schema(MENTION_SCHEMA).parquet(self.replay.path("out", "mentions"))


def scored_mentions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Unify, clean, tag and score messages as a chain of two streaming queries."""
    chain = MentionChain(spark, folder, "scored-mentions")
    chain.replay.run([chain.start_clean, chain.start_score])
    return chain.mentions().select("topic", "partition", "offset", "event_time", "symbol", "polarity", "sentiment")


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest batch (update-mode results)."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__v"))
    return best.select(*keys, "__v.*")


def stream_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running mention counts per ticker and source (complete mode); the final snapshot."""
    chain = MentionChain(spark, folder, "stream-mention-counts")
    out = chain.replay.path("out", "counts")

    def start(r: Replay):
        counts = chain.mentions_stream().groupBy("symbol", "source").agg(F.count("*").alias("mentions"))
        return _batch_sink(counts, r, "counts", lambda df, b: write_batch(df, out, b), mode="complete")

    chain.replay.run([chain.start_clean, chain.start_score, start])
    snap = read_batches(spark, out, "symbol string, source string, mentions bigint")
    last = snap.agg(F.max("batch_id")).first()[0]
    return snap.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


SENTIMENT_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, mentions bigint, avg_polarity double, "
    "positive bigint, neutral bigint, negative bigint"
)


def windowed_sentiment(mentions: DataFrame, size: str, lateness: str) -> DataFrame:
    """Per event-time window and ticker: mentions and sentiment, with a watermark."""
    return M.sentiment_by_window(mentions.withWatermark("event_time", lateness), size)


def stream_sentiment_windows(spark: SparkSession, folder: str, size: str = "1 hour",
                             lateness: str = "1 hour") -> DataFrame:
    """Hourly sentiment per ticker; mentions later than the watermark may be dropped.

    Update mode emits changed windows each micro-batch; the sink keeps, per
    window and ticker, the row of the newest batch, and Spark drops a
    window's state once the watermark passes its end.
    """
    chain = MentionChain(spark, folder, "stream-sentiment-windows")
    out = chain.replay.path("out", "windows")

    def start(r: Replay):
        w = windowed_sentiment(chain.mentions_stream(), size, lateness)
        return _batch_sink(w, r, "windows", lambda df, b: write_batch(df, out, b), mode="update")

    chain.replay.run([chain.start_clean, chain.start_score, start])
    return _latest_per_key(read_batches(spark, out, SENTIMENT_WINDOW_SCHEMA), ["window_start", "symbol"]).select(
        "window_start", "window_end", "symbol", "mentions", "avg_polarity", "positive", "neutral", "negative")


def stream_trending_symbols(spark: SparkSession, folder: str, k: int = 10, lateness: str = "3 days") -> DataFrame:
    """Daily top-k tickers, each day ranked once its window has closed.

    Daily counts are kept by a watermarked aggregation in update mode.
    After each micro-batch, days whose end lies ``lateness`` before the
    newest counted day are final and get ranked; days still open when the
    input ends are ranked then.
    """
    chain = MentionChain(spark, folder, "stream-trending")
    counts_dir = chain.replay.path("out", "day_counts")
    ranks_dir = chain.replay.path("out", "ranks")
    counts_schema = "window_start timestamp, window_end timestamp, symbol string, records bigint"
    ranks_schema = "window_start timestamp, rank int, symbol string, records bigint"
    lateness_us = F.expr(f"INTERVAL {lateness}")

    def rank_closed(final: bool, batch_id: int) -> None:
        counts = _latest_per_key(read_batches(spark, counts_dir, counts_schema).where(F.col("batch_id") <= batch_id),
                                 ["window_start", "symbol"])
        done = committed_before(spark, ranks_dir, batch_id, ranks_schema).select("window_start").distinct()
        todo = counts.join(done, "window_start", "left_anti")
        if not final:
            horizon = counts.agg(F.max("window_end")).first()[0]
            todo = todo.where(F.col("window_end") <= F.lit(horizon) - lateness_us)
        write_batch(M.top_k_per_window(todo, "symbol", k), ranks_dir, batch_id)

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, counts_dir, batch_id)
        rank_closed(False, batch_id)

    def start(r: Replay):
        m = chain.mentions_stream().where(F.col("event_time").isNotNull())
        # One record counts once per ticker, so mentions are the records.
        c = m.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 day").alias("w"), "symbol").agg(
            F.count("*").alias("records"))
        c = c.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", "records")
        return _batch_sink(c, r, "day_counts", handle, mode="update")

    chain.replay.run([chain.start_clean, chain.start_score, start])
    last = read_batches(spark, counts_dir, counts_schema).agg(F.max("batch_id")).first()[0]
    rank_closed(True, int(last) + 1)
    return read_batches(spark, ranks_dir, ranks_schema).drop("batch_id")


# -- URL dedup ----------------------------------------------------------------

def _news_urls(messages: DataFrame) -> DataFrame:
    a = F.from_json(decode_text("value"), "url string, title string")
    m = messages.where(F.col("topic") == "news").select(
        "topic", "partition", "offset", "broker_time", a["url"].alias("url"), a["title"].alias("title"))
    return m.where(F.col("url").isNotNull() & (F.col("url") != ""))


def stream_dedup_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The first news message per URL over the whole stream.

    Each micro-batch keeps its earliest message per URL and drops URLs
    already passed on by earlier batches (the ledger is the output itself),
    so state never expires and a restart re-emits nothing.
    """
    replay = Replay(spark, "stream-dedup-urls", {"messages": (_messages(spark, folder), "broker_time")}, 4)
    out = replay.path("out", "first_urls")
    schema = "url string, topic string, partition int, offset bigint, title string"

    def handle(df: DataFrame, batch_id: int) -> None:
        first = first_per_key(df.withColumn("seq", F.struct("broker_time", "partition", "offset")), ["url"], "seq")
        seen = committed_before(spark, out, batch_id, schema).select("url")
        write_batch(first.join(seen, "url", "left_anti").select("url", "topic", "partition", "offset", "title"),
                    out, batch_id)

    replay.run([lambda r: _batch_sink(_news_urls(r.stream("messages")), r, "first_urls", handle)])
    return read_batches(spark, out, schema).drop("batch_id")


def stream_dedup_horizon(spark: SparkSession, folder: str, horizon: str = "1 hour") -> DataFrame:
    """News messages with repeats of a URL within ``horizon`` of broker time dropped.

    ``dropDuplicatesWithinWatermark`` keeps a URL's state only until the
    watermark passes the horizon, so state stays bounded.
    """
    replay = Replay(spark, "stream-dedup-horizon", {"messages": (_messages(spark, folder), "broker_time")}, 4)

    def start(r: Replay):
        m = _news_urls(r.stream("messages")).withWatermark("broker_time", horizon)
        d = m.dropDuplicatesWithinWatermark(["url"]).select("url", "partition", "offset", "broker_time")
        return _file_sink(d, r, "dedup")

    replay.run([start])
    return spark.read.parquet(replay.path("out", "dedup"))


# -- forum streams -------------------------------------------------------------

def stream_forum_live(spark: SparkSession, folder: str) -> DataFrame:
    """Followed forum posts tagged with exact ticker tokens, once per post.

    A post is judged on its earliest landing; the ledger of judged post ids
    is written by each batch, and later landings of a judged post are
    skipped.  Tagged posts are published to the reddit topic.
    """
    tickers = ticker_dictionary(spark, folder)
    replay = Replay(spark, "stream-forum-live", {"posts": (read_table(spark, folder, "forum_posts"), "landed_at")}, 4)
    seen_dir, out = replay.path("out", "judged"), replay.path("out", "reddit")

    def handle(df: DataFrame, batch_id: int) -> None:
        first = first_per_key(df.withColumn("seq", F.struct("landed_at")), ["post_id"], "seq")
        fresh = first.join(committed_before(spark, seen_dir, batch_id, "post_id string").select("post_id"),
                           "post_id", "left_anti").cache()
        write_batch(fresh.select("post_id"), seen_dir, batch_id)
        tagged = fresh.withColumn("symbols", tickers.tag_exact_token(F.concat_ws(" ", "title", "selftext")))
        tagged = tagged.where(F.size("symbols") > 0).select(
            F.col("post_id").alias("id"), "subreddit", F.col("created_utc").alias("created"), "symbols")
        write_batch(as_topic_messages(tagged, "reddit", ["id", "subreddit", "created", "symbols"]), out, batch_id)
        fresh.unpersist()

    def start(r: Replay):
        return _batch_sink(r.stream("posts").where(F.col("subreddit").isin(*FOLLOWED_FORUMS)), r, "forum-live", handle)

    replay.run([start])
    v = F.from_json(decode_text("value"), "id string, subreddit string, created double, symbols array<string>")
    return read_batches(spark, out).select(v.alias("r")).select("r.*")


def _newest_versions(versions: DataFrame) -> DataFrame:
    """Per post_id the state written by the latest batch (one aggregation)."""
    v = versions.groupBy("post_id").agg(
        F.max_by(F.struct("cur", "landed", "texts"), F.col("batch_id")).alias("v"))
    return v.select("post_id", "v.cur", "v.landed", "v.texts")


def stream_upsert_forum_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Forum landings merged batch by batch into the current post table.

    The table keeps, per post_id, the fields of its newest landing, the set
    of landing times and the set of body hashes, so merging is exact when
    identical landings fall into different batches and a replayed batch
    changes nothing.  The table is merged on read: each batch writes the new
    state of only the posts it touched, and the current table is the state
    from the latest batch per post_id.
    """
    replay = Replay(spark, "stream-upsert-forum", {"posts": (read_table(spark, folder, "forum_posts"), "landed_at")}, 4)
    table = replay.path("out", "posts")
    fields = ", ".join(f"{c} {t}" for c, t in zip(POST_FIELDS, ["string", "string", "string", "string", "double"]))
    schema = f"post_id string, cur struct<last:timestamp, {fields}>, landed array<timestamp>, texts array<string>"

    def handle(df: DataFrame, batch_id: int) -> None:
        new = df.groupBy("post_id").agg(
            F.max_by(F.struct(F.col("landed_at").alias("last"), *POST_FIELDS), F.col("landed_at")).alias("cur"),
            F.collect_set("landed_at").alias("landed"),
            F.collect_set(F.md5("selftext")).alias("texts"),
        )
        prev = committed_before(spark, table, batch_id, schema)
        old = _newest_versions(prev.join(new.select("post_id"), "post_id", "left_semi"))
        j = new.alias("n").join(old.alias("o"), "post_id", "left")
        merged = j.select(
            "post_id",
            F.when(F.col("o.cur").isNull(), F.col("n.cur"))
            .when(F.col("n.cur.last") >= F.col("o.cur.last"), F.col("n.cur")).otherwise(F.col("o.cur")).alias("cur"),
            F.array_union(F.coalesce("o.landed", F.array()), F.col("n.landed")).alias("landed"),
            F.array_union(F.coalesce("o.texts", F.array()), F.col("n.texts")).alias("texts"),
        )
        write_batch(merged, table, batch_id)

    replay.run([lambda r: _batch_sink(r.stream("posts"), r, "upsert-forum", handle)])
    t = _newest_versions(read_batches(spark, table, schema))
    return t.select(
        "post_id", *[F.col(f"cur.{c}").alias(c) for c in POST_FIELDS],
        F.array_min("landed").alias("first_landed"), F.array_max("landed").alias("last_landed"),
        F.size("landed").cast("bigint").alias("landings"), (F.size("texts") >= 2).alias("edited"),
    )


# -- feed ingestion streams ------------------------------------------------------

def stream_headline_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Headline ingestion over page and feed streams, each (source, url) sent once.

    The sent keys are the output itself; a batch reads keys of earlier
    batches only.  Rows are published to the finance-news topic keyed by
    their source.
    """
    tickers = ticker_dictionary(spark, folder)
    pages = read_table(spark, folder, "headline_pages")
    docs = read_table(spark, folder, "rss_documents").where(F.col("source").isin(*ingest.HEADLINE_RSS_SOURCES))
    replay = Replay(spark, "stream-headlines", {"pages": (pages, "fetched_at"), "docs": (docs, "fetched_at")}, 4)
    out = replay.path("out", "finance-news")
    fields = ["source", "title", "text", "symbols", "url", "timestamp"]
    schema = "source string, title string, text string, symbols array<string>, url string, timestamp timestamp"

    def handle(df: DataFrame, batch_id: int) -> None:
        first = first_per_key(df.withColumn("seq", F.struct("fetched_at", "poll_id", "position")), ["source", "url"], "seq")
        sent = committed_before(spark, out, batch_id, "topic string, key binary, value binary")
        v = F.from_json(decode_text("value"), schema)
        sent_keys = sent.select(v["source"].alias("source"), v["url"].alias("url"))
        rows = first.join(sent_keys, ["source", "url"], "left_anti").select(
            "source", "title", F.col("title").alias("text"), "symbols", "url", F.col("fetched_at").alias("timestamp"))
        write_batch(as_topic_messages(rows, "finance-news", fields, key="source"), out, batch_id)

    def start(r: Replay):
        items = ingest.headline_items(r.stream("pages"), r.stream("docs"))
        items = items.withColumn("symbols", tickers.tag_caps_token(F.col("title"))).where(F.size("symbols") > 0)
        return _batch_sink(items, r, "headlines", handle)

    replay.run([start])
    v = F.from_json(decode_text("value"), schema, TS_OPTIONS)
    return read_batches(spark, out, "topic string, key binary, value binary").select(v.alias("r")).select("r.*")


def stream_ticker_news_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker feed ingestion as a stream, each link sent once across restarts."""
    tickers = ticker_dictionary(spark, folder)
    lex = lexicon(spark, folder)
    docs = read_table(spark, folder, "rss_documents").where(F.col("source") == ingest.TICKER_FEED_SOURCE)
    replay = Replay(spark, "stream-ticker-news", {"docs": (docs, "fetched_at")}, 4)
    out = replay.path("out", "yahoo_news")
    schema = "symbol string, title string, link string, publisher string, pubDate string, sentiment double"

    def handle(df: DataFrame, batch_id: int) -> None:
        first = first_per_key(df, ["link"], "seq")
        sent = committed_before(spark, out, batch_id, schema).select("link")
        rows = first.join(sent, "link", "left_anti").select(
            "symbol", "title", "link", "publisher", F.col("pub_date_text").alias("pubDate"),
            polarity(F.col("title"), lex).alias("sentiment"))
        write_batch(rows, out, batch_id)

    def start(r: Replay):
        items = feeds.rss_items(r.stream("docs"))
        items = items.withColumn("row_no", F.try_element_at(tickers.first_row_map(), F.col("symbol")))
        items = items.where(F.col("row_no").isNotNull() & F.col("link").isNotNull() & (F.col("link") != ""))
        items = items.withColumn("seq", F.struct("fetched_at", "row_no", "poll_id", "position"))
        return _batch_sink(items, r, "ticker-news", handle)

    replay.run([start])
    return read_batches(spark, out, schema).drop("batch_id")


def earlier_polls_top(per_poll: DataFrame) -> DataFrame:
    """Add ``before``: the largest ``top`` of all polls earlier in (fetched_at, poll_id) order.

    A running maximum in two levels, so no task holds every poll: within
    each UTC hour of fetched_at by a window partitioned by hour, and across
    hours by a window over one aggregate row per hour.
    """
    hour = F.date_trunc("hour", "fetched_at")
    polls = per_poll.withColumn("__hour", hour)
    within = Window.partitionBy("__hour").orderBy("fetched_at", "poll_id").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumn("__within", F.max("top").over(within))
    hours = polls.groupBy("__hour").agg(F.max("top").alias("__hour_top"))
    across = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("__hour", F.max("__hour_top").over(across).alias("__earlier_hours"))
    return polls.join(hours, "__hour").select(
        *per_poll.columns, F.greatest("__within", "__earlier_hours").alias("before")
    )


def tweet_cursor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Post polls taken one after another, each sending posts above the saved id cursor.

    Within a micro-batch the cursor before each poll is the saved cursor
    raised by the largest id of the batch's earlier polls (a running
    maximum over the batch's polls); after the batch the new cursor is
    saved, so a restart resumes from it.
    """
    responses = read_table(spark, folder, "tweet_responses")
    replay = Replay(spark, "tweet-cursor", {"polls": (responses, "fetched_at")}, 4)
    out, cursor_dir = replay.path("out", "tweets"), replay.path("out", "cursor")

    def handle(df: DataFrame, batch_id: int) -> None:
        saved = committed_before(spark, cursor_dir, batch_id, "cursor bigint").agg(F.max("cursor")).first()[0]
        posts = feeds.tweet_posts(df).where(F.col("id").isNotNull())
        posts = first_per_key(posts.withColumn("seq", F.col("position")), ["poll_id", "id"], "seq")
        per_poll = earlier_polls_top(posts.groupBy("poll_id", "fetched_at").agg(F.max("id").alias("top")))
        bound = F.greatest(F.col("before"), F.lit(saved).cast("bigint"))
        emitted = posts.join(per_poll.select("poll_id", "before"), "poll_id").where(
            bound.isNull() | (F.col("id") > bound))
        rows = ingest.shape_posts(emitted).cache()
        write_batch(rows, out, batch_id)
        top = rows.agg(F.max("id")).first()[0]
        new_cursor = saved if top is None else max(top, saved or top)
        spark.createDataFrame([(new_cursor,)], "cursor bigint").write.mode("overwrite").parquet(
            f"{cursor_dir}/batch_id={batch_id}")
        rows.unpersist()

    replay.run([lambda r: _batch_sink(r.stream("polls"), r, "tweet-cursor", handle)])
    schema = "source string, id bigint, author_id bigint, text string, keywords array<string>, created_at string"
    return read_batches(spark, out, schema).drop("batch_id")


NEWS_KEPT_SCHEMA = (
    "poll_id bigint, position int, source_name string, published_text string, title string, "
    "description string, url string, hash string"
)


def incremental_news_ingest(spark: SparkSession, folder: str, slices: int = 4) -> DataFrame:
    """News ingestion over polls arriving in successive micro-batches.

    Each batch applies the news ingestion rule to its polls against the
    ledger left by earlier batches: the landed seen keys plus the URLs and
    content hashes of every article kept so far.  The kept articles are the
    ledger update, so output and ledger are one write per batch; a batch
    replayed after a failure overwrites its own folder and reads only
    batches with smaller ids, so it makes the same choice again.
    """
    seen = read_table(spark, folder, "seen_keys").select("key")
    responses = read_table(spark, folder, "news_responses")
    replay = Replay(spark, "incremental-news", {"polls": (responses, "fetched_at")}, slices)
    out = replay.path("out", "kept")

    def handle(df: DataFrame, batch_id: int) -> None:
        prior = committed_before(spark, out, batch_id, NEWS_KEPT_SCHEMA)
        ledger = seen.unionByName(prior.select(F.col("url").alias("key"))).unionByName(
            prior.select(F.col("hash").alias("key")))
        kept = ingest.select_new_articles(ingest.news_candidates(df), ledger)
        write_batch(kept.select(*[c.split(" ")[0] for c in NEWS_KEPT_SCHEMA.split(", ")]), out, batch_id)

    replay.run([lambda r: _batch_sink(r.stream("polls"), r, "news-polls", handle)])
    return ingest.shape_articles(read_batches(spark, out, NEWS_KEPT_SCHEMA), spark, folder)
