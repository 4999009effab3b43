"""Ingestion jobs: landed polls to new, tagged messages.

Each job reads landed poll tables, keeps what a producer would send and
returns it as a DataFrame; ``tickerflow.sinks`` publishes such frames as
topic messages.  Order-sensitive rules ("the first item per URL") use an
explicit order struct, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.sentiment import polarity, with_sentiment
from tickerflow.functions.tagging import tag_keywords
from tickerflow.functions.text import combine_text, content_hash
from tickerflow.functions.times import render_utc_seconds
from tickerflow.operators.dedup import exclude_seen, first_per_key, greedy_two_key_dedup
from tickerflow.operators.records import is_json_object
from tickerflow.plans.common import lexicon, ticker_dictionary
from tickerflow.sources import feeds
from tickerflow.sources.tables import read_table

# News search parameters.
NEWS_QUERY = "finance"
NEWS_LANGUAGE = "en"

# Headline feeds read from RSS documents, besides the board pages.
HEADLINE_RSS_SOURCES = ("MarketWatch", "Benzinga")
HEADLINE_BOARD_SOURCE = "Finviz"

# Per-ticker feed source.
TICKER_FEED_SOURCE = "yahoo"

# Post search keywords, in the order and spelling they are reported.
SEARCH_KEYWORDS = ("stocks", "investing", "wallstreetbets", "finance", "AAPL", "TSLA", "GOOG")

NEWS_COLUMNS = ["source", "timestamp", "title", "text", "symbols", "url"]


# -- news ------------------------------------------------------------------

def news_candidates(responses: DataFrame) -> DataFrame:
    """Articles of matching, readable polls with a URL, in arrival order.

    Adds ``seq`` = (fetched_at, poll_id, position), NULL title and
    description as '', and ``hash`` of title then description.
    """
    polls = responses.where((F.col("query") == NEWS_QUERY) & (F.col("language") == NEWS_LANGUAGE))
    a = feeds.news_articles(polls)
    a = a.withColumn("title", F.coalesce("title", F.lit(""))).withColumn(
        "description", F.coalesce("description", F.lit(""))
    )
    a = a.where(F.col("url").isNotNull() & (F.col("url") != ""))
    return a.withColumn("hash", content_hash("title", "description")).withColumn(
        "seq", F.struct("fetched_at", "poll_id", "position")
    )


def select_new_articles(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidates kept by the two-key rule after removing ledger keys."""
    fresh = exclude_seen(candidates, seen, ["url", "hash"])
    kept = greedy_two_key_dedup(fresh, "seq", "url", "hash", ["poll_id", "position"])
    return candidates.join(kept, ["poll_id", "position"], "left_semi")


def shape_articles(kept: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Article messages: source name, publication text, title, text, symbols, url."""
    tickers = ticker_dictionary(spark, folder)
    tagged = tickers.with_tags(kept, combine_text("title", "description"), "symbols", "company")
    return tagged.select(
        F.col("source_name").alias("source"),
        F.col("published_text").alias("timestamp"),
        "title",
        F.col("description").alias("text"),
        "symbols",
        "url",
    )


def news_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """New article messages from all landed news polls.

    Skips failed or unreadable replies and articles without URL; drops an
    article whose URL or content hash is in the seen-key ledger or belongs
    to an earlier kept article; tags symbols by ticker, company or alias.
    """
    cand = news_candidates(read_table(spark, folder, "news_responses"))
    kept = select_new_articles(cand, read_table(spark, folder, "seen_keys"))
    return shape_articles(kept, spark, folder)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per matching readable news poll: articles fetched and messages newly sent."""
    responses = read_table(spark, folder, "news_responses")
    polls = responses.where(
        (F.col("status") == 200)
        & (F.col("query") == NEWS_QUERY)
        & (F.col("language") == NEWS_LANGUAGE)
        & is_json_object(F.col("body"))
    ).select(
        "source", "poll_id",
        F.coalesce(F.size(F.from_json("body", feeds.NEWS_BODY_SCHEMA)["articles"]), F.lit(-1)).alias("n"),
    )
    polls = polls.select("source", "poll_id", F.when(F.col("n") < 0, 0).otherwise(F.col("n")).cast("bigint").alias("fetched"))
    kept = select_new_articles(news_candidates(responses), read_table(spark, folder, "seen_keys"))
    new = kept.groupBy("poll_id").agg(F.count("*").alias("new"))
    return polls.join(new, "poll_id", "left").select(
        "source", "poll_id", "fetched", F.coalesce("new", F.lit(0)).cast("bigint").alias("new")
    )


# -- headlines ---------------------------------------------------------------

def headline_items(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Board anchors with an href and general-feed RSS items, in one schema.

    Columns: source, poll_id, fetched_at, position, title, url.
    """
    board = feeds.html_anchors(pages).where(F.col("url").isNotNull()).select(
        F.lit(HEADLINE_BOARD_SOURCE).alias("source"), "poll_id", "fetched_at", "position", "title", "url"
    )
    rss = feeds.rss_items(documents.where(F.col("source").isin(*HEADLINE_RSS_SOURCES))).select(
        "source", "poll_id", "fetched_at", "position",
        F.coalesce("title", F.lit("")).alias("title"), F.coalesce("link", F.lit("")).alias("url"),
    )
    return board.unionByName(rss)


def tagged_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline items with at least one capitals ticker in the title."""
    tickers = ticker_dictionary(spark, folder)
    items = headline_items(read_table(spark, folder, "headline_pages"), read_table(spark, folder, "rss_documents"))
    items = items.withColumn("symbols", tickers.tag_caps_token(F.col("title")))
    return items.where(F.size("symbols") > 0).withColumn("seq", F.struct("fetched_at", "poll_id", "position"))


def headline_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged headline messages, the first per (source, url) in arrival order."""
    first = first_per_key(tagged_headlines(spark, folder), ["source", "url"], "seq")
    return first.select(
        "source", "title", F.col("title").alias("text"), "symbols", "url", F.col("fetched_at").alias("timestamp")
    )


def headline_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per successful headline poll: tagged items fetched and rows newly sent."""
    tagged = tagged_headlines(spark, folder)
    first = first_per_key(tagged, ["source", "url"], "seq")
    fetched = tagged.groupBy("source", "poll_id").agg(F.count("*").alias("fetched"))
    new = first.groupBy("source", "poll_id").agg(F.count("*").alias("new"))
    pages = read_table(spark, folder, "headline_pages").where(F.col("status") == 200).select(
        F.lit(HEADLINE_BOARD_SOURCE).alias("source"), "poll_id"
    )
    docs = read_table(spark, folder, "rss_documents").where(
        (F.col("status") == 200) & F.col("source").isin(*HEADLINE_RSS_SOURCES)
    ).select("source", "poll_id")
    polls = pages.unionByName(docs)
    return (
        polls.join(fetched, ["source", "poll_id"], "left")
        .join(new, ["source", "poll_id"], "left")
        .select(
            "source", "poll_id",
            F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
            F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
        )
    )


def headline_sentiment_by_source_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per headline source and UTC day: sent headlines and their title sentiment."""
    rows = with_sentiment(headline_ingest(spark, folder), F.col("title"), lexicon(spark, folder))
    return rows.groupBy("source", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("headlines"),
        F.avg("polarity").alias("avg_polarity"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    )


# -- per-ticker feeds ------------------------------------------------------

def ticker_feed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of per-ticker feeds whose ticker is listed, with arrival order.

    ``seq`` = (fetched_at, smallest row_no of the symbol, poll_id, position).
    The ticker order comes from the compiled company list, so no join is needed.
    """
    tickers = ticker_dictionary(spark, folder)
    docs = read_table(spark, folder, "rss_documents").where(F.col("source") == TICKER_FEED_SOURCE)
    items = feeds.rss_items(docs)
    row_no = F.try_element_at(tickers.first_row_map(), F.col("symbol"))
    items = items.withColumn("row_no", row_no).where(F.col("row_no").isNotNull())
    return items.withColumn("seq", F.struct("fetched_at", "row_no", "poll_id", "position"))


def ticker_news_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker feed stories with a link, each link once, with title polarity."""
    items = ticker_feed_items(spark, folder).where(F.col("link").isNotNull() & (F.col("link") != ""))
    first = first_per_key(items, ["link"], "seq")
    return first.select(
        "symbol", "title", "link", "publisher", F.col("pub_date_text").alias("pubDate"),
        polarity(F.col("title"), lexicon(spark, folder)).alias("sentiment"),
    )


def shared_story_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links listed under two or more tickers, and the ticker that keeps each."""
    items = ticker_feed_items(spark, folder).where(F.col("link").isNotNull() & (F.col("link") != ""))
    per_link = items.groupBy("link").agg(
        F.array_sort(F.collect_set("symbol")).alias("symbols"),
        F.min_by("symbol", "seq").alias("assigned"),
    )
    return per_link.where(F.size("symbols") >= 2).select("link", "symbols", "assigned")


def ticker_news_sentiment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and UTC publication day: stories and their mean title polarity."""
    rows = ticker_news_ingest(spark, folder)
    day = F.to_date(feeds.parse_rfc822(F.col("pubDate")))
    return rows.withColumn("day", day).where(F.col("day").isNotNull()).groupBy("symbol", "day").agg(
        F.count("*").alias("stories"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.count_if(F.col("sentiment") > 0).alias("positive"),
        F.count_if(F.col("sentiment") < 0).alias("negative"),
    )


# -- posts -----------------------------------------------------------------

def shape_posts(posts: DataFrame) -> DataFrame:
    """Post messages: source, id, author_id, text, keywords, created_at text."""
    return posts.select(
        F.lit("twitter").alias("source"),
        "id",
        "author_id",
        "text",
        tag_keywords(F.col("text"), SEARCH_KEYWORDS).alias("keywords"),
        F.coalesce(render_utc_seconds(F.col("created_at")), F.lit("None")).alias("created_at"),
    )


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: its first copy in poll order."""
    posts = feeds.tweet_posts(read_table(spark, folder, "tweet_responses")).where(F.col("id").isNotNull())
    posts = posts.withColumn("seq", F.struct("fetched_at", "poll_id", "position"))
    return first_per_key(posts, ["id"], "seq")


def tweet_ingest(spark: SparkSession, folder: str, cursor: int | None = None) -> DataFrame:
    """Post messages above the id cursor (all when None), one per post id."""
    posts = distinct_posts(spark, folder)
    if cursor is not None:
        posts = posts.where(F.col("id") > F.lit(cursor))
    return shape_posts(posts)


def next_cursor(emitted: DataFrame, cursor: int | None) -> int | None:
    """The largest emitted id, or the old cursor when nothing was emitted."""
    top = emitted.agg(F.max("id").alias("m")).first()["m"]
    return cursor if top is None else max(top, cursor or top)


def search_keyword_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts matching any search keyword, with the keywords matched."""
    posts = distinct_posts(spark, folder)
    matched = tag_keywords(F.col("text"), SEARCH_KEYWORDS)
    return posts.select("id", "text", matched.alias("matched")).where(F.size("matched") > 0)


def keyword_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and UTC hour: distinct posts and authors matching it."""
    posts = distinct_posts(spark, folder).where(F.col("created_at").isNotNull())
    posts = posts.select(
        "id", "author_id", F.date_trunc("second", "created_at").alias("t"),
        F.explode(tag_keywords(F.col("text"), SEARCH_KEYWORDS)).alias("keyword"),
    )
    return posts.groupBy("keyword", F.date_trunc("hour", "t").alias("hour")).agg(
        F.count_distinct("id").alias("posts"), F.count_distinct("author_id").alias("authors")
    )


def author_activity_by_ticker(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per ticker, the k authors mentioning it in the most distinct posts."""
    from pyspark.sql.window import Window

    tickers = ticker_dictionary(spark, folder)
    posts = distinct_posts(spark, folder)
    tagged = tickers.with_tags(posts, F.col("text"), "__symbols", "word")
    m = tagged.select("id", "author_id", F.explode("__symbols").alias("symbol"))
    counts = m.groupBy("symbol", "author_id").agg(F.count_distinct("id").alias("posts"))
    w = Window.partitionBy("symbol").orderBy(F.col("posts").desc(), F.col("author_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), "author_id", "posts")


# -- Plain SQL statements of what the post jobs return (DuckDB, UTC) ---------

def _iso_instant_sql(expr: str) -> str:
    """An ISO-8601 UTC instant ('Z' or '+00:00', optional fraction) as a timestamp, else NULL."""
    iso = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?:Z|\+00:00)$'"
    return f"""CASE WHEN regexp_matches({expr}, {iso})
      THEN try_strptime(regexp_extract({expr}, {iso}, 1) || ' ' || regexp_extract({expr}, {iso}, 2), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(coalesce(try_cast(rpad(regexp_extract({expr}, {iso}, 3), 6, '0') AS BIGINT), 0))
    END"""


_TWEET_ELEMENTS_SQL = f"""
WITH ok AS (
  SELECT poll_id, fetched_at, body::JSON AS j FROM tweet_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON -> 'data') = 'ARRAY'
), elems AS (
  SELECT poll_id, fetched_at, unnest(range(CAST(json_array_length(j -> 'data') AS BIGINT))) AS position, j FROM ok
), items AS (
  SELECT poll_id, fetched_at, CAST(position AS INTEGER) AS position, j -> 'data' -> CAST(position AS INTEGER) AS x
  FROM elems
)
SELECT poll_id, fetched_at, position, try_cast(x ->> 'id' AS BIGINT) AS id,
       try_cast(x ->> 'author_id' AS BIGINT) AS author_id, x ->> 'text' AS text,
       {_iso_instant_sql("(x ->> 'created_at')")} AS created_at
FROM items
"""

READ_TWEETS_SQL = f"""
SELECT poll_id, position, id, author_id, text, created_at FROM ({_TWEET_ELEMENTS_SQL})
"""

_KEYWORDS_SQL = "[" + ", ".join(f"'{k}'" for k in SEARCH_KEYWORDS) + "]"

TWEET_INGEST_SQL = f"""
WITH posts AS ({_TWEET_ELEMENTS_SQL}),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, poll_id, position) AS rn
    FROM posts WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT 'twitter' AS source, id, author_id, text,
       list_filter({_KEYWORDS_SQL}, lambda k: contains(lower(coalesce(text, '')), lower(k))) AS keywords,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S') || '+00:00', 'None') AS created_at
FROM firsts
"""

SEARCH_KEYWORD_POSTS_SQL = f"""
WITH t AS ({TWEET_INGEST_SQL})
SELECT id, text, keywords AS matched FROM t WHERE len(keywords) > 0
"""

KEYWORD_COUNTS_BY_HOUR_SQL = f"""
WITH t AS ({TWEET_INGEST_SQL}),
k AS (
  SELECT id, author_id, date_trunc('hour', strptime(created_at, '%Y-%m-%d %H:%M:%S+00:00')) AS hour,
         unnest(keywords) AS keyword
  FROM t WHERE created_at <> 'None'
)
SELECT keyword, hour, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors FROM k GROUP BY ALL
"""
