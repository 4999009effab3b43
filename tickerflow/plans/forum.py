"""Forum jobs: the current post table, forum ingestion, and per-forum
sentiment and ticker mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.sentiment import with_sentiment
from tickerflow.functions.tagging import TickerDictionary
from tickerflow.plans.common import lexicon, ticker_dictionary
from tickerflow.sources.tables import read_table

# Forums the ingestion follows, matched exactly.
FOLLOWED_FORUMS = ("stocks", "investing", "wallstreetbets", "finance")
# Posts per forum taken as history when ingestion starts.
BACKFILL_PER_FORUM = 200
# Default split between history and live posts (UTC).
DEFAULT_CUTOFF = "2026-03-16 00:00:00"

POST_FIELDS = ["subreddit", "author", "title", "selftext", "created_utc"]


def merge_landings(landings: DataFrame) -> DataFrame:
    """Landings to current posts, one row per post_id.

    The newest landing supplies the fields; the others add landing counts
    and whether the body was edited.  Identical repeated rows count once.
    One aggregation keyed by post_id, combined partially before the shuffle.
    """
    return landings.groupBy("post_id").agg(
        F.max_by(F.struct(*POST_FIELDS), F.col("landed_at")).alias("cur"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("landed_at").alias("landings"),
        (F.count_distinct("selftext") >= 2).alias("edited"),
    ).select("post_id", *[F.col(f"cur.{c}").alias(c) for c in POST_FIELDS],
             "first_landed", "last_landed", "landings", "edited")


def upsert_forum_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current forum post table merged from all landings."""
    return merge_landings(read_table(spark, folder, "forum_posts"))


def current_posts(spark: SparkSession, folder: str, fields: list[str] = POST_FIELDS,
                  tickers: TickerDictionary | None = None) -> DataFrame:
    """Per post_id the fields of its newest landing.

    With ``tickers``, ``fields`` may name ``symbols``, the tickers that the
    post mentions.  Landings are tagged before they are shuffled, so a job
    that needs no texts sends none.
    """
    posts = read_table(spark, folder, "forum_posts")
    if tickers is not None:
        posts = tickers.with_tags(posts, _doc(), "symbols", "word")
    cur = posts.groupBy("post_id").agg(F.max_by(F.struct(*fields), F.col("landed_at")).alias("cur"))
    return cur.select("post_id", "cur.*")


def _doc() -> F.Column:
    return F.concat_ws(" ", F.col("title"), F.col("selftext"))


def forum_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum and UTC creation day: current posts and their sentiment."""
    posts = with_sentiment(current_posts(spark, folder), _doc(), lexicon(spark, folder))
    day = F.to_date(F.timestamp_seconds("created_utc"))
    return posts.groupBy("subreddit", day.alias("day")).agg(
        F.count("*").alias("posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    )


def _post_mentions(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """One row per current post and mentioned ticker, with the named fields of the post."""
    posts = current_posts(spark, folder, [*fields, "symbols"], ticker_dictionary(spark, folder))
    return posts.select("post_id", *fields, F.explode("symbols").alias("symbol"))


def forum_ticker_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum and ticker: current posts mentioning it and their distinct authors."""
    return _post_mentions(spark, folder, ["subreddit", "author"]).groupBy("subreddit", "symbol").agg(
        F.count("*").alias("posts"), F.count_distinct("author").alias("authors")
    )


def approx_distinct_authors_by_ticker(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per ticker and UTC creation day: estimated distinct authors of mentioning posts.

    HyperLogLog++ sketches merge before the shuffle, so memory per group is
    fixed however many posts mention a hot ticker.
    """
    m = _post_mentions(spark, folder, ["author", "created_utc"]).where(F.col("author").isNotNull())
    day = F.to_date(F.timestamp_seconds("created_utc"))
    return m.groupBy("symbol", day.alias("day")).agg(F.approx_count_distinct("author", rsd).alias("authors"))


def forum_ingest(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                 per_forum: int = BACKFILL_PER_FORUM) -> DataFrame:
    """Backfill and live forum posts tagged with exact ticker tokens.

    History: per followed forum, the ``per_forum`` newest posts created
    before ``cutoff``.  Live: every followed post created at or after it.
    The per-forum rank limit is planned as a partial group limit before the
    shuffle, so each map task sends at most ``per_forum`` rows per forum.
    """
    tickers = ticker_dictionary(spark, folder)
    posts = current_posts(spark, folder).where(F.col("subreddit").isin(*FOLLOWED_FORUMS))
    cut = F.unix_seconds(F.to_timestamp(F.lit(cutoff)))
    w = Window.partitionBy("subreddit").orderBy(F.col("created_utc").desc(), F.col("post_id").desc())
    history = posts.where(F.col("created_utc") < cut).withColumn("n", F.row_number().over(w)).where(
        F.col("n") <= per_forum).drop("n")
    live = posts.where(F.col("created_utc") >= cut)
    both = history.unionByName(live)
    tagged = both.withColumn("symbols", tickers.tag_exact_token(_doc())).where(F.size("symbols") > 0)
    return tagged.select(
        F.lit("reddit").alias("source"), F.col("post_id").alias("id"), "title", "selftext", "subreddit",
        F.col("created_utc").alias("created"), "symbols",
    )


# -- Plain SQL statements of what the jobs above return (DuckDB, UTC) -------

_CURRENT_POSTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC) AS rn FROM forum_posts
) WHERE rn = 1
"""

UPSERT_FORUM_POSTS_SQL = f"""
WITH cur AS ({_CURRENT_POSTS_SQL}),
landing_stats AS (
  SELECT post_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
         count(DISTINCT landed_at) AS landings, count(DISTINCT selftext) >= 2 AS edited
  FROM forum_posts GROUP BY post_id
)
SELECT c.post_id, c.subreddit, c.author, c.title, c.selftext, c.created_utc,
       s.first_landed, s.last_landed, s.landings, s.edited
FROM cur c JOIN landing_stats s USING (post_id)
"""


def _forum_sentiment_sql() -> str:
    from tickerflow.plans.analytics import POLARITY_UNITS_SQL

    return f"""
WITH cur AS ({_CURRENT_POSTS_SQL}),
scored_texts AS (SELECT post_id AS k, concat_ws(' ', title, selftext) AS txt FROM cur),
{POLARITY_UNITS_SQL},
scored AS (
  SELECT c.subreddit, CAST(to_timestamp(c.created_utc) AS DATE) AS day,
         CASE WHEN u.hits > 0 THEN u.units / (2000.0 * u.hits) ELSE 0.0 END AS polarity,
         CASE WHEN u.units > 0 THEN 'positive' WHEN u.units < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM cur c JOIN units u ON u.k = c.post_id
)
SELECT subreddit, day, count(*) AS posts, avg(polarity) AS avg_polarity,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM scored GROUP BY ALL
"""


def _forum_ticker_mentions_sql() -> str:
    from tickerflow.plans.analytics import word_mode_sql

    return f"""
WITH cur AS ({_CURRENT_POSTS_SQL}),
post_docs AS (SELECT post_id AS k, concat_ws(' ', title, selftext) AS doc FROM cur),
{word_mode_sql('post_docs')},
m AS (SELECT c.subreddit, c.author, c.post_id, unnest(w.syms) AS symbol FROM cur c JOIN word_mode w ON w.k = c.post_id)
SELECT subreddit, symbol, count(*) AS posts, count(DISTINCT author) AS authors FROM m GROUP BY ALL
"""


FORUM_SENTIMENT_BY_DAY_SQL = _forum_sentiment_sql()
FORUM_TICKER_MENTIONS_SQL = _forum_ticker_mentions_sql()
