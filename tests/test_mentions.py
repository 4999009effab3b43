"""Ticker mentions of records and of forum posts on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerflow.functions.sentiment import Lexicon
from tickerflow.functions.tagging import TickerDictionary, TickerRow
from tickerflow.plans import forum

# A made-up company list and lexicon for the tests.
TICKERS = TickerDictionary([TickerRow(1, "ABC", "Abc Corp", "abco"), TickerRow(2, "X.Y", "Xy Works", "xy works")])
LEXICON = Lexicon({"gain": 50}, frozenset(), frozenset({"not"}))


def nodes_with(df, word: str) -> int:
    """Nodes of the optimized plan that hold ``word``."""
    return sum(word in line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n"))


def test_forum_mentions_come_from_the_newest_landing(spark, tmp_path):
    posts = [
        ("p1", "stocks", "ann", "ABC", "", 10, 1), ("p1", "stocks", "ann", "edited", "xy works", 10, 2),
        ("p2", "stocks", "ann", "X.Y", None, 10, 1), ("p3", "stocks", None, None, "x.y", 10, 1),
        ("p4", "stocks", "bob", "ABC", "", 10, 1), ("p4", "stocks", "bob", "gone", "", 10, 2),
        ("p5", "stocks", "cem", "abco", "abco", 10, 3), ("p5", "stocks", "cem", "abco", "abco", 10, 3),
        ("p6", None, "Ann", "ABC", "", 10, 1), ("p7", "stocks", "dan", "ABC", "", 10, None),
    ]
    schema = "post_id string, subreddit string, author string, title string, selftext string, created_utc long, landed_at int"
    spark.createDataFrame(posts, schema).write.parquet(f"{tmp_path}/forum_posts.parquet")
    listed = spark.createDataFrame([(r.row_no, r.ticker, r.company, r.aliases) for r in TICKERS.rows],
                                   "row_no int, ticker string, company string, aliases string")
    listed.write.parquet(f"{tmp_path}/tickers.parquet")
    found = forum.forum_ticker_mentions(spark, str(tmp_path))
    got = {(r.subreddit, r.symbol): (r.posts, r.authors) for r in found.collect()}
    assert got == {("stocks", "X.Y"): (3, 1), ("stocks", "ABC"): (1, 1), (None, "ABC"): (1, 1)}
    daily = forum.approx_distinct_authors_by_ticker(spark, str(tmp_path))
    assert {(r.symbol, r.authors) for r in daily.select("symbol", F.col("authors")).collect()} == {("ABC", 2), ("X.Y", 1)}
    # Only the tags are shuffled, not the texts.
    assert not any("max_by" in line and "selftext" in line
                   for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n"))
