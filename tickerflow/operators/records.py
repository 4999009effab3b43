"""Message records: decoding topic messages and bringing them to one schema.

Topic messages carry UTF-8 JSON objects (record topics) or plain text (text
topics).  Each function here is a projection over the message columns, so it
serves a landed table and a streaming source alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.times import parse_event_time

# Identifies a message.
RECORD_KEY = ["topic", "partition", "offset"]

# Topics whose values are JSON records, and the field holding each one's time.
RECORD_TOPICS = ("news", "finance-news", "reddit", "yahoo_news", "tweets")
TIME_FIELD = {
    "news": "timestamp",
    "finance-news": "timestamp",
    "reddit": "created",
    "yahoo_news": "pubDate",
    "tweets": "created_at",
}

# Superset of the record fields, read as text so that numbers keep their digits.
RECORD_SCHEMA = (
    "source string, id string, title string, text string, selftext string, url string, link string, "
    "symbols string, symbol string, timestamp string, created string, pubDate string, created_at string"
)

# Value schema of articles and headlines as the enrichment stage reads them.
ARTICLE_SCHEMA = "source string, timestamp string, title string, text string, symbols array<string>, url string"

# The social view of any record topic.
SOCIAL_SCHEMA = "id string, content string, title string"


def decode_text(value: Column | str = "value") -> Column:
    """Message bytes as text; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one whole, valid JSON object.

    Spark's JSON functions stop reading after the first value.  So the text is
    read as the first of two array elements, and the second, the text's own
    hash, is found in its place only if nothing else follows the object.
    """
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def parse_record(df: DataFrame, schema: str, value: str = "value", into: str = "record") -> DataFrame:
    """Add the parsed JSON record as a struct column; unreadable values give NULL fields."""
    return df.withColumn(into, F.from_json(decode_text(value), schema))


def unify_records(messages: DataFrame, distinct: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One schema for every record topic, with a parsed UTC event time.

    Output: topic, partition, offset, source, id, event_time, title, text,
    url, symbols.  Only valid UTF-8 JSON objects of the record topics are
    kept.  ``text`` falls back to ``selftext``, ``url`` to ``link`` and
    ``symbols`` to ``[symbol]``; ``source`` falls back to the topic.  With
    ``distinct``, a redelivered message (same topic, partition and offset)
    gives one row; a stream keeps every delivery.  ``extra`` message
    columns (such as ``broker_time``) are carried along.
    """
    m = messages.where(F.col("topic").isin(*RECORD_TOPICS) & F.col("value").isNotNull())
    m = m.where(F.is_valid_utf8(F.col("value")))
    text = decode_text("value")
    m = m.select("topic", "partition", "offset", *extra, text.alias("__v")).where(is_json_object(F.col("__v")))
    # Exploding the one record keeps later filters above the parsing. Spark would push a
    # filter on event_time below it and parse the message at each mention of a field.
    r = F.explode(F.array(F.from_json(F.col("__v"), RECORD_SCHEMA)))
    m = m.select("topic", "partition", "offset", *extra, r.alias("r"))
    parsed_symbols = F.from_json(F.col("r.symbols"), "array<string>")
    time_text = F.col("r.created")
    for topic, field in TIME_FIELD.items():
        if field != "created":
            time_text = F.when(F.col("topic") == topic, F.col(f"r.{field}")).otherwise(time_text)
    out = m.select(
        "topic",
        "partition",
        "offset",
        F.coalesce(F.col("r.source"), F.col("topic")).alias("source"),
        *extra,
        F.col("r.id").alias("id"),
        parse_event_time(time_text).alias("event_time"),
        F.col("r.title").alias("title"),
        F.coalesce(F.col("r.text"), F.col("r.selftext")).alias("text"),
        F.coalesce(F.col("r.url"), F.col("r.link")).alias("url"),
        F.coalesce(
            parsed_symbols,
            F.when(F.col("r.symbol").isNotNull(), F.array(F.col("r.symbol"))),
            F.array().cast("array<string>"),
        ).alias("symbols"),
    )
    if distinct:
        out = out.dropDuplicates(["topic", "partition", "offset"])
    return out


def social_view(messages: DataFrame) -> DataFrame:
    """id, content and title of each message; nothing is dropped."""
    r = F.from_json(decode_text("value"), SOCIAL_SCHEMA)
    return messages.select(r["id"].alias("id"), r["content"].alias("content"), r["title"].alias("title"))


def article_view(messages: DataFrame) -> DataFrame:
    """The six article fields of each message, NULL when missing or unreadable."""
    r = F.from_json(decode_text("value"), ARTICLE_SCHEMA)
    return messages.select(*[r[c].alias(c) for c in ("source", "timestamp", "title", "text", "symbols", "url")])


def to_json_value(df: DataFrame, fields: list[str], keep_nulls: bool = False) -> Column:
    """Serialise the named fields as one JSON object."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(f) for f in fields]), opts)
