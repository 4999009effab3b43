"""Readers for landed poll tables: news replies, post replies, RSS feeds and
headline board pages.

Each reader turns one row per poll into one row per item with built-in
expressions only (``from_json``, ``from_xml``, regular expressions and
higher-order array functions), so parsing runs inside the JVM, partitions
with the poll table and needs no shuffle.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.patterns import WS
from tickerflow.functions.times import parse_iso_instant, parse_rfc822
from tickerflow.operators.records import is_json_object

# Reply of the news search service; only the fields the jobs use are declared.
NEWS_BODY_SCHEMA = (
    "status string, articles array<struct<source:struct<id:string,name:string>,author:string,title:string,"
    "description:string,url:string,publishedAt:string,content:string>>"
)

# Reply of the post search service.  Ids are read as text so that both JSON
# strings and JSON numbers keep their exact digits.
TWEET_BODY_SCHEMA = "data array<struct<id:string,author_id:string,text:string,created_at:string>>"

# RSS 2.0 document: the children of <rss>.  Each item is read as a whole
# struct, so a missing child is NULL in its own item and never shifts.
RSS_SCHEMA = (
    "channel struct<item:array<struct<title:string,link:string,publisher:string,pubDate:string>>>, "
    "_corrupt string"
)

# The rest of an opening tag; a quoted attribute may contain '>'.
_TAG_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# HTML comments and script elements, removed before looking for anchors.  One
# pattern for both, so that whichever starts first hides the other.
HTML_HIDDEN = rf"(?is)<!--.*?-->|<script\b{_TAG_REST}.*?</script\s*>"
# A closed anchor element: an opening <a ...> tag, text that opens no other
# anchor, and the closing tag.  An unclosed anchor therefore matches nothing.
CLOSED_ANCHOR = rf"(?is)<a\s{_TAG_REST}(?:(?!<a[\s>]).)*?</a\s*>"
_OPEN_TAG = rf"(?is)^<a\s{_TAG_REST}"
_CLASS_ATTR = r"""(?is)\sclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_HREF_ATTR = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_ANY_TAG = rf"(?s)</?[A-Za-z]{_TAG_REST}"

# Character names of HTML with what they stand for, as a JSON object.
_NAMED = json.dumps({name: text for name, text in html5.items() if name.endswith(";")})


def decode_entities(text: Column) -> Column:
    """Decode the named, decimal and hexadecimal character references of HTML text, each once."""
    named = F.from_json(F.lit(_NAMED), "map<string,string>")

    def decoded(piece: Column) -> Column:
        decimal = F.regexp_extract(piece, "^&#([0-9]{1,7});$", 1).try_cast("int")
        code = F.coalesce(decimal, F.conv(F.regexp_extract(piece, "^&#[xX]([0-9a-fA-F]{1,6});$", 1), 16, 10).try_cast("int"))
        character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        name = F.try_element_at(named, F.substring(piece, 2, 64))
        return F.when(~F.startswith(piece, F.lit("&")), piece).when(valid, character).otherwise(F.coalesce(name, piece))

    pieces = F.regexp_extract_all(text, F.lit("(?s)&#?[0-9A-Za-z]+;|[^&]+|&"), 0)
    return F.when(F.contains(text, F.lit("&")), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)


def strip_ws(text: Column) -> Column:
    """Trim leading and trailing whitespace (Python's ``str.strip`` set)."""
    return F.regexp_replace(text, f"^{WS}+|{WS}+$", "")


def news_articles(responses: DataFrame) -> DataFrame:
    """One row per article of the successful, readable news replies.

    Columns: poll_id, fetched_at, query, language, position (0-based),
    source_name, author, title, description, url, published_text,
    published_at (ISO-8601 UTC, NULL when missing or unreadable).
    """
    ok = responses.where((F.col("status") == 200) & is_json_object(F.col("body")))
    parsed = ok.select(
        "poll_id", "fetched_at", "query", "language", F.from_json("body", NEWS_BODY_SCHEMA)["articles"].alias("a")
    ).where(F.col("a").isNotNull())
    items = parsed.select("poll_id", "fetched_at", "query", "language", F.posexplode("a").alias("position", "x"))
    return items.select(
        "poll_id",
        "fetched_at",
        "query",
        "language",
        F.col("position").cast("int").alias("position"),
        F.col("x.source.name").alias("source_name"),
        F.col("x.author").alias("author"),
        F.col("x.title").alias("title"),
        F.col("x.description").alias("description"),
        F.col("x.url").alias("url"),
        F.col("x.publishedAt").alias("published_text"),
        parse_iso_instant(F.col("x.publishedAt")).alias("published_at"),
    )


def tweet_posts(responses: DataFrame) -> DataFrame:
    """One row per post element of the successful, readable post replies.

    Columns: poll_id, fetched_at, position, id, author_id (bigint), text,
    created_text, created_at (timestamp with milliseconds).
    """
    ok = responses.where((F.col("status") == 200) & is_json_object(F.col("body")))
    parsed = ok.select("poll_id", "fetched_at", F.from_json("body", TWEET_BODY_SCHEMA)["data"].alias("d"))
    items = parsed.where(F.col("d").isNotNull()).select(
        "poll_id", "fetched_at", F.posexplode("d").alias("position", "x")
    )
    return items.select(
        "poll_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("x.id").try_cast("bigint").alias("id"),
        F.col("x.author_id").try_cast("bigint").alias("author_id"),
        F.col("x.text").alias("text"),
        F.col("x.created_at").alias("created_text"),
        parse_iso_instant(F.col("x.created_at")).alias("created_at"),
    )


def rss_items(documents: DataFrame) -> DataFrame:
    """One row per channel item of successful RSS 2.0 documents.

    Columns: poll_id, fetched_at, source, symbol, position, title, link,
    publisher, pub_date_text, pub_date.  The XML reader decodes entities and
    CDATA sections.
    """
    ok = documents.where((F.col("status") == 200) & (F.col("body") != ""))
    parsed = ok.select(
        "poll_id", "fetched_at", "source", "symbol",
        F.from_xml("body", RSS_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "ignoreSurroundingSpaces": "false"})["channel"]["item"].alias("items"),
    )
    items = parsed.where(F.col("items").isNotNull()).select(
        "poll_id", "fetched_at", "source", "symbol", F.posexplode("items").alias("position", "x")
    )
    return items.select(
        "poll_id",
        "fetched_at",
        "source",
        "symbol",
        F.col("position").cast("int").alias("position"),
        F.col("x.title").alias("title"),
        F.col("x.link").alias("link"),
        F.col("x.publisher").alias("publisher"),
        F.col("x.pubDate").alias("pub_date_text"),
        parse_rfc822(F.col("x.pubDate")).alias("pub_date"),
    )


def is_well_formed_rss(body: Column) -> Column:
    """True when the body parses as XML."""
    return F.from_xml(body, RSS_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "ignoreSurroundingSpaces": "false"})["_corrupt"].isNull()


def _attr(open_tag: Column, pattern: str) -> Column:
    value = F.coalesce(
        F.nullif(F.regexp_extract(open_tag, pattern, 1), F.lit("")),
        F.nullif(F.regexp_extract(open_tag, pattern, 2), F.lit("")),
        F.nullif(F.regexp_extract(open_tag, pattern, 3), F.lit("")),
        F.lit(""),
    )
    return F.when(open_tag.rlike(pattern), value)


def html_anchors(pages: DataFrame, css_class: str = "nn-tab-link") -> DataFrame:
    """One row per closed anchor of class ``css_class`` on successful pages.

    Comments and script elements are removed first.  Columns: poll_id,
    fetched_at, source, position (0-based among such anchors), title (inner
    text, tags removed, entities decoded, trimmed), url (href as written,
    NULL when absent).
    """
    ok = pages.where(F.col("status") == 200)
    visible = F.regexp_replace(F.col("html"), HTML_HIDDEN, "")
    anchors = F.regexp_extract_all(visible, F.lit(CLOSED_ANCHOR), 0)

    def has_class(a: Column) -> Column:
        classes = F.split(F.coalesce(_attr(F.regexp_extract(a, _OPEN_TAG, 0), _CLASS_ATTR), F.lit("")), f"{WS}+")
        return F.array_contains(classes, F.lit(css_class))

    picked = F.filter(anchors, has_class)
    rows = ok.select("poll_id", "fetched_at", "source", F.posexplode(picked).alias("position", "a"))
    open_tag = F.regexp_extract("a", _OPEN_TAG, 0)
    inner = F.regexp_replace(F.regexp_replace("a", rf"{_OPEN_TAG}|</a\s*>$", ""), _ANY_TAG, "")
    return rows.select(
        "poll_id",
        "fetched_at",
        "source",
        F.col("position").cast("int").alias("position"),
        strip_ws(decode_entities(inner)).alias("title"),
        _attr(open_tag, _HREF_ATTR).alias("url"),
    )
