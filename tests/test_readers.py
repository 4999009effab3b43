"""Feed readers against independent parsers from the Python standard library."""

from __future__ import annotations

import os
from html.parser import HTMLParser

import pytest

from tests.conftest import data_root
from tickerflow.sources import feeds as feed_readers


class Anchors(HTMLParser):
    """Closed <a> elements listing a CSS class, outside comments and scripts."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.found: list[tuple[str, str | None]] = []
        self.open: dict | None = None

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        self.open = {"keep": self.css_class in classes, "href": a.get("href"), "text": []}

    def handle_endtag(self, tag):
        if tag == "a" and self.open is not None:
            if self.open["keep"]:
                self.found.append(("".join(self.open["text"]).strip(), self.open["href"]))
            self.open = None

    def handle_data(self, data):
        if self.open is not None:
            self.open["text"].append(data)


def parsed_headlines(pages):
    out = []
    for poll_id, status, html in pages:
        if status != 200:
            continue
        p = Anchors("nn-tab-link")
        p.feed(html)
        p.close()
        out += [(poll_id, i, t, u) for i, (t, u) in enumerate(p.found)]
    return sorted(out)


def parsed_rss(docs):
    import xml.etree.ElementTree as ET
    from email.utils import parsedate_to_datetime

    out = []
    for poll_id, status, source, symbol, body in docs:
        if status != 200 or body == "":
            continue
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        channel = root.find("channel")
        for i, item in enumerate(channel.findall("item") if channel is not None else []):
            def text(tag):
                el = item.find(tag)
                return None if el is None else (el.text or "")
            pub = text("pubDate")
            try:
                ts = parsedate_to_datetime(pub).replace(tzinfo=None) if pub else None
            except (TypeError, ValueError):
                ts = None
            out.append((poll_id, source, symbol, i, text("title"), text("link"), text("publisher"), pub, ts))
    return sorted(out, key=repr)


def iso_instant(text):
    import re
    from datetime import datetime

    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?:Z|\+00:00)", text or "")
    if not m:
        return None
    base = datetime.strptime(f"{m[1]} {m[2]}", "%Y-%m-%d %H:%M:%S")
    return base.replace(microsecond=int((m[3] or "0").ljust(6, "0")))


def parsed_news(polls):
    import json

    out = []
    for poll_id, status, body in polls:
        if status != 200:
            continue
        try:
            reply = json.loads(body)
        except ValueError:
            continue
        if not isinstance(reply, dict) or not isinstance(reply.get("articles"), list):
            continue
        for i, a in enumerate(reply["articles"]):
            src = a.get("source") or {}
            out.append((poll_id, i, src.get("name"), a.get("author"), a.get("title"), a.get("description"),
                        a.get("url"), a.get("publishedAt"), iso_instant(a.get("publishedAt"))))
    return sorted(out, key=repr)


def brute_news_ingest(polls, seen, tickers):
    """Sequential scan of the ingestion rule over articles in arrival order."""
    import hashlib
    import json
    import re

    rows = []
    for poll_id, status, query, language, fetched_at, body in polls:
        if status != 200 or query != "finance" or language != "en":
            continue
        try:
            reply = json.loads(body)
        except ValueError:
            continue
        if not isinstance(reply, dict) or not isinstance(reply.get("articles"), list):
            continue
        for i, a in enumerate(reply["articles"]):
            rows.append(((fetched_at, poll_id, i), a))
    used, out = set(seen), []
    for _, a in sorted(rows, key=lambda r: r[0]):
        url = a.get("url")
        title, desc = a.get("title") or "", a.get("description") or ""
        if not url:
            continue
        h = hashlib.md5((title + desc).encode("utf-8")).hexdigest()
        if url in used or h in used:
            continue
        used |= {url, h}
        doc = f"{title} {desc}".lower()
        syms = set()
        for ticker, company, aliases in tickers:
            t = ticker.lower()
            bounded = re.search(r"(?:^|[^\w])" + re.escape(t) + r"(?:$|[^\w])", doc)
            names = [company.lower()] + [x.strip().lower() for x in (aliases or "").split(";") if x.strip()]
            if bounded or f"({t})" in doc or any(n and n in doc for n in names):
                syms.add(ticker.upper())
        out.append(((a.get("source") or {}).get("name"), a.get("publishedAt"), title, desc, tuple(sorted(syms)), url))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_news_ingest_matches_sequential_scan(spark, which):
    from tickerflow.plans import ingest

    folder = os.path.join(data_root(), which)
    read = spark.read.parquet
    polls = [tuple(r) for r in read(f"{folder}/news_responses.parquet")
             .select("poll_id", "status", "query", "language", "fetched_at", "body").collect()]
    seen = {r.key for r in read(f"{folder}/seen_keys.parquet").collect() if r.key is not None}
    tickers = [(r.ticker, r.company, r.aliases) for r in read(f"{folder}/tickers.parquet").collect()]
    got = sorted(((r.source, r.timestamp, r.title, r.text, tuple(r.symbols), r.url)
                  for r in ingest.news_ingest(spark, folder).collect()), key=repr)
    assert got and got == brute_news_ingest(polls, seen, tickers)


def test_markup_hidden_in_markup(spark):
    # Made up for the test: markers inside one another, quoted '>' and character references.
    page = """<script>x = "<!--"</script><a class="nn-tab-link" title="a>b" href="/1">It&#8217;s &mdash; &#x41;&amp;lt; 1 < 2 & <b>so</b></a>
    <!-- <script> --><a class='nn-tab-link' href='/2'>two</a><script>'<a class="nn-tab-link" href="/3">no</a>'</script>"""
    pages = spark.createDataFrame([(1, 200, page)], "poll_id long, status int, html string").selectExpr(
        "*", "current_timestamp() AS fetched_at", "'x' AS source")
    got = sorted((r.position, r.title, r.url) for r in feed_readers.html_anchors(pages).collect())
    assert got == [(0, "It\u2019s \u2014 A&lt; 1 < 2 & so", "/1"), (1, "two", "/2")]


def test_item_titles_keep_outer_spaces(spark):
    body = "<rss><channel><item><title> a  b </title><link>u</link></item></channel></rss>"
    docs = spark.createDataFrame([(1, 200, body)], "poll_id long, status int, body string").selectExpr(
        "*", "current_timestamp() AS fetched_at", "'x' AS source", "'S' AS symbol")
    assert feed_readers.rss_items(docs).first()["title"] == " a  b "
