"""URL filtering by host rules and a weighted vocabulary of terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sources.tables import read_table

#: What makes "adult" mean pornography rather than grown-up people, as in adult education.
_ADULT = "cam cams chat content dating film films movie movies only sex shop site sites toys video videos x xx".split()
#: One of these rejects an address.  Each term is listed with its other forms, which count as the same term.
STRICT_TERMS = (
    "porn porno pornography", "xxx", "x-rated xrated", "hentai", "escort escorts", "camgirl camgirls",
    " ".join(f"adult-{w} adult{w}" for w in _ADULT),
    "viagra", "cialis", "cheap-pills", "spam-farm", "warez", "torrent",
)
#: Several different ones of these reject an address.
SOFT_TERMS = (
    # Gambling
    "bet bets betting", "bingo", "bonus bonuses", "casino casinos", "gamble gambling", "jackpot jackpots",
    "lottery lotteries lotto", "poker", "roulette", "slots", "wager wagers wagering", "win wins winner winners winning",
    # Sex
    "adult adults", "dating", "erotic erotica", "naked", "nude nudes nudity", "sex sexy",
    # Sales and spam
    "cheap cheapest", "click clicks", "deal deals", "discount discounts", "free", "loan loans", "payday", "pill pills",
    "prize prizes", "spam",
    # Cracked software
    "crack cracks cracked", "keygen keygens",
    # Advertising and tracking
    "ad ads advert adverts", "adserver adservers", "affiliate affiliates", "banner banners", "popup popups popunder",
    "sponsored", "track tracker trackers tracking",
)
SOFT_HITS = 2
#: (rule, verdict): a host, and how the path starts.  The longest fitting rule decides.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or where ``://`` is missing."""
    rest = F.regexp_extract(url, r"^(?s)(?:.*?)://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, ASCII_UPPER, ASCII_UPPER.lower())
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host or one of its parent domains and the start of the path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text, answer in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(answer)).otherwise(verdict)
    return rule, verdict


def _term_counts(strict: tuple[str, ...], soft: tuple[str, ...]):
    """Counts the different strict and soft terms that stand between non-letters in each address."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for kind, terms in ((0, soft), (1, strict)):
            for term in terms:
                for form in term.split():
                    automaton.add_word(form, (kind, term, len(form)))
        automaton.make_automaton()
        for batch in batches:
            hits = [], []
            for address in batch.column("address").to_pylist():
                found = set(), set()
                for last, (kind, term, size) in automaton.iter(address):
                    before, after = address[: last - size + 1][-1:], address[last + 1 : last + 2]
                    if not (before.isalpha() or after.isalpha()):
                        found[kind].add(term)
                for kind in (0, 1):
                    hits[kind].append(len(found[kind]))
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "address"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(hits[1], pa.int64()), pa.array(hits[0], pa.int64())],
                ["page_id", "host", "path", "rule", "decided", "n_strict", "n_soft"],
            )

    return run


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """Allow or block every page by its address.

    A host rule decides where one fits.  Elsewhere an Aho-Corasick automaton
    looks for the terms in host and path; a term counts only between
    non-letters, and once in all its forms, which spaces separate.  One strict term or ``soft_hits`` different soft ones block.

    Returns (page_id, host, path, rule, verdict, n_strict, n_soft), one row for
    each row of ``pages``, repeated ones too.  A null address, or one without
    ``://``, has an empty host and path and is allowed.  Only page_id and url
    are read.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decided = longest_rule(F.col("host"), F.col("path"), rules)
    address = F.lower(F.concat("host", "path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    counted = parts.select("*", rule.alias("rule"), decided.alias("decided"), address.alias("address")).mapInArrow(
        _term_counts(strict, soft),
        f"page_id {kind}, host string, path string, rule string, decided string, n_strict long, n_soft long",
    )
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_hits), "block").otherwise("allow")
    return counted.select(
        "page_id", "host", "path", "rule", F.coalesce("decided", by_terms).alias("verdict"), "n_strict", "n_soft"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's address."""
    return judge_urls(read_table(spark, folder, "pages"))
