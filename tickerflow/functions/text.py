"""Text expressions: content hashes, joining, URL and emoji removal, cleaning.

Every function maps columns to a column with built-in Spark expressions, so
the work stays in the JVM and applies unchanged to batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.functions.patterns import EMOJI, TOKEN, URL

# English stop words removed by the cleaning step: the 181-word list that
# Spark's StopWordsRemover ships for "english", in its own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're",
    "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_hash(title: Column | str, body: Column | str) -> Column:
    """Lowercase hex MD5 of the UTF-8 title followed by the body, no separator.

    A NULL part counts as empty, so two articles without title and body share
    a hash, as do ("ab", "c") and ("a", "bc").
    """
    return F.md5(F.concat(F.coalesce(_col(title), F.lit("")), F.coalesce(_col(body), F.lit(""))))


def combine_text(*parts: Column | str) -> Column:
    """Join the non-NULL parts with one space ('' when every part is NULL)."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def strip_urls(text: Column | str) -> Column:
    """Delete every 'http' or 'www' run up to the next whitespace, case-sensitively."""
    return F.regexp_replace(_col(text), URL, "")


def strip_emoji(text: Column | str) -> Column:
    """Delete emoji and pictographs; '$', '#', digits and accents stay."""
    return F.regexp_replace(_col(text), EMOJI, "")


def tokens(text: Column | str) -> Column:
    """Whitespace-separated tokens, in order, with punctuation attached."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def normalize_text(text: Column | str) -> Column:
    """Lowercase and collapse every whitespace run to one space, trimming the ends."""
    return F.array_join(tokens(F.lower(_col(text))), " ")


def remove_stopwords(words: Column, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda t: ~F.array_contains(stop, t))


def clean_text(text: Column | str, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS) -> Column:
    """The cleaning rule: NULL to '', strip URLs, lowercase, split on whitespace,
    drop stop words and join with single spaces."""
    stripped = strip_urls(F.coalesce(_col(text), F.lit("")))
    return F.array_join(remove_stopwords(tokens(F.lower(stripped)), stop_words), " ")


def scoring_text(text: Column | str) -> Column:
    """Text as scored for sentiment: URLs and emoji removed, stop words kept,
    so that negators such as 'not' still reach the scorer."""
    return strip_emoji(strip_urls(_col(text)))
