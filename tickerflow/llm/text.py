"""Words of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def spaced_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def plain_words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased; none for null."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), ascii_lower)


def after(values: Column, n: int) -> Column:
    """An array without its first ``n`` elements."""
    return F.slice(values, n + 1, F.size(values) + 1)


def first(values: Column, n: Column) -> Column:
    """The first ``n`` elements of an array; none if ``n`` is negative."""
    return F.slice(values, 1, F.greatest(n, F.lit(0)))


def joined(a: Column, b: Column) -> Column:
    """Hash of two hashes, in order, for each place of two arrays."""
    return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
