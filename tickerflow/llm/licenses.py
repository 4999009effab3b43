"""Licence notices in texts, found through the places of their rarest words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.text import plain_words
from tickerflow.sources.tables import read_table

#: Share of a notice's words that must stand at their places around its key phrase.
MIN_SHARE = 0.7


@dataclass(frozen=True)
class Notice:
    """A notice in lower-case words, and the key phrase in it that must stand word for word."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "granted free of charge"),
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released"),
)


def word_documents(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of a few given words stands."""
    wanted = F.array(*[F.lit(w) for w in words])
    found = docs.select(F.explode(F.array_intersect(plain_words(F.col("text")), wanted)).alias("word"))
    return {w: 0 for w in words} | {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _anchors(notice: Notice, frequency: dict[str, int]) -> list[tuple[str, int]]:
    """The two rarest words of a notice's key phrase, each with its place in the notice."""
    words, key = notice.text.split(), notice.key.split()
    offset = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    places = {w: offset + i for i, w in reversed(list(enumerate(key)))}
    return sorted(places.items(), key=lambda p: (frequency[p[0]], p[0]))[:2]


def _places(notice: Notice, anchors: list[tuple[str, int]]) -> Column:
    """Where a notice stands (its first word) with its key phrase, and the share of its words found there."""
    def starts(word: str, place: int) -> Column:
        return F.transform(F.filter("_rare", lambda x: x["word"] == word), lambda x: x["at"] - place)

    words, key = notice.text.split(), notice.key.split()
    offset = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    together = starts(*anchors[0])
    for anchor in anchors[1:]:
        together = F.array_intersect(together, starts(*anchor))
    stands = F.filter(
        together,
        lambda s: (s + offset >= 0) & (F.slice("_words", F.greatest(s + offset, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))),
    )

    def share(start: Column) -> Column:
        cut = F.greatest(-start, F.lit(0))
        there = F.slice("_words", start + cut + 1, F.lit(len(words)) - cut)
        own = F.slice(F.array(*map(F.lit, words)), cut + 1, len(words))
        equal = F.zip_with(there, own, lambda a, b: F.when(a == b, 1).otherwise(0))
        return F.aggregate(equal, F.lit(0), lambda n, x: n + x) / len(words)

    return F.transform(stands, lambda s: F.struct(s.alias("at"), share(s).alias("share")))


def find_licenses(
    docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """Label documents with the licences that they mention.

    Every licence word's document count over all of ``docs`` tells which two
    words of each key phrase are the rarest.  Only where these stand at the
    right distance is the phrase compared, and then the share of the whole
    notice that stands around it.  ``phrases`` must stand whole; of ``notices``
    the key phrase and ``MIN_SHARE`` of the words.

    Returns the columns of ``docs`` and n_words, places (first words of all
    ``phrases``, ascending), base_labels (of ``phrases``), labels (of both) and
    score, the largest share found, one row for each row.  Null and empty texts
    have no words and no labels.  Added columns replace columns of ``docs`` that
    have their names.
    """
    every = [*phrases, *notices]
    frequency = word_documents(docs, sorted({w for n in every for w in n.key.split()}))
    anchors = [_anchors(n, frequency) for n in every]
    rare = sorted({word for found in anchors for word, _ in found})
    new = ["n_words", "places", "base_labels", "labels", "score"]
    own = docs.select([c for c in docs.columns if c not in new])
    is_rare = F.arrays_overlap("_words", F.array(*map(F.lit, rare)))
    places = F.filter(
        F.transform("_words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x["word"].isin(rare)
    )
    marked = own.withColumn("_words", plain_words(F.col("text"))).withColumn("_rare", F.when(is_rare, places))
    marked = marked.withColumns({f"_{i}": F.when(F.col("_rare").isNotNull(), _places(n, a)) for i, (n, a) in enumerate(zip(every, anchors))})
    none = F.array().cast("array<struct<at:int,share:double>>")
    marked = marked.withColumns({f"_{i}": F.coalesce(f"_{i}", none) for i in range(len(every))})

    def labels(count: int) -> Column:
        named = [F.when(F.exists(f"_{i}", lambda x: x["share"] >= (1 if i < len(phrases) else MIN_SHARE)), F.lit(n.label)) for i, n in enumerate(every[:count])]
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))

    shares = F.flatten(F.array(*[F.transform(f"_{i}", lambda x: x["share"]) for i in range(len(every))]))
    return marked.select(
        *own.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.array_sort(F.flatten(F.array(*[F.transform(f"_{i}", lambda x: x["at"].cast("long")) for i in range(len(phrases))]))).alias("places"),
        labels(len(phrases)).alias("base_labels"),
        labels(len(every)).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document mentions, and where."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
