"""Benchmark decontamination: winnowed fingerprints find shared passages, which are then extended."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import hinted, stored
from tickerflow.llm.text import after, first, joined, plain_words
from tickerflow.sources.tables import read_table

#: Shared words that count as a leak.
WINDOW = 10
#: Words of a fingerprint.  The least of the ``WINDOW - GRAM + 1`` in a window is kept, so that
#: two texts with a window in common always keep a fingerprint in common.
GRAM = 4


def _staged(texts: DataFrame, source: str, result: str, merge: Callable[[Column, Column], Column], steps: list[int]) -> DataFrame:
    """Adds ``result``: the elements of ``source`` from each place on, merged over a growing window.

    ``steps`` says how far apart the two halves are that each stage merges.
    """
    texts = texts.withColumn(result, F.col(source))
    for step in steps:
        texts = texts.withColumn(result, merge(F.col(result), after(F.col(result), step)))
    return texts


def _doublings(n: int) -> list[int]:
    """Distances by which windows of one element grow to ``n``; the last halves may overlap."""
    steps, size = [], 1
    while size < n:
        steps.append(min(size, n - size))
        size += steps[-1]
    return steps


def _windows(texts: DataFrame, n: int) -> DataFrame:
    """Adds ``windows``, the hash of each ``n``-word window, and ``marks``, its fingerprint."""
    count = F.size("hashes") - (n - 1)
    if n < WINDOW:
        texts = _staged(texts, "hashes", "windows", joined, _doublings(n))
        return texts.withColumn("windows", first(F.col("windows"), count)).withColumn("marks", F.col("windows"))

    def least(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.least(x, y))

    texts = _staged(texts, "hashes", "grams", joined, _doublings(GRAM))
    texts = _staged(texts, "grams", "marks", least, _doublings(n - GRAM + 1))
    texts = _staged(texts, "grams", "windows", joined, [GRAM, n - 2 * GRAM])
    return texts.withColumns({"marks": first(F.col("marks"), count), "windows": first(F.col("windows"), count)}).drop("grams")


def _hashed(texts: DataFrame, *keep: Column) -> DataFrame:
    return texts.select(*keep, F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find what documents share with benchmark items.

    A leak is a window of ``WINDOW`` words of an item (all words of a shorter
    item) that stands in a document; A-Z equals a-z, and only letters, digits
    and non-ASCII characters make words.

    Returns the columns of ``docs`` followed by n_words, n_hit (words inside a
    leak), items (sorted item_ids as strings) and contaminated, one row for
    each row.  Null and empty texts have no words; items without words or
    without item_id are ignored, as are repeated items.  Added columns replace
    columns of ``docs`` that have their names.
    """
    items = stored(
        _hashed(benchmark.where("item_id IS NOT NULL"), F.col("item_id").cast("string").alias("item"))
        .withColumn("length", F.least(F.size("hashes"), F.lit(WINDOW)))
        .where("length > 0"),
        "benchmark-words",
    )
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    hits = None
    for n in sorted(r[0] for r in items.select("length").distinct().collect()):
        known = _windows(items.where(F.col("length") == n), n).select("item", F.explode_outer(F.arrays_zip("windows", "marks")).alias("w"))
        known = stored(known.select("item", "w.*").distinct(), "benchmark-windows")
        marks = known.select(F.col("marks").alias("mark")).distinct()
        owners = known.groupBy("windows").agg(F.collect_set("item").alias("items"))
        found = (
            _windows(_hashed(texts, F.col("text_key")), n)
            # The outer form: a filter on the array would compute it again below every stage.
            .select("text_key", F.explode_outer(F.array_distinct("marks")).alias("mark"))
            .join(hinted(marks), "mark", "left_semi")
            .select("text_key")
            .distinct()
        )
        # Only texts with a common fingerprint are looked at word by word.
        suspects = texts.join(hinted(stored(found, "suspects")), "text_key", "left_semi")
        places = _windows(_hashed(suspects, F.col("text_key")), n).select("text_key", F.posexplode_outer("windows").alias("at", "windows"))
        own = places.join(hinted(stored(owners, "window-owners")), "windows").select(
            "text_key", "at", F.lit(n).alias("n"), "items"
        )
        hits = own if hits is None else hits.unionAll(own)
    new = ["n_words", "n_hit", "items", "contaminated"]
    rows = docs.select([c for c in docs.columns if c not in new]).withColumn("n_words", F.size(plain_words(F.col("text"))).cast("long"))
    none = F.array().cast("array<string>")
    if hits is None:
        return rows.withColumns({"n_hit": F.lit(0).cast("long"), "items": none, "contaminated": F.lit(False)})
    leaks = hits.groupBy("text_key").agg(
        F.collect_set(F.struct("at", "n")).alias("spans"), F.collect_set("items").alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["n"] - 1)))
    leaks = stored(
        leaks.select(
            F.col("text_key").alias("leak_key"),
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        ),
        "leaks",
    )
    return (
        rows.join(hinted(leaks), F.xxhash64("text") == F.col("leak_key"), "left")
        .drop("leak_key")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", none)})
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark."""
    found = find_leaks(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
