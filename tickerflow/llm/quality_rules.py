"""Quality rules: counts of junk in a text, and its distance from the language it claims to be in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import hinted, stored
from tickerflow.llm.text import after, first, joined, spaced_words
from tickerflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Texts with fewer words say too little about their distribution to be judged by it.
MIN_WORDS_FOR_DISTANCE = 100
#: A common word of a language is short and makes up this share of its short words.
COMMON_CHARS, COMMON_SHARE = 4, 0.01
#: Largest Jensen-Shannon distances (0 to 1) from a language's character classes and common words.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.27, 0.8


def _marks(text: Column) -> Column:
    """The visible ASCII characters of a text but a-z: few, and all that the counts below look at."""
    return F.array_join(F.regexp_extract_all(text, F.lit(r"[\x21-\x60\x7B-\x7E]+"), F.lit(0)), "")


def _without(marks: Column, others: str) -> Column:
    return F.char_length(F.regexp_replace(marks, others, ""))


def _classes(text: Column, marks: Column) -> Column:
    """Sizes of a text's character classes: A-Z, digits, punctuation, extra bytes of non-ASCII, the rest."""
    upper, digits = _without(marks, "[^A-Z]+"), _without(marks, "[^0-9]+")
    rest = F.char_length(text) - F.char_length(marks)
    sizes = (upper, digits, F.char_length(marks) - upper - digits, F.octet_length(text) - F.char_length(text), rest)
    return F.array(*[c.cast("double") for c in sizes])


def _repeated_words(grams: Column) -> Column:
    """Words in 3-word windows that a text has twice or more, from the windows' hashes.

    The windows are sorted as single numbers, the hash's upper bits before the
    place, and neighbours are then compared in full.
    """
    places = (1 << 28) - 1
    keys = F.sort_array(F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~places)).bitwiseOR(i.cast("long"))))
    twins = F.zip_with(
        keys,
        after(keys, 1),
        lambda a, b: F.when(
            F.shiftright(a, 28) == F.shiftright(b, 28),
            F.array(a.bitwiseAND(F.lit(places)).cast("int"), b.bitwiseAND(F.lit(places)).cast("int")),
        ),
    )
    equal = F.filter(F.array_compact(twins), lambda p: F.get(grams, p[0]) == F.get(grams, p[1]))
    starts = F.array_distinct(F.flatten(equal))
    covered = F.concat(starts, F.transform(starts, lambda i: i + 1), F.transform(starts, lambda i: i + 2))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(F.size(F.array_distinct(covered)))


def _distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms of one length, which need not be normalised; 1 if ``a`` is empty."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def shares_of(values: Column) -> Column:
        whole = F.array_repeat(total(values), F.size(values))
        return F.zip_with(values, whole, lambda x, n: F.try_divide(x, n))

    shares = F.zip_with(shares_of(a), shares_of(b), lambda p, q: F.struct(p.alias("p"), q.alias("q")))
    divergence = F.aggregate(shares, F.lit(0.0), lambda s, x: s + (part(x["p"], x["q"]) + part(x["q"], x["p"])) / 2)
    return F.when(total(a) == 0, 1.0).otherwise(F.sqrt(F.greatest(divergence, F.lit(0.0))))


def language_references(docs: DataFrame) -> DataFrame:
    """Character classes and common words of each language, over all its documents.

    Returns (_language, _ref_classes, _common, _ref_words); documents without a
    language make up one of their own.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("_language"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.withColumn("m", _marks(F.col("text"))).select("_language", _classes(F.col("text"), F.col("m")).alias("c"))
    sizes = sizes.groupBy("_language").agg(F.array(*[F.sum(F.col("c")[i]) for i in range(5)]).alias("_ref_classes"))
    words = texts.select("_language", F.explode(spaced_words(F.col("text"))).alias("word")).where(F.char_length("word") <= COMMON_CHARS)
    counts = stored(words.groupBy("_language", "word").count(), "short-words")
    totals = counts.groupBy("_language").agg(F.sum("count").alias("total"))
    common = (
        counts.join(hinted(stored(totals, "short-word-totals")), "_language")
        .where(F.col("count") >= COMMON_SHARE * F.col("total"))
        .groupBy("_language")
        .agg(F.array_sort(F.collect_list(F.struct("word", F.col("count").cast("double").alias("n")))).alias("top"))
    )
    return sizes.join(common, "_language", "left").select(
        "_language", "_ref_classes", F.col("top.word").alias("_common"), F.col("top.n").alias("_ref_words")
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Count signs of junk in each text and compare it with its language.

    A text fails the base rules with fewer than ``MIN_WORDS`` words, or with
    more than ``MAX_REPEAT_PERCENT`` of them in repeated 3-word windows.  One of
    at least ``MIN_WORDS_FOR_DISTANCE`` words also fails if its histogram of
    character classes or of common words is too far, by Jensen-Shannon distance,
    from that of all documents with its ``lang``.

    Returns the columns of ``docs`` and n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, class_distance, word_distance, base_failed and
    kept, one row for each row.  A null text has no words; documents without a
    language are compared with one another.  Added columns replace columns of
    ``docs`` that have their names.
    """
    references = hinted(stored(language_references(docs), "language-references"))
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    own = docs.select([c for c in docs.columns if c not in new])
    marked = (
        own.join(references, F.coalesce(F.col("lang").cast("string"), F.lit("")) == F.col("_language"), "left")
        .withColumns({"_words": spaced_words(F.col("text")), "_lines": lines, "_marks": _marks(text)})
        .withColumn("_grams", joined(joined(F.col("_words"), after(F.col("_words"), 1)), after(F.col("_words"), 2)))
        .withColumn("_grams", first(F.col("_grams"), F.size("_words") - 2))
        .withColumn("_classes", _classes(text, F.col("_marks")))
        .withColumn("_known", F.filter("_words", lambda w: F.array_contains("_common", w)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _without(F.col("_marks"), r"[^#*$%&|<>]+").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_grams")).cast("long"),
            "_counts": F.transform("_common", lambda c: F.size(F.filter("_known", lambda w: w == c)).cast("double")),
        })
        .withColumns({
            "class_distance": _distance(F.col("_classes"), F.col("_ref_classes")),
            "word_distance": _distance(F.col("_counts"), F.col("_ref_words")),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        })
    )
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (F.coalesce("word_distance", F.lit(1.0)) > MAX_WORD_DISTANCE)
    kept = ~F.col("base_failed") & ~((F.col("n_words") >= MIN_WORDS_FOR_DISTANCE) & far)
    return marked.withColumn("kept", kept).select(*own.columns, *new)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict for every document."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")


def well_written(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules; their columns are unchanged.

    The verdicts are stored before rows are dropped: a filter on them would be
    pushed below the counts and repeat each of them many times.
    """
    rows = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return stored(judge_quality(rows).select("_row", "kept"), "quality-verdicts").where("kept").select("_row.*")
