"""Full-text search over the unified records, answered from a stored index.

An index folder holds three tables::

    postings    term, record key, times in the record, terms in the record; sorted by term
    terms       term, records that hold it
    totals      one row: records with a term, and their mean number of terms

Ranking weighs rare terms more, lets repeats count less and less, and favours short records (BM25).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.patterns import WORD
from tickerflow.functions.text import combine_text
from tickerflow.operators.records import RECORD_KEY
from tickerflow.plans.analytics import UNIFIED_RECORDS_SQL
from tickerflow.plans.common import records
from tickerflow.session import new_work_dir
from tickerflow.sources.tables import read_table

#: How fast repeats of a term stop counting, and how much long records are held back.
REPEATS = 1.2
LENGTH_SHARE = 0.75


def terms(*parts: str) -> F.Column:
    """Runs of letters, digits or underscores in the lowercased parts.

    A capital dotted I becomes a plain i; lowercasing alone would split the word after it.
    """
    return F.regexp_extract_all(F.lower(F.translate(combine_text(*parts), "İ", "i")), F.lit(WORD), 0)


def build_index(docs: DataFrame, path: str) -> None:
    """Write the index of ``docs`` (one row per record key, with title and text) to the new folder ``path``.

    Postings are split by ranges of term and key together, so a term that most records hold fills several files.
    """
    spark = docs.sparkSession
    words = docs.select(*RECORD_KEY, terms("title", "text").alias("words"))
    held = words.select(*RECORD_KEY, F.size("words").alias("length"), F.explode("words").alias("term"))
    postings = held.groupBy(*RECORD_KEY, "term").agg(F.count("*").alias("times"), F.first("length").alias("length"))
    postings.repartitionByRange("term", *RECORD_KEY).sortWithinPartitions("term").write.parquet(f"{path}/postings")
    postings = spark.read.parquet(f"{path}/postings")
    postings.groupBy("term").agg(F.count("*").alias("records")).write.parquet(f"{path}/terms")
    lengths = postings.groupBy(*RECORD_KEY).agg(F.first("length").alias("length"))
    lengths.agg(F.count("*").alias("records"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search(queries: DataFrame, query: str, path: str, k: int = 10) -> DataFrame:
    """For each distinct text in the column ``query``, the ``k`` best records of the index at ``path``.

    A record is a hit if it holds any term of the query; ties go to the smaller record key.
    """
    spark = queries.sparkSession
    totals = spark.read.parquet(f"{path}/totals").first()
    asked = queries.select(query).distinct().select(query, F.explode(F.array_distinct(terms(query))).alias("term"))
    held = asked.join(spark.read.parquet(f"{path}/terms"), "term")
    rarity = F.log(1 + (F.lit(totals["records"]) - F.col("records") + 0.5) / (F.col("records") + 0.5))
    hits = held.withColumn("rarity", rarity).join(spark.read.parquet(f"{path}/postings"), "term")
    length = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(totals["mean_length"])
    score = F.col("rarity") * F.col("times") / (F.col("times") + REPEATS * length)
    scored = hits.groupBy(query, *RECORD_KEY).agg(F.round(F.sum(score), 6).alias("score"))
    best = Window.partitionBy(query).orderBy(F.col("score").desc(), *RECORD_KEY)
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(query, "rank", *RECORD_KEY, "score")


def ranked_company_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten records that match each listed company's name best, from a newly built index."""
    path = new_work_dir(spark, "search-index")
    build_index(records(spark, folder), path)
    return search(read_table(spark, folder, "tickers"), "company", path)


# The same ranking in plain SQL (DuckDB), without an index.
RANKED_COMPANY_SEARCH_SQL = rf"""
WITH recs AS ({UNIFIED_RECORDS_SQL}),
words AS (
  SELECT topic, "partition", "offset",
         unnest(regexp_extract_all(lower(concat_ws(' ', title, text)), '[\p{{L}}\p{{N}}_]+')) AS term FROM recs
),
lengths AS (SELECT topic, "partition", "offset", count(*) AS d FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS n_docs, avg(d) AS a FROM lengths),
held AS (SELECT topic, "partition", "offset", term, count(*) AS f FROM words GROUP BY ALL),
common AS (SELECT term, count(*) AS n FROM held GROUP BY ALL),
asked AS (
  SELECT DISTINCT company, unnest(regexp_extract_all(lower(company), '[\p{{L}}\p{{N}}_]+')) AS term FROM tickers
),
scored AS (
  SELECT company, topic, "partition", "offset",
         round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * d / a))), 6) AS score
  FROM asked JOIN common USING (term) JOIN held USING (term) JOIN lengths USING (topic, "partition", "offset"), totals
  GROUP BY ALL
)
SELECT company, row_number() OVER (PARTITION BY company ORDER BY score DESC, topic, "partition", "offset") AS rank,
       topic, "partition", "offset", score
FROM scored QUALIFY rank <= 10
"""
