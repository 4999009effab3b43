"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.decontamination import find_leaks
from tickerflow.llm.frames import stored
from tickerflow.llm.line_dedup import drop_common_lines
from tickerflow.llm.near_duplicates import first_of_each_group
from tickerflow.llm.packing import pack_documents
from tickerflow.llm.quality_rules import well_written
from tickerflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return well_written(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share only in the first of them, and count characters anew.

    A document of which nothing is left is a copy of what others keep, and goes.
    """
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    left = drop_common_lines(docs, keep_first=True).where(r"n_dropped = 0 OR text RLIKE r'\S'")
    return left.withColumn("n_chars", size).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
