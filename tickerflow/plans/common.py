"""Loading the inputs every job shares: messages, records, the company list and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.functions.sentiment import Lexicon
from tickerflow.functions.tagging import TickerDictionary
from tickerflow.operators.records import unify_records
from tickerflow.sources.tables import read_table


def ticker_dictionary(spark: SparkSession, folder: str) -> TickerDictionary:
    return TickerDictionary.from_frame(read_table(spark, folder, "tickers"))


def lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return Lexicon.from_frame(read_table(spark, folder, "lexicon"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct record-topic messages in the unified schema."""
    return unify_records(messages(spark, folder))
