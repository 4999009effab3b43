"""Recognising organisation names in news texts with the landed tagger weights.

Each token of a text begins a name, continues one or stands outside.  The weights say what a token, its neighbours,
its letter case and the label before it add to the first two; outside always scores zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.text import combine_text
from tickerflow.operators.records import RECORD_KEY, unify_records
from tickerflow.plans.common import messages
from tickerflow.plans.messages import ENRICHED_TOPICS
from tickerflow.sources.tables import read_table

#: Words with inner dots, as in host names and decimals, and perhaps a last one, as in "Inc.".
NAME_TOKEN = re.compile(r"\w+(?:\.\w+)*\.?")
OUTSIDE, BEGIN, INSIDE = "outside", "begin", "inside"
SPANS = "array<struct<start_char: int, span: string>>"

Weights = dict[str, tuple[int, int]]


def tokens(text: str, weights: Weights) -> list[tuple[int, str]]:
    """Start and text of each token; a last dot stays only on words that the weights list with it."""
    found = [(m.start(), m.group()) for m in NAME_TOKEN.finditer(text)]
    return [(at, w if f"word={w.lower()}" in weights else w.rstrip(".")) for at, w in found]


def _shape(word: str) -> str:
    if word.upper() == word.lower():
        return "none"
    return "upper" if word == word.upper() else "lower" if word == word.lower() else "mixed"


def token_scores(words: list[str], weights: Weights) -> list[tuple[int, int]]:
    """What each token adds for beginning and for continuing a name, whatever the label before it."""
    low = ["", *[w.lower() for w in words], ""]
    scores = []
    for i, word in enumerate(words, 1):
        features = (f"word={low[i]}", f"before={low[i - 1]}", f"after={low[i + 1]}", f"shape={_shape(word)}")
        known = [weights[f] for f in features if f in weights]
        scores.append((sum(b for b, _ in known), sum(i for _, i in known)))
    return scores


def choose_labels(scores: list[tuple[int, int]], weights: Weights) -> list[str]:
    """Each token's best label given the one before it; a name never continues where none has begun.

    The weights were learnt for this order of decisions.  Ties stay outside.
    """
    labels, last = [], OUTSIDE
    for begin, inside in scores:
        more = weights.get(f"last={last}", (0, 0))
        options = {OUTSIDE: 0, BEGIN: begin + more[0]}
        if last != OUTSIDE:
            options[INSIDE] = inside + more[1]
        last = max(options, key=options.get)
        labels.append(last)
    return labels


def find_names(text: str, weights: Weights) -> list[tuple[int, str]]:
    """Start (in code points) and text of each organisation name."""
    found = tokens(text, weights)
    names: list[tuple[int, int]] = []
    for (at, word), label in zip(found, choose_labels(token_scores([w for _, w in found], weights), weights)):
        if label == BEGIN:
            names.append((at, at + len(word)))
        elif label == INSIDE:
            names[-1] = (names[-1][0], at + len(word))
    return [(start, text[start:end]) for start, end in names]


def read_weights(model: DataFrame) -> Weights:
    """The tagger's weights, a few hundred rows whatever the size of the other tables."""
    return {r["feature"]: (r["begin"], r["inside"]) for r in model.select("feature", "begin", "inside").collect()}


def recognise(docs: DataFrame, text: F.Column, weights: Weights) -> DataFrame:
    """One row per organisation name in ``text``: record key, start_char, span and the label ORG."""

    def names(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: [{"start_char": at, "span": name} for at, name in find_names(t or "", weights)])

    spans = F.pandas_udf(names, SPANS)(text)
    found = docs.select(*RECORD_KEY, spans.alias("spans"))
    return found.select(*RECORD_KEY, F.inline("spans")).withColumn("label", F.lit("ORG"))


def recognise_org_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation names in the title and text of news and headline messages, as ``entity_spans`` holds them.

    Redelivered messages count once: their equal spans are dropped, so that no text is shuffled.
    """
    news = unify_records(messages(spark, folder).where(F.col("topic").isin(*ENRICHED_TOPICS)), distinct=False)
    weights = read_weights(read_table(spark, folder, "entity_model"))
    return recognise(news, combine_text("title", "text"), weights).dropDuplicates([*RECORD_KEY, "start_char"])
