"""Lexicon polarity and sentiment labels as native column expressions.

Scoring rule, in integers so the sign test is exact:

1. Tokens are the runs of letters or apostrophes in the lowercased text.
2. A hit is a token that is a polar lexicon word with a weight (a polar
   word whose weight is NULL scores nothing).  Its value is
   ``weight * 13`` when the token before it is an intensifier, otherwise
   ``weight * 10``, clamped to -1000..1000.
3. The token before the hit, skipping one intensifier, decides the sign: a
   negator gives ``-v`` units, anything else ``2v``.
4. ``polarity = sum(units) / (2000 * hits)``, 0.0 without hits or text; the
   label is the sign of ``sum(units)``.

The lexicon is a small fixed table.  It is compiled into a literal map once
per query, so scoring is row-local: no join, no shuffle, no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.patterns import POLARITY_TOKEN

# Largest lexicon compiled into a literal map; a plan holds it once per task.
MAX_LEXICON_WORDS = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Polar word weights plus the intensifier and negator word sets."""

    weights: dict[str, int]
    intensifiers: frozenset[str]
    negators: frozenset[str]

    @classmethod
    def from_frame(cls, lexicon: DataFrame) -> "Lexicon":
        """Collect a (word, weight, kind) table after checking that it is small."""
        rows = lexicon.select("word", "weight", "kind").limit(MAX_LEXICON_WORDS + 1).collect()
        if len(rows) > MAX_LEXICON_WORDS:
            raise ValueError(f"lexicon has more than {MAX_LEXICON_WORDS} words")
        weights = {r.word: int(r.weight) for r in rows if r.kind == "polar" and r.word is not None and r.weight is not None}
        intens = frozenset(r.word for r in rows if r.kind == "intensifier" and r.word is not None)
        negs = frozenset(r.word for r in rows if r.kind == "negator" and r.word is not None)
        return cls(weights, intens, negs)

    def _kind_map(self) -> Column:
        # 1 = intensifier, 2 = negator; polar words are looked up separately.
        entries: dict[str, int] = {w: 1 for w in self.intensifiers}
        entries.update({w: 2 for w in self.negators if w not in entries})
        return _literal_map(entries)

    def _weight_map(self) -> Column:
        return _literal_map(self.weights)


def _literal_map(entries: dict[str, int]) -> Column:
    if not entries:
        return F.create_map().cast("map<string,int>")
    keys = sorted(entries)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(entries[k]) for k in keys]))


def polarity_units(text: Column, lexicon: Lexicon) -> Column:
    """Struct ``(units bigint, hits int)`` of the scoring rule for ``text``.

    One left-to-right ``aggregate`` over the tokens, whose state carries the
    kinds of the two previous tokens, so the work is linear in the text
    length.  Lambdas see only their own arguments and literal maps: an
    outer expression referenced inside a lambda would be evaluated again for
    every element.
    """
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(POLARITY_TOKEN), 0)
    weights = lexicon._weight_map()
    kinds = lexicon._kind_map()
    looked_up = F.transform(
        toks,
        lambda t: F.struct(
            F.try_element_at(weights, t).alias("w"),
            F.coalesce(F.try_element_at(kinds, t), F.lit(0)).alias("k"),
        ),
    )

    def step(acc: Column, x: Column) -> Column:
        w = x["w"]
        after_intens = acc["k1"] == 1
        # least/greatest skip NULLs, so non-hits are masked explicitly.
        raw = w * F.when(after_intens, F.lit(13)).otherwise(F.lit(10))
        v = F.when(w.isNotNull(), F.least(F.greatest(raw, F.lit(-1000)), F.lit(1000)))
        decider = F.when(after_intens, acc["k2"]).otherwise(acc["k1"])
        u = F.when(decider == 2, -v).otherwise(2 * v).cast("bigint")
        return F.struct(
            (acc["units"] + F.coalesce(u, F.lit(0).cast("bigint"))).alias("units"),
            (acc["hits"] + w.isNotNull().cast("int")).alias("hits"),
            x["k"].alias("k1"),
            acc["k1"].alias("k2"),
        )

    start = F.struct(
        F.lit(0).cast("bigint").alias("units"), F.lit(0).alias("hits"), F.lit(0).alias("k1"), F.lit(0).alias("k2")
    )
    state = F.aggregate(looked_up, start, step)
    return F.struct(state["units"].alias("units"), state["hits"].alias("hits"))


def polarity_from_units(units: Column) -> Column:
    """Polarity in [-1, 1] from a ``polarity_units`` struct."""
    return F.when(units["hits"] > 0, units["units"] / (F.lit(2000.0) * units["hits"])).otherwise(F.lit(0.0))


def label_from_units(units: Column) -> Column:
    """'positive', 'negative' or 'neutral' by the sign of the unit sum."""
    return (
        F.when(units["units"] > 0, F.lit("positive"))
        .when(units["units"] < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def polarity(text: Column, lexicon: Lexicon) -> Column:
    """Polarity of ``text`` in [-1, 1]."""
    return polarity_from_units(polarity_units(text, lexicon))


def sentiment_label(text: Column, lexicon: Lexicon) -> Column:
    """Sentiment label of ``text``; NULL and empty text are 'neutral'."""
    return label_from_units(polarity_units(text, lexicon))


def with_sentiment(df: DataFrame, text: Column, lexicon: Lexicon, polarity_col: str = "polarity",
                   label_col: str = "sentiment") -> DataFrame:
    """Add polarity and label columns, scoring each text once."""
    tmp = "__polarity_units"
    return (
        df.withColumn(tmp, polarity_units(text, lexicon))
        .withColumn(polarity_col, polarity_from_units(F.col(tmp)))
        .withColumn(label_col, label_from_units(F.col(tmp)))
        .drop(tmp)
    )
