"""Jobs on record texts: retagging stored records, the learnt sentiment model and the name tagger."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import normalise
from tickerflow.functions.tagging import TickerDictionary, TickerRow
from tickerflow.functions.text import combine_text
from tickerflow.operators.records import RECORD_KEY
from tickerflow.plans import entities, retag, sentiment_model
from tickerflow.plans.common import records, ticker_dictionary
from tickerflow.sources.tables import read_table


def test_corrected_records_equal_a_full_retagging(spark, sf_small, tmp_path):
    new = ticker_dictionary(spark, sf_small)
    old = TickerDictionary([r for r in new.rows if r.row_no not in retag.ADDED_ROWS])
    renamed = TickerDictionary([TickerRow(r.row_no, r.ticker, r.company, "shares") if r.row_no == 1 else r for r in new.rows])
    path, docs = str(tmp_path / "tagged"), records(spark, sf_small)
    retag.store_tagged(docs, old, path)
    for edit, (before, after) in enumerate([(old, new), (new, renamed)], 1):
        assert retag.apply_edit(spark, path, before, after, edit).count() > 0
        full = after.with_tags(docs.drop("symbols"), combine_text("title", "text"), "symbols")
        now = retag.tagged_records(spark, path)
        assert normalise(now.select(*RECORD_KEY, "symbols").collect()) == normalise(
            full.select(*RECORD_KEY, "symbols").collect()
        )
    assert retag.apply_edit(spark, path, renamed, renamed, 3).count() == 0


def test_model_agrees_with_the_lexicon(spark, sf_small):
    labels = sentiment_model.train_sentiment_model(spark, sf_small)
    posts = read_table(spark, sf_small, "forum_posts").groupBy("post_id").agg(F.min("created_utc").alias("t"))
    later = posts.where(F.timestamp_seconds("t") >= F.lit(sentiment_model.LEARN_UNTIL).cast("timestamp"))
    assert sorted(r[0] for r in labels.select("post_id").collect()) == sorted(r[0] for r in later.select("post_id").collect())
    assert sentiment_model.agreement(labels) >= 0.8


def test_names_join_their_tokens():
    # Made-up weights: capitals begin a name, "inc." and capitals continue one.
    weights = {"shape=mixed": (5, 7), "word=inc.": (-9, 9), "word=the": (-9, -9), "last=begin": (-1, 0)}
    assert entities.find_names("The Acme Works Inc. sold 3.5 to Bolt.", weights) == [(4, "Acme Works Inc."), (32, "Bolt")]
    assert entities.find_names("", weights) == [] == entities.find_names("inc. 7 🐂", weights)


def test_finds_most_landed_names(spark, sf_small):
    """Landed spans come from another recogniser; those that stand in their text should nearly all be found."""
    found = [tuple(r) for r in entities.recognise_org_entities(spark, sf_small).collect()]
    docs = records(spark, sf_small).select(*RECORD_KEY, combine_text("title", "text")).collect()
    text = {tuple(r[:3]): r[3] for r in docs}
    landed = read_table(spark, sf_small, "entity_spans").where("label = 'ORG'")
    spans = {tuple(r) for r in landed.select(*RECORD_KEY, "start_char", "span", "label").collect()}
    real = {s for s in spans if text.get(s[:3], "")[s[3]:].startswith(s[4])}
    assert len(real & set(found)) >= 0.85 * len(real) > 0
    assert all(text[s[:3]][s[3]:].startswith(s[4]) for s in found)
    assert len({s[:4] for s in found}) == len(found)
