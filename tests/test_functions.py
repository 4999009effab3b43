"""Row-local expressions on small hand-built rows, checked against plain Python."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickerflow.functions.sentiment import Lexicon, label_from_units, polarity_from_units, polarity_units
from tickerflow.functions.tagging import TickerDictionary, TickerRow, split_aliases, tag_keywords
from tickerflow.functions.text import clean_text, content_hash, strip_emoji, strip_urls
from tickerflow.functions.times import parse_event_time

# A made-up lexicon for the tests.
LEXICON = Lexicon(
    weights={"gain": 60, "loss": -70, "beats": 45, "crash": -100, "strong": 80, "don't": -5},
    intensifiers=frozenset({"very", "really"}),
    negators=frozenset({"not", "never"}),
)


def brute_units(text: str | None, lex: Lexicon) -> tuple[int, int]:
    toks = [t for t in re.findall(r"(?:[^\W\d_]|')+", (text or "").lower())]
    kinds = {w: "i" for w in lex.intensifiers} | {w: "n" for w in lex.negators}
    units = hits = 0
    for i, t in enumerate(toks):
        if t not in lex.weights:
            continue
        hits += 1
        prev = kinds.get(toks[i - 1]) if i >= 1 else None
        v = lex.weights[t] * (13 if prev == "i" else 10)
        v = max(-1000, min(1000, v))
        decider = (kinds.get(toks[i - 2]) if i >= 2 else None) if prev == "i" else prev
        units += -v if decider == "n" else 2 * v
    return units, hits


def test_polarity_matches_brute_force(spark):
    rng = random.Random(7)
    vocab = ["gain", "loss", "beats", "crash", "strong", "very", "really", "not", "never", "the", "stock",
             "don't", "Gain", "NOT", "x1", "é", "$tsla", "--", "gain's"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "   ", "not very gain", "very not gain", "really really crash", "strong!!!gain"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    u = polarity_units(F.col("t"), LEXICON)
    got = {r.i: (r.units, r.hits, r.p, r.label) for r in df.select(
        "i", u["units"].alias("units"), u["hits"].alias("hits"), polarity_from_units(u).alias("p"),
        label_from_units(u).alias("label")).collect()}
    for i, t in enumerate(texts):
        units, hits = brute_units(t, LEXICON)
        label = "positive" if units > 0 else "negative" if units < 0 else "neutral"
        p = units / (2000 * hits) if hits else 0.0
        assert got[i][:2] == (units, hits), t
        assert got[i][2] == pytest.approx(p) and got[i][3] == label, t


# A made-up company list with the awkward shapes real hand-kept lists have.
ROWS = [
    TickerRow(1, "NRVA", "Norvana Systems", "Norvana; NRVA ;"),
    TickerRow(2, "GRN.B", "Green Bay Co", "green bay"),
    TickerRow(3, "Z", "Zed Corp", None),
    TickerRow(4, "KP", "Old Kappa", "oldkappa"),
    TickerRow(5, "KP", "Kappa Partners", "kappa;Kappa"),
    TickerRow(6, "STRS", "Straßburg AG", "Straßburg"),
    TickerRow(7, "MONTANE-AUTO", "Montane Auto", "montane"),
]



def brute_word_mode(text: str | None) -> list[str]:
    latest = {}
    for r in ROWS:
        latest[r.ticker.upper()] = r
    up, lo = (text or "").upper(), (text or "").lower()
    out = set()

    def bounded(hay, needle):
        for m in re.finditer(re.escape(needle), hay):
            a, b = m.start(), m.end()
            if (a == 0 or not re.match(r"\w", hay[a - 1])) and (b == len(hay) or not re.match(r"\w", hay[b])):
                return True
        return False

    for t, r in latest.items():
        if bounded(up, t) or any(bounded(lo, a) for a in split_aliases(r.aliases)):
            out.add(t)
    return sorted(out)


def test_word_mode_matches_brute_force(spark):
    texts = [
        "NRVA up", "nrva up", "$NRVA!", "NRVA_X", "xNRVA", "GRN.B rallies", "GRN.BX", "grn.b", "Green Bay wins",
        "greenbay", "Z", "z", "Zed", "A-Z", "kappa rises", "oldkappa gone", "Kappa's", "STRASSBURG",
        "straßburg news", "Montane-Auto deal", "MONTANE-AUTO", "montane", None, "", "norvana; kappa ; z",
        "ÉNRVA", "NRVA GRN.B", "1NRVA", "NRVA2",
    ]
    tickers = TickerDictionary(ROWS)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.s) for r in tickers.with_tags(df, F.col("t"), "s", "word").collect()}
    direct = {r.i: list(r.s) for r in df.select("i", tickers.tag_word(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_word_mode(t), t
        assert direct[i] == got[i], t


def test_keywords_keep_list_order(spark):
    df = spark.createDataFrame([("I hold TSLA and aapl, investing",), (None,)], "t string")
    got = [list(r.k) for r in df.select(tag_keywords(F.col("t"), ["stocks", "investing", "AAPL", "TSLA"]).alias("k")).collect()]
    assert got == [["investing", "AAPL", "TSLA"], []]


def test_time_forms(spark):
    cases = {
        "2026-03-02T06:59:33Z": datetime(2026, 3, 2, 6, 59, 33),
        "2026-03-02T06:59:33.5Z": datetime(2026, 3, 2, 6, 59, 33, 500000),
        "2026-03-02 06:59:33+00:00": datetime(2026, 3, 2, 6, 59, 33),
        "2026-03-02T06:59:33.123456+00:00": datetime(2026, 3, 2, 6, 59, 33, 123456),
        "1772434773": datetime(2026, 3, 2, 6, 59, 33),
        "1772434773.25": datetime(2026, 3, 2, 6, 59, 33, 250000),
        "Mon, 02 Mar 2026 06:59:33 +0000": datetime(2026, 3, 2, 6, 59, 33),
        "2 Mar 2026 06:59:33 GMT": datetime(2026, 3, 2, 6, 59, 33),
        "None": None,
        "2026-03-02T06:59:33+01:00": None,
        "yesterday": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_text_helpers(spark):
    row = spark.createDataFrame([("Hi 🔥 see https://x.example/a and www.y.example ok",)], "t string").select(
        strip_urls("t").alias("u"), strip_emoji("t").alias("e"), clean_text(F.col("t")).alias("c"),
        content_hash(F.lit("ab"), F.lit("c")).alias("h1"), content_hash(F.lit("a"), F.lit("bc")).alias("h2"),
    ).first()
    assert row.u == "Hi 🔥 see  and  ok"
    assert row.e == "Hi  see https://x.example/a and www.y.example ok"
    assert row.c == "hi 🔥 see ok"
    assert row.h1 == row.h2
