"""Each operator against a plain sequential version of what it promises."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import documents, frame
from tickerflow.llm import (
    decontamination, licenses, line_dedup, near_duplicates, packing, personal_data, quality_model,
    quality_rules, substring_dedup, url_filter,
)

SPACED, PLAIN = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_common_lines(docs, rows):
    def keys(text):
        return [low(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]

    counts = Counter(k for _, t in rows for k in set(keys(t)))
    got = by_id(line_dedup.drop_common_lines(docs, min_documents=4))
    assert len(got) == len(rows)
    assert sum(r["n_dropped"] for r in got.values()) > 10
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x, k in zip(lines, keys(text)) if not k or counts[k] < 4]
        assert (got[doc_id]["n_lines"], got[doc_id]["n_dropped"]) == (len(lines), len(lines) - len(keep))
        assert (got[doc_id]["text"] or "") == "\n".join(keep)


def test_first_document_keeps_common_lines(spark, rows):
    def keys(text):
        return [low(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]

    rows = [(-i, t) for i, t in rows] + [(None, "Subscribe to our letter\nonly here"), *[(None, "no number\nat all")] * 4]
    counts, first = Counter(k for _, t in rows for k in set(keys(t))), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for k in keys(text):
            first.setdefault(k, doc_id)
    want = [
        (i, "\n".join(x for x, k in zip((t or "").split("\n"), keys(t)) if not k or counts[k] < 4 or first.get(k) == i))
        for i, t in rows
    ]
    got = [(r["doc_id"], r["text"] or "") for r in line_dedup.drop_common_lines(frame(spark, rows), min_documents=4, keep_first=True).collect()]
    assert Counter(got) == Counter(want)
    assert sum(t.lower().count("subscribe to our letter") for _, t in got) == 1


@pytest.mark.parametrize("short_items", [False, True])
def test_leaks(spark, docs, rows, short_items):
    texts = [t for _, t in rows if t]
    items = [("b", " ".join(PLAIN.findall(low(texts[3]))[15:40])), ("a", texts[0]), ("c", "nothing of it is here at all in any of them"),
             ("b", " ".join(PLAIN.findall(low(texts[3]))[15:40])), ("n", None), ("e", " , "), (None, texts[1])]
    items += [("s1", "Changed"), ("s7", " ".join(PLAIN.findall(low(texts[0]))[:7])), ("s4", "word WORD, word")] if short_items else []
    windows = defaultdict(set)
    for item, text in items:
        words = tuple(PLAIN.findall(low(text)))
        if item and words:
            n = min(10, len(words))
            for i in range(len(words) - n + 1):
                windows[words[i : i + n]].add(item)
    got = by_id(decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string")))
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words, hit, found = tuple(PLAIN.findall(low(text))), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(words[i : i + n]):
                    hit.update(range(i, i + n))
                    found |= own
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == (len(words), len(hit), sorted(found), bool(hit))
    assert sum(r["contaminated"] for r in got.values()) > 5


def test_quality_counts(spark, rows):
    docs = frame(spark, [(i, t, "en" if i % 3 else None) for i, t in rows], "doc_id long, text string, lang string")
    got = by_id(quality_rules.judge_quality(docs))
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = SPACED.findall(text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])
        assert 0 <= (r["class_distance"] or 0) <= 1 + 1e-9


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, size=1024).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert set(by_doc) == {i for i, _ in rows}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids)) and p["length"] > 0
            part = ids[at : at + p["length"]]
            assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
            at += p["length"]
        assert at == len(ids)
    padding = total = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 1024
        total += at
        padding += 0 if at & (at - 1) == 0 else 1024 - at
    assert padding < 0.05 * total


def test_cuts_cost_least():
    import itertools
    import random

    import numpy as np

    rng = random.Random(4)
    for _ in range(30):
        places = [0, *sorted(rng.sample(range(1, 40), 8)), 40]
        costs = [0, *[rng.choice([0, 3, 9]) for _ in range(8)], 0]

        def price(cuts):
            ends = [0, *cuts]
            if any(b - a > 16 for a, b in zip(ends, ends[1:])):
                return 10**9
            return sum(16 - (b - a) + costs[places.index(b)] for a, b in zip(ends, ends[1:]))

        best = min(price([*c, 40]) for n in range(9) for c in itertools.combinations(places[1:-1], n))
        if best < 10**9:
            assert price(packing.choose_cuts(np.array(places), np.array(costs), 16)) == best


def test_url_verdicts(spark):
    urls = {
        "http://A.Example.com/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://x.com": ("x.com", "", None, "allow"),
        "https://x.com/porn/": ("x.com", "/porn/", "com/", "allow"),
        "https://x.net/fr/a#b": ("x.net", "/fr/a", "net/fr/", "block"),
        "https://xxx.org/": ("xxx.org", "/", None, "block"),
        "https://essex.org/sexton": ("essex.org", "/sexton", None, "allow"),
        "https://free-casino.org/": ("free-casino.org", "/", None, "block"),
        "https://free.org/free": ("free.org", "/free", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge_urls(df).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_url_terms_by_topic(spark):
    # Made-up addresses.
    blocked = ["daily-wagers.org/bonuses", "ad-tracker.org/", "adult-videos.org/", "sexy.org/webcam/nudes", "free-lotto.net/"]
    allowed = ["adult-education.org/courses", "bet.org/bets/betting", "track.org/running", "x-ray.org/", "winners.org/awards", "ads.org/"]
    df = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(blocked + allowed)], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(df).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_near_duplicates(docs, rows):
    sets = {}
    for doc_id, text in rows:
        words = SPACED.findall(low(text))
        sets[doc_id] = {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {k: x if v == y else v for k, v in group.items()}
    got = by_id(near_duplicates.near_duplicates(docs, shingle=2))
    assert {i: (len(sets[i]), group[i]) for i in sets} == {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()}


def test_shortest_near_duplicates(spark):
    pairs = [" ".join(f"w{i}x{k}" for k in range(6)) for i in range(40)]
    rows = [("a b c d e", "a b c d e f"), *((p.rsplit(" ", 1)[0], p) for p in pairs), ("g h i j", "g h i j k")]
    docs = frame(spark, [(2 * i + k, text) for i, pair in enumerate(rows) for k, text in enumerate(pair)])
    got = by_id(near_duplicates.near_duplicates(docs, shingle=2))
    # Four of five shingles are common in all pairs but the last, which has three of four.
    assert [i for i, r in sorted(got.items()) if r["kept"]] == [*range(0, 2 * len(rows), 2), 2 * len(rows) - 1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    pages = spark.createDataFrame([], "page_id long, url string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (line_dedup.drop_common_lines(docs), decontamination.find_leaks(docs, items), packing.pack_documents(docs),
                   quality_rules.judge_quality(docs), url_filter.judge_urls(pages), near_duplicates.near_duplicates(docs)):
        assert result.collect() == []


def test_license_phrases(spark, rows):
    said = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    texts = [*(t for _, t in rows), "Under the MIT-License, under (the) mit license. CC BY-NC 4.0", "license mit the under",
             "cc by", "by nc", "Apache License, Version 2.0 cc", "This work is licensed under the GNU General Public License.", "lone gnu general public license"]
    got = by_id(licenses.find_licenses(frame(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        words = PLAIN.findall(low(text))
        places = {(k, p) for k, v in said.items() for p in range(len(words)) if words[p : p + len(v.split())] == v.split()}
        r = got[i]
        assert (r["n_words"], r["places"], r["base_labels"]) == (len(words), sorted(p for _, p in places), sorted({k for k, _ in places}))
        assert set(r["base_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1
    assert got[len(texts) - 2]["labels"] == ["gpl"] and got[len(texts) - 1]["labels"] == []


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_formats(spark, rows):
    import random

    rng = random.Random(5)
    # Made-up addresses and numbers, many of them broken on purpose.
    bits = ["a.b+c@x-y.example.org", "a@b", "a@b.c@d.e", "x@y.zz_q@r.st", "@a.b", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0255.1.1.01", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (988) 555-2485", "+44 20", "+1234567890123456", "é", "\n", "word", "4111111111111111", "12 34", "+", ".", "12345678901234567890"]
    texts = [*(t for _, t in rows), *(rng.choice([" ", "", " é "]).join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(150)), "7" * 30000, "a" * 30000, "1." * 9000]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, m):
        digits = re.sub("[^0-9]", "", m[0])
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    got = by_id(personal_data.find_personal_data(frame(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        slow = len(text or "") >= 18000
        want = [] if slow and "." not in text else [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if passes(k, m)]
        spans = [tuple(s) for s in got[i]["spans"]]
        assert [tuple(s) for s in got[i]["checked"]] == want, text
        assert set(want) <= set(spans)


def test_rare_kind_of_personal_data_among_many_numbers(spark):
    # Made-up addresses and numbers; those in ``alike`` miss the checked format by one letter.
    phones = [f"call +1 555 {i:07d} or 555 {i:07d} now" for i in range(6000)] + ["call +1 555 1234567 now"] * 6000
    emails = [f"write to {name}@mail.example.org today" for name in ("anna", "bela", "carl", "dora", "emil", "fred")]
    alike = [f"write to {name}@m\u00e4il.example.org today" for name in ("gina", "hugo", "ines", "jost")]
    got = by_id(personal_data.find_personal_data(frame(spark, list(enumerate(alike + emails + phones)))))
    for i, text in enumerate(alike):
        assert got[i]["checked"] == []
        assert [tuple(s) for s in got[i]["spans"]] == [("email", 9, text.index(" today"))]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    import random

    rng = random.Random(seed)
    rows = documents(seed, 90) + [(500, " ".join(rng.choices(["se", "la"], k=900))), (501, "se " * 70), (None, "se " * 30)]
    window = 20
    seen, want = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = SPACED.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        want[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = by_id(substring_dedup.drop_repeated_passages(frame(spark, rows)))
    assert {i: (r["n_words"], r["n_removed"], r["kept_text"]) for i, r in got.items()} == want
    assert sum(r["n_removed"] for r in got.values()) > 1000


def test_quality_model_on_held_out_labels(spark):
    import random

    from tests.llm.samples import prose

    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        text, bad = prose(rng, rng.randint(60, 300)), i % 3 == 0
        if bad:
            words = text.split()
            a = rng.randrange(len(words) - 40)
            words[a : a + 40] = [w.upper() + "!!" for w in words[a : a + 40]]
            text = " ".join(words)
        rows.append((i, text))
        labels.append((i, int(not bad)))
    rows += [(900, None), (901, ""), (None, "word")]
    docs = frame(spark, rows)
    model = quality_model.fit_quality(docs, spark.createDataFrame(labels[:300] + [(5, None), (None, 1)], "doc_id long, label int"))
    got = by_id(quality_model.score_quality(docs, model))
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    right = sum((got[i]["score"] >= 0.5) == bool(label) for i, label in labels[300:])
    assert right >= 95


def test_quality_fit_sees_one_bad_passage_of_a_long_text(spark, monkeypatch):
    import numpy as np

    seen = {}
    monkeypatch.setattr(quality_model.PassageAttention, "fit", lambda self, x, bounds, labels: seen.update(x=x, bounds=bounds))
    words = ["word"] * (200 * quality_model.PASSAGE_WORDS)
    at = 101 * quality_model.PASSAGE_WORDS
    words[at : at + quality_model.PASSAGE_WORDS] = ["###"] * quality_model.PASSAGE_WORDS
    quality_model.fit_quality(frame(spark, [(1, " ".join(words))]), spark.createDataFrame([(1, 0)], "doc_id long, label int"))
    assert seen["bounds"].tolist() == [0, 200]
    assert np.flatnonzero((seen["x"] != seen["x"][0]).any(axis=1)).tolist() == [101]


def test_quality_fit_in_parts(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(2)
    bounds = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 30))])
    x, labels = rng.normal(size=(bounds[-1], quality_model.FEATURES)), rng.integers(0, 2, 30)
    monkeypatch.setattr(quality_model, "STEPS", 5)
    scores = []
    for size in (1000, 7, 1):
        monkeypatch.setattr(quality_model, "PART_PASSAGES", size)
        model = quality_model.PassageAttention()
        model.fit(x, bounds, labels)
        scores.append(model.score(x, bounds))
    assert np.allclose(scores[0], scores[1]) and np.allclose(scores[0], scores[2])


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    import random

    import corpus_pipeline
    from tests.llm.samples import prose

    rng = random.Random(3)
    clean = [(i, prose(rng, 200), "en", "a", 1) for i in range(40)]
    copies = [(100 + i, clean[i][1] + " end", "en", "a", 1) for i in range(5)]
    leak = " ".join(PLAIN.findall(low(prose(rng, 15))))
    rows = [*clean, *copies, (200, prose(rng, 100) + " " + leak + " " + prose(rng, 100), "en", "a", 1), (201, "too short", None, None, None), (202, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in clean}


def test_pipeline_keeps_one_of_many_copies(spark):
    import random

    import corpus_pipeline
    from tests.llm.samples import prose

    rng = random.Random(8)
    text = "\n\n".join(prose(rng, 30).replace("\n", " ") for _ in range(5))
    rows = [(i, text, "en", "a", len(text)) for i in range(30, 10, -1)] + [(1, "", "en", "a", 0), (2, None, "en", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.near_dedup(spark, corpus_pipeline.line_dedup(spark, docs, ""), "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, ""), (2, None), (11, text)]


def test_spellings_of_a_word_share_its_token_ids():
    import pyarrow as pa

    # Made up for the test: case, symbols, apostrophes, letters that a mark joins, and a special token.
    texts = ["Word, word. WORD*** it'S caf\u00e9*** \u00d7. x,'s", "H\u0331x h\u0331x T\u0308,", "<|endoftext|>. A<|ENDOFTEXT|>b", None]
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert [len(ids) for ids, _ in words.ids(pa.array(["Word, word. WORD***"]))] == [6]
    assert len(words.known) == 4
    for text in texts:
        (ids, _), = words.ids(pa.array([text], pa.string()))
        assert ids.tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_passage_dedup_shuffles_texts_once(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = substring_dedup.drop_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
        kept.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", plan)
