"""Distributed operators against plain sequential versions on random small inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickerflow.operators.components import connected_components
from tickerflow.operators.dedup import exclude_seen, first_per_key, greedy_two_key_dedup


def sequential_two_key(rows):
    """Scan rows in order; keep a row unless a kept row already used one of its keys."""
    used_a, used_b, kept = set(), set(), []
    for order, a, b, rid in sorted(rows):
        if a in used_a or b in used_b:
            continue
        used_a.add(a)
        used_b.add(b)
        kept.append(rid)
    return sorted(kept)


def test_two_key_dedup_matches_sequential_scan(spark):
    rng = random.Random(3)
    for trial in range(4):
        n = 200
        # Few distinct keys so that chains and repeated pairs are common; key "hot" is very frequent.
        rows = [
            (i, rng.choice(["hot"] * 5 + [f"u{k}" for k in range(40)]), f"h{rng.randint(0, 40)}", i)
            for i in rng.sample(range(10_000), n)
        ]
        df = spark.createDataFrame(rows, "seq int, a string, b string, id int")
        got = sorted(r.id for r in greedy_two_key_dedup(df, "seq", "a", "b", ["id"]).collect())
        assert got == sequential_two_key(rows), trial


def test_first_per_key_and_ledger(spark):
    df = spark.createDataFrame(
        [("k1", 3, "c"), ("k1", 1, "a"), ("k2", 2, "b"), (None, 5, "n"), ("k2", 9, "z")],
        "k string, o int, v string",
    )
    got = {(r.k, r.v) for r in first_per_key(df, ["k"], "o").collect()}
    assert got == {(None, "n"), ("k1", "a"), ("k2", "b")}
    seen = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    left = exclude_seen(df, seen, ["v"])
    assert sorted(r.v for r in left.collect()) == ["b", "c", "n", "z"]


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("L", left)), find(("R", right))
        if a != b:
            parent[a] = b
    groups = {}
    for left, _ in edges:
        groups.setdefault(find(("L", left)), set()).add(left)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain plus random links and a hub shared by many nodes.
    edges = {(f"n{i:03d}", f"k{i}") for i in range(30)} | {(f"n{i + 1:03d}", f"k{i}") for i in range(29)}
    edges |= {(f"n{rng.randint(30, 90):03d}", f"r{rng.randint(0, 25)}") for _ in range(80)}
    edges |= {(f"n{i:03d}", "hub") for i in range(100, 140)}
    df = spark.createDataFrame(sorted(edges), "l string, r string")
    got = {r.l: r.story for r in connected_components(df, "l", "r").collect()}
    assert got == brute_components(sorted(edges))


def test_earlier_polls_top_matches_running_max(spark):
    from datetime import datetime, timedelta

    from tickerflow.streaming.jobs import earlier_polls_top

    rng = random.Random(5)
    start = datetime(2026, 3, 2)
    polls = [(i, start + timedelta(minutes=rng.randint(0, 600)), rng.choice([None, rng.randint(0, 10_000)]))
             for i in range(120)]
    df = spark.createDataFrame(polls, "poll_id int, fetched_at timestamp, top bigint")
    got = {r.poll_id: r.before for r in earlier_polls_top(df).collect()}
    ordered = sorted(polls, key=lambda p: (p[1], p[0]))
    best = None
    for poll_id, _, top in ordered:
        assert got[poll_id] == best, poll_id
        if top is not None:
            best = top if best is None else max(best, top)
