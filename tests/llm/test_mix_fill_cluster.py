"""Source mixing, fill-in-the-middle and clustering against plain sequential versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import documents, frame
from tickerflow.llm import centroids, fill_in_middle, source_mix

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fill_in_middle(spark):
    rng = random.Random(3)
    rows = documents() + [(1000 + i, "".join(rng.choice("aé \n\t<漢😀\x0e\x08!") for _ in range(rng.randint(0, 40)))) for i in range(300)]
    rows += [(2000, "with <S> inside"), (2001, "<<"), (7, "the same number again"), (None, "no number here"), (2002, "long word " * 20000)]
    made = fill_in_middle.fill_in_middle(frame(spark, [(i, t, "x") for i, t in rows], "doc_id long, text string, _row string"))
    got = Counter(tuple(r) for r in made.withColumn("back", fill_in_middle.restored_text(made["output"], made["form"])).collect())
    want = Counter()
    for doc_id, given in rows:
        text, digest = given or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        units = UNIT.findall(text)
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            result = "plain", None, None, text
        elif h[3] % 100 < 80:
            result = "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
        else:
            result = "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"
        want[(doc_id, given, "x", len(units), *result, text)] += 1
    assert got == want
    assert {r[4] for r in got} == {"plain", "spm", "psm"}


def test_fill_in_middle_of_nothing(spark):
    assert fill_in_middle.fill_in_middle(frame(spark, [])).count() == 0


def vectors(rng: np.random.Generator, n: int, spread: float) -> list[tuple[int, list[float]]]:
    centres = rng.normal(size=(6, 64))
    return [(i, (centres[i % 6] + spread * rng.normal(size=64)).astype("f4").tolist()) for i in range(n)]


def sequential_clusters(rows, k=8, rounds=10):
    kept = [(i, np.array([math.floor(1024 * x) for x in v])) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1].tolist()))
    middles = [v for _, v in first[:k]]
    for step in range(rounds + 1):
        sums = defaultdict(list)
        result = []
        for i, v in kept:
            d, c = min((int(((v - m) ** 2).sum()), c) for c, m in enumerate(middles))
            sums[c].append(v)
            result.append((i, c, d))
        if step < rounds:
            middles = [np.sum(sums[c], 0) // len(sums[c]) if c in sums else m for c, m in enumerate(middles)]
    return result, [m.tolist() for m in middles]


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_clusters(spark, monkeypatch, spread):
    rows = vectors(np.random.default_rng(5), 400, spread)
    rows += [(3, rows[3][1]), (None, rows[5][1]), (900, None), (901, [1.0]), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64)]
    found = centroids.cluster_vectors(frame(spark, rows, "vec_id long, embedding array<float>"))
    want, middles = sequential_clusters(rows)
    assert Counter(tuple(r) for r in found.vectors.collect()) == Counter(want)
    assert found.centroids == middles
    assert found.inertia == [sum(d for _, c, d in want if c == k) for k in range(8)]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(frame(spark, [], schema)).vectors.count() == 0
    found = centroids.cluster_vectors(frame(spark, [(1, [0.5] * 64), (2, [0.5] * 64)], schema))
    assert {tuple(r) for r in found.vectors.collect()} == {(1, 0, 0), (2, 0, 0)}


def test_loosening_covers_every_vector_and_beats_full_drift():
    rng = np.random.default_rng(8)
    old = rng.normal(size=(5, 4)) * 10
    new = old + rng.normal(size=(5, 4))
    radius = np.full(5, 2.0)
    worst = centroids.loosening(old, new, radius)
    for i in range(5):
        x = rng.normal(size=(20000, 4))
        x = old[i] + radius[i] * x / np.linalg.norm(x, axis=1)[:, None]
        nearer = [np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1) for j in range(5) if j != i]
        assert np.max(nearer) <= worst[i]
    drift = np.linalg.norm(new - old, axis=1)
    assert sum(worst) < sum(max(np.delete(drift, i)) for i in range(5))


def test_bounds_save_comparisons():
    rng = np.random.default_rng(2)
    middles = np.array([[0, 0], [1000, 0]])
    points = np.concatenate([middles[0] + rng.integers(-50, 50, (100, 2)), middles[1] + rng.integers(-50, 50, (100, 2))])
    clusters, others, _, compared = centroids.assign(points, np.zeros(200, int), np.full(200, -1.0), middles)
    assert compared == 200
    assert centroids.assign(points, clusters, others - 10, middles + 5)[3] == 0


def shares(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_source_mix(spark):
    rng = random.Random(4)
    names = ["hot"] * 12 + ["b", "é", "z", "", None, "tiny"]
    rows = [(i, rng.choice(names) if i % 50 else "tiny", "w " * int(rng.paretovariate(0.9) * 5 % 3000)) for i in range(4000)]
    rows += [(i, "empty", t) for i, t in ((1, None), (2, ""), (3, " \n"))] + [(None, "b", "a b c")] * 400 + [(5, "copies", "one two")] * 7
    docs = frame(spark, rows, "doc_id long, source string, text string")
    got = [tuple(r) for r in source_mix.mix_sources(docs).collect()]
    assert Counter((r[0], r[1], r[2]) for r in got) == Counter((i, s, len(WORD.findall(t or ""))) for i, s, t in rows)
    sizes, taken = Counter(), Counter()
    for _, source, size, _, _, words in got:
        sizes[source] += size
        taken[source] += words
        assert 0 <= words <= 3 * size
    targets = shares(dict(sizes))
    for _, source, _, source_size, target, _ in got:
        assert source_size == sizes[source]
        assert target == pytest.approx(targets[source])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= (4 if source == "copies" else 1), source
    in_part = Counter(s for _, s, size, _, _, words in got if size and words % size)
    assert all(n <= 1 for s, n in in_part.items() if s not in ("copies", "b"))
    again = source_mix.mix_sources(docs.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(got)


def test_source_mix_takes_documents_as_often_as_expected(spark):
    rows = [(i, "a" if i % 2 else "b", "w " * (1 + i % 7)) for i in range(6000)]
    taken = defaultdict(list)
    for r in source_mix.mix_sources(frame(spark, rows, "doc_id long, source string, text string")).collect():
        taken[r["source"], r["size"]].append(r["taken"] / r["size"])
        if r["source"] == "a":
            rate = r["target"] / r["source_size"]
    for size in range(1, 8):
        assert np.mean(taken["a", size]) == pytest.approx(rate, abs=0.1)


def test_source_mix_of_nothing(spark):
    assert source_mix.mix_sources(frame(spark, [], "doc_id long, source string, text string")).count() == 0
