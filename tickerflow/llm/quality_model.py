"""A quality score learnt from document labels, by attention over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import modest_batches, stored
from tickerflow.llm.hashing import slices, split_words
from tickerflow.sources.tables import read_table

PASSAGE_WORDS = 32
#: Labelled documents that the model is fitted on at most, each with all its passages.
FIT_DOCUMENTS = 4000
#: Passages after which a fit step goes on with the next part of the documents, to save memory.
PART_PASSAGES = 50_000
HIDDEN, GATE, STEPS, RATE = 16, 8, 400, 0.02
GOOD_SCORE = 0.7
#: Characters that make up a class each; other bytes are letters outside ASCII.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",;:", "!?", "'\"`", "()[]{}<>", "|", "/\\_-=+", "#$%&*@^~")
_CLASS = np.full(256, len(CLASSES), np.int64)
for _i, _chars in enumerate(CLASSES):
    _CLASS[np.frombuffer(_chars.encode(), np.uint8)] = _i
FEATURES = len(CLASSES) + 4


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages begin; a text without words is one empty passage."""
    words = split_words(texts)
    count = np.diff(words.first)
    passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(passages)])
    of = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(of)) - words.first[of]
    passage = bounds[of] + place // PASSAGE_WORDS
    total = int(bounds[-1])
    out = np.zeros((total, FEATURES), np.float32)
    if not len(of):
        return out, bounds
    lengths = words.ends - words.starts
    inside = np.repeat(passage, lengths)
    at = np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    kinds = len(CLASSES) + 1
    sizes = np.bincount(inside * kinds + _CLASS[words.data[at]], minlength=total * kinds).reshape(total, kinds)
    n = np.bincount(passage, minlength=total)
    grid = np.arange(total * PASSAGE_WORDS, dtype=np.uint64).reshape(total, PASSAGE_WORDS)
    grid[passage, place % PASSAGE_WORDS] = words.hashes
    grid.sort(axis=1)
    some = np.maximum(n, 1)
    all_bytes = np.maximum(sizes.sum(axis=1), 1)
    out[:, :kinds] = np.sqrt(sizes / all_bytes[:, None])
    out[:, kinds] = np.minimum(all_bytes / some / 10, 3)
    out[:, kinds + 1] = (grid[:, 1:] == grid[:, :-1]).sum(axis=1) / some
    out[:, kinds + 2] = n / PASSAGE_WORDS
    return out, bounds


class PassageAttention:
    """Multiple-instance model: encoded passages, gated attention weights, and a logistic score of their weighted mean."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"w": (FEATURES, HIDDEN), "b": (HIDDEN,), "v": (HIDDEN, GATE), "u": (HIDDEN, GATE), "a": (GATE,), "c": (HIDDEN,), "d": (1,)}
        self.weights = {k: rng.normal(0, 0.3, s) if k not in "bd" else np.zeros(s) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        e = (t * g) @ p["a"]
        sizes = np.diff(bounds)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, bounds[:-1]), sizes))
        attention = e / np.repeat(np.add.reduceat(e, bounds[:-1]), sizes)
        z = np.add.reduceat(attention[:, None] * h, bounds[:-1])
        return {"h": h, "t": t, "g": g, "attention": attention, "z": z, "score": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))}

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward(x, bounds)["score"]

    def _slopes(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, total: int) -> dict[str, np.ndarray]:
        """What some of ``total`` documents add to the gradient of the mean log loss."""
        p, sizes = self.weights, np.diff(bounds)
        f = self._forward(x, bounds)
        error = (f["score"] - labels) / total
        dz = np.repeat(error[:, None] * p["c"], sizes, axis=0)
        mean = np.repeat(f["z"], sizes, axis=0)
        de = f["attention"] * ((f["h"] - mean) * dz).sum(axis=1)
        gate = de[:, None] * p["a"]
        dv, du = gate * f["g"] * (1 - f["t"] ** 2), gate * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["attention"][:, None] * dz + dv @ p["v"].T + du @ p["u"].T) * (1 - f["h"] ** 2)
        return {"w": x.T @ dh, "b": dh.sum(axis=0), "v": f["h"].T @ dv, "u": f["h"].T @ du,
                "a": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ error, "d": np.array([error.sum()])}

    def fit(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> None:
        """Minimise the mean log loss with Adam."""
        p = self.weights
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        edges = np.unique([*np.searchsorted(bounds, np.arange(0, bounds[-1], PART_PASSAGES)), len(labels)])
        for step in range(1, STEPS + 1):
            parts = [
                self._slopes(x[bounds[i] : bounds[j]].astype(np.float64), bounds[i : j + 1] - bounds[i], labels[i:j], len(labels))
                for i, j in zip(edges[:-1], edges[1:])
            ]
            for k in p:
                slope = sum(part[k] for part in parts)
                one, two = moments[k]
                one += 0.1 * (slope - one)
                two += 0.01 * (slope**2 - two)
                p[k] = p[k] - RATE * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x, bounds = encode_passages(batch.column("text"))
        packed = [x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], ["label", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> PassageAttention:
    """Fit the model on a bounded sample of labelled documents.

    ``labels`` has doc_id and label (0 or 1); null labels are ignored, and of
    repeated ones the least counts.  Without any label all scores are 0.5.
    """
    modest_batches(docs)
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.min("label").cast("double").alias("label"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS), "labelled")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    sample = rows.mapInArrow(_fit_rows, "label double, passages binary").toPandas()
    model = PassageAttention()
    if not len(sample):
        model.weights["c"] *= 0
        return model
    # The order of rows depends on the cluster, the fit should not.
    sample = sample.sort_values(["label", "passages"])
    parts = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in sample["passages"]]
    model.fit(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), sample["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: PassageAttention) -> DataFrame:
    """Score whole texts.

    Returns (doc_id, score), one row for each row; null and empty texts count as
    one passage without words.  Other columns are ignored.
    """
    modest_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(*encode_passages(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels no fit sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and predicted label of every document; the model is fitted on those not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
