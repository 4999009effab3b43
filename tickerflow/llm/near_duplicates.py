"""Near-duplicate documents: an inverted join on the coordinates of MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.frames import hinted, modest_batches, stored
from tickerflow.llm.hashing import mix, seeds, slices, split_words
from tickerflow.operators.components import component_labels
from tickerflow.sources.tables import read_table

COORDINATES = 32
#: Equal coordinates that a pair needs.  A pair of similarity 0.8 has fewer than 12 of 32 about once in 10**8.
MATCHES = 12
#: Differing bits of 128 that a pair may have, four bits for each coordinate; similarity 0.8 gives
#: about 13, and more than this less than once in 10**6; unrelated texts have about 64.
SKETCH_BITS = 44


def _sets(batch: pa.RecordBatch, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = split_words(batch.column("text"), lower=True)
    grams, whole = words.ngrams(shingle)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= shingle:
            out.append(np.unique(grams[a:b][whole[a:b]]))
        elif b > a:
            out.append(words.spans(np.array([a]), np.array([b])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _signatures(shingle: int):
    orders = seeds(COORDINATES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch, shingle)
            sizes = np.array([len(s) for s in sets])
            filled = sizes > 0
            lists = np.zeros((len(sets), COORDINATES), np.uint64)
            if filled.any():
                every = np.concatenate(sets)
                first = np.cumsum(sizes)[filled] - sizes[filled]
                for c, order in enumerate(orders):
                    lists[filled, c] = mix(np.minimum.reduceat(every * order, first) + np.uint64(c))
            places = np.uint64(2) * np.arange(COORDINATES, dtype=np.uint64)
            sketches = [np.bitwise_or.reduce((lists >> np.uint64(low) & np.uint64(3)) << places, axis=1) for low in (0, 2)]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            values = pa.array(lists.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(keys, pa.binary()),
                    *[pa.array(sketch.view(np.int64)) for sketch in sketches],
                    pa.ListArray.from_arrays(np.arange(0, len(values) + 1, COORDINATES, dtype=np.int32), values),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch", "sketch2", "lists"],
            )

    return run


def _packed_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = [s.tobytes() for s in _sets(batch, shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "members"])

    return run


def _members(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch, shingle)
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["id", "member"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    needed = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate-ids")
    sets = docs.join(hinted(needed), "doc_id", "left_semi").mapInArrow(_packed_sets(shingle), "doc_id long, members binary")
    sets = sets.dropDuplicates(["doc_id"])
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


def _rarest(docs: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The rarest shingles of each node, with their places in the order from rare to frequent.

    Sets in which ``percent`` of the union is common first agree on a shingle
    at one of these places.  Shingles that no other node has come first in the
    order and can't be common, so they only move the places of the others.
    """
    ids = stored(nodes.select(F.col("id").alias("doc_id")).distinct(), "candidate-ids")
    members = docs.join(hinted(ids), "doc_id", "left_semi").mapInArrow(_members(shingle), "id long, member long")
    counts = members.groupBy("member").agg(F.count("*").alias("documents")).where("documents > 1")
    common = members.join(counts, "member").groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("documents", "member"))).alias("common")
    )
    return (
        nodes.join(common, "id")
        .withColumn("own", F.expr("n - size(common)"))
        .withColumn("tried", F.expr(f"int(greatest(0, n * {100 - percent} div 100 + 1 - own))"))
        .select("id", "n", "sketch", "sketch2", "label", "own", F.posexplode(F.expr("slice(common, 1, tried)")).alias("at", "rare"))
        .select("id", "n", "sketch", "sketch2", "label", F.expr("own + at + 1").alias("place"), "rare.member")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Two documents are linked when ``percent`` of the union of their distinct
    ``shingle``-word windows is common to both (A-Z lower-cased; a shorter text
    is one shingle).  Documents with equal sets become one class first.  Each
    class is posted under its signature's coordinate-value pairs, of which only
    the rarest are kept: two classes that agree in ``MATCHES`` coordinates meet
    in at least one of those.  Long lists are not expanded: members first meet
    only the list's smallest member.  Those that still have a likely partner in
    another component then meet where they share one of their rarest shingles, early
    enough for the similarity asked for.  Every link is confirmed on the full sets.

    Returns (doc_id, n_shingles, component_id, kept): the smallest doc_id that
    can be reached, and whether it is the document itself.  A null or empty
    text has an empty set and is linked with nothing, as is a row without
    doc_id, whose component is null and which is kept.  Rows that repeat a
    doc_id count as one document.  Other columns are ignored.
    """
    modest_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = stored(
        docs.mapInArrow(
            _signatures(shingle), "doc_id long, n_shingles long, set_key binary, sketch long, sketch2 long, lists array<long>"
        ),
        "signatures",
    )
    linked = marked.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = linked.groupBy("set_key").agg(F.min("doc_id").alias("id"))
    classes = stored(classes, "classes")
    posts = (
        linked.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        # A set of n is at most n / (n + 1) like another, and equal sets are one class already.
        .where(f"{100 - percent} * n_shingles >= {percent}")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch", "sketch2", F.explode("lists").alias("list"))
        .distinct()
    )
    shared = posts.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    rare = Window.partitionBy("id").orderBy("length", "list")
    alone = COORDINATES - F.count("*").over(Window.partitionBy("id"))
    posts = stored(
        posts.join(shared, "list")
        .withColumns({"place": F.row_number().over(rare) + alone})
        .where(F.col("place") <= COORDINATES - MATCHES + 1)
        .select("id", "n", "sketch", "sketch2", "list"),
        "postings",
    )
    alike = (
        f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
        f" AND bit_count(x.sketch ^ y.sketch) + bit_count(x.sketch2 ^ y.sketch2) <= {SKETCH_BITS}"
    )
    heads = posts.groupBy("list").agg(F.min(F.struct("id", "n", "sketch", "sketch2")).alias("head")).select("list", "head.*")
    stars = posts.alias("x").join(heads.alias("y"), "list").where(f"x.id > y.id AND {alike}")
    links = stored(_links(stars.selectExpr("x.id AS a", "y.id AS b").distinct(), docs, shingle, percent), "links")
    labels = component_labels(links)

    posts = posts.join(labels, F.col("id") == F.col("node"), "left").select(
        "id", "n", "sketch", "sketch2", "list", F.coalesce("label", "id").alias("label")
    )
    posts = stored(posts, "postings")
    mixed = posts.groupBy("list").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    posts = stored(posts.join(mixed.select("list"), "list", "left_semi"), "postings")
    paired = posts.alias("x").join(posts.alias("y"), F.expr(f"x.list = y.list AND x.label != y.label AND {alike}"), "left_semi")
    nodes = stored(paired.select("id", "n", "sketch", "sketch2", "label").distinct(), "open-classes")
    posts = stored(_rarest(docs, nodes, shingle, percent), "postings")
    mixed = posts.groupBy("member").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    posts = posts.join(mixed.select("member"), "member", "left_semi")
    most = "(1 + least(x.n - x.place, y.n - y.place))"
    rest = posts.alias("x").join(posts.alias("y"), "member").where(
        f"x.id > y.id AND x.label != y.label AND {alike} AND 100 * {most} >= {percent} * (x.n + y.n - {most})"
    )
    more = _links(rest.selectExpr("x.id AS a", "y.id AS b").distinct(), docs, shingle, percent)
    labels = component_labels(stored(links.union(more), "links"))

    found = classes.join(labels, F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("label", "id").alias("component_id")
    )
    return marked.join(found, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents by two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=2)


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without all but the first of each near-duplicate group; their columns are unchanged."""
    dropped = stored(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(hinted(dropped), "doc_id", "left_anti").select(docs.columns)
