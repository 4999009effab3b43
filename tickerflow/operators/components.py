"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import checkpoint_root


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node known to each node.

    The large star of ``u`` moves its larger neighbours, the small star its
    smaller ones and ``u`` itself.  Both keep the components.
    """
    around = edges.select("a", "b")
    if large:
        around = around.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """Smallest node that each node reaches over undirected edges.

    ``pairs`` has two columns of one orderable type.  Returns (node, label) for
    every node that is not itself the smallest of its component.  The number of
    rounds grows with the logarithm of the size of a component, not with its
    longest path; each round is checkpointed, and grouped minimums combine
    before the shuffle, so a node of huge degree is no hot spot.
    """
    checkpoint_root(pairs.sparkSession)
    one, two = (F.col(f"`{c}`") for c in pairs.columns)
    edges = (
        pairs.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).where("a > b").distinct().checkpoint()
    )
    state = None
    while True:
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = now


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``left`` node with the smallest ``left`` node of its component.

    ``edges`` holds (left, right) pairs; two left nodes are linked when they
    share a right node.  Every left node is linked to the smallest one beside
    its right node, which keeps the components with one edge per pair.
    Returns (left, story).
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    firsts = e.groupBy("r").agg(F.min("l").alias("first"))
    labels = component_labels(e.join(firsts, "r").where("l > first").select("l", "first"))
    return (
        e.select("l").distinct().join(labels, F.col("l") == F.col("node"), "left")
        .select(F.col("l").alias(left), F.coalesce("label", "l").alias("story"))
    )
