"""Keeping first rows: per key, per pair of keys, and against a ledger.

"First" is always an explicit order column (usually a struct such as
``(fetched_at, poll_id, position)``) that is unique per row.  Per-key
choices are aggregations (``min_by``) rather than windows: the partial
aggregate runs before the shuffle, so a key carried by a third of all rows
still sends only one candidate per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import checkpoint_root

# A chain of rows linked through alternating keys needs one round per link.
MAX_ROUNDS = 10_000


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` for each distinct ``keys`` value."""
    cols = [c for c in df.columns]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("__first"))
    return picked.select("__first.*")


def exclude_seen(df: DataFrame, seen: DataFrame, keys: list[str], seen_key: str = "key") -> DataFrame:
    """Rows none of whose ``keys`` values appear in ``seen[seen_key]``.

    One left-anti join per key column: an OR condition would force a nested
    loop join, while equi anti joins shuffle (or broadcast when the ledger
    is small at run time) and are split by adaptive skew handling.
    """
    ledger = seen.select(F.col(seen_key).alias("__seen")).where(F.col("__seen").isNotNull()).distinct()
    out = df
    for k in keys:
        out = out.join(ledger, out[k] == ledger["__seen"], "left_anti")
    return out


def greedy_two_key_dedup(df: DataFrame, order: str, key_a: str, key_b: str, id_cols: list[str]) -> DataFrame:
    """Keep a row only if no earlier kept row shares its ``key_a`` or ``key_b``.

    Rows dropped because of an earlier kept row claim no keys, so chaining
    two single-key dedups is wrong.  The rule is a greedy maximal matching
    with rows as edges between the two key spaces, computed exactly in
    parallel rounds:

    1. keep every remaining row that is the earliest remaining row of both
       its keys (nothing earlier can block it any more);
    2. drop every remaining row that shares a key with a row kept now (it is
       later, so the greedy scan would drop it);
    3. repeat until nothing remains.

    Each round works on ``(order, key_a, key_b, id_cols)`` only and is
    checkpointed to cut lineage.  Returns the ``id_cols`` of kept rows.
    Equality tests use ``(key, order)`` pairs, which are unique, so a hot
    key never lands in one join task.
    """
    checkpoint_root(df.sparkSession)
    # Of the rows sharing both keys only the first can ever be kept: whatever
    # blocks it blocks the later ones, and if it is kept it blocks them.
    # Collapsing them first leaves one row per distinct key pair, so repeated
    # copies of a story cost one aggregation instead of work in every round.
    edges = first_per_key(df.select(order, key_a, key_b, *id_cols), [key_a, key_b], order)
    remaining = edges.checkpoint()
    kept_parts: list[DataFrame] = []
    for _ in range(MAX_ROUNDS):
        if remaining.isEmpty():
            break
        first_a = remaining.groupBy(key_a).agg(F.min(order).alias(order))
        first_b = remaining.groupBy(key_b).agg(F.min(order).alias(order))
        kept = (
            remaining.join(first_a, [key_a, order], "left_semi")
            .join(first_b, [key_b, order], "left_semi")
            .checkpoint()
        )
        kept_parts.append(kept.select(*id_cols))
        remaining = (
            remaining.join(kept.select(key_a).distinct(), key_a, "left_anti")
            .join(kept.select(key_b).distinct(), key_b, "left_anti")
            .checkpoint()
        )
    else:
        raise RuntimeError(f"two-key dedup did not finish within {MAX_ROUNDS} rounds")
    if not kept_parts:
        return df.select(*id_cols).where(F.lit(False))
    out = kept_parts[0]
    for part in kept_parts[1:]:
        out = out.unionByName(part)
    return out
