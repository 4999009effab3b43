"""Removal of passages that stand earlier in the corpus, found by equal blocks and windows of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.frames import modest_batches, stored
from tickerflow.llm.hashing import Words, mix, slices, split_words
from tickerflow.sources.tables import read_table

#: Words of a passage that counts as repeated.
WINDOW = 20
#: Words of an anchor.  Each window has the anchor with the least hash in it.
GRAM = 6
_PLACE_BITS = np.uint64(28)


@dataclass
class Blocks:
    """Blocks of some texts: the windows ``first`` to ``last`` share the anchor at word ``anchor`` of text ``text``."""

    text: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    content: np.ndarray
    gram: np.ndarray


def find_blocks(words: Words, window: int) -> Blocks:
    """Cut texts into blocks of windows with one anchor.

    ``content`` hashes all words that the block's windows can reach, so equal
    contents have equal windows.  Anchors depend on the words alone, so two equal
    windows always have equal anchors.
    """
    count = len(words.hashes)
    if count < window:
        none = np.zeros(0, np.int64)
        return Blocks(none, none, none, none, none, none)
    grams, _ = words.ngrams(GRAM)
    least = ((grams >> _PLACE_BITS) << _PLACE_BITS) | np.arange(count, dtype=np.uint64)
    size, reach = 1, window - GRAM + 1
    while size < reach:
        step = min(size, reach - size)
        least = np.concatenate([np.minimum(least[:-step], least[step:]), least[-step:]])
        size += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(np.arange(count) + window <= words.first[1:][text])
    anchors = (least[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[starts][1:] != text[starts][:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts)) - 1 if len(begin) else begin
    anchor, of = anchors[begin], text[starts[begin]]
    left = np.maximum(words.first[of], anchor - (window - GRAM))
    right = np.minimum(words.first[of + 1], anchor + window)
    content = mix(words.spans(left, right) + (anchor - left).astype(np.uint64)) if len(begin) else np.zeros(0, np.uint64)
    base = words.first[of]
    return Blocks(of, anchor - base, starts[begin] - base, starts[end] - base, content.view(np.int64), grams[anchor].view(np.int64))


def _block_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            b = find_blocks(split_words(batch.column("text")), window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.content), batch.column("doc").take(pa.array(b.text)), batch.column("copy").take(pa.array(b.text)),
                 pa.array(b.anchor, pa.int32()), pa.array(b.gram >> 32, pa.int32())],
                ["content", "doc", "copy", "anchor", "gram"],
            )

    return run


def _window_rows(window: int):
    """Hashes of the single windows of the blocks listed in ``anchors``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            b, hashes = find_blocks(words, window), words.ngrams(window)[0]
            lists = batch.column("anchors")
            wanted = lists.flatten().to_numpy().astype(np.int64) + (np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32)
            chosen = np.isin((b.text << 32) + b.anchor, wanted)
            text, first, last = b.text[chosen], b.first[chosen], b.last[chosen]
            sizes = last - first + 1
            of = np.repeat(text, sizes)
            start = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[words.first[of] + start].view(np.int64)), batch.column("doc").take(pa.array(of)),
                 batch.column("copy").take(pa.array(of)), pa.array(start, pa.int32())],
                ["passage", "doc", "copy", "start"],
            )

    return run


def _kept_rows(window: int):
    """Removes the windows that are not listed in ``fresh``: whole blocks by anchor, single windows as -1 - start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            b = find_blocks(words, window)
            edges = np.searchsorted(b.text, np.arange(len(batch) + 1))
            kept, totals, removed = [], [], []
            for i, (text, fresh) in enumerate(zip(batch.column("text").to_pylist(), batch.column("fresh"))):
                own = slice(edges[i], edges[i + 1])
                total = int(words.first[i + 1] - words.first[i])
                known = fresh.values.to_numpy() if fresh.is_valid else np.zeros(0, np.int32)
                # A window is repeated unless its block, or else itself, is fresh.
                old = ~np.isin(b.anchor[own], known[known >= 0])
                change = np.zeros(total + 1, np.int64)
                starts = np.zeros(total + 1, np.int64)
                np.add.at(starts, b.first[own][old], 1)
                np.add.at(starts, b.last[own][old] + 1, -1)
                repeated = np.cumsum(starts) > 0
                repeated[-1 - known[known < 0]] = False
                repeated = np.flatnonzero(repeated)
                change[repeated] += 1
                change[repeated + window] -= 1
                keep = np.cumsum(change)[:total] == 0
                parts = (text or "").encode().split()
                kept.append(b" ".join(parts if keep.all() else compress(parts, keep.tolist())).decode())
                totals.append(total)
                removed.append(total - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept_text", "n_words", "n_removed"],
            )

    return run


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word inside a passage of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; passages are judged on the input, not on what is left.  Documents are
    cut into blocks at anchors that depend on the words alone.  The first place
    of each block's content is kept, and a block that repeats it goes whole.
    Where blocks agree only in their anchor, at the edge of a common passage,
    single windows are compared.

    Returns (doc_id, kept_text, n_words, n_removed), one row for each row:
    the words left, joined by one space.  Words are runs of characters other
    than ASCII white space; a null text has none.  Rows that repeat a doc_id with
    the same text are one document and keep the same words; with other texts
    they follow each other in a fixed order, as do rows without doc_id, which
    come last.  Other columns are ignored.
    """
    modest_batches(docs)
    last = F.lit((1 << 63) - 1)
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), F.hash("text").alias("copy"))
    blocks = texts.select("text", "doc", "copy").mapInArrow(
        _block_rows(window), "content long, doc long, copy int, anchor int, gram int"
    )
    reference = blocks.groupBy("content").agg(F.min(F.struct("doc", "copy", "anchor", "gram")).alias("b")).select("b.*")
    reference = stored(reference, "reference-blocks")
    alike = stored(reference.groupBy("gram").count().where("count > 1").select("gram"), "shared-anchors")
    edges = stored(reference.join(alike, "gram", "left_semi").drop("gram"), "edge-blocks")
    listed = edges.groupBy("doc", "copy").agg(F.collect_list("anchor").alias("anchors"))
    # The same columns as in the last join, so that both read one shuffle of the texts.
    passages = (
        texts.join(listed, ["doc", "copy"])
        .mapInArrow(_window_rows(window), "passage long, doc long, copy int, start int")
    )
    firsts = passages.groupBy("passage").agg(F.min(F.struct("doc", "copy", "start")).alias("p")).select("p.*")
    fresh = (
        reference.join(alike, "gram", "left_anti")
        .select("doc", "copy", F.col("anchor").alias("mark"))
        .unionAll(firsts.select("doc", "copy", (-1 - F.col("start")).alias("mark")))
        .groupBy("doc", "copy")
        .agg(F.collect_list("mark").alias("fresh"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(fresh, ["doc", "copy"], "left")
        .select("doc_id", "text", "fresh")
        .mapInArrow(_kept_rows(window), f"doc_id {kind}, kept_text string, n_words long, n_removed long")
    )


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier passages, and the hash of what stays."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
