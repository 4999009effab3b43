"""Packing of tokenised documents, in their order, into training sequences."""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickerflow.llm.frames import modest_batches
from tickerflow.llm.hashing import slices, split_words
from tickerflow.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: What a cut inside a document costs, in padded tokens: at a sentence's end, and elsewhere.
SENTENCE_CUT, HARD_CUT = 8, 256
#: Tokens over which cuts are chosen together.
BLOCK_TOKENS = 1 << 18
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 1_600_000
COLUMNS = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: Of each byte, whether it belongs to words; the tokenizer sees other white space itself.
IN_WORD = np.ones(256, bool)
IN_WORD[[10, 32]] = False


class WordIds:
    """Token ids of texts, looked up word by word.

    The tokenizer drops white space and never joins tokens across it, nor a
    letter with a symbol after it other than an apostrophe, and it lower-cases
    all but its special tokens, which it finds first.  So a text's ids are those
    of its words and symbols in turn, and each different one is tokenised once.
    Words are known by their 64-bit hashes; the ids of word ``i`` are
    ``pool[first[i] : first[i + 1]]``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = [self._encoded([mark])[0][0] for mark in ".!?"]
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Special tokens in any case, and marks that join the letter before: there, case and symbols count.
        self.exact = "(?i)" + "|".join([*special, r"[\x{300}-\x{36F}]"])
        self._forget()

    def _forget(self) -> None:
        self.known = pd.Index(np.zeros(0, np.uint64))
        self.first, self.pool = np.zeros(1, np.int64), np.zeros(0, "<u4")

    def _encoded(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, new: list[str], hashes: np.ndarray) -> None:
        found = self._encoded(new)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), "<u4", ends[-1])])
        self.first = np.concatenate([self.first, ends + self.first[-1]])
        self.known = self.known.append(pd.Index(hashes))

    def ids(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the numbers of ids after which a sentence ends."""
        plain = not pa.compute.any(pa.compute.match_substring_regex(texts, self.exact)).as_py()
        words = split_words(texts, lower=plain, in_word=IN_WORD, symbols=plain)
        at = self.known.get_indexer(words.hashes)
        if (at < 0).any():
            new, place = np.unique(words.hashes[at < 0], return_index=True)
            if len(self.known) + len(new) > CACHED_WORDS:
                self._forget()
                new, place = np.unique(words.hashes, return_index=True)
            else:
                place = np.flatnonzero(at < 0)[place]
            data = words.data.tobytes()
            spans = zip(words.starts[place].tolist(), words.ends[place].tolist())
            self._learn([data[a:b].decode() for a, b in spans], new)
            at = self.known.get_indexer(words.hashes)
        sizes = self.first[at + 1] - self.first[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(self.first[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        stops = np.flatnonzero((ids == self.ends[0]) | (ids == self.ends[1]) | (ids == self.ends[2])) + 1
        edges = ends[words.first]
        parts = np.searchsorted(stops, edges, "right")
        for a, b, i, j in zip(edges[:-1], edges[1:], parts[:-1], parts[1:]):
            yield ids[a:b], stops[i:j] - a


@cache
def word_ids(path: str) -> WordIds:
    """The word table of this Python worker, kept from task to task."""
    return WordIds(path)


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Cuts, out of ``places``, that leave windows of at most ``size`` with the least padding and cut costs.

    ``places`` are ascending, start at 0, end at the last token and are at most
    ``size`` apart.  The best total up to a place is its own cost and padding
    plus the least of (total before + place before) over the places in reach; a
    monotone queue holds those that can still win, so each place enters and
    leaves once.
    """
    at, cost = places.tolist(), costs.tolist()
    back = [0] * len(at)
    queue = deque([(0, 0, 0)])  # total + place, place, its number
    for j in range(1, len(at)):
        here = at[j]
        while here - queue[0][1] > size:
            queue.popleft()
        best, _, back[j] = queue[0]
        # total = best + (size - here) + cost, and the queue compares total + here
        value = best + size + cost[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


class _Block:
    """Documents that wait for their cuts."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.docs: list[tuple[int | None, np.ndarray, np.ndarray, int]] = []  # id, ids, sentence ends, ids cut off before
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray, ends: np.ndarray) -> None:
        self.docs.append((doc_id, ids, ends, 0))
        self.tokens += len(ids)

    def _cuts(self) -> list[int]:
        step = self.size // 4
        places, costs = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        base = 0
        for _, ids, ends, _ in self.docs:
            inner = ends[(ends > 0) & (ends < len(ids))]
            edges = np.concatenate([[0], inner, [len(ids)]])
            hard = [np.arange(edges[k] + step, edges[k + 1], step) for k in np.flatnonzero(np.diff(edges) > step)]
            own = np.concatenate([inner, *hard, [len(ids)]])
            cost = np.full(len(own), HARD_CUT)
            cost[: len(inner)], cost[-1] = SENTENCE_CUT, 0
            places.append(own + base)
            costs.append(cost)
            base += len(ids)
        at, cost = np.concatenate(places), np.concatenate(costs)
        order = np.argsort(at, kind="stable")
        return choose_cuts(at[order], cost[order], self.size)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of all finished sequences; the last sequence stays open unless the input has ended."""
        if not self.docs:
            return
        cuts = self._cuts()
        if last:
            # A short rest goes into sequences of powers of two, which need no padding.
            before = cuts[-2] if len(cuts) > 1 else 0
            rest = cuts.pop() - before
            while rest:
                part = min(self.size, 1 << (rest.bit_length() - 1))
                before, rest = before + part, rest - part
                cuts.append(before)
        else:
            cuts.pop()
        at, base = 0, 0
        left = []
        for doc_id, ids, ends, gone in self.docs:
            taken = 0
            while taken < len(ids) and at < len(cuts):
                begin = cuts[at - 1] if at else 0
                n = min(len(ids) - taken, cuts[at] - base - taken)
                piece = ids[taken : taken + n]
                yield doc_id, gone + taken, n, zlib.crc32(piece.tobytes()), gone + len(ids), self.sequence, base + taken - begin
                taken += n
                if base + taken == cuts[at]:
                    at += 1
                    self.sequence += 1
            if taken < len(ids):
                left.append((doc_id, ids[taken:], ends[ends > taken] - taken, gone + taken))
            base += len(ids)
        self.docs, self.tokens = left, sum(len(d[1]) for d in left)


def _pack(tokenizer: str, size: int):
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        block = _Block(size, TaskContext.get().partitionId() << 36)
        for batch in slices(batches):
            found = words.ids(batch.column("text"))
            for doc_id, (ids, ends) in zip(batch.column("doc_id").to_pylist(), found):
                block.add(doc_id, np.append(ids, np.uint32(END_OF_DOCUMENT)), ends)
                if block.tokens >= BLOCK_TOKENS and (rows := list(block.pack(last=False))):
                    yield table(rows)
        if rows := list(block.pack(last=True)):
            yield table(rows)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents in their order into sequences of at most ``size`` tokens.

    Cuts fall where padding and the costs of cutting a document are least
    together: free between documents, cheap after a sentence, dear elsewhere.
    Each input partition packs its own documents, so nothing is shuffled; its
    last, short rest becomes sequences whose lengths are powers of two.

    Returns one row per piece: (doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset).  A document's ids end with ``END_OF_DOCUMENT``, which
    is all that a null or empty text has.  Repeated rows are packed each on
    their own; a null doc_id stays null.  ``tokenizer`` is a tokenizer file
    whose tokens never span white space, by default the word-level one in the
    folder that TOKENIZER_DIR names.
    """
    modest_batches(docs)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(_pack(path, size), COLUMNS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(read_table(spark, folder, "documents"))
