"""64-bit hashes of words and word n-grams, for a whole batch of texts at once.

Texts are handled as their UTF-8 bytes, as Arrow holds them.  The hash of a
word is a polynomial in its bytes modulo 2**64, read off one running sum over
the batch and then mixed; n-gram hashes come from the word hashes in the same
way.  So the cost is a few array passes, whatever the window length and however
many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SPACE = (9, 10, 11, 12, 13, 32)
#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int) -> np.ndarray:
    """``n`` odd multipliers for independent orderings of one set of hashes."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACE)] = False
_LETTER, _SYMBOL, _LATIN_END = np.zeros((3, 256), bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True
#: Second bytes of the letters from U+00C0 to U+00FF; the others there are a times and a division sign.
_LATIN_END[0x80:0xC0] = True
_LATIN_END[[0x97, 0xB7]] = False
_BYTES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers from 0 of the base and of its inverse, at least ``n`` of them; kept for the next batch."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def _running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=out[1:])
    return out


@dataclass
class Words:
    """The words of some texts: hash, first byte and end byte each; text ``i`` has words ``first[i]`` to ``first[i+1]``."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window of ``n`` words from each word on, and whether it stays inside its text."""
        count = len(self.hashes)
        out, whole = np.zeros(count, np.uint64), np.zeros(count, bool)
        if count >= n:
            total = _running(self.hashes)
            many = count - n + 1
            out[:many] = mix((total[n:] - total[:-n]) * _power_tables(count + 1)[1][:many] + np.uint64(n))
            last = np.repeat(self.first[1:], np.diff(self.first))
            whole = np.arange(count) + n <= last
        return out, whole

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words ``start`` to ``end`` (exclusive) for each pair."""
        total = _running(self.hashes)
        return mix((total[end] - total[start]) * _power_tables(len(total))[1][start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = _IN_WORD, symbols: bool = False) -> Words:
    """Runs of characters other than ASCII white space; null texts have none.

    ``lower`` makes A-Z equal to a-z in the hashes.  ``in_word`` says of each
    byte whether it belongs to words.  ``symbols`` also starts a word at an ASCII
    symbol, apostrophes aside, that follows a letter of Latin-1.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]] if buffer is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = in_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = False, False
    if symbols:
        at = np.flatnonzero(_SYMBOL[data] & before)
        at = at[_LETTER[data[at - 1]] | (_LATIN_END[data[at - 1]] & (data[at - 2] == 0xC3))]
        before[at], after[at - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    total = _running((_LOWER_BYTES if lower else _BYTES)[data])
    hashes = mix((total[ends] - total[starts]) * _power_tables(len(total))[1][starts]) if len(starts) else np.zeros(0, np.uint64)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that each holds about ``SLICE_BYTES`` of text or a single row."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
