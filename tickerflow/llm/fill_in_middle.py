"""Fill-in-the-middle examples: a text cut into three parts, and the middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.hashing import slices
from tickerflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of texts that are rearranged, and percent of those with the suffix before the prefix.
REARRANGED, SUFFIX_FIRST = 50, 80


def _bytes(value: int) -> np.uint64:
    """A word of eight equal bytes."""
    return np.uint64(value * 0x0101010101010101)


_HIGH = _bytes(0x80)


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is ASCII white space.

    With the high bits cleared, adding at most 0x7F to a byte never carries
    into the next one, so each sum's high bit answers one comparison.
    """
    low = words & ~_HIGH
    other = (low ^ _bytes(0x20)) + _bytes(0x7F)
    from_tab, past_return = low + _bytes(0x80 - 0x09), low + _bytes(0x80 - 0x0E)
    return (~other | (from_tab & ~past_return)) & ~words & _HIGH


class UnitEnds:
    """Where the units of a text end: each is a word with the white space before it, or white space at the end.

    The UTF-8 bytes are read eight at a time.  A unit ends at a byte that is no
    white space and has white space or the text's end behind it.
    """

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        padded = np.full(-(-len(data) // 8) * 8, 0x20, np.uint8)
        padded[: len(data)] = data
        spaces = _spaces(padded.view("<u8"))
        following = np.append(spaces[1:], _HIGH) if len(spaces) else spaces
        self.marks = ~spaces & _HIGH & ((spaces >> np.uint64(8)) | (following << np.uint64(56)))
        self.ends_up_to = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)
        self.words = int(self.ends_up_to[-1]) if len(spaces) else 0
        self.count = self.words + bool(len(data) and data[-1] in b" \t\n\x0b\x0c\r")

    def byte_after(self, units: int) -> int:
        """Number of bytes in the first ``units`` units."""
        if units == 0:
            return 0
        if units > self.words:
            return self.size
        at = int(np.searchsorted(self.ends_up_to, units))
        word = int(self.marks[at])
        for _ in range(units - 1 - (int(self.ends_up_to[at - 1]) if at else 0)):
            word &= word - 1
        return at * 8 + (word & -word).bit_length() // 8


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row its number of units and the characters before and between its two cuts."""
    for batch in slices(batches, "_text"):
        found = []
        for text, a, b in zip(batch.column("_text"), batch.column("_a").to_pylist(), batch.column("_b").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            ends = UnitEnds(data)
            left, right = sorted((a % (ends.count + 1), b % (ends.count + 1)))
            left, right = ends.byte_after(left), ends.byte_after(right)
            found.append((ends.count, _characters(data[:left]), _characters(data[left:right])))
        columns = [pa.array(c, pa.int64()) for c in zip(*found)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["_row", "_text", "n_units", "_prefix", "_middle"])


def _drawn(digest: Column, group: int) -> Column:
    """One of a hex digest's 8-digit groups as a number."""
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange a share of the texts so that a model learns to fill in their middle.

    Both cuts fall between units, drawn from the hash of ``seed`` and doc_id, so
    reruns agree.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``: the text as it was.  Plain are the texts not drawn,
    empty ones and those that contain a marker.

    Returns the columns of ``docs`` and n_units, form, prefix_chars and
    middle_chars (null if plain) and output, which replace columns with their
    names.  A null text counts as empty, and a null doc_id as an empty one;
    repeated rows give repeated results.
    """
    new = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    own = [c for c in docs.columns if c not in new]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own if c != "text"], F.isnull("text").alias("_null"), digest.alias("_digest")).alias("_row"),
        F.coalesce("text", F.lit("")).alias("_text"),
        _drawn(digest, 0).alias("_a"),
        _drawn(digest, 1).alias("_b"),
    )
    kind = rows.schema["_row"].dataType.simpleString()
    cut = rows.mapInArrow(_cut, f"_row {kind}, _text string, n_units long, _prefix long, _middle long")
    text, a, b = F.col("_text"), F.col("_prefix").cast("int"), F.col("_middle").cast("int")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_drawn(F.col("_row._digest"), 2) % 100 >= rearranged)
    form = F.when(plain, "plain").when(_drawn(F.col("_row._digest"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), a)), F.concat(F.lit(MIDDLE), F.substring(text, a + 1, b))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, a + b + 1, F.char_length(text)))
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
    columns = [F.when(~F.col("_row._null"), text).alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in own]
    return cut.withColumn("form", form).select(
        *columns,
        "n_units",
        "form",
        F.when(F.col("form") != "plain", F.col("_prefix")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("_middle")).alias("middle_chars"),
        output.otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    middle = F.substring_index(output, MIDDLE, -1)

    def parts(second: str) -> tuple[Column, Column]:
        rest = F.substring_index(output, second, -1)
        return F.substring_index(F.substring(output, len(PREFIX) + 1, 1 << 30), second, 1), F.substring_index(rest, MIDDLE, 1)

    prefix, suffix = parts(SUFFIX)
    suffix_before, prefix_after = parts(PREFIX)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(prefix, middle, suffix))
        .otherwise(F.concat(prefix_after, middle, suffix_before))
    )


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its cuts, and digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
