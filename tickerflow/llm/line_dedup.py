"""Removal of lines that many documents share, with levelled runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerflow.llm.frames import hinted, modest_batches, stored
from tickerflow.llm.hashing import slices
from tickerflow.sources.tables import read_table

MIN_DOCUMENTS = 10
BATCHES = 6
#: Runs of one level that are merged into a run of the next.
RUNS_PER_LEVEL = 3
_SPACE = b" \t\n\x0b\x0c\r"


def _line_keys(text: str, min_chars: int) -> list[int | None]:
    """Hash of each line, stripped and with A-Z lower-cased; None for a line that is too short."""
    keys: list[int | None] = []
    for line in text.encode().split(b"\n"):
        key = line.strip(_SPACE).lower()
        long_enough = len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars)
        keys.append(xxhash.xxh3_64_intdigest(key) - (1 << 63) if long_enough else None)
    return keys


def _keys_by_document(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, keys = [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                own = {k for k in _line_keys(text or "", min_chars) if k is not None}
                keys.extend(own)
                rows.extend([row] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(keys, pa.int64())], ["row", "line"])

    return run


class LineRuns:
    """Line hashes with the number of documents that have them, kept as sorted runs on levels.

    A batch first loses the lines that some run already knows to be common;
    what is left becomes a run of level 0.  ``RUNS_PER_LEVEL`` runs of a level
    merge into one of the next, so each count is rewritten only a logarithmic
    number of times.
    """

    def __init__(self, min_documents: int):
        self.min_documents = min_documents
        self.levels: list[list[DataFrame]] = []

    def _sorted_run(self, counts: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(counts.sortWithinPartitions("line"), f"lines-level{level}"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            runs, self.levels[level] = self.levels[level], []
            self._sorted_run(self._merged(runs), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionAll(run)
        return every.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, counts: DataFrame) -> None:
        """Add the (line, documents) counts of one batch."""
        for level in self.levels[1:]:
            for run in level:
                counts = counts.join(run.where(F.col("documents") >= self.min_documents), "line", "left_anti")
        self._sorted_run(counts, 0)

    def common(self) -> DataFrame:
        """The lines found in enough documents."""
        return self._merged([r for level in self.levels for r in level]).where(
            F.col("documents") >= self.min_documents
        ).select("line")


def _without(min_chars: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, totals, dropped = [], [], []
            for text, common in zip(batch.column("text").to_pylist(), batch.column("_common")):
                if common.is_valid:
                    gone = set(common.values.to_numpy().tolist())
                    keep = [k not in gone for k in _line_keys(text or "", min_chars)]
                    lines = (text or "").split("\n")
                    texts.append("\n".join(x for x, k in zip(lines, keep) if k) if not all(keep) else text)
                    totals.append(len(keep))
                    dropped.append(keep.count(False))
                else:
                    texts.append(text)
                    totals.append((text or "").count("\n") + 1)
                    dropped.append(0)
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(totals, pa.int64()),
                "n_dropped": pa.array(dropped, pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return run


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove every line that stands in at least ``min_documents`` documents.

    With ``keep_first``, a line stays in the document with the smallest doc_id
    of those that have it, so that no text is lost from the corpus.  Rows that
    repeat a doc_id are one document then; rows without one come last, in a
    fixed order, and are one document where their texts are equal.

    Lines are compared without outer white space and with A-Z lower-cased; a
    line of fewer than ``min_chars`` characters then is never removed.  A line
    counts once for each row that has it, so repeated rows count each.

    Returns the columns of ``docs`` with the lines gone from ``text``, followed by
    n_lines (before) and n_dropped, one row for each row.  A null text is one
    empty line and stays null.  Added columns replace columns of ``docs`` that
    have their names.
    """
    modest_batches(docs)
    docs = docs.select([c for c in docs.columns if c not in ("n_lines", "n_dropped")])
    schema = StructType([*docs.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    known = F.expr("try_cast(doc_id AS long)")
    # For counting, any grouping of rows serves.
    docs = docs.withColumn("_row", F.coalesce(known, F.xxhash64("text")))
    lines = stored(docs.select(F.col("_row").alias("row"), "text").mapInArrow(_keys_by_document(min_chars), "row long, line long"), "lines")
    runs = LineRuns(min_documents)
    for batch in range(BATCHES):
        part = lines.where(F.pmod(F.xxhash64("row"), F.lit(BATCHES)) == batch)
        runs.add(part.groupBy("line").agg(F.count("*").alias("documents")))
    common = stored(runs.common(), "common-lines")
    lines = lines.join(hinted(common), "line")
    if keep_first:
        nameless = stored(docs.where(known.isNull()).select(F.col("_row").alias("row")).distinct(), "rows-without-id")
        late = F.col("other").isNotNull().alias("late")
        ranked = lines.join(hinted(nameless.withColumn("other", F.col("row"))), "row", "left")
        firsts = ranked.groupBy("line").agg(F.min(F.struct(late, "row")).alias("first"))
        firsts = stored(firsts.select("line", "first.row"), "first-lines")
        lines = lines.join(hinted(firsts), ["line", "row"], "left_anti")
    marked = lines.groupBy(F.col("row").alias("_row")).agg(F.collect_set("line").alias("_common"))
    return docs.join(marked, "_row", "left").drop("_row").mapInArrow(_without(min_chars, schema.names), schema)


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and the hash of what stays."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
