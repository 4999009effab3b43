"""Keeping stored records' tickers right when the company list is edited.

A folder of tagged records holds ``records`` (one row per record, with the tickers found in it) and
``corrections/edit=N`` (new tickers of the records that edit N changed).  Readers take the newest correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.patterns import quote
from tickerflow.functions.tagging import TickerDictionary
from tickerflow.functions.text import combine_text
from tickerflow.operators.records import RECORD_KEY
from tickerflow.plans.analytics import UNIFIED_RECORDS_SQL, word_mode_sql
from tickerflow.plans.common import records
from tickerflow.session import new_work_dir, path_exists
from tickerflow.sources.tables import read_table

#: Rows of the company list that its last edit added.
ADDED_ROWS = (23, 91, 92, 93, 94, 95, 96)
CORRECTIONS = "topic string, partition int, offset bigint, gained array<string>, lost array<string>, symbols array<string>"


def changed_tickers(old: TickerDictionary, new: TickerDictionary) -> set[str]:
    """Tickers that only one list has, or whose aliases differ."""
    both = old.aliases.keys() | new.aliases.keys()
    return {t for t in both if t not in old.aliases or t not in new.aliases or set(old.aliases[t]) != set(new.aliases[t])}


def _only(tickers: TickerDictionary, chosen: set[str]) -> TickerDictionary:
    return TickerDictionary([r for r in tickers.rows if r.ticker.upper() in chosen])


def _any_of(text: F.Column, words: set[str]) -> F.Column:
    return text.rlike("|".join(quote(w) for w in sorted(words))) if words else F.lit(False)


def find_changes(tagged: DataFrame, old: TickerDictionary, new: TickerDictionary) -> DataFrame:
    """The records whose tickers differ between two lists: gained, lost and all new tickers.

    ``tagged`` has title, text and the old list's ``symbols``.  Only records that hold a changed ticker or one of its
    aliases are matched again, and only against the changed entries.
    """
    changed = changed_tickers(old, new)
    before, after = _only(old, changed), _only(new, changed)
    aliases = {a for d in (before, after) for found in d.aliases.values() for a in found}
    doc = combine_text("title", "text")
    touched = tagged.where(_any_of(F.upper(doc), changed) | _any_of(F.lower(doc), aliases))
    both = after.with_tags(before.with_tags(touched, doc, "before"), doc, "after")
    gained, lost = F.array_except("after", "before"), F.array_except("before", "after")
    kept = F.array_except("symbols", lost)
    return both.where("before != after").select(
        *RECORD_KEY,
        F.array_sort(gained).alias("gained"),
        F.array_sort(lost).alias("lost"),
        F.array_sort(F.array_union(kept, gained)).alias("symbols"),
    )


def store_tagged(docs: DataFrame, tickers: TickerDictionary, path: str) -> None:
    """Write records with the tickers they mention to the new folder ``path``."""
    tagged = tickers.with_tags(docs.drop("symbols"), combine_text("title", "text"), "symbols")
    tagged.write.parquet(f"{path}/records")


def tagged_records(spark: SparkSession, path: str) -> DataFrame:
    """The stored records with their present tickers."""
    stored = spark.read.parquet(f"{path}/records")
    if not path_exists(spark, f"{path}/corrections"):
        return stored
    edits = spark.read.schema(f"{CORRECTIONS}, edit int").parquet(f"{path}/corrections")
    newest = edits.groupBy(*RECORD_KEY).agg(F.max_by("symbols", "edit").alias("_corrected"))
    symbols = F.coalesce("_corrected", "symbols")
    return stored.join(newest, RECORD_KEY, "left").withColumn("symbols", symbols).select(stored.columns)


def apply_edit(spark: SparkSession, path: str, old: TickerDictionary, new: TickerDictionary, edit: int) -> DataFrame:
    """Correct the stored records after edit number ``edit`` of the list, and return what changed.

    Each edit has a larger number than the one before.
    """
    place = f"{path}/corrections/edit={edit}"
    find_changes(tagged_records(spark, path), old, new).write.parquet(place)
    return spark.read.schema(CORRECTIONS).parquet(place)


def retag_after_list_change(spark: SparkSession, folder: str, added: tuple[int, ...] = ADDED_ROWS) -> DataFrame:
    """Records whose tickers change when the rows ``added`` join the company list."""
    listed = read_table(spark, folder, "tickers")
    old = TickerDictionary.from_frame(listed.where(~F.col("row_no").isin(*added)))
    path = new_work_dir(spark, "tagged-records")
    store_tagged(records(spark, folder), old, path)
    return apply_edit(spark, path, old, TickerDictionary.from_frame(listed), 1)


def _tagged_sql(rows: str) -> str:
    return f"""(
WITH tickers AS (SELECT * FROM main.tickers WHERE {rows}), {word_mode_sql('docs')} SELECT k, syms FROM word_mode)"""


# Both lists applied to every record in plain SQL (DuckDB).
RETAG_AFTER_LIST_CHANGE_SQL = f"""
WITH recs AS ({UNIFIED_RECORDS_SQL}),
docs AS (SELECT {{'t': topic, 'p': "partition", 'o': "offset"}} AS k, concat_ws(' ', title, text) AS doc FROM recs),
before AS {_tagged_sql(f"row_no NOT IN {ADDED_ROWS}")},
after AS {_tagged_sql("true")},
both_lists AS (
  SELECT k, coalesce(b.syms, []) AS old_syms, coalesce(a.syms, []) AS new_syms
  FROM before b FULL JOIN after a USING (k)
)
SELECT k.t AS topic, k.p AS "partition", k.o AS "offset",
       list_filter(new_syms, lambda s: NOT list_contains(old_syms, s)) AS gained,
       list_filter(old_syms, lambda s: NOT list_contains(new_syms, s)) AS lost, new_syms AS symbols
FROM both_lists WHERE old_syms != new_syms
"""
