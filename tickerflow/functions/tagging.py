"""Ticker and keyword tagging as row-local column expressions.

The company list is a small dimension (about a hundred rows).  It is
collected once, after a size check, and compiled into literal arrays and
patterns, so tagging a table or a stream needs no join and no shuffle.

Whole-word matching is done by tokenising the text into maximal runs of word
characters and intersecting them with the dictionary (a hash-set probe per
token).  Only the few tickers and aliases that contain non-word characters
fall back to a regular expression each.

Matchers, all returning a sorted array of distinct tickers:

* ``tag_word`` (word mode): the ticker is a bounded word of ``upper(text)``
  or one of its aliases is a bounded substring of ``lower(text)``.
* ``tag_substring`` (substring mode): the ticker is a bounded word of
  ``upper(text)`` or one of its aliases is any substring of ``lower(text)``.
* ``tag_company``: the ticker in any case as a bounded word or in
  parentheses, or the company name or an alias as a substring; every row of
  the list is used, repeated tickers included.
* ``tag_caps_token``: words of 1 to 5 capitals equal to such a ticker.
* ``tag_exact_token``: whitespace tokens equal to a ticker, case-sensitively.
* ``tag_keywords``: keywords whose lowercase is a substring of the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.functions.patterns import TOKEN, WORD, bounded

# Largest company list compiled into literals.
MAX_TICKER_ROWS = 20_000

_CAPS_1_5 = re.compile(r"^[A-Z]{1,5}$")


def _is_word(s: str) -> bool:
    """True when every character is a letter, a number or '_' (Java's [\\p{L}\\p{N}_])."""
    return bool(s) and all(ch.isalpha() or ch.isnumeric() or ch == "_" for ch in s)


def _lit_array(values) -> Column:
    values = sorted(set(values))
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def _bounded_in(text: Column, literal: str) -> Column:
    """``literal`` occurs in ``text`` with no word character on either side.

    A plain substring search runs first and the regular expression only on
    texts that contain the literal at all; ``and`` stops at the first false.
    """
    return F.contains(text, F.lit(literal)) & text.rlike(bounded(literal))


def _substring_hits(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Targets of the (needle, target) pairs whose needle occurs in ``text``.

    Unrolled into one conditional per pair rather than a lambda over a
    literal table: the text is then a common subexpression evaluated once
    per row, while a lambda would evaluate it again for every pair.
    """
    return F.array_compact(F.array(*[F.when(F.contains(text, F.lit(a)), F.lit(t)) for a, t in pairs]))


def _sorted_distinct(parts: list[Column]) -> Column:
    if not parts:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.concat(*parts)))


@dataclass(frozen=True)
class TickerRow:
    row_no: int
    ticker: str
    company: str | None
    aliases: str | None


def split_aliases(aliases: str | None) -> list[str]:
    """Aliases split on ';', trimmed and lowercased; empty ones dropped."""
    if aliases is None:
        return []
    out = []
    for a in aliases.split(";"):
        a = a.strip().lower()
        if a and a not in out:
            out.append(a)
    return out


class TickerDictionary:
    """The company list compiled for matching."""

    def __init__(self, rows: list[TickerRow]):
        self.rows = sorted(rows, key=lambda r: r.row_no)
        latest: dict[str, TickerRow] = {}
        for r in self.rows:
            latest[r.ticker.upper()] = r
        # Alias dictionary: per uppercased ticker, the aliases of its newest row.
        self.aliases: dict[str, list[str]] = {t: split_aliases(r.aliases) for t, r in latest.items()}
        self.tickers: list[str] = sorted(latest)

    @classmethod
    def from_frame(cls, tickers: DataFrame) -> "TickerDictionary":
        rows = tickers.select("row_no", "ticker", "company", "aliases").limit(MAX_TICKER_ROWS + 1).collect()
        if len(rows) > MAX_TICKER_ROWS:
            raise ValueError(f"ticker list has more than {MAX_TICKER_ROWS} rows")
        return cls([TickerRow(int(r.row_no), r.ticker, r.company, r.aliases) for r in rows if r.ticker is not None])

    # -- building blocks -------------------------------------------------

    def _bounded_tickers(self, upper_text: Column, upper_words: Column) -> list[Column]:
        word = [t for t in self.tickers if _is_word(t)]
        other = [t for t in self.tickers if not _is_word(t)]
        parts = [F.array_intersect(upper_words, _lit_array(word))]
        if other:
            parts.append(F.array_compact(F.array(*[F.when(_bounded_in(upper_text, t), F.lit(t)) for t in other])))
        return parts

    def _alias_pairs(self) -> list[tuple[str, str]]:
        return sorted({(a, t) for t, al in self.aliases.items() for a in al})

    def _bounded_aliases(self, lower_text: Column, lower_words: Column) -> list[Column]:
        pairs = self._alias_pairs()
        word_pairs = [(a, t) for a, t in pairs if _is_word(a)]
        other = [(a, t) for a, t in pairs if not _is_word(a)]
        parts = []
        if word_pairs:
            by_alias: dict[str, list[str]] = {}
            for a, t in word_pairs:
                by_alias.setdefault(a, []).append(t)
            keys = sorted(by_alias)
            amap = F.map_from_arrays(
                F.array(*[F.lit(k) for k in keys]),
                F.array(*[F.array(*[F.lit(t) for t in sorted(by_alias[k])]) for k in keys]),
            )
            hit = F.array_intersect(lower_words, _lit_array(keys))
            parts.append(F.flatten(F.transform(hit, lambda a: F.element_at(amap, a))))
        if other:
            parts.append(F.array_compact(F.array(*[F.when(_bounded_in(lower_text, a), F.lit(t)) for a, t in other])))
        return parts

    def _substring_aliases(self, lower_text: Column) -> list[Column]:
        pairs = self._alias_pairs()
        if not pairs:
            return []
        return [_substring_hits(lower_text, pairs)]

    # -- matchers --------------------------------------------------------

    def tag_word(self, text: Column, up: Column | None = None, lo: Column | None = None) -> Column:
        """Word mode: bounded ticker in upper(text) or bounded alias in lower(text).

        ``up`` and ``lo`` may pass precomputed upper- and lowercase forms of
        the text (see ``with_tags``)."""
        t = F.coalesce(text, F.lit(""))
        up = F.upper(t) if up is None else up
        lo = F.lower(t) if lo is None else lo
        up_words = F.regexp_extract_all(up, F.lit(WORD), 0)
        lo_words = F.regexp_extract_all(lo, F.lit(WORD), 0)
        return _sorted_distinct(self._bounded_tickers(up, up_words) + self._bounded_aliases(lo, lo_words))

    def tag_substring(self, text: Column, up: Column | None = None, lo: Column | None = None) -> Column:
        """Substring mode: bounded ticker in upper(text) or alias substring of lower(text)."""
        t = F.coalesce(text, F.lit(""))
        up = F.upper(t) if up is None else up
        lo = F.lower(t) if lo is None else lo
        up_words = F.regexp_extract_all(up, F.lit(WORD), 0)
        return _sorted_distinct(self._bounded_tickers(up, up_words) + self._substring_aliases(lo))

    def tag_company(self, text: Column, up: Column | None = None, lo: Column | None = None) -> Column:
        """Company mode over every list row: ticker in any case (bounded or in
        parentheses), or the company or an alias as a lowercase substring."""
        lo = F.lower(F.coalesce(text, F.lit(""))) if lo is None else lo
        lo_words = F.regexp_extract_all(lo, F.lit(WORD), 0)
        word_t: dict[str, set[str]] = {}
        checks: list[Column] = []
        subs: set[tuple[str, str]] = set()
        for r in self.rows:
            sym = r.ticker.upper()
            low = r.ticker.lower()
            if _is_word(low):
                word_t.setdefault(low, set()).add(sym)
            else:
                checks.append(F.when(_bounded_in(lo, low), F.lit(sym)))
                checks.append(F.when(F.contains(lo, F.lit(f"({low})")), F.lit(sym)))
            if r.company is not None and r.company.lower():
                subs.add((r.company.lower(), sym))
            for a in split_aliases(r.aliases):
                subs.add((a, sym))
        parts: list[Column] = []
        if word_t:
            keys = sorted(word_t)
            tmap = F.map_from_arrays(
                F.array(*[F.lit(k) for k in keys]),
                F.array(*[F.array(*[F.lit(s) for s in sorted(word_t[k])]) for k in keys]),
            )
            hit = F.array_intersect(lo_words, _lit_array(keys))
            parts.append(F.flatten(F.transform(hit, lambda k: F.element_at(tmap, k))))
        if checks:
            parts.append(F.array_compact(F.array(*checks)))
        if subs:
            parts.append(_substring_hits(lo, sorted(subs)))
        return _sorted_distinct(parts)

    def tag_caps_token(self, text: Column) -> Column:
        """Tickers of 1 to 5 capitals A-Z equal to a bounded run of 1 to 5 capitals."""
        caps = [t for t in {r.ticker for r in self.rows} if _CAPS_1_5.match(t)]
        words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
        return F.array_sort(F.array_intersect(words, _lit_array(caps)))

    def tag_exact_token(self, text: Column) -> Column:
        """Tickers equal, case-sensitively, to a whitespace-separated token."""
        words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)
        return F.array_sort(F.array_intersect(words, _lit_array({r.ticker for r in self.rows})))

    def with_tags(self, df: DataFrame, text: Column, into: str, mode: str = "word") -> DataFrame:
        """Add the tickers found in ``text`` by ``mode`` ('word', 'substring'
        or 'company') as the array column ``into``.

        The text and its upper- and lowercase forms are computed in their own
        projections first.  Matchers refer to the text once per dictionary
        entry; were the text an expensive expression (a JSON field, say),
        Spark would inline it into every one of those references.
        """
        matcher = {"word": self.tag_word, "substring": self.tag_substring, "company": self.tag_company}[mode]
        tmp = ("__tag_text", "__tag_up", "__tag_lo")
        staged = df.withColumn(tmp[0], F.coalesce(text, F.lit("")))
        staged = staged.withColumn(tmp[1], F.upper(tmp[0])).withColumn(tmp[2], F.lower(tmp[0]))
        tagged = staged.withColumn(into, matcher(F.col(tmp[0]), F.col(tmp[1]), F.col(tmp[2])))
        return tagged.drop(*tmp)

    def first_row_map(self) -> Column:
        """Literal map from each ticker, as written, to its smallest row_no."""
        first: dict[str, int] = {}
        for r in self.rows:
            first.setdefault(r.ticker, r.row_no)
        keys = sorted(first)
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(first[k]) for k in keys]))

    def alias_map(self) -> Column:
        """Literal map from each alias to the sorted tickers that list it."""
        by_alias: dict[str, list[str]] = {}
        for a, t in self._alias_pairs():
            by_alias.setdefault(a, []).append(t)
        if not by_alias:
            return F.create_map().cast("map<string,array<string>>")
        keys = sorted(by_alias)
        return F.map_from_arrays(
            F.array(*[F.lit(k) for k in keys]),
            F.array(*[F.array(*[F.lit(t) for t in sorted(by_alias[k])]) for k in keys]),
        )

    def alias_frame(self, spark) -> DataFrame:
        """The alias dictionary as a (ticker, alias) table, for equi-joins."""
        pairs = [(t, a) for a, t in self._alias_pairs()]
        return spark.createDataFrame(pairs, "ticker string, alias string")


def tag_keywords(text: Column, keywords: list[str] | tuple[str, ...]) -> Column:
    """Keywords, in list order and spelling, whose lowercase is a substring of
    the lowercased text."""
    if not keywords:
        return F.array().cast("array<string>")
    lo = F.lower(F.coalesce(text, F.lit("")))
    return F.array_compact(F.array(*[F.when(F.contains(lo, F.lit(k.lower())), F.lit(k)) for k in keywords]))


def ticker_rows_with_order(tickers: DataFrame) -> DataFrame:
    """Distinct uppercased tickers with the smallest row_no of each."""
    w = Window.partitionBy("ticker")
    return (
        tickers.select(F.col("ticker"), F.col("row_no"))
        .withColumn("first_row_no", F.min("row_no").over(w))
        .select("ticker", "first_row_no")
        .distinct()
    )
