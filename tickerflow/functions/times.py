"""Parsing the time texts that feeds write, as UTC timestamps.

Feeds write ISO-8601 instants (with or without a fraction, ending in ``Z`` or
``+00:00``), ``yyyy-MM-dd HH:mm:ss+00:00`` texts, epoch seconds and RFC 822
dates (``Mon, 02 Mar 2026 06:59:33 +0000`` or ``GMT``).  Anything else,
including the text ``None``, parses to NULL.  Fractions are cut to the
microsecond.  The session time zone must be UTC (see ``tickerflow.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time, optional fraction, UTC designator; the separator is 'T'
# or a space.
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(?:Z|\+00:00)$"
# Plain digits, or the exponent form that a JSON number takes when read as text.
_EPOCH = r"^(?:\d{1,12}(?:\.\d{1,6})?|\d(?:\.\d{1,16})?E\d{1,2})$"
# Optional English weekday, day, month name, year, time, and +0000 or GMT.
_RFC822 = r"^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?(\d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) (?:\+0000|GMT)$"


def _with_fraction(base: Column, fraction: Column) -> Column:
    micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("bigint"))
    return F.timestamp_micros(F.unix_micros(base) + micros)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 UTC instant with optional fraction and ``Z`` or ``+00:00``."""
    t = text
    ok = t.rlike(_ISO)
    day = F.regexp_extract(t, _ISO, 1)
    clock = F.regexp_extract(t, _ISO, 2)
    frac = F.regexp_extract(t, _ISO, 3)
    base = F.try_to_timestamp(F.concat_ws(" ", day, clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(ok, _with_fraction(base, frac))


def parse_epoch_seconds(text: Column) -> Column:
    """Epoch seconds written as digits with up to six decimals."""
    t = text
    micros = F.round(t.try_cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")
    return F.when(t.rlike(_EPOCH), F.timestamp_micros(micros))


def parse_rfc822(text: Column) -> Column:
    """RFC 822 date with ``+0000`` or ``GMT``; the weekday is optional."""
    t = text
    body = F.regexp_extract(t, _RFC822, 1)
    return F.when(t.rlike(_RFC822), F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss")))


def parse_event_time(text: Column) -> Column:
    """Any of the accepted time forms, else NULL."""
    return F.coalesce(parse_iso_instant(text), parse_epoch_seconds(text), parse_rfc822(text))


def render_utc_seconds(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss+00:00`` without fraction, for message fields."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
