"""Regular expressions shared by every text operator.

Java's ``\\s`` and ``\\b`` differ from Python's and from other engines', so the
classes are spelled out: whitespace is Python's ``str.isspace`` set, a word
character is a Unicode letter, number or underscore.
"""

from __future__ import annotations

# Whitespace characters (Python's str.isspace) and runs of anything else.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
TOKEN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# Word characters and maximal runs of them.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
WORD = r"[\p{L}\p{N}_]+"

# Polarity tokens: runs of letters or apostrophes.
POLARITY_TOKEN = r"[\p{L}']+"

# A URL is 'http' or 'www' followed by non-whitespace; case-sensitive.
URL = r"(?:http|www)[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# Emoji and pictograph blocks, variation selector 16, zero-width joiner and the keycap mark.
EMOJI = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2300}-\x{23FF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}]"

# A whole anchor element, across lines, any case.
ANCHOR = r"(?is)<a\s[^>]*>.*?</a>"


def quote(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def bounded(literal: str) -> str:
    """Pattern matching ``literal`` with no word character on either side."""
    return f"(?:^|{NON_WORD_CHAR}){quote(literal)}(?:$|{NON_WORD_CHAR})"
