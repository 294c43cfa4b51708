"""Hex identifiers: cleaning typed hashes and addresses, rendering bytes as hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming typed text: ASCII tab,
# newline, vertical tab, form feed, carriage return, the four information
# separators 0x1c-0x1f, space, NEL, no-break space, Ogham space, the Unicode
# spaces U+2000-U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

HASH_HEX_DIGITS = 64
ADDRESS_HEX_DIGITS = 40


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(c, f"\\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def normalize_hex(c: Column) -> Column:
    """Trimmed, lowercased text with one leading ``0x`` dropped; NULL stays NULL."""
    return F.regexp_replace(F.lower(strip_whitespace(c)), "\\A0x", "")


def is_hex_of_length(c: Column, digits: int) -> Column:
    """True when ``c`` is exactly ``digits`` ASCII lowercase hex digits."""
    return F.coalesce(c.rlike(f"\\A[0-9a-f]{{{digits}}}\\z"), F.lit(False))


def to_hex(c: Column) -> Column:
    """Bytes as lowercase hex, two digits per byte, no prefix; NULL stays NULL."""
    return F.lower(F.hex(c))


def to_hex_0x(c: Column) -> Column:
    """Bytes as lowercase hex with a ``0x`` prefix; NULL stays NULL."""
    return F.concat(F.lit("0x"), to_hex(c))


def typed_id_bytes(text: str | None, digits: int) -> bytes | None:
    """Decode one typed identifier parameter the way ``normalize_hex`` does.

    Used for query parameters (a single typed hash or address), so the
    decoded literal is folded into the scan predicate. Returns None when the
    text is not exactly ``digits`` ASCII hex digits after cleaning.
    """
    if text is None:
        return None
    cleaned = text.strip().lower()
    if cleaned.startswith("0x"):
        cleaned = cleaned[2:]
    if len(cleaned) != digits or any(ch not in "0123456789abcdef" for ch in cleaned):
        return None
    return bytes.fromhex(cleaned)
