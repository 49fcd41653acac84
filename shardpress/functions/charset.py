"""Decoding listing bodies in the charset their Content-Type names.

Spark's ``decode`` knows only US-ASCII, ISO-8859-1 and the UTF family, and fails on malformed
UTF-8. UTF-8 bodies are therefore cast and repaired with ``make_valid_utf8``; windows-1252 is
decoded as ISO-8859-1 and its 0x80-0x9F range remapped with ``translate``. A charset outside
these gives null, which callers treat as an undecodable response.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8_NAMES = ("utf-8", "utf8", "us-ascii", "ascii")
LATIN1_NAMES = ("iso-8859-1", "iso8859-1", "iso_8859-1", "latin1", "latin-1", "l1")
CP1252_NAMES = ("windows-1252", "cp1252", "x-cp1252")


def _cp1252_high_range() -> tuple[str, str]:
    """ISO-8859-1 characters 0x80-0x9F and what windows-1252 maps those bytes to.

    Taken from Python's own cp1252 codec; the five bytes it leaves undefined keep their
    ISO-8859-1 meaning.
    """
    source, target = [], []
    for byte in range(0x80, 0xA0):
        try:
            mapped = codecs.decode(bytes([byte]), "cp1252")
        except UnicodeDecodeError:
            continue
        source.append(chr(byte))
        target.append(mapped)
    return "".join(source), "".join(target)


CP1252_FROM, CP1252_TO = _cp1252_high_range()


def charset_token(content_type: Column) -> Column:
    """The token after ``charset=``, quotes dropped, lower-cased; null when absent."""
    token = F.regexp_extract(content_type, r"""(?i)charset\s*=\s*["']?([^"';\s,]+)""", 1)
    return F.when(token != "", F.lower(token))


def decode_body(body: Column, charset: Column) -> Column:
    """The body as text in ``charset`` (UTF-8 when null); null for an unsupported charset."""
    cs = F.coalesce(charset, F.lit("utf-8"))
    latin1 = F.decode(body, "ISO-8859-1")
    return (F.when(cs.isin(*UTF8_NAMES), F.make_valid_utf8(body.cast("string")))
            .when(cs.isin(*LATIN1_NAMES), latin1)
            .when(cs.isin(*CP1252_NAMES), F.translate(latin1, CP1252_FROM, CP1252_TO)))
