"""Line and record text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a record line is trimmed of before flattening.
WHITESPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))


def trim_controls(col: Column) -> Column:
    """Trim characters U+0000..U+0020 from both ends (plain ``trim`` strips only spaces)."""
    return F.btrim(col, F.lit(WHITESPACE_AND_CONTROLS))


def ends_with_cr(col: Column) -> Column:
    return col.endswith("\r")


def drop_one_cr(col: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def utf8_bytes(col: Column) -> Column:
    """Length of the string in UTF-8 bytes."""
    return F.octet_length(col).cast("long")


def code_points(col: Column) -> Column:
    """Length of the string in Unicode code points (Spark counts code points, not UTF-16 units)."""
    return F.char_length(col).cast("long")
