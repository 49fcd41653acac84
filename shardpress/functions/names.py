"""Shard names: ``<wiki>-latest-pages-articles<N>.xml-p<first>p<last>.bz2``.

The shard key is the name without ``.bz2``; published parts are ``<key>`` or
``<key>-part-NNNNN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-name pattern of a numbered article shard, used to validate hand-typed names.
SHARD_NAME_PATTERN = r"[a-z]+wiki-latest-pages-articles[0-9]+\.xml-[0-9p]+\.bz2"

STORE_PART_SUFFIX = r"-part-[0-9]{5}\z"


def shard_key(name: Column) -> Column:
    """The name less its last 4 characters (``.bz2``)."""
    return name.substr(F.lit(1), F.greatest(F.length(name) - 4, F.lit(0)))


def wiki_of(name: Column) -> Column:
    """The wiki code: the name up to its first ``-``."""
    return F.substring_index(name, "-", 1)


def shard_number(name: Column) -> Column:
    """The digits after ``pages-articles``, null when absent or too long."""
    digits = F.regexp_extract(name, r"pages-articles([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def page_range(name: Column) -> tuple[Column, Column]:
    """First and last page id of the last ``p<digits>p<digits>`` group in the name."""
    pattern = r"^.*p([0-9]+)p([0-9]+)"
    first = F.regexp_extract(name, pattern, 1)
    last = F.regexp_extract(name, pattern, 2)
    return (F.when(first != "", first.try_cast("bigint")),
            F.when(last != "", last.try_cast("bigint")))


def store_key(file_name: Column) -> Column:
    """A store file's shard key: its name with one trailing ``-part-NNNNN`` removed."""
    return F.regexp_replace(file_name, STORE_PART_SUFFIX, "")


def is_part_file(file_name: Column) -> Column:
    return file_name.rlike(r"-part-[0-9]{5}\z")


def part_name(key: Column, part_no: Column, n_parts: Column) -> Column:
    """Published name of a part: the bare key for a one-part shard, else ``<key>-part-%05d``."""
    return F.when(n_parts == 1, key).otherwise(F.format_string("%s-part-%05d", key, part_no))


def is_valid_shard_name(name: Column) -> Column:
    """A whole-name match of the shard pattern, with no ``/`` and no ``..``."""
    return (name.rlike(r"\A" + SHARD_NAME_PATTERN + r"\z")
            & ~name.contains("/") & ~name.contains(".."))
