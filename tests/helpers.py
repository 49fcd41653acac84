"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect())


def lines_df(spark, rows):
    """A dump_lines-shaped frame from (file_name, line_no, line) tuples."""
    from shardpress import schemas
    return spark.createDataFrame(rows, schemas.DUMP_LINES)


def assert_same(got: Counter, expected: Counter):
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:3]}\nextra {len(extra)}: {list(extra)[:3]}")
