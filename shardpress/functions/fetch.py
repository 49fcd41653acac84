"""Download attempt predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one Content-Type a shard download may carry; the comparison is exact.
ACCEPTED_CONTENT_TYPES = ("application/octet-stream",)


def is_accepted(error: Column, content_type: Column,
                content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> Column:
    """Nothing was thrown and the Content-Type equals an accepted value exactly."""
    return F.coalesce(error.isNull() & content_type.isin(*content_types), F.lit(False))


def rejection_reason(error: Column, content_type: Column,
                     content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> Column:
    """``ok``, ``error`` when the attempt threw, else ``content_type``."""
    return (F.when(is_accepted(error, content_type, content_types), F.lit("ok"))
            .when(error.isNotNull(), F.lit("error"))
            .otherwise(F.lit("content_type")))
