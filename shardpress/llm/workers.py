"""What Python workers keep between their tasks, and how much they get at a time.

Spark gives a worker one task after another, also those of later jobs. What a job left there, such
as an encoder with all the words it has met, would take memory that the next job needs.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_KEPT: dict[tuple, object] = {}


def kept(make: Callable, *args):
    """``make(*args)``, made once and kept for the worker's next tasks until one calls ``forget``."""
    key = (make, *args)
    if key not in _KEPT:
        _KEPT[key] = make(*args)
    return _KEPT[key]


def forget() -> None:
    """Drop what earlier tasks left in this worker. For tasks that have no use for it.

    Arrow keeps the memory of batches that are gone for later ones. That goes back to the system too."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Jobs that run meanwhile send rows to Python in batches of about ``size``, however long texts are.

    A batch is held several times, by the executor and by the worker, for each task at once."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)
