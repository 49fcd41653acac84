"""Declared schemas of the loader's input tables and of the frames the operators produce."""

from __future__ import annotations

from pyspark.sql import types as T

DUMP_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

INDEX_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

FETCH_LOG = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("mirror_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()),
])

RUN_LEDGER = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("shard_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_parts", T.LongType()),
    T.StructField("elapsed_ms", T.LongType()),
])

STORE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])

STORE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("n_lines", T.LongType()),
])

SHARD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

MIRRORS = T.StructType([
    T.StructField("mirror_id", T.LongType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("max_parallel", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
])

WIKI_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

TABLES = {
    "dump_lines": DUMP_LINES,
    "index_pages": INDEX_PAGES,
    "fetch_log": FETCH_LOG,
    "run_ledger": RUN_LEDGER,
    "store_files": STORE_FILES,
    "store_lines": STORE_LINES,
    "shard_requests": SHARD_REQUESTS,
    "mirrors": MIRRORS,
    "wiki_pages": WIKI_PAGES,
}

# One row per download attempt made by the fetch stage.
ATTEMPTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("mirror_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()),
])

LEDGER = RUN_LEDGER
