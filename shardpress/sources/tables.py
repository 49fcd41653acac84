"""Read the loader's Parquet tables with declared schemas.

Each table lives in ``<tables_dir>/<name>.parquet``. Reading with the declared schema skips
inference and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardpress import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One loader table by name, e.g. ``dump_lines`` or ``fetch_log``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def index_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_pages")


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_log")


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_ledger")


def store_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_files")


def store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_lines")


def shard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_requests")


def mirrors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mirrors")


def wiki_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_pages")
