"""The whole load from mirror addresses: listings, downloads, checks, publishing, ledger.

Everything that comes from a mirror comes through one transport, an object with three methods on
DataFrames: ``pages`` requests listings, ``shards`` requests shard files, and ``lines`` reads the
files that landed. ``HttpTransport`` asks live mirrors. Any other, such as a replay of logged replies
or an archive that is already on shared storage, drives the same load.
"""

from __future__ import annotations

import time
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress import schemas
from shardpress.functions.fetch import ACCEPTED_CONTENT_TYPES
from shardpress.operators import attempts, ledger, listing
from shardpress.operators.records import DEFAULT_MAX_RECORDS
from shardpress.plans import ingest
from shardpress.session import stored
from shardpress.sources import transport as http


class Transport(Protocol):
    def pages(self, urls: DataFrame) -> DataFrame:
        """One request for each ``url``: a row of ``schemas.INDEX_PAGES``, failed or not."""

    def shards(self, requests: DataFrame) -> DataFrame:
        """One request for each row (name, url, mirror_id, lane, attempt): a row of
        ``schemas.ATTEMPTS``. Requests of one mirror's lane must not run at the same time."""

    def lines(self, names: DataFrame) -> DataFrame:
        """Lines of the landed files of these shards, as ``schemas.DUMP_LINES``."""


def fetch_listings(urls: DataFrame, mirrors: DataFrame, transport: Transport, pages_root: str) -> DataFrame:
    """Request every listing that lies on an enabled mirror once, add the replies to the table at
    ``pages_root``, and return them. A listing that fails is a row with its status."""
    enabled = mirrors.where("enabled").select("base_url")
    wanted = urls.select("url").distinct().join(F.broadcast(enabled), F.col("url").startswith(F.col("base_url")),
                                                "left_semi")
    replies = stored(transport.pages(wanted), "listings")
    replies.select(*schemas.INDEX_PAGES.names).write.mode("append").parquet(pages_root)
    return replies


def request_shards(shards: DataFrame, mirrors: DataFrame, transport: Transport, max_requests: int = 3,
                   wait_s: float = 300.0, content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Request shards (name, url, size_bytes) in rounds; one row per request.

    Each round asks for all shards whose last reply was not accepted, so one wait between rounds
    does for all of them, and no task sleeps. Every round's replies are stored before the next
    begins: a request is never repeated because an executor was lost later."""
    left, rounds = http.shard_targets(shards, mirrors), []
    for attempt in range(1, max_requests + 1):
        if left.isEmpty():
            break
        if rounds:
            time.sleep(wait_s)
        replies = stored(transport.shards(left.withColumn("attempt", F.lit(attempt)))
                         .withColumn("attempt", F.lit(attempt)), "replies")
        rounds.append(replies)
        left = left.join(attempts.accepted_names(replies, shards, content_types), "name", "left_anti")
    made = shards.sparkSession.createDataFrame([], schemas.ATTEMPTS)
    for replies in rounds:
        made = made.unionByName(replies, allowMissingColumns=True)
    return made


def load_from_mirrors(spark: SparkSession, urls: DataFrame, mirrors: DataFrame, transport: Transport,
                      pages_root: str, ledger_root: str, store_root: str, max_requests: int = 3,
                      wait_s: float = 300.0, max_records: int = DEFAULT_MAX_RECORDS,
                      content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES) -> DataFrame:
    """Load every listed shard that the ledger doesn't call loaded yet; one row per shard: name, url
    (its listing), size_bytes, n_requests, status, n_records, elapsed_ms.

    ``urls`` (url) are the listings to ask for, of which those on enabled mirrors count. Listings and
    shards that fail don't stop the load. A download is accepted with the right content type and the
    listed size. Ledger rows are added once the records are published, so a load that breaks off is
    repeated."""
    manifest = stored(listing.discover_manifest(fetch_listings(urls, mirrors, transport, pages_root)), "manifest")
    pending = stored(manifest.join(ledger.ok_keys(ingest.read_ledger(spark, ledger_root)), "shard_key", "left_anti"),
                     "pending")
    made = request_shards(pending, mirrors, transport, max_requests, wait_s, content_types)
    loaded = ingest.ingest(spark, pending, ledger_root, store_root, lambda names: made, transport.lines,
                           max_records, max_requests, content_types, on_error="record", check_sizes=True)
    requests = made.groupBy("name").agg(F.count(F.lit(1)).cast("int").alias("n_requests"))
    return (pending.select("name", "url", "size_bytes").join(requests, "name", "left")
            .join(loaded.select("name", "status", "n_records", "elapsed_ms"), "name")
            .select("name", "url", "size_bytes", F.coalesce("n_requests", F.lit(0)).alias("n_requests"), "status",
                    "n_records", "elapsed_ms"))
