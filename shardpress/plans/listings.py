"""Jobs over fetched mirror listings, the run ledger, the store listing and hand requests.

Each function takes a session and the folder holding the loader's tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardpress.operators import attempts, buckets, ledger, listing, requests, store
from shardpress.sources import tables

BUCKETS = 4


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.discover_manifest(tables.index_pages(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.listing_lines(tables.index_pages(spark, tables_dir))


def listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages decoded in their charset and split into numbered lines."""
    return _lines(spark, tables_dir)


def extract_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing lines that wholly match a shard link, with name and size."""
    return listing.extract_manifest(_lines(spark, tables_dir), "full")


def extract_manifest_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing lines holding a shard link anywhere, with name and size."""
    return listing.extract_manifest(_lines(spark, tables_dir), "search")


def manifest_match_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines where whole-line and anywhere matching disagree."""
    return listing.match_disagreements(_lines(spark, tables_dir))


def listing_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that look like shard links but fail the strict pattern."""
    return listing.near_misses(_lines(spark, tables_dir))


def duplicate_listing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard names listed more than once in one response."""
    return listing.duplicate_listing_names(listing.extract_manifest(_lines(spark, tables_dir)))


def listing_charset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing responses per declared charset and status."""
    return listing.charset_report(tables.index_pages(spark, tables_dir))


def discover_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of listed shards, one row per name."""
    return _manifest(spark, tables_dir)


def manifest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards added, removed or resized between consecutive listings of a url."""
    return listing.manifest_changes(tables.index_pages(spark, tables_dir))


def shard_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard numbers missing from each wiki's manifest."""
    return listing.shard_numbers(_manifest(spark, tables_dir))


def page_range_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed shards of one wiki whose page ranges overlap."""
    return listing.page_range_overlaps(_manifest(spark, tables_dir))


def largest_shards_topk(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k largest listed shards of each wiki."""
    return listing.largest_shards(_manifest(spark, tables_dir), k)


def pending_by_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed shards no run has loaded, with their latest status."""
    return ledger.pending_by_ledger(_manifest(spark, tables_dir),
                                    tables.run_ledger(spark, tables_dir)).select(
        "name", "shard_key", "size_bytes", "last_status")


def describe_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending shard with its size in whole MiB."""
    return ledger.pending_by_ledger(_manifest(spark, tables_dir),
                                    tables.run_ledger(spark, tables_dir)).select(
        "name", "shard_key", "size_mib")


def _pending_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    pending = ledger.pending_by_ledger(_manifest(spark, tables_dir),
                                       tables.run_ledger(spark, tables_dir))
    return buckets.assign_buckets(pending, ["url", "fetched_at", "line_no", "name"], BUCKETS)


def assign_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending shards cut into contiguous download slices of near-equal count."""
    return _pending_ordered(spark, tables_dir).select("name", "position", "bucket")


def bucket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard names per download slice, empty slices included."""
    return buckets.bucket_report(_pending_ordered(spark, tables_dir), BUCKETS)


def balance_buckets_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending shards spread over download slots with near-even listed bytes."""
    pending = ledger.pending_by_ledger(_manifest(spark, tables_dir),
                                       tables.run_ledger(spark, tables_dir))
    return buckets.balance_by_size(pending, BUCKETS).select("name", "size_bytes", "bucket")


def pending_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed shards not in the store, ignoring part suffixes."""
    return store.pending_shards(_manifest(spark, tables_dir),
                                tables.store_files(spark, tables_dir)).select(
        "name", "shard_key", "size_bytes")


def pending_shards_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed shards without a store file named exactly their key."""
    return store.pending_shards(_manifest(spark, tables_dir),
                                tables.store_files(spark, tables_dir),
                                exact_names=True).select("name", "shard_key", "size_bytes")


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a restarted load must redo, and why."""
    return store.restart_reasons(_manifest(spark, tables_dir),
                                 tables.run_ledger(spark, tables_dir),
                                 tables.store_files(spark, tables_dir))


def wiki_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wiki progress of the load."""
    return ledger.wiki_load_summary(_manifest(spark, tables_dir),
                                    tables.run_ledger(spark, tables_dir))


def ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shard's latest outcome in the run ledger."""
    return ledger.ledger_latest(tables.run_ledger(spark, tables_dir)).drop("run_ids")


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loader run: loaded, failed, records and time."""
    return ledger.run_report(tables.run_ledger(spark, tables_dir))


def throughput_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed MiB per second of each successful load."""
    return ledger.throughput(tables.run_ledger(spark, tables_dir), _manifest(spark, tables_dir))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files directly under the store folder."""
    return store.direct_files(tables.store_files(spark, tables_dir)).select(
        "path", "file_name", "length", "modified")


def store_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and bytes per store folder, with a total."""
    return store.store_usage(tables.store_files(spark, tables_dir))


def stale_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store files left over from an earlier output of a shard."""
    return store.stale_parts(tables.store_files(spark, tables_dir),
                             tables.run_ledger(spark, tables_dir))


def missing_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded shards whose part files are not all in the store."""
    return store.missing_parts(tables.store_files(spark, tables_dir),
                               tables.run_ledger(spark, tables_dir))


def store_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store files belonging to no listed shard and no ledger entry."""
    known = (_manifest(spark, tables_dir).select("shard_key")
             .unionByName(tables.run_ledger(spark, tables_dir).select("shard_key")))
    return store.store_orphans(tables.store_files(spark, tables_dir), known)


def ledger_vs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards loaded by the ledger's account or the store's, but not both."""
    return store.ledger_vs_store(tables.store_files(spark, tables_dir),
                                 tables.run_ledger(spark, tables_dir))


def suspect_store_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store files that would wrongly count as a loaded shard."""
    return store.suspect_files(tables.store_files(spark, tables_dir))


def accept_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each logged download attempt was acceptable."""
    return attempts.accept_responses(tables.fetch_log(spark, tables_dir))


def fetch_with_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of each download try."""
    return attempts.try_outcomes(tables.fetch_log(spark, tables_dir))


def shard_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard download summary across all tries."""
    return attempts.shard_fetch_report(tables.fetch_log(spark, tables_dir))


def mirror_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, acceptance and errors per mirror and day."""
    return attempts.mirror_health(tables.fetch_log(spark, tables_dir),
                                  tables.mirrors(spark, tables_dir))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected attempts by cause and mirror."""
    return attempts.error_summary(tables.fetch_log(spark, tables_dir))


def late_fetch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt log rows that arrived over an hour after the attempt ended."""
    return attempts.late_rows(tables.fetch_log(spark, tables_dir))


def verify_landed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted downloads checked against their listed size."""
    return attempts.verify_sizes(tables.fetch_log(spark, tables_dir), _manifest(spark, tables_dir))


def manifest_from_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work table made from hand-typed shard names."""
    return requests.manifest_from_names(tables.shard_requests(spark, tables_dir))


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hand request matched to a listed shard, or why it is not."""
    return requests.resolve_requests(tables.shard_requests(spark, tables_dir),
                                     _manifest(spark, tables_dir)).select(
        "request_id", "given", "status", "resolved")


def request_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand requests as an ordered list of listed, not yet loaded shards."""
    resolved = requests.resolve_requests(tables.shard_requests(spark, tables_dir),
                                         _manifest(spark, tables_dir))
    return requests.request_queue(resolved, tables.run_ledger(spark, tables_dir))


def shard_size_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards whose listed size changed between listings or differs from what was fetched."""
    responses = tables.index_pages(spark, tables_dir)
    entries = listing.extract_manifest(listing.listing_lines(responses))
    return attempts.size_drift(entries, listing.discover_manifest(responses),
                               tables.fetch_log(spark, tables_dir))


def ledger_part_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the store holds the part files and lines that each successful run reported."""
    return store.ledger_part_audit(tables.run_ledger(spark, tables_dir), tables.store_files(spark, tables_dir),
                                   tables.store_lines(spark, tables_dir))
