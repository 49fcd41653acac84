"""Fetching shard files from mirrors into shared landing storage.

Downloads run on the executors, one Arrow batch of manifest rows at a time: each shard is
streamed to a temporary name next to its final path and renamed once complete, so a retried
task never leaves a half-written shard under the final name. Attempts repeat until the
response is accepted (nothing thrown, exact Content-Type) or ``max_attempts`` is reached, with
a wait between attempts. Each attempt yields one row of ``schemas.ATTEMPTS``.

Names come from remote listings, so a name holding ``/`` or ``..`` is refused, and a ``.bz2``
body that does not start with the bzip2 signature is not kept (it is recorded as an error).
The landing folder is found as Spark finds it, so a path without a scheme means the cluster's
default filesystem and not each machine's own disk.

A load reaches mirrors only through a transport: an object that turns requests for listings and
shards into replies, table by table. ``HttpTransport`` is the one for live mirrors.
"""

from __future__ import annotations

import bz2
import datetime as dt
import os
import random
import time
import urllib.error
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpress import schemas
from shardpress.functions.fetch import ACCEPTED_CONTENT_TYPES
from shardpress.session import ship_package, stored
from shardpress.sources import dumpfiles
from shardpress.sources.remote import full_address, open_folder

CHUNK_BYTES = 1 << 20


def _open_output(landing: str, name: str):
    """A writable stream for a temporary file beside ``<landing>/<name>``, and a commit step."""
    fs, base = open_folder(landing, create=True)
    final = f"{base}/{name}"
    temp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
    stream = fs.open_output_stream(temp, compression=None)

    def commit():
        fs.move(temp, final)
        return final

    def abort():
        try:
            fs.delete_file(temp)
        except OSError:
            pass

    return stream, commit, abort


def _unpacks(landing: str, name: str) -> bool:
    """Whether a landed bzip2 file can be decompressed to its end, read block by block."""
    fs, base = open_folder(landing)
    try:
        with fs.open_input_stream(f"{base}/{name}", compression=None) as raw, bz2.open(raw) as lines:
            while lines.read(CHUNK_BYTES):
                pass
        return True
    except (OSError, EOFError):
        return False


def readable_shards(names: DataFrame, landing: str) -> DataFrame:
    """The rows of ``names`` (one column, name) whose landed file is a whole bzip2 file."""
    ship_package(names.sparkSession)
    address = full_address(names.sparkSession, landing)

    def check(batches):
        for pdf in batches:
            yield pdf[[_unpacks(address, name) for name in pdf["name"]]]

    return names.select("name").repartition("name").mapInPandas(check, "name string")


def has_bzip2_signature(first: bytes) -> bool:
    """A bzip2 file starts with ``BZh``; an error page saved under a shard name does not."""
    return first[:3] == b"BZh"


def download_once(url: str, landing: str, name: str, timeout_s: float,
                  content_types: tuple[str, ...]) -> dict:
    """One attempt: stream ``url`` to the landing area; the file is kept only if accepted."""
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    row = {"started_at": started, "status_code": None, "content_type": None, "bytes": None,
           "path": None, "error": None}
    stream = commit = abort = None
    try:
        if "/" in name or ".." in name:
            raise ValueError(f"refused shard name: {name!r}")
        if url is None:
            raise LookupError("no enabled mirror lists this shard")
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            row["status_code"] = getattr(resp, "status", None)
            row["content_type"] = resp.headers.get("Content-Type")
            stream, commit, abort = _open_output(landing, name)
            total = 0
            first_bytes = b""
            while True:
                block = resp.read(CHUNK_BYTES)
                if not block:
                    break
                if len(first_bytes) < 3:
                    first_bytes += block[:3 - len(first_bytes)]
                stream.write(block)
                total += len(block)
            stream.close()
            row["bytes"] = total
            announced = resp.headers.get("Content-Length")
            if announced is not None and total != int(announced):
                raise ValueError(f"the body ended after {total} of {announced} bytes")
        if row["content_type"] in content_types:
            if name.endswith(".bz2") and not has_bzip2_signature(first_bytes):
                abort()
                raise ValueError("not a bzip2 file: signature BZh missing")
            row["path"] = commit()
        else:
            abort()
    except Exception as exc:
        row["error"] = f"{type(exc).__module__}.{type(exc).__name__}: {exc}"
        if abort is not None:
            abort()
    row["elapsed_ms"] = int((time.monotonic() - t0) * 1000)
    return row


def _fetch_batches(landing: str, max_attempts: int, wait_s: tuple[float, float], timeout_s: float,
                   content_types: tuple[str, ...]):
    def run(batches):
        for pdf in batches:
            out = []
            for name, url, mirror_id in zip(pdf["name"], pdf["url"], pdf["mirror_id"]):
                for attempt in range(1, max_attempts + 1):
                    row = download_once(url, landing, name, timeout_s, content_types)
                    row.update(name=name, mirror_id=mirror_id, attempt=attempt)
                    out.append(row)
                    if url is None or row["error"] is None and row["content_type"] in content_types:
                        break
                    if attempt < max_attempts and max(wait_s) > 0:
                        time.sleep(random.uniform(*wait_s))
            yield pd.DataFrame(out, columns=[f.name for f in schemas.ATTEMPTS.fields])
    return run


def fetch_shards(targets: DataFrame, landing: str, max_attempts: int = 3,
                 wait_s: tuple[float, float] = (300.0, 300.0), timeout_s: float = 60.0,
                 content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES,
                 slots: int | None = None) -> DataFrame:
    """Download every (name, url, mirror_id, lane) row into ``landing``; one row per attempt. A
    row without a url was listed by no enabled mirror, and its one attempt says so.

    ``slots`` bounds how many downloads run at once (the number of tasks). Rows of one mirror's
    lane share a task, so no mirror serves more downloads at once than it has lanes. The result
    has side effects, so callers write it out once before using it more than once.
    """
    ship_package(targets.sparkSession)
    rows = targets.select("name", "url", F.col("mirror_id").cast("long"), "lane")
    if slots:
        rows = rows.repartition(int(slots), "mirror_id", "lane")
    return rows.drop("lane").mapInPandas(
        _fetch_batches(full_address(targets.sparkSession, landing), max_attempts, wait_s, timeout_s, content_types),
        schemas.ATTEMPTS)


def shard_targets(manifest: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Download targets: each manifest name under the enabled mirror whose listing named it, in
    one of the mirror's ``max_parallel`` lanes. Without such a mirror, ``url`` is null.
    The listing url is ``<mirror base><wiki>/latest/``; the shard sits beside the listing."""
    base = F.regexp_extract("url", r"^(.*/)[^/]+/latest/$", 1)
    enabled = mirrors.where(F.col("enabled")).select(
        F.col("base_url").alias("base"), "mirror_id", F.greatest("max_parallel", F.lit(1)).alias("lanes"))
    url = F.when(F.col("lanes").isNotNull(), F.concat(F.col("url"), F.col("name")))
    return (manifest.withColumn("base", base).join(enabled, "base", "left")
            .select("name", url.alias("url"), "mirror_id",
                    F.pmod(F.xxhash64("name"), F.coalesce("lanes", F.lit(1))).alias("lane")))


def download_slots(mirrors: DataFrame) -> int:
    """How many downloads the enabled mirrors allow at once, together; at least one."""
    return int(mirrors.where(F.col("enabled")).agg(F.sum(F.greatest("max_parallel", F.lit(1)))).first()[0] or 1)


def _fetch_page(url: str, timeout_s: float) -> tuple:
    """One listing as a row of ``schemas.INDEX_PAGES``. Without any reply the status is 0."""
    fetched_at = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as reply:
            return url, fetched_at, reply.status or 200, reply.headers.get("Content-Type"), reply.read()
    except urllib.error.HTTPError as error:
        return url, fetched_at, error.code, error.headers.get("Content-Type"), error.read()
    except Exception as error:
        return url, fetched_at, 0, None, f"{type(error).__name__}: {error}".encode()


def landed_lines(names: DataFrame, landing: str) -> DataFrame:
    """Lines of the named shards' files in the landing folder, those of damaged archives left out.

    Every archive is unpacked twice: to check it, since one damaged file would end the whole scan,
    and to store its lines, which all later steps read. The files' paths are built from the names,
    one short string per shard. A split is a ``chunk``, within which ``line_no`` follows file order.
    """
    spark = names.sparkSession
    sound = sorted(r.name for r in readable_shards(names.select("name").distinct(), landing).collect())
    if not sound:
        return spark.createDataFrame([], schemas.DUMP_LINES)
    lines = dumpfiles.scan_lines(spark, [f"{landing.rstrip('/')}/{name}" for name in sound])
    return stored(lines.withColumnRenamed("seq", "line_no"), "landed-lines")


class HttpTransport:
    """Requests to live mirrors. Shards land in the folder ``landing``."""

    def __init__(self, landing: str, slots: int, timeout_s: float = 60.0,
                 content_types: tuple[str, ...] = ACCEPTED_CONTENT_TYPES):
        self.landing, self.slots, self.timeout_s, self.content_types = landing, slots, timeout_s, content_types

    def pages(self, urls: DataFrame) -> DataFrame:
        """One request for each ``url``: a row of ``schemas.INDEX_PAGES``, failed or not."""
        ship_package(urls.sparkSession)
        timeout_s, columns = self.timeout_s, [f.name for f in schemas.INDEX_PAGES.fields]

        def fetch(batches):
            for pdf in batches:
                for url in pdf["url"]:
                    yield pd.DataFrame([_fetch_page(url, timeout_s)], columns=columns)

        return urls.select("url").repartition(self.slots, "url").mapInPandas(fetch, schemas.INDEX_PAGES)

    def shards(self, requests: DataFrame) -> DataFrame:
        """One request for each row (name, url, mirror_id, lane): a row of ``schemas.ATTEMPTS``."""
        return fetch_shards(requests, self.landing, 1, (0.0, 0.0), self.timeout_s, self.content_types, self.slots)

    def lines(self, names: DataFrame) -> DataFrame:
        """The lines of the named shards' landed files."""
        return landed_lines(names, self.landing)
