"""Web pages written to WARC archives and read back, in chunks.

A record is worked on as rows of a record table: the record's id, a chunk number, and at most
``CHUNK_BYTES`` of its payload. Chunks are compressed into the archive as they come, and come out
of it in the same way, each with the digest of the payload up to its end. So neither writing nor
reading ever holds a whole record in the task's Python memory, however long it is.

Pages whose payload another page has too are stored as revisits: headers that name the record
with the payload, and its length and digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpress.session import scratch_path, ship_package, stored
from shardpress.sources.remote import full_address, open_folder

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
COMMON_PAYLOADS = 10_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = pa.schema([("file", pa.string()), ("records", pa.int64())])
CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("chunk_no", pa.int64()), ("is_last", pa.bool_()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("is_intact", pa.bool_()), ("data", pa.binary())])


def find_first_copies(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``first_id``, the smallest id with the same payload, where several pages share one.

    ``pages`` has ``id``, ``payload_sha1`` and ``payload_bytes``. Payloads that make up a large
    part of all copies are few, at most ``COMMON_PAYLOADS``, and are joined by broadcast. Their
    pages keep out of the second join, where they would all meet in one task.
    """
    same = ["payload_sha1", "payload_bytes"]
    groups = stored(pages.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(*same)
                    .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "equal-payloads")
    copies = groups.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") * COMMON_PAYLOADS > copies
    common = groups.where(is_common).select(*same, F.col("first_id").alias("common_id"))
    others = groups.where(~is_common).select(F.col("payload_sha1").alias("key"), "first_id")
    own_key = F.concat(F.lit("-"), F.monotonically_increasing_id().cast("string"))
    return (pages.join(F.broadcast(common), same, "left")
            .withColumn("key", F.when(F.col("common_id").isNull(), F.col("payload_sha1")).otherwise(own_key))
            .join(others, "key", "left")
            .withColumn("first_id", F.coalesce("common_id", "first_id")).drop("key", "common_id"))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _headers(row: dict, date: str) -> bytes:
    """The WARC header of a record and the HTTP header that its block begins with."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    is_revisit = row["refers_to"] is not None
    fields = [("WARC-Type", "revisit" if is_revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{quote(row['id'] or '', safe='')}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{_base32(bytes.fromhex(row['payload_sha1']))}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(http) + (0 if is_revisit else row["payload_bytes"]))]
    if row["uri"] is not None:
        fields.append(("WARC-Target-URI", quote(row["uri"], safe=":/?#[]@!$&'()*+,;=%")))
    if is_revisit:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{quote(row['refers_to'], safe='')}>")]
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n").encode() + http


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per row to compressed archives under ``root``, a new folder.

    A null payload is empty, and a null address is left out. Of pages with equal payloads of at
    least ``min_revisit_bytes``, the one with the smallest id holds it and the others are revisits.
    Rows that repeat this smallest id hold it too, as do rows without an id. An empty table
    gives an empty list of archives.

    A task writes files under names of its own and reports them. The list of files holds only
    what finished tasks reported, so files left by a lost executor are never read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    address, date = full_address(spark, root), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        payload.alias("payload"), F.sha1(payload).alias("payload_sha1"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    refers_to = F.when(F.col("id") != F.col("first_id"), F.col("first_id").cast("string"))
    last_chunk = F.when(F.col("refers_to").isNotNull(), 0).otherwise(
        F.expr(f"greatest(payload_bytes - 1, 0) div {CHUNK_BYTES}")).cast("int")
    data = F.when(F.col("refers_to").isNull(), F.substring(
        "payload", F.col("chunk_no") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    chunks = (find_first_copies(rows, min_revisit_bytes).withColumn("refers_to", refers_to)
              .withColumn("last_chunk", last_chunk)
              .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk")))
              .select(F.col("id").cast("string").alias("id"), "uri", "refers_to", "payload_sha1",
                      "payload_bytes", "chunk_no", "last_chunk", data.alias("data")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = open_folder(address, create=True)
        name = archive = member = None
        size = records = 0
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None:
                    name, size, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    archive = filesystem.open_output_stream(f"{folder}/{name}", compression=None)
                if row["chunk_no"] == 0:
                    member = zlib.compressobj(wbits=31)
                    size += archive.write(member.compress(_headers(row, date))) or 0
                size += archive.write(member.compress(row["data"] or b"")) or 0
                if row["chunk_no"] == row["last_chunk"]:
                    size += archive.write(member.compress(b"\r\n\r\n") + member.flush()) or 0
                    records += 1
                    if size >= ARCHIVE_BYTES:
                        archive.close()
                        archive = None
                        yield pa.RecordBatch.from_pylist([{"file": name, "records": records}], schema=FILES)
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": records}], schema=FILES)

    chunks.mapInArrow(write, "file string, records long").write.parquet(f"{root}/files")


def _read_header(archive) -> dict[str, str] | None:
    """The fields of the next header, by lower-case name; None at the end of the archive."""
    first = archive.readline()
    if not first:
        return None
    fields = {}
    while (line := archive.readline().decode().rstrip("\r\n")):
        name, value = line.split(":", 1)
        fields[name.lower()] = value.strip()
    return fields


def _page_of(record_id: str | None) -> str | None:
    return unquote(record_id[len("<urn:page:"):-1]) or None if record_id else None


def _read_records(archive, with_data: bool) -> Iterator[dict]:
    """Rows of the record table, one per chunk, in the archive's order."""
    while (warc := _read_header(archive)) is not None:
        http = _read_header(archive)
        announced = warc["warc-payload-digest"].removeprefix("sha1:")
        length, is_revisit = int(http["content-length"]), warc["warc-type"] == "revisit"
        row = {"record_id": _page_of(warc["warc-record-id"]), "record_type": warc["warc-type"],
               "target_uri": warc.get("warc-target-uri"), "refers_to": _page_of(warc.get("warc-refers-to"))}
        if is_revisit:
            yield row | {"chunk_no": 0, "is_last": True, "payload_bytes": length, "payload_digest": announced,
                         "is_intact": True, "data": None}
        else:
            digest, done, number = hashlib.sha1(), 0, 0
            while done < length or number == 0:
                data = archive.read(min(CHUNK_BYTES, length - done))
                if done < length and not data:
                    raise EOFError(f"the archive ends inside record {row['record_id']}")
                digest.update(data)
                done += len(data)
                so_far = _base32(digest.digest())
                yield row | {"chunk_no": number, "is_last": done == length, "payload_bytes": done,
                             "payload_digest": so_far, "is_intact": done < length or so_far == announced,
                             "data": data if with_data else None}
                number += 1
        archive.read(4)


def read_archives(spark: SparkSession, root: str, with_data: bool = True) -> DataFrame:
    """The record table of all archives under ``root``, one row per chunk of a payload.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to the chunk's end,
    so the row with ``is_last`` has those of the whole. A revisit has one row, without data, whose
    length and digest are those of the payload it refers to. ``is_intact`` is false where the payload
    read isn't the one that was written. Without ``with_data``, payloads are read and checked all
    the same but not returned.
    """
    ship_package(spark)
    address = full_address(spark, root)
    files = spark.read.schema("file string, records long").parquet(f"{root}/files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = open_folder(address)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with filesystem.open_input_stream(f"{folder}/{name}", compression=None) as raw, \
                        gzip.open(raw) as archive:
                    for row in _read_records(archive, with_data):
                        rows.append(row)
                        size += 1024 + len(row["data"] or b"")
                        if size >= 16 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=CHUNKS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=CHUNKS)

    schema = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no long, "
              "is_last boolean, payload_bytes long, payload_digest string, is_intact boolean, data binary")
    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    root = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), root)
    return read_archives(spark, root, with_data=False).where("is_last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "is_intact")
