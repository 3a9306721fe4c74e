"""Web archives: writing WARC files, a two-level capture index over them, and reading captures back by address.

Records are compressed one by one, so each can be read on its own.  The index
sorts captures by address with the host reversed (org,example,www)/path, packs
them into compressed blocks, and keeps a directory with the first key of each
block.  A search looks into the directory, reads the blocks that may hold the
key, and then just the bytes of the records found.

Tasks write and read files themselves, through Arrow's file systems, so the
folder has to lie where Arrow reaches it: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.arrays import SLICE_BYTES, slices
from airq.llm.tables import stored, written

#: Payloads with fewer bytes are stored again for each capture.
LEAST_SHARED = 100
ARCHIVE_BYTES = 1 << 30
#: Captures in an index block, and the most blocks: beyond them blocks grow, so that the directory stays small enough for every task.
BLOCK_CAPTURES, MOST_BLOCKS = 3_000, 50_000
#: Characters of a key that the directory keeps.
DIRECTORY_KEY = 200
#: Neighbouring records of an archive are read by one task, from stretches of this size.
STRETCH_BYTES = 64 << 20

PAGE_ID = re.compile(rb"<urn:page:(-?[0-9]*)>")
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
CAPTURE = "key string, archive string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def address_key(url: str | None, page_id: int | None = None) -> str:
    """Sort key of a capture: reversed host, path and query, then the page's number.  Without a number, the start of all keys of the address."""
    parts = urlsplit(re.sub(r"^(?![A-Za-z][A-Za-z0-9+.-]*:)", "//", UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")).partition("#")[0].replace("[", "%5B").replace("]", "%5D"))
    host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
    host = ",".join(reversed(host.split("."))) + (f":{port}" if port and port not in ("80", "443") else "")
    key = f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") + " "
    return key if page_id is None else f"{key}{page_id + 2**63:020d}"


def capture_keys(pages: DataFrame) -> DataFrame:
    """The `key` of each page's capture."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_key(*row) for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string())], ["key"])

    return pages.select("url", F.col("page_id").cast("long")).mapInArrow(name, "key string")


def _key(url: str | None, page_id: int | None) -> str:
    return address_key(url, -(2**63) if page_id is None else page_id)


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) and return where it lies: `key`, `archive`, `offset`, `length`.

    Of equal payloads with LEAST_SHARED bytes or more the page with the smallest id is stored (rows that repeat
    this id are stored again); others become revisits that refer to it.  A null html is an empty payload, a null url an
    empty address, and null ids come first and stay null.  A task that is run again writes new files; the returned
    table names only files of finished tasks.
    """
    page = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    smallest = F.min(F.struct("page_id")).alias("stored_as")
    shared = page.where(F.length("payload") >= LEAST_SHARED).groupBy("digest").agg(smallest, F.count("*").alias("times")).where("times > 1").drop("times")
    page = page.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.struct("page_id") > F.col("stored_as"), F.lit(False)))
    page = page.select("page_id", "url", "digest", "revisit", F.col("stored_as.page_id").alias("refers_to"), F.length("payload").alias("size"), F.when(~F.col("revisit"), F.col("payload")).alias("payload"))
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in slices(batches, "payload"):
            rows = []
            for row in batch.to_pylist():
                if out is None or offset >= archive_bytes:
                    if out:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(_record(row, date), 6, mtime=0)
                out.write(data)
                rows.append((_key(row["url"], row["page_id"]), name, offset, len(data)))
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["key", "archive", "offset", "length"])
        if out:
            out.close()

    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return written(page.mapInArrow(write, CAPTURE))


def _record(row: dict, date: str) -> bytes:
    number = lambda page_id: "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    payload = row["payload"] or b""
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if row['revisit'] else 'response'}", f"WARC-Record-ID: <urn:page:{number(row['page_id'])}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', row['url'] or '')}", f"WARC-Payload-Digest: sha256:{row['digest']}",
    ]
    if row["revisit"]:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{number(row['refers_to'])}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one uncompressed record that `write_archives` wrote.  The digest of a stored payload is computed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: int(found) if (found := PAGE_ID.fullmatch(field)[1]) else None
    revisit = fields[b"WARC-Type"] == b"revisit"
    return {
        "page_id": number(fields[b"WARC-Record-ID"]), "url": fields[b"WARC-Target-URI"].decode(), "record_type": fields[b"WARC-Type"].decode(),
        "refers_to": number(fields[b"WARC-Refers-To"]) if revisit else None,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def build_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Sort captures by key into compressed blocks below `folder`; returns the directory: `first` key (shortened), `file`, `offset`, `length`."""
    n = captures.count()
    size = max(block_captures, -(-n // MOST_BLOCKS))
    partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        out, name, offset, held = None, f"index-{uuid.uuid4().hex}.gz", 0, []
        for batch in chain(_filled(batches), [None]):
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True) if batch else []
            while held and (len(held) >= size or batch is None):
                block, held = held[:size], held[size:]
                data = gzip.compress("\n".join("\t".join(map(str, line)) for line in block).encode(), 6, mtime=0)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                yield pa.RecordBatch.from_pydict({"first": [block[0][0][:DIRECTORY_KEY]], "file": [name], "offset": [offset], "length": [len(data)]})
                offset += len(data)
        if out:
            out.close()

    in_order = captures.repartitionByRange(max(1, min(partitions, -(-n // size))), "key").sortWithinPartitions("key")
    return stored(in_order.mapInArrow(pack, "first string, file string, offset bigint, length bigint"))


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch for batch in batches if batch.num_rows)


def find_captures(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Where the captures lie whose key begins with one of the different `wanted` keys (a column `key`): the columns of `write_archives`."""
    blocks = sorted(tuple(row) for row in directory.collect())  # MOST_BLOCKS rows, or one more for each partition, with short keys
    sent = wanted.sparkSession.sparkContext.broadcast(blocks)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [block[0] for block in sent.value]
        for batch in batches:
            keys, chosen = [], []
            for key in batch.column("key").to_pylist():
                short = key[:DIRECTORY_KEY]
                low, high = bisect_left(firsts, short) - 1, bisect_right(firsts, short + chr(0x10FFFF))
                keys += [key] * (high - max(low, 0))
                chosen += range(max(low, 0), high)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "block": pa.array(chosen, pa.int64())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        at, lines, keys = -1, [], []
        for batch in batches:
            found = []
            for key, block in zip(batch.column("key").to_pylist(), batch.column("block").to_pylist(), strict=True):
                if block != at:
                    _, file, offset, length = sent.value[block]
                    with store.open_input_file(f"{root}/{file}") as source:
                        lines = [line.rsplit("\t", 3) for line in gzip.decompress(source.read_at(length, offset)).decode().split("\n")]
                    at, keys = block, [line[0] for line in lines]
                found += lines[bisect_left(keys, key) : bisect_right(keys, key + chr(0x10FFFF))]
            key, archive, offset, length = zip(*found, strict=True) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.string()), pa.array(archive, pa.string()), pa.array(map(int, offset), pa.int64()), pa.array(map(int, length), pa.int64())], ["key", "archive", "offset", "length"])

    chosen = wanted.select("key").where("key is not null").distinct().mapInArrow(choose, "key string, block bigint")
    return chosen.repartition("block").sortWithinPartitions("block", "key").mapInArrow(search, CAPTURE)


def read_captures(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at the given places, each read by its own byte range: RECORD's columns, with the `payload` of stored ones unless told not to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        records, size = [], 0
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True)
            for archive, held in groupby(places, key=lambda place: place[0]):
                with store.open_input_file(f"{root}/{archive}") as source:
                    for _, offset, length in held:
                        record = parse_record(gzip.decompress(source.read_at(length, offset)))
                        records.append(record if payloads else record | {"payload": None})
                        size += len(records[-1]["payload"] or b"") + 500
                        if size > SLICE_BYTES:
                            yield pa.RecordBatch.from_pylist(records, schema=RECORD_SCHEMA)
                            records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema=RECORD_SCHEMA)

    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return captures.repartition("archive", stretch).sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()),
])
