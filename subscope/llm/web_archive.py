"""Write pages to WARC files with a two-level index, and read captures back by URL.

An archive holds one gzip member per record, so a record can be read by its offset and
length alone.  The index sorts all captures by a key that begins with the reversed host, so pages of a
domain are neighbours.  Its lines are cut into compressed blocks, and at the end of each
index file stands a sparse directory with the first key of every block.

A look-up picks the index files by their first keys, searches the directory, reads one block,
and then reads the record.

Archive and index files are written and read with Arrow's file systems, so their folder may be
local, HDFS, S3 or Google storage, as long as all executors reach it.  A task that is run again writes files
of its own; only those of the task that succeeded are in the index.
"""

from __future__ import annotations

import base64
import hashlib
import json
import string
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.storage import stored
from subscope.llm.url_filter import url_parts

ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 1000
SHORTEST_REVISIT = 1000
RECORD_ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, id bigint, file string, offset bigint, length bigint"


class ArchiveIndex(NamedTuple):
    """The first level of the index: each file's path and its first and last key, in order."""

    files: list[tuple[bytes, bytes, str]]


def url_key(url: str) -> Column:
    """A URL as ``com,example,www)/path?query``; null or without ``://``, it begins with the bracket."""
    host, _ = url_parts(url)
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit(""))
    return F.regexp_replace(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), r"\s", "%20")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member.  A revisit has the response's HTTP head, but not its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {RECORD_ID.format(id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=string.punctuation)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return _member("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def parse_record(member: bytes) -> dict:
    """id, record_type, refers_to, payload (none for a revisit), payload_bytes and payload_digest of a record.

    Raises ValueError when a payload doesn't have the size or digest that its record states.
    """
    data = zlib.decompress(member, 31)
    top, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    head, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(head.decode().rsplit("Content-Length: ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(fields[name].strip("<>").rsplit(":", 1)[1]) if name in fields else None
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload if response else None, "payload_bytes": size, "payload_digest": digest}


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page and return the captures: key, id, file, offset and length.

    Of pages with equal payloads of SHORTEST_REVISIT bytes or more, the one with the largest id is a response and the others
    revisit it.  A null html is an empty payload.  Ids are integers, and each belongs to one page.
    """
    page = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    page = page.select("id", "url", url_key("url").alias("key"), F.octet_length("html").alias("size"), F.sha1("html").alias("digest"), "html")
    latest = page.where(F.col("size") >= SHORTEST_REVISIT).groupBy(F.col("digest").alias("same")).agg(F.max("id").alias("latest"))
    refers_to = F.when(F.col("latest") != F.col("id"), F.col("latest"))
    records = page.join(latest, (F.col("digest") == F.col("same")) & (F.col("size") >= SHORTEST_REVISIT), "left")
    records = records.select("id", "url", "key", "size", "digest", refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("html")).alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, path, offset = None, "", 0
        for batch in batches:
            rows = []
            for own, address, key, size, digest, latest, text in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    path, offset = f"{base}/pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                member = record_bytes(own, address, (text or "").encode(), size, digest, latest, date)
                out.write(member)
                rows.append((key, own, path, offset, len(member)))
                offset += len(member)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["key", "id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return stored(records.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> ArchiveIndex:
    """Write the captures as sorted, compressed blocks, one index file for each range of keys.

    Returns one entry for each file; there are no more files than shuffle partitions.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/index-{uuid.uuid4().hex}.cdxj.gz"
        out, offset, directory, lines, last = None, 0, [], [], None

        def flush() -> None:
            nonlocal offset
            block = _member("".join(line for _, line in lines).encode())
            directory.append((lines[0][0], offset, len(block)))
            out.write(block)
            offset += len(block)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(path, compression=None)
                last = row.pop("key")
                lines.append((last, f"{last} {json.dumps(row)}\n"))
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            packed = _member(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (directory[0][0], last, path)], names=["first", "last", "path"])

    ordered = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    files = ordered.mapInArrow(write, "first string, last string, path string").collect()
    return ArchiveIndex(sorted((r.first.encode(), r.last.encode(), r.path) for r in files))


class IndexFile:
    """An index file with its directory in memory; it keeps the block that it read last."""

    def __init__(self, store: fs.FileSystem, path: str) -> None:
        self.file = store.open_input_file(path)
        size = self.file.size()
        packed = int.from_bytes(self.file.read_at(8, size - 8), "big")
        self.blocks = json.loads(zlib.decompress(self.file.read_at(packed, size - 8 - packed), 31))
        self.firsts = [key.encode() for key, _, _ in self.blocks]
        self.held: tuple[int, list[bytes]] = (-1, [])

    def _lines(self, block: int) -> list[bytes]:
        if self.held[0] != block:
            _, offset, length = self.blocks[block]
            self.held = block, zlib.decompress(self.file.read_at(length, offset), 31).split(b"\n")[:-1]
        return self.held[1]

    def captures(self, key: bytes) -> Iterator[dict]:
        """All captures with this key: the first may stand in the block before the first that begins with it."""
        begin = key + b" "
        for block in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            lines = self._lines(block)
            for at in range(bisect_left(lines, key, key=lambda line: line.split(b" ", 1)[0]), len(lines)):
                if not lines[at].startswith(begin):
                    break
                yield json.loads(lines[at][len(begin) :])


def find_captures(keys: DataFrame, index: ArchiveIndex, folder: str) -> DataFrame:
    """Look up every distinct value of column ``key``, and return its captures."""
    firsts, lasts = [f for f, _, _ in index.files], [last for _, last, _ in index.files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = [(key, k) for key in batch.column(0).to_pylist() for k in range(bisect_left(lasts, key.encode()), bisect_right(firsts, key.encode()))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in asked], pa.string()), pa.array([x[1] for x in asked], pa.int32())], names=["key", "number"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        number, file = -1, None
        for batch in batches:
            rows = []
            for key, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if wanted != number:
                    number, file = wanted, IndexFile(store, index.files[wanted][2])
                for row in file.captures(key.encode()):
                    rows.append({"key": key} | row)
                    if len(rows) == 10_000:
                        yield _capture_batch(rows)
                        rows = []
            yield _capture_batch(rows)

    asked = keys.where("key is not null").select("key").distinct().mapInArrow(route, "key string, number int")
    return asked.repartition("number").sortWithinPartitions("number", "key").mapInArrow(search, CAPTURE)


def _capture_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in (("key", pa.string()), ("id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()))], names=["key", "id", "file", "offset", "length"])


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read and check the records of the given captures.

    Returns id, record_type, refers_to, payload (null for a revisit), payload_bytes and payload_digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        path, file = None, None
        for batch in batches:
            records, held = [], 0
            for wanted, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if wanted != path:
                    path, file = wanted, store.open_input_file(wanted)
                records.append(parse_record(file.read_at(length, offset)))
                held += records[-1]["payload_bytes"]
                if held > 16 << 20:
                    yield pa.RecordBatch.from_pylist(records, schema=schema)
                    records, held = [], 0
            yield pa.RecordBatch.from_pylist(records, schema=schema)

    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    near = captures.repartition("file", F.floor(F.col("offset") / (8 << 20))).sortWithinPartitions("file", "offset")
    return near.mapInArrow(read, "id bigint, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string")
