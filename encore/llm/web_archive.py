"""Web archives (WARC) that are written with an index and read through it.

Every record is a gzip member of its own, so any of them can be read alone. The index holds where
each record lies; a reader sorts the index rows it wants and fetches neighbours with one read.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import Scratch, read_table

SHORTEST_REVISITED = 1_000
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 64 << 20

_INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = _DATE) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that has none.

    Both hold the HTTP header, which states the length of the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")  # no blanks or line breaks
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """The header fields of a record, the length of its payload, and the payload it holds."""
    raw = io.BytesIO(zlib.decompress(member, wbits=31))
    fields = {}
    for line in iter(raw.readline, b"\r\n"):
        name, colon, value = line.decode().partition(":")
        if colon:
            fields[name] = value.strip()
    block = raw.read(int(fields["Content-Length"]))
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]), payload


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to .warc.gz files in ``folder``; returns their index.

    ``folder`` must be reachable from every executor; any store that Arrow opens will do. Of equal
    payloads of 1000 bytes or more, the page with the largest id is a response, the others revisit
    it. A task that runs again writes a file of its own, and the index names only the files of
    tasks that succeeded, so nothing is read twice or half. Null html is an empty payload.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    record = make_record(page_id, url, html, digest, refers_to)
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(record)
                    rows.append((f"{folder}/{name}", offset, len(record), page_id, url, digest))
                    offset += len(record)
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        finally:
            if out:
                out.close()

    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                        ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string())])
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size")).where(f"size >= {SHORTEST_REVISITED}")
    # One narrow row per page finds the copies; the pages themselves then meet their own id only,
    # so a payload that a third of all pages share is spread over all tasks.
    first = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
             .where("least < refers_to").select("digest", "refers_to").hint("rebalance"))
    revisits = (digests.join(first, "digest").where("page_id < refers_to")
                .select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "refers_to").distinct())
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    rows = rows.join(revisits, (rows.page_id == revisits.copy_id) & (rows.digest == revisits.copy_digest), "left")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    return rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, _INDEX)


def _ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge sorted (file, offset, length) rows whose gaps are small: (file, start, end, rows)."""
    held: tuple[str, int, int, list[tuple[int, int]]] | None = None
    for file, offset, length in rows:
        end = offset + length
        if held and file == held[0] and offset - held[2] <= GAP_BYTES and end - held[1] <= READ_BYTES:
            held[3].append((offset, length))
            held = (file, held[1], max(held[2], end), held[3])
        else:
            if held:
                yield held
            held = (file, offset, end, [(offset, length)])
    if held:
        yield held


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that rows of an index point to: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest and payload.

    Revisits have no payload of their own, but its length and digest. A response whose payload does
    not match its digest is an error. ``with_payload`` false leaves payloads out of the result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("file", "offset", "length"))))
        stores = {}
        for file, start, end, records in _ranges(wanted):
            if file not in stores:
                store, path = FileSystem.from_uri(file)
                stores = {file: store.open_input_file(path)}
            data, out = stores[file].read_at(end - start, start), []
            for offset, length in records:
                fields, size, payload = parse_record(data[offset - start:offset - start + length])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                response = fields["WARC-Type"] == "response"
                if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"damaged record at {offset} of {file}")
                out.append({"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
                            "payload_bytes": size, "payload_digest": digest, "payload": payload if response and with_payload else None})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.select("file", "offset", "length").repartitionByRange(size // TASK_BYTES + 1, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, _RECORDS))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and read every record back, without the payloads themselves.

    Repeated rows have a record each; rows without a page_id are responses. An empty table gives no
    records. Columns other than page_id, url and html are not read.
    """
    scratch = Scratch(pages.sparkSession, "web-archive")
    index = scratch.save(write_archives(pages, f"{scratch.folder}/archives"), "index")
    return read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the pages table through web archives."""
    return archive_round_trip(read_table(spark, data_dir, "pages"))
